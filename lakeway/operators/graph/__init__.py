"""Distributed graph algorithms over edge tables."""
