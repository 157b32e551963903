"""Operators for building a road network from nested map segments and routing on it."""
