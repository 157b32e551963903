"""Read data lake files in place and manage catalog tables."""
