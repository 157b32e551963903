"""Standard reports on the trade and map tables.

Each report is preceded by a ``_SQL`` constant with the equivalent DuckDB query, used to cross-check results.
"""
