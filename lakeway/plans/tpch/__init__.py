"""The 22 TPC-H decision-support queries.

Every query reads the trade tables from ``data_dir`` or, if it is omitted, from the session's current
namespace. Keyword arguments default to the benchmark's validation parameters. Null sorts as the
largest value, and top-k queries break ties by key, so results are deterministic.

When a join and an aggregation share a key, rows are pre-aggregated, which reduces a skewed part,
supplier, customer or order key to one row per task before any shuffle. Only a selective filter on parts
runs earlier, as a semi join against a part key set of known size. The other joins have no hints:
Spark broadcasts small inputs and splits skewed partitions in the remaining joins.

Each query has an equivalent ``<query name>.sql`` file in this package that runs on both Spark and DuckDB.
"""

from importlib.resources import files


def portable_sql(query_name: str) -> str:
    """Load a query's SQL statement, which uses the default parameters and reads the ``lake_`` tables."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
