"""Compare two sets of query results without collecting them on a single node."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, struct, to_json

from lakeway.operators.numbering import number_rows
from lakeway.operators.profile import stack
from lakeway.parallel import run_concurrently
from lakeway.workspace import checkpoint

RELATIVE_TOLERANCE = 1e-9
_SIDES = ("left", "right")


def compare_results(
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Compare results by ``name`` and return ``left_rows``, ``right_rows`` and ``same_rows`` for each.

    ``same_rows`` is true if both sides are equal as multisets, using null-safe equality and a relative ``tolerance``
    for double columns. Exact matches are eliminated in a single shuffle across all results, regardless of schema.
    The unmatched rows on each side are then sorted and compared pairwise.
    """
    rows = _rows(left, "in_left").unionByName(
        _rows(right, "in_right"), allowMissingColumns=True
    )
    # Add an uncounted placeholder row per name, so results that are empty on both sides still appear in the report.
    names = rows.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit([*left, *right])).alias("name")
    )
    row_counts = checkpoint(
        rows.unionByName(names, allowMissingColumns=True)
        .groupBy("name", "exact", "doubles")
        .agg(count("in_left").alias("in_left"), count("in_right").alias("in_right"))
    ).frame
    totals = checkpoint(
        row_counts.groupBy("name").agg(
            *(F.sum(f"in_{side}").alias(f"{side}_rows") for side in _SIDES)
        )
    )
    same_size_results = row_counts.join(
        totals.lookup.filter("left_rows = right_rows"), "name", "left_semi"
    )
    mismatched = _find_mismatched_names(same_size_results, tolerance).withColumn(
        "differs", lit(True)
    )
    return totals.frame.join(mismatched, "name", "left").selectExpr(
        "name",
        "left_rows",
        "right_rows",
        "left_rows = right_rows AND differs IS NULL AS same_rows",
    )


def _rows(results: Mapping[str, DataFrame], side_col: str) -> DataFrame:
    """Union results into a common schema: a ``doubles`` array, and all other columns as JSON in ``exact``."""

    def normalize(df: DataFrame) -> DataFrame:
        double_cols = [
            df[i] for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"
        ]
        exact_cols = [
            df[i] for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
        ]
        exact_json = to_json(struct(lit(0), *exact_cols), {"ignoreNullFields": "false"})
        return df.select(
            exact_json.alias("exact"),
            array(*double_cols).cast("array<double>").alias("doubles"),
        )

    return stack(
        {name: normalize(df) for name, df in results.items()}, "name"
    ).withColumn(side_col, lit(1))


def _find_mismatched_names(row_counts: DataFrame, tolerance: float) -> DataFrame:
    """Return names whose unmatched rows differ beyond ``tolerance``. Equal counts per name keep row numbers aligned."""

    def get_unmatched(side: str, other_side: str) -> DataFrame:
        explode_expr = f"explode(sequence(1, in_{side} - in_{other_side}))"
        unmatched = row_counts.filter(f"in_{side} > in_{other_side}").selectExpr(
            "*", explode_expr
        )
        return number_rows(
            unmatched, ["name", "exact", "doubles"], "place"
        ).frame.alias(side)

    left, right = run_concurrently(
        row_counts.sparkSession,
        [lambda: get_unmatched(*_SIDES), lambda: get_unmatched(*_SIDES[::-1])],
    )
    is_close = f"(a, b) -> a <=> b OR (abs(a - b) <= {tolerance} * least(abs(a), abs(b))) IS TRUE"
    rows_match = f"left.exact = right.exact AND forall(zip_with(left.doubles, right.doubles, {is_close}), near -> near)"
    return (
        left.join(right, "place")
        .filter(f"NOT ({rows_match})")
        .select("left.name")
        .distinct()
    )
