"""Relational operators that Spark lacks, or has only in a form that broadcasts a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, expr, min_by, struct

from lakeway.operators.numbering import number_rows


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``, ascending with nulls last.

    Unlike a ranking window, this aggregates before the shuffle, so a hot key does not overload a single task.
    """
    sort_key = struct(
        *(field for name in order_by for field in (col(name).isNull(), col(name)))
    )
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*df.columns), sort_key).alias("_row"))
        .select("_row.*")
    )


def not_in_per_group(
    candidates: DataFrame, key: str, members: DataFrame, group_key: str, member_key: str
) -> DataFrame:
    """Return the ``group_key`` and ``key`` pairs for which ``key NOT IN (the group's member keys)`` is true.

    This follows SQL null semantics: a group with a null member key produces no rows, and neither does a
    null candidate. Rows of ``members`` with a null ``group_key`` are ignored. Every generated pair is
    either a result or a member, so the work is proportional to the input and output size.
    """
    members = (
        members.filter(col(group_key).isNotNull())
        .select(group_key, col(member_key).alias(key))
        .distinct()
    )
    null_free_groups = (
        members.groupBy(group_key)
        .agg(every(col(key).isNotNull()).alias("certain"))
        .filter("certain")
    )
    groups = number_rows(null_free_groups.select(group_key), [group_key], "_group_no")
    if not groups.rows:
        return members.limit(0)
    return (
        candidates.filter(col(key).isNotNull())
        .select(key, expr(f"explode(sequence(1L, {groups.rows}L)) AS _group_no"))
        .join(groups.lookup, "_group_no")
        .join(members, [group_key, key], "left_anti")
        .select(group_key, key)
    )
