"""A multiplicative regression model built from lookup tables, for positive targets that vary by category and location.

The prediction is a product of one factor per grouping of the rows, such as the road class or a map
tile. Each factor is fitted to the residuals of the earlier ones: it is the group's median ratio,
which suits absolute error and is robust to outliers, shrunk towards 1 for groups with few examples. The
model is a list of distributed tables, so it can cover every town worldwide without having to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exp, expr, lit, ln

from lakeway.workspace import MaterializedResult, checkpoint

# Shrinkage pseudo-count: each group is treated as having this many extra examples with a factor of 1.
PRIOR_EXAMPLES = 2


def tile(x: str, y: str, tiles_per_degree: float) -> str:
    """Return SQL expressions that group rows by square map tile."""
    return f"floor({x} * {tiles_per_degree}), floor({y} * {tiles_per_degree})"


def _group_key(grouping: str) -> str:
    # Hash the JSON representation so that nulls in different fields produce different keys.
    return f"xxhash64(to_json(struct({grouping})))"


@dataclass(frozen=True)
class FactorModel:
    """An ``overall`` baseline (null without training data) and a table of ``_group`` and ``_factor`` per grouping."""

    overall: float | None
    factors: tuple[tuple[str, MaterializedResult], ...] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, target_col: str, groupings: Sequence[str]
    ) -> FactorModel:
        """Fit the model to a positive ``target_col``. Groupings are comma-separated SQL expressions, coarsest first."""
        checkpointed = checkpoint(train_df, overall=exp(avg(ln(target_col))))
        model = cls(checkpointed.metrics["overall"])
        median_ratio = f"percentile_approx(`{target_col}` / _so_far, 0.5)"
        factor = expr(
            f"pow({median_ratio}, count(*) / (count(*) + {PRIOR_EXAMPLES})) AS _factor"
        )
        for grouping in groupings:
            groups = model.predict(checkpointed.frame, "_so_far").groupBy(
                expr(f"{_group_key(grouping)} AS _group")
            )
            model = replace(
                model,
                factors=(*model.factors, (grouping, checkpoint(groups.agg(factor)))),
            )
        return model

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the prediction as ``prediction_col``. Groups unseen in training get a factor of 1."""
        df = df.withColumn(prediction_col, lit(self.overall).cast("double"))
        for grouping, table in self.factors:
            df = (
                df.join(table.lookup, expr(f"{_group_key(grouping)} = _group"), "left")
                .withColumn(
                    prediction_col, expr(f"`{prediction_col}` * coalesce(_factor, 1)")
                )
                .drop("_group", "_factor")
            )
        return df
