"""Models for predicting road speeds and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lakeway.functions import road_rules
from lakeway.functions.geodesy import distance_metres
from lakeway.operators.effects import FactorModel, tile
from lakeway.workspace import checkpoint

_SPEED_GROUPINGS = (
    "class, subclass",
    tile("x", "y", 4),
    "surface",
    f"class, {tile('x', 'y', 4)}",
)

_PACE_GROUPINGS = (
    "floor(log(8, metres))",
    "floor(log(2, metres))",
    tile("origin.x", "origin.y", 4),
    f"{tile('origin.x', 'origin.y', 8)}, {tile('destination.x', 'destination.y', 8)}",
)
# Added to every straight-line distance, since even a route between neighbouring points involves some detour.
_ACCESS_DISTANCE_METRES = 100
_MIN_TRIP_SECONDS = 1


def predict_speeds(roads: DataFrame, held_out: Column) -> DataFrame:
    """Predict each decoded road's speed from its class, subclass, surface and location.

    Returns ``id``, ``held_out``, ``posted_kmph`` and ``predicted_kmph``. The model is trained on the posted
    limits of the roads that are not held out. Without training data, it falls back to the class defaults.
    """
    features = checkpoint(
        roads.withColumn("held_out", held_out).selectExpr(
            "id",
            "held_out",
            f"{road_rules.posted_kmph(*road_rules.first_speed_limit())} AS posted_kmph",
            "class",
            "subclass",
            f"{road_rules.attributes()['surface']} AS surface",
            "geometry.points[0].x AS x",
            "geometry.points[0].y AS y",
        )
    ).frame
    model = FactorModel.fit(
        features.filter("posted_kmph > 0 AND NOT held_out"),
        "posted_kmph",
        _SPEED_GROUPINGS,
    )
    return model.predict(features, "learned").selectExpr(
        "id",
        "held_out",
        "posted_kmph",
        f"coalesce(learned, {road_rules.default_kmph('class')}) AS predicted_kmph",
    )


def _with_distance(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "metres",
        expr(f"{distance_metres('origin', 'destination')} + {_ACCESS_DISTANCE_METRES}"),
    )


def fit_travel_times(trips: DataFrame) -> FactorModel:
    """Fit a model of pace (seconds per straight-line metre) by distance and location.

    ``trips`` must have ``seconds`` and the points ``origin`` and ``destination``. Prefer snapped points: a
    point far from any road is a poor predictor of driving distance.
    """
    pace = expr(f"greatest(seconds, {_MIN_TRIP_SECONDS}) / metres")
    return FactorModel.fit(
        _with_distance(trips).withColumn("pace", pace), "pace", _PACE_GROUPINGS
    )


def predict_travel_times(model: FactorModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to trips using only ``origin`` and ``destination``, without a graph search."""
    predictions = model.predict(_with_distance(trips), "pace")
    return predictions.withColumn("predicted_seconds", expr("pace * metres")).drop(
        "pace", "metres"
    )
