"""Test sketch estimates against exact results, and models against held-out rows."""

import math
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from lakeway.operators.effects import FactorModel
from lakeway.operators.roads.learning import predict_speeds
from lakeway.operators.roads.network import decode_drivable_roads
from lakeway.plans import estimates
from tests import brute_force as brute
from tests.builders import segment, create_segment_df
from tests.helpers import assert_rows_equal, duckdb_over


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT p_brand, year(l_shipdate), count(*), count(DISTINCT l_suppkey), count(DISTINCT l_orderkey)
        FROM lake_lineitem JOIN lake_part ON p_partkey = l_partkey GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in duckdb_over(data_dir).sql(sql).fetchall()
    }
    rows = estimates.brand_distinct_counts(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        key: counts[0] for key, counts in exact_counts.items()
    }
    assert all(
        row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.05, abs=2)
        for row in rows
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    edges = brute.whole_map(data_dir).edges
    rows = estimates.edge_cost_quantiles(spark, data_dir).collect()
    assert sum(row.edges for row in rows) == len(edges)
    for row in rows:
        costs = sorted(edge["cost"] for edge in edges if edge["class"] == row["class"])
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = math.floor((quantile - 0.005) * row.edges)
            max_rank = math.ceil((quantile + 0.005) * row.edges)
            assert (
                costs[max(min_rank, 1) - 1] - 1e-6
                <= value
                <= costs[min(max_rank, row.edges) - 1] + 1e-6
            )


def test_predicted_speeds_beat_defaults_on_held_out_roads(spark, data_dir):
    roads = {road["id"]: road for road in brute.whole_map(data_dir).roads}
    rows = estimates.predicted_speeds(spark, data_dir).collect()
    expected = [
        (road_id, road_id[-1] in "012", brute.posted_speed(road))
        for road_id, road in roads.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 < row.predicted_kmph < math.inf for row in rows)
    test_rows = [row for row in rows if row.held_out and row.posted_kmph]
    default_speeds = {
        road_id: 30 if road["class"] == "residential" else 40
        for road_id, road in roads.items()
    }
    baseline_mae = mean(
        abs(row.posted_kmph - default_speeds[row.id]) for row in test_rows
    )
    model_mae = mean(abs(row.posted_kmph - row.predicted_kmph) for row in test_rows)
    assert model_mae <= 0.6 * baseline_mae


def test_held_out_speed_limits_do_not_leak_into_predictions(spark):
    def collect_predictions(held_out_speed, held_out="id >= 's7'"):
        speeds = [50] * 7 + [held_out_speed] * 3
        roads = [
            segment(f"s{n}", [(0, 0), (1, 1)], None, speed=(speed, None))
            for n, speed in enumerate(speeds)
        ]
        predictions_df = predict_speeds(
            decode_drivable_roads(create_segment_df(spark, roads)), expr(held_out)
        )
        return [row.predicted_kmph for row in predictions_df.collect()]

    assert (
        collect_predictions(5) == collect_predictions(500) == pytest.approx([50] * 10)
    )
    assert collect_predictions(5, held_out="true") == [40] * 10


def test_predicted_times_beat_median_on_held_out_trips(spark, data_dir, small_cells):
    network = brute.whole_map(data_dir)
    seconds_by_trip = brute.trip_costs(
        network.snap_trips(brute.table(data_dir, "trip_requests")), network.links()
    )
    rows = estimates.predicted_trip_times(spark, data_dir, small_cells).collect()
    expected = [
        (trip_id, trip_id % 5 == 0, cost)
        for trip_id, cost in seconds_by_trip.items()
        if cost is not None
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)
    train_median = median(row.seconds for row in rows if not row.held_out)
    test_rows = [row for row in rows if row.held_out]
    model_mae = mean(abs(row.seconds - row.predicted_seconds) for row in test_rows)
    assert model_mae <= 0.5 * mean(abs(row.seconds - train_median) for row in test_rows)


def test_factor_model_is_multiplicative_and_falls_back_for_unseen_groups(spark):
    features_df = spark.range(4000).selectExpr(
        "id % 2 AS a", "nullif(id DIV 2 % 2, 0) AS b"
    )
    train_df = features_df.withColumn("y", expr("10D * (1 + a) * if(b IS NULL, 1, 3)"))
    model = FactorModel.fit(train_df, "y", ["a", "b"])
    test_df = spark.createDataFrame([(1, 1), (0, None), (7, 7)], "a bigint, b bigint")
    assert [row.p for row in model.predict(test_df, "p").collect()] == pytest.approx(
        [60, 10, model.overall], rel=0.01
    )
    assert (
        FactorModel.fit(train_df.filter("a > 5"), "y", ["a"])
        .predict(test_df, "p")
        .filter("p IS NOT NULL")
        .isEmpty()
    )
