import re
from datetime import date
from decimal import Decimal

import pytest

from lakeway import workspace
from lakeway.functions.periods import Period, months, quarter, years
from lakeway.plans.tpch import customers, portable_sql, pricing, shipping, suppliers
from lakeway.plans.tpch.suite import SUITE
from lakeway.sources import schemas
from lakeway.sources.catalog import create_isolated_session
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("query", SUITE.values(), ids=lambda query: query.__name__)
def test_query_matches_sql_rows_types_and_order(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert "CartesianProduct" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, portable_sql(query.__name__), data_dir, ordered=True)


def test_query_parameters_override_defaults(spark, data_dir):
    result_df = shipping.late_orders_by_priority(
        spark, data_dir, ordered=quarter(1996, 3)
    )
    sql = portable_sql("late_orders_by_priority").replace("1993", "1996")
    assert_matches_sql(result_df, sql, data_dir, ordered=True)


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    pricing.forgone_discount_revenue(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    for pushed_filter in (
        "GreaterThanOrEqual(l_shipdate",
        "LessThanOrEqual(l_discount",
        "LessThan(l_quantity",
    ):
        assert pushed_filter in plan
    assert "l_comment" not in plan


def test_sole_late_suppliers_scans_lineitem_once(spark, data_dir):
    plan = get_physical_plan(shipping.sole_late_suppliers(spark, data_dir))
    assert plan.count("FileScan parquet [l_orderkey") == 1


@pytest.mark.parametrize(
    "query", [pricing.small_quantity_revenue, suppliers.overstocked_suppliers]
)
@pytest.mark.parametrize("broadcast_bytes", [0, workspace.BROADCAST_LIMIT_BYTES])
def test_lineitem_is_semi_joined_to_part_before_aggregation(
    spark, data_dir, monkeypatch, query, broadcast_bytes
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_above_scan = get_physical_plan(query(session, data_dir)).partition(
        "FileScan parquet [l_partkey"
    )[0]
    assert re.search(
        r"Join \[l_partkey#\w+\], \[p_partkey#\w+\], LeftSemi",
        plan_above_scan.rpartition("Aggregate")[2],
    )


def test_periods_are_half_open():
    assert months(1995, 12) == Period(date(1995, 12, 1), date(1996, 1, 1))
    assert quarter(1993, 4) == Period(date(1993, 10, 1), date(1994, 1, 1))
    assert years(1995, 1996) == Period(date(1995, 1, 1), date(1997, 1, 1))


def create_session_with_tables(spark, **tables):
    """Create an isolated session with TPC-H temp views, each given as a header string followed by test rows."""
    session = create_isolated_session(spark)
    for name, schema in schemas.TRADE_SCHEMAS.items():
        header, *rows = tables.get(name, [""])
        records = [dict(zip(header.split(), row)) for row in rows]
        session.createDataFrame(records, schema).createOrReplaceTempView(name)
    return session


def test_sums_and_averages_ignore_nulls_independently(spark):
    ship_date, rate = date(1998, 9, 2), Decimal("0.5")
    line_items = [
        "l_shipdate l_quantity l_extendedprice l_discount l_tax",
        (ship_date, Decimal(1), Decimal("0.01"), rate, rate),
        (ship_date, None, Decimal(10), rate, None),
        (ship_date, Decimal(2), Decimal(100), None, rate),
        (None, Decimal(9), Decimal(9), rate, rate),
    ]
    expected_sums = (3, Decimal("110.01"), Decimal("5.005"), Decimal("0.0075"))
    summary_df = pricing.pricing_summary(
        create_session_with_tables(spark, lineitem=line_items)
    )
    assert_rows_equal(summary_df, [(None, None, *expected_sums, 1.5, 36.67, 0.5, 3)])


@pytest.mark.parametrize(
    "unknown_revenue, winners", [(4, [1, 2]), (5, [1, 2]), (6, [])]
)
def test_top_suppliers_keeps_ties_and_includes_null_supplier_in_max(
    spark, unknown_revenue, winners
):
    sales = [(1, 5), (2, 2), (2, 3), (3, 1), (None, unknown_revenue)]
    line_items = [
        (supplier_key, Decimal(price), Decimal(0), date(1996, 3, 31))
        for supplier_key, price in sales
    ]
    session = create_session_with_tables(
        spark,
        lineitem=["l_suppkey l_extendedprice l_discount l_shipdate", *line_items],
        supplier=["s_suppkey", (1,), (2,), (3,)],
    )
    assert [
        row.s_suppkey for row in suppliers.top_suppliers(session).collect()
    ] == winners


def test_sole_late_suppliers_ignores_null_supplier_keys(spark):
    due_date = date(1995, 1, 1)
    late_date = date(1995, 1, 2)
    deliveries = {
        "counts twice": [
            (1, late_date),
            (1, late_date),
            (99, due_date),
            (None, late_date),
        ],
        "no other supplier": [(1, late_date), (None, due_date)],
        "another one late": [(1, late_date), (99, late_date)],
        "counts, as a null date is not late": [
            (1, late_date),
            (1, due_date),
            (99, None),
        ],
    }
    line_items = [
        (order_key, *item, due_date)
        for order_key, items in enumerate(deliveries.values())
        for item in items
    ]
    session = create_session_with_tables(
        spark,
        lineitem=["l_orderkey l_suppkey l_receiptdate l_commitdate", *line_items],
        orders=[
            "o_orderkey o_orderstatus",
            *((order_key, "F") for order_key in range(4)),
        ],
        supplier=["s_suppkey s_name s_nationkey", (1, "slow", 7)],
        nation=["n_nationkey n_name", (7, "SAUDI ARABIA")],
    )
    assert_rows_equal(shipping.sole_late_suppliers(session), [("slow", 3)])


def test_small_quantity_threshold_is_exclusive(spark):
    quantities = [(1, "0.7"), (1, "6.3"), (2, "0.7"), (2, "6.31"), (2, None)]
    line_items = [
        (part_key, quantity and Decimal(quantity), Decimal(70))
        for part_key, quantity in quantities
    ]
    session = create_session_with_tables(
        spark,
        lineitem=["l_partkey l_quantity l_extendedprice", *line_items],
        part=[
            "p_partkey p_brand p_container",
            (1, "Brand#23", "MED BOX"),
            (2, "Brand#23", "MED BOX"),
        ],
    )
    assert_rows_equal(pricing.small_quantity_revenue(session), [(10.0,)])


def test_order_with_null_customer_key_does_not_exclude_customers(spark):
    balances = [
        (key, "13-555", Decimal(balance))
        for key, balance in enumerate([-50, 1, 1, 2, 3, 3])
    ]
    session = create_session_with_tables(
        spark,
        customer=["c_custkey c_phone c_acctbal", *balances],
        orders=["o_custkey", (None,), (5,)],
    )
    assert_rows_equal(customers.idle_wealthy_customers(session), [("13", 1, 3)])


def test_queries_on_empty_tables_return_no_rows_or_single_null(spark):
    session = create_session_with_tables(spark)
    scalar_queries = ("tpch_q06", "tpch_q14", "tpch_q17", "tpch_q19")
    for name, query in SUITE.items():
        assert_rows_equal(query(session), [(None,)] if name in scalar_queries else [])
