"""Tests for all TPC-H queries on a small synthetic dataset with hand-calculated expected results.

Each query is checked twice: with the DataFrame API and with Spark SQL.
"""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeway.plans.tpch import portable_sql
from lakeway.plans.tpch.suite import SUITE
from lakeway.sources import schemas
from lakeway.sources.catalog import create_isolated_session
from lakeway.sources.tables import TRADE_FILE_PREFIX
from tests.helpers import assert_rows_equal

# Pipe-delimited tables with a header row. Empty cells are parsed as null.
INPUT_TABLES = {
    "region": """
        r_regionkey | r_name
        1           | EUROPE
        2           | ASIA
        3           | AMERICA""",
    "nation": """
        n_nationkey | n_name       | n_regionkey
        1           | FRANCE       | 1
        2           | GERMANY      | 1
        3           | JAPAN        | 2
        4           | BRAZIL       | 3
        5           | CANADA       | 3
        6           | SAUDI ARABIA | 9""",
    "supplier": """
        s_suppkey | s_name | s_nationkey | s_acctbal | s_comment
        1         | fr     | 1           | 5         |
        2         | de     | 2           |           |
        3         | jp     | 3           | 9         | Customer sent Complaints
        4         | br     | 4           | 9         | Complaints by a Customer
        5         | ca     | 5           | 9         |
        6         | sa     | 6           | 9         |
        7         | ca2    | 5           | 9         |""",
    "customer": """
        c_custkey | c_name | c_nationkey | c_mktsegment | c_phone | c_acctbal
        1         | fr     | 1           | BUILDING     | 13-1    | 10
        2         | de     | 2           | building     | 13-2    | 10
        3         | jp     | 3           |              | 99-3    | 900
        4         | br     | 4           |              | 31-4    | -5
        5         | idle   |             |              | 31-5    | 40""",
    "part": """
        p_partkey | p_name           | p_brand  | p_type                 | p_size | p_container
        1         | forest evergreen | Brand#23 | PROMO BRASS            | 15     | MED BOX
        2         | red              | Brand#12 | ECONOMY ANODIZED STEEL | 3      | SM BOX
        3         | Green forest     | Brand#45 |                        | 3      | SM BOX""",
    "partsupp": """
        ps_partkey | ps_suppkey | ps_availqty | ps_supplycost
        1          | 1          | 100         | 2
        1          | 2          | 4999        | 2
        1          | 3          | 100         | 1
        1          | 5          | 6           | 3
        1          | 7          | 5           | 3
        2          | 2          | 1           | 1
        2          | 3          | 1           | 1
        2          | 4          | 1           | 1
        3          | 2          | 1           | 1""",
    "orders": """
        o_orderkey | o_custkey | o_orderdate | o_orderpriority | o_orderstatus | o_totalprice | o_comment
        1          | 1         | 1995-03-14  | 5-LOW           | O             | 7            | plain
        2          | 2         | 1993-09-30  | 1-URGENT        | F             | 8            | requests special
        3          | 3         | 1994-12-31  | 5-LOW           | F             | 9            | very special requests
        4          | 4         | 1996-12-31  |                 | O             | 10           |
        5          | 2         | 1993-10-01  | 3-MEDIUM        | O             | 11           | plain""",
    "lineitem": """
        l_orderkey | l_partkey | l_suppkey | l_quantity | l_extendedprice | l_discount | l_shipdate \
            | l_commitdate | l_receiptdate | l_shipmode | l_returnflag | l_shipinstruct
        1 | 1 | 2 | 1   | 100  | 0.5  | 1995-09-01 |            |            |         |   |
        1 | 3 | 2 | 1   | 150  | 0    | 1995-09-30 |            |            |         |   |
        1 | 3 | 1 | 1   | 1000 | 0    | 1995-03-15 |            |            |         |   |
        2 | 3 | 6 | 23  | 100  | 0.05 | 1994-01-01 | 1994-01-02 | 1994-01-03 | MAIL    | R |
        2 | 3 | 1 | 24  | 100  | 0.07 | 1994-01-01 | 1994-01-03 | 1994-01-03 | MAIL    |   |
        2 | 3 | 1 | 253 | 30   | 0    | 1996-12-31 |            |            |         |   |
        3 | 3 | 3 | 301 | 80   | 0.25 | 1997-01-01 |            |            |         |   |
        3 | 3 | 1 |     | 500  | 0    | 1997-01-01 |            |            |         |   |
        4 | 2 | 4 | 11  | 10   | 0    | 1997-01-01 |            |            | AIR     |   | DELIVER IN PERSON
        4 | 2 | 5 | 12  | 20   | 0    | 1997-01-01 |            |            | AIR     |   | DELIVER IN PERSON
        4 | 2 | 5 | 1   | 10   | 0    | 1997-01-01 |            |            | REG AIR |   | DELIVER IN PERSON
        5 | 1 | 5 | 10  | 40   | 0    | 1994-12-29 | 1994-12-30 | 1994-12-31 | MAIL    | R |
        5 | 1 | 7 | 10  | 50   | 0.1  | 1994-12-30 | 1994-12-31 | 1995-01-01 | SHIP    | R |""",
}

EXPECTED_RESULTS = {
    "tpch_q01": [
        ("R", None, 43, 190, 180, None, 43 / 3, 190 / 3, 0.05, 3),
        (None, None, 605, 2000, 1923, None, 605 / 9, 200.0, 0.082, 10),
    ],
    # The cheaper Japanese supplier is outside the region, ties are kept, and the null balance sorts first.
    "tpch_q02": [
        (None, "de", "GERMANY", 1, None, None, None, None),
        (5, "fr", "FRANCE", 1, None, None, None, None),
    ],
    "tpch_q03": [(1, 50 + 150, date(1995, 3, 14), None)],
    "tpch_q04": [("1-URGENT", 1)],
    "tpch_q05": [("JAPAN", 60)],
    "tpch_q06": [(5,)],
    "tpch_q07": [
        ("FRANCE", "GERMANY", 1996, 30),
        ("GERMANY", "FRANCE", 1995, 50 + 150),
    ],
    "tpch_q08": [(1996, 10 / 40)],
    "tpch_q09": [("CANADA", 1993, 40 - 30 + 45 - 30), ("GERMANY", 1995, 50 - 2)],
    "tpch_q10": [(2, "de", 40 + 45, 10, "GERMANY", None, "13-2", None)],
    # The other two parts are excluded: each is exactly at the threshold (0.0001 of the 10,000 total).
    "tpch_q11": [(1, 9998)],
    "tpch_q12": [("MAIL", 1, 1)],
    "tpch_q13": [(0, 3), (2, 1), (1, 1)],
    "tpch_q14": [(100 * 50 / 200,)],
    "tpch_q15": [],
    "tpch_q16": [("Brand#12", "ECONOMY ANODIZED STEEL", 3, 2)],
    "tpch_q17": [(100 / 7,)],
    # Order 2 is excluded: its total quantity is exactly at the threshold of 300.
    "tpch_q18": [("jp", 3, 3, date(1994, 12, 31), 9, 301)],
    "tpch_q19": [(10,)],
    # The other Canadian supplier is excluded: its available quantity is exactly half its shipped quantity.
    "tpch_q20": [("ca", None)],
    "tpch_q21": [("sa", 1)],
    "tpch_q22": [("31", 1, Decimal(40))],
}


@pytest.fixture(scope="module")
def trade(spark, tmp_path_factory):
    session = create_isolated_session(spark)
    tables_dir = tmp_path_factory.mktemp("trade")
    for name, text in INPUT_TABLES.items():
        header, *rows = (
            [cell.strip() or None for cell in line.split("|")]
            for line in text.strip().splitlines()
        )
        schema = to_arrow_schema(StructType.fromDDL(schemas.TRADE_SCHEMAS[name]))
        records = [dict(zip(header, row, strict=True)) for row in rows]
        string_table = pa.Table.from_pylist(
            records, pa.schema([(column, pa.string()) for column in schema.names])
        )
        pq.write_table(string_table.cast(schema), tables_dir / name)
        session.read.parquet(str(tables_dir / name)).createOrReplaceTempView(name)
    return session


@pytest.mark.parametrize("name", SUITE)
def test_query_returns_expected_results(trade, name):
    statement = portable_sql(SUITE[name].__name__).replace(TRADE_FILE_PREFIX, "")
    for result_df in (SUITE[name](trade), trade.sql(statement)):
        assert_rows_equal(result_df, EXPECTED_RESULTS[name], ordered=True)
