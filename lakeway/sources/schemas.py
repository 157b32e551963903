"""Explicit source table schemas, for streaming reads and for scans that skip schema inference."""

TRADE_SCHEMAS = {
    "region": "r_regionkey bigint, r_name string, r_comment string",
    "nation": "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
    "supplier": """
        s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string,
        s_acctbal decimal(15,2), s_comment string""",
    "customer": """
        c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string,
        c_acctbal decimal(15,2), c_mktsegment string, c_comment string""",
    "part": """
        p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
        p_container string, p_retailprice decimal(15,2), p_comment string""",
    "partsupp": """
        ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(15,2),
        ps_comment string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2),
        o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity decimal(15,2),
        l_extendedprice decimal(15,2), l_discount decimal(15,2), l_tax decimal(15,2), l_returnflag string,
        l_linestatus string, l_shipdate date, l_commitdate date, l_receiptdate date, l_shipinstruct string,
        l_shipmode string, l_comment string""",
}

SEGMENTS_SCHEMA = """
    id string,
    geometry binary,
    bbox struct<xmin: float, xmax: float, ymin: float, ymax: float>,
    version int,
    subtype string,
    class string,
    subclass string,
    names struct<`primary`: string>,
    connectors array<struct<connector_id: string, `at`: double>>,
    road_surface array<struct<value: string, `between`: array<double>>>,
    speed_limits array<struct<max_speed: struct<value: int, unit: string>, `between`: array<double>>>,
    access_restrictions array<struct<
        access_type: string, `when`: struct<heading: string, during: string, mode: array<string>>>>,
    sources array<struct<dataset: string, record_id: string>>"""

TRIP_REQUESTS_SCHEMA = """
    trip_id bigint, requested_at timestamp_ntz,
    origin_lon double, origin_lat double, dest_lon double, dest_lat double"""
