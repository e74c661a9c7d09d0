"""Jobs that treat keyed relational tables as vault sources.

* :func:`order_line_link` registers each order line's (order, part, supplier)
  combination once, as a three-hub link, straight from ``lineitem``.
* :func:`user_event_satellite` keeps each user's attribute history from the
  ``events`` table, one version per user and event time.
* :func:`segment_order_report_job` answers order count and value per customer
  segment through every layer (bronze, flatten, vault, gold), given orders and
  customers as keyed envelope feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamvault.model import (
    DimensionSpec,
    FactDimension,
    FactSpec,
    FieldSpec,
    ForeignKey,
    HubSpec,
    LinkSpec,
    SatelliteSpec,
    TopicSpec,
    VaultModel,
)
from streamvault.operators import reports
from streamvault.operators.vault import link_rows, satellite_rows
from streamvault.plans.gold import GOLD
from streamvault.plans.stages import DEFAULT_LOAD_TIME, StageContext, refresh
from streamvault.session import new_work_dir, utc_timestamp
from streamvault.sources.feeds import read_table, stream_files
from streamvault.sources.tables import TableStore

ORDER_LINE_LINK = LinkSpec(
    table="order_line_link",
    topic="lineitem",
    hub="hub_order",
    hash_key="link_hash_key",
    own_key="l_orderkey",
    own_hash_key="order_hash_key",
    foreign_keys=(
        ForeignKey("l_partkey", "part_hash_key", "hub_part"),
        ForeignKey("l_suppkey", "supplier_hash_key", "hub_supplier"),
    ),
)


def order_line_link(spark: SparkSession, folder: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Distinct (order, part, supplier) combinations of ``lineitem`` as a link; keys as decimal text."""
    # Hardly any line repeats, so grouping before the shuffle would only hold a whole file split's keys in memory.
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_suppkey").repartition("l_orderkey").select(
        *[F.col(c).cast("string").alias(c) for c in ("l_orderkey", "l_partkey", "l_suppkey")]
    )
    return link_rows(lines, ORDER_LINE_LINK, utc_timestamp(load_time), "KAFKA")


# The link computed directly in SQL (DuckDB dialect), for comparison in tests.
ORDER_LINE_LINK_SQL = """
WITH combos AS (
    SELECT DISTINCT CAST(l_orderkey AS VARCHAR) AS o, CAST(l_partkey AS VARCHAR) AS p, CAST(l_suppkey AS VARCHAR) AS s
    FROM lineitem WHERE l_orderkey IS NOT NULL
), hashed AS (
    SELECT md5(concat_ws('||', o, p, s)) AS link_hash_key, md5(o) AS order_hash_key,
           md5(p) AS part_hash_key, md5(s) AS supplier_hash_key
    FROM combos
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link_hash_key
        ORDER BY part_hash_key NULLS FIRST, supplier_hash_key NULLS FIRST, order_hash_key) AS rn
    FROM hashed
)
SELECT link_hash_key, order_hash_key, part_hash_key, supplier_hash_key,
       TIMESTAMP '2025-04-01 00:00:00' AS load_date, 'KAFKA' AS record_source
FROM ranked WHERE rn = 1
"""


USER_SATELLITE = SatelliteSpec(
    table="sat_user",
    topic="events",
    hub="hub_user",
    hash_key="user_hash_key",
    attributes=("event_type", "value", "props", "event_id"),
    time_column="ts",
)


def user_event_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each user by event time; the greatest event id wins a tie."""
    events = read_table(spark, folder, "events").select(
        F.col("user_id").cast("string").alias("user_id"),
        "event_type",
        "value",
        "props",
        F.col("event_id").cast("string").alias("event_id"),
        "ts",
        F.col("event_id").alias("_event_seq"),
    )
    return satellite_rows(events, USER_SATELLITE, "user_id", "KAFKA", order=("_event_seq",))


# The satellite computed directly in SQL (DuckDB dialect), for comparison in tests.
USER_EVENT_SATELLITE_SQL = """
WITH versions AS (
    SELECT md5(CAST(user_id AS VARCHAR)) AS user_hash_key, event_type, value, props,
           CAST(event_id AS VARCHAR) AS event_id, ts AS load_date, event_id AS seq,
           md5(concat_ws('||', event_type, CAST(value AS VARCHAR), props, CAST(event_id AS VARCHAR))) AS hash_diff
    FROM events WHERE user_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_hash_key, load_date ORDER BY seq DESC, hash_diff DESC) AS rn
    FROM versions
)
SELECT user_hash_key, event_type, value, props, event_id, load_date, hash_diff, 'KAFKA' AS record_source
FROM ranked WHERE rn = 1
"""


def order_model() -> VaultModel:
    """Orders and customers as keyed feeds: two hubs, two satellites, one link,
    a customer dimension and an order fact."""
    event = (FieldSpec("event_id", "string", "event"), FieldSpec("event_timestamp", "timestamp", "event"),
             FieldSpec("event_type", "string", "event"))
    customer = TopicSpec("customer", (
        FieldSpec("c_custkey", "string", "business_key"), FieldSpec("c_name", "string"),
        FieldSpec("c_nationkey", "int"), FieldSpec("c_acctbal", "double"), FieldSpec("c_mktsegment", "string"), *event))
    orders = TopicSpec("orders", (
        FieldSpec("o_orderkey", "string", "business_key"), FieldSpec("o_custkey", "string", "foreign_key"),
        FieldSpec("o_orderstatus", "string"), FieldSpec("o_totalprice", "double"),
        FieldSpec("o_orderpriority", "string"), *event))
    hubs = (HubSpec("hub_customer", "customer", "c_custkey", "customer_hash_key"),
            HubSpec("hub_order", "orders", "o_orderkey", "order_hash_key"))
    sats = (SatelliteSpec("sat_customer", "customer", "hub_customer", "customer_hash_key",
                          (*customer.attributes, "event_type", "event_id")),
            SatelliteSpec("sat_order", "orders", "hub_order", "order_hash_key",
                          (*orders.attributes, "event_type", "event_id")))
    links = (LinkSpec("link_order_customer", "orders", "hub_order", "order_customer_link_hash_key", "o_orderkey",
                      "order_hash_key", (ForeignKey("o_custkey", "customer_hash_key", "hub_customer"),)),)
    dims = (DimensionSpec("dim_customer", "hub_customer", "sat_customer", customer.attributes),)
    facts = (FactSpec("fact_orders", "hub_order", "sat_order", ("o_totalprice",), "link_order_customer",
                      (FactDimension("customer_hash_key", "dim_customer"),), "o_orderkey"),)
    return VaultModel((customer, orders), hubs, sats, links, dims, facts).validate()


def segment_order_report_job(spark: SparkSession, orders_feed: str, customer_feed: str) -> DataFrame:
    """Order count and value per customer segment, through bronze, flatten, vault and gold.

    ``orders_feed`` and ``customer_feed`` are folders of envelope parquet files
    (topics ``orders`` and ``customer``).
    """
    model = order_model()
    store = TableStore(spark, new_work_dir(spark, "segment_orders"))
    ctx = StageContext(spark, store, model, ())
    feeds = {"orders": orders_feed, "customer": customer_feed}
    refresh(ctx, {t: (lambda p=p: stream_files(spark, p)) for t, p in feeds.items()})
    return reports.segment_report(store.read(GOLD, "fact_orders"), store.read(GOLD, "dim_customer"), "c_mktsegment", "o_totalprice")
