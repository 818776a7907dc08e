"""Schemas of the event contract and of every lakehouse table.

Readers always pass an explicit schema, so a drifting file cannot change a
column's type, and writers project to these column lists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 14 fields of an order event, in contract order, with their Spark types.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("order_id", StringType()),
    ("buyer_id", StringType()),
    ("seller_id", StringType()),
    ("seller_name", StringType()),
    ("seller_city", StringType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("total_amount", DoubleType()),
    ("status", StringType()),
    ("buyer_city", StringType()),
    ("event_ts", StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# Categories and statuses the event contract allows, in contract order.
CATEGORIES = ["Electronics", "Fashion", "Grocery", "Home & Kitchen", "Books", "Health", "Sports"]
STATUSES = ["CREATED", "CONFIRMED", "CANCELLED", "DELIVERED"]


def _struct(fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


EVENT_SCHEMA = _struct(EVENT_FIELDS)

# Raw Bronze as stored: the event fields, the arrival stamp and the landing key.
BRONZE_SCHEMA = _struct(EVENT_FIELDS + [("ingested_at", StringType()), ("date", StringType())])
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Bronze written by the streaming ingest, whose landing key is a real date.
INGESTED_BRONZE_SCHEMA = _struct(EVENT_FIELDS + [("ingested_at", StringType()), ("date", DateType())])

# Kafka-shaped record of the order stream.
MESSAGE_SCHEMA = _struct(
    [
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", StringType()),
        ("partition", IntegerType()),
        ("offset", LongType()),
        ("timestamp", TimestampType()),
        ("timestampType", IntegerType()),
    ]
)

SILVER_SCHEMA = _struct(
    EVENT_FIELDS[:13]
    + [
        ("event_ts", TimestampNTZType()),
        ("ingested_at", TimestampNTZType()),
        ("order_date", DateType()),
        ("order_hour", IntegerType()),
        ("is_cancelled", BooleanType()),
        ("dq_flag", StringType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

FACT_COLUMNS = [
    "order_id", "buyer_id", "seller_id", "product_id", "category", "quantity",
    "unit_price", "total_amount", "status", "event_ts", "order_date", "order_hour",
    "is_cancelled", "buyer_city", "seller_city",
]
FACT_SCHEMA = StructType([SILVER_SCHEMA[c] for c in FACT_COLUMNS])

DIM_SELLER_SCHEMA = _struct(
    [
        ("seller_id", StringType()),
        ("seller_name", StringType()),
        ("city", StringType()),
        ("category", StringType()),
        ("registered_at", TimestampNTZType()),
    ]
)
DIM_PRODUCT_SCHEMA = _struct(
    [
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("seller_id", StringType()),
        ("base_price", DoubleType()),
    ]
)
ROLLUP_SCHEMA = _struct(
    [
        ("date", DateType()),
        ("seller_id", StringType()),
        ("category", StringType()),
        ("total_orders", LongType()),
        ("total_gmv", DoubleType()),
        ("cancelled_orders", LongType()),
    ]
)
GOLD_SCHEMAS = {
    "fact_orders": FACT_SCHEMA,
    "dim_seller": DIM_SELLER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "agg_seller_daily": ROLLUP_SCHEMA,
}

SELLER_LOADS_SCHEMA = StructType([StructField("load_no", LongType())] + list(DIM_SELLER_SCHEMA.fields))
PRODUCT_LOADS_SCHEMA = StructType([StructField("load_no", LongType())] + list(DIM_PRODUCT_SCHEMA.fields))
ROLLUP_LOADS_SCHEMA = StructType([StructField("load_no", LongType())] + list(ROLLUP_SCHEMA.fields))

SAVED_QUERIES_SCHEMA = _struct(
    [
        ("query_id", LongType()),
        ("asked_at", TimestampType()),
        ("question", StringType()),
        ("sql_text", StringType()),
    ]
)

# Input tables by name, for readers that take a data folder.
TABLE_SCHEMAS = {
    "bronze_orders": BRONZE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "seller_loads": SELLER_LOADS_SCHEMA,
    "product_loads": PRODUCT_LOADS_SCHEMA,
    "rollup_loads": ROLLUP_LOADS_SCHEMA,
    "saved_queries": SAVED_QUERIES_SCHEMA,
}
