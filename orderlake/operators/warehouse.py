"""Shaping Gold tables for the warehouse and its clustered layouts.

The warehouse stores zoneless times in whole seconds, has no nullable key
columns and partitions the fact and the rollup by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAREHOUSE_FACT_COLUMNS = [
    "order_id", "buyer_id", "seller_id", "product_id", "category",
    "quantity", "unit_price", "total_amount", "status", "event_ts",
]


def whole_seconds(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to whole seconds, still zoneless."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    fraction = F.pmod(F.timestamp_diff("MICROSECOND", epoch, ts), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -fraction, ts)


def month_of(d: Column) -> Column:
    """``yyyyMM`` as an integer, e.g. 202603."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def warehouse_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with an event time, narrowed to 10 columns plus their date, in whole seconds."""
    ts = whole_seconds(F.col("event_ts"))
    return fact.where(F.col("event_ts").isNotNull()).select(
        *WAREHOUSE_FACT_COLUMNS[:-1], ts.alias("event_ts"), F.to_date(ts).alias("date")
    )


def warehouse_tables(gold_tables: dict) -> dict:
    """The four warehouse tables from the Gold tables.

    Dimension rows with a null key are left out; seller registration times
    are stored in whole seconds.
    """
    sellers = gold_tables["dim_seller"].where(F.col("seller_id").isNotNull()).withColumn(
        "registered_at", whole_seconds(F.col("registered_at"))
    )
    products = gold_tables["dim_product"].where(F.col("product_id").isNotNull())
    return {
        "fact_orders": warehouse_fact(gold_tables["fact_orders"]),
        "dim_seller": sellers,
        "dim_product": products,
        "agg_seller_daily": gold_tables["agg_seller_daily"],
    }


def clustered_fact(warehouse_fact_rows: DataFrame) -> DataFrame:
    """Warehouse fact rows plus their ``month`` partition key."""
    return warehouse_fact_rows.withColumn("month", month_of(F.col("event_ts")))


def clustered_rollup(rollup: DataFrame) -> DataFrame:
    """Rollup rows with a date, plus their ``month`` partition key."""
    return rollup.where(F.col("date").isNotNull()).withColumn("month", month_of(F.col("date")))
