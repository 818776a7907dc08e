"""Silver to Gold: the order fact, two dimensions and the daily seller rollup.

The fact is a filter and a projection (no shuffle).  Each of the other
three tables is one aggregation with map-side partial aggregation, so a
seller holding a large share of all orders is pre-combined in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_mean, exact_sum
from orderlake.schemas import FACT_COLUMNS


def fact_orders(silver: DataFrame) -> DataFrame:
    """GOOD Silver orders with the 15 columns analysts query; cancelled orders stay."""
    return silver.where(F.col("dq_flag") == "GOOD").select(*FACT_COLUMNS)


def _first_by_event(*attrs: str) -> F.Column:
    """Struct of ``attrs`` from the row least by (event_ts is null, event_ts, order_id)."""
    return F.min(
        F.struct(
            F.col("event_ts").isNull().alias("_late"),
            F.col("event_ts").alias("_ts"),
            F.col("order_id").alias("_oid"),
            *[F.col(a) for a in attrs],
        )
    )


def dim_seller(silver: DataFrame) -> DataFrame:
    """One row per seller over all Silver rows (BAD ones included).

    Name, city and category come from the seller's earliest row;
    ``registered_at`` is its earliest event time.
    """
    return silver.groupBy("seller_id").agg(
        _first_by_event("seller_name", "seller_city", "category").alias("_f"),
        F.min("event_ts").alias("registered_at"),
    ).select(
        "seller_id",
        F.col("_f.seller_name").alias("seller_name"),
        F.col("_f.seller_city").alias("city"),
        F.col("_f.category").alias("category"),
        "registered_at",
    )


def dim_product(silver: DataFrame) -> DataFrame:
    """One row per product over all Silver rows, with its mean unit price."""
    return silver.groupBy("product_id").agg(
        _first_by_event("product_name", "category", "seller_id").alias("_f"),
        exact_mean(F.col("unit_price")).alias("base_price"),
    ).select(
        "product_id",
        F.col("_f.product_name").alias("product_name"),
        F.col("_f.category").alias("category"),
        F.col("_f.seller_id").alias("seller_id"),
        "base_price",
    )


def agg_seller_daily(silver: DataFrame) -> DataFrame:
    """Daily orders, GMV (cancelled orders included) and cancellations per seller and category."""
    return (
        silver.where(F.col("dq_flag") == "GOOD")
        .groupBy(F.col("order_date").alias("date"), "seller_id", "category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            exact_sum(F.col("total_amount")).alias("total_gmv"),
            F.count_if(F.col("is_cancelled")).alias("cancelled_orders"),
        )
    )
