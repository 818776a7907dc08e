"""Report queries over the lakehouse, each runnable as ``(spark, data_dir)``.

Reports on Silver and Gold read the tables of the stored lake, which is built
on first use and again when Bronze changes.  Spark reads only the columns that
a report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import reports, silver
from orderlake.plans.lakehouse import bronze, stored_gold, stored_silver
from orderlake.schemas import EVENT_COLUMNS
from orderlake.session import lake_path
from orderlake.sources.tables import table_path, write_snapshot


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per category, largest first."""
    return reports.orders_by_category(stored_gold(spark, data_dir)["fact_orders"])


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per status value, largest first."""
    return reports.status_distribution(stored_gold(spark, data_dir)["fact_orders"])


def gmv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV (cancelled orders included) per category, largest first."""
    return reports.gmv_by_category(stored_gold(spark, data_dir)["fact_orders"])


def top_category_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category (all tied categories) with the greatest GMV."""
    return reports.top_category_by_gmv(stored_gold(spark, data_dir)["fact_orders"])


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and GMV per category, plus a grand-total row (category null)."""
    return reports.category_report(stored_gold(spark, data_dir)["fact_orders"])


def daily_gmv_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, GMV and cancellations per order date (null date is its own row)."""
    return reports.daily_gmv_trend(stored_gold(spark, data_dir)["fact_orders"])


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and GMV per hour of day."""
    return reports.hourly_order_profile(stored_gold(spark, data_dir)["fact_orders"])


def city_pair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and GMV between each seller city and buyer city."""
    return reports.city_pair_orders(stored_gold(spark, data_dir)["fact_orders"])


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller in the fact: name, orders, GMV, cancellations and cancel rate."""
    tables = stored_gold(spark, data_dir)
    return reports.seller_scorecard(tables["fact_orders"], tables["dim_seller"])


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` highest-GMV products of each category, with their names."""
    tables = stored_gold(spark, data_dir)
    return reports.top_products_by_category(tables["fact_orders"], tables["dim_product"])


def approx_distinct_buyers_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: approximate distinct buyers and exact orders."""
    return reports.approx_distinct_buyers_by_seller(stored_gold(spark, data_dir)["fact_orders"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate median, p90 and p99 order value, and exact orders."""
    return reports.approx_order_value_quantiles(stored_gold(spark, data_dir)["fact_orders"])


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` sellers with the greatest GMV, re-summed from the daily rollup."""
    return reports.top_sellers(stored_gold(spark, data_dir)["agg_seller_daily"])


def monthly_seller_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, GMV and cancellations per seller, categories folded."""
    return reports.monthly_seller_gmv(stored_gold(spark, data_dir)["agg_seller_daily"])


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total GMV re-summed from the rollup, and the sizes of both dimensions."""
    tables = stored_gold(spark, data_dir)
    return reports.gold_summary(tables["agg_seller_daily"], tables["dim_seller"], tables["dim_product"])


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact and the rollup agree on order counts and GMV."""
    tables = stored_gold(spark, data_dir)
    return reports.reconcile_gold(tables["fact_orders"], tables["agg_seller_daily"])


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row summarising all of Silver, BAD rows included."""
    return reports.silver_summary(stored_silver(spark, data_dir))


def approx_silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders, sellers and buyers over Silver."""
    return reports.approx_silver_summary(stored_silver(spark, data_dir))


def quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows by quality flag."""
    return reports.quality_stats(stored_silver(spark, data_dir))


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (order_date, category) of the partitioned Silver copy."""
    return reports.silver_partition_counts(stored_silver(spark, data_dir))


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows, rows surviving order dedup (all null ids count as one), duplicates."""
    return reports.dedup_stats(bronze(spark, data_dir))


def bronze_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per repaired landing date: the date key when valid, else the arrival's UTC date."""
    return reports.bronze_date_partitions(bronze(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows, rows that arrived more than ``threshold_seconds`` late, worst delay."""
    return reports.late_event_report(bronze(spark, data_dir))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: raw versions, distinct statuses, first and last event time, final status."""
    return reports.order_lifecycle(bronze(spark, data_dir))


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of raw Bronze rows."""
    return reports.preview(bronze(spark, data_dir))


def preview_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of clean Silver rows."""
    return reports.preview(stored_silver(spark, data_dir))


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of rows of the Gold order fact."""
    return reports.preview(stored_gold(spark, data_dir)["fact_orders"])


def bad_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine BAD orders with their reasons; writes them to their own table."""
    rows = silver.bad_order_rows(silver.silver_with_reasons(bronze(spark, data_dir)))
    out = lake_path(spark, "bad_order_rows", table_path(data_dir, "bronze_orders"))
    write_snapshot(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers listed under more than one name in Silver, with each name's rows."""
    return reports.seller_name_variants(stored_silver(spark, data_dir))


def category_status_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and status texts in Bronze that differ from an allowed value only in case or spacing."""
    return reports.text_variants(bronze(spark, data_dir))


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: orders and GMV whose winning version arrived more than a day late."""
    return reports.late_arrival_impact(stored_silver(spark, data_dir))


def seller_city_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly GMV per seller city and its share of the month's GMV."""
    tables = stored_gold(spark, data_dir)
    return reports.seller_city_gmv_share(tables["agg_seller_daily"], tables["dim_seller"])


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often orders go from one status to another, to see which steps they skip or reverse."""
    return reports.order_status_transitions(bronze(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back in the months after their first order."""
    return reports.buyer_cohort_retention(stored_gold(spark, data_dir)["fact_orders"])


def profile_bronze_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, values and new values of every event field by landing date, to notice what a producer changed."""
    return reports.profile_days(bronze(spark, data_dir), EVENT_COLUMNS)


def seller_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each seller's orders take from creation to delivery."""
    return reports.seller_delivery_times(bronze(spark, data_dir))
