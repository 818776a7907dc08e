"""Spark jobs against SQL stating their expected results, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from conftest import normalise
from orderlake.plans import lakehouse, messages, oracle, reports, warehouse

CASES = {
    "build_silver": (lakehouse.silver_frame, oracle.BUILD_SILVER_SQL),
    "dedup_latest_orders": (lakehouse.dedup_latest_orders, oracle.DEDUP_LATEST_ORDERS_SQL),
    "fact_orders": (lakehouse.fact_orders, oracle.FACT_ORDERS_SQL),
    "dim_seller": (lakehouse.dim_seller, oracle.DIM_SELLER_SQL),
    "dim_product": (lakehouse.dim_product, oracle.DIM_PRODUCT_SQL),
    "agg_seller_daily": (lakehouse.agg_seller_daily, oracle.AGG_SELLER_DAILY_SQL),
    "gmv_by_category": (reports.gmv_by_category, oracle.GMV_BY_CATEGORY_SQL),
    "top_category_by_gmv": (reports.top_category_by_gmv, oracle.TOP_CATEGORY_BY_GMV_SQL),
    "orders_by_category": (reports.orders_by_category, oracle.ORDERS_BY_CATEGORY_SQL),
    "status_distribution": (reports.status_distribution, oracle.STATUS_DISTRIBUTION_SQL),
    "category_report": (reports.category_report, oracle.CATEGORY_REPORT_SQL),
    "daily_gmv_trend": (reports.daily_gmv_trend, oracle.DAILY_GMV_TREND_SQL),
    "hourly_order_profile": (reports.hourly_order_profile, oracle.HOURLY_ORDER_PROFILE_SQL),
    "city_pair_orders": (reports.city_pair_orders, oracle.CITY_PAIR_ORDERS_SQL),
    "top_sellers": (reports.top_sellers, oracle.TOP_SELLERS_SQL),
    "monthly_seller_gmv": (reports.monthly_seller_gmv, oracle.MONTHLY_SELLER_GMV_SQL),
    "quality_stats": (reports.quality_stats, oracle.QUALITY_STATS_SQL),
    "silver_summary": (reports.silver_summary, oracle.SILVER_SUMMARY_SQL),
    "silver_partition_counts": (reports.silver_partition_counts, oracle.SILVER_PARTITION_COUNTS_SQL),
    "dedup_stats": (reports.dedup_stats, oracle.DEDUP_STATS_SQL),
    "bronze_date_partitions": (reports.bronze_date_partitions, oracle.BRONZE_DATE_PARTITIONS_SQL),
    "late_event_report": (reports.late_event_report, oracle.LATE_EVENT_REPORT_SQL),
    "merge_seller_loads": (warehouse.merge_seller_loads, oracle.MERGE_SELLER_LOADS_SQL),
    "merge_product_loads": (warehouse.merge_product_loads, oracle.MERGE_PRODUCT_LOADS_SQL),
    "merge_rollup_loads": (warehouse.merge_rollup_loads, oracle.MERGE_ROLLUP_LOADS_SQL),
    "merge_rollup_loads_day_seller": (warehouse.merge_rollup_loads_day_seller, oracle.MERGE_ROLLUP_LOADS_DAY_SELLER_SQL),
    "message_partition_load": (messages.message_partition_load, oracle.MESSAGE_PARTITION_LOAD_SQL),
    "duplicate_delivery_report": (messages.duplicate_delivery_report, oracle.DUPLICATE_DELIVERY_REPORT_SQL),
    "order_lifecycle": (reports.order_lifecycle, oracle.ORDER_LIFECYCLE_SQL),
    "bad_order_rows": (reports.bad_order_rows, oracle.BAD_ORDER_ROWS_SQL),
    "seller_scorecard": (reports.seller_scorecard, oracle.SELLER_SCORECARD_SQL),
    "top_products_by_category": (reports.top_products_by_category, oracle.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "gold_summary": (reports.gold_summary, oracle.GOLD_SUMMARY_SQL),
    "reconcile_gold": (reports.reconcile_gold, oracle.RECONCILE_GOLD_SQL),
    "reload_warehouse": (warehouse.reload_warehouse, oracle.RELOAD_WAREHOUSE_SQL),
    "write_clustered_fact": (warehouse.write_clustered_fact, oracle.WRITE_CLUSTERED_FACT_SQL),
    "write_clustered_rollup": (warehouse.write_clustered_rollup, oracle.WRITE_CLUSTERED_ROLLUP_SQL),
    "rollup_load_corrections": (warehouse.rollup_load_corrections, oracle.ROLLUP_LOAD_CORRECTIONS_SQL),
    "seller_load_history": (warehouse.seller_load_history, oracle.SELLER_LOAD_HISTORY_SQL),
    "late_arrival_impact": (reports.late_arrival_impact, oracle.LATE_ARRIVAL_IMPACT_SQL),
    "order_status_transitions": (reports.order_status_transitions, oracle.ORDER_STATUS_TRANSITIONS_SQL),
    "buyer_cohort_retention": (reports.buyer_cohort_retention, oracle.BUYER_COHORT_RETENTION_SQL),
    "seller_delivery_times": (reports.seller_delivery_times, oracle.SELLER_DELIVERY_TIMES_SQL),
    "seller_name_variants": (reports.seller_name_variants, oracle.SELLER_NAME_VARIANTS_SQL),
}

TABLES = ["bronze_orders", "order_messages", "seller_loads", "product_loads", "rollup_loads"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, folders, name):
    job, sql = CASES[name]
    for folder in folders:
        got = normalise(job(spark, folder).collect())
        want = normalise(duck(folder).sql(sql).fetchall())
        assert len(got) == len(want), (name, folder)
        assert got == want, (name, folder)
