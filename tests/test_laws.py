"""Laws between queries, checked on the stored tables."""

from pyspark.sql import functions as F

from orderlake.operators import gold, reports
from orderlake.plans import lakehouse


def test_rollup_sums_to_fact_and_categories_fold(spark, sf_small):
    s = lakehouse.silver_frame(spark, sf_small)
    rollup = gold.agg_seller_daily(s)
    assert rollup.agg(F.sum("total_orders")).first()[0] == gold.fact_orders(s).count()
    report = reports.category_report(gold.fact_orders(s)).collect()
    total = [r for r in report if r.is_total][0]
    assert total.orders == sum(r.orders for r in report if not r.is_total)
