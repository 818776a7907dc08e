from pyspark.sql import functions as F

from orderlake.operators import silver
from orderlake.plans import adhoc, lakehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_equals_rebuild_for_any_split(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        full = _rows(lakehouse.silver_frame(spark, folder))
        assert _rows(lakehouse.upsert_silver_incremental(spark, folder)) == full
        assert _rows(lakehouse.upsert_silver_incremental(spark, folder, split_at="2026-02-20")) == full


def test_upsert_in_three_batches(spark, sf_small, scratch_dir):
    raw = lakehouse.bronze(spark, sf_small)
    root = f"{scratch_dir}/silver"
    for lo, hi in [("", "2026-03-01"), ("2026-03-01", "2026-04-01"), ("2026-04-01", "9999")]:
        lakehouse.upsert_silver_tables(spark, root, raw.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi)))
    assert _rows(lakehouse.read_upserted_silver(spark, root)) == _rows(silver.build_silver(raw))


def test_build_lakehouse_is_repeatable(spark, sf_small, scratch_dir):
    b = lakehouse.bronze(spark, sf_small)
    _, first = lakehouse.build_lakehouse_tables(spark, b, scratch_dir)
    _, second = lakehouse.build_lakehouse_tables(spark, b.orderBy(F.rand(3)), scratch_dir)
    assert first.collect() == second.collect()
    r = first.first()
    assert r.fact_rows + r.bad_rows == r.silver_rows
    layers = {x.layer: (x.rows, x.removed) for x in adhoc.layer_counts_at(
        spark, f"{sf_small}/bronze_orders.parquet", f"{scratch_dir}/silver/orders", f"{scratch_dir}/gold").collect()}
    assert layers["silver"] == (r.silver_rows, r.bronze_rows - r.silver_rows)
    assert layers["gold"][0] == r.fact_rows + r.seller_rows + r.product_rows + r.rollup_rows
    missing = adhoc.layer_counts_at(spark, f"{scratch_dir}/none", f"{scratch_dir}/none", f"{scratch_dir}/none").collect()
    assert all(x.rows == 0 for x in missing)
