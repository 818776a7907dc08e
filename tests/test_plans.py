"""Physical-plan properties the jobs rely on at scale."""

from orderlake.plans import lakehouse, messages, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_path(spark, sf_small):
    for df in [
        lakehouse.silver_frame(spark, sf_small),
        reports.seller_scorecard(spark, sf_small),
        messages.validate_order_messages(spark, sf_small),
        messages.decode_events(spark, sf_small),
    ]:
        p = plan_of(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scan_is_pruned(spark, sf_small):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # Spark shortens schemas otherwise
    try:
        plan = plan_of(reports.orders_by_category(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert [part.split("\n")[0].strip() for part in plan.split("ReadSchema: ")[1:]] == ["struct<category:string>"]


def test_silver_needs_one_shuffle(spark, sf_small):
    p = plan_of(lakehouse.silver_frame(spark, sf_small))
    assert p.count("Exchange hashpartitioning") == 1


def test_written_layouts_prune_partitions(spark, sf_small, scratch_dir):
    import datetime

    from pyspark.sql import functions as F

    from orderlake.operators import warehouse as shapes
    from orderlake.plans.lakehouse import build_silver_tables, bronze
    from orderlake.schemas import SILVER_SCHEMA
    from orderlake.sources.warehouse import write_clustered

    build_silver_tables(spark, bronze(spark, sf_small), scratch_dir)
    part = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/partitioned")
    p = plan_of(part.where(F.col("order_date") == datetime.date(2026, 3, 1)).select("order_id"))
    assert "PartitionFilters: [isnotnull(order_date" in p
    fact = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/orders")
    layout = shapes.clustered_fact(shapes.warehouse_fact(fact.where("dq_flag = 'GOOD'")))
    write_clustered(layout, f"{scratch_dir}/by_month", "month", ["seller_id", "event_ts"])
    by_month = spark.read.parquet(f"{scratch_dir}/by_month")
    p = plan_of(by_month.where((F.col("month") == 202603) & (F.col("seller_id") == "x")))
    assert "PartitionFilters: [isnotnull(month" in p and "PushedFilters: [IsNotNull(seller_id), EqualTo(seller_id,x)]" in p


def test_clustered_files_are_sorted_and_disjoint(spark, sf_small, scratch_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    from orderlake.operators import warehouse as shapes
    from orderlake.plans.lakehouse import fact_frame
    from orderlake.sources.warehouse import write_clustered

    layout = shapes.clustered_fact(shapes.warehouse_fact(fact_frame(spark, sf_small)))
    write_clustered(layout, f"{scratch_dir}/by_month", "month", ["seller_id", "event_ts"])
    months = glob.glob(f"{scratch_dir}/by_month/month=*")
    assert months
    for folder in months:
        ranges = []
        for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            t = pq.read_table(f, columns=["seller_id", "event_ts"]).to_pylist()
            keys = [(r["seller_id"], r["event_ts"]) for r in t]
            assert keys == sorted(keys)
            if keys:
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(f"{scratch_dir}/by_month").count() == layout.count()
