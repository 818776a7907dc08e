from datetime import date

from orderlake.sources.tables import scan_bronze, scan_merged, scan_table, write_bronze


def test_bronze_append_and_scan(spark, scratch_dir):
    schema = "order_id string, event_ts string, ingested_at string, date date"
    first = spark.createDataFrame([("o1", "2026-04-13T10:00:00", "x", date(2026, 4, 13))], schema)
    second = spark.createDataFrame([("o2", "junk", "x", date(2026, 4, 14))], schema)
    write_bronze(first, scratch_dir + "/bronze")
    write_bronze(second, scratch_dir + "/bronze")
    write_bronze(spark.createDataFrame([], schema), scratch_dir + "/bronze")
    got = {(r.order_id, str(r.date)) for r in scan_bronze(spark, scratch_dir + "/bronze").collect()}
    assert got == {("o1", "2026-04-13"), ("o2", "2026-04-14")}


def test_merged_scan_aligns_by_name(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(scratch_dir + "/v1")
    spark.createDataFrame([(2, 2.5)], "id long, price double").write.parquet(scratch_dir + "/v2")
    rows = sorted(map(tuple, scan_merged(spark, [scratch_dir + "/v1", scratch_dir + "/v2"], "id long, name string, price double").collect()), key=str)
    assert rows == [(1, "a", None), (2, None, 2.5)]


def test_missing_table_reads_empty(spark, scratch_dir):
    assert scan_table(spark, scratch_dir + "/never", "id long").count() == 0
