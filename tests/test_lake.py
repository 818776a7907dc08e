"""The stored lake: manifests, tables kept as changes, and reports that read them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.plans import adhoc, lakehouse
from orderlake.schemas import GOLD_SCHEMAS
from orderlake.sources.lake import Lake, LakeConflict, _hadoop

PAIR = StructType().add("k", "string").add("v", "long").add("note", "string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_keep_the_tables_they_opened(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    empty = Lake.open(spark, root)
    assert empty.table("pairs", PAIR).collect() == []
    for value in (1, 2):
        lake = Lake.open(spark, root)
        folder = lake.new_folder("pairs")
        spark.createDataFrame([("a", value, None)], PAIR).write.parquet(f"{root}/{folder}")
        assert Lake.open(spark, root).number == value - 1  # nothing shows before the commit
        lake.commit({"pairs": [folder]}, run=value)
        if value == 1:
            opened = Lake.open(spark, root)
    assert [opened.table("pairs", PAIR).first().v, Lake.open(spark, root).table("pairs", PAIR).first().v] == [1, 2]
    assert Lake.open(spark, root).notes == {"run": 2}
    with pytest.raises(LakeConflict):
        opened.commit({"pairs": []})


def test_a_manifest_cut_off_while_written_is_passed_over(spark, scratch_dir):
    lake = Lake.open(spark, f"{scratch_dir}/lake").commit({}, run=1)
    files, path = _hadoop(spark, Lake._manifest(lake.root, 2))
    stream = files.create(path)
    stream.write(bytearray(b'{"tables": {'))
    stream.close()
    assert Lake.open(spark, lake.root).notes == {"run": 1}
    Lake.open(spark, lake.root).commit({}, run=3)
    assert Lake.open(spark, lake.root).notes == {"run": 3}


def test_a_missing_file_of_a_stored_table_is_an_error(spark, scratch_dir):
    lake = Lake.open(spark, f"{scratch_dir}/lake").commit({"pairs": ["pairs/set=gone"]})
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        lake.table("pairs", PAIR).collect()


def test_reports_follow_a_rebuild(spark, sf_small, scratch_dir):
    data = f"{scratch_dir}/data"
    bronze = lakehouse.bronze(spark, sf_small)
    bronze.where("ingested_at < '2026-03-01'").write.parquet(f"{data}/bronze_orders.parquet")
    first = _rows(adhoc.dashboard_from_stored_gold(spark, data))
    number = lakehouse.stored_lake(spark, data).number
    assert _rows(adhoc.dashboard_from_stored_gold(spark, data)) == first
    assert lakehouse.stored_lake(spark, data).number == number  # opened, not built again
    bronze.where("ingested_at >= '2026-03-01'").write.mode("append").parquet(f"{data}/bronze_orders.parquet")
    assert _rows(adhoc.dashboard_from_stored_gold(spark, data)) == _rows(adhoc.dashboard_from_stored_gold(spark, sf_small)) != first


def test_dashboard_charts(spark, odd_dir):
    rows = adhoc.dashboard_from_stored_gold(spark, odd_dir).collect()
    charts = {c: [(r.label, r.value) for r in sorted(rows, key=lambda r: r.position) if r.chart == c] for c in {r.chart for r in rows}}
    fact = lakehouse.fact_frame(spark, odd_dir)
    for chart, column in (("orders_by_category", "category"), ("status_distribution", "status")):
        counts = [(r[0], float(r[1])) for r in fact.groupBy(column).count().collect()]
        assert charts[chart] == sorted(counts, key=lambda x: (-x[1], x[0]))
    gmv = {r[0]: r[1] for r in fact.groupBy("category").agg(F.sum("total_amount")).collect()}
    assert {k: v for k, v in charts["gmv_by_category"]} == pytest.approx(gmv, abs=0.01, nan_ok=True)
    assert len(charts["top_sellers"]) <= 10 and len(rows) == sum(map(len, charts.values()))


def test_an_unbuilt_lake_has_no_bars(spark, scratch_dir):
    from orderlake.operators import reports

    lake = Lake.open(spark, f"{scratch_dir}/none")
    tables = [lake.table(name, GOLD_SCHEMAS[name]) for name in ("fact_orders", "agg_seller_daily")]
    assert reports.dashboard_charts(*tables).collect() == []


def test_compaction_keeps_rows_and_runs_once(spark, sf_small, scratch_dir):
    from orderlake.operators.reports import landing_date
    from orderlake.schemas import BRONZE_SCHEMA
    from orderlake.sources.compaction import add_load, compact, partition_files

    schema = StructType([*BRONZE_SCHEMA.fields]).add("date_key", "date")
    bronze = lakehouse.bronze(spark, sf_small).withColumn("date_key", landing_date())
    lake = Lake.open(spark, f"{scratch_dir}/lake")
    assert compact(lake, "bronze", schema, "date_key") is lake
    for part in ("ingested_at < '2026-03-01'", "ingested_at >= '2026-03-01' and ingested_at < '2026-03-20'", "ingested_at >= '2026-03-20'"):
        lake = add_load(lake, "bronze", bronze.where(part), "date_key")

    def files(lake):
        return {r.date_key: (r.rows, r.files) for r in partition_files(lake, "bronze", schema, "date_key").groupBy("date_key").sum("rows", "files").toDF("date_key", "rows", "files").collect()}

    rows, before = _rows(bronze), files(lake)
    merged = compact(lake, "bronze", schema, "date_key")
    assert _rows(merged.table("bronze", schema)) == _rows(lake.table("bronze", schema)) == rows
    assert max(n for _, n in before.values()) > 1
    assert files(merged) == {day: (n, 1) for day, (n, _) in before.items()}
    assert compact(merged, "bronze", schema, "date_key") is merged
    single = {f for f in merged.tables["bronze"] if f.count("/") == 2}
    assert len(single) == sum(n == 1 for _, n in before.values())  # partitions of one file stay where they are
    lake = merged.commit({"bronze": lake.tables["bronze"]})  # the small files once more
    small = compact(lake, "bronze", schema, "date_key", target_bytes=12_000)
    after = files(small)
    assert max(n for _, n in after.values()) > 1 and all(after[day][1] <= n for day, (_, n) in before.items())
    assert compact(small, "bronze", schema, "date_key", target_bytes=12_000) is small
    again = compact(add_load(small, "bronze", bronze.limit(1), "date_key"), "bronze", schema, "date_key", target_bytes=12_000)
    assert again.table("bronze", schema).count() == len(rows) + 1


def test_rollup_loads_add_up_to_the_rollup(spark, sf_small, odd_dir, scratch_dir):
    from orderlake.operators import gold, merges, silver
    from orderlake.plans import warehouse

    keys = ["date", "seller_id", "category"]
    for n, folder in enumerate((sf_small, odd_dir)):
        raw, lake = lakehouse.bronze(spark, folder), Lake.open(spark, f"{scratch_dir}/lake{n}")
        bounds = ["", "2026-03-01", "2026-03-20", "9"]
        for low, high in zip(bounds, bounds[1:]):
            lake = warehouse.load_rollup(lake, raw.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high)), low)
            want = gold.agg_seller_daily(silver.build_silver(raw.where(F.col("ingested_at") < high))).where("date is not null")
            loads = lake.table("rollup_loads", GOLD_SCHEMAS["agg_seller_daily"])
            found = merges.merge_additive(loads, keys, ["total_orders", "cancelled_orders"], ["total_gmv"])
            assert _rows(found.select(*want.columns)) == _rows(want)
            assert loads.where("total_orders = 0 and total_gmv = 0 and cancelled_orders = 0").count() == 0
        assert warehouse.load_rollup(lake, raw, "2026-03-20") is lake  # a load is applied once
        assert warehouse.read_rollup_load(warehouse.load_rollup(lake, raw, "all again"), "all again").count() == 0
