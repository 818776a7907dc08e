"""File counts that follow data size, value profiles and version histories."""

from collections import defaultdict

import pytest

from orderlake.operators.merges import version_history
from orderlake.plans import lakehouse, reports, warehouse
from orderlake.schemas import SILVER_SCHEMA
from orderlake.sources.sized import data_files, file_plan, write_sized


def test_file_plan():
    plan, tasks = file_plan([("a", 10), ("b", 50), ("c", 60), ("d", 260), ("e", 140), ("f", 0)], 100)
    assert plan == [("a", 0, 1), ("b", 0, 1), ("c", 1, 1), ("d", 2, 3), ("e", 5, 1), ("f", 6, 1)] and tasks == 7
    assert file_plan([], 100) == ([], 1)


@pytest.mark.parametrize("tasks", [1, 7])
def test_files_follow_the_size(spark, scratch_dir, tasks):
    rows = spark.range(60_000).selectExpr("id", "if(id % 10 = 0, null, id % 3 % 2) as part", "sha2(string(id), 256) as text").repartition(tasks)
    for number in range(2):  # the second run replaces the first
        write_sized(rows, f"{scratch_dir}/t", rows.schema, ("part",), 400_000)
    sizes = defaultdict(list)
    for file in data_files(spark, f"{scratch_dir}/t").collect():
        sizes[file.path.split("/")[-2]].append(file.length)
    assert len(sizes) == 3 and sum(map(len, sizes.values())) > 4
    for folder in sizes.values():
        assert len(folder) == 1 or (sum(folder) / len(folder) >= 200_000 and max(folder) <= 800_000)
    stored = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/t")
    assert stored.count() == 60_000 and stored.select(*rows.columns).exceptAll(rows).count() == 0


def test_sized_lake(spark, odd_dir, scratch_dir):
    bronze = lakehouse.bronze(spark, odd_dir)
    found = {r.table_name: r for r in lakehouse.store_sized_lake(spark, bronze, scratch_dir).collect()}
    assert len(found) == 6 and all(r.files == r.folders for r in found.values())
    silver = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/silver")
    expected = lakehouse.silver_frame(spark, odd_dir)
    assert silver.count() == expected.count() == found["silver_partitioned"].rows and silver.exceptAll(expected).count() == 0
    empty = lakehouse.store_sized_lake(spark, bronze.where("false"), f"{scratch_dir}/empty").collect()
    assert all(r.rows == r.folders == 0 and r.files <= 1 for r in empty)


def test_versions_join_up(spark, sf_small):
    rows = [("p", 1, "a", float("nan")), ("p", 2, "a", float("nan")), ("p", 4, "b", 1.0), ("p", 7, "a", None), ("q", 3, None, None)]
    loads = spark.createDataFrame(rows, "id string, load_no long, name string, price double")
    found = sorted(tuple(r)[:3] for r in version_history(loads, "id", ["name", "price"]).collect())
    assert found == [("p", 1, 4), ("p", 4, 7), ("p", 7, None), ("q", 3, None)]
    current = warehouse.product_history(spark, sf_small).where("to_load is null").drop("from_load", "to_load")
    latest = warehouse.merge_product_loads(spark, sf_small)
    assert current.count() == latest.count() and current.exceptAll(latest).count() == 0


def test_profile_matches_a_plain_count(spark, odd_dir):
    dates = {r.date_key: r.rows for r in reports.bronze_date_partitions(spark, odd_dir).collect()}
    found = reports.profile_bronze_days(spark, odd_dir).collect()
    assert len(found) == 14 * len(dates) and all(r.rows == dates[r.date_key] for r in found)
    bronze = lakehouse.bronze(spark, odd_dir)
    for field in ("status", "quantity", "unit_price", "product_name"):
        mine = [r for r in found if r.field == field]
        assert sum(r.new_values for r in mine) == bronze.where(f"{field} is not null").select(field).distinct().count()
        assert sum(r.nulls for r in mine) == bronze.where(f"{field} is null").count()
