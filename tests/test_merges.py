from datetime import date, datetime

from orderlake.operators import merges


def test_merge_by_version_prefers_greater_version_then_later_load(spark):
    loads = spark.createDataFrame(
        [
            (1, "s1", "old", datetime(2026, 1, 2)),
            (2, "s1", "older version", datetime(2026, 1, 1)),
            (1, "s2", "first", datetime(2026, 1, 1)),
            (2, "s2", "equal, later load", datetime(2026, 1, 1)),
            (1, "s3", "existing", datetime(2026, 1, 1)),
            (2, "s3", "newer", datetime(2026, 1, 5)),
        ],
        "load_no long, seller_id string, seller_name string, registered_at timestamp_ntz",
    )
    got = {r.seller_id: r.seller_name for r in merges.merge_by_version(loads, ["seller_id"], "registered_at").collect()}
    assert got == {"s1": "old", "s2": "equal, later load", "s3": "newer"}


def test_merge_last_load(spark):
    loads = spark.createDataFrame(
        [(1, "p1", 10.0), (3, "p1", 12.0), (2, "p1", 11.0), (1, "p2", 5.0)], "load_no long, product_id string, base_price double"
    )
    got = {r.product_id: r.base_price for r in merges.merge_last_load(loads, ["product_id"]).collect()}
    assert got == {"p1": 12.0, "p2": 5.0}


def test_merge_additive_halves_equal_whole_and_zero_groups_vanish(spark):
    schema = "load_no long, date date, seller_id string, category string, total_orders long, total_gmv double, cancelled_orders long"
    d = date(2026, 4, 13)
    rows = [
        (1, d, "s1", "Books", 2, 10.1, 1),
        (2, d, "s1", "Books", 1, 0.2, 0),
        (1, d, "s2", "Books", 1, 5.0, 0),
        (2, d, "s2", "Books", -1, -5.0, 0),
        (2, d, "s1", "Sports", 1, 0.7, 0),
    ]
    df = spark.createDataFrame(rows, schema)
    keys, counts, amounts = ["date", "seller_id", "category"], ["total_orders", "cancelled_orders"], ["total_gmv"]
    whole = merges.merge_additive(df, keys, counts, amounts)
    got = {(r.seller_id, r.category): (r.total_orders, r.total_gmv, r.cancelled_orders) for r in whole.collect()}
    assert got == {("s1", "Books"): (3, 10.3, 1), ("s1", "Sports"): (1, 0.7, 0)}
    first = merges.merge_additive(df.where("load_no = 1"), keys, counts, amounts)
    second = df.where("load_no = 2").drop("load_no")
    again = merges.merge_additive(first.unionByName(second), keys, counts, amounts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))
    coarse = merges.merge_additive(df, ["date", "seller_id"], counts, amounts).collect()
    assert {(r.seller_id, r.total_orders, r.total_gmv) for r in coarse} == {("s1", 4, 11.0)}


def test_load_history_counts_changes_between_consecutive_loads(spark):
    loads = spark.createDataFrame(
        [(1, "s1", "A", "Pune"), (2, "s1", "A", "Agra"), (4, "s1", "B", "Agra"), (3, "s2", "C", "Goa")],
        "load_no long, seller_id string, seller_name string, city string",
    )
    got = {r.seller_id: (r.loads, r.seller_name_changes, r.city_changes)
           for r in merges.load_change_history(loads, "seller_id", ["seller_name", "city"]).collect()}
    assert got == {"s1": (3, 1, 1), "s2": (1, 0, 0)}


def test_load_corrections(spark):
    schema = "load_no long, total_orders long, total_gmv double, cancelled_orders long"
    loads = spark.createDataFrame([(1, 2, 10.1, 0), (2, -2, -10.1, 0), (2, 1, 0.2, 0)], schema)
    got = {r.load_no: (r.rows, r.correction_rows, r.net_orders, r.net_gmv) for r in merges.load_corrections(loads).collect()}
    assert got == {1: (1, 0, 2, 10.1), 2: (2, 1, -1, -9.9)}


def test_seller_history_against_brute_force(spark, sf_mid):
    from orderlake.plans.warehouse import seller_load_history

    got = {r.seller_id: (r.loads, r.seller_name_changes, r.city_changes, r.category_changes)
           for r in seller_load_history(spark, sf_mid).collect()}
    pdf = spark.read.parquet(f"{sf_mid}/seller_loads.parquet").toPandas().sort_values(["seller_id", "load_no"])
    want = {}
    for sid, grp in pdf.groupby("seller_id"):
        changes = [int((grp[c] != grp[c].shift()).iloc[1:].sum()) for c in ["seller_name", "city", "category"]]
        want[sid] = (len(grp), *changes)
    assert got == want
