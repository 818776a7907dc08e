"""Hand-worked Bronze -> Silver -> Gold cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators import gold, reports, silver
from orderlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

BASE = {
    "order_id": None, "buyer_id": "b1", "seller_id": "s1", "seller_name": "Shop One", "seller_city": "Pune",
    "product_id": "p1", "product_name": "Kettle", "category": "Sports", "quantity": 1, "unit_price": 10.0,
    "total_amount": 10.0, "status": "CONFIRMED", "buyer_city": "Agra", "event_ts": "2026-04-13T10:00:00",
    "ingested_at": "2026-04-14T00:00:00+00:00", "date": "2026-04-13",
}


def row(**over):
    r = dict(BASE)
    r.update(over)
    return tuple(r[c] for c in BRONZE_COLUMNS)


def cases():
    return [
        row(order_id="o1", status="CREATED", event_ts="2026-04-13T09:00:00"),
        row(order_id="o1", status="CANCELLED", event_ts="2026-04-13T11:00:00"),
        row(order_id="o1", status="CANCELLED", event_ts="2026-04-13T11:00:00"),
        row(order_id=None),
        row(order_id=None, buyer_id="b2"),
        row(order_id="o2", seller_id=None),
        row(order_id="o3", total_amount=0.0),
        row(order_id="o4", total_amount=None),
        row(order_id="o5", seller_name=None, seller_city=None, product_name=None, category=None, quantity=None,
            unit_price=None, status=None, buyer_city=None),
        row(order_id="o6", event_ts="2026-04-13T08:00:00"),
        row(order_id="o6", total_amount=-5.0, event_ts="2026-04-13T11:30:00"),
        row(order_id="o7", total_amount=25.5, event_ts="2026-04-14T00:00:00", date="2026-04-14"),
    ]


@pytest.fixture()
def bronze(spark):
    return spark.createDataFrame(cases(), BRONZE_SCHEMA)


def test_dedup_counts(bronze):
    s = reports.dedup_stats(bronze).first()
    assert (s.bronze_rows, s.deduped_rows, s.duplicates_removed) == (12, 8, 4)


def test_silver_rows_and_flags(bronze):
    s = silver.build_silver(bronze)
    rows = {r.order_id: r for r in s.collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4", "o5", "o6", "o7"]
    assert {k for k, r in rows.items() if r.dq_flag == "BAD"} == {"o2", "o3", "o6"}
    assert rows["o1"].status == "CANCELLED" and rows["o1"].is_cancelled
    assert rows["o4"].dq_flag == "GOOD" and rows["o4"].total_amount == 0.0
    o5 = rows["o5"]
    assert (o5.seller_name, o5.seller_city, o5.product_name, o5.category, o5.quantity, o5.unit_price,
            o5.status, o5.buyer_city, o5.is_cancelled) == (
        "Unknown", "Unknown", "Unknown", "Uncategorized", 1, 0.0, "UNKNOWN", "Unknown", False)
    assert rows["o6"].total_amount == -5.0
    assert rows["o7"].order_hour == 0 and rows["o7"].order_date == date(2026, 4, 14)
    assert reports.silver_summary(s).first().total_gmv == 50.5


def test_bad_reasons(bronze):
    bad = {r.order_id: r.reasons for r in silver.bad_order_rows(silver.silver_with_reasons(bronze)).collect()}
    assert bad == {"o2": ["null_seller_id"], "o3": ["non_positive_total"], "o6": ["non_positive_total"]}


def test_gold_tables(bronze):
    s = silver.build_silver(bronze)
    fact = gold.fact_orders(s)
    assert sorted(r.order_id for r in fact.collect()) == ["o1", "o4", "o5", "o7"]
    assert reports.reconcile_gold(fact, gold.agg_seller_daily(s)).first().fact_gmv == 45.5
    sellers = {r.seller_id: r for r in gold.dim_seller(s).collect()}
    assert set(sellers) == {"s1", None}
    assert sellers["s1"].category == "Sports" and sellers["s1"].registered_at == datetime(2026, 4, 13, 10, 0)
    products = gold.dim_product(s).collect()
    assert [(p.product_id, p.base_price) for p in products] == [("p1", 8.57)]
    rollup = {(r.date, r.category): (r.total_orders, r.total_gmv, r.cancelled_orders)
              for r in gold.agg_seller_daily(s).collect()}
    assert rollup == {
        (date(2026, 4, 13), "Sports"): (2, 10.0, 1),
        (date(2026, 4, 13), "Uncategorized"): (1, 10.0, 0),
        (date(2026, 4, 14), "Sports"): (1, 25.5, 0),
    }


def test_tie_goes_to_later_arrival_in_any_order(spark):
    a = row(order_id="t1", status="CREATED", ingested_at="2026-04-13T10:00:01+00:00")
    b = row(order_id="t1", status="DELIVERED", ingested_at="2026-04-13T10:00:02+00:00")
    for order in ([a, b], [b, a]):
        got = silver.build_silver(spark.createDataFrame(order, BRONZE_SCHEMA)).first()
        assert got.status == "DELIVERED"


def test_unparseable_time_loses_and_is_bad(spark):
    a = row(order_id="u1", status="CREATED", event_ts="2026-04-13T10:00:00")
    b = row(order_id="u1", status="DELIVERED", event_ts="junk", ingested_at="2026-05-01T00:00:00+00:00")
    got = silver.build_silver(spark.createDataFrame([b, a], BRONZE_SCHEMA)).first()
    assert got.status == "CREATED" and got.dq_flag == "GOOD"
    only_bad = silver.build_silver(spark.createDataFrame([b], BRONZE_SCHEMA)).first()
    assert only_bad.dq_flag == "BAD" and only_bad.event_ts is None


def test_exact_rounding(spark):
    df = spark.createDataFrame([("c", 1.005), ("c", 0.0)], "category string, total_amount double")
    assert reports.gmv_by_category(df).first().gmv == 1.01
    neg = spark.createDataFrame([("c", -1.005)], "category string, total_amount double")
    assert reports.gmv_by_category(neg).first().gmv == -1.01


def test_invariants_on_tables(spark, sf_mid):
    from orderlake.plans.lakehouse import silver_frame

    s = silver_frame(spark, sf_mid)
    assert s.groupBy("order_id").count().where("count > 1").count() == 0
    fact = gold.fact_orders(s)
    rollup = gold.agg_seller_daily(s)
    r = reports.reconcile_gold(fact, rollup).first()
    assert r.consistent
    assert r.fact_rows == s.where(F.col("dq_flag") == "GOOD").count()


def test_replay_and_reorder_change_nothing(spark, sf_small):
    from orderlake.plans.lakehouse import bronze as read_bronze

    b = read_bronze(spark, sf_small)
    once = silver.build_silver(b).collect()
    twice = silver.build_silver(b.unionByName(b).orderBy(F.rand(7))).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_approximate_counts_within_five_percent(spark, sf_mid):
    from orderlake.plans.lakehouse import silver_frame

    s = silver_frame(spark, sf_mid)
    approx = reports.approx_silver_summary(s).first()
    exact = s.agg(*[F.count_distinct(c).alias(c) for c in ["order_id", "seller_id", "buyer_id"]]).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e
    per_seller = reports.approx_distinct_buyers_by_seller(gold.fact_orders(s)).join(
        gold.fact_orders(s).groupBy("seller_id").agg(F.count_distinct("buyer_id").alias("exact")), "seller_id"
    )
    assert per_seller.where(F.abs(F.col("buyers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_quantiles_are_values_near_their_rank(spark, sf_mid):
    from orderlake.plans.lakehouse import fact_frame

    fact = fact_frame(spark, sf_mid)
    got = {r.category: r for r in reports.approx_order_value_quantiles(fact).collect()}
    pdf = fact.select("category", "total_amount").toPandas()
    for cat, grp in pdf.groupby("category"):
        values = sorted(grp.total_amount.dropna())
        n = len(values)
        for q, v in [(0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_previews_are_sub_multisets(spark, odd_dir):
    from collections import Counter

    from orderlake.plans import lakehouse
    from orderlake.plans import reports as report_jobs

    for job, full in [
        (report_jobs.preview_bronze, lakehouse.bronze(spark, odd_dir)),
        (report_jobs.preview_silver, lakehouse.silver_frame(spark, odd_dir)),
        (report_jobs.preview_fact, lakehouse.fact_frame(spark, odd_dir)),
    ]:
        rows = job(spark, odd_dir).collect()
        assert len(rows) == min(10, full.count())
        everything = Counter(map(lambda r: repr(tuple(r)), full.collect()))
        assert not Counter(map(lambda r: repr(tuple(r)), rows)) - everything


def test_full_tie_goes_to_greatest_remaining_values(spark):
    # same order, same instants: the row greatest column by column (table order) wins; null ranks lowest
    a = row(order_id="g1", quantity=None, total_amount=40.0)
    b = row(order_id="g1", quantity=4, total_amount=40.0)
    c = row(order_id="g2", seller_name="Shop One", total_amount=0.0)
    d = row(order_id="g2", seller_name="shop one", total_amount=12.0)
    e = row(order_id="g3", event_ts="2026-04-13T15:30:00+05:30")
    f = row(order_id="g3", event_ts="2026-04-13T10:00:00")
    for rows in ([a, b, c, d, e, f], [f, e, d, c, b, a]):
        got = {r.order_id: r for r in silver.dedup_latest_orders(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
        assert got["g1"].quantity == 4
        assert got["g2"].seller_name == "shop one" and got["g2"].total_amount == 12.0
        assert got["g3"].event_ts == "2026-04-13T15:30:00+05:30"


def test_variant_reports_match_brute_force(spark, odd_dir):
    from orderlake.plans import lakehouse
    from orderlake.schemas import CATEGORIES, STATUSES

    s = lakehouse.silver_frame(spark, odd_dir)
    got = {(r.seller_id, r.seller_name): (r.rows, r.variants) for r in reports.seller_name_variants(s).collect()}
    pdf = s.select("seller_id", "seller_name").toPandas().dropna(subset=["seller_id"])
    counts = pdf.groupby(["seller_id", "seller_name"]).size()
    variants = counts.groupby(level=0).size()
    want = {k: (int(n), int(variants[k[0]])) for k, n in counts.items() if variants[k[0]] > 1}
    assert got == want

    b = lakehouse.bronze(spark, odd_dir)
    got = {(r.field, r.text): (r.canonical, r.rows) for r in reports.text_variants(b).collect()}
    raw = b.select("category", "status").toPandas()
    want = {}
    for field, allowed in [("category", CATEGORIES), ("status", STATUSES)]:
        lookup = {a.lower(): a for a in allowed}
        for text, n in raw[field].dropna().value_counts().items():
            canon = lookup.get(text.strip(" \t\n\x0b\x0c\r").lower())
            if canon is not None and canon != text:
                want[(field, text)] = (canon, int(n))
    assert got == want


def test_late_arrival_impact_matches_brute_force(spark, odd_dir):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlake.plans import lakehouse

    s = lakehouse.silver_frame(spark, odd_dir)
    got = {r.order_date: (r.orders, r.late_orders, r.late_gmv) for r in reports.late_arrival_impact(s).collect()}
    want = {}
    for r in s.select("order_date", "event_ts", "ingested_at", "total_amount").collect():
        orders, late, gmv = want.get(r.order_date, (0, 0, None))
        is_late = r.event_ts is not None and r.ingested_at is not None and (
            (r.ingested_at - r.event_ts).total_seconds() > 86_400
        )
        if is_late:
            gmv = (gmv or Decimal(0)) + Decimal(repr(r.total_amount))
        want[r.order_date] = (orders + 1, late + int(is_late), gmv)
    want = {k: (o, n, None if g is None else float(g.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
            for k, (o, n, g) in want.items()}
    assert got == want


def test_seller_city_share_matches_brute_force(spark, sf_mid):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlake.plans import lakehouse

    s = lakehouse.silver_frame(spark, sf_mid)
    rollup, sellers = gold.agg_seller_daily(s), gold.dim_seller(s)
    got = {(r.month, r.city): (r.orders, r.gmv, r.share) for r in reports.seller_city_gmv_share(rollup, sellers).collect()}
    city = {r.seller_id: r.city for r in sellers.collect() if r.seller_id is not None}
    sums, orders = {}, {}
    for r in rollup.collect():
        if r.date is None:
            continue
        key = (r.date.year * 100 + r.date.month, city.get(r.seller_id))
        sums[key] = sums.get(key, Decimal(0)) + Decimal(repr(r.total_gmv))
        orders[key] = orders.get(key, 0) + r.total_orders
    month_sum = {}
    for (m, _), v in sums.items():
        month_sum[m] = month_sum.get(m, Decimal(0)) + v
    assert set(got) == set(sums)
    for key, v in sums.items():
        o, gmv, share = got[key]
        assert o == orders[key]
        assert gmv == float(v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert abs(share - float(v / month_sum[key[0]])) < 1e-12


def test_rebuild_moves_an_order_and_drops_emptied_partitions(spark, scratch_dir):
    import glob

    from orderlake.plans.lakehouse import build_silver_tables
    from orderlake.schemas import SILVER_SCHEMA

    before = spark.createDataFrame([row(order_id="m1", event_ts="2026-04-13T10:00:00")], BRONZE_SCHEMA)
    build_silver_tables(spark, before, scratch_dir)
    assert glob.glob(f"{scratch_dir}/partitioned/order_date=2026-04-13")
    moved = spark.createDataFrame(
        [row(order_id="m1", event_ts="2026-04-13T10:00:00"),
         row(order_id="m1", event_ts="2026-04-15T09:00:00", ingested_at="2026-04-15T09:00:01+00:00")],
        BRONZE_SCHEMA,
    )
    build_silver_tables(spark, moved, scratch_dir)
    part = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/partitioned").collect()
    assert [(r.order_id, str(r.order_date)) for r in part] == [("m1", "2026-04-15")]
    assert not glob.glob(f"{scratch_dir}/partitioned/order_date=2026-04-13")


def test_partitioned_copy_keeps_empty_and_missing_categories_and_counts_match(spark, scratch_dir):
    from orderlake.operators.reports import dedup_stats
    from orderlake.plans.lakehouse import build_silver_tables
    from orderlake.schemas import SILVER_SCHEMA

    rows = [row(order_id="e", category=""), row(order_id="n", category=None), row(order_id="b", category="Books"), row(order_id="b", category="Books"), row(order_id=None), row(order_id=None)]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    stats = build_silver_tables(spark, bronze, scratch_dir)
    flat, parted = ({r.order_id: r.category for r in spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/{name}").collect()} for name in ("orders", "partitioned"))
    assert flat == parted and parted["e"] == "" and parted["b"] == "Books"
    counted = dedup_stats(bronze).first()
    assert (stats["bronze_rows"], stats["deduped_rows"]) == (counted.bronze_rows, counted.deduped_rows) == (6, 4)
