"""Repair of rejected events, and events at the limits of what columns hold.  All events are made up for the tests."""

import json
from datetime import datetime
from orderlake.operators import adhoc, contract, merges
from orderlake.plans import messages
from orderlake.schemas import EVENT_COLUMNS
from orderlake.sources.lake import Lake

GOOD = {
    "order_id": "o", "buyer_id": "b", "seller_id": "s", "seller_name": "Sita \"S\"", "seller_city": "Pune", "product_id": "p", "product_name": "Lamp é",
    "category": "Home & Kitchen", "quantity": 2, "unit_price": 10.5, "total_amount": 21.0, "status": "CREATED", "buyer_city": "Delhi", "event_ts": "2026-04-13T10:00:00",
}


def records(spark, events):
    rows = [(None, (e if isinstance(e, str) else json.dumps(e)).encode() if e is not None else None, "t", 0, n, datetime(2026, 4, 14, 1), 0) for n, e in enumerate(events)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_repair_changes_only_form(spark, scratch_dir):
    cases = [
        (GOOD, None),  # valid from the start
        (GOOD | {"coupon": "X", "channel": None}, {}),
        (GOOD | {"seller_name": None, "buyer_city": None}, {"seller_name": None, "buyer_city": None}),
        (GOOD | {"category": "  home & kitchen ", "status": "created"}, {}),
        (GOOD | {"quantity": "3", "unit_price": "1e2", "total_amount": "-0.5"}, None),  # the amount is below its minimum
        (GOOD | {"quantity": "3", "unit_price": "1e2"}, {"quantity": 3, "unit_price": 100.0}),
        (GOOD | {"quantity": " 3"}, None),
        (GOOD | {"quantity": "3000000000"}, None),
        (GOOD | {"order_id": None}, None),
        ({k: v for k, v in GOOD.items() if k != "status"}, None),
        (GOOD | {"category": "Toys"}, None),
        ("[1]", None), ("{", None), (None, None),
    ]
    rows = records(spark, [e for e, _ in cases])
    lake = Lake.open(spark, f"{scratch_dir}/lake")
    for _ in range(2):  # a rerun adds nothing
        lake = messages.repair_letters(lake, rows)
        found = {r.offset: r for r in lake.table("bronze", messages.REPAIRED_SCHEMA).collect()}
        assert lake.table("bronze", messages.REPAIRED_SCHEMA).count() == len(found)
        assert {n: {c: found[n][c] for c in EVENT_COLUMNS} for n in found} == {n: GOOD | new for n, (_, new) in enumerate(cases) if new is not None}
    assert str(found[1].date) == "2026-04-13" and found[1].ingested_at.startswith("2026-04-14T01:00:00")
    letters = {r.offset: r for r in lake.table("dead_letters", messages.LETTER_SCHEMA).collect()}
    assert set(letters) == {n for n, (_, new) in enumerate(cases) if new is None and n}
    assert [(e.path, e.rule) for e in letters[4].errors] == [("$.total_amount", "minimum")]
    assert letters[11].raw_value == "[1]" and letters[13].raw_value is None


def test_huge_whole_numbers_are_integers(spark):
    rows = records(spark, ['{"quantity": 1' + "0" * 41 + "}", '{"quantity": 2.0}', '{"quantity": 2.5}', '{"quantity": 1.5e300}'])
    errors = contract.check_types(rows).where("path = '$.quantity'")
    assert [r.offset for r in errors.collect()] == [2]


def test_additive_loads_keep_nan(spark):
    loads = spark.createDataFrame([("a", 1, 2.0), ("a", 1, float("nan")), ("b", 1, 2.0), ("b", -1, -2.0), ("c", 0, float("nan"))], "k string, n long, amount double")
    assert sorted(str(tuple(r)) for r in merges.merge_additive(loads, ["k"], ["n"], ["amount"]).collect()) == ["('a', 2, nan)", "('c', 0, nan)"]


def test_text_that_is_no_query_by_itself_is_refused(spark):
    for text in ("SELECT 1 AS x), b AS (SELECT 2 AS y", "SELECT 1 AS x; SELECT 2 AS y", "CREATE TABLE made_up (x INT)"):
        assert adhoc.query_gold(spark, text).error, text
    answer = adhoc.query_gold(spark, "-- one\nWITH a AS (SELECT 1 AS x) SELECT * FROM a;")
    assert answer.error is None and answer.result.collect()[0].x == 1
