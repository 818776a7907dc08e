"""The event contract on hand-made events (all values made up for the test)."""

import json

import pytest

from orderlake.operators import contract

GOOD = {
    "order_id": "ord-7714", "buyer_id": "lena-3", "seller_id": "kiosk-12", "product_id": "lamp-40",
    "product_name": "Reading lamp", "category": "Books", "quantity": 3, "unit_price": 12.25,
    "total_amount": 36.75, "status": "CREATED", "event_ts": "2026-02-27T18:45:09",
}
BAD = {"order_id": "", "product_id": "mug-9", "unit_price": -4.5, "category": "Garden"}


def variant(**over):
    e = dict(GOOD)
    e.update(over)
    return json.dumps(e)


def errors_of(spark, values, check_format=False):
    rows = [(None if v is None else bytearray(v.encode("utf-8")), 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long")
    out = contract.validate_messages(df, check_format).orderBy("offset").collect()
    return [sorted((e.path, e.rule) for e in r.errors) for r in out]


def test_good_and_bad_samples(spark):
    good, bad = errors_of(spark, [json.dumps(GOOD), json.dumps(BAD)])
    assert good == []
    assert len(bad) == 9
    assert bad.count(("$", "required")) == 6
    assert ("$.order_id", "minLength") in bad and ("$.unit_price", "minimum") in bad and ("$.category", "enum") in bad


@pytest.mark.parametrize(
    "value, expected",
    [
        (variant(quantity=2.0), []),
        (variant(total_amount=0), []),
        (json.dumps({k: v for k, v in GOOD.items() if k != "product_name"}), []),
        (variant(quantity="2"), [("$.quantity", "type")]),
        (variant(quantity=True), [("$.quantity", "type")]),
        (variant(quantity=2.5), [("$.quantity", "type")]),
        (variant(quantity=0.5), [("$.quantity", "minimum"), ("$.quantity", "type")]),
        (variant(seller_name=None), [("$.seller_name", "type")]),
        (variant(order_id=7), [("$.order_id", "type")]),
        (variant(status=None), [("$.status", "enum"), ("$.status", "type")]),
        (variant(category="books"), [("$.category", "enum")]),
        (variant(coupon="X", channel="app"), [("$", "additionalProperties")]),
        (variant(event_ts="junk"), []),
        ("[1]", [("$", "type")]),
        ("{oops", [("$", "malformed")]),
        ('{"order_id": "a", "order_id": "b"}', [("$", "malformed")]),
        ('{"quantity": NaN}', [("$", "malformed")]),
        ("", [("$", "malformed")]),
        (None, [("$", "malformed")]),
    ],
)
def test_rule_variations(spark, value, expected):
    assert errors_of(spark, [value])[0] == sorted(expected)


def test_datetime_format_is_opt_in(spark):
    values = [variant(event_ts="junk"), variant(event_ts="2026-04-13 10:00:00"), variant(event_ts="2026-04-13t10:00:00z")]
    assert errors_of(spark, values, check_format=True) == [[("$.event_ts", "format")], [("$.event_ts", "format")], []]


def test_summary_and_labels(spark):
    rows = [(bytearray(v.encode()), 0, i) for i, v in enumerate([json.dumps(GOOD), json.dumps(BAD), "[1]"])]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long")
    s = contract.validation_summary(contract.validate_messages(df)).first()
    assert (s.total, s.valid, s.invalid) == (3, 1, 2)
    labels = {r.order_id for r in contract.validation_errors(df).collect()}
    assert labels == {"", "N/A"}
    extra = contract.check_no_extra_fields(
        spark.createDataFrame([(bytearray(variant(zeta=1, alpha=2).encode()), 0, 0)], "value binary, partition int, offset long")
    ).first()
    assert extra.extra_keys == ["alpha", "zeta"]


def test_validity_flag_agrees_with_errors(spark, odd_dir):
    from orderlake.plans.messages import messages

    m = messages(spark, odd_dir)
    full = contract.validate_messages(m).select("partition", "offset", "valid")
    quick = contract.validity(m)
    assert full.exceptAll(quick).count() == 0 and quick.exceptAll(full).count() == 0
    _, rejected = contract.split_valid(m)
    assert rejected.count() == full.where("NOT valid").count()
    assert rejected.where("size(errors) = 0").count() == 0


@pytest.mark.parametrize("rest", [" junk", "}", "]x", ",{}", "{}", ', "w": 1'])
def test_text_after_the_object_is_malformed(spark, rest):
    assert errors_of(spark, [json.dumps(GOOD) + rest]) == [[("$", "malformed")]]


def test_values_just_under_a_minimum(spark):
    found = errors_of(spark, [variant(unit_price=-1e-12), json.dumps(GOOD).replace("12.25", "-0.000000000001"), variant(quantity=1)])
    assert found == [[("$.unit_price", "minimum")], [("$.unit_price", "minimum")], []]


def test_a_time_with_a_trailing_newline_is_not_a_date_time(spark):
    assert errors_of(spark, [variant(event_ts="2026-02-27T18:45:09\n")], True) == [[("$.event_ts", "format")]]


def test_rejected_records_keep_their_raw_text(spark):
    df = spark.createDataFrame([(bytearray(b"\xff{oops"), 0, 0)], "value binary, partition int, offset long")
    _, rejected = contract.split_valid(df)
    assert rejected.first().event is not None
