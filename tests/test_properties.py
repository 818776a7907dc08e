"""Property tests: time parsing and exact money against plain Python."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.functions.timeparse import parse_instant

instants = st.datetimes(min_value=datetime(1970, 1, 2), max_value=datetime(2100, 1, 1))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60)
styles = st.sampled_from(["T", " "])


def render(local: datetime, offset_min: int, sep: str, zulu: bool) -> str:
    text = local.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if local.microsecond:
        text += f".{local.microsecond:06d}"
    if zulu and offset_min == 0:
        return text + "Z"
    sign = "-" if offset_min < 0 else "+"
    return text + f"{sign}{abs(offset_min) // 60:02d}:{abs(offset_min) % 60:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, offsets, styles, st.booleans()), min_size=1, max_size=40))
def test_offsets_are_applied(spark, cases):
    rows = []
    for utc, off, sep, zulu in cases:
        local = utc + timedelta(minutes=off)
        rows.append((render(local, off, sep, zulu), utc))
    df = spark.createDataFrame(rows, "t string, want timestamp_ntz")
    got = df.select(parse_instant(F.col("t")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False), min_size=1, max_size=60))
def test_exact_sum_matches_decimal(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(exact_sum(F.col("x")).alias("s")).first().s
    want = sum(Decimal(repr(float(v))) for v in values).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == float(want)


def test_utc_date_ignores_session_zone(spark):
    from orderlake.functions.timeparse import utc_date_of

    ts = datetime(2026, 4, 12, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert str(df.select(utc_date_of(F.col("ts"))).first()[0]) == "2026-04-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
