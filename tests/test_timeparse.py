from datetime import date, datetime

from pyspark.sql import functions as F

from orderlake.functions.timeparse import date_prefix, parse_instant


def test_parse_instant_forms(spark):
    cases = [
        ("2026-04-13T10:00:00", datetime(2026, 4, 13, 10, 0, 0)),
        ("2026-04-13 10:00:00.25", datetime(2026, 4, 13, 10, 0, 0, 250000)),
        ("2026-04-13T10:00:00Z", datetime(2026, 4, 13, 10, 0, 0)),
        ("2026-04-13T02:00:00+05:30", datetime(2026, 4, 12, 20, 30, 0)),
        ("2026-04-12T22:00:00-03:00", datetime(2026, 4, 13, 1, 0, 0)),
        ("2026-02-30T10:00:00", None),
        ("13/04/2026 10:00", None),
        ("junk", None),
        ("", None),
        ("2026-04-13", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [want for _, want in cases]


def test_offset_decides_date_and_hour(spark):
    df = spark.createDataFrame([("2026-04-13T02:00:00+05:30",)], "t string")
    row = df.select(F.to_date(parse_instant(F.col("t"))).alias("d"), F.hour(parse_instant(F.col("t"))).alias("h")).first()
    assert row.d == date(2026, 4, 12) and row.h == 20


def test_date_prefix(spark):
    cases = [("2026-04-13T10:00:00", date(2026, 4, 13)), ("2026-02-30 1", None), ("junk", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(date_prefix(F.col("t"))).collect()] == [w for _, w in cases]
