"""Bronze to Silver: keep the latest version of each order, flag, fill, derive.

The whole Silver build is one lazy plan with a single shuffle on
``order_id``.  The latest version of an order is found with an aggregate
(``max`` of an ordering struct), which Spark combines map-side before the
shuffle, so an order id that repeats millions of times (an empty id, say)
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import out_of_range
from orderlake.functions.timeparse import parse_instant
from orderlake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA

EVENT_INSTANT = "_event_instant"
INGEST_INSTANT = "_ingest_instant"

# Defaults Silver gives to missing values; ids are never filled.
SILVER_DEFAULTS = {
    "seller_name": "Unknown",
    "seller_city": "Unknown",
    "product_name": "Unknown",
    "category": "Uncategorized",
    "quantity": 1,
    "unit_price": 0.0,
    "total_amount": 0.0,
    "status": "UNKNOWN",
    "buyer_city": "Unknown",
}

BAD_REASONS = ["bad_event_ts", "non_positive_total", "null_seller_id", "total_out_of_range"]


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows without an order id; an empty id is still a key."""
    return df.where(F.col("order_id").isNotNull())


def with_instants(df: DataFrame) -> DataFrame:
    """Add the parsed UTC instants of ``event_ts`` and ``ingested_at``."""
    return df.withColumn(EVENT_INSTANT, parse_instant(F.col("event_ts"))).withColumn(
        INGEST_INSTANT, parse_instant(F.col("ingested_at"))
    )


def version_order(columns: list[str]) -> Column:
    """Struct whose maximum is the latest version of an order.

    Latest event instant first, then latest arrival, then the greatest raw
    values; a null sorts below any value, so rows whose times do not parse
    lose to rows whose times do.
    """
    return F.struct(EVENT_INSTANT, INGEST_INSTANT, *columns)


def latest_versions(df: DataFrame, key: str = "order_id", columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the latest version, with its parsed instants.

    ``df`` must carry the columns of ``with_instants``.  Exact repeats
    collapse to one row.
    """
    columns = columns or [c for c in df.columns if c not in (EVENT_INSTANT, INGEST_INSTANT)]
    winner = df.groupBy(key).agg(F.max(version_order(columns)).alias("_w"))
    return winner.select(*[F.col(f"_w.{c}").alias(c) for c in [EVENT_INSTANT, INGEST_INSTANT] + columns])


def dedup_latest_orders(bronze: DataFrame) -> DataFrame:
    """The latest raw Bronze version of every order, all 16 columns unchanged."""
    keyed = with_instants(drop_null_keys(bronze.select(*BRONZE_COLUMNS)))
    return latest_versions(keyed, "order_id", BRONZE_COLUMNS).select(*BRONZE_COLUMNS)


def _reason_conditions() -> dict[str, Column]:
    """Each reason a raw row is BAD, as a boolean, in reason-name order.

    Raw values decide: a null total is GOOD (it is filled with 0.0 later),
    an explicit total of 0 or less is not.
    """
    return {
        "bad_event_ts": F.col("event_ts").isNotNull() & F.col(EVENT_INSTANT).isNull(),
        "non_positive_total": F.coalesce(F.col("total_amount") <= 0, F.lit(False)),
        "null_seller_id": F.col("seller_id").isNull(),
        "total_out_of_range": F.coalesce(out_of_range(F.col("total_amount")), F.lit(False)),
    }


def is_bad() -> Column:
    """True when any quality reason applies."""
    bad = F.lit(False)
    for check in _reason_conditions().values():
        bad = bad | check
    return bad


def quality_reasons() -> Column:
    """Sorted reasons a raw row is BAD (empty when GOOD)."""
    parts = [
        F.when(check, F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
        for name, check in _reason_conditions().items()
    ]
    return F.flatten(F.array(*parts))


def flag_quality(df: DataFrame) -> DataFrame:
    """Add ``dq_flag`` (BAD/GOOD) and ``dq_reasons`` from raw values; run before filling defaults."""
    return df.withColumn("dq_flag", F.when(is_bad(), F.lit("BAD")).otherwise(F.lit("GOOD"))).withColumn(
        "dq_reasons", quality_reasons()
    )


def flag_cancelled(df: DataFrame) -> DataFrame:
    """Add ``is_cancelled``: true only for status exactly ``CANCELLED``, never null."""
    return df.withColumn("is_cancelled", F.col("status").eqNullSafe(F.lit("CANCELLED")))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace missing values with Silver's defaults; ids stay as they are and NaN stays NaN."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in SILVER_DEFAULTS.items()})


def cast_timestamps(df: DataFrame) -> DataFrame:
    """Replace the event and arrival time strings by their parsed UTC instants."""
    return df.withColumn("event_ts", F.col(EVENT_INSTANT)).withColumn("ingested_at", F.col(INGEST_INSTANT))


def derive_date_hour(df: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``order_hour`` (0-23) of the event instant."""
    return df.withColumn("order_date", F.to_date(F.col("event_ts"))).withColumn(
        "order_hour", F.hour(F.col("event_ts")).cast("int")
    )


def clean_orders(latest: DataFrame) -> DataFrame:
    """Silver rows (plus ``dq_reasons``) from latest raw versions with instants.

    The steps are separate operators chained with ``transform``; Catalyst
    collapses them into a single projection.  Flags see raw values, so
    quality is judged before defaults are filled.
    """
    out = (
        latest.transform(flag_quality)
        .transform(flag_cancelled)
        .transform(fill_defaults)
        .transform(cast_timestamps)
        .transform(derive_date_hour)
    )
    return out.select(
        *[F.col(c).cast(SILVER_SCHEMA[c].dataType).alias(c) for c in SILVER_COLUMNS], "dq_reasons"
    )


def silver_with_reasons(bronze: DataFrame) -> DataFrame:
    """Silver rows with their ``dq_reasons`` array, from raw Bronze."""
    keyed = with_instants(drop_null_keys(bronze.select(*BRONZE_COLUMNS)))
    return clean_orders(latest_versions(keyed, "order_id", BRONZE_COLUMNS))


def build_silver(bronze: DataFrame) -> DataFrame:
    """The Silver order table: one clean row per order id."""
    return silver_with_reasons(bronze).select(*SILVER_COLUMNS)


def bad_order_rows(silver_reasons: DataFrame) -> DataFrame:
    """Quarantine: the BAD Silver orders with the reasons each failed."""
    return silver_reasons.where(F.col("dq_flag") == "BAD").select(
        "order_id", "seller_id", "total_amount", F.col("dq_reasons").alias("reasons")
    )


def latest_state(bronze: DataFrame) -> DataFrame:
    """Latest raw version of every order with its parsed instants: the state an upsert merges into."""
    keyed = with_instants(drop_null_keys(bronze.select(*BRONZE_COLUMNS)))
    return latest_versions(keyed, "order_id", BRONZE_COLUMNS)


def silver_of_state(state: DataFrame) -> DataFrame:
    """Silver rows from a latest-version state."""
    return clean_orders(state).select(*SILVER_COLUMNS)
