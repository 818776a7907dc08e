"""Repairing rejected order events whose faults are only in form.

Every message is written again from its declared fields, each changed by one of
a few rules, and then checked and decoded like a new one.  All of it happens in
Spark expressions on the JSON text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.contract import (
    DECLARED, ENUMS, INTEGER_FIELDS, IS_OBJECT, NUMBER_FIELDS, REQUIRED, VARIANT, all_errors, is_string, is_valid, json_type, parse_messages, present,
)
from orderlake.operators.decode import ARRIVAL_FORMAT, decodes, event_columns, landing_date

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def repaired_field(name: str) -> Column:
    """The JSON text of a field after repair; null if the message is better off without it.

    A category or status written in other letter case or between spaces becomes
    the listed value, a number in quotes becomes a number, and an optional text
    that is null goes.  Everything else stays as it is.
    """
    value = F.try_variant_get(F.col(VARIANT), f"$.{name}", "variant")
    text = F.when(is_string(name), F.try_variant_get(F.col(VARIANT), f"$.{name}", "string"))
    kept = F.to_json(value)
    if name in ENUMS:
        listed = F.coalesce(*[F.when(_lower(F.trim(text)) == v.lower(), F.lit(f'"{v}"')) for v in ENUMS[name]])
        kept = F.coalesce(listed, kept)
    elif name in INTEGER_FIELDS + NUMBER_FIELDS:
        kept = F.when(text.rlike(JSON_NUMBER), text).otherwise(kept)
    gone = ~present(name) if name in REQUIRED else ~present(name) | (json_type(name) == "VOID")
    # a JSON null has no text of its own
    return F.when(~gone, F.concat(F.lit(f'"{name}":'), F.coalesce(kept, F.lit("null"))))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages with a contract error: partition, offset, timestamp, the raw value and ``rewritten``, its repaired text.

    Only objects are rewritten.
    """
    rejected = parse_messages(messages).where(~is_valid())
    fields = F.concat_ws(",", *[repaired_field(name) for name in DECLARED])
    text = F.when(F.col(IS_OBJECT), F.concat(F.lit("{"), fields, F.lit("}")))
    return rejected.select("partition", "offset", "timestamp", F.col("value").alias("raw"), text.alias("rewritten"))


def checked_again(rejected: DataFrame) -> DataFrame:
    """The rewritten messages parsed and judged by the same contract: ``repaired`` tells whether no error is left."""
    value = F.coalesce(F.encode("rewritten", "UTF-8"), "raw")
    return parse_messages(rejected.withColumn("value", value)).withColumn("repaired", F.col("rewritten").isNotNull() & is_valid() & decodes())


def repaired_events(checked: DataFrame) -> DataFrame:
    """Bronze rows of repaired messages with the partition and offset they came from; they arrived when they were published."""
    events = checked.where("repaired").select("partition", "offset", *event_columns(), F.date_format("timestamp", ARRIVAL_FORMAT).alias("ingested_at"))
    return events.withColumn("date", landing_date(F.col("event_ts"), F.to_date(F.substring("ingested_at", 1, 10))))


def remaining_letters(checked: DataFrame) -> DataFrame:
    """Messages that stay dead letters, with their raw text and the errors that repair leaves."""
    return checked.where("not repaired").select("partition", "offset", F.col("raw").cast("string").alias("raw_value"), all_errors().alias("errors"))
