"""Jobs over the raw order stream (``order_messages``) in batch form:
contract validation, decoding, dead letters and delivery reports, and
publishing Bronze rows back out as keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderlake.operators import contract, decode, repair
from orderlake.schemas import EVENT_COLUMNS, INGESTED_BRONZE_SCHEMA, MESSAGE_SCHEMA
from orderlake.session import ensure_utc, lake_path
from orderlake.sources.lake import Lake
from orderlake.sources.stream import write_records
from orderlake.sources.tables import read_table, table_path, write_snapshot


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the order stream (Kafka-shaped) of a data folder."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "order_messages")


def validate_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: partition, offset, its errors and whether it is valid."""
    return contract.validate_messages(messages(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events missing required keys: one row per missing key."""
    return contract.check_required(messages(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fields whose JSON type breaks the contract, and values that are not objects."""
    return contract.check_types(messages(spark, data_dir))


def check_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty identifiers in events."""
    return contract.check_min_length(messages(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and statuses outside their allowed lists."""
    return contract.check_enum(messages(spark, data_dir))


def check_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities below one and negative prices or totals."""
    return contract.check_minimum(messages(spark, data_dir))


def check_no_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects carrying undeclared keys: one row each, with the sorted extra keys."""
    return contract.check_no_extra_fields(messages(spark, data_dir))


def check_datetime_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in check: event times that are not RFC 3339 date-times."""
    return contract.check_datetime_format(messages(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, valid and invalid counts over messages with a ``valid`` flag."""
    return contract.validation_summary(contract.validity(messages(spark, data_dir)))


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per contract error, labelled with the event's order id."""
    return contract.validation_errors(messages(spark, data_dir))


def split_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid events and rejected records.

    The valid records go to ``valid``; the rejected ones, with their raw
    text and errors, to the ``dead_letters`` table.  Returns the dead letters.
    """
    out = lake_path(spark, "split_valid_messages", table_path(data_dir, "order_messages"))
    valid, rejected = contract.split_valid(messages(spark, data_dir))
    write_snapshot(valid, f"{out}/valid")
    write_snapshot(rejected, f"{out}/dead_letters")
    return spark.read.schema(rejected.schema).parquet(f"{out}/dead_letters")


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records as partition, offset and the 14 event fields."""
    return decode.decode_events(messages(spark, data_dir))


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode, with their raw text (null for a null value)."""
    return decode.dead_letters(messages(spark, data_dir))


def bronze_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing date of each decodable record; the fallback is the UTC date it was published."""
    return decode.bronze_date_key(messages(spark, data_dir))


def message_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How records spread over stream partitions, and the share of each partition's top key."""
    return decode.message_partition_load(messages(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once: same key bytes and value bytes."""
    return decode.duplicate_delivery_report(messages(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every Bronze row as a keyed JSON record to files standing in for the topic."""
    ensure_utc(spark)
    records = decode.publish_records(read_table(spark, data_dir, "bronze_orders"))
    out = lake_path(spark, "publish_events", table_path(data_dir, "bronze_orders"))
    write_records(records, {"path": out})
    return spark.read.parquet(out).selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


REPAIRED_SCHEMA = StructType([MESSAGE_SCHEMA["partition"], MESSAGE_SCHEMA["offset"], *INGESTED_BRONZE_SCHEMA.fields])
LETTER_SCHEMA = StructType([
    MESSAGE_SCHEMA["partition"], MESSAGE_SCHEMA["offset"], StructField("raw_value", StringType()),
    StructField("errors", ArrayType(StructType().add("path", "string").add("rule", "string"))),
])


def repair_letters(lake: Lake, rows: DataFrame) -> Lake:
    """Add the rejected messages of ``rows`` that can be repaired to the lake's ``bronze``; the others become its ``dead_letters``.

    Events are known by their partition and offset, so none is added twice.
    Both tables change in one step.
    """
    checked = repair.checked_again(repair.rejected_messages(rows))
    known = lake.table("bronze", REPAIRED_SCHEMA).select("partition", "offset")
    bronze, letters = lake.new_folder("bronze"), lake.new_folder("dead_letters")
    repair.repaired_events(checked).join(known, ["partition", "offset"], "left_anti").write.parquet(f"{lake.root}/{bronze}")
    repair.remaining_letters(checked).write.parquet(f"{lake.root}/{letters}")
    return lake.commit({"bronze": [*lake.tables.get("bronze", []), bronze], "dead_letters": [letters]})


def reprocess_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected stream events whose faults are only in form, repaired and added to Bronze."""
    root = lake_path(spark, "reprocess_dead_letters", table_path(data_dir, "order_messages"))
    lake = repair_letters(Lake.open(spark, root), messages(spark, data_dir))
    return lake.table("bronze", REPAIRED_SCHEMA).select("partition", "offset", *EVENT_COLUMNS)
