"""Bronze -> Silver -> Gold jobs and the Gold-level queries.

The jobs that define a table (``fact_orders``, ...) compute it from
``bronze_orders`` as one lazy plan.  ``build_lakehouse`` stores all tables as
the current lake; reports, the catalogue and the warehouse read them from
there through ``stored_silver`` and ``stored_gold``.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from orderlake.functions.money import exact_sum
from orderlake.operators import gold, reports, silver
from orderlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_SCHEMAS, SILVER_SCHEMA
from orderlake.session import ensure_utc, lake_path
from orderlake.sources.changes import KeyedTable
from orderlake.sources.lake import Lake, LakeConflict, source_mark
from orderlake.sources.sized import file_report, write_sized
from orderlake.sources.tables import TARGET_BYTES, read_table, table_path, write_partitioned, write_snapshot

log = logging.getLogger("orderlake")

GOLD_REPORT_SCHEMA = (
    "fact_rows bigint, seller_rows bigint, product_rows bigint, rollup_rows bigint, total_gmv double"
)
#: Raise this when a change to the rules of Silver or Gold makes stored tables out of date.
BUILD_RULES = 1
BUILD_REPORT_SCHEMA = "bronze_rows bigint, deduped_rows bigint, silver_rows bigint, bad_rows bigint, " + GOLD_REPORT_SCHEMA


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Bronze orders of a data folder, read with their explicit schema."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "bronze_orders")


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver order table: one clean row per order id."""
    return silver.build_silver(bronze(spark, data_dir))


def fact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """GOOD Silver orders with the 15 columns analysts query; cancelled orders stay."""
    return gold.fact_orders(silver_frame(spark, data_dir))


# ------------------------------------------------------------------ Silver

def dedup_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw version of each order, before cleaning."""
    return silver.dedup_latest_orders(bronze(spark, data_dir))


def build_silver_tables(spark: SparkSession, bronze_df: DataFrame, out_dir: str, partitioned: bool = True) -> dict:
    """Write Silver flat (``orders``) and, with ``partitioned``, by (order_date, category).

    Folder names can't tell an empty category from a missing one, so the
    partitioned copy's folders are named by ``category_key`` and its files
    keep ``category`` itself.  Returns the row counts the job reports: Bronze, deduplicated, Silver and BAD.
    """
    silver_df = silver.build_silver(bronze_df)
    flat = f"{out_dir}/orders"
    write_snapshot(silver_df, flat)
    written = spark.read.schema(SILVER_SCHEMA).parquet(flat)
    if partitioned:
        keyed = written.withColumn("category_key", F.col("category"))
        write_partitioned(keyed, f"{out_dir}/partitioned", ["order_date", "category_key"], ["order_id"])
    raw = bronze_df.agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(F.col("order_id").isNull()).alias("no_id")).first()
    layer = written.agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.col("dq_flag") == "BAD").alias("bad_rows")
    ).first()
    # Silver has one row for each order id; rows without one count as one more.
    stats = {"bronze_rows": raw.bronze_rows, "deduped_rows": layer.silver_rows + (raw.no_id > 0), **layer.asDict()}
    log.info(
        "silver: bronze=%s deduplicated=%s silver=%s bad=%s",
        stats["bronze_rows"], stats["deduped_rows"], stats["silver_rows"], stats["bad_rows"],
    )
    return {"flat": flat, **stats}


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from Bronze, write both copies, return the written table."""
    out = lake_path(spark, "build_silver", table_path(data_dir, "bronze_orders"))
    result = build_silver_tables(spark, bronze(spark, data_dir), out)
    return spark.read.schema(SILVER_SCHEMA).parquet(result["flat"])


# ------------------------------------------------------------------ Gold

GOLD_BUILDERS = {
    "fact_orders": gold.fact_orders,
    "dim_seller": gold.dim_seller,
    "dim_product": gold.dim_product,
    "agg_seller_daily": gold.agg_seller_daily,
}


def build_gold_tables(spark: SparkSession, silver_flat: str, gold_dir: str) -> dict:
    """Write the four Gold tables from the Silver snapshot at ``silver_flat``."""
    silver_df = spark.read.schema(SILVER_SCHEMA).parquet(silver_flat)
    paths = {}
    for name, build in GOLD_BUILDERS.items():
        paths[name] = f"{gold_dir}/{name}"
        write_snapshot(build(silver_df), paths[name])
    return paths


def read_gold(spark: SparkSession, paths: dict) -> dict:
    return {name: spark.read.schema(GOLD_SCHEMAS[name]).parquet(p) for name, p in paths.items()}


def gold_counts(tables: dict) -> DataFrame:
    """One row: each Gold table's size and the total GMV of the rollup (one aggregate)."""
    rows = reports.tagged_union(tables, {"total_gmv": "double"})
    sizes = [
        F.count_if(F.col("_table") == name).alias(alias)
        for name, alias in [
            ("fact_orders", "fact_rows"), ("dim_seller", "seller_rows"),
            ("dim_product", "product_rows"), ("agg_seller_daily", "rollup_rows"),
        ]
    ]
    gmv = exact_sum(F.when(F.col("_table") == "agg_seller_daily", F.col("total_gmv"))).alias("total_gmv")
    return rows.agg(*sizes, gmv)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, then the four Gold tables from its flat snapshot; report their figures."""
    out = lake_path(spark, "build_gold", table_path(data_dir, "bronze_orders"))
    s = build_silver_tables(spark, bronze(spark, data_dir), f"{out}/silver", partitioned=False)
    tables = read_gold(spark, build_gold_tables(spark, s["flat"], f"{out}/gold"))
    return spark.createDataFrame([tuple(gold_counts(tables).first())], GOLD_REPORT_SCHEMA)


def build_lakehouse_tables(
    spark: SparkSession, bronze_df: DataFrame, root: str, partitioned: bool = True
) -> tuple[dict, DataFrame]:
    """Write Silver and the four Gold tables under ``root``; return Gold paths and the stage counts."""
    s = build_silver_tables(spark, bronze_df, f"{root}/silver", partitioned)
    paths = build_gold_tables(spark, s["flat"], f"{root}/gold")
    g = gold_counts(read_gold(spark, paths)).first()
    # the report row is taken when the job finishes, so a later rebuild cannot change it
    return paths, spark.createDataFrame(
        [(s["bronze_rows"], s["deduped_rows"], s["silver_rows"], s["bad_rows"], *g)], BUILD_REPORT_SCHEMA
    )


def lake_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the lake built from a data folder is stored."""
    return lake_path(spark, "lakehouse", table_path(data_dir, "bronze_orders"))


def store_lake(spark: SparkSession, bronze_df: DataFrame, root: str, partitioned: bool = True, **notes) -> tuple[Lake, DataFrame]:
    """Build Silver and Gold and make them the current tables of the lake at ``root``; (the lake, the stage counts).

    The tables go to new folders and are switched all at once, so readers keep
    whole tables of one build.  Of builds that run at the same time, the last
    one to finish stays.
    """
    build = f"builds/{uuid.uuid4().hex}"
    paths, counts = build_lakehouse_tables(spark, bronze_df, f"{root}/{build}", partitioned)
    notes["counts"] = counts.first().asDict()
    tables = {"silver": [f"{build}/silver/orders"], **{name: [f"{build}/gold/{name}"] for name in paths}}
    if partitioned:
        tables["silver_partitioned"] = [f"{build}/silver/partitioned"]
    while True:
        try:
            return Lake.open(spark, root).commit(tables, **notes), counts
        except LakeConflict:
            log.info("another build of %s finished first; committing after it", root)


def build_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repeatable job: Bronze -> Silver (flat and partitioned) -> Gold, stored as the current lake; counts per stage."""
    mark = source_mark(spark, table_path(data_dir, "bronze_orders"))
    return store_lake(spark, bronze(spark, data_dir), lake_folder(spark, data_dir), source=mark, rules=BUILD_RULES)[1]


def store_sized_lake(spark: SparkSession, bronze_df: DataFrame, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write Silver and Gold under ``root`` in files of about ``target_bytes``; a row for each table with its files.

    Silver is also written by order date and category.  An empty category and a
    missing one share a folder; its files keep ``category`` itself.
    """
    write_sized(silver.build_silver(bronze_df), f"{root}/silver", SILVER_SCHEMA, target_bytes=target_bytes)
    silver_df = spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/silver")
    keyed, keys = silver_df.withColumn("category_key", F.nullif("category", F.lit(""))), ("order_date", "category_key")
    write_sized(keyed, f"{root}/silver_partitioned", keyed.schema, keys, target_bytes)
    written = [file_report(spark, "silver", f"{root}/silver", SILVER_SCHEMA), file_report(spark, "silver_partitioned", f"{root}/silver_partitioned", keyed.schema, keys)]
    for name, build in GOLD_BUILDERS.items():
        write_sized(build(silver_df), f"{root}/{name}", GOLD_SCHEMAS[name], target_bytes=target_bytes)
        written.append(file_report(spark, name, f"{root}/{name}", GOLD_SCHEMAS[name]))
    return reduce(DataFrame.unionAll, written)


def write_sized_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Silver and Gold so that neither tiny nor huge files build up; report each table's files."""
    return store_sized_lake(spark, bronze(spark, data_dir), lake_path(spark, "sized_lake", table_path(data_dir, "bronze_orders")))


def stored_lake(spark: SparkSession, data_dir: str) -> Lake:
    """The stored lake of a data folder.

    It is built first if there is none yet, if Bronze changed since, or if the
    rules that make Silver and Gold did.
    """
    ensure_utc(spark)
    lake = Lake.open(spark, lake_folder(spark, data_dir))
    mark = source_mark(spark, table_path(data_dir, "bronze_orders"))
    if (lake.notes.get("source"), lake.notes.get("rules")) != (mark, BUILD_RULES):
        lake, _ = store_lake(spark, bronze(spark, data_dir), lake.root, partitioned=False, source=mark, rules=BUILD_RULES)
    return lake


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as the stored lake holds it."""
    return stored_lake(spark, data_dir).table("silver", SILVER_SCHEMA)


def stored_gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four Gold tables as the stored lake holds them."""
    lake = stored_lake(spark, data_dir)
    return {name: lake.table(name, schema) for name, schema in GOLD_SCHEMAS.items()}


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold order fact: GOOD Silver orders with the 15 columns analysts query."""
    return fact_frame(spark, data_dir)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller over all Silver rows (BAD ones included)."""
    return gold.dim_seller(silver_frame(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product over all Silver rows, with its mean unit price."""
    return gold.dim_product(silver_frame(spark, data_dir))


def agg_seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, GMV (cancelled orders included) and cancellations per seller and category."""
    return gold.agg_seller_daily(silver_frame(spark, data_dir))


# ------------------------------------------------------------------ incremental Silver

#: The raw latest version of each order with its parsed times, in the order that decides between versions.
LATEST_ORDERS = KeyedTable(
    "latest_orders", "order_id", (silver.EVENT_INSTANT, silver.INGEST_INSTANT, *BRONZE_COLUMNS),
    StructType([StructField(silver.EVENT_INSTANT, TimestampNTZType()), StructField(silver.INGEST_INSTANT, TimestampNTZType()), *BRONZE_SCHEMA.fields]),
)


def upsert_silver_tables(spark: SparkSession, root: str, batch: DataFrame, restart: bool = False) -> Lake:
    """Merge a batch of Bronze rows into the Silver table stored at ``root``.

    Only the batch's own latest versions are written, and they become visible
    all at once; which version of an order wins is settled when Silver is read.
    ``restart`` begins a new table.
    """
    return LATEST_ORDERS.apply(Lake.open(spark, root), silver.latest_state(batch), restart)


def read_upserted_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver after all batches that were merged into ``root``."""
    return silver.silver_of_state(LATEST_ORDERS.read(Lake.open(spark, root)))


def upsert_silver_incremental(spark: SparkSession, data_dir: str, split_at: str = "2026-03-15") -> DataFrame:
    """Build Silver from Bronze rows that arrived before ``split_at``, then upsert the rest.

    Rows are split on the raw ``ingested_at`` text.  The result equals a full
    rebuild over all of Bronze.
    """
    raw = bronze(spark, data_dir)
    root = lake_path(spark, "silver_by_changes", table_path(data_dir, "bronze_orders"))
    early = F.coalesce(F.col("ingested_at") < F.lit(split_at), F.lit(False))
    upsert_silver_tables(spark, root, raw.where(early), restart=True)
    upsert_silver_tables(spark, root, raw.where(~early))
    return read_upserted_silver(spark, root)
