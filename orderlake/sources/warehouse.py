"""Warehouse sinks: a JDBC database, or Parquet tables standing in for it.

A reload empties each table and then bulk-loads it, so running it twice
leaves the same rows as running it once.  With JDBC the table is truncated
(``truncate=true`` keeps its definition) and appended in parallel by the
executors; with Parquet each table folder is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.tables import output_ranges, write_snapshot

WAREHOUSE_TABLES = ["fact_orders", "dim_seller", "dim_product", "agg_seller_daily"]


def is_jdbc(target: str) -> bool:
    return target.startswith("jdbc:")


def reload_warehouse_tables(tables: dict, target: str, batch_size: int = 10_000) -> None:
    """Empty, then load, each warehouse table at ``target`` (a JDBC url or a folder)."""
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        if is_jdbc(target):
            (
                df.write.format("jdbc")
                .option("url", target)
                .option("dbtable", name)
                .option("truncate", "true")
                .option("batchsize", batch_size)
                .mode("overwrite")
                .save()
            )
        else:
            write_snapshot(df, f"{target}/{name}")


def read_warehouse_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    if is_jdbc(target):
        return spark.read.format("jdbc").option("url", target).option("dbtable", name).load()
    return spark.read.parquet(f"{target}/{name}")


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_by: list[str]) -> None:
    """Replace ``path`` with ``df`` partitioned by ``partition_col`` and sorted by ``sort_by``.

    Range partitioning on (partition, sort keys) gives every task a
    contiguous slice, so each month's files cover disjoint key ranges and
    Parquet min/max statistics let seller and date filters skip files; a
    hot seller is split across tasks by the time key that follows it.
    """
    keys = [partition_col] + sort_by
    (
        df.repartitionByRange(output_ranges(df), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
