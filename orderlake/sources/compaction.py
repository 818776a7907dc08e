"""Merging the many small files that frequent loads leave in a partitioned table.

Each load adds its own folder to a table of the lake.  Compaction looks at the
files of every partition, rewrites only partitions with more files than their
size calls for, and switches the table to the new files in one commit.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.lake import Lake
from orderlake.sources.tables import TARGET_BYTES


def add_load(lake: Lake, name: str, rows: DataFrame, key: str) -> Lake:
    """Append ``rows`` to a table partitioned by ``key``."""
    folder = lake.new_folder(name)
    rows.write.partitionBy(key).parquet(f"{lake.root}/{folder}")
    return lake.commit({name: [*lake.tables.get(name, []), folder]})


def partition_files(lake: Lake, name: str, schema: StructType, key: str) -> DataFrame:
    """For each partition in each load's folder: ``key``, folder, rows, files and bytes.

    Spark reads this from the files' footers and names, without any column of the data.
    """
    if not lake.tables.get(name):
        return lake.spark.createDataFrame([], StructType([schema[key]]).add("folder", "string").add("rows", "long").add("files", "long").add("bytes", "long"))
    rows = lake.table(name, schema).select(key, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    folder = F.concat(F.lit(f"{name}/"), F.regexp_extract("path", f"/{name}/(set=[^/]+/{key}=[^/]+)/[^/]+$", 1))
    files = rows.groupBy(key, "path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return files.groupBy(key, folder.alias("folder")).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact(lake: Lake, name: str, schema: StructType, key: str, target_bytes: int = TARGET_BYTES) -> Lake:
    """The lake after merging small files of table ``name``; the same lake if no partition needs it.

    ``schema`` includes ``key``, the partition column.  A partition smaller than
    ``target_bytes`` ends as one file; a larger one as files of at most about that
    size.  One that an earlier run merged and no load touched since is left alone.
    """
    partitions: dict = {}
    for row in partition_files(lake, name, schema, key).collect():  # a row for each partition of each load, like the manifest
        partitions.setdefault(row[key], []).append(row)
    merged_before = set(lake.notes.get(f"merged {name}", []))
    plan, old, kept, first = [], [], [], 0
    for value, parts in partitions.items():
        wanted = max(1, math.ceil(sum(p.bytes for p in parts) / target_bytes))
        settled = len(parts) == 1 and parts[0].folder.rsplit("/", 1)[0] in merged_before
        if sum(p.files for p in parts) > 1.5 * wanted and not settled:
            plan.append((value, first, wanted))
            first += wanted
            old += [p.folder for p in parts]
        else:
            kept += [p.folder for p in parts]
    if not plan:
        return lake
    files = lake.spark.createDataFrame(plan, StructType([schema[key]]).add("first", "integer").add("wanted", "integer")).withColumnRenamed(key, "_key")
    rows = replace(lake, tables={name: old}).table(name, schema).withColumn("_row", F.monotonically_increasing_id())
    dealt = rows.join(F.broadcast(files), F.col(key).eqNullSafe(F.col("_key")))  # a row for each partition
    target = (F.col("first") + F.pmod("_row", "wanted")).cast("int")
    folder = lake.new_folder(name)
    dealt.withColumn("_file", target).repartitionById(first, "_file").select(*schema.fieldNames()).write.partitionBy(key).parquet(f"{lake.root}/{folder}")
    return lake.commit({name: [*sorted(kept), folder]}, **{f"merged {name}": [*sorted(merged_before), folder]})
