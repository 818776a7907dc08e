"""Writing tables in as many files as their data size calls for.

How large a table gets as Parquet is only known once it is written.  So the rows
are first written as they come, which also saves computing them again, and then
dealt to files of about the target size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.tables import TARGET_BYTES

#: Folders that one task writes at most; each costs a file of its own, however small.
FOLDERS_PER_TASK = 100


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """path and length of every Parquet file below ``path``, from the listing alone."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return reader.load(path).select("path", "length")


def _width(df: DataFrame) -> Column:
    """The bytes of a row's values as text: how the rows of a table compare in size."""
    return sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(1)).cast("long")


def file_plan(sizes: list[tuple], target_bytes: int) -> tuple[list[tuple], int]:
    """For each (folder key, bytes): (key, first task, files); and the number of tasks.

    A folder gets its size over the target, rounded, but at least one file; so
    its files hold between half and one and a half times the target.  Folders
    of one file share a task until they fill it.
    """
    plan, tasks, used, folders = [], 0, 0, 0
    for key, size in sizes:
        files = max(1, int(size / target_bytes + 0.5))
        if folders and (files > 1 or used + size > target_bytes or folders == FOLDERS_PER_TASK):
            tasks, used, folders = tasks + 1, 0, 0
        plan.append((key, tasks, files))
        if files > 1:
            tasks += files
        else:
            used, folders = used + size, folders + 1
    return plan, max(1, tasks + (folders > 0))


def write_sized(df: DataFrame, path: str, schema: StructType, keys: tuple[str, ...] = (), target_bytes: int = TARGET_BYTES) -> None:
    """Replace the table at ``path`` with ``df``, in a folder for each value of ``keys``, in files of about ``target_bytes``.

    Which file a row goes to depends on its values, so a task that runs again
    writes the same file.  ``schema`` is that of ``df``.  An empty table gets one file at most.
    """
    spark, first = df.sparkSession, f"{path}-first-{uuid.uuid4().hex}"
    df.write.parquet(first)
    try:
        rows = spark.read.schema(schema).parquet(first)
        stored = data_files(spark, first).agg(F.sum("length")).first()[0] or 0
        key = F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
        widths = rows.groupBy(key.alias("_key")).agg(F.sum(_width(rows)).alias("width")).orderBy("_key").collect()  # a row for each folder
        total = sum(r.width for r in widths)
        plan, tasks = file_plan([(r["_key"], stored * r.width / total) for r in widths], target_bytes)
        plan_schema = StructType().add("_key", rows.select(key.alias("k")).schema["k"].dataType).add("_first", "integer").add("_files", "integer")
        dealt = rows.withColumn("_key", key).join(F.broadcast(spark.createDataFrame(plan, plan_schema).withColumnRenamed("_key", "_folder")), F.col("_key").eqNullSafe(F.col("_folder")))
        task = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_files")).cast("int")
        out = dealt.withColumn("_task", task).repartitionById(tasks, "_task").select(*rows.columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (out.partitionBy(*keys) if keys else out).parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(first)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def file_report(spark: SparkSession, name: str, path: str, schema: StructType, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row: table_name, rows, folders that hold rows, files and bytes."""
    rows = spark.read.schema(schema).parquet(path)
    folders = F.count_distinct(F.struct(*keys)) if keys else F.least(F.count(F.lit(1)), F.lit(1))
    files = data_files(spark, path).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    return rows.agg(F.count(F.lit(1)).alias("rows"), folders.cast("long").alias("folders")).select(
        F.lit(name).alias("table_name"), "rows", "folders", F.lit(files.files).cast("long").alias("files"), F.lit(files.bytes).cast("long").alias("bytes"),
    )
