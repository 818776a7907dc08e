"""Reading the input tables and reading and writing lakehouse tables.

All readers pass explicit schemas, so filters and projections are pushed
into the Parquet scan and no schema is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.schemas import INGESTED_BRONZE_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``bronze_orders``, ``order_messages``, ...) of a data folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lakehouse table; a table that was never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_merged(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    """Read Parquet tables written under different versions of ``schema`` as one.

    Columns are matched by name; one that a file lacks is null.  The schema is
    declared, so no file is opened just to learn its columns.
    """
    return spark.read.schema(schema).parquet(*paths)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (Snappy Parquet, one folder)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


#: Size of a written file to aim for.
TARGET_BYTES = 128 << 20


def output_ranges(df: DataFrame, target_bytes: int = TARGET_BYTES) -> int:
    """Number of range partitions (write tasks) for a clustered write: its size over the target.

    The size is the optimizer's: for rows read from stored tables, their files
    after column pruning.  Where it knows none, the shuffle setting decides.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sources = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    size = min(sources, int(str(plan.stats().sizeInBytes())))  # joins multiply sizes, so their inputs set a limit
    if size >= 1 << 60:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, round(size / target_bytes))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], spread_by: list[str]) -> None:
    """Replace the table at ``path`` with ``df`` partitioned by ``partition_cols``.

    Rows are range-partitioned on the partition columns and then on
    ``spread_by``, so a large partition value is split over several tasks,
    small ones share a task, and each task writes few files.  The range
    count follows the data size, but is at least eight, as the many folders of
    a small table take one task long to write one after another.  The overwrite is
    static: partitions that no longer have rows disappear.
    """
    keys = partition_cols + spread_by
    (
        df.repartitionByRange(max(8, output_ranges(df)), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_bronze(df: DataFrame, path: str) -> None:
    """Append Bronze rows (with a ``date`` column) as Snappy Parquet under ``date=<key>``.

    Bronze is append-only; an empty DataFrame adds no rows.  The streaming
    ingest writes the same layout through its file sink.
    """
    df.write.mode("append").option("compression", "snappy").partitionBy("date").parquet(path)


def scan_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read every Bronze file under ``path``, recovering ``date`` from the folder names."""
    return spark.read.schema(INGESTED_BRONZE_SCHEMA).parquet(path)
