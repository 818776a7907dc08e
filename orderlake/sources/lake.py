"""A stored lake: tables that any job opens by the lake's path.

A table is one or more folders of Parquet files.  Which folders are current is
written in a numbered manifest.  Writers first add folders and then the next
manifest, which switches all tables it names at once; readers open the latest
manifest, so they never see a half-written table and never rebuild one.
Folders that the latest manifest no longer names stay readable for those who
opened the lake before; removing them is left to the storage's retention rules.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class LakeConflict(RuntimeError):
    """Another writer committed to the lake since it was opened."""


def _hadoop(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for any address that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def source_mark(spark: SparkSession, path: str) -> str:
    """Changes whenever files are added to ``path``, removed or replaced: its bytes, files and time of change."""
    files, found = _hadoop(spark, path)
    total = files.getContentSummary(found)
    return f"{path} {total.getLength()} {total.getFileCount()} {files.getFileStatus(found).getModificationTime()}"


def _base(folder: str) -> str:
    """The part of a folder before its first ``name=value`` step, where partition columns begin."""
    steps = folder.split("/")
    return "/".join(steps[:next((i for i, step in enumerate(steps) if "=" in step), len(steps))])


@dataclass(frozen=True)
class Lake:
    """The lake at ``root`` as its manifest ``number`` describes it.

    ``tables`` maps each table to its folders below ``root``; ``notes`` holds
    what writers want to remember, such as the input a table was built from.
    """

    spark: SparkSession
    root: str
    number: int = 0
    last: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Lake:
        """The latest state of a lake; one that was never written has no tables."""
        files, folder = _hadoop(spark, f"{root}/_manifests")
        if not files.exists(folder):
            return cls(spark, root)
        names = sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True)
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        for number in numbers:
            _, path = _hadoop(spark, cls._manifest(root, number))
            stream = files.open(path)
            try:
                text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # written to its end
                return cls(spark, root, number, numbers[0], **json.loads(text))
        return cls(spark, root, 0, numbers[0] if numbers else 0)

    @staticmethod
    def _manifest(root: str, number: int) -> str:
        return f"{root}/_manifests/{number:010d}.json"

    def table(self, name: str, schema: StructType) -> DataFrame:
        """The current rows of a table; one that the lake does not hold is empty."""
        folders = self.tables.get(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{_base(folders[0])}")
        return reader.parquet(*paths).select(*schema.fieldNames())

    def new_folder(self, name: str) -> str:
        """An unused folder for new rows of a table, relative to ``root``."""
        return f"{name}/set={uuid.uuid4().hex}"

    def commit(self, tables: dict[str, list[str]], **notes) -> Lake:
        """Switch ``tables`` to their new folders; the others stay as they are.

        Fails with ``LakeConflict`` if someone else committed since this lake was opened.
        """
        content = {"tables": self.tables | tables, "notes": self.notes | notes}
        files, path = _hadoop(self.spark, self._manifest(self.root, self.last + 1))
        if files.exists(path):
            raise LakeConflict(f"{self.root} changed since it was opened")
        stream = files.create(path, False)
        try:
            stream.write(bytearray((json.dumps(content) + "\n").encode()))
        finally:
            stream.close()
        return Lake(self.spark, self.root, self.last + 1, self.last + 1, **content)
