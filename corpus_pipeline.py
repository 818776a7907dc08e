"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes every stage's result as Parquet and hands it to the next.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import lines, packing, quality, simhash, substrings
from orderlake.llm.storage import shared_folder


def _changed(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Texts after a removal: a document that lost everything goes, and ``n_chars`` follows the text."""
    left = texts.where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, give or take a word."""
    return _changed(lines.remove_repeated_lines(docs), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the least id, null ids last.

    Among documents that share this id the least hash of the text decides, then the least row.
    """
    version = F.xxhash64("text").alias("version")
    key = F.struct("doc_id", "version").alias("key")
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text", version)).select("root", key)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("key")).select("key")
    rows = docs.select(F.struct("doc_id", version).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, "key", "left_semi").groupBy("key").agg(F.min("row").alias("row")).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop passages of 50 words and more that an earlier document has."""
    return _changed(substrings.remove_repeated_passages(docs), docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the packed pieces, read back from their table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
