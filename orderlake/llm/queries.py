"""Runnable jobs over a corpus, each (spark, data_dir) -> DataFrame.

Vocabulary files come from ``tokenizer_dir``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    alignment, bpe, language, lines, packing, passage_quality, quality, search, simhash, substrings, term_search, token_files, toxicity,
)
from orderlake.llm.storage import shared_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_offsets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list each document's place, as read back from them."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    files = token_files.write_token_files(documents(spark, data_dir), folder, vocabulary("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_token_files(spark, folder, files)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, similar documents together."""
    return packing.pack(documents(spark, data_dir), vocabulary("byte_bpe_50k.json", tokenizer_dir))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode the ids again; digests of both."""
    encoded = bpe.encode(documents(spark, data_dir), vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the least document it is a near-duplicate of."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    judged = quality.judge(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = documents(spark, data_dir)
    found = language.predict(docs, language.train(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that learns from four fifths of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out(5, 0))))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; a digest of the words left, joined by spaces."""
    kept = substrings.remove_repeated_passages(documents(spark, data_dir))
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(joined.cast("binary"), 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line of any document repeats, give or take a word."""
    return lines.remove_repeated_lines(documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", "text")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 20."""
    docs = documents(spark, data_dir)
    return search.top_documents(docs.where("doc_id % 20 = 0"), docs)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document by its passages, from a model that learns from four fifths of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = passage_quality.score(docs, passage_quality.train(docs, labels.where(~held_out(5, 0))))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see where the corpus gives its answers away."""
    return term_search.top_documents(spark.read.parquet(f"{data_dir}/benchmark.parquet"), documents(spark, data_dir))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, to carry one model's tokens over to the other."""
    paths = (vocabulary(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(documents(spark, data_dir), *paths)
