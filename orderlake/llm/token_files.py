"""Token-id files: one array of ids after the other, with packed document boundaries.

A file holds the ids of its documents (little-endian, 2 bytes each while the
vocabulary allows, else 4), then the document ids and the boundaries, both as
Elias-Fano code, then a JSON footer and its length.  Files follow each other
in ascending ``doc_id``; the list of files carries how many ids come before
each, so any document's place in the whole array is known.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.elias_fano import EliasFano
from orderlake.llm.pieces import text_batches, tokenizer_ids, with_end_id

MAGIC = b"TOKENS01"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, folded: bool = True) -> list[dict]:
    """Write the ids of every ``text`` to files in ``folder``; return the files in order.

    A null or empty text has ``end_id`` alone; a null ``doc_id`` comes first;
    repeated ids keep all their rows; other columns are not read.  The list has
    one entry for each file: path, docs, tokens and start (ids before it).
    A retried task writes a new file, and only files in the list count.
    ``folded``: the tokenizer lower-cases and drops white space.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = tokenizer_ids(tokenizer_path, folded)
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:05d}-{uuid.uuid4().hex}.ids"
        doc_ids, lengths, width = [], [], 2 if store.highest_id < 1 << 16 else 4
        with system.open_output_stream(path) as out:
            out.write(MAGIC)
            for rows, data, offsets in text_batches(batches, "text"):
                ids, ends = with_end_id(*store.lookup(data, offsets), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                doc_ids.append(rows.column("doc_id"))
                lengths.append(np.diff(ends))
            if not doc_ids:
                return
            named = pa.chunked_array(doc_ids).combine_chunks()
            known = named.drop_null().to_numpy()
            first = int(known[0]) if len(known) else 0
            ends = np.cumsum(np.concatenate(lengths))
            ids_about, ids_packed = EliasFano.encode(known.astype(np.uint64) - np.uint64(first % 2**64))
            ends_about, ends_packed = EliasFano.encode(ends)
            footer = json.dumps({"width": width, "tokens": int(ends[-1]), "nulls": named.null_count, "first": first, "doc_ids": ids_about, "ends": ends_about}).encode()
            out.write(ids_packed + ends_packed + footer + len(footer).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "docs": [len(ends)], "tokens": [int(ends[-1])]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, "part long, path string, docs long, tokens long").collect())
    before = np.cumsum([0, *(f.tokens for f in files)]).tolist()
    return [{"path": f.path, "docs": f.docs, "tokens": f.tokens, "start": start} for f, start in zip(files, before)]


def read_footer(source: pa.NativeFile) -> tuple[dict, EliasFano, EliasFano]:
    """(the footer, the document ids less the first, the ends) of an open file."""
    size = source.size()
    source.seek(size - 8)
    length = int.from_bytes(source.read(8), "little")
    source.seek(size - 8 - length)
    about = json.loads(source.read(length))
    source.seek(len(MAGIC) + about["width"] * about["tokens"])
    doc_ids, ends = (EliasFano.decode(x, source.read(x["bytes"])) for x in (about["doc_ids"], about["ends"]))
    return about, doc_ids, ends


def read_token_files(spark: SparkSession, folder: str, files: list[dict], docs_at_once: int = 4096) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the crc32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(file["path"]) as source:
                about, doc_ids, ends = read_footer(source)
                source.seek(len(MAGIC))
                start = 0
                for at in range(0, ends.count, docs_at_once):
                    places = np.arange(at, min(at + docs_at_once, ends.count))
                    stops = ends.select(places).astype(np.int64)
                    starts = np.concatenate([[start], stops[:-1]])
                    sums = [zlib.crc32(np.frombuffer(source.read(about["width"] * n), f"<u{about['width']}").astype("<u4")) for n in (stops - starts).tolist()]
                    named = places >= about["nulls"]
                    ids = np.zeros(len(places), np.int64)
                    ids[named] = (doc_ids.select(places[named] - about["nulls"]) + np.uint64(about["first"] % 2**64)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, mask=~named), "start": file["start"] + starts,
                        "n_tokens": stops - starts, "ids_crc32": pa.array(sums, pa.int64()),
                    })
                    start = int(stops[-1])

    listed = spark.createDataFrame([(f["path"], f["start"]) for f in files], "path string, start long")
    return listed.repartition(max(1, len(files)), F.col("path")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
