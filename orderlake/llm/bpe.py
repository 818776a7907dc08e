"""Byte-level BPE as DuckDB queries inside each Spark task.

Token positions are rows.  A recursive query joins neighbouring tokens with
the merge table and contracts each word's leftmost pair of least rank until
no pair is left; decoding aggregates the tokens' bytes in their order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderlake.llm.pieces import PieceIds, flattened, text_batches

#: The published split pattern of the byte-level vocabulary; white space by its Unicode property.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Every way to make a token of two others.  A merge is `steady` if no token that
#: begins or ends with its result has a lower rank: then all its places in a word can be
#: contracted at once, as they would be one after the other.
MERGES_SQL = """
CREATE TABLE merges AS
WITH splits AS (
    SELECT rank, token[:cut] AS head, token[cut + 1:] AS tail
    FROM (SELECT rank, hex(bytes) AS token, unnest(range(2, len(hex(bytes)), 2)) AS cut FROM vocabulary)
), named AS (
    SELECT a.rank AS head, b.rank AS tail, s.rank AS token
    FROM splits s JOIN codes a ON a.code = s.head JOIN codes b ON b.code = s.tail
), least AS (
    SELECT part, min(token) AS token
    FROM (SELECT head AS part, token FROM named UNION ALL SELECT tail, token FROM named) GROUP BY part
)
SELECT n.head, n.tail, n.token, coalesce(l.token > n.token, true) AS steady
FROM named n LEFT JOIN least l ON l.part = n.token
"""

ENCODE_SQL = """
WITH RECURSIVE parts(round, word, pos, token) AS (
    SELECT 0, word, pos, token FROM letters
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT n.word, n.pos, n.place, n.after, m.token, m.steady, m.head = m.tail AS twins
            FROM (
                SELECT word, pos, token, row_number() OVER byte AS place, lead(token) OVER byte AS following, lead(pos) OVER byte AS after
                FROM parts WINDOW byte AS (PARTITION BY word ORDER BY pos)
            ) n JOIN merges m ON m.head = n.token AND m.tail = n.following
        ), least AS (
            SELECT word, min(token) AS token, arg_min(pos, token * 4294967296 + pos) AS leftmost FROM pairs GROUP BY word
        ), hits AS (
            SELECT p.*, place - row_number() OVER (PARTITION BY p.word ORDER BY pos) AS run
            FROM pairs p JOIN least l ON l.word = p.word AND l.token = p.token
            WHERE p.steady OR p.pos = l.leftmost
        ), taken AS MATERIALIZED (
            SELECT word, pos, after, token FROM hits
            QUALIFY NOT twins OR row_number() OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1
        )
        SELECT p.round + 1, p.word, p.pos, coalesce(t.token, p.token)
        FROM parts p SEMI JOIN least l ON l.word = p.word
        LEFT JOIN taken t ON t.word = p.word AND t.pos = p.pos
        ANTI JOIN taken gone ON gone.word = p.word AND gone.after = p.pos
    )
)
SELECT word, list(token ORDER BY pos) AS ids
FROM parts JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) last USING (word, round)
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, unhex(coalesce(string_agg(code, '' ORDER BY pos), '')) AS bytes
FROM tokens JOIN codes ON codes.rank = tokens.token GROUP BY text ORDER BY text
"""
TOKENS_AT_ONCE = 500_000


class Vocabulary:
    """The tables of one rank file in an in-memory DuckDB database of one thread."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranked = [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)]
        self.ranks = dict(ranked)
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        vocabulary = pa.table({"bytes": pa.array([t for t, _ in ranked], pa.binary()), "rank": pa.array([r for _, r in ranked], pa.int32())})
        self.db.register("given", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.execute("CREATE TABLE codes AS SELECT hex(bytes) AS code, rank FROM vocabulary")
        self.db.execute(MERGES_SQL)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words, each on its own; a word that is a token has its id alone."""
        found = {word: [self.ranks[word]] for word in words if word in self.ranks}
        rest = [word for word in dict.fromkeys(words) if word not in found]
        if rest:
            lengths = np.fromiter(map(len, rest), np.int64)
            spelled = self.letters[np.frombuffer(b"".join(rest), np.uint8)]
            letters = pa.table({"word": np.repeat(np.arange(len(rest)), lengths), "pos": np.arange(len(spelled)), "token": spelled})
            self.db.register("letters", letters)
            found |= zip(rest, self.db.sql(ENCODE_SQL).to_arrow_table().column("ids").to_pylist())
        return [found[word] for word in words]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces of text, how many each has); the pattern splits a piece into words."""
        split = [[word.encode() for word in SPLIT.findall(piece.decode())] for piece in pieces]
        ids = iter(self.encode_words([word for words in split for word in words]))
        return flattened([[i for _ in words for i in next(ids)] for words in split])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The bytes of each text, from the ids of all texts one after the other."""
        text = 0
        while text < len(ends) - 1:
            stop = max(text + 1, int(np.searchsorted(ends, ends[text] + TOKENS_AT_ONCE, "right")) - 1)
            counts, part = np.diff(ends[text:stop + 1]), ids[ends[text]:ends[stop]]
            tokens = pa.table({"text": np.repeat(np.arange(stop - text), counts), "pos": np.arange(len(part)), "token": part})
            self.db.register("tokens", tokens)
            rows = self.db.sql(DECODE_SQL).to_arrow_table()
            decoded = dict(zip(rows.column("text").to_pylist(), rows.column("bytes").to_pylist()))
            yield from (decoded.get(i, b"") for i in range(stop - text))
            text = stop


@lru_cache(1)
def vocabulary(path: str) -> tuple[Vocabulary, PieceIds]:
    """The tables and the store of encoded pieces, one for each Python worker."""
    tables = Vocabulary(path)
    return tables, PieceIds(tables.encode_pieces, max(tables.ranks.values()))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, ``ids`` (little-endian 32-bit integers) and ``decoded``, the bytes the ids stand for.

    Every whole ``text`` is encoded without special tokens; a null text is
    empty and has no ids.  Repeated and null ids keep their rows; other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, store = vocabulary(ranks_path)
        for rows, data, offsets in text_batches(batches, "text"):
            ids, ends = store.lookup(data, offsets)
            raw = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "ids": raw.cast(pa.binary()), "decoded": pa.array(tables.decode(ids, ends), pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
