"""Passage-based quality, ranked search and token alignment against plain versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import alignment, passage_quality, term_search

VOCABULARIES = os.environ["TOKENIZER_DIR"]
PATHS = f"{VOCABULARIES}/byte_bpe_50k.json", f"{VOCABULARIES}/piece_bpe_32k.model"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [
    None, "", " ", "  ", "a ", " a", "a  b   　 c", "it's 's  don't\n\n\nx", "é,’ñ ç'é  ,́", "x\x1c y\x85 z  w", "a" * 3000, "<|endoftext|> hi <s> </s>",
    "12ab,cd12 ×é÷a", "漢字 かな" * 40, "a▁b", "nul\0 byte", "\r\n \t a", "<0x41> x", "🙂 🙂🙂 é́", "tie tie tie", "tie tie tie",
]


def table(spark, texts):
    """documents with ids in order, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, score string, rank int")


@pytest.fixture
def texts():
    draw = random.Random(11)
    letters = "aeiou éñ,.-'xyz\n  THE0_漢"
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 9))) for _ in range(300)]
    return [*ODD, *(draw.choice([" ", "", "  "]).join(draw.choices(words, k=draw.randrange(1, 120))) for _ in range(150))]


def test_shared_cuts_are_all_common_ends():
    draw = random.Random(4)
    for _ in range(500):
        size = draw.randrange(1, 60)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randrange(size)), size}) for _ in range(2))
        assert alignment.shared_cuts(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in sorted({*a} & {*b})]
    assert alignment.shared_cuts([], []) == []


def test_alignment_matches_whole_text_encoding(spark, texts):
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    single, want, links = alignment.byte_characters(), {}, {}
    for i, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw = [[bytes(single[c] for c in first.id_to_token(t)) for t in a]]
        raw.append([bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [second.id_to_piece(t)]])
        if not text or any(b"".join(x) != (" " + text).encode() for x in raw):
            want[i], links[i] = (0, 0, 0, ""), []
            continue
        ends = [{int(e): n for n, e in enumerate(np.cumsum([len(t) for t in x]))} for x in raw]
        groups, pairs, p, q = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            m, n = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[p:m])) + "|" + ",".join(map(str, b[q:n])))
            pairs.append((a[m - 1], b[n - 1]))
            p, q = m, n
        want[i], links[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()), pairs
    count, highest = Counter(p for pairs in links.values() for p in pairs), defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = alignment.align(table(spark, texts), *PATHS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == want[r.doc_id], texts[r.doc_id]
        mine = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (len(mine), sum(count[p] == highest[p[1]] for p in mine), sum(count[p] for p in mine))
    assert sum(not r.n_a for r in rows) == 3  # null, empty, and the text that has the space's own sign
    assert alignment.align(table(spark, []), *PATHS).count() == 0


def ranked(items, texts, k):
    split = [TERM.findall("".join(c.lower() if c.isascii() else c for c in t or "")) for t in texts]
    n, total, having = sum(map(bool, split)), sum(map(len, split)), Counter(t for s in split for t in {*s})
    found = []
    for item, text in items:
        scores = []
        for doc, terms in enumerate(split):
            m, tf = 25 + 75 * len(terms) * n // max(total, 1), Counter(terms)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")) if t in tf
            )
            scores += [(-score, doc)] if score else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block_bytes, batch_bytes", [(1 << 20, 1 << 20), (100, 2000)])
def test_ranking_matches_scoring_every_document(spark, texts, monkeypatch, block_bytes, batch_bytes):
    monkeypatch.setattr(term_search, "BATCH_BYTES", batch_bytes)
    items = [(0, None), (1, ""), (2, "tie TIE nowhere"), (3, "..."), *((10 + i, texts[i]) for i in range(25, 60))]
    queries = spark.createDataFrame([*items, items[2]], "item_id int, text string")
    assert sorted(map(tuple, term_search.top_documents(queries, table(spark, texts), 5, block_bytes).collect())) == ranked(items, texts, 5)


def test_accumulators_stop_early_and_stay_exact():
    draw = random.Random(9)
    raw = [" ".join(["of"] * draw.randrange(1, 5) + [f"w{draw.randrange(80)}" for _ in range(12)]).encode() for _ in range(3000)]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    queries = term_search.Queries.read([type("Row", (), {"text": "w1 w2 w3 w4 of"})])
    frequency = {t: sum(w in r.decode().split() for r in raw) for t, w in enumerate(b.decode() for b in queries.vocabulary.to_pylist())}
    queries.weigh(len(raw), frequency)
    lists = term_search.PostingLists(data, offsets, queries.vocabulary, len(raw), 40_000)
    (order, weights), = queries.plans
    kept, scores = lists.accumulate(order, weights, 5, 1)
    assert 5 <= len(kept) < len(raw)  # the frequent word opens no accumulators
    full = np.zeros(len(raw), np.int64)
    for t, w in zip(order, weights):
        part = slice(lists.begin[t], lists.begin[t + 1])
        full[lists.text[part]] += w * lists.value[part]
    assert (scores == full[kept]).all() and sorted(scores)[-5:] == sorted(full)[-5:]


def test_no_items_or_documents_give_no_ranks(spark):
    some, none = table(spark, ["a b"]), table(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert term_search.top_documents(items, none).count() == 0
    assert term_search.top_documents(items.limit(0), some).count() == 0


def test_quality_learns_which_passages_matter(spark):
    draw = random.Random(2)

    def make(bad):
        parts = [" ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(90)) for _ in range(draw.randrange(2, 6))]
        return " ".join([*parts[:1], *["BUY!! " * 90] * bad, *parts[1:]])  # made-up junk in one passage of several

    texts = [make(i % 4 == 0) for i in range(700)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(500)] + [(600, None)], "doc_id long, quality int")
    docs = table(spark, [*texts, None, ""])
    model = passage_quality.train(docs, labels)
    rows = {r.doc_id: r for r in passage_quality.score(docs, model).collect()}
    held_out = range(500, 700)
    assert len(rows) == 702 and sum(rows[i].predicted == (i % 4 > 0) for i in held_out) >= 196
    assert 0 <= rows[700].score == rows[701].score <= 1
    assert passage_quality.train(docs, labels.limit(0)) is None
    assert {r.score for r in passage_quality.score(docs, None).collect()} == {0.5}
    assert passage_quality.score(docs.limit(0), model).count() == 0


def test_attention_gradients():
    draw = np.random.default_rng(0)
    data = draw.integers(32, 127, 5000).astype(np.uint8)
    x, ends = passage_quality.passages(data, np.array([0, 0, 700, 3000, 5000]))
    labels = np.array([1.0, 0, 1, 0])
    model = passage_quality.fit(x, ends, labels, epochs=1)

    def loss():
        score = model.score(x, ends)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for weight, change in zip(model.weights[:6], model.gradients(x, ends, labels)):
        spot, old = np.unravel_index(np.abs(change).argmax(), change.shape), weight.copy()
        weight[spot] += 1e-5
        above = loss()
        weight[spot] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(change[spot], rel=1e-3)
        weight[:] = old


def test_aligned_stretches_are_not_kept():
    aligner = alignment.Aligner(*PATHS)
    tracemalloc.start()
    for chunk in range(4):
        counts, names, _ = aligner.align(pa.array([f" w{chunk}x{n}".encode() for n in range(5000)], pa.large_binary()))
        assert len(names) == len(counts) == 5000 and (counts > 0).all()
    del counts, names, _
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 500_000
