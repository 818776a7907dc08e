"""The corpus operators against brute force, on small rows made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import bpe, language, lines, packing, quality, search, simhash, substrings, token_files, toxicity
from orderlake.llm.elias_fano import EliasFano

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a  b   　 c", "it's 's  don't\n\n\nx", "é,’ñ ç'é  ,́", "x\x1c y\x85 z  w", "a" * 3000, "<|endoftext|> hi", "12ab,cd12 ×é÷a", "漢字 かな", "tie tie tie", "tie tie tie"]


def table(spark, texts, **more):
    """documents with ids in order, and columns whose names the operators use themselves."""
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, version string")


def tokenizer(name):
    found = Tokenizer.from_file(f"{VOCABULARIES}/{name}")
    found.encode_special_tokens = True
    return found


@pytest.fixture
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choice(words) for _ in range(70))
    made = [" ".join(draw.choice(words) for _ in range(draw.randrange(5, 160))) for _ in range(40)]
    return [*ODD, *made, *(f"{made[i]}\n{passage} {made[i + 1]}" for i in range(0, 30, 3)), made[3], made[3], "one two\t" * 80, "one two\t" * 70]


def test_encoding_matches_tiktoken_and_decodes(spark):
    path = f"{VOCABULARIES}/byte_bpe_50k.tiktoken"
    ranks = bpe.Vocabulary(path).ranks
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode(table(spark, ODD), path).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5, 5, 2**40, 2**63], list(range(3000))])
def test_elias_fano_gives_back_every_value(values):
    about, packed = EliasFano.encode(np.array(values, np.uint64))
    assert EliasFano.decode(about, packed).select(np.arange(len(values))).tolist() == values


def test_token_files_round_trip(spark, scratch_dir):
    folder = f"file://{scratch_dir}/ids"
    files = token_files.write_token_files(table(spark, ODD), folder, f"{VOCABULARIES}/word_bpe_49k.json")
    rows, at = sorted(token_files.read_token_files(spark, folder, files).collect()), 0
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD):
        ids = [*tokenizer("word_bpe_49k.json").encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (rows.index(row), at, len(ids), zlib.crc32(np.array(ids, "<u4")))
        at += len(ids)


def test_packing_places_every_id_once(spark, texts):
    rows = packing.pack(table(spark, texts), f"{VOCABULARIES}/byte_bpe_50k.json", 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids, at = [*tokenizer("byte_bpe_50k.json").encode(text or "", add_special_tokens=False).ids, 1], 0
        for row in sorted(pieces[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids[at:at + row.length], "<u4")))
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and int(ends[-1]).bit_count() == 1 and ends[-1] <= 256


def test_packing_tells_long_words_apart():
    texts = [b"transmission", b"transmitters", b" transmission"]
    one, other, led = packing.word_vectors(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert not np.allclose(one, other) and np.allclose(one, led)


def test_one_of_each_near_duplicate_group_stays(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, a, "x"), (1, a, "y"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (None, c, "x"), (None, c, "x"), (None, b, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, a, "x"), (2, b, "x"), (None, c, "x")]


def test_close_fingerprints_are_linked(spark):
    draw, values = random.Random(1), set()
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(40):
            near = value
            for _ in range(draw.randrange(1, 7)):
                near ^= 1 << draw.randrange(64)
            values.add(near - (near >> 63 << 64))
    values = np.array(sorted(values))
    label = np.arange(len(values))
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count((values ^ value).view(np.uint64)) <= 4):
            label[label == label[j]] = label[i]
    frame = spark.createDataFrame([(int(v),) for v in values], "bits long")
    for hot in (10_000, 15):  # with and without split anchors
        found = {r.node: r.root for r in simhash.connected_components(simhash.close_links(frame, 4, hot)).collect()}
        groups = {(label[i], found.get(v, v)) for i, v in enumerate(values.tolist())}
        assert len(groups) == len(set(label)) == len({root for _, root in groups})


def test_simhash_bits(texts):
    for text in texts:
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 4]), 42) for i in range(max(1, len(found) - 3))] if found else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash((text or "").encode()) % 2**64 == bits


def test_repeated_passages(spark, texts):
    split = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, found in enumerate(split):
        for k in range(len(found) - 49):
            first.setdefault(tuple(found[k:k + 50]), i)
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(table(spark, texts)).collect()}
    for i, found in enumerate(split):
        gone = {k + n for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < i for n in range(50)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(found), len(gone))
        assert WORD.findall(rows[i].text or "") == [w for k, w in enumerate(found) if k not in gone]
        assert gone or rows[i].text == texts[i]
    assert sum(r.n_removed for r in rows.values()) > 500 and rows[0].version == "clash"


def test_layout_around_a_removed_passage_stays(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [passage, f"Title\n\n    one  two {passage}\n\tthree\n", f"{passage} end", f"a\n{passage} b {passage}"]
    rows = {r.doc_id: r.text for r in substrings.remove_repeated_passages(table(spark, texts)).collect()}
    assert rows == {0: passage, 1: "Title\n\n    one  two\n\tthree\n", 2: "end", 3: "a\nb"}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines(spark):
    draw = random.Random(3)
    base = [[draw.choice("abcdefghij") for _ in range(draw.randrange(7, 11))] for _ in range(5)]

    def edited():
        line = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            at, kind = draw.randrange(len(line)), draw.randrange(3)
            line[at:at + (kind > 0)] = ["z"] if kind < 2 else []
        return draw.choice(["", "", " " * 8, "\t"]) + draw.choice([" ", " ", "  "]).join(line)

    short = ["All rights reserved.", "漢字かな交じり文", "a\tb\tc", "", " \t"]
    texts = [None, "", *("\n".join([*(edited() for _ in range(4)), draw.choice(short)]) for _ in range(40))]
    seen, rows = [], {r.doc_id: r.text for r in lines.remove_repeated_lines(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            found = line.split()
            if not found or not any(line == other or min(len(found), len(words)) >= 8 and near(found, words) for other, words in seen):
                kept.append(line)
            seen.append((line, found))
        assert rows[i] == (None if text is None else "\n".join(kept))
    twice = lines.remove_repeated_lines(table(spark, texts).union(table(spark, texts))).collect()
    assert len(twice) == 2 * len(texts) and all(rows[r.doc_id] == r.text for r in twice)


def test_indentation_is_no_word(spark):
    texts = [" " * 8 + "alpha", " " * 8 + "beta", "a  b  c  1  2", "a  b  c  1  3"]
    assert {r.text for r in lines.remove_repeated_lines(table(spark, texts)).collect()} == set(texts)


def test_search_scores(spark, texts):
    counts = [Counter(WORD.findall((t or "").lower())) for t in texts]
    docs, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    frame = table(spark, texts)
    found = defaultdict(list)
    for row in sorted(search.top_documents(frame.where("doc_id % 5 = 0"), frame, 4, shard_bytes=3000, block_queries=5).collect()):
        found[row.query_id].append(row.score)
    for i in range(0, len(texts), 5):
        weight = {w: n * math.log(1 + (len(texts) - docs[w] + 0.5) / (docs[w] + 0.5)) for w, n in counts[i].items()}
        scores = [sum(x * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w, x in weight.items() if w in c) for c in counts]
        assert found[i] == pytest.approx([s for s in sorted(scores, reverse=True)[:4] if s > 0], abs=1e-4)


def test_quality_counts_and_cutoffs(spark, texts):
    for row in quality.word_statistics(table(spark, texts)).collect():
        found = WORD.findall(texts[row.doc_id] or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        inside = {k + n for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for n in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(inside))
    assert quality.lowest_cutoff({0: 5000, 3: 10}, {900: 50}, 0.01, 0.05) == 899  # no lower than of use
    assert quality.lowest_cutoff({0: 100}, {900: 50}, 0.01, 0.05) == quality.TOP  # too few labels to prove anything


def test_three_hundred_good_labels_prove_a_cutoff(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    repeated = "same line\n" * 2 + plain
    texts = [plain] * 299 + [repeated] + [plain + " ##########" * 2] * 20  # made-up junk
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(320)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()} == set(range(300))


def test_language_and_toxicity_learn(spark):
    draw = random.Random(2)

    def make(letters, n):
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))

    texts = [make("abcdef" if i % 2 else "uvwxyz", 40) for i in range(600)]
    model = language.fit(texts[:500], ["ab" if i % 2 else "yz" for i in range(500)])
    rows = language.predict(table(spark, [*texts[500:], None, "12 !"]), model).collect()
    assert all(r.lang_pred == ("ab" if r.doc_id % 2 else "yz") for r in rows if r.doc_id < 100)
    assert [r.lang_pred for r in rows if r.doc_id >= 100] == ["und", "und"]
    marked = [t + (f" {t.split()[1]} gr0mbulus" if i % 5 == 0 else "") for i, t in enumerate(texts)]  # an invented insult
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = table(spark, marked)
    scores = toxicity.score(docs, toxicity.train(docs, labels.where("doc_id < 500"))).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in scores)
