"""Long lines, search over several shards, on small rows made up for the tests."""

import random
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import lines, search


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_one_word_apart(spark):
    draw, pairs = random.Random(3), []
    for _ in range(400):
        a = [draw.choice("xyz") for _ in range(draw.randint(1, 6))]
        b = list(a)
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(b) + 1)
            b[at:at + draw.randint(0, 1)] = draw.choice([[], ["x"], ["y"]])
        pairs.append((a, b or ["z"]))

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    frame = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    found = frame.select("a", "b", lines.one_word_apart(F.col("a"), F.col("b")).alias("apart")).collect()
    assert all(row.apart == apart(row.a, row.b) for row in found)


def test_very_long_lines_are_compared_in_one_pass(spark):
    words = [f"w{i % 977}" for i in range(16_000)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[:8000] + ["new"] + words[8001:]), " ".join(words[::-1])]
    start = time.time()
    rows = {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(table(spark, texts)).collect()}
    assert rows == {0: 0, 1: 1, 2: 1, 3: 0}
    assert time.time() - start < 60


def test_shards_give_what_one_index_gives(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(3000)], [1 / (i + 1) for i in range(3000)], k=draw.randint(1, 60))) for _ in range(700)]
    texts += [texts[5]] * 30 + [None, "", " "]
    frame = table(spark, texts)
    whole, parts = (sorted(search.top_documents(frame.where("doc_id % 20 = 0"), frame, 10, size, 7).collect()) for size in (1 << 24, 4000))
    assert len(whole) > 300 and [r[:3] for r in whole] == [r[:3] for r in parts]
    assert np.allclose([r.score for r in whole], [r.score for r in parts], atol=2e-6)


def test_search_in_empty_tables(spark):
    empty, some = table(spark, []), table(spark, ["a b", None])
    assert [search.top_documents(q, d).count() for q, d in ((empty, empty), (empty, some), (some, empty))] == [0, 0, 0]


def test_later_rounds_return_only_what_may_still_count(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(900)], k=draw.randint(1, 60))) for _ in range(600)]
    frame = table(spark, texts)
    once, rounds = (search.top_documents(frame.where("doc_id % 20 = 0"), frame, 5, first_docs=first).collect() for first in (1000, 40))
    assert len(once) > 100 and sorted(r[:3] for r in once) == sorted(r[:3] for r in rounds)
    assert search.round_limits(600, 40) == [37, 150, 600]

    data, offsets = np.frombuffer(b"a b ca b da e fg h", np.uint8), np.array([0, 5, 10, 15, 18])
    shard, names = search.Shard(np.arange(4), data, offsets, 3.0), search.term_counts(np.frombuffer(b"a b", np.uint8), np.array([0, 3]))[0]
    _, ids, scores = shard.top(np.zeros(2, int), names, np.ones(2), 3, np.zeros(1))
    assert ids.tolist() == [0, 1, 2] and scores[0] == scores[1] > scores[2]
    assert shard.top(np.zeros(2, int), names, np.ones(2), 3, scores[:1])[1].tolist() == [0, 1]  # an equal score may win by its id


def test_counting_words_needs_little_more_memory_than_the_text():
    text = " ".join(f"word{i % 5000}" for i in range(400_000)).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.linspace(0, len(text), 1001).astype(np.int64)
    tracemalloc.start()
    counts = search.term_counts(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts[4].sum() >= 400_000 and peak < 10 * len(text)
