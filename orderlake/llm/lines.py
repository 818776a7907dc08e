"""Removal of lines that an earlier line repeats, long ones give or take one word.

Exact copies are found by a hash of the line, whatever its length.  Beyond
that, long lines emit their deletion neighbourhood as hashed keys: the line without each
of its words in turn, and the line itself.  Two lines of equal length that
differ in one word share the key that leaves it out; a line that lacks a word
of another equals one of the other's keys.  Lines that share a key are compared
word by word, and only the earliest stays.

Most lines have no such partner, which shows before any neighbourhood is made:
one edit leaves the first or the last half of a line as it is, so only lines
that share a half with a different line take part.

Everything is DataFrame expressions.  Texts cross the network once: both joins
that need them read the same exchange, which holds rows in one packed column so
that no plan can prune it differently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import shared_folder

#: Shorter lines only go as exact copies: one word is too much of them.
MIN_WORDS = 8


def _plain(line: Column) -> Column:
    """The words of a line, parted by single spaces; white space around them is none of them."""
    return F.trim(F.regexp_replace(line, r"[ \t-\r]{2,}|[\t-\r]", " "))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal or one substitution, deletion or insertion apart.

    Up to their first difference they are equal; what follows it has to be equal too.
    """
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)

    def same_rest(at: Column) -> Column:
        return (F.abs(F.size(a) - F.size(b)) <= 1) & (
            F.slice(a, at + (F.size(a) >= F.size(b)).cast("int"), F.size(a)) == F.slice(b, at + (F.size(b) >= F.size(a)).cast("int"), F.size(b))
        )

    return F.get(F.transform(F.array(F.greatest(differ, F.lit(1)).cast("int")), same_rest), 0)


def _ends(content: Column, n: Column) -> Column:
    """Hashes of the first and the last words of a line of ``n`` words, half of them or less.

    How many is a power of two, so lines whose lengths differ by one nearly
    always agree on it; where they don't, the longer one gives both.
    """

    def half(length: Column) -> Column:
        return F.greatest(F.lit(MIN_WORDS // 2), F.pow(F.lit(2), F.length(F.bin(F.floor(length / 2))) - 1).cast("int"))

    def pair(words: Column) -> Column:
        return F.array(*[F.xxhash64(F.call_function("substring_index", content, F.lit(" "), words * side), F.lit(side)) for side in (1, -1)])

    return F.when(half(n) == half(n - 1), pair(half(n))).otherwise(F.concat(pair(half(n)), pair(half(n - 1))))


def _kept(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _near_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``id`` of each line that a different, earlier one is one word apart from.

    ``lines`` has id, first (where it first stands) and words; equal rows count once.
    The lines and their neighbourhoods are made once and kept in ``folder``.
    """
    once = lines.groupBy("id").agg(F.min(F.struct("first", "words")).alias("line"))
    lines = _kept(once.select("id", "line.first", "line.words"), f"{folder}/likely")

    # The exclusive-or of the hashes of all words, each with its place, stands for a line.
    # Without one of them, the words after it move up by a place.  Sums over the words after
    # a place are those over all words less those up to it, so one pass over a line is enough.
    spread = lines.select("id", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    hashes = spread.select("id", "n", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    line = Window.partitionBy("id").orderBy("i")
    every, so_far = (line.rowsBetween(Window.unboundedPreceding, end) for end in (Window.unboundedFollowing, Window.currentRow))
    summed = hashes.select(
        "id", "n", "i", F.bit_xor("here").over(every).alias("whole"),
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")).alias("before"),
        F.bit_xor("moved").over(every).bitwiseXOR(F.bit_xor("moved").over(so_far)).alias("after"),
    )
    whole = F.struct(F.col("whole").alias("key"), F.lit(-1).alias("gap"))
    gap = F.struct(F.col("before").bitwiseXOR(F.col("after")).alias("key"), F.col("i").alias("gap"))
    variants = _kept(summed.select("id", "n", F.inline(F.when(F.col("i") == 0, F.array(gap, whole)).otherwise(F.array(gap)))), f"{folder}/variants")
    common = variants.groupBy("key").agg(F.min("id").alias("one"), F.max("id").alias("other")).where("one <> other").select("key")
    met = variants.join(common, "key").join(lines.select("id", "first"), "id")

    # Lines of equal length have to lack the word at the same place; otherwise one lacks a word and the other is whole.
    def role(gap: Column, n: Column) -> Column:
        return F.struct(gap.alias("gap"), n.alias("n"))

    own, shorter = role(F.col("gap"), F.col("n")), role(F.lit(-1), F.col("n") - 1)
    changed, shortened = F.struct(own.alias("own"), own.alias("sought")), F.struct(role(F.lit(-2), F.col("n")).alias("own"), shorter.alias("sought"))
    lacking = met.where("gap >= 0").select("id", "first", "key", F.explode(F.array(changed, shortened)).alias("role"))
    complete = met.where("gap = -1").select("id", "first", "key", F.struct(own.alias("own"), role(F.lit(-2), F.col("n") + 1).alias("sought")).alias("role"))
    roles = lacking.union(complete).select("id", "first", "key", "role.*")
    earliest = roles.groupBy("key", F.col("own").alias("sought")).agg(F.min(F.struct("first", "id")).alias("least"))
    pairs = roles.join(earliest, ["key", "sought"]).where(F.col("least.first") < F.col("first")).select("id", F.col("least.id").alias("other")).distinct()
    known = pairs.join(lines.select("id", "words"), "id").join(lines.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
    return known.where(one_word_apart(F.col("words"), F.col("other_words"))).select("id").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and n_lines and n_removed.

    A line goes if an earlier one, by doc_id and place, is equal, whether that
    one stays or not.  Among lines of ``MIN_WORDS`` words or more it also goes
    if an earlier one has the same words or is one word apart; indentation and
    other white space between words does not count there.  Lines without a
    visible character always stay.  A null text stays null and
    has no lines; a text that loses all lines is empty.  A null doc_id comes
    first; rows that share an id are ordered by a hash of their text, and equal
    rows keep the same lines.  Other columns are kept as they are.
    """
    spark = docs.sparkSession
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("version")).alias("key")
    lines = docs.select(key, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.where(F.col("content").rlike(r"[^ \t-\r]")).withColumn("plain", _plain(F.col("content")))
    lines = lines.withColumn("n", F.length("plain") - F.length(F.replace("plain", F.lit(" "))) + 1)
    folder = f"{shared_folder(spark)}/lines-{uuid.uuid4().hex}"
    lines.select("key", "line", F.xxhash64("content").alias("id"), F.when(F.col("n") >= MIN_WORDS, _ends(F.col("plain"), F.col("n"))).alias("ends")).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    ends = places.select("id", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("id").alias("one"), F.max("id").alias("other")).where("one <> other").select("end")
    likely = ends.join(shared, "end").select("id").distinct()
    places = places.select("id", F.struct("key", "line").alias("place"))
    different = places.groupBy("id").agg(F.min("place").alias("first"), F.max("place").alias("last"))

    # The texts, by key.  Reading the packed row through a function keeps both readers' exchanges equal.
    packed = docs.select(key, F.array(F.struct(*docs.columns)).alias("row"))
    wanted = different.join(likely, "id").groupBy("first.key").agg(F.collect_list(F.struct("id", "first", "last")).alias("wanted"))
    found = packed.join(wanted, "key")
    found = found.select("wanted", F.explode(F.transform("row", lambda r: F.split(r["text"], "\n"))).alias("lines"))
    found = found.select(F.inline(F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), w["first"].alias("first"), F.split(_plain(F.get("lines", w["first"]["line"])), " ").alias("words")))))
    near = _near_lines(found, folder).withColumn("near", F.lit(True))

    repeated = different.join(near, "id", "left").where("near or first < last").select("id", "first", "near")
    gone = places.join(repeated, "id").where("near or place > first")
    gone = gone.groupBy("place.key").agg(F.collect_set("place.line").alias("gone"))
    marked = packed.join(gone, "key", "left").select("gone", F.inline(F.transform("row", lambda r: F.struct(r.alias("row"), F.split(r["text"], "\n").alias("lines")))))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return marked.select(
        *[F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
