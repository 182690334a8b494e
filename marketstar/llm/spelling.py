"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Every rotation of a word and its end mark is a row.  Two words that differ in one letter have rotations that
agree but for the last letter; where one word lacks a letter, a whole rotation of it is the other's without
the last.  So neighbours lie together when rotations are sorted by the part before the edited letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.llm import words as w
from marketstar.session import checkpoint_root

#: Runs of the letters A to Z (lower-cased first) and of U+00C0 to U+00FF in UTF-8.
LETTERS = rb"(?:[a-z]|\xc3[\x80-\xbf])"
END = "$"  # marks the end of a word
LONG = 64  # letters before the edited one from which on hashes name them, as their text grows with the square


def _count(batches: Iterable[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    pattern = re.compile(LETTERS + rb"{%d,}" % min_length)
    for chunk in w.chunks(batches, "text"):
        found = Counter()
        for text in chunk.column("text").cast(pa.binary()).to_pylist():
            found.update(w.count_matches(pattern, (text or b"").lower()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()),
                                          pa.array(list(found.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The words of all texts with their number of occurrences: (word, n).

    A word is a whole run of letters from A to Z, in lower case, and from U+00C0 to U+00FF, unchanged.
    """
    return (docs.select("text").mapInArrow(lambda b: _count(b, min_length), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _long_rotations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What _rotations gives for each word from LONG letters on, with two hashes in place of each prefix."""
    mixed = np.random.default_rng(3).integers(1, 1 << 63, 2, np.uint64)
    for batch in batches:
        for number, n, word in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "word"))):
            letters = np.frombuffer((word + END).encode("utf-32-le"), np.uint32).astype(np.uint64)
            turned, starts = np.concatenate((letters, letters)), np.arange(len(letters))
            for size in (len(letters), len(letters) - 1)[:1 + (len(letters) > LONG)]:
                names = [w.range_hashes(w.mix(turned + m), starts, starts + size) for m in mixed]
                kept = starts if size == len(letters) else starts[1:]  # an end mark is not edited
                last = letters[kept - 1]
                first = (last != letters[kept - 2]) if size < len(letters) else np.ones(len(kept), bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{a:016x}{b:016x}" for a, b in zip(*(x[kept].tolist() for x in names))], pa.string()),
                    pa.array(np.full(len(kept), number)), pa.array(np.full(len(kept), n)),
                    pa.array(np.full(len(kept), size == len(letters))), pa.array(first)],
                    ["prefix", "id", "n", "whole", "first"])


def _rotations(words: DataFrame) -> DataFrame:
    """Rows (prefix, id, n, whole, first) for each rotation of each word (id, word, n).

    prefix is the rotation, once whole and once without its last letter, the edited one.  first is false for
    a letter that repeats the one before it: leaving out either gives the same word, which counts once.
    """
    at = F.col("at")
    rotation = F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)"))
    turned = (words.where(F.length("word") < LONG)
              .select("id", "n", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
              .select("id", "n", "at", rotation.alias("rotation"),
                      ((at < 2) | F.expr("substring(word, at, 1) != substring(word, at - 1, 1)")).alias("first")))
    whole = turned.where(F.length("rotation") < LONG).select(F.col("rotation").alias("prefix"), "id", "n", F.lit(True).alias("whole"), F.lit(True).alias("first"))
    edited = turned.where(at > 0).select(F.expr("substring(rotation, 1, length(rotation) - 1)"), "id", "n", F.lit(False), "first")
    long = words.where(F.length("word") >= LONG - 1).select("id", "n", "word").mapInArrow(
        _long_rotations, "prefix string, id bigint, n bigint, whole boolean, first boolean")
    return whole.union(edited).union(long)


def near_words(words: DataFrame) -> DataFrame:
    """Per word (id, word, n) with near words: (id, n_near, best), best being the (n, -id) of the most frequent.

    A group of rotations holds a word for each letter at most, so none grows with the data.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "id")
    pair = F.struct("n", (-F.col("id")).alias("order"))
    near = F.when(F.col("whole"), F.count_if(~F.col("whole") & F.col("first")).over(group)).otherwise(
        F.count_if(~F.col("whole")).over(group) - 1 + F.when(F.col("first"), F.count_if("whole").over(group)).otherwise(0))
    return (_rotations(words)
            .select("id", near.alias("near"), F.count("*").over(group).alias("size"),
                    F.coalesce(F.lag(F.lit(1)).over(ranked), F.lit(0)).alias("later"),
                    F.first(pair).over(ranked).alias("top"), F.lead(pair).over(ranked).alias("next"))
            .where("size > 1")
            .groupBy("id").agg(F.sum("near").alias("n_near"),
                               F.max(F.when(F.col("later") == 1, F.col("top")).otherwise(F.col("next"))).alias("best")))


def _follow(forms: DataFrame) -> DataFrame:
    """The last word that forms (id, root) lead to from each id; every pass doubles the steps taken."""
    while True:
        onward = forms.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = forms.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"),
                                                          F.col("further").isNotNull().alias("moved")).checkpoint()
        forms = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of docs (text) with the form that each is a variant of: (word, form, root, n, n_near, form_n).

    Words are those of count_words.  Two are near if one inserted, deleted or replaced letter turns one into
    the other.  A word's form is its most frequent near word (ties: the smallest), if that occurs at least
    ratio times as often, which must be more than once; else null.  root is where forms lead to in the end, or the word
    itself.  Null and empty texts have no words, and repeated rows count.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    checkpoint_root(docs.sparkSession)
    # Numbers in the order of the words stand for them from here on.
    words = count_words(docs, min_length, min_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    found = words.select("id", "n").join(near_words(words), "id").select(
        "id", "n_near", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.order")).alias("form"), F.col("best.n").alias("form_n")).checkpoint()
    formed = found.where("form is not null")
    roots = _follow(formed.select("id", F.col("form").alias("root")))
    names = formed.join(roots, "id").select("id", "form", "root", "form_n")
    text = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    names = names.join(text("form"), "form").join(text("root"), "root").select("id", "form_word", "root_word", "form_n")
    return (words.join(found.select("id", "n_near"), "id", "left").join(names, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
