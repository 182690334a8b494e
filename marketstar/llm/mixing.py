"""Mix sources of documents to target shares by balanced sampling (the cube method).

A source that should give 1.4 times its words takes every document once and draws 40% of them a second
time.  The draw moves the fractional probabilities of three documents at a time along the direction
that changes neither the expected number of words nor that of documents, until each is 0 or 1.  That
runs in blocks of about a thousand documents; the two or so left undecided in each block meet in the
next pass, and the last dozen of a source land on the choice closest to its target.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.llm.words import WORD
from marketstar.session import checkpoint_root

#: Documents whose probabilities one task moves together.
BLOCK = 1000
#: Documents of a source that are left for the landing, besides the two that a flight leaves.
LANDING = 12
SALTS = 16


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Per source: its size and its target, from rows of (source, size).

    Sources in code-point order, null last, weigh as in weights, repeating.  All of them share the total
    size by weight; none gets more than most times its own size, and what is over goes to the others.
    """
    everything = Window.orderBy("share", "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("share", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("share", "source").rowsBetween(0, Window.unboundedFollowing)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), order % len(weights) + 1)
    cap = F.col("source_size") * most
    # In order of cap for each unit of weight, sources reach their caps one after the other; `level` is what
    # a unit of weight gets if exactly the sources before this one are at their caps.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    return (totals.withColumn("weight", weight).withColumn("cap", cap).withColumn("share", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("share") > F.col("level"), F.col("level")), True).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def _fly(sizes: np.ndarray, counts: np.ndarray, p: np.ndarray, draw: np.random.Generator) -> None:
    """Move p in place until at most two entries lie strictly between 0 and 1."""
    active: list[int] = []
    for i in range(len(p)):
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            u = np.array([sizes[b] * counts[c] - sizes[c] * counts[b], sizes[c] * counts[a] - sizes[a] * counts[c],
                          sizes[a] * counts[b] - sizes[b] * counts[a]], float)
            if not u.any():  # all alike: balance the number of documents alone
                u = np.array([counts[b], -counts[a], 0.0])
            u /= np.abs(u).max()
            x = p[active]
            with np.errstate(divide="ignore", invalid="ignore"):
                up = np.nanmin(np.where(u > 0, (1 - x) / u, np.where(u < 0, -x / u, np.inf)))
                down = np.nanmin(np.where(u > 0, x / u, np.where(u < 0, (x - 1) / u, np.inf)))
            x = x + up * u if draw.random() * (up + down) < down else x - down * u
            x[x < 1e-9], x[x > 1 - 1e-9] = 0, 1
            p[active] = x
            active = [k for k, v in zip(active, x) if 0 < v < 1]


def _settle(key: tuple, rows: pa.Table, last: bool) -> pa.Table:
    """One flight over a block; with last, also decide what it leaves open."""
    rows = rows.sort_by([("weight", "descending"), ("unit", "ascending")])
    sizes, counts, p = (rows[c].to_numpy().astype(float) for c in ("weight", "rows", "p"))
    draw = np.random.default_rng(zlib.crc32(repr([k.as_py() for k in key]).encode()))
    landing = np.unique(np.linspace(0, len(p) - 1, LANDING if last else 0).astype(int))  # some of every size
    flying = np.setdiff1d(np.arange(len(p)), landing)
    flown = p[flying]
    _fly(sizes[flying], counts[flying], flown, draw)
    p[flying] = flown
    undecided = np.flatnonzero((p > 0) & (p < 1))
    if last and len(undecided):
        choices = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        miss = np.abs((choices - p[undecided]) @ np.stack((sizes[undecided], counts[undecided]), 1)).sum(1)
        p[undecided] = choices[miss.argmin()]
    return rows.set_column(rows.schema.get_field_index("p"), "p", pa.array(p))


def _with_source(units: DataFrame, facts: DataFrame) -> DataFrame:
    """Join facts about each source; there are SALTS copies of them, so a large source joins in many tasks."""
    facts = facts.withColumnRenamed("source", "_source").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int")
    return units.join(facts, F.col("source").eqNullSafe(F.col("_source")) & (salt == F.col("_salt"))).drop("_source", "_salt")


def draw_copies(docs: DataFrame, weights: tuple = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    docs needs doc_id, source and size (words).  Rows equal in all three are one row here and are taken
    equally often; `rows` says how many they are.  Null ids and sources are values like others, a null size is 0.
    """
    checkpoint_root(docs.sparkSession)
    units = (docs.groupBy("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
             .agg(F.count("*").alias("rows")).withColumn("weight", F.col("size") * F.col("rows")).checkpoint())
    targets = source_targets(units.select("source", F.col("weight").alias("size")), weights, most).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = (_with_source(units, targets)
             .withColumn("whole", F.floor(ratio + 1e-9)).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
             .withColumn("unit", F.xxhash64("doc_id", "size")))
    settled, level = [], 0
    while True:
        # Blocks of one source; a source of any size is spread over as many as it needs.
        sizes = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).checkpoint()
        last = (sizes.agg(F.max("blocks")).first()[0] or 1) <= 1
        moved = _with_source(units, sizes).withColumn("block", F.pmod(F.xxhash64("unit", F.lit(level)), "blocks")).drop("blocks")
        schema = moved.schema
        moved = moved.groupBy("source", "block").applyInArrow(
            lambda key, rows: _settle(key, rows, last), schema).drop("block").checkpoint()
        is_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(moved.where(~is_open))
        if last:
            break
        units, level = moved.where(is_open), level + 1
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result.select("doc_id", "source", "size", "rows", "source_size", "target",
                         (F.col("whole") + F.col("p")).cast("bigint").alias("copies"))


def count_words(text: str = "text"):
    """Number of words in a text; none in a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(docs: DataFrame, weights: tuple = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The documents that the mix takes, with their columns as they were; one taken twice is there twice.

    Rows equal in doc_id, source and size are taken equally often, so many of them meet a target less closely.
    """
    units = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source", count_words().alias("size")).alias("own"))
    copies = draw_copies(units.select("own.*"), weights, most)
    copies = copies.where("copies > 0").select(F.struct("doc_id", "source", "size").alias("unit"), "copies")
    return (units.join(copies, F.col("own").eqNullSafe(F.col("unit")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", count_words().alias("size"))
    return (draw_copies(docs).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
