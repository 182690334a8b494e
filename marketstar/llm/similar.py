"""Find documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Chosen-path join: each run puts a document into buckets named by shingles sampled from its set (the
smallest by a hash, so that similar sets sample alike).  A bucket that is too large is split again by
further samples.  Documents in one bucket are compared, first by short sketches, then exactly, and runs
repeat until two documents at the threshold have met with the target probability.

Documents with the same shingles are one entry throughout, so copies never form pairs.  Links between
different texts are counted in the task that finds them and leave it as one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.llm import words as w
from marketstar.llm.components import connected_components
from marketstar.session import checkpoint_root

SKETCH = 64  # samples kept of each set
SPLITS = 2  # shingles that a set is split on at a time
DEPTH = 3  # how often a large bucket is split
LEAF = 500  # entries compared at once; larger buckets are compared in blocks of this size


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which sets at the threshold have met with probability recall, even in the deepest bucket."""
    met = (1 - (1 - threshold) ** SPLITS) ** DEPTH
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _shingles(chunk: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each different shingle; a shorter text is one shingle."""
    found = w.split_words(chunk.column("text"))
    hashes = found.hashes()
    starts, shingles = found.windows(size, hashes)
    texts = found.texts[starts]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    texts = np.append(texts, short)
    shingles = np.append(shingles, w.range_hashes(hashes, found.first[short], found.first[short + 1]))
    order = np.lexsort((shingles, texts))
    texts, shingles = texts[order], shingles[order]
    new = np.concatenate(([True], (np.diff(texts) > 0) | (np.diff(shingles) > 0)))[:len(texts)]
    return texts[new], shingles[new]


def _sketch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The digest, size and sketch of each set; texts without words have none and are left out."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
    for chunk in w.chunks(batches, "text"):
        texts, shingles = _shingles(chunk, size)
        if not len(texts):
            continue
        starts = np.flatnonzero(np.diff(texts, prepend=-1))
        sums = [np.add.reduceat(w.mix(shingles * f), starts) for f in factors[:2]]
        least = np.stack([np.minimum.reduceat((shingles * f) >> np.uint64(32), starts) for f in factors], 1)
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id").take(pa.array(texts[starts])),
            pa.array([a.tobytes() for a in np.stack(sums, 1)], pa.binary()),
            pa.array(np.diff(np.append(starts, len(texts))), pa.int32()),
            pa.FixedSizeListArray.from_arrays(pa.array(least.astype(np.uint32).view(np.int32).ravel()), SKETCH)
            .cast(pa.list_(pa.int32()))], ["doc_id", "digest", "n", "sketch"])


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Add the whole set of each text, as 4 bytes a shingle, in place of the text."""
    for chunk in w.chunks(batches, "text"):
        texts, shingles = _shingles(chunk, size)
        cuts = np.searchsorted(texts, np.arange(len(chunk) + 1))
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        sets = [short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([*(chunk.column(n) for n in ("entry", "places")), pa.array(sets, pa.binary())],
                                         ["entry", "places", "shingles"])


def _groups(table: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """The rows of each comparison (bucket, left, right) in a table of several."""
    table = table.sort_by([(n, "ascending") for n in ("bucket", "left", "right", "entry")])
    keys = [table[n].to_numpy() for n in ("bucket", "left", "right")]
    new = np.any([np.diff(k, prepend=k[:1] - 1 if len(k) else 0) != 0 for k in keys], 0)
    cuts = np.append(np.flatnonzero(new), len(table))
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            yield np.arange(a, b), table.slice(a, b - a)


def _across(table: pa.Table) -> np.ndarray:
    """Which pairs a comparison is for: those between its two blocks, or all of its one block."""
    left, right, block = table["left"][0].as_py(), table["right"][0].as_py(), table["block"].to_numpy()
    pairs = np.triu(np.ones((len(block),) * 2, bool), 1)
    return pairs if left == right else pairs & (block[:, None] != block)


def _candidates(table: pa.Table, threshold: float) -> pa.Table:
    """The rows that a sketch finds similar to another row of their comparison."""
    slack = 4.5 * math.sqrt(SKETCH * threshold * (1 - threshold))
    keep = []
    table = table.sort_by([(n, "ascending") for n in ("bucket", "left", "right", "entry")])
    for rows, group in _groups(table):
        sketch = group["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH).astype(np.uint8)
        same = np.zeros((len(rows),) * 2, np.uint8)
        for column in sketch.T:
            same += column[:, None] == column
        near = (same >= SKETCH * threshold - slack) & _across(group)
        keep.append(rows[near.any(0) | near.any(1)])
    return table.take(pa.array(np.concatenate(keep) if keep else np.zeros(0, np.int64))).drop_columns(["sketch", "range"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets),) * 2, np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        block = np.zeros((len(sets), 4096 if b < len(column) else int(column[-1]) - start + 1), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        total += block @ block.T
    return total


def _lowest(linked: np.ndarray) -> np.ndarray:
    """The first row that links lead to from each row, over any number of others."""
    lowest = np.full(len(linked), -1)
    for row in range(len(linked)):
        new = np.array([row] if lowest[row] < 0 else [], int)
        while len(new):
            lowest[new] = row
            new = np.flatnonzero(linked[new].any(0) & (lowest < 0))
    return lowest


def _links(table: pa.Table, threshold: float) -> pa.Table:
    """Per row: the documents similar to it that no earlier bucket holds both of, and the smallest that links lead to."""
    out = []
    for _, group in _groups(table):
        sets = [np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        overlap = _overlaps(sets)
        similar = (overlap >= threshold * (sizes[:, None] + sizes - overlap) - 1e-3) & _across(group)
        if not similar.any():
            continue
        entry, weight, bucket = (group[n].to_numpy() for n in ("entry", "copies", "bucket"))
        buckets = group["buckets"].to_pylist()
        width = max(map(len, buckets))
        # Buckets before this one, in a common order; padding differs in each row and so is never shared.
        before = np.array([[b if b < bucket[0] else None for b in row] + [None] * (width - len(row)) for row in buckets], object)
        known = np.unique([b for b in before.ravel() if b is not None]).astype(np.int64)
        member = np.zeros((len(sets), len(known)), np.float32)
        for i, row in enumerate(before):
            member[i, np.searchsorted(known, [b for b in row if b is not None])] = 1
        fresh = similar & (member @ member.T == 0) if len(known) else similar
        fresh, similar = fresh | fresh.T, similar | similar.T
        rows = np.flatnonzero(similar.any(1))
        out.append(pa.table({"a": entry[rows], "b": entry[_lowest(similar)[rows]], "links": (fresh @ weight)[rows]}))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
    return pa.concat_tables([t.cast(schema) for t in out]) if out else schema.empty_table()


def _compare_in(places: DataFrame, ranges: int) -> DataFrame:
    """Number the tasks; each makes the comparisons of many buckets."""
    return places.withColumn("range", F.pmod(F.xxhash64("bucket", "left", "right"), F.lit(ranges)).cast("int"))


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of docs (doc_id, text): (doc_id, class_id, n_links, same_as).

    class_id is the smallest id that links lead to, n_links the number of other documents whose shingles
    are similar, copies included, and same_as the smallest id with the same shingles.  A text shorter than
    size words is one shingle.  Null and blank texts are similar to nothing; null ids get a null class.
    Rows with the same id count as copies of one document only if their texts agree.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = (docs.where("doc_id is not null").mapInArrow(
        lambda b: _sketch(b, size), "doc_id bigint, digest binary, n int, sketch array<int>").checkpoint())
    entries = (sketched.groupBy("digest").agg(F.min("doc_id").alias("entry"), F.count("*").alias("copies"),
                                              F.min("sketch").alias("sketch")).checkpoint())

    # Split the sets into buckets; those with one entry are done, those with too many are split again.
    coordinates = [F.lit(i) for i in range(SPLITS * runs_for(threshold, recall))]
    name = lambda *path: F.xxhash64(*path)
    paths = entries.select("entry", F.explode(F.array(*(name(i, F.col("sketch")[i]) for i in coordinates))).alias("bucket"))
    leaves = []
    for depth in range(1, DEPTH + 1):
        paths = paths.distinct().checkpoint()
        sizes = paths.groupBy("bucket").count().where("count > 1").checkpoint()
        paths = paths.join(sizes, "bucket")
        if depth == DEPTH or sizes.where(F.col("count") > LEAF).isEmpty():
            leaves.append(paths)
            break
        leaves.append(paths.where(F.col("count") <= LEAF))
        at = [F.pmod(name("bucket", F.lit(k)), F.lit(SKETCH)).cast("int") for k in range(SPLITS)]
        paths = (paths.where(F.col("count") > LEAF).join(entries.select("entry", "sketch"), "entry")
                 .select("entry", F.explode(F.array(*(name("bucket", i, F.get("sketch", i)) for i in at))).alias("bucket")))
    placed = leaves[0]
    for more in leaves[1:]:
        placed = placed.union(more)

    # Compare in blocks: an entry of block b meets each block once, itself included.
    blocks = F.ceil(F.col("place.count") / LEAF).cast("int")
    placed = placed.groupBy("entry").agg(F.collect_list(F.struct("bucket", "count")).alias("all"))
    places = (placed.join(entries.select("entry", "copies", "sketch"), "entry")
              .select("entry", "copies", "sketch", F.col("all.bucket").alias("buckets"), F.explode("all").alias("place"))
              .withColumn("block", F.pmod(F.xxhash64("entry"), blocks).cast("int"))
              .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("entry", "copies", "sketch", "buckets", F.col("place.bucket").alias("bucket"), "block",
                      F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    light = places.drop("sketch").schema
    places = (_compare_in(places, ranges).groupBy("range")
              .applyInArrow(lambda t: _candidates(t, threshold), light)
              .groupBy("entry").agg(F.collect_list(F.struct("copies", "buckets", "bucket", "block", "left", "right"))
                                    .alias("places")).checkpoint())

    # Only entries with a candidate bring their whole sets.
    texts = (docs.join(places, docs["doc_id"] == places["entry"]).select("entry", "places", "text")
             .mapInArrow(lambda b: _sets(b, size), T.StructType([*places.schema.fields, T.StructField("shingles", T.BinaryType())])))
    found = (_compare_in(texts.select("entry", "shingles", F.explode("places").alias("p")).select("entry", "shingles", "p.*"), ranges)
             .groupBy("range").applyInArrow(lambda t: _links(t, threshold), "a bigint, b bigint, links bigint").checkpoint())
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = connected_components(found.select("a", "b")).join(links, "node")
    entries = (entries.join(labels, F.col("entry") == F.col("node"), "left")
               .select("digest", "entry", "copies", F.coalesce("label", "entry").alias("label"),
                       F.coalesce("links", F.lit(0)).alias("links")).where("copies > 1 or links > 0").checkpoint())

    linked = sketched.select("doc_id", "digest").join(entries, "digest").groupBy(F.col("doc_id").alias("id")).agg(
        F.min("label").alias("label"), F.max(F.col("links") + F.col("copies") - 1).alias("links"), F.min("entry").alias("entry"))
    return (docs.select("doc_id").join(linked, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("label", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("entry", "doc_id").alias("same_as")))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class of similar documents and how many others are similar to it."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
