"""Rank documents for query texts by the words that they share.

Only the terms of the queries matter.  Documents become tiles of their impacts on these terms, queries tiles
of the terms' weights, and matrix products add up the scores.  All numbers are whole and every product stays
below 2**53, so the sums are exact whatever their order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.llm import words as w
from marketstar.session import checkpoint_root

#: ASCII letters and digits, and everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
QUERY_BYTES = 1 << 20  # text of the queries that are answered in one pass over the documents, about
DOCUMENTS = 1024  # in a tile
TERMS = 2048  # in a tile
IMPACT = 10 ** 6  # impacts stay below

RESULT = "item_id bigint, doc_id bigint, score bigint"


def _terms(text: str | bytes | None) -> Counter[bytes]:
    """The terms of a text and how often each occurs; A to Z count as lower case."""
    text = text.encode() if isinstance(text, str) else text or b""
    return w.count_matches(TERM, text.lower())


def _profiles(batches: Iterable[pa.RecordBatch], numbers) -> Iterator[pa.RecordBatch]:
    """Per document with terms: their number, and those that queries hold with their occurrences."""
    known = numbers.value
    for chunk in w.chunks(batches, "text"):
        ids, totals, terms, counts = [], [], [], []
        for doc, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").cast(pa.binary()).to_pylist()):
            found = _terms(text)
            if found:
                shared = [(known[t], n) for t, n in found.items() if t in known]
                ids.append(doc)
                totals.append(found.total())
                terms.append([t for t, _ in shared])
                counts.append([n for _, n in shared])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                          pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each item; of equal ones, those of the smaller documents."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], doc[kept], score[kept]


def _score(batches: Iterable[pa.RecordBatch], shared, docs: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of this task for each item."""
    items, weights, starts, terms = shared.value
    row = np.repeat(np.arange(len(items)), np.diff(starts))
    size = min(TERMS, (2 ** 53 - 1) // (IMPACT * max(1, int(weights.max(initial=0)))))
    tiles = []
    for first in range(0, len(weights), size):
        tile = np.zeros((min(size, len(weights) - first), len(items)))
        inside = (terms >= first) & (terms < first + size)
        tile[terms[inside] - first, row[inside]] = weights[terms[inside]]
        tiles.append(tile)
    top = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(len(items), np.int64)  # lower scores cannot be among the best any more
    for whole in batches:
        for at in range(0, len(whole), DOCUMENTS):
            batch = whole.slice(at, DOCUMENTS)
            counts = batch.column("counts")
            held = np.repeat(np.arange(len(batch)), counts.value_lengths().to_numpy())
            term, tf = batch.column("terms").flatten().to_numpy(), counts.flatten().to_numpy()
            share = np.array([10 + 90 * n * docs // length for n in batch.column("n").to_pylist()], np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * share[held])
            scores = np.zeros((len(batch), len(items)), np.int64)
            for number, tile in enumerate(tiles):
                inside = term // size == number
                impacts = np.zeros((len(batch), len(tile)))
                impacts[held[inside], term[inside] - number * size] = impact[inside]
                scores += (impacts @ tile).astype(np.int64)
            doc, item = np.nonzero(scores >= least)
            new = item, batch.column("doc_id").to_numpy()[doc], scores[doc, item]
            top = _best(*(np.concatenate(x) for x in zip(top, new)), k)
            last = np.flatnonzero(np.bincount(top[0], minlength=len(items)) == k)
            least[last] = top[2][np.searchsorted(top[0], last, "right") - 1]
    yield pa.RecordBatch.from_arrays([pa.array(items[top[0]]), pa.array(top[1]), pa.array(top[2])], ["item_id", "doc_id", "score"])


def _rank_for(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """Unmerged best documents for some queries; docs are read once and their profiles kept."""
    context = docs.sparkSession.sparkContext
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    known = context.broadcast(numbers)
    profiles = docs.mapInArrow(lambda b: _profiles(b, known),
                               "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").checkpoint()
    count, length = profiles.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    # One row for each term of the queries at most.
    for term, held in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
    starts = np.cumsum([0, *map(len, queries.values())])
    terms = np.array([numbers[t] for found in queries.values() for t in found], np.int64)
    shared = context.broadcast((np.array(list(queries), np.int64), weights, starts, terms))
    return profiles.mapInArrow(lambda b: _score(b, shared, count, length, k), RESULT)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (doc_id, text) that match each item (item_id, text) best: (item_id, rank, doc_id, score).

    A term's weight w falls with the documents that hold it; a document's impact rises with the term's
    occurrences tf and falls with the document's length.  The score adds up w * impact over the item's different terms:
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and impact = 10**9 * tf div (1000 * tf + 8 * m), where m = 10 +
    90 * n * N div L for n terms in the document and L in all N documents that have any.

    Scores of 0 don't count, and ties go to the smaller doc_id.  Rows with a null id take no part, null texts
    have no terms, and rows that repeat an item_id add their terms to the same item.  Repeated documents
    all count.  Items are answered in groups of about QUERY_BYTES of text, each with a pass over the documents.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    groups = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    found = spark.createDataFrame([], RESULT)
    for group in range(groups):
        queries: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            queries.setdefault(item, set()).update(_terms(text))
        if any(queries.values()):
            found = found.union(_rank_for(docs, queries, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return rank_documents(read("documents"), read("benchmark"))
