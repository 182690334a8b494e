"""Exact search for the vectors with the greatest inner products.

Vectors count as sparse rows of whole numbers.  A task holds one block of candidates as postings, by
component, and adds each query's weighted postings into a dense array of scores.  It keeps the best few of
each query; the blocks' winners are merged at the end.  Every query meets every candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

CANDIDATES = 4096  # in a block
QUERIES = 2048  # in a block


def _weights(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of all components that are not 0."""
    lists = table["weights"].combine_chunks()
    lengths = pa.compute.list_value_length(lists).to_numpy()
    rows = np.repeat(np.arange(len(table)), lengths)
    terms = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = lists.flatten().to_numpy()
    return rows[values != 0], terms[values != 0], values[values != 0]


def _score(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The best k + 1 candidates in this block for each query."""
    rows, terms, values = _weights(candidates)
    order = np.argsort(terms, kind="stable")
    rows, terms, values = rows[order], terms[order], values[order]
    ids, copies = candidates["vec_id"].to_numpy(), candidates["copies"].to_numpy()
    own = candidates["row"].to_numpy()
    asked, asked_terms, asked_values = _weights(queries)
    begin, finish = np.searchsorted(terms, asked_terms), np.searchsorted(terms, asked_terms, "right")
    cuts = np.searchsorted(asked, np.arange(len(queries) + 1))
    out = []
    for q in range(len(queries) if len(candidates) else 0):
        scores = np.zeros(len(ids), np.int64)
        for t in range(cuts[q], cuts[q + 1]):
            scores[rows[begin[t]:finish[t]]] += asked_values[t] * values[begin[t]:finish[t]]
        best = np.arange(len(ids))
        if len(ids) > k + 1:
            best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])  # with all ties
        best = best[np.lexsort((ids[best], -scores[best]))][:k + 1]
        out.append((np.full(len(best), q), own[best], ids[best], copies[best], scores[best]))
    q, row, vec, copies, score = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 5
    return pa.table({"query_row": queries["row"].to_numpy()[q], "query_id": queries["vec_id"].to_numpy()[q],
                     "query_copies": queries["copies"].to_numpy()[q], "row": row, "vec_id": vec, "copies": copies, "score": score})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row among vectors (vec_id, embedding): its k best others, (query_id, rank, vec_id, score).

    A component x counts as floor(scale * x).  Ties go to the smaller vec_id.  Rows with a null id or
    vector, or with a component that is null or not finite, take no part.  A repeated row is a candidate for
    its twin, and each of them asks.  Missing components of shorter vectors are 0.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    units = (vectors.where("vec_id is not null and embedding is not null").where(finite)
             .select(F.col("vec_id").cast("bigint").alias("vec_id"), weights.alias("weights"), is_query.alias("asks"))
             .groupBy("vec_id", "weights", "asks").agg(F.count("*").alias("copies"))
             .withColumn("row", F.xxhash64("vec_id", "weights")).checkpoint())
    size = units.agg(F.count("*"), F.count_if("asks")).first()
    left, right = max(1, -(-size[1] // QUERIES)), max(1, -(-size[0] // CANDIDATES))
    block = lambda n: F.pmod("row", F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    queries = units.where("asks").drop("asks").withColumn("q", block(left)).withColumn("c", every(right))
    candidates = units.drop("asks").withColumn("c", block(right)).withColumn("q", every(left))
    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(
        lambda a, b: _score(a, b, k), "query_row bigint, query_id bigint, query_copies bigint, row bigint, vec_id bigint, "
                                      "copies bigint, score bigint")
    others = F.col("copies") - F.when(F.col("row") == F.col("query_row"), 1).otherwise(0)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("others", F.least(others, F.lit(k))).where("others > 0")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("others")))).withColumn("rank", rank)
            .where(F.col("rank") <= k).withColumn("_asker", F.explode(F.sequence(F.lit(1), F.col("query_copies"))))
            .select("query_id", "rank", "vec_id", "score"))


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
