"""Find near vectors through graphs of diverse edges.

The vectors are dealt into shards.  Each shard gets a directed graph: a greedy search through the edges made
so far proposes neighbours for a vector, and pruning drops those that a kept neighbour is much nearer to, so
that the rest lead in many directions.  A query walks the graph of every shard, always on from the nearest
vectors of its beam, and the shards' results are merged.

The nearest vector has the greatest inner product.  One more component makes all vectors equally long, and
then it is also the one at the smallest distance, which the graphs need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.session import checkpoint_root

SHARD = 4096  # different vectors in a shard, about
QUERIES = 2048  # in a block, about
DEGREE = 32  # edges from a vector
BEAM = 64  # vectors kept while neighbours are proposed
SLACK = 1.2  # an edge is dropped if a kept one ends so many times nearer to its end (squared distances)
TOGETHER = 512  # vectors or queries that numpy handles at once
WIDE = 4  # vectors of a beam that a step goes on from


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance from each query to the points in its row of ids."""
    found = points[ids]
    return (np.einsum("qij,qij->qi", found, found) - 2 * np.matmul(found, queries[:, :, None])[:, :, 0]
            + np.einsum("qj,qj->q", queries, queries)[:, None])


def _walk(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The nearest points that each query meets on its way from point 0; len(points) stands for none."""
    none, row = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), none + 1), bool)
    seen[:, [0, none]] = True
    ids = np.full((len(queries), beam), none)
    ids[:, 0] = 0
    far = np.full(ids.shape, np.inf, np.float32)
    far[:, :1] = _distances(points, ids[:, :1], queries)
    done = ids == none
    while not done.all():
        at = np.argpartition(np.where(done, np.inf, far), WIDE - 1, 1)[:, :WIDE]
        near = np.where(done[row, at][:, :, None], none, edges[np.minimum(ids[row, at], none - 1)]).reshape(len(row), -1)
        done[row, at] = True
        near.sort(1)
        new = ~seen[row, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[row, near] = True
        width = new.sum(1).max()
        first = np.argsort(~new, 1, kind="stable")[:, :width]
        near = np.where(new[row, first], near[row, first], none)
        distance = np.where(near < none, _distances(points, np.minimum(near, none - 1), queries), np.inf)
        ids, far, done = (np.concatenate(x, 1) for x in ((ids, near), (far, distance), (done, near == none)))
        best = np.argpartition(far, beam - 1, 1)[:, :beam]
        ids, far, done = ids[row, best], far[row, best], done[row, best]
    return ids


def _prune(points: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The edges to keep from each point among the proposed ids, which may repeat."""
    none, row = len(points), np.arange(len(at))
    ids = np.sort(ids, 1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = none
    ids[ids == at[:, None]] = none
    found = points[np.minimum(ids, none - 1)]
    length = np.einsum("qij,qij->qi", found, found)
    between = length[:, :, None] + length[:, None] - 2 * np.matmul(found, found.transpose(0, 2, 1))
    far = np.where(ids < none, _distances(points, np.minimum(ids, none - 1), points[at]), np.inf)
    left, kept = far.copy(), np.full((len(at), DEGREE), none)
    for edge in range(DEGREE):
        best = left.argmin(1)
        kept[:, edge] = np.where(left[row, best] < np.inf, ids[row, best], none)
        left[SLACK * between[row, best] <= far] = np.inf
        left[row, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Up to DEGREE edges from each point; the number of points stands for none."""
    none, draw = len(points), np.random.default_rng(1)
    edges = draw.integers(0, none, (none, DEGREE))  # leads everywhere, until better edges are known
    order = draw.permutation(none)
    for start in range(0, none, TOGETHER):
        part = order[start:start + TOGETHER]
        edges[part] = _prune(points, part, np.concatenate((_walk(points, edges, points[part], BEAM), edges[part]), 1))
        # Every new edge is proposed to its end, too.
        begin, end = np.repeat(part, DEGREE), edges[part].ravel()
        by_end = np.argsort(end, kind="stable")[:np.count_nonzero(end < none)]
        ends, first, count = np.unique(end[by_end], return_index=True, return_counts=True)
        for a in range(0, len(ends), TOGETHER):
            here, size = slice(a, a + TOGETHER), count[a:a + TOGETHER]
            back = np.full((len(size), size.max()), none)
            rows = np.repeat(np.arange(len(size)), size)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
            back[rows, places] = begin[by_end[first[a] + np.arange(len(rows))]]
            edges[ends[here]] = _prune(points, ends[here], np.concatenate((edges[ends[here]], back), 1))
    return edges


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _points(vectors: np.ndarray, scale: float, longest: float) -> np.ndarray:
    """Vectors in single precision with the component that makes all of them equally long."""
    unit = vectors / scale
    rest = np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", unit, unit)))
    return np.column_stack((unit, rest)).astype(np.float32)


def _index(table: pa.Table, scale: float, longest: float) -> pa.Table:
    """The shard's rows with their edges; the first is the most central, where searches start."""
    points = _points(_matrix(table["vector"]), scale, longest)
    middle = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.r_[middle, np.delete(np.arange(len(points)), middle)]
    edges = pa.array(list(build_graph(points[order])), pa.list_(pa.int64())).cast(pa.list_(pa.int32()))
    return (table.take(pa.array(order)).append_column("edges", edges)
            .append_column("place", pa.array(np.arange(len(points), dtype=np.int32))))


def _search(queries: pa.Table, shard: pa.Table, k: int, beam: int, scale: float, longest: float) -> pa.Table:
    """Each query's k best rows of the shard, its own left out."""
    names, out = ["query_id", "vec_id", "score"], []
    if len(queries) and len(shard):
        shard = shard.sort_by("place")
        vectors, edges = _matrix(shard["vector"]), _matrix(shard["edges"])
        points = _points(vectors, scale, longest)
        ids = shard["ids"].combine_chunks()
        flat, counts = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        begin = np.cumsum(counts) - counts
        for start in range(0, len(queries), TOGETHER):
            part = queries.slice(start, TOGETHER)
            asked, own = _matrix(part["vector"]), part["vec_id"].to_numpy()
            # Queries get 0 as the further component, so longer ones rank the points alike.
            found = _walk(points, edges, np.column_stack((asked / scale, np.zeros(len(asked)))).astype(np.float32), beam)
            q, place = np.nonzero(found < len(points))
            place = found[q, place]
            score = (asked[q] * vectors[place]).sum(1)
            size = counts[place]
            rows = np.repeat(np.arange(len(q)), size)
            vec = flat[np.repeat(begin[place], size) + np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)]
            q, score = q[rows], score[rows]
            q, vec, score = (x[vec != own[q]] for x in (q, vec, score))
            order = np.lexsort((vec, -score, q))
            q, vec, score = q[order], vec[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pa.table([own[q[best]], vec[best], score[best]], names))
    return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)


def near_vectors(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 96) -> DataFrame:
    """For each query row among vectors (vec_id, embedding): k near others, (query_id, rank, vec_id, score).

    score is the inner product in double precision, ties go to the smaller vec_id.  The result is
    approximate: a wider beam finds more of the true best.  Rows with a null id or vector, with a component
    that is null or not finite, or with zeros alone take no part.  Rows with the same id count as one, with
    the smallest of their vectors.  Missing components of shorter vectors are 0.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.where("vec_id is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                    is_query.alias("asks"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint())
    largest = F.array_max(F.transform("vector", F.abs))
    count, asking, width, scale = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(largest)).first()
    if not count:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x / scale * (x / scale)))).first()[0]

    # Copies of a vector are one point of the graph; no query needs more than k + 1 of their ids.
    shards, blocks = -(-count // SHARD), max(1, -(-asking // QUERIES))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = (rows.select("vec_id", "vector", copy.alias("copy")).where(F.col("copy") <= k + 1)
             .groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
             .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).repartition(shards, "shard"))
    schema = T.StructType([*index.schema.fields, T.StructField("edges", T.ArrayType(T.IntegerType())),
                           T.StructField("place", T.IntegerType())])
    index = index.groupBy("shard").applyInArrow(lambda t: _index(t, scale, longest), schema).checkpoint()

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    queries = (rows.where("asks").select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .withColumn("shard", every(shards)))
    found = queries.groupBy("block", "shard").cogroup(index.withColumn("block", every(blocks)).groupBy("block", "shard")).applyInArrow(
        lambda q, s: _search(q, s, k, max(beam, k + 1), scale, longest), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near vectors of every twentieth vector among all others."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
