"""Approximate nearest neighbours over posting lists of balanced clusters.

Centroids come from a bounded sample; every vector is then put into the list
of its nearest centroid, and vectors near a boundary into a second list too.
A query finds its nearest centroids by walking a graph in memory and searches
all lists whose centroid is at most ``reach`` times as far as the nearest
one, and further ones until they hold enough vectors. Distances inside the
lists are exact.

Lists and the queries that search them are cut into blocks of bounded size,
so a frequent vector or a popular list is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.clusters import CentroidGraph, balanced_centroids
from kassa.llm.common import stored

BLOCK_ROWS = 20_000


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all finite and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == size) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a double matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest rows by exact distance, ties to the smaller id, without the row of its own id."""
    ids, points = rows["id"].to_numpy(), matrix(rows["vector"])
    query_ids, wanted = queries["id"].to_numpy(), matrix(queries["vector"])
    squares, out = (points ** 2).sum(axis=1), []
    for start in range(0, len(wanted), 64):
        part = wanted[start:start + 64]
        rough = squares + (part ** 2).sum(axis=1)[:, None] - 2 * part @ points.T
        for query_id, query, near in zip(query_ids[start:start + 64], part, rough):
            near[ids == query_id] = np.inf
            last = np.partition(near, min(k, len(near)) - 1)[min(k, len(near)) - 1]
            # The quick formula may be off in the last digits; whatever could be among the nearest is measured again.
            found = np.flatnonzero((near <= last + 1e-9 * (1 + abs(last))) & np.isfinite(near)
                                   if np.isfinite(last) else np.isfinite(near))
            exact = np.sqrt(((points[found] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[found], exact))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], exact[best]))
    return pa.table({name: np.concatenate([o[i] for o in out]) for i, name in enumerate(("query_id", "id", "score"))})


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id",
                       vector: str = "embedding", k: int = 10, list_size: int = 400, max_lists: int = 4096,
                       max_sample: int = 20_000, reach: float = 1.75, border: float = 1.02) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest vectors.

    Both tables have the columns ``vec_id`` (an integer) and ``vector``; a
    vector with the query's own id is left out. Rows without an id and vectors that are
    null, zero, not finite or of an unusual length take no part. Of rows that
    share an id the nearest counts.

    There is about one list per ``list_size`` vectors, at most ``max_lists``,
    made from at most ``max_sample`` vectors. A vector goes into a second list
    whose centroid is at most ``border`` times as far. A query searches all lists up to ``reach`` times as far as the
    nearest, and more if those hold fewer than ``k`` other ids, so it gets ``k`` rows whenever there are as many.
    """
    def cleaned(df: DataFrame, size: int) -> DataFrame:
        return df.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector"), size))

    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size")
    common = sizes.first()
    rows, asked = cleaned(vectors, common["size"] if common else 0), cleaned(queries, common["size"] if common else 0)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    lists = min(max_lists, max(1, rows.count() // list_size))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(matrix(sample["vector"]), lists)))

    def lists_of(search) -> Column:
        """The numbers of the lists that ``search`` names for a matrix of vectors."""
        def of_batch(batch: pa.Array) -> pa.Array:
            return pa.array([found.tolist() for start in range(0, len(batch), 1024)
                             for found in search(matrix(batch[start:start + 1024]))], pa.list_(pa.int32()))
        return F.explode(F.arrow_udf(of_batch, "array<int>")("vector")).alias("list")

    def homes(part: np.ndarray) -> list[np.ndarray]:
        found, distances = graph.value.search(part, 16)
        return [f[:2][near] for f, near in zip(found, distances[:, :2] <= distances[:, :1] * border)]

    postings = stored(spark, rows.select("id", "vector", lists_of(homes)), "posting-lists")
    # Every id counts in one of its lists, so the ids of several lists are at least the sum of their counts.
    held = np.zeros(len(graph.value.centroids), np.int64)
    for r in postings.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    # One more than k, since a query's own id may be among them.
    probes = stored(spark, asked.select("id", "vector", lists_of(lambda part: graph.value.within(part, reach, held, k + 1))),
                    "vector-queries")
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    # One row per list, at most max_lists.
    counts = F.broadcast(blocks(postings, "row_blocks").join(blocks(probes, "query_blocks"), "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.hash("id"), F.col(n))
    left = probes.join(counts, "list").select("id", "vector", "list", own("query_blocks").alias("q"), every("row_blocks").alias("r"))
    right = postings.join(counts, "list").select("id", "vector", "list", every("query_blocks").alias("q"), own("row_blocks").alias("r"))
    empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return nearest_in_block(queries, rows, k) if queries.num_rows and rows.num_rows else empty

    found = (left.groupBy("list", "q", "r").cogroup(right.groupBy("list", "q", "r"))
             .applyInArrow(search, "query_id bigint, id bigint, score double")
             .groupBy("query_id", "id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
