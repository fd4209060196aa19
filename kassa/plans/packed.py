"""Reports on a packed text corpus: how much padding length buckets leave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kassa.sources.tables import read_table

BUCKET_COUNTS = (1, 2, 4, 8, 16, 32, 64)


def sequence_lengths(packed: DataFrame, max_length: int) -> tuple[DataFrame, Observation]:
    """``length`` and number of ``sequences`` of each length from 1 to ``max_length``; the observation has the number of ``faulty`` ones.

    A sequence is faulty if a document's token count is null or negative, or if it is empty or too long.
    """
    counts, seen = F.col("docTokens"), Observation()
    whole = counts.isNotNull() & F.forall(counts, lambda n: n.isNotNull() & (n >= 0))
    length = F.when(whole, F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, n: total + n))
    rows = packed.select(length.alias("length")).withColumn("fits", F.coalesce(F.col("length").between(1, max_length), F.lit(False)))
    rows = rows.observe(seen, F.count_if(~F.col("fits")).alias("faulty"))
    return rows.where("fits").groupBy("length").agg(F.count(F.lit(1)).alias("sequences")), seen


def bucket_stats(lengths: DataFrame, bucket_counts: Sequence[int], max_length: int, batch_tokens: int) -> DataFrame:
    """Padding, fill and batches of every bucket, for each number of equally wide buckets.

    ``lengths`` has at most a row per length, so it is small however large the corpus.
    """
    each = lengths.select("*", F.explode(F.array(*[F.lit(k) for k in bucket_counts])).alias("bucket_count"))
    bucket = F.ceil(F.col("length") * F.col("bucket_count") / max_length).cast("int")
    padded = (F.col("bucket") * max_length / F.col("bucket_count")).cast("int")
    sums = (each.withColumn("bucket", bucket).groupBy("bucket_count", "bucket")
            .agg(F.sum("sequences").alias("sequences"), F.sum(F.col("length") * F.col("sequences")).alias("tokens"))
            .withColumn("padded_length", padded)
            .withColumn("padding", F.col("padded_length") * F.col("sequences") - F.col("tokens")))
    per_batch = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return sums.select("bucket_count", "bucket", "padded_length", "sequences", "tokens", "padding",
                       (F.col("tokens") / (F.col("tokens") + F.col("padding"))).alias("fill"),
                       F.ceil(F.col("sequences") / per_batch).alias("batches"))


def packed_corpus_stats(spark: SparkSession, root: str, bucket_counts: Sequence[int] = BUCKET_COUNTS, max_length: int = 2048,
                        batch_tokens: int = 65536) -> DataFrame:
    """What each number of length buckets would cost in padding and batches; prints how many sequences are faulty."""
    lengths, seen = sequence_lengths(read_table(spark, root, "packed_sequences"), max_length)
    # At most ``max_length`` rows; computed once, which also fills in the observation.
    lengths = spark.createDataFrame(lengths.collect(), "length bigint, sequences bigint")
    print(f"{seen.get['faulty']} faulty sequences left out")
    return bucket_stats(lengths, bucket_counts, max_length, batch_tokens)


# Reference SQL (DuckDB dialect).
PACKED_CORPUS_STATS_SQL = """
WITH s AS (SELECT list_sum(docTokens) AS n FROM packed_sequences
           WHERE len(list_filter(docTokens, lambda x: x IS NULL OR x < 0)) = 0 AND list_sum(docTokens) BETWEEN 1 AND 2048),
b AS (SELECT k, CAST(ceil(n * k / 2048.0) AS INTEGER) AS bucket, n FROM s, (SELECT unnest([1, 2, 4, 8, 16, 32, 64]) AS k)),
g AS (SELECT k, bucket, bucket * 2048 // k AS padded, count(*) AS sequences, sum(n) AS tokens FROM b GROUP BY ALL)
SELECT k AS bucket_count, bucket, CAST(padded AS INTEGER) AS padded_length, sequences, CAST(tokens AS BIGINT) AS tokens,
       CAST(padded * sequences - tokens AS BIGINT) AS padding, CAST(tokens AS DOUBLE) / CAST(padded * sequences AS DOUBLE) AS fill,
       CAST(ceil(sequences / (65536 // padded)) AS BIGINT) AS batches
FROM g
"""
