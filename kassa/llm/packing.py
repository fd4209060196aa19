"""Batches of texts of similar length for training, with as little padding as possible.

Every sequence is padded to the length of its bucket. The buckets' lengths
are chosen over the histogram of all sequence lengths by dynamic programming,
which finds the least total padding for the given number of buckets. Inside a
bucket, batches take as many sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.common import stored, text_bytes
from kassa.operators.numbering import number_within_groups


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    @F.arrow_udf(T.LongType())
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().split()) for t in texts], pa.int64())

    return of_batch(text_bytes(text))


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The rising padded lengths of at most ``buckets`` buckets that minimise padding over sequences per length."""
    lengths = np.array(sorted(histogram), np.float64)
    if not len(lengths):
        return []
    upto = np.concatenate([[0], np.cumsum([histogram[n] for n in sorted(histogram)])]).astype(np.float64)
    # least[j]: fewest padded tokens for the j shortest lengths; the sum of true lengths is the same for every choice.
    least = np.concatenate([[0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        after, cut = least.copy(), np.full(len(least), -1)
        for j in range(1, len(least)):
            costs = least[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            i = int(costs.argmin())
            if costs[i] < after[j]:
                after[j], cut[j] = costs[i], i
        least = after
        choices.append(cut)
    ends, j = [], len(lengths)
    for cut in reversed(choices):
        if cut[j] >= 0:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def pack(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", length: Column | None = None, text: str = "text",
         max_length: int = 4096, buckets: int = 16, batch_tokens: int = 65536, rows_per_task: int = 1_000_000,
         ids: str | None = None, id_bytes: int = 4) -> DataFrame:
    """One row per sequence: ``id``, ``start``, ``length``, ``padded_length``, ``batch`` and ``place`` in its batch.

    ``ids`` names a column of token ids of ``id_bytes`` each, as :meth:`kassa.llm.bpe.BytePairs.encode` returns them. Its tokens are
    counted, and every sequence has its own part of them in a further column ``ids``. Without it ``length`` counts a
    document's tokens (words by default). Documents longer
    than ``max_length`` become several sequences, one after the other; an
    empty or null text is a sequence of length 0. A batch is named by
    ``padded_length`` and ``batch`` and holds at most ``batch_tokens`` tokens
    with padding, or one sequence. Sequences are mixed by a hash, so a batch
    doesn't hold neighbours only. Repeated rows are packed as often as they occur.
    """
    if ids is not None:
        length = F.octet_length(ids) / id_bytes
    tokens = F.greatest(F.coalesce(length if length is not None else word_count(F.col(text)), F.lit(0)), F.lit(0))
    carried = [F.coalesce(ids, F.lit(b"")).alias("ids")] if ids is not None else []
    counted = docs.select(F.col(doc_id).alias("id"), tokens.cast("bigint").alias("tokens"), *carried)
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length).cast("bigint"))

    def piece(start: Column) -> Column:
        part = [F.substring("ids", (id_bytes * start + 1).cast("int"), F.lit(id_bytes * max_length)).alias("ids")] if carried else []
        return F.struct(start.alias("start"), F.least(F.col("tokens") - start, F.lit(max_length)).alias("length"), *part)

    pieces = counted.select("id", F.inline(F.transform(starts, piece))).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(spark, pieces, "sequences")
    # At most max_length + 1 rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ends = bucket_lengths(histogram, buckets)
    padded = F.lit(0)
    for end in reversed(ends):
        padded = F.when(F.col("length") <= end, end).otherwise(padded)
    chunk = F.pmod(F.xxhash64("row"), F.lit(1 + sum(histogram.values()) // rows_per_task))
    numbered = number_within_groups(pieces.withColumn("padded_length", padded.cast("bigint")), ["padded_length"],
                                    [F.xxhash64("row"), F.col("row")], chunk, "position")
    size = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return numbered.select("id", "start", "length", "padded_length", F.floor(F.col("position") / size).alias("batch"),
                           F.pmod("position", size).alias("place"), *(["ids"] if carried else []))
