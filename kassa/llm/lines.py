"""Removing lines that recur across documents, with an index that can take documents back.

The exact part of the index is a log of signed counts: adding documents
appends how many of them hold each line, deleting documents appends the same
with a minus. A line is common while its sum is at least ``min_docs``.

Beside it, common lines are kept in cuckoo filters, one per shard of the
digests; an update adds the lines that became common and removes those that
no longer are. When documents are cleaned, the filters tell right where a text
is read that most of its lines are not common. Only the rest is looked up in
the exact counts, so a filter's errors never change the result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from kassa.llm.common import stored, text_bytes
from kassa.llm.cuckoo import CuckooFilter

WHITE_SPACE = b" \t\n\r\x0b\x0c"
FILTERS = "shard int, tables array<binary>"


def line_digests(text: bytes) -> list[bytes | None]:
    """A digest per line of its text without outer white space and with A-Z in lower case; None for blank lines."""
    keys = (line.strip(WHITE_SPACE).lower() for line in text.split(b"\n"))
    return [xxh3_128_digest(key) if key else None for key in keys]


def _distinct_lines(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(line_digests(t.as_py())) - {None}) for t in texts], pa.list_(pa.binary()))


def _drop_lines(texts: pa.Array, drops: pa.Array) -> pa.Array:
    """Line counts, and the text without the lines at the given positions where there are any."""
    rows = []
    for text, drop in zip(texts, drops):
        lines, drop = text.as_py().split(b"\n"), set(drop.as_py() or ())
        kept = b"\n".join([line for i, line in enumerate(lines) if i not in drop]).decode("utf-8", "replace") if drop else None
        rows.append({"n_lines": len(lines), "n_dropped": len(drop), "text": kept})
    return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())]))


def _shard(shards: int) -> Column:
    return F.pmod(F.hash("digest"), F.lit(shards)).alias("shard")


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines of a corpus; ``LineIndex()`` is empty.

    ``counts`` and ``filters`` are tables below ``spark.checkpoint.dir``; an
    index made of the same tables goes on where another stopped. Updates write
    new tables and return a new index, so a failed update changes nothing.
    """
    min_docs: int = 10
    shards: int = 64
    counts: tuple[DataFrame, ...] = ()
    filters: DataFrame | None = None

    def add(self, spark: SparkSession, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index with documents added; each counts once for a line, however often it repeats there."""
        return self._updated(spark, docs, text, 1)

    def delete(self, spark: SparkSession, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index with documents that were added before taken back."""
        return self._updated(spark, docs, text, -1)

    def _total(self, counts: tuple[DataFrame, ...]) -> DataFrame:
        """Documents per digest, and how many of them the last update brought."""
        parts = [c.select("digest", "docs", (F.col("docs") if c is counts[-1] else F.lit(0)).alias("new")) for c in counts]
        both = parts[0]
        for part in parts[1:]:
            both = both.union(part)
        return both.groupBy("digest").agg(F.sum("docs").alias("docs"), F.sum("new").alias("new"))

    def _updated(self, spark: SparkSession, docs: DataFrame, text: str, sign: int) -> LineIndex:
        lines = docs.select(
            F.explode(F.arrow_udf(_distinct_lines, "array<binary>")(text_bytes(F.col(text)))).alias("digest"))
        change = stored(spark, lines.groupBy("digest").agg((sign * F.count(F.lit(1))).alias("docs")), "line-counts")
        counts = (*self.counts, change)
        now = F.col("docs") >= self.min_docs
        before = F.col("docs") - F.col("new") >= self.min_docs
        moved = self._total(counts).where(now != before).select(_shard(self.shards), "digest", now.alias("common"))
        old = self.filters if self.filters is not None else spark.createDataFrame([], FILTERS)

        def update(key, moved: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            kept = CuckooFilter(old["tables"].iloc[0] if len(old) else [])
            kept.remove(moved["digest"][~moved["common"]].tolist())
            kept.add(moved["digest"][moved["common"]].tolist())
            return pd.DataFrame({"shard": [key[0]], "tables": [kept.to_bytes()]})

        filters = moved.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(update, FILTERS)
        return replace(self, counts=counts, filters=stored(spark, filters, "line-filters"))

    def clean(self, spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
              filter_limit: int = 64 << 20) -> DataFrame:
        """``id``, ``text`` without common lines, ``n_lines`` (before) and ``n_dropped`` of every document.

        A null or empty text is one blank line; blank lines are never common.
        If all lines go, the text is empty. Repeated rows are treated alike.
        Filters are sent to the executors up to ``filter_limit`` bytes
        together; beyond that every line is looked up in the exact counts.
        """
        size = self.filters.select(F.sum(F.expr("aggregate(tables, 0L, (n, t) -> n + octet_length(t))"))).first()[0] or 0
        tables = None
        if size <= filter_limit:
            tables = spark.sparkContext.broadcast([row.tables for row in self.filters.collect()])

        @F.arrow_udf("array<struct<place:bigint,digest:binary>>")
        def suspects(texts: pa.Array) -> pa.Array:
            found = [line_digests(t.as_py()) for t in texts]
            flat = list({d for digests in found for d in digests if d})
            if tables is not None:
                maybe = np.zeros(len(flat), bool)
                for shard in tables.value:
                    maybe |= CuckooFilter(shard).contains(flat)
                flat = [d for d, m in zip(flat, maybe) if m]
            flat = set(flat)
            return pa.array([[{"place": i, "digest": d} for i, d in enumerate(digests) if d in flat] for digests in found],
                            pa.list_(pa.struct([("place", pa.int64()), ("digest", pa.binary())])))

        # Texts go by their digest: copies share their lines' fate, and rows need no key of their own.
        data = text_bytes(F.col(text))
        lines = stored(spark, docs.select(F.unhex(F.md5(data)).alias("text_key"), F.inline(suspects(data))), "line-suspects")
        common = stored(spark, self._total(self.counts).where(F.col("docs") >= self.min_docs).select("digest"), "common-lines")
        drops = stored(spark, lines.join(common, "digest").groupBy("text_key").agg(F.collect_set("place").alias("places")),
                       "line-drops")
        rows = docs.select(F.col(doc_id).alias("id"), data.alias("data"), F.unhex(F.md5(data)).alias("text_key"))
        dropped = F.arrow_udf(_drop_lines, "n_lines bigint, n_dropped bigint, text string")
        return (rows.join(drops, "text_key", "left").select("id", "data", dropped("data", "places").alias("r"))
                .select("id", F.coalesce("r.text", F.col("data").cast("string")).alias("text"), "r.n_lines", "r.n_dropped"))
