"""Exact deduplication against a persistent digest index, in DataFrame operations only.

The index is a Parquet table with one row per known text: the SHA-256 of its
normalised form and the id of the document that stays for it. It is bucketed
and sorted by digest, so a new batch is shuffled to the index's buckets and
merged with them while the index itself is never shuffled. New digests are
appended; nothing is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.common import keyed, stored, without
from kassa.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of white space made one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """A digest index in the folder ``path``, created there if missing.

    ``id_type`` is the SQL type of document ids. ``buckets`` is fixed when the
    index is created; choose it so that one bucket of the expected index fits
    a task (about 100 to 200 MB, or some 4 million digests).
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_) -> None:
        """Forget the table's name; the files of the index stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Deduplicate a batch against the index and itself, and append its new texts.

        One row per document: ``id``, ``keep_id`` (the document that stays for
        its text: the one already indexed, else the smallest id of the batch),
        ``group_size`` (rows of the batch with this text), ``kept`` and
        ``digest``. Null ids stay only where a text has no other. Rows that
        repeat both text and id are all marked alike; give a unique id to keep
        one of them. If an append fails, run the batch again.
        """
        batch = stored(self.spark, docs.select(F.col(doc_id).alias("id"), digest(F.col(text)).alias("digest")), "digests")
        groups = batch.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        groups = stored(self.spark, groups, "digest-groups")
        index = self.spark.table(self.table)
        known = index.select("digest").hint("merge")
        (groups.select("digest", "keep_id").join(known, "digest", "left_anti")
         .repartition(self.buckets, "digest")
         .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        index = self.spark.table(self.table).hint("merge")
        # Stored, so that a text shared by a large part of the batch can be split in the join below.
        decided = stored(self.spark, groups.drop("keep_id").join(index, "digest"), "digest-decisions")
        return (batch.join(decided, "digest")
                .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    buckets: int = 64) -> DataFrame:
    """The documents without exact copies: of equal texts one row stays, that with the smallest id.

    Uses a fresh index. All columns are kept.
    """
    rows, key = keyed(spark, docs)
    ids = F.struct(F.col(doc_id).isNull().alias("unknown"), F.col(doc_id).alias("doc"), F.col(key).alias("row"))
    named = rows.select(ids.alias("id"), F.col(text).alias("text"))
    with DigestIndex(spark, f"{work_dir(spark, 'digest-index')}/index", named.schema["id"].dataType.simpleString(),
                     buckets) as index:
        decided = index.add(named, "id", "text")
        return without(rows, key, decided.where(~F.col("kept")).select(F.col("id.row").alias(key)))
