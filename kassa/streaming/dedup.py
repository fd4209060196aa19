"""Dropping resent receipts in a stream: a copy within an hour of the counted one is dropped.

For each receipt id the earliest message (by topic timestamp, then partition
and offset) counts. A later copy arriving less than an hour after the last
counted copy is dropped; one arriving later counts again and starts a new
hour.

The counted messages are stored per micro-batch, and they are all the memory
the job needs: a micro-batch looks up its ids among those counted less than an
hour before its earliest message. One that is repeated after a failure finds
the same and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.sources.tables import has_match
from kassa.streaming.speed import triggered

HOLD = "INTERVAL 1 HOUR"
MESSAGE = "ts timestamp, partition int, offset bigint, docType int, createDate date, sum decimal(18,2), vatSum decimal(18,2)"
COLUMNS = ["ts", "partition", "offset", "docType", "createDate", "sum", "vatSum"]


def counted_copies(copies: Column, last: Column) -> Column:
    """Those of an id's copies, in order of time, that count after a copy counted at ``last`` (null if there was none)."""
    start = F.struct(last.cast("timestamp").alias("last"), F.array().cast(f"array<struct<{MESSAGE.replace(' ', ':').replace(',:', ',')}>>").alias("kept"))
    counts = lambda state, copy: state["last"].isNull() | (copy["ts"] >= state["last"] + F.expr(HOLD))
    return F.aggregate(copies, start, lambda state, copy: F.when(
        counts(state, copy), F.struct(copy["ts"].alias("last"), F.concat(state["kept"], F.array(copy)).alias("kept"))).otherwise(state))["kept"]


def counted_messages(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The messages counted so far, or those from before a micro-batch."""
    schema = f"id string, {MESSAGE}, batch bigint"
    if not has_match(spark, f"{table}/batch=*"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table)
    return rows if before is None else rows.where(F.col("batch") < before)


def run_dedup(rows: DataFrame, table: str, checkpoint: str, trigger: str | None = "2 minutes") -> StreamingQuery:
    """Write the rows of the stream ``rows`` (with ``id`` and event time ``ts``) that count to ``table``."""
    def count(batch: DataFrame, number: int) -> None:
        batch = batch.select("id", F.struct(*COLUMNS).alias("copy")).persist()
        try:
            earliest = batch.agg(F.min("copy.ts")).first()[0]
            recent = (counted_messages(batch.sparkSession, table, number).where(F.col("ts") > F.lit(earliest).cast("timestamp") - F.expr(HOLD))
                      .groupBy("id").agg(F.max("ts").alias("last")))
            copies = batch.groupBy("id").agg(F.sort_array(F.collect_list("copy")).alias("copies")).join(recent, "id", "left")
            (copies.select("id", F.inline(counted_copies(F.col("copies"), F.col("last"))))
             .write.mode("overwrite").parquet(f"{table}/batch={number}"))
        finally:
            batch.unpersist()

    return triggered(rows.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), trigger).start()
