"""A stored revenue table that every micro-batch brings up to date.

Each receipt id counts once, however far apart its copies arrive: the ids
seen are streaming state in the checkpoint, without a watermark. That state
grows with the number of receipts; for a long-running job use the RocksDB
state store, which keeps it on disk.

The table holds the last two snapshots, the newer one being current. Each
micro-batch starts from one and replaces the other. If it is repeated after a
failure it starts from the same snapshot again, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.money import total_money
from kassa.sources.tables import has_match
from kassa.streaming.speed import kept_revenue, quarantine, triggered, write_quarantine

TOTALS = "docType int, createDate date, receipts bigint, sum decimal(28,2), vatSum decimal(28,2)"


def current_revenue(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest snapshot of the table, or the newest from before a micro-batch."""
    if not has_match(spark, f"{table}/slot=*/_SUCCESS"):
        return spark.createDataFrame([], TOTALS)
    rows = spark.read.schema(f"{TOTALS}, batch bigint, slot int").parquet(table)
    newest = rows.agg(F.max("batch")).first()[0] if before is None else before - 1
    # Only the newest snapshot's folder is read, as the other one may be being replaced.
    return rows.where((F.col("slot") == (newest or 0) % 2) & (F.col("batch") == newest)).drop("batch", "slot")


def run_live_revenue(topic: DataFrame, table: str, checkpoint: str, rejects: str,
                     trigger: str | None = "10 seconds") -> list[StreamingQuery]:
    """Keep ``table`` current with the stream ``topic``, and write rejected messages to ``rejects``."""
    receipts = (kept_revenue(topic).where(F.col("id").isNotNull())
                .select("id", "docType", "createDate", "sum", "vatSum").dropDuplicates(["id"]))

    def update(batch: DataFrame, number: int) -> None:
        added = batch.select("docType", "createDate", F.lit(1).cast("bigint").alias("receipts"), "sum", "vatSum")
        both = current_revenue(batch.sparkSession, table, number).unionByName(added)
        (both.groupBy("docType", "createDate")
         .agg(F.sum("receipts").alias("receipts"), total_money(F.col("sum")).alias("sum"),
              total_money(F.col("vatSum")).alias("vatSum"))
         .withColumn("batch", F.lit(number).cast("bigint")).write.mode("overwrite").parquet(f"{table}/slot={number % 2}"))

    live = receipts.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint}/revenue")
    return [triggered(live, trigger).start(), write_quarantine(quarantine(topic), rejects, f"{checkpoint}/rejects", trigger)]
