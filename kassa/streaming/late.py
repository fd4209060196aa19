"""Windowed revenue that keeps messages arriving after their window was written.

A stateful aggregation drops such messages. Here every micro-batch sorts its
messages by the watermark that the batches before it left (the latest
timestamp so far less the allowed delay): those of closed windows go to a
table of late messages, all others are added up per window. A window's corrected total is
the sum of both tables.

Each micro-batch writes folders named by its number. If it is repeated after a
failure it reads the same messages, finds the same watermark in the folders before
its own, and replaces what it wrote, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.money import total_money
from kassa.schemas import MONEY_TOTAL
from kassa.sources.tables import has_match
from kassa.streaming.speed import DELAY, WINDOW, WINDOW_KEYS, kept_revenue, triggered

ON_TIME = f"{WINDOW_KEYS}, sum decimal(28,2), vatSum decimal(28,2), latest timestamp, batch bigint"
LATE = f"partition int, offset bigint, ts timestamp, {WINDOW_KEYS}, sum decimal(18,2), vatSum decimal(18,2), batch bigint"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if has_match(spark, f"{path}/batch=*") else spark.createDataFrame([], schema)


def run_corrected(topic: DataFrame, root: str, checkpoint: str, trigger: str | None = "2 minutes", delay: str = DELAY) -> StreamingQuery:
    """Sort the stream ``topic`` into ``root/on_time`` (totals per window) and ``root/late`` (messages with partition and offset)."""
    rows = kept_revenue(topic).select("partition", "offset", "ts", F.window("ts", WINDOW).alias("window"), "docType", "createDate", "sum", "vatSum")

    def sort_out(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = _table(spark, f"{root}/on_time", ON_TIME).where(F.col("batch") < number)
        watermark = before.select((F.max("latest") - F.expr(f"INTERVAL {delay}")).alias("t")).first()["t"]
        late = F.coalesce(F.col("window.end") <= F.lit(watermark).cast("timestamp"), F.lit(False))
        batch = batch.persist()
        try:
            batch.where(late).write.mode("overwrite").parquet(f"{root}/late/batch={number}")
            # Late messages are no later than the watermark, so the latest timestamp is always among the others.
            (batch.where(~late).groupBy("window", "docType", "createDate")
             .agg(total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum"), F.max("ts").alias("latest"))
             .write.mode("overwrite").parquet(f"{root}/on_time/batch={number}"))
        finally:
            batch.unpersist()

    return triggered(rows.writeStream.foreachBatch(sort_out).option("checkpointLocation", checkpoint), trigger).start()


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that arrived after their window was closed."""
    return _table(spark, f"{root}/late", LATE).drop("batch")


def corrected_windows(spark: SparkSession, root: str, delay: str = DELAY) -> DataFrame:
    """Closed windows with all their messages; ``late_sum`` is the late ones' part of ``sum``."""
    on_time, zero = _table(spark, f"{root}/on_time", ON_TIME), F.lit(0).cast(MONEY_TOTAL)
    closed = on_time.agg((F.max("latest") - F.expr(f"INTERVAL {delay}")).alias("closed"))
    columns = ["window", "docType", "createDate", "sum", "vatSum"]
    rows = (on_time.select(*columns, zero.alias("late_sum"))
            .union(late_messages(spark, root).select(*columns, F.col("sum").alias("late_sum"))))
    # ``closed`` is a single row.
    return (rows.groupBy("window", "docType", "createDate").agg(*[total_money(F.col(c)).alias(c) for c in ("sum", "vatSum", "late_sum")])
            .join(F.broadcast(closed), F.col("window.end") <= F.col("closed")).drop("closed"))
