"""The speed layer: windowed revenue from the receipt topic, appended to Parquet.

Messages are decoded and validated as in batch; rejects go to their own
quarantine sink, so a bad message never stops the stream. Valid messages with
``docType > -1`` are summed per two-minute tumbling window, document type
and receipt date. The watermark is applied after filtering, so only kept
messages move it; in append mode a window is written once, when the
watermark passes its end. Windows are per-window increments, not running
totals. Each sink has its own checkpoint, which stores offsets, the
watermark and open windows, so a restart resumes without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.dates import utc_date
from kassa.functions.money import total_money
from kassa.operators.revenue import classify_topic
from kassa.operators.validation import reject_count_columns
from kassa.sources.tables import has_match

WINDOW = "2 minutes"
DELAY = "2 minutes"
TRIGGER = "2 minutes"
WINDOW_KEYS = "window struct<start:timestamp,end:timestamp>, docType int, createDate date"


def stamp_time(stream: DataFrame, time_col: str | None = None, out: str = "ts") -> DataFrame:
    """Add the time the windows use: processing time, or the given column as a timestamp."""
    t: Column = F.current_timestamp() if time_col is None else F.col(time_col).cast("timestamp")
    return stream.withColumn(out, t)


def with_lateness(stream: DataFrame, time_col: str = "ts", delay: str = DELAY) -> DataFrame:
    """Bound state and late data: rows older than the watermark are dropped by stateful steps."""
    return stream.withWatermark(time_col, delay)


def kept_revenue(topic: DataFrame, time_col: str | None = "timestamp") -> DataFrame:
    """Valid messages with ``docType > -1``, stamped with ``ts``; resent messages all count."""
    c = classify_topic(topic)
    kept = c.where(F.col("reason").isNull() & (F.col("docType") > -1))
    return stamp_time(kept, time_col)


def windowed_revenue(revenue: DataFrame, size: str = WINDOW, slide: str | None = None,
                     keys: tuple[str, ...] = ("docType", "createDate"), delay: str = DELAY,
                     count_col: str | None = None) -> DataFrame:
    """Sum ``sum`` and ``vatSum`` per time window and keys (tumbling unless ``slide`` is given)."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    aggs = [total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum")]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return with_lateness(revenue, "ts", delay).groupBy(w.alias("window"), *keys).agg(*aggs)


def speed_view(topic: DataFrame, time_col: str | None = "timestamp") -> DataFrame:
    """The speed view as a streaming DataFrame: ``window, docType, createDate, sum, vatSum``."""
    return windowed_revenue(kept_revenue(topic, time_col))


def quarantine(topic: DataFrame) -> DataFrame:
    """Rejected messages with payload, reason and arrival date, with per-reason counters.

    The counters appear as the observed metric ``rejects`` in each
    micro-batch's progress.
    """
    c = classify_topic(topic).where(F.col("reason").isNotNull())
    out = c.select("partition", "offset", utc_date(F.col("timestamp")).alias("arrival_date"), "payload", "reason")
    return out.observe("rejects", *reject_count_columns())


def triggered(writer, trigger: str | None):
    """The writer with a processing-time trigger, or run once over what is there (``availableNow`` or None)."""
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_windows(view: DataFrame, out_root: str, checkpoint: str, trigger: str | None = TRIGGER,
                  name: str | None = None) -> StreamingQuery:
    """Append each closed window once to Parquet partitioned by ``window_date`` (the window's start date)."""
    writer = (view.withColumn("window_date", utc_date(F.col("window.start")))
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("window_date"))
    if name:
        writer = writer.queryName(name)
    return triggered(writer, trigger).start(out_root)


def write_quarantine(rejects: DataFrame, out_root: str, checkpoint: str,
                     trigger: str | None = TRIGGER) -> StreamingQuery:
    """Append rejected messages to a table partitioned by arrival date."""
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("arrival_date"))
    return triggered(writer, trigger).start(out_root)


def run_speed(topic: DataFrame, out_root: str, checkpoint_root: str, rejects_root: str | None = None,
              trigger: str | None = TRIGGER, time_col: str | None = "timestamp") -> list[StreamingQuery]:
    """Start the speed view and, if ``rejects_root`` is given, its quarantine sink.

    ``topic`` is a streaming DataFrame with Kafka's columns. ``time_col=None``
    windows by processing time instead of the topic timestamp. Each sink gets
    its own fixed checkpoint below ``checkpoint_root``.
    """
    queries = [write_windows(speed_view(topic, time_col), out_root, f"{checkpoint_root}/speed", trigger)]
    if rejects_root:
        queries.append(write_quarantine(quarantine(topic), rejects_root, f"{checkpoint_root}/rejects", trigger))
    return queries


def open_windows(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """What the speed view has counted but not yet written, read from the state in its checkpoint.

    The rows have the speed view's columns. Nothing is changed, so the job can
    be restarted from the checkpoint. A job that has not finished a micro-batch has no open windows.
    """
    checkpoint = f"{checkpoint_root}/speed"
    if not has_match(spark, f"{checkpoint}/commits/[0-9]*"):
        return spark.createDataFrame([], f"{WINDOW_KEYS}, sum decimal(28,2), vatSum decimal(28,2)")
    # A decimal sum's state is the sum so far and whether it is still without values.
    buffers = "struct<sum:decimal(28,2),no_sum:boolean,vatSum:decimal(28,2),no_vatSum:boolean>"
    state = spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value").cast(buffers).alias("v"))
    return state.select("window", "docType", "createDate", "v.sum", "v.vatSum")
