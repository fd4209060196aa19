"""Streaming jobs run over the file-backed topic until it is consumed.

Each job starts real Structured Streaming queries with an ``availableNow``
trigger, writes to a fresh folder below ``spark.checkpoint.dir`` with its own
checkpoint, waits for the input to be consumed and returns what the sink
committed. The topic table is one file, so it arrives as one micro-batch;
with the two-minute watermark a window is emitted when its end is at most
the latest kept timestamp minus two minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import total_money
from kassa.operators.validation import classified_messages_sql
from kassa.session import work_dir
from kassa.sources.staging import read_staged_text
from kassa.sources.tables import read_table
from kassa.sources.topic import read_topic_files
from kassa.plans.feed import DECODED_MESSAGES_SQL
from kassa.streaming import activity, archive, compaction, dedup, late, live, replay
from kassa.streaming import speed as sp

VIEW_COLUMNS = ["window", "docType", "createDate", "sum", "vatSum"]


def _run_to_parquet(spark: SparkSession, view: DataFrame, purpose: str, partition_col=None) -> DataFrame:
    out = work_dir(spark, purpose)
    writer = view.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out}/checkpoint")
    if partition_col is not None:
        writer = writer.partitionBy(partition_col)
    q = writer.trigger(availableNow=True).start(f"{out}/data")
    replay.await_all([q])
    return spark.read.parquet(f"{out}/data")


def speed_view(spark: SparkSession, root: str, with_quarantine: bool = False) -> DataFrame:
    """Run the speed layer over the whole topic and return the windows it wrote."""
    out = work_dir(spark, "speed")
    topic = read_topic_files(spark, root)
    rejects = f"{out}/rejects" if with_quarantine else None
    replay.await_all(sp.run_speed(topic, f"{out}/view", f"{out}/checkpoint", rejects_root=rejects,
                                  trigger="availableNow"))
    return spark.read.parquet(f"{out}/view").select(*VIEW_COLUMNS)


def speed_job(spark: SparkSession, root: str) -> DataFrame:
    """The speed view of the whole topic, with its quarantine sink, as the streaming job writes them."""
    return speed_view(spark, root, with_quarantine=True)


def stream_rejects_sink(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table the speed layer keeps, partitioned by arrival date."""
    out = work_dir(spark, "quarantine")
    q = sp.write_quarantine(sp.quarantine(read_topic_files(spark, root)), f"{out}/data", f"{out}/checkpoint",
                            trigger="availableNow")
    replay.await_all([q])
    return spark.read.parquet(f"{out}/data").select("partition", "offset", "arrival_date", "payload", "reason")


def _speed_in_parts(spark: SparkSession, parts: list[DataFrame], purpose: str, unfinished: tuple[int, ...] = ()) -> str:
    """The folder of the speed view that the job writes when it is stopped after each part of the topic and restarted.

    Each part is one micro-batch. After those in ``unfinished`` the job stops
    before the windows that they close are written.
    """
    out, setting = work_dir(spark, purpose), "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    try:
        for i, part in enumerate(parts):
            replay.write_slice(part, f"{out}/source/slice-{i:04d}")
            stream = replay.file_stream(spark, f"{out}/source")
            spark.conf.set(setting, str(i not in unfinished).lower())
            replay.await_all(sp.run_speed(stream, f"{out}/view", f"{out}/checkpoint", trigger="availableNow"))
    finally:
        spark.conf.set(setting, before)
    return f"{out}/view"


def _restarted_view(spark: SparkSession, root: str, parts: int) -> str:
    """The folder of the view that :func:`stream_restart` describes."""
    topic = read_table(spark, root, "receipt_topic")
    span = topic.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    cuts = [] if span["lo"] is None else [span["lo"] + (span["hi"] - span["lo"]) * i / parts for i in range(1, parts)]
    return _speed_in_parts(spark, replay.time_slices(topic, cuts), "restart", unfinished=tuple(range(0, len(cuts), 2)))


def stream_restart(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """The speed job stopped several times on its way through the topic and restarted from its checkpoint.

    The topic arrives in order of its timestamps, in ``parts`` micro-batches.
    After each the job stops, every other time before the windows just closed
    are written, and resumes from the stored offsets and window state with the
    same output folder.
    """
    return spark.read.parquet(_restarted_view(spark, root, parts)).select(*VIEW_COLUMNS)


def speed_view_compaction(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Rows, totals and files per day of the speed view, written in ``parts`` micro-batches and then compacted."""
    view = compaction.CompactedView(spark, _restarted_view(spark, root, parts), f"{work_dir(spark, 'compaction')}/merged")
    view.compact()
    return view.read().groupBy("window_date").agg(
        F.count(F.lit(1)).alias("view_rows"), total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum"),
        F.count_distinct("file").alias("files"))


def stream_sliding_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ten-minute window sliding every two minutes, per document type."""
    view = sp.windowed_revenue(sp.kept_revenue(read_topic_files(spark, root)), "10 minutes", "2 minutes",
                               keys=("docType",), count_col="receipts")
    return _run_to_parquet(spark, view, "sliding").select("window", "docType", "receipts", "sum", "vatSum")


def stream_box_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and valid messages per cash box and two-minute window."""
    return _run_to_parquet(spark, activity.box_counts(read_topic_files(spark, root)), "box-counts").select(
        "window", "cashBoxTaxNumber", "messages", "valid")


def stream_box_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed activity sessions of each cash box (gap of ten minutes)."""
    return _run_to_parquet(spark, activity.box_sessions(read_topic_files(spark, root)), "box-sessions").select(
        "cashBoxTaxNumber", "session_start", "session_end", "messages")


def stream_late_data(spark: SparkSession, root: str, slices: int = 8) -> DataFrame:
    """The speed view when the topic arrives in several micro-batches, in offset order.

    Each topic partition is cut into ``slices`` consecutive offset ranges and
    slice i of every partition forms micro-batch i. A message whose timestamp
    is older than the watermark left by earlier batches is dropped before it
    reaches the window state; the returned windows show the effect, and the
    query progress reports the dropped rows.
    """
    topic = read_table(spark, root, "receipt_topic")
    return spark.read.parquet(_speed_in_parts(spark, offset_slices(topic, slices), "late")).select(*VIEW_COLUMNS)


def offset_slices(topic: DataFrame, slices: int) -> list[DataFrame]:
    """The topic in ``slices`` parts, each with the next offsets of every partition.

    The highest offsets, one row per topic partition, are broadcast, so that no message is shuffled.
    """
    top = topic.groupBy("partition").agg(F.max("offset").alias("_top"))
    sliced = topic.join(F.broadcast(top), "partition").withColumn("_slice", F.floor(F.col("offset") * F.lit(slices) / (F.col("_top") + 1)).cast("int"))
    return [sliced.where(F.col("_slice") == i) for i in range(slices)]


def late_window_corrections(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """Closed windows with late messages counted in, when the topic arrives in ``slices`` micro-batches in offset order.

    The job is stopped and restarted between them.
    """
    out = work_dir(spark, "corrections")
    for i, part in enumerate(offset_slices(read_table(spark, root, "receipt_topic"), slices)):
        replay.write_slice(part, f"{out}/source/slice-{i:04d}")
        replay.await_all([late.run_corrected(replay.file_stream(spark, f"{out}/source"), f"{out}/windows", f"{out}/checkpoint", "availableNow")])
    return late.corrected_windows(spark, f"{out}/windows").select(*VIEW_COLUMNS, "late_sum")


def open_window_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The revenue that the speed job has counted but not written after the whole topic, from its checkpoint."""
    out = work_dir(spark, "open-windows")
    replay.await_all(sp.run_speed(read_topic_files(spark, root), f"{out}/view", f"{out}/checkpoint", trigger="availableNow"))
    return sp.open_windows(spark, f"{out}/checkpoint")


def live_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The stored revenue table per type and receipt date once the whole topic has been read; each receipt counts once."""
    out = work_dir(spark, "live")
    replay.await_all(live.run_live_revenue(read_topic_files(spark, root), f"{out}/revenue", f"{out}/checkpoint",
                                           f"{out}/rejects", trigger="availableNow"))
    return live.current_revenue(spark, f"{out}/revenue")


def stream_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Valid receipt rows stamped with the processing time at which the stream read them."""
    rows = sp.stamp_time(sp.kept_revenue(read_topic_files(spark, root), None).drop("ts"), None, "read_at")
    return _run_to_parquet(spark, rows.select("partition", "offset", "timestamp", "docType", "createDate",
                                              "sum", "vatSum", "read_at"), "time-stamp")


def raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every topic payload archived as one JSON line by arrival day; returns the archived lines with their place in the topic."""
    out = work_dir(spark, "archive")
    qs = archive.archive_raw(read_topic_files(spark, root), f"{out}/staged", f"{out}/checkpoint",
                             manifest_root=f"{out}/manifest", trigger="availableNow")
    replay.await_all(qs)
    return archive.archived_messages(read_staged_text(spark, f"{out}/staged"), spark.read.parquet(f"{out}/manifest"))


def stream_dedup_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Two-minute revenue where a receipt resent within an hour of its counted copy counts once.

    The resend filter runs as its own streaming query into a table of counted
    messages; the windowed sums read that table as a stream, with the speed
    job's two-minute watermark.
    """
    out = work_dir(spark, "dedup")
    kept = sp.kept_revenue(read_topic_files(spark, root)).where(F.col("id").isNotNull())
    replay.await_all([dedup.run_dedup(kept, f"{out}/counted", f"{out}/checkpoint-dedup", "availableNow")])
    counted = spark.readStream.schema(dedup.counted_messages(spark, f"{out}/counted").schema).parquet(f"{out}/counted")
    view = sp.windowed_revenue(counted)
    qs = sp.write_windows(view, f"{out}/view", f"{out}/checkpoint-view", trigger="availableNow")
    replay.await_all([qs])
    return spark.read.parquet(f"{out}/view").select(*VIEW_COLUMNS)


# Reference SQL (DuckDB dialect) for the final output of the streaming jobs
# when the topic is read as one arrival batch: a window (or session) appears
# when its end is at most the latest kept timestamp minus two minutes.

KEPT_MESSAGES_SQL = f"""
SELECT partition, "offset", timezone('UTC', "timestamp") AS ts, doc AS docType, receipt_date AS createDate,
       amount_major AS sum, vat_float AS vatSum, rid
FROM ({classified_messages_sql("receipt_topic", "decode(value)", 'partition, "offset", "timestamp"', False)})
WHERE reason IS NULL AND doc > -1
"""

SPEED_JOB_SQL = f"""
WITH k AS ({KEPT_MESSAGES_SQL}),
w AS (SELECT time_bucket(INTERVAL 2 MINUTE, ts) AS ws, * FROM k)
SELECT struct_pack(start := ws, "end" := ws + INTERVAL 2 MINUTE) AS window, docType, createDate,
       CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM w
WHERE ws + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM k) - INTERVAL 2 MINUTE
GROUP BY ws, docType, createDate
"""

STREAM_RESTART_SQL = SPEED_JOB_SQL

OPEN_WINDOW_REVENUE_SQL = SPEED_JOB_SQL.replace("MINUTE <= (SELECT", "MINUTE > (SELECT")

LIVE_DAILY_REVENUE_SQL = f"""
WITH k AS (SELECT * FROM ({KEPT_MESSAGES_SQL}) WHERE rid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY rid ORDER BY partition, "offset") = 1)
SELECT docType, createDate, count(*) AS receipts, CAST(sum(sum) AS DECIMAL(28,2)) AS sum,
       CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM k GROUP BY docType, createDate
"""

STREAM_SLIDING_REVENUE_SQL = f"""
WITH k AS ({KEPT_MESSAGES_SQL}),
w AS (SELECT time_bucket(INTERVAL 2 MINUTE, ts) - INTERVAL (2 * i) MINUTE AS ws, *
      FROM k, range(5) AS r(i))
SELECT struct_pack(start := ws, "end" := ws + INTERVAL 10 MINUTE) AS window, docType, count(*) AS receipts,
       CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM w
WHERE ws + INTERVAL 10 MINUTE <= (SELECT max(ts) FROM k) - INTERVAL 2 MINUTE
GROUP BY ws, docType
"""

STREAM_REJECTS_SINK_SQL = f"""
SELECT partition, "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, payload, reason
FROM ({classified_messages_sql("receipt_topic", "decode(value)", 'partition, "offset", "timestamp"', False)})
WHERE reason IS NOT NULL
"""

RAW_ARCHIVE_SQL = """
SELECT partition, "offset", regexp_replace(decode(value), '\\r\\n|\\r|\\n', ' ', 'g') AS line,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day
FROM receipt_topic WHERE value IS NOT NULL
"""

_BOX_MESSAGES_SQL = f"""
SELECT d.partition, d."offset", timezone('UTC', d."timestamp") AS ts, d.box, c.reason IS NULL AS valid
FROM ({DECODED_MESSAGES_SQL}) d
JOIN ({classified_messages_sql("receipt_topic", "decode(value)", 'partition, "offset"', False)}) c
  ON c.partition = d.partition AND c."offset" = d."offset"
WHERE d.decodable AND d.box IS NOT NULL
"""

STREAM_BOX_COUNTS_SQL = f"""
WITH m AS ({_BOX_MESSAGES_SQL})
SELECT struct_pack(start := time_bucket(INTERVAL 2 MINUTE, ts), "end" := time_bucket(INTERVAL 2 MINUTE, ts) + INTERVAL 2 MINUTE)
         AS window, box AS cashBoxTaxNumber, count(*) AS messages, count(*) FILTER (WHERE valid) AS valid
FROM m
WHERE time_bucket(INTERVAL 2 MINUTE, ts) + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM m) - INTERVAL 2 MINUTE
GROUP BY time_bucket(INTERVAL 2 MINUTE, ts), box
"""

STREAM_BOX_SESSIONS_SQL = f"""
WITH m AS ({_BOX_MESSAGES_SQL}),
g AS (SELECT box, ts, CASE WHEN lag(ts) OVER (PARTITION BY box ORDER BY ts) > ts - INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new
      FROM m),
s AS (SELECT box, ts, sum(new) OVER (PARTITION BY box ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT box AS cashBoxTaxNumber, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS messages
FROM s GROUP BY box, session
HAVING max(ts) + INTERVAL 10 MINUTE <= (SELECT max(ts) FROM m) - INTERVAL 2 MINUTE
"""
