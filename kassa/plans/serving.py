"""The serving layer: batch and speed views together.

The batch side is rebuilt from the raw archive of the topic (one JSON line
per message, by arrival day), one staged day at a time with dedup by id
inside each day. The speed side is the windowed stream view. A cutoff at a
UTC midnight of arrival time splits the feed: batch days before it, speed
windows from it on, so every message counts on exactly one side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codec import encode_receipt
from kassa.functions.dates import utc_date
from kassa.functions.money import total_money
from kassa.operators import revenue as rv
from kassa.plans.batch import batch_view, run_backfill
from kassa.operators.validation import classified_messages_sql
from kassa.plans.streams import KEPT_MESSAGES_SQL, RAW_ARCHIVE_SQL, SPEED_JOB_SQL, speed_view
from kassa.plans.publish import assemble_feed, with_offsets
from kassa.schemas import MONEY_TOTAL, RECEIPT_FIELDS
from kassa.session import materialized, work_dir
from kassa.sources.staging import read_staged_range
from kassa.sources.tables import read_table, table_path
from kassa.sources.topic import RECEIPT_TOPIC, publish, read_topic_files
from kassa.streaming import archive, replay
from kassa.streaming import speed as sp

DEFAULT_CUTOFF = dt.datetime(2021, 6, 24, tzinfo=dt.timezone.utc)

# Daily totals across both layers, as served to SQL users.
LAYER_TOTALS_SQL = """
SELECT docType, createDate, CAST(SUM(sum) AS DECIMAL(28,2)) AS sum, CAST(SUM(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM (
  SELECT docType, createDate, sum, vatSum FROM batch_revenue WHERE stage_date < DATE '{cutoff}'
  UNION ALL
  SELECT docType, createDate, sum, vatSum FROM speed_revenue WHERE window.start >= TIMESTAMP '{cutoff}'
)
GROUP BY docType, createDate
"""

# Every row of both views, tagged by layer.
LAYER_ROWS_SQL = """
SELECT 'batch' AS layer, stage_date, CAST(NULL AS TIMESTAMP) AS window_start, docType, createDate, sum, vatSum
FROM batch_revenue
UNION ALL
SELECT 'speed' AS layer, CAST(NULL AS DATE) AS stage_date, window.start AS window_start, docType, createDate, sum, vatSum
FROM speed_revenue
UNION ALL
SELECT 'total' AS layer, CAST(NULL AS DATE) AS stage_date, CAST(NULL AS TIMESTAMP) AS window_start, docType, createDate,
       CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM (SELECT docType, createDate, sum, vatSum FROM batch_revenue WHERE stage_date < CAST(:cutoff AS DATE)
      UNION ALL
      SELECT docType, createDate, sum, vatSum FROM speed_revenue WHERE window_start >= :cutoff)
GROUP BY docType, createDate
"""


def archive_topic(spark: SparkSession, root: str) -> str:
    """Archive the topic with the streaming archive job; returns the staged root."""
    out = work_dir(spark, "lambda-archive")
    replay.await_all(archive.archive_raw(read_topic_files(spark, root), f"{out}/staged", f"{out}/checkpoint",
                                         trigger="availableNow"))
    return f"{out}/staged"


def arrival_days(topic: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC arrival day of the topic; reads only the timestamp column."""
    row = topic.select(utc_date(F.col("timestamp")).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def batch_views(spark: SparkSession, staged_root: str, days: tuple[dt.date, dt.date] | None,
                before: dt.date | None = None) -> DataFrame:
    """Batch views of the archived arrival days in ``days`` (before ``before`` if given).

    The day range is a parameter, so the archive is pruned to those folders
    and never scanned just to find its extent.
    """
    empty = spark.createDataFrame([], "stage_date date, docType int, createDate date, "
                                      "sum decimal(28,2), vatSum decimal(28,2)")
    if days is None:
        return empty
    first, last = days
    if before is not None:
        last = min(last, before - dt.timedelta(days=1))
    if last < first:
        return empty
    out = work_dir(spark, "lambda-batch")
    return run_backfill(spark, read_staged_range(spark, staged_root, first, last), f"{out}/views", first, last).select(
        "stage_date", "docType", "createDate", "sum", "vatSum")


def register_views(spark: SparkSession, batch: DataFrame, speed: DataFrame) -> None:
    """Expose the views to SQL as ``batch_revenue`` and ``speed_revenue``."""
    batch.createOrReplaceTempView("batch_revenue")
    speed.withColumn("window_start", F.col("window.start")).createOrReplaceTempView("speed_revenue")


def merged(batch: DataFrame, speed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Batch rows staged before the cutoff plus speed windows starting at or after it."""
    day = cutoff.date()
    b = batch.where(F.col("stage_date") < F.lit(day)).select("docType", "createDate", "sum", "vatSum")
    s = speed.where(F.col("window.start") >= F.lit(cutoff)).select("docType", "createDate", "sum", "vatSum")
    return (b.unionByName(s).groupBy("docType", "createDate")
            .agg(total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum")))


def merged_revenue(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Lambda totals per type and receipt date: batch before the cutoff, speed from it on."""
    days = arrival_days(read_table(spark, root, "receipt_topic"))
    batch = batch_views(spark, archive_topic(spark, root), days, cutoff.date())
    return merged(batch, speed_view(spark, root), cutoff)


def lambda_full_run(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, partitions: int = 6) -> DataFrame:
    """The whole system once: point-of-sale tables published to a topic, archived, and served from batch and speed views.

    Every message carries its document's creation time.
    """
    headers = read_table(spark, root, "pos_headers")
    feed = assemble_feed(headers, read_table(spark, root, "pos_lines"), read_table(spark, root, "rollback_vat"),
                         read_table(spark, root, "cash_boxes"))
    times = headers.select("id", F.col("createdAt").alias("timestamp")).distinct()
    messages = feed.select("id", encode_receipt(RECEIPT_FIELDS).cast("binary").alias("value")).join(times, "id")
    records = messages.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(RECEIPT_TOPIC).alias("topic"), "timestamp")
    out = work_dir(spark, "full-run")
    publish(with_offsets(materialized(records, "messages"), partitions), path=table_path(out, "receipt_topic"))
    return merged_revenue(spark, out, cutoff)


def serving_sql(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Both views registered for SQL; their rows tagged by layer, and the daily totals across both, split at the cutoff."""
    days = arrival_days(read_table(spark, root, "receipt_topic"))
    batch = batch_views(spark, archive_topic(spark, root), days)
    register_views(spark, batch, speed_view(spark, root))
    return spark.sql(LAYER_ROWS_SQL, args={"cutoff": cutoff})


def batch_speed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where batch and speed totals per type and receipt date disagree, and by how much.

    Both sides are computed from the topic table with the layers' own rules:
    the batch side from the archived lines, deduplicated by id within each
    arrival day and keeping negative types; the speed side from every kept
    message in every window, open ones included.
    """
    topic = read_table(spark, root, "receipt_topic")
    staged = archive.archive_rows(topic).select("line", "year", "month", "day")
    b_rows = rv.classify_staged(staged).where(F.col("reason").isNull())
    b = batch_view(b_rows, ("stage_date", "docType", "createDate")).groupBy("docType", "createDate").agg(
        F.sum("sum").alias("batch_sum"), F.sum("vatSum").alias("batch_vat"))
    s = sp.kept_revenue(topic).groupBy("docType", "createDate").agg(
        F.sum("sum").alias("speed_sum"), F.sum("vatSum").alias("speed_vat"))
    j = b.join(s, ["docType", "createDate"], "full")
    zero = F.lit(0).cast(MONEY_TOTAL)
    out = j.select(
        "docType", "createDate",
        F.coalesce(F.col("batch_sum").cast(MONEY_TOTAL), zero).alias("batch_sum"),
        F.coalesce(F.col("speed_sum").cast(MONEY_TOTAL), zero).alias("speed_sum"),
        (F.coalesce(F.col("batch_vat"), zero) - F.coalesce(F.col("speed_vat"), zero)).cast(MONEY_TOTAL).alias("diff_vat"))
    out = out.withColumn("diff_sum", (F.col("batch_sum") - F.col("speed_sum")).cast(MONEY_TOTAL))
    return (out.where((F.col("diff_sum") != 0) | (F.col("diff_vat") != 0))
            .select("docType", "createDate", "batch_sum", "speed_sum", "diff_sum", "diff_vat"))


# Reference SQL (DuckDB dialect) for the serving jobs.

_ARCHIVE_SQL = f"(SELECT make_date(year, month, day) AS arrival_date, line FROM ({RAW_ARCHIVE_SQL}))"

_BATCH_DAY_ROWS_SQL = f"""
SELECT arrival_date AS stage_date, rid, doc, receipt_date, amount_major, vat_float
FROM ({classified_messages_sql(_ARCHIVE_SQL, "line", "arrival_date", True)})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY arrival_date, rid ORDER BY doc, receipt_date, amount_major, vat_float) = 1
"""

BATCH_VIEWS_SQL = f"""
SELECT stage_date, doc AS docType, receipt_date AS createDate, CAST(sum(amount_major) AS DECIMAL(28,2)) AS sum,
       CAST(sum(vat_float) AS DECIMAL(28,2)) AS vatSum
FROM ({_BATCH_DAY_ROWS_SQL}) GROUP BY ALL
"""

MERGED_REVENUE_SQL = f"""
SELECT docType, createDate, CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM (
  SELECT docType, createDate, sum, vatSum FROM ({BATCH_VIEWS_SQL}) WHERE stage_date < DATE '2021-06-24'
  UNION ALL
  SELECT docType, createDate, sum, vatSum FROM ({SPEED_JOB_SQL}) WHERE "window".start >= TIMESTAMP '2021-06-24 00:00:00'
) GROUP BY docType, createDate
"""

SERVING_SQL_SQL = f"""
SELECT 'batch' AS layer, stage_date, CAST(NULL AS TIMESTAMP) AS window_start, docType, createDate, sum, vatSum
FROM ({BATCH_VIEWS_SQL})
UNION ALL
SELECT 'speed' AS layer, CAST(NULL AS DATE) AS stage_date, "window".start AS window_start, docType, createDate, sum,
       vatSum
FROM ({SPEED_JOB_SQL})
UNION ALL
SELECT 'total' AS layer, CAST(NULL AS DATE), CAST(NULL AS TIMESTAMP), docType, createDate, sum, vatSum
FROM ({MERGED_REVENUE_SQL})
"""

BATCH_SPEED_RECONCILIATION_SQL = f"""
WITH b AS (SELECT docType, createDate, sum(sum) AS bs, sum(vatSum) AS bv FROM ({BATCH_VIEWS_SQL}) GROUP BY ALL),
s AS (SELECT docType, createDate, sum(sum) AS ss, sum(vatSum) AS sv FROM ({KEPT_MESSAGES_SQL}) GROUP BY ALL),
j AS (SELECT COALESCE(b.docType, s.docType) AS docType, COALESCE(b.createDate, s.createDate) AS createDate,
             CAST(COALESCE(bs, 0) AS DECIMAL(28,2)) AS batch_sum, CAST(COALESCE(ss, 0) AS DECIMAL(28,2)) AS speed_sum,
             CAST(COALESCE(bv, 0) - COALESCE(sv, 0) AS DECIMAL(28,2)) AS diff_vat
      FROM b FULL OUTER JOIN s ON b.docType = s.docType AND b.createDate = s.createDate)
SELECT docType, createDate, batch_sum, speed_sum, CAST(batch_sum - speed_sum AS DECIMAL(28,2)) AS diff_sum, diff_vat
FROM j WHERE batch_sum <> speed_sum OR diff_vat <> 0
"""
