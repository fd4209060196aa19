"""Batch views that are replaced as a whole, and the nightly run that brings them up to date.

Every run writes its views to a folder of its own. A ledger then names the
days whose view is complete and the run that wrote it; readers take each
day from the newest run listed. A run that breaks off was never listed, so the
views before it stay in use, and the next run finds the same days to do. The
ledger also tells which layer serves a day, so nobody has to name a cutoff.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.functions.money import total_money
from kassa.operators import revenue as rv
from kassa.operators.validation import split_rejects
from kassa.plans.batch import VIEW, VIEW_COLUMNS, batch_view
from kassa.plans.serving import BATCH_VIEWS_SQL, archive_topic
from kassa.plans.streams import SPEED_JOB_SQL, speed_view
from kassa.session import work_dir
from kassa.sources.staging import read_staged_text, staged_days, with_stage_date
from kassa.sources.tables import has_match, read_table

LEDGER = "stage_date date, run string, number bigint"
DEFAULT_FAILED = (dt.date(2021, 6, 23),)


class BatchViews:
    """The batch views, rejected lines and ledger below the folder ``root``. One run may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def ledger(self) -> DataFrame:
        """One row per day with a complete view: ``stage_date`` and the ``run`` to read, the newest ``number`` of several."""
        if not has_match(self.spark, f"{self.root}/ledger/*.parquet"):
            return self.spark.createDataFrame([], LEDGER)
        newest = Window.partitionBy("stage_date").orderBy(F.desc("number"))
        entries = self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger")
        return entries.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place")

    def read(self) -> DataFrame:
        """The complete views: ``stage_date, docType, createDate, sum, vatSum``."""
        if not has_match(self.spark, f"{self.root}/views/*"):
            return self.spark.createDataFrame([], f"stage_date date, {VIEW}")
        rows = self.spark.read.schema(f"{VIEW}, run string, stage_date date").parquet(f"{self.root}/views")
        return rows.join(self.ledger(), ["stage_date", "run"]).select("stage_date", *VIEW_COLUMNS)

    def write(self, staged: DataFrame, days: Collection[dt.date], mode: str = "float") -> None:
        """Compute the views of ``days`` from their staged lines, then enter them in the ledger.

        Rejected lines are kept with their reason. A day without valid lines has an empty view.
        """
        if not days:
            return
        run = uuid.uuid4().hex
        number = self.ledger().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        classified = rv.classify_staged(with_stage_date(staged).where(F.col("stage_date").isin(*days)).drop("stage_date"), mode)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, rejected = split_rejects(classified)
            batch_view(valid, ("stage_date", "docType", "createDate")).write.partitionBy("stage_date").parquet(f"{self.root}/views/run={run}")
            (rejected.select("stage_date", F.col("line").alias("payload"), "reason")
             .write.partitionBy("stage_date").parquet(f"{self.root}/rejects/run={run}"))
        finally:
            classified.unpersist()
        entries = self.spark.createDataFrame([(day, run, number) for day in sorted(days)], LEDGER)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")


def run_nightly(spark: SparkSession, staged_root: str, views: BatchViews, until: dt.date,
                leave_out: Collection[dt.date] = ()) -> list[dt.date]:
    """Run the batch job for every archived day before ``until`` that the ledger doesn't list; returns these days.

    So a missed night is made up for by the next run, and running again does nothing. Days to ``leave_out`` wait for a later run.
    """
    done = {r["stage_date"] for r in views.ledger().collect()}
    due = [day for day in staged_days(spark, staged_root) if day < until and day not in done and day not in leave_out]
    if due:
        views.write(read_staged_text(spark, staged_root), due)
    return due


def served_revenue(views: BatchViews, speed: DataFrame) -> DataFrame:
    """Daily totals: days in the ledger from their batch view, all others from the speed windows that start on them."""
    done = views.ledger().select(F.col("stage_date").alias("window_date"))
    open_days = speed.withColumn("window_date", utc_date(F.col("window.start"))).join(done, "window_date", "left_anti")
    rows = views.read().select(*VIEW_COLUMNS).unionByName(open_days.select(*VIEW_COLUMNS))
    return rows.groupBy("docType", "createDate").agg(total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum"))


def nightly_revenue_run(spark: SparkSession, root: str, failed: Collection[dt.date] = DEFAULT_FAILED) -> DataFrame:
    """Daily revenue after the nightly run: finished days from the batch layer, the rest and ``failed`` days from the speed layer."""
    latest = read_table(spark, root, "receipt_topic").agg(utc_date(F.max("timestamp"))).first()[0]
    views = BatchViews(spark, f"{work_dir(spark, 'nightly')}/batch")
    if latest is not None:
        run_nightly(spark, archive_topic(spark, root), views, latest, failed)
    return served_revenue(views, speed_view(spark, root))


# Reference SQL (DuckDB dialect): the last day and the failed one come from the speed layer.
NIGHTLY_REVENUE_RUN_SQL = f"""
WITH latest AS (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) AS d FROM receipt_topic),
done AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM receipt_topic, latest
         WHERE value IS NOT NULL AND CAST(timezone('UTC', "timestamp") AS DATE) < d
           AND CAST(timezone('UTC', "timestamp") AS DATE) <> DATE '2021-06-23')
SELECT docType, createDate, CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM (SELECT docType, createDate, sum, vatSum FROM ({BATCH_VIEWS_SQL}) WHERE stage_date IN (SELECT day FROM done)
      UNION ALL
      SELECT docType, createDate, sum, vatSum FROM ({SPEED_JOB_SQL}) WHERE CAST("window".start AS DATE) NOT IN (SELECT day FROM done))
GROUP BY docType, createDate
"""
