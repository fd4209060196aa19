"""Daily revenue that is kept current by loading one staged day at a time, in any order.

What is stored is a log of signed rows, a folder per loaded day. A receipt
that is new adds a row. If a load brings a copy from an earlier day than the
stored one, the old values are taken back by a negative row and the new ones
added, so the log always adds up to each receipt's earliest copy. One write
per load holds both, so the revenue is never half updated; loading a day again finds
nothing new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import total_money
from kassa.operators import revenue as rv
from kassa.operators.validation import split_rejects
from kassa.plans.staged import RECEIPT_REVENUE_SQL
from kassa.session import materialized, work_dir
from kassa.sources.staging import for_day
from kassa.sources.tables import has_match, read_table

LOG = "id string, receipts bigint, docType int, createDate date, sum decimal(18,2), vatSum decimal(18,2), stage_date date"
DEFAULT_ORDER = tuple(dt.date(2021, 6, day) for day in (22, 20, 21, 23, 26, 24, 25))


def revenue_log(spark: SparkSession, root: str) -> DataFrame:
    """The signed rows of all loads; ``stage_date`` is the loaded day, ``receipts`` 1 or -1."""
    if not has_match(spark, f"{root}/log/*"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{root}/log")


def signed_totals(log: DataFrame, *keys: str) -> DataFrame:
    """Receipts and totals per ``keys`` with negative rows taken off."""
    signed = lambda c: total_money(F.col(c) * F.col("receipts").cast("decimal(2,0)")).alias(c)
    return log.groupBy(*keys).agg(F.sum("receipts").alias("receipts"), signed("sum"), signed("vatSum"))


def stored_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue over all days loaded so far."""
    return signed_totals(revenue_log(spark, root), "docType", "createDate").where("receipts > 0").drop("receipts")


def load_day(spark: SparkSession, staged: DataFrame, root: str, day: dt.date, mode: str = "float") -> None:
    """Add the receipts staged on ``day``. Of other days only the log's rows for the same ids are used, never their lines.

    The day's ids are the smaller side of the join with the log; Spark sends them to the log's files if their size allows.
    """
    valid, rejected = split_rejects(rv.classify_staged(for_day(staged, day), mode))
    rejected.select(F.col("line").alias("payload"), "reason").write.mode("overwrite").parquet(f"{root}/rejects/stage_date={day}")
    new = materialized(rv.dedup_receipts(valid.select("stage_date", "id", *rv.REVENUE_COLUMNS)), "staged-day")
    log = revenue_log(spark, root).where("receipts > 0")
    # Each stored copy is from an earlier day than those stored before it.
    known = log.join(new.select("id"), "id").groupBy("id").agg(F.min_by(F.struct("stage_date", *rv.REVENUE_COLUMNS), "stage_date").alias("old"))
    changed = new.join(known, "id", "left").where(F.col("old").isNull() | (F.col("old.stage_date") > F.lit(day)))
    rows = F.array(F.struct(F.lit(1).cast("bigint").alias("receipts"), *rv.REVENUE_COLUMNS),
                   F.struct(F.lit(-1).cast("bigint").alias("receipts"), *[F.col(f"old.{c}").alias(c) for c in rv.REVENUE_COLUMNS]))
    (changed.select("id", F.inline(rows), "old").where((F.col("receipts") > 0) | F.col("old").isNotNull()).drop("old")
     .withColumn("stage_date", F.lit(day)).write.mode("append").partitionBy("stage_date").parquet(f"{root}/log"))


def incremental_revenue_load(spark: SparkSession, root: str, order: Sequence[dt.date] = DEFAULT_ORDER) -> DataFrame:
    """What each load changed in the daily revenue when the staged days arrive in ``order``; days not named follow by date."""
    staged, out = read_table(spark, root, "staged_receipts"), f"{work_dir(spark, 'incremental')}/revenue"
    days = {r[0] for r in staged.select(F.make_date("year", "month", "day")).distinct().collect()}
    for day in [*(d for d in order if d in days), *sorted(days.difference(order))]:
        load_day(spark, staged, out, day)
    changes = signed_totals(revenue_log(spark, out), "stage_date", "docType", "createDate")
    return changes.where((F.col("receipts") != 0) | (F.col("sum") != 0) | (F.col("vatSum") != 0))


# Reference SQL (DuckDB dialect): a copy counts from its own load until a copy of an earlier day is loaded.
INCREMENTAL_REVENUE_LOAD_SQL = f"""
WITH loads AS (SELECT stage_date, row_number() OVER (ORDER BY COALESCE(list_position(
         [DATE '2021-06-22', DATE '2021-06-20', DATE '2021-06-21', DATE '2021-06-23', DATE '2021-06-26', DATE '2021-06-24', DATE '2021-06-25'],
         stage_date), 8), stage_date) AS n FROM (SELECT DISTINCT stage_date FROM ({RECEIPT_REVENUE_SQL}))),
copies AS (SELECT * FROM ({RECEIPT_REVENUE_SQL}) JOIN loads USING (stage_date)
           QUALIFY row_number() OVER (PARTITION BY id, stage_date ORDER BY docType, createDate, sum, vatSum) = 1),
counted AS (SELECT l.n AS load, c.docType, c.createDate, c.sum, c.vatSum FROM loads l JOIN copies c ON c.n <= l.n
            QUALIFY row_number() OVER (PARTITION BY l.n, c.id ORDER BY c.stage_date) = 1),
signed AS (SELECT load, docType, createDate, 1 AS sign, sum, vatSum FROM counted
           UNION ALL SELECT load + 1, docType, createDate, -1, sum, vatSum FROM counted)
SELECT * FROM (
  SELECT l.stage_date, docType, createDate, CAST(sum(sign) AS BIGINT) AS receipts, CAST(sum(sign * sum) AS DECIMAL(28,2)) AS sum,
         CAST(sum(sign * vatSum) AS DECIMAL(28,2)) AS vatSum
  FROM signed s JOIN loads l ON l.n = s.load GROUP BY ALL)
WHERE receipts <> 0 OR sum <> 0 OR vatSum <> 0
"""
