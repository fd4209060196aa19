"""Publishing the receipt feed one date at a time.

Each run sends the documents of one date and goes on with the document and
item numbers that every cash box had reached, so the runs together give the
feed that one run over all documents would. The numbers reached are stored with
the run's messages and take effect with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codec import encode_receipt
from kassa.functions.dates import utc_date
from kassa.operators import assembly as asm
from kassa.plans.publish import assemble_feed
from kassa.schemas import RECEIPT_FIELDS
from kassa.session import work_dir
from kassa.sources.outbox import Outbox
from kassa.sources.tables import read_table
from kassa.sources.topic import RECEIPT_TOPIC

MESSAGES = "id string, docType int, docNumber bigint, value binary"
REACHED = "cashBoxTaxNumber string, documents bigint, lines bigint"
DATED = ("headers", "lines", "vat_lines")


def store_by_date(headers: DataFrame, lines: DataFrame, vat_lines: DataFrame, root: str) -> list[dt.date]:
    """Write the point-of-sale tables to folders by document date, so that a run reads its own date only; returns the dates.

    Lines and VAT entries follow their document; those without one are left out.
    """
    dated = asm.distinct_headers(headers).withColumn("run_date", utc_date(F.col("createdAt")))
    dates = dated.select("id", "run_date")
    for name, table in zip(DATED, (dated, lines.join(dates, "id"), vat_lines.join(dates, "id"))):
        table.write.partitionBy("run_date").parquet(f"{root}/{name}")
    stored = headers.sparkSession.read.parquet(f"{root}/headers")
    return [r[0] for r in stored.select("run_date").distinct().orderBy("run_date").collect()]


def numbers_reached(outbox: Outbox) -> DataFrame:
    """How many ``documents`` and ``lines`` each cash box has numbered so far, from the last complete run."""
    last = outbox.runs().agg(F.max("number")).first()[0] or 0
    return outbox.read("reached", REACHED).where(F.col("number") == last).drop("name", "number")


def publish_date(outbox: Outbox, day: dt.date, headers: DataFrame, lines: DataFrame, vat_lines: DataFrame, boxes: DataFrame) -> bool:
    """Publish the documents of ``day``; returns False, and uses up no number, if that was done before.

    Dates should come in order: a date that comes after a later one gets the numbers that follow the later one's.
    """
    if outbox.runs().where(F.col("name") == str(day)).count():
        return False
    before = numbers_reached(outbox)
    feed = assemble_feed(headers, lines, vat_lines, boxes).join(before, "cashBoxTaxNumber", "left")
    after = lambda number, reached: number + F.coalesce(F.col(reached), F.lit(0))
    numbered = (feed.withColumn("docNumber", after(F.col("docNumber"), "documents"))
                .withColumn("items", F.transform("items", lambda i: i.withField("itemNumber", after(i["itemNumber"], "lines").cast("int")))))
    messages = numbered.select("cashBoxTaxNumber", "id", "docType", "docNumber", F.lit(None).cast("binary").alias("key"),
                               encode_receipt(RECEIPT_FIELDS).cast("binary").alias("value"),
                               F.lit(RECEIPT_TOPIC).alias("topic")).persist(StorageLevel.MEMORY_AND_DISK)
    # Lines of documents that aren't published use up item numbers too.
    numbered_lines = asm.headed_lines(asm.distinct_headers(headers), lines)
    used = (messages.select("cashBoxTaxNumber", F.lit(1).alias("documents"), F.lit(0).alias("lines"))
            .unionByName(numbered_lines.select("cashBoxTaxNumber", F.lit(0).alias("documents"), F.lit(1).alias("lines")))
            .groupBy("cashBoxTaxNumber").agg(F.sum("documents").alias("documents"), F.sum("lines").alias("lines")))
    reached = before.unionByName(used).groupBy("cashBoxTaxNumber").agg(F.sum("documents").alias("documents"), F.sum("lines").alias("lines"))
    try:
        outbox.add(str(day), messages=messages.drop("cashBoxTaxNumber"), reached=reached)
    finally:
        messages.unpersist()
    return True


def incremental_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every message published when the point-of-sale tables are sent one document date at a time."""
    out = work_dir(spark, "daily-publish")
    days = store_by_date(*(read_table(spark, root, name) for name in ("pos_headers", "pos_lines", "rollback_vat")), f"{out}/documents")
    outbox, boxes = Outbox(spark, f"{out}/feed"), read_table(spark, root, "cash_boxes")
    for day in days:
        of_day = lambda name: spark.read.parquet(f"{out}/documents/{name}").where(F.col("run_date") == day).drop("run_date")
        publish_date(outbox, day, *map(of_day, DATED), boxes)
    return (outbox.read("messages", MESSAGES)
            .select(F.col("name").cast("date").alias("run_date"), "id", "docType", "docNumber", F.col("value").cast("string").alias("value")))
