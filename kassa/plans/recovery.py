"""Publishing rejected messages again once they are repaired, so that their revenue isn't lost."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.repair import repair_payload
from kassa.operators.validation import classify, split_rejects
from kassa.plans.feed import rejected_receipts
from kassa.session import work_dir
from kassa.sources.outbox import Outbox
from kassa.sources.topic import RECEIPT_TOPIC

PLACE = "partition int, offset bigint"
REVENUE = "docType int, createDate date, sum decimal(18,2), vatSum decimal(18,2)"


def recovered(outbox: Outbox) -> DataFrame:
    """The revenue of every repaired message, at its place in the topic it was rejected from."""
    return outbox.read("messages", f"{PLACE}, {REVENUE}").drop("name", "number")


def quarantined(outbox: Outbox) -> DataFrame:
    """Messages beyond repair as they arrived, with the reason of their rejection."""
    return outbox.read("quarantine", f"{PLACE}, payload string, reason string").drop("name", "number")


def recover(outbox: Outbox, rejects: DataFrame) -> None:
    """Publish the ``rejects`` (``partition, offset, payload, reason``) that are valid after repair; keep the others in quarantine.

    Messages that an earlier run has dealt with are left out, so the whole quarantine can be given each time.
    """
    known = recovered(outbox).select("partition", "offset").union(quarantined(outbox).select("partition", "offset"))
    new = rejects.withColumnRenamed("reason", "first_reason").join(known, ["partition", "offset"], "left_anti")
    checked = classify(new.withColumn("repaired", repair_payload(F.col("payload"))), "repaired").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, beyond = split_rejects(checked)
        outbox.add(uuid.uuid4().hex,
                   messages=valid.select("partition", "offset", "docType", "createDate", "sum", "vatSum", F.lit(None).cast("binary").alias("key"),
                                         F.col("repaired").cast("binary").alias("value"), F.lit(RECEIPT_TOPIC).alias("topic")),
                   quarantine=beyond.select("partition", "offset", "payload", F.col("first_reason").alias("reason")))
    finally:
        checked.unpersist()


def reject_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rows of the topic's rejected messages that could be repaired and published again."""
    outbox = Outbox(spark, f"{work_dir(spark, 'recovery')}/feed")
    recover(outbox, rejected_receipts(spark, root))
    return recovered(outbox)
