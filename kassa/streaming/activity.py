"""Streaming activity of cash boxes: documents per window, and sessions of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.codec import decode_receipt
from kassa.operators.revenue import classify_topic
from kassa.streaming.speed import DELAY, WINDOW, stamp_time, with_lateness

SESSION_GAP = "10 minutes"


def box_messages(topic: DataFrame) -> DataFrame:
    """Decodable messages that name a cash box, with ``valid`` (a revenue row) and ``ts``."""
    c = classify_topic(topic)
    r = c.select("partition", "offset", "timestamp", "reason",
                 decode_receipt(F.col("payload")).alias("r"))
    boxed = r.where(F.col("r.decodable") & F.col("r.cashBoxTaxNumber").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("r.cashBoxTaxNumber").alias("cashBoxTaxNumber"),
        F.col("reason").isNull().alias("valid"))
    return stamp_time(boxed, "timestamp")


def box_counts(topic: DataFrame, size: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """Messages and valid messages per cash box and tumbling window; resent messages count."""
    m = with_lateness(box_messages(topic), "ts", delay)
    return (m.groupBy(F.window("ts", size).alias("window"), "cashBoxTaxNumber")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("valid").alias("valid")))


def box_sessions(topic: DataFrame, gap: str = SESSION_GAP, delay: str = DELAY) -> DataFrame:
    """Runs of a box's messages less than ``gap`` apart; a session ends ``gap`` after its last message."""
    m = with_lateness(box_messages(topic), "ts", delay)
    s = m.groupBy("cashBoxTaxNumber", F.session_window("ts", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("messages"))
    return s.select("cashBoxTaxNumber", F.col("session.start").alias("session_start"),
                    F.col("session.end").alias("session_end"), "messages")
