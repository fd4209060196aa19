"""Revenue rows and the daily revenue view.

A revenue row is one receipt reduced to ``docType, createDate, sum, vatSum``
with amounts in major units: ``sum`` is the receipt total / 100, ``vatSum`` the
VAT of the receipt rounded to two places *before* any grouping. Refunds and
rollbacks stay positive; they are never netted against sales here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import total_money
from kassa.operators.validation import classify
from kassa.sources.staging import with_stage_date
from kassa.sources.topic import payload_text

REVENUE_COLUMNS = ["docType", "createDate", "sum", "vatSum"]


def classify_topic(topic: DataFrame, require_id: bool = False, mode: str = "float",
                   extra: tuple[str, ...] = (), keep_vat_amounts: bool = False) -> DataFrame:
    """Topic records with ``payload`` text and validation columns (see ``classify``)."""
    cols = [c for c in topic.columns if c not in ("value", "key", "topic", "timestampType")]
    with_text = topic.select(*cols, payload_text(F.col("value")).alias("payload"))
    return classify(with_text, "payload", require_id=require_id, mode=mode, extra=extra,
                    keep_vat_amounts=keep_vat_amounts)


def parse_revenue(topic: DataFrame, mode: str = "float") -> DataFrame:
    """One revenue row per valid message, keyed by (partition, offset); repeats each count."""
    c = classify_topic(topic, mode=mode)
    return c.where(F.col("reason").isNull()).select("partition", "offset", *REVENUE_COLUMNS)


def rejected_messages(topic: DataFrame) -> DataFrame:
    """One row per invalid message with its payload text and first reason."""
    c = classify_topic(topic)
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "payload", "reason")


def valid_types(revenue: DataFrame) -> DataFrame:
    """Keep ``docType > -1``: negative types go, unknown positive types stay."""
    return revenue.where(F.col("docType") > -1)


def classify_staged(staged: DataFrame, mode: str = "float", keep_vat_amounts: bool = False) -> DataFrame:
    """Staged lines with ``stage_date`` and validation columns; an id is required."""
    return classify(with_stage_date(staged).select("stage_date", "line"), "line", require_id=True, mode=mode,
                    keep_vat_amounts=keep_vat_amounts)


def receipt_revenue(staged: DataFrame, mode: str = "float") -> DataFrame:
    """One revenue row per valid staged line, keeping ``id`` and ``stage_date``; copies repeat."""
    c = classify_staged(staged, mode)
    return c.where(F.col("reason").isNull()).select("stage_date", "id", *REVENUE_COLUMNS)


def dedup_receipts(rows: DataFrame) -> DataFrame:
    """One row per ``id`` with ``stage_date`` its earliest staged day and the values of one of its copies.

    Every value column is taken from the first staged day's copy, and of several
    that day from the one with the smallest hash of its values, so all columns
    come from the same copy. The buffers are
    fixed-width, so Spark runs this as a hash aggregate with a map-side
    partial step: an id staged many times is collapsed before the shuffle.
    """
    # The day in the high bits and 40 bits of the hash below it: one fixed-width number orders both.
    pick = F.shiftleft(F.unix_date("stage_date").cast("bigint"), 40) + F.shiftrightunsigned(
        F.xxhash64(*[F.col(c) for c in REVENUE_COLUMNS]), 24)
    return (rows.withColumn("_pick", pick).groupBy("id")
            .agg(F.min("stage_date").alias("stage_date"),
                 *[F.min_by(c, "_pick").alias(c) for c in REVENUE_COLUMNS]))


def daily_revenue(revenue: DataFrame, keys: tuple[str, ...] = ("docType", "createDate")) -> DataFrame:
    """Total ``sum`` and ``vatSum`` per document type and receipt date, as decimal(28,2)."""
    return (revenue.groupBy(*keys)
            .agg(total_money(F.col("sum")).alias("sum"), total_money(F.col("vatSum")).alias("vatSum")))
