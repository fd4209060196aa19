"""The receipt feed decoded: full receipts, and the set of receipts each report counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.codec import decode_receipt, typed_items
from kassa.operators.revenue import classify_topic
from kassa.sources.topic import payload_text

TOPIC_COORDS = ["partition", "offset", "timestamp"]


def decode_messages(topic: DataFrame) -> DataFrame:
    """Every message with ``payload`` text, ``decodable`` and the 17 receipt fields."""
    cols = [c for c in TOPIC_COORDS if c in topic.columns]
    text = topic.select(*cols, payload_text(F.col("value")).alias("payload"))
    # A generator, since filters on its columns can't be pushed below it as another copy of the decoding.
    return text.select(*cols, "payload", F.inline(F.array(decode_receipt(F.col("payload")))))


def parse_items(raw: F.Column) -> F.Column:
    """Items from their raw JSON text; anything but an array of well-typed items is null."""
    return typed_items(raw)


def first_copy_per_id(rows: DataFrame, order: list[str]) -> DataFrame:
    """Keep, per ``id``, the row that is smallest in ``order``.

    ``min_by`` aggregates with a map-side partial step, so an id resent many
    times is collapsed before the shuffle instead of piling into one task.
    """
    others = [c for c in rows.columns if c != "id"]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy("id").agg(best.alias("_r")).select("id", *[F.col("_r")[c].alias(c) for c in others])


def counted_receipts(topic: DataFrame, extra: tuple[str, ...] = ("cashBoxTaxNumber", "cashier", "items"),
                     keep_vat_amounts: bool = False) -> DataFrame:
    """Valid receipts with an id and a cash box, each id once: its earliest message counts.

    Earliest is the lowest (timestamp, partition, offset). ``extra`` payload
    fields come along as text, except ``items``, which is parsed.
    """
    fields = tuple(dict.fromkeys(("cashBoxTaxNumber",) + tuple(extra)))
    c = classify_topic(topic, extra=fields, keep_vat_amounts=keep_vat_amounts)
    valid = c.where(F.col("reason").isNull() & F.col("id").isNotNull() & F.col("cashBoxTaxNumber").isNotNull())
    cols = ["id", "timestamp", "partition", "offset", "docType", "createDate", "sum", "vatSum", *fields]
    if keep_vat_amounts:
        cols.append("vatAmounts")
    once = first_copy_per_id(valid.select(*cols), ["timestamp", "partition", "offset"])
    if "items" in fields:
        once = once.withColumn("items", parse_items(F.col("items")))
    return once
