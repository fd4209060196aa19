"""Publishing receipts as compact JSON messages on a topic.

``publish_job`` turns the flat point-of-sale tables into the receipt feed:
sales and refunds with their ordered items and VAT breakdown, rollbacks with
their supplied VAT entries, each stamped with its cash box and numbered per
box in time order, then encoded as JSON and sent unkeyed to topic ``checks``.
Amounts stay positive for refunds and rollbacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codec import decode_receipt, encode_receipt
from kassa.functions.dates import format_iso_date
from kassa.operators import assembly as asm
from kassa.operators.numbering import number_along
from kassa.operators.revenue import classify_staged
from kassa.plans.pos import REFUND_RECEIPTS_SQL, ROLLBACK_RECEIPTS_SQL, SALE_RECEIPTS_SQL
from kassa.schemas import BOX_FIELDS, RECEIPT_FIELDS, REFUND, ROLLBACK, SALE
from kassa.session import materialized, work_dir
from kassa.sources.tables import read_table
from kassa.sources.topic import RECEIPT_TOPIC, publish, to_topic_records


def assemble_feed(headers: DataFrame, lines: DataFrame, vat_lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """All publishable receipts with every receipt field, ``docNumber`` included.

    Sales and refunds without lines are not published; ``docNumber`` counts
    each box's published documents from 0 in (createdAt, id) order. The box
    number is the header's; the other box fields come from the register and are
    null when the box is unknown.
    """
    lined = asm.line_receipts(headers, lines, [SALE, REFUND])
    rollbacks = asm.rollback_receipts(headers, vat_lines)
    # Stored, since numbering reads the receipts more than once.
    docs = materialized(lined.unionByName(rollbacks, allowMissingColumns=True), "receipts")
    numbered = asm.number_documents(docs)
    register = boxes.select(F.col("cashBoxTaxNumber").alias("_box"),
                            *[F.col(c).alias(f"_reg_{c}") for c in BOX_FIELDS])
    stamped = numbered.join(register, numbered["cashBoxTaxNumber"] == register["_box"], "left")
    return stamped.select(
        "id", F.lit("AZN").alias("currency"), "docType", "docNumber",
        "cashBoxTaxNumber", *[F.col(f"_reg_{c}").alias(c) for c in BOX_FIELDS if c != "cashBoxTaxNumber"],
        format_iso_date(F.col("createDate")).alias("createDate"),
        "sum", "cashSum", "cashlessSum", "items", "vatAmounts")


def with_offsets(records: DataFrame, partitions: int) -> DataFrame:
    """Spread records over ``partitions`` by a hash of the value and number offsets per partition.

    Records without a ``timestamp`` get the present time.
    """
    h = F.xxhash64("value")
    parted = records.withColumn("partition", F.pmod(h, F.lit(partitions)).cast("int")).withColumn("_h", h)
    numbered = number_along(parted, ["partition"], F.col("_h"), [F.col("value")], "offset")
    stamped = numbered if "timestamp" in records.columns else numbered.withColumn("timestamp", F.current_timestamp())
    return stamped.drop("_h").withColumn("timestampType", F.lit(0))


def publish_job(spark: SparkSession, root: str, servers: str | None = None, partitions: int = 6) -> DataFrame:
    """Publish the receipt feed built from the point-of-sale tables; returns what was sent."""
    feed = assemble_feed(read_table(spark, root, "pos_headers"), read_table(spark, root, "pos_lines"),
                         read_table(spark, root, "rollback_vat"), read_table(spark, root, "cash_boxes"))
    out = work_dir(spark, "publish")
    # Computed once: the same messages are sent and returned.
    messages = feed.select("id", "docType", "docNumber", encode_receipt(RECEIPT_FIELDS).alias("value")).checkpoint()
    records = to_topic_records(messages, F.col("value").cast("binary"), RECEIPT_TOPIC)
    publish(with_offsets(records, partitions) if servers is None else records,
            servers=servers, path=f"{out}/topic")
    return messages


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Valid staged receipts re-published as unkeyed compact JSON records for topic ``checks``."""
    valid = classify_staged(read_table(spark, root, "staged_receipts")).where(F.col("reason").isNull())
    decoded = valid.select(decode_receipt(F.col("line")).alias("r")).select("r.*")
    return to_topic_records(decoded, encode_receipt(RECEIPT_FIELDS), RECEIPT_TOPIC)


def mixed_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Sales, refunds and rollbacks of all boxes as one table of full receipts, before encoding.

    Rollbacks have no cash sums or items; those columns are null for them.
    """
    return assemble_feed(read_table(spark, root, "pos_headers"), read_table(spark, root, "pos_lines"),
                         read_table(spark, root, "rollback_vat"), read_table(spark, root, "cash_boxes"))


# Reference SQL (DuckDB dialect) for the assembled feed.

MIXED_RECEIPTS_SQL = f"""
WITH docs AS (
  SELECT id, docType, cashBoxTaxNumber AS box, createDate, sum, cashSum, cashlessSum, items, vatAmounts
  FROM ({SALE_RECEIPTS_SQL})
  UNION ALL
  SELECT id, docType, cashBoxTaxNumber AS box, createDate, sum, cashSum, cashlessSum, items, vatAmounts
  FROM ({REFUND_RECEIPTS_SQL})
  UNION ALL
  SELECT id, docType, cashBoxTaxNumber AS box, createDate, sum, NULL, NULL, NULL, vatAmounts
  FROM ({ROLLBACK_RECEIPTS_SQL})
),
numbered AS (
  SELECT d.*, CAST(row_number() OVER (PARTITION BY d.box ORDER BY h.createdAt, d.id) - 1 AS BIGINT) AS docNumber
  FROM docs d JOIN (SELECT DISTINCT id, createdAt FROM pos_headers) h ON h.id = d.id
)
SELECT n.id, 'AZN' AS currency, n.docType, n.docNumber, n.box AS cashBoxTaxNumber, b.storeTaxNumber, b.operatorTaxNumber,
       b.companyTaxNumber, b.cashRegisterFactoryNumber, b.storeType, b.cashier,
       strftime(n.createDate, '%Y-%m-%d') AS createDate, n.sum, n.cashSum, n.cashlessSum, n.items, n.vatAmounts
FROM numbered n LEFT JOIN cash_boxes b ON b.cashBoxTaxNumber = n.box
"""
