"""Assembling nested receipts from the flat point-of-sale tables.

Headers may repeat exactly (the same id, all columns equal); they are made
distinct first. Lines join their header on ``id``; lines without a header
are ignored. Items are ordered by ``lineNo``; a line without ``itemSum``
takes its price. The VAT breakdown of a sale or refund is built from its own
items inside the row (no shuffle): one entry per rate, ascending, whose base
is the items' total at that rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.operators.numbering import number_along
from kassa.schemas import BOX_FIELDS, ROLLBACK
from kassa.session import materialized


def distinct_headers(headers: DataFrame) -> DataFrame:
    """One header per id.

    Header rows with the same id are exact copies, so removing duplicate
    rows leaves one per id; ``distinct`` groups on the plain columns with a
    hash aggregate and combines copies map-side.
    """
    return headers.distinct()


def line_amount(line_sum: Column, price: Column) -> Column:
    """A line's amount: its ``itemSum``, or its price when that is missing. Quantity is not applied."""
    return F.coalesce(line_sum, price)


def number_documents(headers: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """``docNumber``: 0 for each box's earliest document, in (createdAt, id) order."""
    return number_along(headers, ["cashBoxTaxNumber"], F.col("createdAt"), [F.col("id")], "docNumber", target_rows)


def headed_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose document has a header, with the header's box, type and time."""
    h = headers.select("id", "docType", "cashBoxTaxNumber", "createdAt")
    return lines.join(h, "id")


def number_items(headed: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """``itemNumber``: each box's lines counted from 0 in (createdAt, id, lineNo) order, across receipts."""
    return number_along(headed, ["cashBoxTaxNumber"], F.col("createdAt"), [F.col("id"), F.col("lineNo")], "itemNumber", target_rows)


def item_struct(itemNumber: Column) -> Column:
    """One receipt item in receipt field order."""
    return F.struct(
        itemNumber.cast("int").alias("itemNumber"),
        F.col("itemQuantity").cast("int").alias("itemQuantity"),
        F.col("itemPrice").cast("bigint").alias("itemPrice"),
        F.col("itemCodeType").cast("int").alias("itemCodeType"),
        line_amount(F.col("itemSum"), F.col("itemPrice")).cast("bigint").alias("itemSum"),
        F.col("itemCode").alias("itemCode"),
        F.col("itemVatPercent").cast("int").alias("itemVatPercent"),
    )


def vat_breakdown_of(items: Column) -> Column:
    """Per distinct rate, ascending: the total ``itemSum`` of the items at that rate."""
    rates = F.array_sort(F.array_distinct(F.transform(items, lambda i: i["itemVatPercent"])))
    return F.transform(rates, lambda r: F.struct(
        r.cast("bigint").alias("vatPercent"),
        F.aggregate(F.filter(items, lambda i: i["itemVatPercent"] == r), F.lit(0).cast("bigint"),
                    lambda a, i: a + i["itemSum"]).alias("vatSum")))


def items_total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda a, i: a + i["itemSum"])


def line_receipts(headers: DataFrame, lines: DataFrame, doc_types: list[int]) -> DataFrame:
    """Sales or refunds with their ordered items, total, cash payment and VAT breakdown.

    Only documents with at least one line are returned. Amounts stay as
    given (positive for refunds too). Lines and headers are joined once and
    stored, since numbering reads them several times.
    """
    h = distinct_headers(headers.select("id", "docType", "cashBoxTaxNumber", "createdAt"))
    numbered = number_items(materialized(headed_lines(h, lines), "headed-lines"))
    wanted = numbered.where(F.col("docType").isin(*doc_types))
    docs = (wanted.groupBy("id", "docType", "cashBoxTaxNumber", "createdAt")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("lineNo"), item_struct(F.col("itemNumber")).alias("item"))))
                 .alias("_lines"))
            .withColumn("items", F.transform("_lines", lambda x: x["item"])))
    total = items_total(F.col("items"))
    return (docs.select("id", "docType", "cashBoxTaxNumber", utc_date(F.col("createdAt")).alias("createDate"),
                        total.alias("sum"), total.alias("cashSum"), F.lit(0).cast("bigint").alias("cashlessSum"),
                        "items", vat_breakdown_of(F.col("items")).alias("vatAmounts"), "createdAt"))


def rollback_receipts(headers: DataFrame, vat_lines: DataFrame) -> DataFrame:
    """Rollbacks with their supplied VAT entries in ``entryNo`` order; none gives an empty array."""
    rollbacks = headers.where(F.col("docType") == ROLLBACK)
    docs = distinct_headers(rollbacks.select("id", "docType", "cashBoxTaxNumber", "createdAt", "sum"))
    entries = (vat_lines.groupBy("id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "entryNo", F.struct(F.col("vatPercent").cast("bigint").alias("vatPercent"),
                                       F.col("vatSum").cast("bigint").alias("vatSum")).alias("v")))).alias("_e"))
               .select("id", F.transform("_e", lambda x: x["v"]).alias("vatAmounts")))
    empty = F.array().cast("array<struct<vatPercent:bigint,vatSum:bigint>>")
    return (docs.join(entries, "id", "left")
            .select("id", "docType", "cashBoxTaxNumber", utc_date(F.col("createdAt")).alias("createDate"),
                    F.col("sum").cast("bigint").alias("sum"), F.coalesce("vatAmounts", empty).alias("vatAmounts"),
                    "createdAt"))


def attach_cash_box(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Stamp documents with their box's attributes and currency (null when the box is unknown).

    The register is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    b = boxes.select(*BOX_FIELDS, "currency")
    return docs.join(b, "cashBoxTaxNumber", "left")
