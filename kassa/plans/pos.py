"""Jobs over the flat point-of-sale tables: assembly, numbering, audits and item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.operators import assembly as asm
from kassa.schemas import BOX_FIELDS, REFUND, ROLLBACK, SALE
from kassa.session import materialized
from kassa.sources.tables import read_table


def headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_headers")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_lines")


def cash_boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cash_boxes")


def cash_box_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct document header with its cash box's attributes and currency."""
    h = asm.distinct_headers(headers(spark, root)).select("id", "cashBoxTaxNumber")
    return asm.attach_cash_box(h, cash_boxes(spark, root)).select(
        "id", "cashBoxTaxNumber", "currency", *BOX_FIELDS[1:])


def document_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per cash box, documents numbered from 0 in time order across all types."""
    h = asm.distinct_headers(headers(spark, root)).select("id", "cashBoxTaxNumber", "createdAt")
    return asm.number_documents(h).select("id", "cashBoxTaxNumber", "docNumber")


def item_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per cash box, lines numbered from 0 across receipts, not restarting per receipt."""
    h = asm.distinct_headers(headers(spark, root))
    # Stored, since numbering reads the joined lines more than once.
    return asm.number_items(materialized(asm.headed_lines(h, lines(spark, root)), "headed-lines")).select(
        "lineId", "id", "cashBoxTaxNumber", "itemNumber")


def receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines and total line amount of every document in the lines table."""
    return (lines(spark, root).groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(asm.line_amount(F.col("itemSum"), F.col("itemPrice"))).cast("bigint").alias("total")))


def vat_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Taxable base per document and VAT rate; per document the bases add up to its total."""
    return (lines(spark, root)
            .groupBy("id", F.col("itemVatPercent").cast("bigint").alias("vatPercent"))
            .agg(F.sum(asm.line_amount(F.col("itemSum"), F.col("itemPrice"))).cast("bigint").alias("vatSum")))


def unknown_box_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose cash box is missing from the register."""
    h = asm.distinct_headers(headers(spark, root))
    return (h.join(cash_boxes(spark, root).select("cashBoxTaxNumber"), "cashBoxTaxNumber", "left_anti")
            .select("id", "cashBoxTaxNumber", "docType", "createdAt"))


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a header, and sales or refunds without lines."""
    h = asm.distinct_headers(headers(spark, root))
    ln = lines(spark, root)
    lost = (ln.join(h.select("id"), "id", "left_anti")
            .select(F.lit("line_without_header").alias("kind"), "id", "lineId"))
    empty = (h.where(F.col("docType").isin(SALE, REFUND)).select("id")
             .join(ln.select("id"), "id", "left_anti")
             .select(F.lit("header_without_lines").alias("kind"), "id", F.lit(None).cast("bigint").alias("lineId")))
    return lost.unionByName(empty)


def rollback_vat_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rollbacks whose supplied VAT bases do not add up to their total."""
    h = asm.distinct_headers(headers(spark, root)).where(F.col("docType") == ROLLBACK).select("id", "sum")
    e = (read_table(spark, root, "rollback_vat").groupBy("id")
         .agg(F.sum("vatSum").alias("base_total"), F.count(F.lit(1)).alias("entries")))
    j = h.join(e, "id", "left").select(
        "id", "sum", F.coalesce("base_total", F.lit(0)).cast("bigint").alias("base_total"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))
    return j.where(F.col("sum") != F.col("base_total"))


def sold_lines(spark: SparkSession, root: str, doc_types: list[int] | None = None) -> DataFrame:
    h = asm.distinct_headers(headers(spark, root)).select("id", "docType", "createdAt")
    if doc_types is not None:
        h = h.where(F.col("docType").isin(*doc_types))
    return lines(spark, root).join(h, "id")


def top_items(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The twenty item codes with the highest sold amount on sales.

    A global ``orderBy().limit()`` runs as a per-task top-n followed by one
    small merge, so the ranking never sorts all codes in one place.
    """
    per_code = (sold_lines(spark, root, [SALE]).groupBy("itemCode")
                .agg(F.sum(asm.line_amount(F.col("itemSum"), F.col("itemPrice"))).cast("bigint").alias("amount"),
                     F.sum("itemQuantity").cast("bigint").alias("quantity")))
    top = per_code.orderBy(F.col("amount").desc(), F.col("itemCode")).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("itemCode"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "itemCode", "amount", "quantity")


def item_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and amount per item code, document type and UTC day."""
    return (sold_lines(spark, root)
            .groupBy("itemCode", "docType", utc_date(F.col("createdAt")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("itemQuantity").cast("bigint").alias("quantity"),
                 F.sum(asm.line_amount(F.col("itemSum"), F.col("itemPrice"))).cast("bigint").alias("amount")))


def sale_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Nested sale receipts (type 0) assembled from headers and lines."""
    return asm.line_receipts(headers(spark, root), lines(spark, root), [SALE]).drop("createdAt")


def refund_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Nested refund receipts (type 3); amounts stay positive."""
    return asm.line_receipts(headers(spark, root), lines(spark, root), [REFUND]).drop("createdAt")


def rollback_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Rollback receipts (type 4) with their supplied VAT entries."""
    return asm.rollback_receipts(headers(spark, root), read_table(spark, root, "rollback_vat")).drop("createdAt")


def frequent_item_pairs(spark: SparkSession, root: str, min_receipts: int = 20) -> DataFrame:
    """Pairs of item codes sold together on at least ``min_receipts`` sales receipts."""
    from kassa.operators.baskets import frequent_pairs

    baskets = (sold_lines(spark, root, [SALE]).groupBy("id")
               .agg(F.array_distinct(F.collect_list("itemCode")).alias("items")))
    return frequent_pairs(baskets, min_receipts)


def refund_without_sale(spark: SparkSession, root: str) -> DataFrame:
    """Refund lines whose item code and price match no earlier sale line at the same cash box.

    Refunds name no original sale, so this is the closest check available:
    a refund of goods never sold at that box before is worth a look. The
    match is an equi-join on (box, item code, price) that keeps each key's
    earliest sale time, so a popular item does not multiply rows.
    """
    h = asm.distinct_headers(headers(spark, root)).select("id", "docType", "cashBoxTaxNumber", "createdAt")
    ln = lines(spark, root).select("lineId", "id", "itemCode", "itemPrice")
    keyed = ln.join(h, "id")
    first_sale = (keyed.where(F.col("docType") == SALE).groupBy("cashBoxTaxNumber", "itemCode", "itemPrice")
                  .agg(F.min("createdAt").alias("first_sold")))
    refunds = keyed.where(F.col("docType") == REFUND)
    j = refunds.join(first_sale, ["cashBoxTaxNumber", "itemCode", "itemPrice"], "left")
    return (j.where(F.col("first_sold").isNull() | (F.col("first_sold") >= F.col("createdAt")))
            .select("lineId", "id", "cashBoxTaxNumber", "itemCode", "itemPrice", "createdAt"))


def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods for which each item kept its price at each cash box; the current price has no end.

    Of several sales in the same instant the last line counts. A price that
    comes back after another one starts a new period.
    """
    sales = headers(spark, root).where(F.col("docType") == SALE).select("id", "cashBoxTaxNumber", "createdAt").distinct()
    sold = lines(spark, root).select("id", "itemCode", "lineNo", "lineId", "itemPrice").join(sales, "id")
    prices = (sold.groupBy("cashBoxTaxNumber", "itemCode", F.col("createdAt").alias("valid_from"))
              .agg(F.max_by("itemPrice", F.struct("id", "lineNo", "lineId")).alias("price")))
    history = Window.partitionBy("cashBoxTaxNumber", "itemCode").orderBy("valid_from")
    changes = prices.withColumn("_before", F.lag("price").over(history)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    return changes.select("cashBoxTaxNumber", "itemCode", "valid_from", F.lead("valid_from").over(history).alias("valid_to"),
                          "price")


# Reference SQL (DuckDB dialect, the tables registered as views under their
# names) stating what each query above returns.

CASH_BOX_ENRICHMENT_SQL = """
SELECT h.id, h.cashBoxTaxNumber, b.currency, b.storeTaxNumber, b.operatorTaxNumber, b.companyTaxNumber,
       b.cashRegisterFactoryNumber, b.storeType, b.cashier
FROM (SELECT DISTINCT id, cashBoxTaxNumber FROM pos_headers) h
LEFT JOIN cash_boxes b ON b.cashBoxTaxNumber = h.cashBoxTaxNumber
"""

DOCUMENT_NUMBERS_SQL = """
SELECT id, cashBoxTaxNumber,
       CAST(row_number() OVER (PARTITION BY cashBoxTaxNumber ORDER BY createdAt, id) - 1 AS BIGINT) AS docNumber
FROM (SELECT DISTINCT id, cashBoxTaxNumber, createdAt FROM pos_headers)
"""

ITEM_NUMBERS_SQL = """
SELECT l.lineId, l.id, h.cashBoxTaxNumber,
       CAST(row_number() OVER (PARTITION BY h.cashBoxTaxNumber ORDER BY h.createdAt, l.id, l.lineNo) - 1 AS BIGINT)
         AS itemNumber
FROM pos_lines l JOIN (SELECT DISTINCT id, cashBoxTaxNumber, createdAt FROM pos_headers) h ON h.id = l.id
"""

RECEIPT_TOTALS_SQL = """
SELECT id, count(*) AS lines, CAST(sum(coalesce(itemSum, itemPrice)) AS BIGINT) AS total
FROM pos_lines GROUP BY id
"""

VAT_BREAKDOWN_SQL = """
SELECT id, CAST(itemVatPercent AS BIGINT) AS vatPercent, CAST(sum(coalesce(itemSum, itemPrice)) AS BIGINT) AS vatSum
FROM pos_lines GROUP BY id, itemVatPercent
"""

UNKNOWN_BOX_DOCUMENTS_SQL = """
SELECT DISTINCT id, cashBoxTaxNumber, docType, createdAt FROM pos_headers h
WHERE NOT EXISTS (SELECT 1 FROM cash_boxes b WHERE b.cashBoxTaxNumber = h.cashBoxTaxNumber)
"""

ORPHAN_LINES_SQL = """
SELECT 'line_without_header' AS kind, id, lineId FROM pos_lines l
WHERE NOT EXISTS (SELECT 1 FROM pos_headers h WHERE h.id = l.id)
UNION ALL
SELECT DISTINCT 'header_without_lines' AS kind, id, CAST(NULL AS BIGINT) AS lineId FROM pos_headers h
WHERE docType IN (0, 3) AND NOT EXISTS (SELECT 1 FROM pos_lines l WHERE l.id = h.id)
"""

ROLLBACK_VAT_MISMATCH_SQL = """
SELECT h.id, h.sum, CAST(coalesce(e.base_total, 0) AS BIGINT) AS base_total,
       CAST(coalesce(e.entries, 0) AS BIGINT) AS entries
FROM (SELECT DISTINCT id, sum FROM pos_headers WHERE docType = 4) h
LEFT JOIN (SELECT id, sum(vatSum) AS base_total, count(*) AS entries FROM rollback_vat GROUP BY id) e ON e.id = h.id
WHERE h.sum <> coalesce(e.base_total, 0)
"""

TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, itemCode) AS INTEGER) AS rank, itemCode, amount, quantity
FROM (
  SELECT l.itemCode, CAST(sum(coalesce(l.itemSum, l.itemPrice)) AS BIGINT) AS amount,
         CAST(sum(l.itemQuantity) AS BIGINT) AS quantity
  FROM pos_lines l JOIN (SELECT DISTINCT id FROM pos_headers WHERE docType = 0) h ON h.id = l.id
  GROUP BY l.itemCode
)
ORDER BY amount DESC, itemCode LIMIT 20
"""

ITEM_DAILY_SALES_SQL = """
SELECT l.itemCode, h.docType, CAST(timezone('UTC', h.createdAt) AS DATE) AS day, count(*) AS lines,
       CAST(sum(l.itemQuantity) AS BIGINT) AS quantity, CAST(sum(coalesce(l.itemSum, l.itemPrice)) AS BIGINT) AS amount
FROM pos_lines l JOIN (SELECT DISTINCT id, docType, createdAt FROM pos_headers) h ON h.id = l.id
GROUP BY ALL
"""

_HEADERS_SQL = "(SELECT DISTINCT id, docType, cashBoxTaxNumber, createdAt, sum FROM pos_headers)"

_NUMBERED_LINES_SQL = f"""
SELECT l.*, h.docType, h.cashBoxTaxNumber, h.createdAt,
       row_number() OVER (PARTITION BY h.cashBoxTaxNumber ORDER BY h.createdAt, l.id, l.lineNo) - 1 AS itemNumber
FROM pos_lines l JOIN {_HEADERS_SQL} h ON h.id = l.id
"""


def _line_receipts_sql(doc_type: int) -> str:
    return f"""
WITH n AS ({_NUMBERED_LINES_SQL}),
items AS (
  SELECT id, list(struct_pack(itemNumber := CAST(itemNumber AS INTEGER), itemQuantity := itemQuantity,
                              itemPrice := itemPrice, itemCodeType := itemCodeType,
                              itemSum := coalesce(itemSum, itemPrice), itemCode := itemCode,
                              itemVatPercent := itemVatPercent) ORDER BY lineNo) AS items,
         CAST(sum(coalesce(itemSum, itemPrice)) AS BIGINT) AS total
  FROM n WHERE docType = {doc_type} GROUP BY id),
vat AS (
  SELECT id, list(struct_pack(vatPercent := vatPercent, vatSum := vatSum) ORDER BY vatPercent) AS vatAmounts
  FROM (SELECT id, CAST(itemVatPercent AS BIGINT) AS vatPercent, CAST(sum(coalesce(itemSum, itemPrice)) AS BIGINT) AS vatSum
        FROM n WHERE docType = {doc_type} GROUP BY id, itemVatPercent)
  GROUP BY id)
SELECT h.id, h.docType, h.cashBoxTaxNumber, CAST(timezone('UTC', h.createdAt) AS DATE) AS createDate,
       i.total AS sum, i.total AS cashSum, CAST(0 AS BIGINT) AS cashlessSum, i.items, v.vatAmounts
FROM {_HEADERS_SQL} h JOIN items i ON i.id = h.id JOIN vat v ON v.id = h.id
"""


SALE_RECEIPTS_SQL = _line_receipts_sql(0)
REFUND_RECEIPTS_SQL = _line_receipts_sql(3)

ROLLBACK_RECEIPTS_SQL = f"""
SELECT h.id, h.docType, h.cashBoxTaxNumber, CAST(timezone('UTC', h.createdAt) AS DATE) AS createDate, h.sum,
       coalesce(e.vatAmounts, []) AS vatAmounts
FROM {_HEADERS_SQL} h
LEFT JOIN (SELECT id, list(struct_pack(vatPercent := vatPercent, vatSum := vatSum) ORDER BY entryNo) AS vatAmounts
           FROM rollback_vat GROUP BY id) e ON e.id = h.id
WHERE h.docType = 4
"""

FREQUENT_ITEM_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT l.id, l.itemCode FROM pos_lines l
           JOIN (SELECT DISTINCT id FROM pos_headers WHERE docType = 0) h ON h.id = l.id),
n AS (SELECT count(DISTINCT id) AS docs FROM b)
SELECT a.itemCode AS item_a, c.itemCode AS item_b, count(*) AS receipts, count(*) / any_value(n.docs) AS support
FROM b a JOIN b c ON a.id = c.id AND a.itemCode < c.itemCode, n
GROUP BY a.itemCode, c.itemCode HAVING count(*) >= 20
"""

REFUND_WITHOUT_SALE_SQL = """
WITH h AS (SELECT DISTINCT id, docType, cashBoxTaxNumber, createdAt FROM pos_headers),
k AS (SELECT l.lineId, l.id, l.itemCode, l.itemPrice, h.docType, h.cashBoxTaxNumber, h.createdAt
      FROM pos_lines l JOIN h ON h.id = l.id)
SELECT r.lineId, r.id, r.cashBoxTaxNumber, r.itemCode, r.itemPrice, timezone('UTC', r.createdAt) AS createdAt
FROM k r
WHERE r.docType = 3 AND NOT EXISTS (
  SELECT 1 FROM k s WHERE s.docType = 0 AND s.cashBoxTaxNumber = r.cashBoxTaxNumber AND s.itemCode = r.itemCode
    AND s.itemPrice = r.itemPrice AND s.createdAt < r.createdAt)
"""

ITEM_PRICE_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT id, cashBoxTaxNumber, timezone('UTC', createdAt) AS sold_at FROM pos_headers WHERE docType = 0),
p AS (SELECT h.cashBoxTaxNumber, l.itemCode, h.sold_at, l.itemPrice FROM pos_lines l JOIN h ON h.id = l.id
      QUALIFY row_number() OVER (PARTITION BY h.cashBoxTaxNumber, l.itemCode, h.sold_at
                                 ORDER BY l.id DESC, l.lineNo DESC, l.lineId DESC) = 1),
c AS (SELECT * FROM p
      QUALIFY lag(itemPrice) OVER (PARTITION BY cashBoxTaxNumber, itemCode ORDER BY sold_at) IS DISTINCT FROM itemPrice)
SELECT cashBoxTaxNumber, itemCode, sold_at AS valid_from,
       lead(sold_at) OVER (PARTITION BY cashBoxTaxNumber, itemCode ORDER BY sold_at) AS valid_to, itemPrice AS price
FROM c
"""
