"""Reports over the staged archive of receipt JSON lines (the batch layer's input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import vat_total_exact
from kassa.operators import revenue as rv
from kassa.operators.validation import classified_messages_sql
from kassa.plans.feed import decoded_receipts_sql
from kassa.schemas import MONEY, SALE, REFUND, ROLLBACK
from kassa.sources.tables import read_table


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_receipts")


def receipt_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every valid staged line as a revenue row with its id and staged day, before dedup."""
    return rv.receipt_revenue(staged(spark, root))


def dedup_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One staged receipt per id over the whole archive, dated by its first staged day."""
    return rv.dedup_receipts(rv.receipt_revenue(staged(spark, root)))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: amount and VAT per document type and receipt date over the deduplicated archive.

    Late-staged receipts count under their receipt date; negative types are kept.
    """
    return rv.daily_revenue(rv.dedup_receipts(rv.receipt_revenue(staged(spark, root))))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue next to the same type's revenue on the calendar day before."""
    daily = daily_revenue(spark, root).select("docType", "createDate", "sum")
    prev = daily.select("docType", F.date_add("createDate", 1).alias("createDate"), F.col("sum").alias("prev_sum"))
    return (daily.join(prev, ["docType", "createDate"], "left")
            .select("docType", "createDate", "sum", "prev_sum",
                    (F.col("sum") - F.col("prev_sum")).cast("decimal(28,2)").alias("change")))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales minus refunds minus rollbacks per receipt date, for amount and VAT."""
    receipts = rv.dedup_receipts(rv.receipt_revenue(staged(spark, root))).where(
        F.col("docType").isin(SALE, REFUND, ROLLBACK))

    def part(t, col):
        return F.coalesce(F.sum(F.when(F.col("docType") == t, F.col(col))), F.lit(0)).cast("decimal(28,2)")

    out = receipts.groupBy("createDate").agg(
        part(SALE, "sum").alias("sales"), part(REFUND, "sum").alias("refunds"),
        part(ROLLBACK, "sum").alias("rollbacks"),
        part(SALE, "vatSum").alias("s_vat"), part(REFUND, "vatSum").alias("r_vat"),
        part(ROLLBACK, "vatSum").alias("b_vat"))
    return out.select(
        "createDate", "sales", "refunds", "rollbacks",
        (F.col("sales") - F.col("refunds") - F.col("rollbacks")).cast("decimal(28,2)").alias("net"),
        (F.col("s_vat") - F.col("r_vat") - F.col("b_vat")).cast("decimal(28,2)").alias("net_vat"))


def approx_distinct_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receipt ids per receipt date (HyperLogLog++, 1 % relative error)."""
    rows = rv.receipt_revenue(staged(spark, root))
    return rows.groupBy("createDate").agg(F.approx_count_distinct("id", 0.01).alias("receipts"))


def approx_sum_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the receipt amount per document type.

    ``percentile_approx`` keeps a mergeable summary per group, so a hot type
    does not gather its rows in one task; accuracy 10000 bounds the rank error
    by 0.01 % of the group.
    """
    rows = rv.dedup_receipts(rv.receipt_revenue(staged(spark, root)))
    q = F.percentile_approx("sum", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("docType").agg(q.alias("q"))
            .select("docType", *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def sampled_receipts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A 1 % audit sample of deduplicated receipts, each kept independently.

    The draw is a hash of the id and a seed, so a rerun picks the same
    receipts whatever the partitioning, and every document type is sampled at
    the same rate.
    """
    rows = rv.dedup_receipts(rv.receipt_revenue(staged(spark, root)))
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return rows.where(u < fraction).select("id", "docType", "createDate", "sum", "vatSum")


def vat_mode_differences(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose float VAT (as registers add) differs from the exact decimal VAT.

    Copies of a receipt are identical, so only the few receipts that differ are shuffled.
    """
    c = rv.classify_staged(staged(spark, root), keep_vat_amounts=True).where(F.col("reason").isNull())
    both = c.select("id", "createDate", F.col("vatSum").alias("vat_float"), vat_total_exact(F.col("vatAmounts")).alias("vat_exact"))
    return (both.where(F.col("vat_float") != F.col("vat_exact")).dropDuplicates(["id"])
            .withColumn("diff", (F.col("vat_exact") - F.col("vat_float")).cast(MONEY)))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_STAGED_SQL = classified_messages_sql("staged_receipts", "line", "make_date(year, month, day) AS stage_date", True)

RECEIPT_REVENUE_SQL = f"""
SELECT stage_date, rid AS id, doc AS docType, receipt_date AS createDate, amount_major AS sum, vat_float AS vatSum
FROM ({_STAGED_SQL}) WHERE reason IS NULL
"""

DEDUP_RECEIPTS_SQL = f"""
SELECT id, stage_date, docType, createDate, sum, vatSum FROM ({RECEIPT_REVENUE_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stage_date, docType, createDate, sum, vatSum) = 1
"""

DAILY_REVENUE_SQL = f"""
SELECT docType, createDate, CAST(sum(sum) AS DECIMAL(28,2)) AS sum, CAST(sum(vatSum) AS DECIMAL(28,2)) AS vatSum
FROM ({DEDUP_RECEIPTS_SQL}) GROUP BY ALL
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
SELECT d.docType, d.createDate, d.sum, p.sum AS prev_sum, CAST(d.sum - p.sum AS DECIMAL(28,2)) AS change
FROM ({DAILY_REVENUE_SQL}) d
LEFT JOIN ({DAILY_REVENUE_SQL}) p ON p.docType = d.docType AND p.createDate = d.createDate - INTERVAL 1 DAY
"""

NET_REVENUE_SQL = f"""
SELECT createDate, sales, refunds, rollbacks, CAST(sales - refunds - rollbacks AS DECIMAL(28,2)) AS net,
       CAST(s_vat - r_vat - b_vat AS DECIMAL(28,2)) AS net_vat
FROM (
  SELECT createDate,
         CAST(COALESCE(sum(sum) FILTER (WHERE docType = 0), 0) AS DECIMAL(28,2)) AS sales,
         CAST(COALESCE(sum(sum) FILTER (WHERE docType = 3), 0) AS DECIMAL(28,2)) AS refunds,
         CAST(COALESCE(sum(sum) FILTER (WHERE docType = 4), 0) AS DECIMAL(28,2)) AS rollbacks,
         COALESCE(sum(vatSum) FILTER (WHERE docType = 0), 0) AS s_vat,
         COALESCE(sum(vatSum) FILTER (WHERE docType = 3), 0) AS r_vat,
         COALESCE(sum(vatSum) FILTER (WHERE docType = 4), 0) AS b_vat
  FROM ({DEDUP_RECEIPTS_SQL}) WHERE docType IN (0, 3, 4) GROUP BY createDate
)
"""

VAT_MODE_DIFFERENCES_SQL = f"""
SELECT rid AS id, receipt_date AS createDate, vat_float, vat_exact, CAST(vat_exact - vat_float AS DECIMAL(18,2)) AS diff
FROM ({_STAGED_SQL}) WHERE reason IS NULL AND vat_float <> vat_exact
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY receipt_date) = 1
"""


def staged_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every staged line decoded into the full receipt schema, with its staged day and ``decodable``."""
    from kassa.functions.codec import decode_receipt
    from kassa.schemas import RECEIPT_FIELDS
    from kassa.sources.staging import with_stage_date

    rows = with_stage_date(staged(spark, root)).select("stage_date", decode_receipt(F.col("line")).alias("r"))
    return rows.select("stage_date", F.col("r.decodable").alias("decodable"), *[F.col("r")[n].alias(n) for n in RECEIPT_FIELDS])

STAGED_JSON_SCAN_SQL = decoded_receipts_sql(
    "(SELECT make_date(year, month, day) AS stage_date, line FROM staged_receipts)", "line", "stage_date")
