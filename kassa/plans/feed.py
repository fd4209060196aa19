"""Reports over the receipt topic read as a table: decoding, quarantine, audits and revenue by box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.codec import encode_receipt
from kassa.functions.dates import staging_path, utc_date, utc_hour
from kassa.functions.money import total_money
from kassa.operators import feed as fd
from kassa.operators import revenue as rv
from kassa.operators.numbering import missing_runs
from kassa.operators.validation import classified_messages_sql, observe_rejects
from kassa.schemas import MONEY_TOTAL, RECEIPT_FIELDS, REFUND, ROLLBACK, SALE
from kassa.sources import topic as tp
from kassa.sources.tables import read_table


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_topic")


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value as UTF-8 text, with its topic coordinates and timestamp."""
    return topic(spark, root).select("partition", "offset", "timestamp",
                                     tp.payload_text(F.col("value")).alias("payload"))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the full receipt schema, with a ``decodable`` flag."""
    return fd.decode_messages(topic(spark, root)).drop("timestamp", "payload")


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Decodable messages re-encoded as compact JSON of their non-null fields, in field order."""
    d = fd.decode_messages(topic(spark, root)).where(F.col("decodable"))
    return d.select("partition", "offset", encode_receipt(RECEIPT_FIELDS).alias("value"))


def parse_revenue(spark: SparkSession, root: str) -> DataFrame:
    """One revenue row per valid message (float VAT mode); resent messages each count."""
    return rv.parse_revenue(topic(spark, root))


def rejected_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: every message that is not a revenue row, with its first reason.

    Per-reason counts are attached as an observation named ``rejects``.
    """
    rejects, _ = observe_rejects(rv.rejected_messages(topic(spark, root)))
    return rejects


def valid_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rows the speed layer keeps: ``docType > -1``."""
    return rv.valid_types(rv.parse_revenue(topic(spark, root)))


def topic_tail(spark: SparkSession, root: str) -> DataFrame:
    """The five newest records of each topic partition."""
    return tp.topic_tail(topic(spark, root), 5)


def partition_parts(spark: SparkSession, root: str) -> DataFrame:
    """Arrival dates split into the staging folder parts and path."""
    days = topic(spark, root).select(utc_date(F.col("timestamp")).alias("arrival_date")).distinct()
    return days.select("arrival_date",
                       F.year("arrival_date").alias("year"), F.month("arrival_date").alias("month"),
                       F.dayofmonth("arrival_date").alias("day"), staging_path(F.col("arrival_date")).alias("path"))


def hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Messages, rejects and payload bytes per topic partition and UTC hour."""
    c = rv.classify_topic(topic(spark, root).select("partition", "offset", "timestamp", "value",
                                                    F.octet_length("value").alias("_bytes")))
    return (c.groupBy("partition", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def late_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages by arrival date and days between receipt date and arrival."""
    c = rv.classify_topic(topic(spark, root)).where(F.col("reason").isNull())
    arrival = utc_date(F.col("timestamp"))
    return (c.select(arrival.alias("arrival_date"),
                     F.datediff(arrival, F.col("createDate")).cast("int").alias("lag_days"), "sum")
            .groupBy("arrival_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("messages"), total_money(F.col("sum")).alias("sum")))


def duplicate_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt ids delivered more than once, with copy count, sameness and time span."""
    d = fd.decode_messages(topic(spark, root)).where(F.col("decodable") & F.col("id").isNotNull())
    return (d.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.min("payload") == F.max("payload")).alias("identical"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") >= 2))


def document_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of document numbers missing from each cash box's sequence."""
    d = fd.decode_messages(topic(spark, root)).where(F.col("decodable"))
    return missing_runs(d, "cashBoxTaxNumber", "docNumber")


def _wide(amount: F.Column) -> F.Column:
    return amount.cast("decimal(38,0)")


def _wide_total(array: str, field: str) -> F.Column:
    """The sum of an amount over an array's entries, wide enough for any number of 64-bit amounts."""
    return F.aggregate(array, _wide(F.lit(0)), lambda total, x: _wide(total + _wide(F.coalesce(x[field], F.lit(0)))))


def receipt_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales and refunds whose total disagrees with their lines, VAT bases or payments."""
    d = fd.decode_messages(topic(spark, root)).where(
        F.col("decodable") & F.col("docType").isin(SALE, REFUND) & F.col("id").isNotNull()
        & F.col("sum").isNotNull() & F.col("items").isNotNull() & F.col("vatAmounts").isNotNull()
        & ~F.exists("vatAmounts", lambda v: v.isNull()))
    once = fd.first_copy_per_id(
        d.select("id", "partition", "offset", "sum", "cashSum", "cashlessSum", "items", "vatAmounts"),
        ["partition", "offset"])
    totals = once.select(
        "id", "sum",
        _wide_total("items", "itemSum").alias("items_total"), _wide_total("vatAmounts", "vatSum").alias("base_total"),
        (_wide(F.col("cashSum")) + _wide(F.col("cashlessSum"))).alias("paid_total"))
    # A missing payment field makes that comparison unknown, not a mismatch.
    differs = ((F.col("sum") != F.col("items_total")) | (F.col("sum") != F.col("base_total"))
               | (F.col("paid_total") != F.col("sum")))
    found = totals.where(F.coalesce(differs, F.lit(False)))
    # Totals beyond 64 bits are mismatches too; they are shown as null.
    return found.select("id", "sum", *[F.col(n).try_cast("bigint").alias(n) for n in ("items_total", "base_total", "paid_total")])


# Receipts counted once per id (the earliest message of each id).

def counted(spark: SparkSession, root: str, **kw) -> DataFrame:
    return fd.counted_receipts(topic(spark, root), **kw)


def box_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, amount and VAT per cash box, document type and receipt date, each receipt once."""
    return _box_daily(counted(spark, root, extra=("cashBoxTaxNumber",)))


def _box_daily(receipts: DataFrame) -> DataFrame:
    return (receipts.groupBy("cashBoxTaxNumber", "docType", "createDate")
            .agg(F.count(F.lit(1)).alias("receipts"), total_money(F.col("sum")).alias("sum"),
                 total_money(F.col("vatSum")).alias("vatSum")))


def basket_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of lines and mean amount of sales and refunds per type and receipt date."""
    r = counted(spark, root, extra=("cashBoxTaxNumber", "items")).where(
        F.col("docType").isin(SALE, REFUND) & F.col("items").isNotNull())
    return (r.groupBy("docType", "createDate")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.avg(F.size("items")).cast("double").alias("avg_items"),
                 F.avg(F.col("sum").cast("double")).alias("avg_sum")))


def clean_label(c: F.Column) -> F.Column:
    """Trim and upper-case a label; null or blank becomes UNKNOWN."""
    t = F.upper(F.trim(c))
    return F.when(t.isNull() | (t == ""), F.lit("UNKNOWN")).otherwise(t)


def cashier_activity(spark: SparkSession, root: str) -> DataFrame:
    """Documents, sales amount and reversals per cleaned cashier name and receipt date."""
    r = counted(spark, root, extra=("cashBoxTaxNumber", "cashier"))
    return (r.groupBy(clean_label(F.col("cashier")).alias("cashier"), "createDate")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.coalesce(F.sum(F.when(F.col("docType") == SALE, F.col("sum"))), F.lit(0)).cast(MONEY_TOTAL).alias("sales_sum"),
                 F.count_if(F.col("docType").isin(REFUND, ROLLBACK)).alias("reversals")))


def cashier_shift_totals(spark: SparkSession, root: str, gap: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Documents, amounts and cash per cashier, cash box and shift.

    A shift is a run of a cashier's documents at one box, each less than
    ``gap`` after the one before; it may cross midnight. Amounts are positive
    and never netted.
    """
    r = counted(spark, root, extra=("cashBoxTaxNumber", "cashier", "cashSum")).withColumn(
        "cashier", clean_label(F.col("cashier")))
    drawer = Window.partitionBy("cashier", "cashBoxTaxNumber").orderBy("timestamp")
    starts = F.coalesce(F.col("timestamp") >= F.lag("timestamp").over(drawer) + F.expr(gap), F.lit(True))
    shifts = r.withColumn("_starts", starts.cast("int")).withColumn("_shift", F.sum("_starts").over(drawer))
    total = lambda doc, amount: F.coalesce(F.sum(F.when(F.col("docType") == doc, amount)), F.lit(0)).cast(MONEY_TOTAL)
    cash = F.col("cashSum").cast("decimal(20,0)") / 100
    # Same keys as the window, so this needs no shuffle of its own.
    return (shifts.groupBy("cashier", "cashBoxTaxNumber", "_shift")
            .agg(F.min("timestamp").alias("shift_start"), F.max("timestamp").alias("shift_end"),
                 F.count(F.lit(1)).alias("documents"),
                 total(SALE, F.col("sum")).alias("sales_sum"), total(REFUND, F.col("sum")).alias("refunds_sum"),
                 total(ROLLBACK, F.col("sum")).alias("rollbacks_sum"),
                 total(SALE, cash).alias("cash_in"), total(REFUND, cash).alias("cash_out"))
            .drop("_shift"))


def cash_boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cash_boxes")


def company_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per company, type and receipt date; company numbers compare without leading zeros.

    The register is a dimension joined on the box number; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    r = counted(spark, root, extra=("cashBoxTaxNumber",))
    boxes = cash_boxes(spark, root).select(
        "cashBoxTaxNumber", F.regexp_replace("companyTaxNumber", r"^0+(?=.)", "").alias("company"))
    return (r.join(boxes, "cashBoxTaxNumber", "left")
            .groupBy("company", "docType", "createDate")
            .agg(F.count(F.lit(1)).alias("receipts"), total_money(F.col("sum")).alias("sum"),
                 total_money(F.col("vatSum")).alias("vatSum")))


def store_type_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales per cleaned store type and receipt date."""
    r = counted(spark, root, extra=("cashBoxTaxNumber",)).where(F.col("docType") == SALE)
    boxes = cash_boxes(spark, root).select("cashBoxTaxNumber", "storeType")
    return (r.join(boxes, "cashBoxTaxNumber", "left")
            .groupBy(clean_label(F.col("storeType")).alias("storeType"), "createDate")
            .agg(F.count(F.lit(1)).alias("receipts"), total_money(F.col("sum")).alias("sum"),
                 total_money(F.col("vatSum")).alias("vatSum")))


def refund_rate_by_box(spark: SparkSession, root: str) -> DataFrame:
    """Share of refunds and rollbacks among each box's sales, refunds and rollbacks."""
    r = counted(spark, root, extra=("cashBoxTaxNumber",)).where(F.col("docType").isin(SALE, REFUND, ROLLBACK))
    out = r.groupBy("cashBoxTaxNumber").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("docType") == SALE).alias("sales"),
        F.count_if(F.col("docType") == REFUND).alias("refunds"),
        F.count_if(F.col("docType") == ROLLBACK).alias("rollbacks"))
    return out.withColumn("reversal_rate", ((F.col("refunds") + F.col("rollbacks")) / F.col("documents")).cast("double"))


def box_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return _box_daily(counted(spark, root, extra=("cashBoxTaxNumber",))).where(F.col("docType") == SALE)


def top_boxes_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten boxes with the highest sales amount on each receipt date.

    ``row_number() <= n`` is planned with a group limit before the shuffle,
    so each task sends at most ``n`` boxes per date.
    """
    daily = box_daily_sales(spark, root)
    w = Window.partitionBy("createDate").orderBy(F.col("sum").desc(), F.col("cashBoxTaxNumber"))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("createDate", "rank", "cashBoxTaxNumber", "sum"))


def running_box_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative sales amount per cash box over its receipt dates.

    The window runs over one row per box and date, already aggregated.
    """
    daily = box_daily_sales(spark, root).select("cashBoxTaxNumber", "createDate", F.col("sum").alias("day_sum"))
    w = Window.partitionBy("cashBoxTaxNumber").orderBy("createDate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_sum", F.sum("day_sum").over(w).cast(MONEY_TOTAL))


def vat_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Taxable base and exact VAT per receipt date, type and VAT rate."""
    r = counted(spark, root, extra=("cashBoxTaxNumber",), keep_vat_amounts=True)
    e = r.select("createDate", "docType", F.explode("vatAmounts").alias("v"))
    agg = (e.groupBy("createDate", "docType", F.col("v.vatPercent").alias("vatPercent"))
           .agg(F.sum(F.col("v.vatSum").cast("decimal(38,0)")).alias("base"),
                F.sum(F.col("v.vatSum").cast("decimal(38,0)") * F.col("v.vatPercent")).alias("_p")))
    vat = F.round(F.col("_p") / F.lit(1000000), 2).cast("decimal(38,2)")
    return agg.select("createDate", "docType", "vatPercent", F.col("base").cast("decimal(38,0)").alias("base"),
                      vat.alias("vat"))


def heavy_hitter_items(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Item codes on more than 1 % of the feed's receipt lines, with their counts.

    Counts are exact (a partial hash aggregate per code), so no code is
    over- or under-counted; the total line count is a scalar subquery.
    """
    r = counted(spark, root, extra=("cashBoxTaxNumber", "items"))
    lines = r.select(F.explode("items").alias("i")).select(F.col("i.itemCode").alias("itemCode"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    counts = lines.groupBy("itemCode").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.where(F.col("estimate") > total.scalar() * F.lit(share))


def receipt_backlog_by_box(spark: SparkSession, root: str) -> DataFrame:
    """Per cash box and arrival day: receipts, how many arrived after their receipt date, and the longest lag.

    Boxes that queue receipts offline and send them days later show up here
    before their late receipts distort daily totals. Each receipt counts once,
    by its earliest message.
    """
    r = counted(spark, root, extra=("cashBoxTaxNumber",))
    arrival = utc_date(F.col("timestamp"))
    lag = F.datediff(arrival, F.col("createDate"))
    return (r.select("cashBoxTaxNumber", arrival.alias("arrival_date"), lag.alias("lag"))
            .groupBy("cashBoxTaxNumber", "arrival_date")
            .agg(F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("lag") > 0).alias("late_receipts"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def box_offline_periods(spark: SparkSession, root: str, hours: float = 1.0) -> DataFrame:
    """Silences longer than ``hours`` between consecutive messages of a cash box.

    Any silence longer than G contains a whole empty time bucket of width
    G/2, so the runs of empty buckets between a box's first and last
    message (found like document-number gaps, without gathering a box in
    one task) are the candidates; the last message before and the first
    after each run give the exact silence, kept if it is longer than G.
    """
    d = fd.decode_messages(topic(spark, root)).where(F.col("decodable") & F.col("cashBoxTaxNumber").isNotNull())
    width = int(hours * 3_600_000_000 / 2)
    t = F.unix_micros("timestamp")
    per_bucket = (d.select("cashBoxTaxNumber", F.floor(t / F.lit(width)).alias("bucket"), t.alias("t"))
                  .groupBy("cashBoxTaxNumber", "bucket").agg(F.min("t").alias("first"), F.max("t").alias("last")))
    runs = missing_runs(per_bucket, "cashBoxTaxNumber", "bucket")
    before = per_bucket.select("cashBoxTaxNumber", (F.col("bucket") + 1).alias("gap_start"), F.col("last").alias("t0"))
    after = per_bucket.select("cashBoxTaxNumber", (F.col("bucket") - 1).alias("gap_end"), F.col("first").alias("t1"))
    gaps = runs.join(before, ["cashBoxTaxNumber", "gap_start"]).join(after, ["cashBoxTaxNumber", "gap_end"])
    silence = (F.col("t1") - F.col("t0")) / F.lit(3_600_000_000.0)
    return (gaps.where(silence > F.lit(hours))
            .select("cashBoxTaxNumber", F.timestamp_micros("t0").alias("offline_from"),
                    F.timestamp_micros("t1").alias("offline_to"), silence.alias("hours")))


def vat_rate_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per cash box, ISO week and VAT rate: the rate's share of the taxable base and its change from the week before.

    A register configured with a wrong rate shows up as a sudden shift in its
    mix. Weeks start on Monday (by receipt date); a rate absent in a week has
    share 0 there, so its change is still reported in the next week it has.
    """
    r = counted(spark, root, extra=("cashBoxTaxNumber",), keep_vat_amounts=True)
    e = r.select("cashBoxTaxNumber", F.date_trunc("week", F.col("createDate")).cast("date").alias("week"),
                 F.explode("vatAmounts").alias("v"))
    per_rate = e.groupBy("cashBoxTaxNumber", "week", F.col("v.vatPercent").alias("vatPercent")).agg(
        F.sum(F.col("v.vatSum").cast("decimal(38,0)")).alias("base"))
    totals = per_rate.groupBy("cashBoxTaxNumber", "week").agg(F.sum("base").alias("week_base"))
    shares = per_rate.join(totals, ["cashBoxTaxNumber", "week"]).select(
        "cashBoxTaxNumber", "week", "vatPercent", "base",
        F.when(F.col("week_base") != 0, F.col("base").cast("double") / F.col("week_base").cast("double")).alias("share"))
    prev = shares.select("cashBoxTaxNumber", F.date_add("week", 7).alias("week"), "vatPercent",
                         F.col("share").alias("prev_share"))
    prev_weeks = totals.select("cashBoxTaxNumber", F.date_add("week", 7).alias("week"), F.lit(True).alias("_had"))
    j = (shares.join(prev, ["cashBoxTaxNumber", "week", "vatPercent"], "left")
         .join(prev_weeks, ["cashBoxTaxNumber", "week"], "left"))
    prev_share = F.when(F.col("_had"), F.coalesce("prev_share", F.lit(0.0)))
    return j.select("cashBoxTaxNumber", "week", "vatPercent", F.col("base").cast("decimal(38,0)").alias("base"),
                    "share", prev_share.alias("prev_share"), (F.col("share") - prev_share).alias("change"))


def box_registry_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(register, latest feed attributes per box) for the register merge."""
    d = fd.decode_messages(topic(spark, root)).where(F.col("decodable") & F.col("cashBoxTaxNumber").isNotNull())
    from kassa.schemas import BOX_FIELDS
    attrs = BOX_FIELDS[1:]
    latest = (d.groupBy("cashBoxTaxNumber")
              .agg(F.max_by(F.struct(*attrs), F.struct("timestamp", "partition", "offset")).alias("a"))
              .select("cashBoxTaxNumber", *[F.col("a")[c].alias(c) for c in attrs]))
    return cash_boxes(spark, root), latest


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the queries above return.

_TOPIC_SQL = classified_messages_sql("receipt_topic", "decode(value)", 'partition, "offset", "timestamp", value', False)
_ARRIVAL = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

# Valid receipts with an id and a box, the earliest message of each id.
_COUNTED_SQL = f"""
SELECT * FROM (
  SELECT *, json_extract_string(payload, '$.cashBoxTaxNumber') AS box,
         json_extract_string(payload, '$.cashier') AS cashier_text
  FROM ({_TOPIC_SQL}) WHERE reason IS NULL AND rid IS NOT NULL
) WHERE box IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY "timestamp", partition, "offset") = 1
"""

PAYLOAD_TEXT_SQL = 'SELECT partition, "offset", timezone(\'UTC\', "timestamp") AS "timestamp", decode(value) AS payload FROM receipt_topic'

PARSE_REVENUE_SQL = f"""
SELECT partition, "offset", doc AS docType, receipt_date AS createDate, amount_major AS sum, vat_float AS vatSum
FROM ({_TOPIC_SQL}) WHERE reason IS NULL
"""

REJECTED_RECEIPTS_SQL = f'SELECT partition, "offset", payload, reason FROM ({_TOPIC_SQL}) WHERE reason IS NOT NULL'

VALID_TYPE_FILTER_SQL = f"SELECT * FROM ({PARSE_REVENUE_SQL}) WHERE docType > -1"

TOPIC_TAIL_SQL = """
SELECT partition, rank, "offset", value FROM (
  SELECT partition, CAST(row_number() OVER (PARTITION BY partition ORDER BY "offset" DESC) AS INTEGER) AS rank,
         "offset", decode(value) AS value
  FROM receipt_topic
) WHERE rank <= 5
"""

PARTITION_PARTS_SQL = f"""
SELECT arrival_date, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
       CAST(day(arrival_date) AS INTEGER) AS day, strftime(arrival_date, 'year=%Y/month=%m/day=%d') AS path
FROM (SELECT DISTINCT {_ARRIVAL} AS arrival_date FROM receipt_topic)
"""

HOURLY_THROUGHPUT_SQL = f"""
SELECT partition, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, CAST(COALESCE(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM ({_TOPIC_SQL}) GROUP BY ALL
"""

LATE_RECEIPTS_SQL = f"""
SELECT {_ARRIVAL} AS arrival_date, CAST(date_diff('day', receipt_date, {_ARRIVAL}) AS INTEGER) AS lag_days,
       count(*) AS messages, CAST(sum(amount_major) AS DECIMAL(28,2)) AS sum
FROM ({_TOPIC_SQL}) WHERE reason IS NULL GROUP BY ALL
"""

BOX_DAILY_REVENUE_SQL = f"""
SELECT box AS cashBoxTaxNumber, doc AS docType, receipt_date AS createDate, count(*) AS receipts,
       CAST(sum(amount_major) AS DECIMAL(28,2)) AS sum, CAST(sum(vat_float) AS DECIMAL(28,2)) AS vatSum
FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

CASHIER_ACTIVITY_SQL = f"""
SELECT CASE WHEN trim(cashier_text) IS NULL OR trim(cashier_text) = '' THEN 'UNKNOWN' ELSE upper(trim(cashier_text)) END
         AS cashier,
       receipt_date AS createDate, count(*) AS documents,
       CAST(COALESCE(sum(amount_major) FILTER (WHERE doc = 0), 0) AS DECIMAL(28,2)) AS sales_sum,
       count(*) FILTER (WHERE doc IN (3, 4)) AS reversals
FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

CASHIER_SHIFT_TOTALS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN trim(cashier_text) IS NULL OR trim(cashier_text) = '' THEN 'UNKNOWN' ELSE upper(trim(cashier_text)) END
           AS cashier, box, timezone('UTC', "timestamp") AS ts, doc, amount_major,
         CASE WHEN json_type(payload, '$.cashSum') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(payload, '$.cashSum') AS DECIMAL(20,0)) ELSE 0 END AS cash
  FROM ({_COUNTED_SQL})),
s AS (SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY cashier, box ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY cashier, box ORDER BY ts) AS shift FROM s)
SELECT cashier, box AS cashBoxTaxNumber, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS documents,
       CAST(COALESCE(sum(amount_major) FILTER (WHERE doc = 0), 0) AS DECIMAL(28,2)) AS sales_sum,
       CAST(COALESCE(sum(amount_major) FILTER (WHERE doc = 3), 0) AS DECIMAL(28,2)) AS refunds_sum,
       CAST(COALESCE(sum(amount_major) FILTER (WHERE doc = 4), 0) AS DECIMAL(28,2)) AS rollbacks_sum,
       CAST(COALESCE(sum(cash) FILTER (WHERE doc = 0), 0) * 0.01 AS DECIMAL(28,2)) AS cash_in,
       CAST(COALESCE(sum(cash) FILTER (WHERE doc = 3), 0) * 0.01 AS DECIMAL(28,2)) AS cash_out
FROM n GROUP BY cashier, box, shift
"""

COMPANY_REVENUE_SQL = f"""
SELECT CASE WHEN regexp_full_match(b.companyTaxNumber, '0+') THEN '0' ELSE ltrim(b.companyTaxNumber, '0') END AS company,
       r.doc AS docType, r.receipt_date AS createDate, count(*) AS receipts,
       CAST(sum(r.amount_major) AS DECIMAL(28,2)) AS sum, CAST(sum(r.vat_float) AS DECIMAL(28,2)) AS vatSum
FROM ({_COUNTED_SQL}) r LEFT JOIN cash_boxes b ON b.cashBoxTaxNumber = r.box
GROUP BY ALL
"""

STORE_TYPE_REVENUE_SQL = f"""
SELECT CASE WHEN trim(b.storeType) IS NULL OR trim(b.storeType) = '' THEN 'UNKNOWN' ELSE upper(trim(b.storeType)) END
         AS storeType,
       r.receipt_date AS createDate, count(*) AS receipts,
       CAST(sum(r.amount_major) AS DECIMAL(28,2)) AS sum, CAST(sum(r.vat_float) AS DECIMAL(28,2)) AS vatSum
FROM ({_COUNTED_SQL}) r LEFT JOIN cash_boxes b ON b.cashBoxTaxNumber = r.box
WHERE r.doc = 0
GROUP BY ALL
"""

REFUND_RATE_BY_BOX_SQL = f"""
SELECT box AS cashBoxTaxNumber, count(*) AS documents, count(*) FILTER (WHERE doc = 0) AS sales,
       count(*) FILTER (WHERE doc = 3) AS refunds, count(*) FILTER (WHERE doc = 4) AS rollbacks,
       CAST(count(*) FILTER (WHERE doc IN (3, 4)) AS DOUBLE) / count(*) AS reversal_rate
FROM ({_COUNTED_SQL}) WHERE doc IN (0, 3, 4) GROUP BY box
"""

_BOX_DAILY_SALES_SQL = f"SELECT * FROM ({BOX_DAILY_REVENUE_SQL}) WHERE docType = 0"

TOP_BOXES_DAILY_SQL = f"""
SELECT createDate, rank, cashBoxTaxNumber, sum FROM (
  SELECT createDate, CAST(row_number() OVER (PARTITION BY createDate ORDER BY sum DESC, cashBoxTaxNumber) AS INTEGER)
           AS rank, cashBoxTaxNumber, sum
  FROM ({_BOX_DAILY_SALES_SQL})
) WHERE rank <= 10
"""

RUNNING_BOX_TOTALS_SQL = f"""
SELECT cashBoxTaxNumber, createDate, sum AS day_sum,
       CAST(sum(sum) OVER (PARTITION BY cashBoxTaxNumber ORDER BY createDate) AS DECIMAL(28,2)) AS running_sum
FROM ({_BOX_DAILY_SALES_SQL})
"""

BASKET_SIZE_STATS_SQL = f"""
SELECT doc AS docType, receipt_date AS createDate, count(*) AS receipts,
       avg(json_array_length(payload, '$.items'))::DOUBLE AS avg_items, avg(CAST(amount_major AS DOUBLE)) AS avg_sum
FROM ({_COUNTED_SQL})
WHERE doc IN (0, 3) AND json_type(payload, '$.items') = 'ARRAY'
GROUP BY ALL
"""

VAT_BY_RATE_SQL = f"""
SELECT receipt_date AS createDate, doc AS docType, CAST(e.p AS BIGINT) AS vatPercent,
       CAST(sum(e.s) AS DECIMAL(38,0)) AS base,
       CAST(round(CAST(sum(e.p * e.s) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DECIMAL(38,2)) AS vat
FROM (SELECT receipt_date, doc, unnest(ents) AS e FROM ({_COUNTED_SQL}))
GROUP BY ALL
"""

# Messages decoded into the full receipt: typed fields must hold JSON values of
# their type (integers for amounts and numbers, an array of entries with
# integer rate and base for vatAmounts); text fields take any value as text;
# items never makes a message undecodable.
_BIG = "BETWEEN -9223372036854775808 AND 9223372036854775807"
DECODED_MESSAGES_SQL = f"""
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS payload FROM receipt_topic),
o AS (SELECT *, COALESCE(CASE WHEN payload IS NOT NULL AND json_valid(payload)
                              THEN json_type(payload) = 'OBJECT' END, FALSE) AS is_obj FROM m),
t AS (SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.docType') END AS t_doc,
        CASE WHEN is_obj THEN json_type(payload, '$.docNumber') END AS t_num,
        CASE WHEN is_obj THEN json_type(payload, '$.sum') END AS t_sum,
        CASE WHEN is_obj THEN json_type(payload, '$.cashSum') END AS t_cash,
        CASE WHEN is_obj THEN json_type(payload, '$.cashlessSum') END AS t_cashless,
        CASE WHEN is_obj THEN json_type(payload, '$.vatAmounts') END AS t_vat,
        CASE WHEN is_obj THEN json_type(payload, '$.items') END AS t_items
      FROM o),
d AS (SELECT *,
        CASE WHEN t_vat = 'ARRAY' THEN list_transform(json_extract(payload, '$.vatAmounts')::JSON[], lambda x: struct_pack(
          kind := json_type(x), tp := json_type(x, '$.vatPercent'), ts := json_type(x, '$.vatSum'),
          p := TRY_CAST(json_extract_string(x, '$.vatPercent') AS HUGEINT),
          s := TRY_CAST(json_extract_string(x, '$.vatSum') AS HUGEINT))) END AS ents
      FROM t)
SELECT partition, "offset", "timestamp", payload,
  is_obj
  AND (t_doc IS NULL OR t_doc = 'NULL' OR TRY_CAST(json_extract_string(payload, '$.docType') AS INTEGER) IS NOT NULL
       AND t_doc IN ('BIGINT', 'UBIGINT'))
  AND (t_num IS NULL OR t_num = 'NULL' OR t_num IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract_string(payload, '$.docNumber') AS BIGINT) IS NOT NULL)
  AND (t_sum IS NULL OR t_sum = 'NULL' OR t_sum IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract_string(payload, '$.sum') AS BIGINT) IS NOT NULL)
  AND (t_cash IS NULL OR t_cash = 'NULL' OR t_cash IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract_string(payload, '$.cashSum') AS BIGINT) IS NOT NULL)
  AND (t_cashless IS NULL OR t_cashless = 'NULL' OR t_cashless IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract_string(payload, '$.cashlessSum') AS BIGINT) IS NOT NULL)
  AND (t_vat IS NULL OR t_vat IN ('NULL', 'ARRAY'))
  AND NOT COALESCE(list_bool_or(list_transform(ents, lambda x: x IS NOT NULL AND (
        x.kind NOT IN ('OBJECT', 'NULL')
        OR (x.tp IS NOT NULL AND x.tp <> 'NULL' AND (x.tp NOT IN ('BIGINT', 'UBIGINT') OR x.p NOT {_BIG}))
        OR (x.ts IS NOT NULL AND x.ts <> 'NULL' AND (x.ts NOT IN ('BIGINT', 'UBIGINT') OR x.s NOT {_BIG}))))), FALSE)
    AS decodable,
  CASE WHEN is_obj THEN json_extract_string(payload, '$.id') END AS id,
  CASE WHEN is_obj THEN json_extract_string(payload, '$.cashBoxTaxNumber') END AS box,
  CASE WHEN t_doc IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.docType') AS INTEGER) END AS doc,
  CASE WHEN t_num IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.docNumber') AS BIGINT) END AS num,
  CASE WHEN t_sum IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.sum') AS BIGINT) END AS amount,
  CASE WHEN t_cash IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.cashSum') AS BIGINT) END AS cash,
  CASE WHEN t_cashless IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.cashlessSum') AS BIGINT) END AS cashless,
  t_items, t_vat, ents
FROM d
"""

DUPLICATE_RECEIPTS_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT payload) = 1 AS identical,
       min(timezone('UTC', "timestamp")) AS first_seen, max(timezone('UTC', "timestamp")) AS last_seen
FROM ({DECODED_MESSAGES_SQL}) WHERE decodable AND id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
"""

DOCUMENT_GAPS_SQL = f"""
SELECT box AS cashBoxTaxNumber, num + 1 AS gap_start, next_num - 1 AS gap_end, next_num - num - 1 AS missing
FROM (
  SELECT box, num, lead(num) OVER (PARTITION BY box ORDER BY num) AS next_num
  FROM (SELECT DISTINCT box, num FROM ({DECODED_MESSAGES_SQL}) WHERE decodable AND box IS NOT NULL AND num IS NOT NULL)
) WHERE next_num - num > 1
"""

RECEIPT_CONSISTENCY_AUDIT_SQL = f"""
SELECT id, amount AS sum, items_total, base_total, paid_total FROM (
  SELECT id, amount,
         CAST(COALESCE(list_sum(list_transform(json_extract(payload, '$.items')::JSON[],
              lambda i: TRY_CAST(json_extract_string(i, '$.itemSum') AS BIGINT))), 0) AS BIGINT) AS items_total,
         CAST(COALESCE(list_sum(list_transform(ents, lambda x: x.s)), 0) AS BIGINT) AS base_total,
         cash + cashless AS paid_total
  FROM ({DECODED_MESSAGES_SQL})
  WHERE decodable AND doc IN (0, 3) AND id IS NOT NULL AND amount IS NOT NULL AND t_items = 'ARRAY'
    AND t_vat = 'ARRAY'
    AND NOT COALESCE(list_bool_or(list_transform(ents, lambda x: x.kind IS NULL OR x.kind = 'NULL')), FALSE)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY partition, "offset") = 1
) WHERE amount <> items_total OR amount <> base_total OR paid_total <> amount
"""

HEAVY_HITTER_ITEMS_SQL = f"""
WITH lines AS (
  SELECT json_extract_string(i, '$.itemCode') AS itemCode
  FROM (SELECT unnest(json_extract(payload, '$.items')::JSON[]) AS i
        FROM ({_COUNTED_SQL}) WHERE json_type(payload, '$.items') = 'ARRAY'))
SELECT itemCode, count(*) AS estimate FROM lines GROUP BY itemCode
HAVING count(*) > 0.01 * (SELECT count(*) FROM lines)
"""

RECEIPT_BACKLOG_BY_BOX_SQL = f"""
SELECT box AS cashBoxTaxNumber, {_ARRIVAL} AS arrival_date, count(*) AS receipts,
       count(*) FILTER (WHERE date_diff('day', receipt_date, {_ARRIVAL}) > 0) AS late_receipts,
       CAST(max(date_diff('day', receipt_date, {_ARRIVAL})) AS INTEGER) AS max_lag_days
FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

BOX_OFFLINE_PERIODS_SQL = f"""
SELECT cashBoxTaxNumber, offline_from, offline_to, hours FROM (
  SELECT box AS cashBoxTaxNumber, timezone('UTC', "timestamp") AS offline_from,
         timezone('UTC', lead("timestamp") OVER (PARTITION BY box ORDER BY "timestamp")) AS offline_to,
         (epoch_us(lead("timestamp") OVER (PARTITION BY box ORDER BY "timestamp")) - epoch_us("timestamp"))
           / 3600000000.0 AS hours
  FROM ({DECODED_MESSAGES_SQL}) WHERE decodable AND box IS NOT NULL
) WHERE hours > 1.0
"""

_I32 = "BETWEEN -2147483648 AND 2147483647"
_ITEM_INTS = {"itemNumber": _I32, "itemQuantity": _I32, "itemCodeType": _I32, "itemVatPercent": _I32,
              "itemPrice": _BIG, "itemSum": _BIG}


def _typed_field(x: str, name: str, bounds: str) -> str:
    return (f"(json_type({x}, '$.{name}') IS NULL OR json_type({x}, '$.{name}') = 'NULL' OR "
            f"(json_type({x}, '$.{name}') IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string({x}, '$.{name}') AS HUGEINT) {bounds}))")


def _typed_array_sql(payload: str, field: str, ints: dict[str, str], texts: list[str], casts: dict[str, str]) -> str:
    """DuckDB: the JSON array ``field`` typed element by element, or NULL if any present field is mistyped."""
    arr = f"json_extract({payload}, '$.{field}')::JSON[]"
    ok = " AND ".join(_typed_field("x", n, b) for n, b in ints.items())
    parts = ", ".join(f"{n} := json_extract_string(x, '$.{n}')" if n in texts
                      else f"{n} := TRY_CAST(json_extract_string(x, '$.{n}') AS {casts[n]})" for n in casts)
    return f"""CASE WHEN json_type({payload}, '$.{field}') = 'ARRAY'
      AND NOT COALESCE(list_bool_or(list_transform({arr}, lambda x: NOT (json_type(x) IS NULL OR json_type(x) = 'NULL'
          OR (json_type(x) = 'OBJECT' AND {ok})))), FALSE)
    THEN list_transform({arr}, lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN struct_pack({parts}) END)
    END"""


def decoded_receipts_sql(source: str, payload: str, cols: str) -> str:
    """DuckDB SQL decoding every row of ``source`` into the full receipt, as :func:`kassa.functions.codec.decode_receipt`."""
    item_casts = {"itemNumber": "INTEGER", "itemQuantity": "INTEGER", "itemPrice": "BIGINT", "itemCodeType": "INTEGER",
                  "itemSum": "BIGINT", "itemCode": "VARCHAR", "itemVatPercent": "INTEGER"}
    items = _typed_array_sql("js", "items", _ITEM_INTS, ["itemCode"], item_casts)
    vats = _typed_array_sql("js", "vatAmounts", {"vatPercent": _BIG, "vatSum": _BIG}, [],
                            {"vatPercent": "BIGINT", "vatSum": "BIGINT"})
    ints = {"docType": "INTEGER", "docNumber": "BIGINT", "sum": "BIGINT", "cashSum": "BIGINT", "cashlessSum": "BIGINT"}
    typed = {n: f"CASE WHEN json_type(js, '$.{n}') IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(js, '$.{n}') AS {t}) END" for n, t in ints.items()}
    bad_int = " OR ".join(f"COALESCE(json_type(js, '$.{n}') NOT IN ('NULL') AND ({typed[n]}) IS NULL, FALSE)"
                          for n in ints)
    texts = ["id", "currency", "cashBoxTaxNumber", "storeTaxNumber", "operatorTaxNumber", "companyTaxNumber",
             "cashRegisterFactoryNumber", "storeType", "cashier", "createDate"]
    t = {n: f"json_extract_string(js, '$.{n}') AS {n}" for n in texts}
    keys = ", ".join(c.split(" AS ")[-1].strip() for c in cols.split(","))
    return f"""
WITH m AS (SELECT {cols}, {payload} AS payload FROM {source}),
o AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS js FROM m),
r AS (SELECT *, {items} AS items_v, {vats} AS vat_v FROM o)
SELECT {keys},
  js IS NOT NULL AND NOT ({bad_int})
    AND (json_type(js, '$.vatAmounts') IS NULL OR json_type(js, '$.vatAmounts') = 'NULL' OR vat_v IS NOT NULL)
    AS decodable,
  {t["id"]}, {t["currency"]}, {typed["docType"]} AS docType, {typed["docNumber"]} AS docNumber,
  {t["cashBoxTaxNumber"]}, {t["storeTaxNumber"]}, {t["operatorTaxNumber"]}, {t["companyTaxNumber"]},
  {t["cashRegisterFactoryNumber"]}, {t["storeType"]}, {t["cashier"]}, {t["createDate"]},
  {typed["sum"]} AS sum, {typed["cashSum"]} AS cashSum, {typed["cashlessSum"]} AS cashlessSum,
  items_v AS items, vat_v AS vatAmounts
FROM r
"""


JSON_DECODE_SQL = decoded_receipts_sql("receipt_topic", "decode(value)", 'partition, "offset"')

VAT_RATE_MIX_SHIFT_SQL = f"""
WITH e AS (SELECT box, CAST(date_trunc('week', receipt_date) AS DATE) AS week, unnest(ents) AS v FROM ({_COUNTED_SQL})),
r AS (SELECT box, week, CAST(v.p AS BIGINT) AS vatPercent, CAST(sum(v.s) AS DECIMAL(38,0)) AS base FROM e GROUP BY ALL),
t AS (SELECT box, week, sum(base) AS week_base FROM r GROUP BY ALL),
s AS (SELECT r.box, r.week, r.vatPercent, r.base,
             CASE WHEN t.week_base <> 0 THEN CAST(r.base AS DOUBLE) / CAST(t.week_base AS DOUBLE) END AS share
      FROM r JOIN t USING (box, week))
SELECT s.box AS cashBoxTaxNumber, s.week, s.vatPercent, s.base, s.share,
       CASE WHEN pt.box IS NOT NULL THEN COALESCE(p.share, 0.0) END AS prev_share,
       s.share - CASE WHEN pt.box IS NOT NULL THEN COALESCE(p.share, 0.0) END AS change
FROM s
LEFT JOIN s p ON p.box = s.box AND p.vatPercent = s.vatPercent AND p.week + INTERVAL 7 DAY = s.week
LEFT JOIN t pt ON pt.box = s.box AND pt.week + INTERVAL 7 DAY = s.week
"""
