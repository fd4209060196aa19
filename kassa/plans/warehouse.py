"""The raw JSON archive as flat tables, and a profile of the fields that it holds.

``load_receipts`` keeps four tables below one folder, each partitioned by
``stage_date``: ``receipts`` (one row per id), ``lines``, ``vat_entries`` and
``rejects``. A load replaces the days that it covers, so loading a day again
adds nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.codec import decode_receipt
from kassa.functions.dates import parse_iso_date
from kassa.operators.feed import first_copy_per_id
from kassa.operators.revenue import classify_staged
from kassa.operators.validation import classified_messages_sql
from kassa.plans.batch import write_days
from kassa.plans.feed import decoded_receipts_sql
from kassa.schemas import RECEIPT
from kassa.session import materialized, work_dir
from kassa.sources.staging import for_days, with_stage_date
from kassa.sources.tables import has_match, read_table

#: Receipt fields that stand on every line, so that lines can be analysed without a join.
LINE_HEADER = ["docType", "createDate", "cashBoxTaxNumber", "storeTaxNumber", "companyTaxNumber"]


def decoded_staged(staged: DataFrame) -> DataFrame:
    """Staged lines with ``stage_date``, ``line``, ``reason`` (null for valid, decodable lines) and the receipt ``r``."""
    c = classify_staged(staged).select("stage_date", "line", "reason")
    # A generator, so that the decoding isn't repeated in filters on its result.
    d = c.select("stage_date", "line", "reason", F.explode(F.array(decode_receipt(F.col("line")))).alias("r"))
    return d.withColumn("reason", F.coalesce("reason", F.when(~F.col("r.decodable"), F.lit("malformed"))))


def load_receipts(spark: SparkSession, staged: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Load the receipts first staged from ``first`` to ``last`` into the tables below ``root``.

    An id that an earlier day brought is not loaded again. Load ranges in date
    order; after a change to an old day load the days from it on.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = materialized(decoded_staged(for_days(staged, first, last)), "decoded-receipts")
    valid = rows.where(F.col("reason").isNull()).select("stage_date", F.xxhash64("line").alias("_copy"), "r.*").drop("decodable")
    once = first_copy_per_id(valid, ["stage_date", "_copy"]).drop("_copy").withColumn(
        "createDate", parse_iso_date(F.col("createDate")))
    ids = f"{root}/receipts"
    if has_match(spark, ids):
        known = spark.read.schema("id string, stage_date date").parquet(ids).where(F.col("stage_date") < F.lit(first))
        once = once.join(known.select("id"), "id", "left_anti")
    new = materialized(once, "new-receipts")
    write_days(spark, _entries(new, "items", LINE_HEADER), f"{root}/lines", days)
    write_days(spark, _entries(new, "vatAmounts", []), f"{root}/vat_entries", days)
    write_days(spark, rows.where(F.col("reason").isNotNull()).select("stage_date", "line", "reason"), f"{root}/rejects", days)
    write_days(spark, new.drop("items", "vatAmounts"), ids, days)


def _entries(receipts: DataFrame, array: str, header: list[str]) -> DataFrame:
    """One row per entry of a receipt's array with its ``position`` from 1; null entries keep their place without a row."""
    placed = receipts.select("id", "stage_date", *header, F.posexplode(array).alias("_place", "_entry"))
    return placed.where(F.col("_entry").isNotNull()).select(
        "id", (F.col("_place") + 1).alias("position"), "stage_date", *header, "_entry.*")


def receipt_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all staged days into flat tables and return the receipt lines."""
    staged = read_table(spark, root, "staged_receipts")
    days = with_stage_date(staged).agg(F.min("stage_date").alias("first"), F.max("stage_date").alias("last")).first()
    out = work_dir(spark, "warehouse")
    items = RECEIPT["items"].dataType.elementType.fields
    if days["first"] is None:
        day = dt.date(1970, 1, 1)
        load_receipts(spark, staged, out, day, day)
    else:
        load_receipts(spark, staged, out, days["first"], days["last"])
    return spark.read.parquet(f"{out}/lines").select("id", "position", "stage_date", *LINE_HEADER, *[f.name for f in items])


def json_fields(line: str | None) -> set[tuple[str, str]]:
    """Paths and JSON types in a line: ``$`` for the line itself, ``a.b`` for fields, ``a[]`` for array elements.

    A line that isn't one JSON object (or is nested too deeply to read) is only ``invalid``.
    """
    def no_number(text: str):
        raise ValueError(text)

    def walk(value, path: str | None) -> Iterator[tuple[str, str]]:
        yield "$" if path is None else path, {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer",
                            float: "number", type(None): "null"}[type(value)]
        if isinstance(value, dict):
            for name, field in value.items():
                yield from walk(field, name if path is None else f"{path}.{name}")
        elif isinstance(value, list):
            for element in value:
                yield from walk(element, f"{path}[]")

    try:
        found = json.loads(line or "", parse_constant=no_number, parse_int=lambda _: 0)
        return set(walk(found, None)) if isinstance(found, dict) else {("$", "invalid")}
    except (ValueError, RecursionError):
        return {("$", "invalid")}


def _fields(lines: pa.Array) -> pa.Array:
    clean = lambda text: text.encode("utf-8", "replace").decode()  # escaped lone surrogates have no UTF-8 form
    found = [[{"path": clean(path), "type": kind} for path, kind in json_fields(line)] for line in lines.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))


def archive_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each staged day hold which field with which JSON type, at every depth.

    Fields at any depth and unknown ones count, which a declared schema would
    hide; so each line is walked in Python, and only counts are shuffled.
    """
    staged = with_stage_date(read_table(spark, root, "staged_receipts"))
    fields = F.arrow_udf(_fields, "array<struct<path:string,type:string>>")
    return (staged.select("stage_date", F.inline(fields("line")))
            .groupBy("stage_date", "path", "type").agg(F.count(F.lit(1)).alias("lines")))


# Reference SQL (DuckDB dialect) for the line table.

_VALID_LINES_SQL = classified_messages_sql("staged_receipts", "line", "line, make_date(year, month, day) AS stage_date", True)
_DECODED_LINES_SQL = decoded_receipts_sql("(SELECT DISTINCT line FROM staged_receipts)", "line", "line")

RECEIPT_WAREHOUSE_LOAD_SQL = f"""
WITH once AS (
  SELECT v.stage_date, v.receipt_date, d.*
  FROM ({_VALID_LINES_SQL}) v JOIN ({_DECODED_LINES_SQL}) d ON d.line = v.line
  WHERE v.reason IS NULL AND d.decodable
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY v.stage_date, v.line) = 1),
e AS (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position FROM once)
SELECT id, CAST(position AS INTEGER) AS position, stage_date, docType, receipt_date AS createDate, cashBoxTaxNumber,
       storeTaxNumber, companyTaxNumber, item.itemNumber, item.itemQuantity, item.itemPrice, item.itemCodeType,
       item.itemSum, item.itemCode, item.itemVatPercent
FROM e WHERE item IS NOT NULL
"""
