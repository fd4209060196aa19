"""Stored tables kept current by merging: the cash box register and the receipt table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.registry import merge_box_register, replace_stored
from kassa.plans.feed import box_registry_rows, decoded_receipts_sql
from kassa.session import work_dir


def upsert_box_register(spark: SparkSession, register_path: str, latest: DataFrame) -> DataFrame:
    """Merge the feed's latest box attributes into the register stored at ``register_path``."""
    stored = spark.read.parquet(register_path)
    return replace_stored(spark, merge_box_register(stored, latest), register_path)


def box_registry_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Start a register from ``cash_boxes`` in a fresh folder and merge the feed into it."""
    register, latest = box_registry_rows(spark, root)
    path = f"{work_dir(spark, 'box-register')}/register"
    register.write.mode("overwrite").parquet(path)
    return upsert_box_register(spark, path, latest)


# Reference SQL (DuckDB dialect) for the register after one merge of the feed.

_ATTRS = ["storeTaxNumber", "operatorTaxNumber", "companyTaxNumber", "cashRegisterFactoryNumber", "storeType", "cashier"]

BOX_REGISTRY_UPSERT_SQL = f"""
WITH d AS ({decoded_receipts_sql("receipt_topic", "decode(value)", 'partition, "offset", "timestamp"')}),
f AS (SELECT cashBoxTaxNumber, {", ".join(_ATTRS)} FROM d
      WHERE decodable AND cashBoxTaxNumber IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cashBoxTaxNumber ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1)
SELECT COALESCE(f.cashBoxTaxNumber, r.cashBoxTaxNumber) AS cashBoxTaxNumber,
       {", ".join(f"CASE WHEN f.cashBoxTaxNumber IS NOT NULL THEN f.{a} ELSE r.{a} END AS {a}" for a in _ATTRS)},
       CASE WHEN r.cashBoxTaxNumber IS NOT NULL THEN r.currency ELSE 'AZN' END AS currency,
       CASE WHEN f.cashBoxTaxNumber IS NULL THEN 'register'
            WHEN r.cashBoxTaxNumber IS NULL THEN 'feed'
            WHEN {" OR ".join(f"f.{a} IS DISTINCT FROM r.{a}" for a in _ATTRS)} THEN 'updated'
            ELSE 'register' END AS source
FROM f FULL OUTER JOIN cash_boxes r ON f.cashBoxTaxNumber = r.cashBoxTaxNumber
"""
