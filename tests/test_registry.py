import os

from pyspark.sql import functions as F

from kassa.plans.feed import box_registry_rows
from kassa.plans.registry import upsert_box_register


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_twice_changes_nothing(spark, tiny, scratch):
    register, latest = box_registry_rows(spark, tiny)
    path = os.path.join(scratch, "register")
    register.write.mode("overwrite").parquet(path)
    first = rows(upsert_box_register(spark, path, latest))
    second = rows(upsert_box_register(spark, path, latest))
    assert first == second
    boxes = {r[0] for r in first}
    assert len(boxes) == len(first)
    assert boxes == {r[0] for r in register.collect()} | {r[0] for r in latest.collect()}


def test_upsert_sources(spark):
    # Made-up register and feed attributes for three boxes.
    cols = "cashBoxTaxNumber string, storeTaxNumber string, operatorTaxNumber string, companyTaxNumber string, " \
           "cashRegisterFactoryNumber string, storeType string, cashier string"
    from kassa.operators.registry import merge_box_register
    register = spark.createDataFrame([("1", "s", "o", "c", "f", "KIOSK", "A"), ("2", "s", "o", "c", "f", "CAFE", "B")],
                                     cols).withColumn("currency", F.lit("AZN"))
    feed = spark.createDataFrame([("1", "s", "o", "c", "f", "KIOSK", "A"), ("2", "s", "o", "c", "f", "CAFE", "C"),
                                  ("3", "s", "o", "c", "f", None, "D")], cols)
    got = {r.cashBoxTaxNumber: (r.cashier, r.currency, r.source) for r in merge_box_register(register, feed).collect()}
    assert got == {"1": ("A", "AZN", "register"), "2": ("C", "AZN", "updated"), "3": ("D", "AZN", "feed")}


def test_upsert_matches_sql(spark, data_dir):
    from kassa.plans.registry import BOX_REGISTRY_UPSERT_SQL, box_registry_upsert
    from tests.oracle import duckdb_rows, spark_rows
    for sub in ("sf0.001", "odd"):
        root = os.path.join(data_dir, sub)
        if os.path.isdir(root):
            assert spark_rows(box_registry_upsert(spark, root)) == duckdb_rows(root, BOX_REGISTRY_UPSERT_SQL), sub
