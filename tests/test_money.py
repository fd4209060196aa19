from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.functions.money import to_major_units, vat_total

VAT_TYPE = "array<struct<vatPercent:bigint,vatSum:bigint>>"
BIG = 9223372036854775807

CASES = [
    ([(3669, 40)], "14.68", "14.68"),          # one VAT entry: rate 36.69 %, base 40
    ([], "0.00", "0.00"),                      # an empty breakdown is valid
    ([(1250, 1)], "0.13", "0.13"),             # half-up, not half-even
    ([(1250, -1)], "-0.13", "-0.13"),          # ties go away from zero
    ([(1250, 1), (1250, 1)], "0.25", "0.25"),  # rounded once, after adding
    ([(1375, 2), (1800, 8)], "1.71", "1.72"),  # binary doubles drift below the tie
    ([(4000, BIG)], None, None),               # base * rate leaves 64 bits
]


@pytest.mark.parametrize("entries,float_vat,exact_vat", CASES)
def test_vat_modes(spark, entries, float_vat, exact_vat):
    df = spark.createDataFrame([([{"vatPercent": r, "vatSum": b} for r, b in entries],)], f"v {VAT_TYPE}")
    row = df.select(vat_total(F.col("v"), "float").alias("f"), vat_total(F.col("v"), "exact").alias("e")).first()
    assert row.f == (Decimal(float_vat) if float_vat else None)
    assert row.e == (Decimal(exact_vat) if exact_vat else None)


def test_major_units(spark):
    df = spark.createDataFrame([(4250,), (2147483648,), (-5,), (None,)], "s bigint")
    got = [r[0] for r in df.select(to_major_units(F.col("s"))).collect()]
    assert got == [Decimal("42.50"), Decimal("21474836.48"), Decimal("-0.05"), None]
