"""Money and VAT arithmetic.

Amounts arrive in minor units as 64-bit integers. Reports show major units at
scale 2. VAT rates are basis points (1000 = 10 %) and a VAT entry's ``vatSum``
is the taxable base, so the tax of one entry is ``base * rate / 10000``. That
result is kept in minor units, as cash registers report it.

Every expression uses ``try_`` arithmetic, so an overflow gives null instead of
failing the job (ANSI mode would otherwise stop a stream on one bad message).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.schemas import MONEY, MONEY_TOTAL


def to_major_units(minor: Column) -> Column:
    """Minor units to major units at scale 2; null when it does not fit decimal(18,2)."""
    return (minor.try_cast("decimal(20,0)") / F.lit(100)).try_cast(MONEY)


def round_money(value: Column) -> Column:
    """Round to two places, ties away from zero (never banker's rounding)."""
    return F.round(value, 2)


def vat_product_total(vat_amounts: Column) -> Column:
    """Exact sum of base * rate over the entries; null if any step leaves 64 bits."""
    return F.aggregate(
        vat_amounts, F.lit(0).cast("bigint"),
        lambda acc, v: F.try_add(acc, F.try_multiply(v["vatSum"], v["vatPercent"])),
    )


def vat_total_float(vat_amounts: Column) -> Column:
    """VAT of a receipt as cash registers compute it.

    Each term ``base * rate / 10000`` is a double, the terms are added in array
    order, and the double is then rounded half-up to two places. Because of the
    binary doubles a true tie such as 1.715 can come out as 1.71; the
    ``vat_total_exact`` form does not have that drift. An empty array is 0.00.
    """
    total = F.aggregate(
        vat_amounts, F.lit(0.0).cast("double"),
        lambda acc, v: acc + F.try_multiply(v["vatSum"], v["vatPercent"]) / F.lit(10000.0),
    )
    return total.try_cast(MONEY)


def vat_total_exact(vat_amounts: Column) -> Column:
    """VAT of a receipt computed exactly in decimals, rounded once, half-up.

    Independent of the order of the entries.
    """
    return exact_vat(vat_product_total(vat_amounts)).try_cast(MONEY)


def exact_vat(product_total: Column) -> Column:
    """Exact VAT for an integer total of base * rate: divided by 10000, rounded half-up."""
    return round_money(product_total.try_cast("decimal(38,0)") * F.lit(0.0001).cast("decimal(5,4)"))


def vat_total(vat_amounts: Column, mode: str = "float") -> Column:
    """VAT of a receipt; ``mode`` is ``"float"`` (as registers add) or ``"exact"``."""
    if mode == "float":
        return vat_total_float(vat_amounts)
    if mode == "exact":
        return vat_total_exact(vat_amounts)
    raise ValueError(f"unknown VAT mode {mode!r}")


def total_money(value: Column) -> Column:
    """Sum of per-receipt amounts as decimal(28,2)."""
    return F.sum(value).cast(MONEY_TOTAL)
