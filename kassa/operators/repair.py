"""Repairing rejected receipt messages whose meaning is beyond doubt.

Repairs, all that apply:

- single quotes become double quotes in a payload without any double quote;
- an array that holds just one object becomes that object;
- ``docType``, ``sum``, ``vatPercent`` and ``vatSum`` become integers if they are text of digits
  (``"42"``) or have a zero fraction (``42.0``); both may be negative;
- ``createDate`` loses a ``T`` and all that follows, and a month or day of one digit gets its leading zero.

Nothing is guessed: truncated payloads, fractions, booleans, absent fields
and impossible dates stay as they are, and so does an object that names a field twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.codec import bound, holds_one_object, text_value


def as_object_text(payload: Column) -> Column:
    """The payload with readable quotes and without an array around its only object."""
    quoted = F.when(payload.contains('"'), payload).otherwise(F.translate(payload, "'", '"'))
    return F.regexp_replace(quoted, r"(?s)^\s*\[(.*)\]\s*$", "$1")


def as_integer(value: Column) -> Column:
    """A variant that holds text of digits as the number; a zero fraction is already gone from a variant's decimals."""
    number = F.when(text_value(value).rlike("^-?[0-9]+$"), text_value(value).try_cast("bigint"))
    return F.when(number.isNotNull(), number.cast("variant")).otherwise(value)


def as_plain_date(value: Column) -> Column:
    """A variant that holds a date as text, without a time and with two digits for month and day."""
    day = F.regexp_replace(text_value(value), "(?s)T.*", "")
    padded = F.regexp_replace(F.regexp_replace(day, r"^(\d{4})-(\d)-", "$1-0$2-"), r"^(\d{4}-\d\d)-(\d)$", "$1-0$2")
    return F.when(text_value(value).isNotNull(), padded.cast("variant")).otherwise(value)


def _is(value: Column, kind: str) -> Column:
    return F.schema_of_variant(value).startswith(kind)


def with_integers(value: Column, *names: str) -> Column:
    """The variant with :func:`as_integer` applied to the fields ``names``, if it is an object."""
    fixed = F.transform_values(value.try_cast("map<string,variant>"), lambda k, v: F.when(k.isin(*names), as_integer(v)).otherwise(v))
    return F.when(_is(value, "OBJECT"), F.to_variant_object(fixed)).otherwise(value)


def repair_payload(payload: Column) -> Column:
    """The payload with every repair that applies, as compact JSON; null if it still isn't one JSON object."""
    def repaired(receipt: Column) -> Column:
        entries = lambda v: F.to_variant_object(F.transform(v.try_cast("array<variant>"), lambda e: with_integers(e, "vatPercent", "vatSum")))
        return F.to_json(F.transform_values(receipt.try_cast("map<string,variant>"), lambda k, v: (
            F.when(k.isin("docType", "sum"), as_integer(v))
            .when(k == "createDate", as_plain_date(v))
            .when((k == "vatAmounts") & _is(v, "ARRAY"), entries(v))
            .otherwise(v))))

    parsed = bound(as_object_text(payload), lambda text: F.when(holds_one_object(text), F.try_parse_json(text)))
    return bound(parsed, repaired)
