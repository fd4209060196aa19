"""JSON decoding and encoding of receipt messages.

Decoding uses ``from_json`` in permissive mode with a corrupt-record column, so
a payload that is not one JSON object, is truncated, uses single quotes or
holds a value of the wrong type is flagged instead of failing the job.
Integers must be JSON integers: ``42.0``, ``"42"`` and ``true`` are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.schemas import ITEMS, RECEIPT, RECEIPT_FIELDS, VAT_AMOUNTS

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, comments, unquoted names or leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def holds_one_object(payload: Column) -> Column:
    """Whether the text ends with a brace and is one JSON value; parsers stop after the first value and ignore the rest."""
    return payload.rlike(r"\}\s*$") & (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1)


def decode(payload: Column, schema: T.StructType) -> Column:
    """Decode a JSON text column into ``schema`` plus the corrupt-record field.

    Only the fields in ``schema`` are typed; others are skipped, so a bad
    value in a field the caller does not need cannot reject the message.
    A payload that isn't one object gives null.
    """
    return F.when(holds_one_object(payload), F.from_json(payload, with_corrupt_field(schema), JSON_OPTIONS))


def text_value(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """The number of a variant that holds a JSON integer of 64 bits; null for anything else, ``42.0`` and ``"42"`` included."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def is_other_than_text(value: Column) -> Column:
    """Whether a variant holds a JSON value that is neither a string nor null."""
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


# The full receipt in the first pass: the two arrays as raw JSON text, typed separately (a wrong type inside either
# makes that array null; for items, without making the receipt undecodable), and texts as variants, which know
# whether they were JSON strings.
_TEXTS = [f.name for f in RECEIPT.fields if f.dataType == T.StringType()]
_FIRST_PASS = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name in _TEXTS
                   else T.StringType() if f.name in ("items", "vatAmounts") else f.dataType)
     for f in RECEIPT.fields]
)


def decode_receipt(payload: Column) -> Column:
    """Struct of the 17 receipt fields plus ``decodable``.

    ``decodable`` is false for null, empty, truncated, single-quoted and
    non-object payloads (then every field is null) and when a field other than
    ``items`` has the wrong type (then that field is null). Arrays keep their
    order and their null elements.
    """
    def receipt(both: Column) -> Column:
        raw, arrays = both["raw"], both["arrays"]
        fields = [(arrays[name] if name in ("items", "vatAmounts") else text_value(raw[name]) if name in _TEXTS
                   else raw[name]).alias(name) for name in RECEIPT_FIELDS]
        vat_ok = raw["vatAmounts"].isNull() | arrays["vatAmounts"].isNotNull()
        wrong_text = _any([is_other_than_text(raw[name]) for name in _TEXTS])
        decodable = F.coalesce(raw.isNotNull() & raw[CORRUPT].isNull() & vat_ok & ~wrong_text, F.lit(False))
        return F.struct(decodable.alias("decodable"), *fields)

    def with_arrays(raw: Column) -> Column:
        return F.struct(raw.alias("raw"), F.struct(typed_array(raw["items"], ITEMS).alias("items"),
                                                   typed_array(raw["vatAmounts"], VAT_AMOUNTS).alias("vatAmounts")).alias("arrays"))

    return bound(bound(decode(payload, _FIRST_PASS), with_arrays), receipt)


def typed_array(text: Column, array_type: T.ArrayType) -> Column:
    """An array of structs from its JSON text, or null unless every present field has its declared type.

    ``from_json`` would wrap a lone object into a one-element array and keep
    an element whose field has the wrong type with that field null; both make
    the whole array null here. Null elements are kept.
    """
    opts = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    names = [f.name for f in array_type.elementType.fields]
    as_text_type = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in names]))

    def checked(typed: Column) -> Column:
        bad = F.exists(F.arrays_zip(typed.alias("t"), F.from_json(text, as_text_type, opts).alias("s")),
                       lambda z: _any([z["s"][n].isNotNull() & z["t"][n].isNull() for n in names]))
        return F.when(F.ltrim(text).startswith("[") & typed.isNotNull() & ~F.coalesce(bad, F.lit(False)), typed)

    return bound(F.from_json(text, array_type, opts), checked)


def typed_items(text: Column) -> Column:
    """Receipt items from their JSON text; see :func:`typed_array`."""
    return typed_array(text, ITEMS)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def encode_receipt(fields: list[str] | None = None) -> Column:
    """Compact JSON of the receipt fields present on the row, in receipt field order.

    Null fields are left out, so a rollback, which has no cash sums or items,
    is written without them.
    """
    names = fields or RECEIPT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "true"})
