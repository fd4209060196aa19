"""Validation of receipt messages: every message is either a revenue row or a reject.

A message is valid when its payload is one JSON object whose ``docType`` and
``sum`` are JSON integers, whose ``createDate`` is a real ``yyyy-MM-dd`` date
and whose ``vatAmounts`` is an array of entries with integer ``vatPercent`` and
``vatSum``, and when every base * rate and their total fit in 64 bits. Other
fields are ignored whatever they hold. A rejected message gets the first of
these reasons that applies:

1. ``malformed``: null or empty payload, not one JSON object, truncated,
   single-quoted, or one of the four fields of the wrong JSON type.
2. ``missing_field``: one of the four fields absent or null (and ``id`` when
   the caller requires it).
3. ``bad_vat``: a null VAT entry, or an entry without rate or base.
4. ``bad_date``: ``createDate`` is not a real date written exactly yyyy-MM-dd.
5. ``overflow``: a base * rate, their total, or an amount does not fit.

Rejecting is a column, not an exception, so one bad message never stops a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.codec import CORRUPT, decode, integer_value, is_other_than_text, text_value
from kassa.functions.dates import parse_iso_date
from kassa.functions.money import to_major_units, vat_product_total, vat_total
from kassa.schemas import VAT_AMOUNTS

REASONS = ("malformed", "missing_field", "bad_vat", "bad_date", "overflow")

# Amounts that only some reports need; a wrong type in them doesn't reject the message.
OPTIONAL_AMOUNTS = ("cashSum", "cashlessSum")

# The fields revenue needs; everything else in a payload is skipped unparsed.
REVENUE_INPUT = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("docType", T.IntegerType()),
    T.StructField("createDate", T.VariantType()),
    T.StructField("sum", T.LongType()),
    T.StructField("vatAmounts", VAT_AMOUNTS),
])


def _materialize(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Project ``cols`` through a one-row generator.

    Catalyst pushes filters through projections by inlining the projected
    expressions. Above a generator it cannot, so the expensive expressions
    here (JSON parsing, array folds) run once per row instead of once more
    in every filter that refers to them.
    """
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_m")).select("_m.*")


def _reason(require_id: bool) -> Column:
    """First failing rule, from the materialized columns of :func:`classify`."""
    j = F.col("_revenue_json")
    missing = (j["docType"].isNull() | F.col("_receipt_date_text").isNull() | j["sum"].isNull() | j["vatAmounts"].isNull())
    malformed = j.isNull() | j[CORRUPT].isNotNull() | is_other_than_text(j["createDate"])
    if require_id:
        missing = missing | F.col("_receipt_id").isNull()
        malformed = malformed | is_other_than_text(j["id"])
    overflow = F.col("_vat_product").isNull() | F.col("_sum").isNull() | F.col("_vat").isNull()
    return (F.when(malformed, F.lit("malformed"))
            .when(missing, F.lit("missing_field"))
            .when(F.col("_bad_vat"), F.lit("bad_vat"))
            .when(F.col("_date").isNull(), F.lit("bad_date"))
            .when(overflow, F.lit("overflow")))


def revenue_input(extra: tuple[str, ...] = ()) -> T.StructType:
    """The decode schema: the revenue fields plus ``extra`` fields kept as raw text.

    Extra fields are strings, so whatever they hold they cannot reject the
    message; a non-string value arrives as its JSON text. Optional amounts are
    variants for the same reason.
    """
    kind = lambda name: T.VariantType() if name in OPTIONAL_AMOUNTS else T.StringType()
    return T.StructType(list(REVENUE_INPUT.fields) + [T.StructField(n, kind(n)) for n in extra])


def classify(df: DataFrame, payload: str = "payload", require_id: bool = False,
             mode: str = "float", extra: tuple[str, ...] = (), keep_vat_amounts: bool = False) -> DataFrame:
    """Add ``reason`` (null when valid) and the revenue columns of each message.

    Added columns: ``id, docType, createDate`` (date), ``sum`` and ``vatSum``
    (decimal(18,2), major units) and ``reason``; then each ``extra`` payload
    field as text (``cashSum`` and ``cashlessSum`` as ``bigint``, null unless
    they are JSON integers), and ``vatAmounts`` when asked. Revenue columns are null on
    rejected rows. ``mode`` picks the VAT formula, see
    :func:`kassa.functions.money.vat_total`. The payload is parsed once.
    """
    produced = {"id", "docType", "createDate", "sum", "vatSum", "reason", "vatAmounts", *extra}
    keep = [c for c in df.columns if c not in produced]
    parsed = _materialize(df, [*[F.col(c) for c in keep],
                               decode(F.col(payload), revenue_input(extra)).alias("_revenue_json")])
    j = F.col("_revenue_json")
    vat_amounts = j["vatAmounts"]
    derived = _materialize(parsed, [
        *[F.col(c) for c in keep], j,
        F.exists(vat_amounts, lambda v: v.isNull() | v["vatPercent"].isNull() | v["vatSum"].isNull()).alias("_bad_vat"),
        text_value(j["id"]).alias("_receipt_id"),
        text_value(j["createDate"]).alias("_receipt_date_text"),
        parse_iso_date(text_value(j["createDate"])).alias("_date"),
        to_major_units(j["sum"]).alias("_sum"),
        vat_product_total(vat_amounts).alias("_vat_product"),
        vat_total(vat_amounts, mode).alias("_vat"),
    ])
    reason = _reason(require_id)
    valid = reason.isNull()
    out = [
        *keep,
        F.col("_receipt_id").alias("id"),
        j["docType"].alias("docType"),
        F.when(valid, F.col("_date")).alias("createDate"),
        F.when(valid, F.col("_sum")).alias("sum"),
        F.when(valid, F.col("_vat")).alias("vatSum"),
        reason.alias("reason"),
        *[(integer_value(j[n]) if n in OPTIONAL_AMOUNTS else j[n]).alias(n) for n in extra],
    ]
    if keep_vat_amounts:
        out.append(vat_amounts.alias("vatAmounts"))
    return derived.select(*out)


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a :func:`classify` result; together they are every row."""
    return classified.where(F.col("reason").isNull()), classified.where(F.col("reason").isNotNull())


def reject_count_columns() -> list[Column]:
    """One count per reason, for ``DataFrame.observe``."""
    return [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]


def observe_rejects(rejects: DataFrame, name: str = "rejects") -> tuple[DataFrame, Observation]:
    """Attach per-reason counters; read them from the observation after an action."""
    obs = Observation(name)
    return rejects.observe(obs, *reject_count_columns()), obs


# Reference SQL (DuckDB dialect) for the rules above.

_INT_TYPES = "('BIGINT', 'UBIGINT')"


def classified_messages_sql(source: str, payload: str, cols: str, require_id: bool) -> str:
    """DuckDB SQL classifying each message of ``source`` exactly as :func:`classify` does.

    Written with DuckDB's own JSON functions, it states the validation rules
    independently of Spark's parser. Output: ``cols``, ``payload``, ``reason``,
    ``rid`` (string id), ``doc``, ``amount`` (minor units), ``receipt_date``,
    ``amount_major``, ``vat_float``, ``vat_exact`` and the parsed VAT entries
    ``ents``.
    """
    id_missing = " OR t_id IS NULL OR t_id = 'NULL'" if require_id else ""
    id_bad = " OR (t_id IS NOT NULL AND t_id NOT IN ('VARCHAR', 'NULL'))" if require_id else ""
    return f"""
WITH m AS (SELECT {cols}, {payload} AS payload FROM {source}),
o AS (SELECT *, COALESCE(CASE WHEN payload IS NOT NULL AND json_valid(payload)
                              THEN json_type(payload) = 'OBJECT' END, FALSE) AS is_obj FROM m),
t AS (SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.id') END AS t_id,
        CASE WHEN is_obj THEN json_type(payload, '$.docType') END AS t_doc,
        CASE WHEN is_obj THEN json_type(payload, '$.sum') END AS t_sum,
        CASE WHEN is_obj THEN json_type(payload, '$.createDate') END AS t_date,
        CASE WHEN is_obj THEN json_type(payload, '$.vatAmounts') END AS t_vat
      FROM o),
e AS (SELECT *,
        CASE WHEN t_vat = 'ARRAY' THEN list_transform(json_extract(payload, '$.vatAmounts')::JSON[], lambda x: struct_pack(
          kind := json_type(x), tp := json_type(x, '$.vatPercent'), ts := json_type(x, '$.vatSum'),
          p := TRY_CAST(json_extract_string(x, '$.vatPercent') AS HUGEINT),
          s := TRY_CAST(json_extract_string(x, '$.vatSum') AS HUGEINT))) END AS ents,
        CASE WHEN t_doc IN {_INT_TYPES} THEN TRY_CAST(json_extract_string(payload, '$.docType') AS INTEGER) END AS doc,
        CASE WHEN t_sum IN {_INT_TYPES} THEN TRY_CAST(json_extract_string(payload, '$.sum') AS BIGINT) END AS amount,
        CASE WHEN t_date = 'VARCHAR' THEN json_extract_string(payload, '$.createDate') END AS date_text,
        CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(payload, '$.id') END AS rid
      FROM t),
r AS (SELECT *,
        CASE
          WHEN NOT is_obj
            OR (t_doc IS NOT NULL AND t_doc <> 'NULL' AND doc IS NULL)
            OR (t_sum IS NOT NULL AND t_sum <> 'NULL' AND amount IS NULL)
            OR (t_date IS NOT NULL AND t_date NOT IN ('VARCHAR', 'NULL'))
            OR (t_vat IS NOT NULL AND t_vat NOT IN ('ARRAY', 'NULL')){id_bad}
            OR COALESCE(list_bool_or(list_transform(ents, lambda x: x IS NOT NULL AND (
                 x.kind NOT IN ('OBJECT', 'NULL')
                 OR (x.tp IS NOT NULL AND x.tp <> 'NULL' AND (x.tp NOT IN {_INT_TYPES} OR x.p NOT BETWEEN -9223372036854775808 AND 9223372036854775807))
                 OR (x.ts IS NOT NULL AND x.ts <> 'NULL' AND (x.ts NOT IN {_INT_TYPES} OR x.s NOT BETWEEN -9223372036854775808 AND 9223372036854775807))))), FALSE)
            THEN 'malformed'
          WHEN t_doc IS NULL OR t_doc = 'NULL' OR t_sum IS NULL OR t_sum = 'NULL' OR t_date IS NULL OR t_date = 'NULL'
            OR t_vat IS NULL OR t_vat = 'NULL'{id_missing}
            THEN 'missing_field'
          WHEN COALESCE(list_bool_or(list_transform(ents, lambda x: x.kind IS NULL OR x.kind = 'NULL' OR x.tp IS NULL OR x.tp = 'NULL'
                 OR x.ts IS NULL OR x.ts = 'NULL')), FALSE)
            THEN 'bad_vat'
          WHEN NOT regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            OR try_strptime(date_text, '%Y-%m-%d') IS NULL
            THEN 'bad_date'
          WHEN COALESCE(list_bool_or(list_transform(ents, lambda x: x.p * x.s NOT BETWEEN -9223372036854775808 AND 9223372036854775807)), FALSE)
            OR COALESCE(list_sum(list_transform(ents, lambda x: x.p * x.s)), 0) NOT BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN 'overflow'
        END AS reason
      FROM e)
SELECT *,
  CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END AS receipt_date,
  CASE WHEN reason IS NULL THEN CAST(CAST(amount AS DECIMAL(38,2)) / 100 AS DECIMAL(18,2)) END AS amount_major,
  CASE WHEN reason IS NULL THEN CAST(CAST(
    CASE WHEN len(ents) = 0 THEN 0.0::DOUBLE
         ELSE list_reduce(list_transform(ents, lambda x: CAST(x.p * x.s AS DOUBLE) / 10000.0::DOUBLE), lambda a, b: a + b)
    END AS VARCHAR) AS DECIMAL(18,2)) END AS vat_float,
  CASE WHEN reason IS NULL THEN CAST(ROUND(CAST(COALESCE(list_sum(list_transform(ents, lambda x: x.p * x.s)), 0) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)), 2) AS DECIMAL(18,2)) END AS vat_exact
FROM r
"""
