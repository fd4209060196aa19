"""The staged archive: raw receipt JSON lines under year=/month=/day= folders.

The archive is read as text with partition discovery, so a filter on the
integer ``year``, ``month`` and ``day`` columns prunes folders: ``day=5`` and
``day=05`` are the same day. The project's ``staged_receipts`` table has the
same four columns and works with every function here.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.dates import date_of_parts
from kassa.sources.tables import file_status, has_match, matches

STAGED_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])


def read_staged_text(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Scan JSON-lines text under ``root``, or only the sub-path or glob ``glob``.

    Columns: ``line, year, month, day``. The partition columns are typed
    integers, whatever the padding of the folder names.
    """
    path = f"{root.rstrip('/')}/{glob}" if glob else root
    df = (spark.read.option("basePath", root)
          .option("recursiveFileLookup", "false")
          .text(path))
    return df.select(
        F.col("value").alias("line"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
    )


def _either(n: int) -> str:
    """Glob alternatives for a month or day number written with or without a leading zero."""
    return f"{n}" if n >= 10 else f"{{{n},0{n}}}"


def staged_globs(root: str, first: dt.date, last: dt.date) -> list[str]:
    """Glob paths covering the staged days ``first`` to ``last``, one per month touched."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    by_month: dict[tuple[int, int], list[int]] = {}
    for d in days:
        by_month.setdefault((d.year, d.month), []).append(d.day)
    out = []
    for (year, month), ds in sorted(by_month.items()):
        alts = ",".join(sorted({str(x) for x in ds} | {f"{x:02d}" for x in ds}))
        out.append(f"{root.rstrip('/')}/year={year}/month={_either(month)}/day={{{alts}}}")
    return out


def read_staged_range(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Scan only the folders of staged days ``first`` to ``last``.

    Listing is limited to those folders (a large archive is never listed in
    full); the day filter is applied as well, so the result is exact. Months
    and days without folders have no lines; a missing ``root`` is an error.
    """
    file_status(spark, root)
    globs = [glob for glob in staged_globs(root, first, last) if has_match(spark, glob)]
    if not globs:
        return spark.createDataFrame([], STAGED_SCHEMA)
    df = spark.read.option("basePath", root).text(globs)
    df = df.select(F.col("value").alias("line"), F.col("year").cast("int").alias("year"),
                   F.col("month").cast("int").alias("month"), F.col("day").cast("int").alias("day"))
    return for_days(df, first, last)


def staged_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days that have a folder in the archive, from the folders' names alone."""
    found = (re.search(r"year=(\d+)/month=(\d+)/day=(\d+)$", path) for path in matches(spark, f"{root.rstrip('/')}/year=*/month=*/day=*"))
    return sorted({dt.date(*map(int, m.groups())) for m in found if m})


def read_receipts(spark: SparkSession, root: str, schema: T.StructType | None = None, glob: str | None = None,
                  infer: bool = False) -> DataFrame:
    """Scan staged JSON lines straight into a receipt schema with Spark's JSON reader.

    Absent fields are null and unknown fields are skipped. With the declared
    ``schema`` (default: the full receipt) there is no inference pass; a line
    that is not a receipt object keeps its text in ``_corrupt_record``.
    Partition columns ``year``, ``month`` and ``day`` come from the folders.
    ``infer=True`` infers the schema instead, at the cost of an extra pass.
    """
    from kassa.functions.codec import CORRUPT, JSON_OPTIONS, with_corrupt_field
    from kassa.schemas import RECEIPT

    reader = spark.read.options(**JSON_OPTIONS).option("basePath", root)
    if not infer:
        parts = [T.StructField(n, T.IntegerType()) for n in ("year", "month", "day")]
        reader = reader.schema(T.StructType(with_corrupt_field(schema or RECEIPT).fields + parts))
    df = reader.json(f"{root.rstrip('/')}/{glob}" if glob else root)
    return df if CORRUPT in df.columns else df.withColumn(CORRUPT, F.lit(None).cast("string"))


def day_predicate(day: dt.date) -> Column:
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def for_day(df: DataFrame, day: dt.date) -> DataFrame:
    """Only the lines staged on ``day``."""
    return df.where(day_predicate(day))


def for_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Only the lines staged from ``first`` to ``last`` inclusive.

    Written as a list of (year, month, day) triples, so partition pruning
    applies on a folder archive.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    if not days:
        return df.limit(0)
    cond = day_predicate(days[0])
    for d in days[1:]:
        cond = cond | day_predicate(d)
    return df.where(cond)


def with_stage_date(df: DataFrame) -> DataFrame:
    return df.withColumn("stage_date", date_of_parts(F.col("year"), F.col("month"), F.col("day")))


def land_staged(df: DataFrame, root: str) -> None:
    """Write ``line, year, month, day`` rows as text files in the staging layout."""
    (df.select("line", "year", "month", "day")
     .repartition("year", "month", "day")
     .write.mode("overwrite").partitionBy("year", "month", "day").text(root))
