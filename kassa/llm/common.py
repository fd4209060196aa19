"""Helpers shared by the corpus operators: stored intermediates, unique row keys, and dropping decided rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import work_dir


def text_bytes(text: Column) -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage with files that every executor can read, so a lost
    executor costs no recomputation, and gives the planner true table sizes.
    """
    path = f"{work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a unique ``bigint`` per row, and that column's name.

    The keys are written with the rows, so they stay the same whatever is recomputed later.
    """
    key = free_name(df, "row_key")
    return stored(spark, df.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``dropped``, with that column removed.

    ``dropped`` has one column named like the key. It is usually the smaller
    part, and Spark broadcasts it only if its measured size allows.
    """
    return df.join(dropped, key, "left_anti").drop(key)
