"""The project's Parquet tables, one file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "cash_boxes", "pos_headers", "pos_lines", "rollback_vat", "receipt_topic",
    "staged_receipts", "bestsellers", "film_stage_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def file_status(spark: SparkSession, path: str):
    """Whether ``path`` is there, in whichever file system Spark reads it from: its status, or an error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target)


def matches(spark: SparkSession, glob: str) -> list[str]:
    """Paths of the files and folders that match a glob."""
    target = spark._jvm.org.apache.hadoop.fs.Path(glob)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or ()]


def has_match(spark: SparkSession, glob: str) -> bool:
    """Whether any file or folder matches a glob."""
    return bool(matches(spark, glob))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
