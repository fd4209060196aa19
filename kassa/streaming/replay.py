"""Replaying a topic table as a file stream, and reading a streaming sink's output.

A topic kept as a table (Kafka's columns) can be replayed into any streaming
job: ``replay_slices`` writes it as a sequence of Parquet folders that a file
stream reads one per micro-batch, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.schemas import TOPIC


def write_slice(records: DataFrame, folder: str) -> None:
    """Write one slice of topic records as its own folder of Parquet files."""
    records.select(*[f.name for f in TOPIC.fields]).write.mode("overwrite").parquet(folder)


def time_slices(topic: DataFrame, cutoffs: list) -> list[DataFrame]:
    """Split topic records at the given timestamps: [..c0), [c0..c1), ..., [cn..)."""
    bounds = [None, *cutoffs, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("timestamp") < F.lit(hi))
        out.append(topic.where(cond))
    return out


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records from the slice folders under ``source``, oldest files first."""
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source}/*")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err

