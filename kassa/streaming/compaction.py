"""Merging the speed view's many small files into few per finished day.

The stream goes on writing to its own folder, which is left as it is. Rows of
finished days are written again, as few files, to a folder beside it, and a
ledger names the days for which readers take those instead. A reader looks at
the ledger once, so it sees a day's old files or its new ones; a run that breaks
off was never listed and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources.outbox import Outbox
from kassa.streaming.speed import WINDOW_KEYS

WINDOWS = f"{WINDOW_KEYS}, sum decimal(28,2), vatSum decimal(28,2), window_date date"


class CompactedView:
    """The speed view in ``stream_root`` with its finished days merged below ``root``. One run may compact at a time."""

    def __init__(self, spark: SparkSession, stream_root: str, root: str):
        self.spark, self.stream_root, self.merged = spark, stream_root, Outbox(spark, root)

    def _stream_files(self, merged_days: list[dt.date], replaced: bool = False) -> DataFrame:
        """The stream's rows with their ``file`` and its ``size``, of the merged days if ``replaced``, else of all others."""
        written = self.spark.read.schema(WINDOWS).parquet(self.stream_root)
        inside = F.col("window_date").isin(merged_days)
        return written.where(inside if replaced else ~inside).select("*", F.col("_metadata.file_path").alias("file"),
                                                                     F.col("_metadata.file_size").alias("size"))

    def read(self) -> DataFrame:
        """The whole view: the speed view's columns, ``window_date`` and the ``file`` that holds the row."""
        folders = self.merged.folders("windows")
        rows = self._stream_files([dt.date.fromisoformat(day) for day in folders]).drop("size")
        if not folders:
            return rows
        merged = self.spark.read.schema(WINDOWS).parquet(*folders.values())
        return rows.unionByName(merged.select("*", F.col("_metadata.file_path").alias("file")))

    def compact(self, file_bytes: int = 128 << 20) -> list[dt.date]:
        """Merge each finished day into one file per started ``file_bytes``; returns the days merged.

        A day is finished once windows of a later day are written: the
        watermark has then passed all of its windows, so none can follow.
        """
        done = [dt.date.fromisoformat(day) for day in self.merged.folders("windows")]
        rows = self._stream_files(done)
        sizes = rows.select("window_date", "file", "size").distinct().groupBy("window_date").agg(F.sum("size").alias("size"))
        *finished, _ = sizes.orderBy("window_date").collect() or [None]
        for day, size in finished:
            self.merged.add(str(day), windows=rows.where(F.col("window_date") == day).drop("file", "size").repartition(-(-size // file_bytes)))
        return [day for day, _ in finished]

    def replaced_files(self) -> DataFrame:
        """The stream's files that new readers no longer use; they can be removed when older readers have ended."""
        done = [dt.date.fromisoformat(day) for day in self.merged.folders("windows")]
        return self._stream_files(done, replaced=True).select("file").distinct()
