"""Messages that are stored before they are sent, so that a publishing run that breaks off can be repeated.

A run writes its tables to folders of its own and then lists itself in the
ledger. Readers follow the ledger, so a run that broke off before that left
nothing behind, and one that is listed isn't made again. Sending comes
after: a second ledger names the runs that were delivered in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassa.sources.tables import has_match

LEDGER = "name string, run string, number bigint"


class Outbox:
    """Published tables, among them ``messages``, below the folder ``root``. One run may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _entries(self, ledger: str) -> DataFrame:
        if not has_match(self.spark, f"{self.root}/{ledger}/*.parquet"):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(f"{self.root}/{ledger}")

    def _enter(self, ledger: str, *entry) -> None:
        self.spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/{ledger}")

    def runs(self) -> DataFrame:
        """The complete runs: ``name``, folder ``run`` and ``number``, counted from 1."""
        return self._entries("runs")

    def add(self, name: str, **tables: DataFrame) -> None:
        """Store the tables of the run ``name``; they can be read once all of them are written."""
        run, number = uuid.uuid4().hex, self.runs().count() + 1
        for table, rows in tables.items():
            rows.write.parquet(f"{self.root}/{table}/run={run}")
        self._enter("runs", name, run, number)

    def read(self, table: str, schema: str) -> DataFrame:
        """The rows of a table from all complete runs, with the run's ``name`` and ``number``."""
        if not has_match(self.spark, f"{self.root}/{table}/*"):
            return self.spark.createDataFrame([], f"{schema}, name string, number bigint")
        return self.spark.read.schema(f"{schema}, run string").parquet(f"{self.root}/{table}").join(self.runs(), "run").drop("run")

    def folders(self, table: str) -> dict[str, str]:
        """Where each complete run, by name, has its part of a table."""
        return {r["name"]: f"{self.root}/{table}/run={r['run']}" for r in self.runs().collect()}

    def send(self, deliver: Callable[[DataFrame], None], schema: str = "key binary, value binary, topic string") -> None:
        """Hand the ``messages`` of each run not yet sent to ``deliver``, oldest run first.

        If a delivery breaks off, the next call repeats that run's messages unchanged: Kafka
        can't take back what it got, so receivers may see them twice, with the same receipt ids.
        """
        for entry in self.runs().join(self._entries("sent"), "number", "left_anti").orderBy("number").collect():
            deliver(self.read("messages", schema).where(f"number = {entry['number']}").select("key", "value", "topic"))
            self._enter("sent", entry["name"], entry["run"], entry["number"])
