"""Compaction of the speed view while the stream goes on."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kassa.plans import streams
from kassa.streaming import compaction, replay
from kassa.streaming import speed as sp
from tests.oracle import spark_rows


def test_days_are_merged_once_and_the_stream_can_go_on(spark, scratch, monkeypatch):
    def arrive(i, *times):
        """Made-up receipts of 1.00 that arrive at the given times and are read as one micro-batch."""
        payload = bytearray(json.dumps({"id": "r", "docType": 0, "createDate": "2021-06-20", "sum": 100, "vatAmounts": []}).encode())
        rows = [(None, payload, "checks", 0, 10 * i + n, dt.datetime.fromisoformat(f"2021-06-{t}"), 0) for n, t in enumerate(times)]
        replay.write_slice(spark.createDataFrame(rows, streams.replay.TOPIC), f"{scratch}/source/slice-{i}")
        replay.await_all(sp.run_speed(replay.file_stream(spark, f"{scratch}/source"), f"{scratch}/view", f"{scratch}/checkpoint", trigger="availableNow"))

    def per_day():
        found = view.read().groupBy("window_date").agg(F.sum("sum").alias("sum"), F.count_distinct("file").alias("files"))
        return {r["window_date"].day: (int(r["sum"]), r["files"]) for r in found.collect()}

    view = compaction.CompactedView(spark, f"{scratch}/view", f"{scratch}/merged")
    arrive(0, "20 10:00", "20 11:00")
    arrive(1, "20 12:00", "20 13:00")
    arrive(2, "21 10:00", "21 11:00")
    old = view.read()
    before = per_day()
    assert before[20][0] == 4 and before[20][1] > 1 and before[21][0] == 1

    # A run that breaks off before it is listed changes nothing.
    with monkeypatch.context() as patch:
        patch.setattr(view.merged, "_enter", lambda *entry: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            view.compact()
    assert per_day() == before

    assert view.compact() == [dt.date(2021, 6, 20)] and view.compact() == []
    assert per_day() == {20: (4, 1), 21: before[21]} and old.count() == 5
    assert view.replaced_files().count() == before[20][1]
    arrive(3, "22 10:00", "22 11:00")
    assert view.compact() == [dt.date(2021, 6, 21)]
    assert per_day() == {20: (4, 1), 21: (2, 1), 22: (1, 1)}


def test_compacted_view_has_the_speed_views_rows(spark, tiny):
    found = streams.speed_view_compaction(spark, tiny)
    day = F.to_date(F.col("window.start")).alias("window_date")
    want = streams.speed_job(spark, tiny).groupBy(day).agg(F.count(F.lit(1)), F.sum("sum"), F.sum("vatSum"))
    assert spark_rows(found.drop("files")) == spark_rows(want)
    *finished, _ = found.orderBy("window_date").collect()
    assert finished and {r["files"] for r in finished} == {1}
