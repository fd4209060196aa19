"""Views that are stored, replaced and corrected over several runs."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.plans import incremental, nightly, packed, staged, streams
from kassa.sources.staging import land_staged, staged_days
from kassa.sources.tables import read_table
from kassa.sources.topic import read_topic_files
from kassa.streaming import late, replay
from kassa.streaming import speed as sp
from tests.oracle import spark_rows

DAY = dt.date(2021, 6, 20)


def line(id_, amount, day="2021-06-20", doc_type=0):
    """A made-up receipt line without VAT."""
    return json.dumps({"id": id_, "docType": doc_type, "createDate": day, "sum": amount, "vatAmounts": []})


def staged_lines(spark, rows):
    return spark.createDataFrame([(text, 2021, 6, day) for text, day in rows], "line string, year int, month int, day int")


def failing(df):
    """The same lines, but reading them fails."""
    return df.withColumn("line", F.when(F.raise_error(F.lit("broken disk")).isNull(), F.col("line")))


def test_a_failed_run_leaves_the_views_before_readable(spark, scratch):
    lines = staged_lines(spark, [(line("a", 100), 20), (line("b", 250), 20), ("junk", 20), (line("c", 70), 21)])
    views = nightly.BatchViews(spark, f"{scratch}/nightly")
    assert views.read().count() == 0 and views.ledger().count() == 0
    views.write(lines, [DAY])
    want = [(DAY, 0, DAY, Decimal("3.50"), Decimal("0.00"))]
    assert [tuple(r) for r in views.read().collect()] == want
    with pytest.raises(Exception, match="broken disk"):
        views.write(failing(lines), [DAY, DAY + dt.timedelta(days=1)])
    assert [tuple(r) for r in views.read().collect()] == want and views.ledger().count() == 1
    views.write(lines.where("line not like '%250%'"), [DAY])
    assert [r["sum"] for r in views.read().collect()] == [Decimal("1.00")]


def test_missed_and_failed_nights_are_made_up_for_once(spark, scratch):
    land_staged(staged_lines(spark, [(line("a", 100), 20), (line("b", 100), 21), ("junk", 22), (line("d", 100), 23)]), f"{scratch}/staged")
    days = staged_days(spark, f"{scratch}/staged")
    assert days == [DAY + dt.timedelta(days=i) for i in range(4)]
    views = nightly.BatchViews(spark, f"{scratch}/nightly")
    run = lambda until, **options: nightly.run_nightly(spark, f"{scratch}/staged", views, until, **options)
    assert run(days[1]) == days[:1]
    assert run(days[3], leave_out=[days[1]]) == [days[2]]
    assert run(days[3]) == [days[1]] and run(days[3]) == []
    assert sorted(r["stage_date"] for r in views.read().collect()) == days[:2]
    assert sorted(r["stage_date"] for r in views.ledger().collect()) == days[:3]
    window = lambda day: (dt.datetime(2021, 6, day, 0, 0), dt.datetime(2021, 6, day, 0, 2))
    speed = spark.createDataFrame([(window(20), 0, DAY, Decimal(50), Decimal(0)), (window(23), 0, DAY, Decimal(7), Decimal(0))],
                                  f"{sp.WINDOW_KEYS}, sum decimal(28,2), vatSum decimal(28,2)")
    assert [r["sum"] for r in nightly.served_revenue(views, speed).collect()] == [Decimal("9.00")]


def test_loads_take_back_later_copies_and_add_up_to_the_daily_revenue(spark, scratch, tiny):
    # Made-up copies that differ: the earliest staged day loaded so far counts.
    lines = staged_lines(spark, [(line("a", 100), 20), (line("a", 300), 21), (line("a", 900, "2021-06-21"), 22), (line("b", 50), 21)])
    day = lambda d: dt.date(2021, 6, d)
    seen = []
    for d in (21, 22, 20, 21):
        incremental.load_day(spark, lines, scratch, day(d))
        seen.append(sorted((r["docType"], str(r["sum"])) for r in incremental.stored_revenue(spark, scratch).collect()))
    assert seen == [[(0, "3.50")], [(0, "3.50")], [(0, "1.50")], [(0, "1.50")]]
    changes = incremental.incremental_revenue_load(spark, tiny, order=[day(25), day(19)])
    total = changes.groupBy("docType", "createDate").agg(F.sum("sum").alias("sum"), F.sum("vatSum").alias("vatSum"))
    assert spark_rows(total) == spark_rows(staged.daily_revenue(spark, tiny))


def test_late_messages_are_kept_and_corrected_windows_do_not_depend_on_the_micro_batches(spark, scratch, tiny):
    speed = spark_rows(streams.speed_job(spark, tiny))
    once, several = (streams.late_window_corrections(spark, tiny, slices) for slices in (1, 5))
    assert spark_rows(once.drop("late_sum")) == speed == spark_rows(several.drop("late_sum"))
    assert once.where("late_sum <> 0").count() == 0 < several.where("late_sum <> 0").count()


def test_every_kept_message_is_either_on_time_or_late(spark, scratch):
    times = ["00:01", "00:09", "00:02", "00:08", "00:20"]
    for i, time in enumerate(times):
        record = spark.createDataFrame([(None, bytearray(line(f"r{i}", 100).encode()), "checks", 0, i, dt.datetime.fromisoformat(f"2021-06-20 {time}"), 0)],
                                       "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        replay.write_slice(record, f"{scratch}/source/slice-{i}")
        replay.await_all([late.run_corrected(replay.file_stream(spark, f"{scratch}/source"), f"{scratch}/out", f"{scratch}/checkpoint", "availableNow")])
    assert [(r["partition"], r["offset"]) for r in late.late_messages(spark, f"{scratch}/out").collect()] == [(0, 2)]
    windows = late.corrected_windows(spark, f"{scratch}/out").orderBy("window").collect()
    assert [(r["window"]["start"].minute, str(r["sum"]), str(r["late_sum"])) for r in windows] == [
        (0, "1.00", "0.00"), (2, "1.00", "1.00"), (8, "2.00", "0.00")]


def test_open_windows_and_written_ones_add_up_and_the_job_can_go_on(spark, scratch, tiny):
    topic = lambda: read_topic_files(spark, tiny)
    run = lambda: replay.await_all(sp.run_speed(topic(), f"{scratch}/view", f"{scratch}/checkpoint", trigger="availableNow"))
    assert sp.open_windows(spark, f"{scratch}/checkpoint").count() == 0
    run()
    both = spark.read.parquet(f"{scratch}/view").select(*streams.VIEW_COLUMNS).union(sp.open_windows(spark, f"{scratch}/checkpoint"))
    total = lambda df: spark_rows(df.groupBy("docType", "createDate").agg(F.sum("sum"), F.sum("vatSum")))
    assert total(both) == total(sp.kept_revenue(read_table(spark, tiny, "receipt_topic")))
    run()
    assert total(both) == total(spark.read.parquet(f"{scratch}/view").select(*streams.VIEW_COLUMNS).union(
        sp.open_windows(spark, f"{scratch}/checkpoint")))


def test_bucket_stats_of_a_small_corpus(spark):
    rows = [(1, [10, 6]), (2, [17]), (3, [32]), (4, []), (5, [33]), (6, [3, None]), (7, [-1, 5]), (8, None), (9, [16])]
    lengths, seen = packed.sequence_lengths(spark.createDataFrame(rows, "seqId long, docTokens array<int>"), 32)
    found = packed.bucket_stats(lengths, [1, 2], 32, 64).orderBy("bucket_count", "bucket").collect()
    assert [tuple(r) for r in found] == [(1, 1, 32, 4, 81, 47, 81 / 128, 2), (2, 1, 16, 2, 32, 0, 1.0, 1), (2, 2, 32, 2, 49, 15, 49 / 64, 1)]
    assert seen.get["faulty"] == 5
