import datetime as dt

from pyspark.sql import functions as F

from kassa.plans import streams
from kassa.sources.tables import read_table
from kassa.streaming import archive
from kassa.streaming import speed as sp


def closed_windows(spark, root):
    kept = sp.kept_revenue(read_table(spark, root, "receipt_topic"))
    latest = kept.agg(F.max("ts")).first()[0]
    return (kept.groupBy(F.window("ts", "2 minutes").alias("window"), "docType", "createDate")
            .agg(F.sum("sum").cast("decimal(28,2)").alias("sum"), F.sum("vatSum").cast("decimal(28,2)").alias("vatSum"))
            .where(F.col("window.end") <= F.lit(latest - dt.timedelta(minutes=2))))


def same(a, b):
    """Equal as multisets of rows, compared after collecting (the test inputs are small)."""
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def test_speed_job_emits_closed_windows(spark, tiny):
    want = closed_windows(spark, tiny)
    assert same(streams.speed_job(spark, tiny), want)


def test_restart_equals_one_run(spark, tiny):
    assert same(streams.stream_restart(spark, tiny), closed_windows(spark, tiny))


def test_quarantine_partitions_the_topic(spark, tiny):
    from kassa.plans import feed
    q = streams.stream_rejects_sink(spark, tiny)
    assert same(q.drop("arrival_date"), feed.rejected_receipts(spark, tiny))
    total = read_table(spark, tiny, "receipt_topic").count()
    assert q.count() + feed.parse_revenue(spark, tiny).count() == total


def test_archive_keeps_every_payload(spark, tiny):
    a = streams.raw_archive(spark, tiny)
    t = read_table(spark, tiny, "receipt_topic").where(F.col("value").isNotNull())
    assert a.count() == t.count()
    assert a.where(F.col("line").contains("\n")).count() == 0


def test_archived_lines_are_found_by_their_digest(spark):
    lines = spark.createDataFrame([("a", 2021, 6, 1), ("a", 2021, 6, 1), ("a", 2021, 6, 2), ("", 2021, 6, 2)], "line string, year int, month int, day int")
    sent = [(0, 0, "a", 1), (1, 5, "a", 1), (0, 1, "a", 2), (0, 2, "", 2), (0, 3, "lost", 2)]
    manifest = (spark.createDataFrame([(p, o, line, 2021, 6, day) for p, o, line, day in sent], "partition int, offset long, line string, year int, month int, day int")
                .withColumn("digest", archive.line_digest(F.col("line"))).drop("line"))
    found = archive.archived_messages(lines, manifest).select("partition", "offset", "line", "day").collect()
    assert sorted(map(tuple, found)) == sorted(sent[:4])


def chain_brute_force(rows):
    """Per id: count the earliest copy, then each copy at least an hour after the last counted one."""
    by_id = {}
    for r in sorted(rows, key=lambda r: (r.ts, r.partition, r.offset)):
        by_id.setdefault(r.id, []).append(r)
    out = []
    for copies in by_id.values():
        last = None
        for r in copies:
            if last is None or r.ts >= last + dt.timedelta(hours=1):
                out.append(r)
                last = r.ts
    return out


def test_dedup_stream_counts_resends_once_per_hour(spark, tiny):
    kept = sp.kept_revenue(read_table(spark, tiny, "receipt_topic")).where(F.col("id").isNotNull())
    cols = ["id", "partition", "offset", "ts", "docType", "createDate", "sum", "vatSum"]
    counted = spark.createDataFrame(chain_brute_force(kept.select(*cols).collect()), kept.select(*cols).schema)
    latest = counted.agg(F.max("ts")).first()[0]
    want = (counted.groupBy(F.window("ts", "2 minutes").alias("window"), "docType", "createDate")
            .agg(F.sum("sum").cast("decimal(28,2)").alias("sum"), F.sum("vatSum").cast("decimal(28,2)").alias("vatSum"))
            .where(F.col("window.end") <= F.lit(latest - dt.timedelta(minutes=2))))
    assert same(streams.stream_dedup_revenue(spark, tiny), want)


def test_dedup_rule_on_made_up_copies_over_restarts(spark, scratch):
    from kassa.streaming import dedup
    base = dt.datetime(2021, 6, 20, 10, 0, 0)
    # Made-up copies of one receipt: at 0, 30 and 59 minutes (dropped), 61 minutes (counted again), 100 (dropped), 121 (counted).
    rows = [("r", 0, i, base + dt.timedelta(minutes=m), 0, dt.date(2021, 6, 20), None, None)
            for i, m in enumerate([0, 30, 59, 61, 100, 121])]
    schema = "id string, partition int, offset bigint, ts timestamp, docType int, createDate date, " \
             "sum decimal(18,2), vatSum decimal(18,2)"
    for name, cuts in (("once", [rows]), ("in parts", [rows[:2], rows[2:4], rows[4:5], rows[5:]])):
        for i, part in enumerate(cuts):
            spark.createDataFrame(part, schema).write.parquet(f"{scratch}/{name}/in/part={i}")
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/{name}/in/*")
            dedup.run_dedup(stream, f"{scratch}/{name}/counted", f"{scratch}/{name}/checkpoint", "availableNow").awaitTermination()
        assert sorted(r.offset for r in dedup.counted_messages(spark, f"{scratch}/{name}/counted").collect()) == [0, 3, 5]


def closed(df, end_col, latest):
    return df.where(F.col(end_col) <= F.lit(latest - dt.timedelta(minutes=2)))


def test_box_activity_streams_match_batch(spark, tiny):
    from kassa.streaming import activity
    msgs = activity.box_messages(read_table(spark, tiny, "receipt_topic"))
    latest = msgs.agg(F.max("ts")).first()[0]
    counts = (msgs.groupBy(F.window("ts", "2 minutes").alias("window"), "cashBoxTaxNumber")
              .agg(F.count(F.lit(1)).alias("messages"), F.count_if("valid").alias("valid")))
    assert same(streams.stream_box_counts(spark, tiny), closed(counts, "window.end", latest))
    sessions = (msgs.groupBy("cashBoxTaxNumber", F.session_window("ts", "10 minutes").alias("s"))
                .agg(F.count(F.lit(1)).alias("messages"))
                .select("cashBoxTaxNumber", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "messages"))
    assert same(streams.stream_box_sessions(spark, tiny), closed(sessions, "session_end", latest))


def test_sessions_brute_force(spark, tiny):
    from kassa.streaming import activity
    rows = activity.box_messages(read_table(spark, tiny, "receipt_topic")).select("cashBoxTaxNumber", "ts").collect()
    latest = max(r.ts for r in rows)
    gap = dt.timedelta(minutes=10)
    want = []
    by_box = {}
    for r in sorted(rows, key=lambda r: r.ts):
        by_box.setdefault(r.cashBoxTaxNumber, []).append(r.ts)
    for box, ts in by_box.items():
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                want.append((box, start, last + gap, n))
                start, last, n = t, t, 1
        want.append((box, start, last + gap, n))
    want = sorted(w for w in want if w[2] <= latest - dt.timedelta(minutes=2))
    got = sorted(tuple(r) for r in streams.stream_box_sessions(spark, tiny).collect())
    assert got == want


def test_sliding_windows_match_batch(spark, tiny):
    kept = sp.kept_revenue(read_table(spark, tiny, "receipt_topic"))
    latest = kept.agg(F.max("ts")).first()[0]
    want = (kept.groupBy(F.window("ts", "10 minutes", "2 minutes").alias("window"), "docType")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("sum").cast("decimal(28,2)").alias("sum"),
                 F.sum("vatSum").cast("decimal(28,2)").alias("vatSum")))
    assert same(streams.stream_sliding_revenue(spark, tiny), closed(want, "window.end", latest))


def test_time_stamp_marks_every_kept_row(spark, tiny):
    rows = streams.stream_time_stamp(spark, tiny)
    kept = sp.kept_revenue(read_table(spark, tiny, "receipt_topic")).count()
    assert rows.count() == kept and rows.where(F.col("read_at").isNull()).count() == 0


def test_cutting_the_topic_by_offset_shuffles_no_messages(spark):
    topic = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(4 + 2 * p)], "partition int, offset long")
    first, second = streams.offset_slices(topic, 2)
    plan = first._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.partition, r.offset) for r in first.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]
    assert sorted((r.partition, r.offset) for r in second.collect()) == [(0, 2), (0, 3), (1, 3), (1, 4), (1, 5)]


def test_rows_of_closed_windows_are_dropped(spark, tiny):
    """Replays the slices by hand: a row is late once its window ended two minutes before the latest kept row so far."""
    rows = sp.kept_revenue(read_table(spark, tiny, "receipt_topic")).select(
        "partition", "offset", "ts", "docType", "createDate", "sum", "vatSum", F.window("ts", "2 minutes").alias("w")).collect()
    top = dict(read_table(spark, tiny, "receipt_topic").groupBy("partition").agg(F.max("offset")).collect())
    sums, mark, dropped = {}, None, 0
    for i in range(8):
        part = [r for r in rows if r.offset * 8 // (top[r.partition] + 1) == i]
        for r in part:
            if mark is None or r.w.end > mark:
                key = (r.w.start, r.docType, r.createDate)
                total = sums.setdefault(key, [0, 0, r.w.end])
                total[0] += r["sum"]
                total[1] += r.vatSum
            else:
                dropped += 1
        mark = max([r.ts - dt.timedelta(minutes=2) for r in part] + [mark] * (mark is not None))
    want = {key: (total, vat) for key, (total, vat, end) in sums.items() if end <= mark}
    got = {(r.window.start, r.docType, r.createDate): (r["sum"], r.vatSum) for r in streams.stream_late_data(spark, tiny).collect()}
    assert dropped and got == want


def message(id_, amount, date="2021-06-20", doc=0):
    """A made-up receipt with one VAT entry."""
    return (f'{{"id":"{id_}","docType":{doc},"createDate":"{date}","sum":{amount},'
            f'"vatAmounts":[{{"vatPercent":1800,"vatSum":{amount}}}]}}')


def test_live_revenue_counts_resends_once_over_restarts(spark, scratch):
    from kassa.schemas import TOPIC
    from kassa.streaming import live, replay
    at = dt.datetime(2021, 6, 20, 10)
    # Made-up deliveries: a copy hours later, a late receipt of an older day, a reject, and nothing new at the end.
    deliveries = [[message("a", 1000), message("b", 250, doc=3)], [message("a", 1000), message("c", 500), "{broken"],
                  [message("d", 100, "2021-06-18")], [message("c", 500)]]
    expected = [{(0, 20): (1, 10), (3, 20): (1, 2.5)}, {(0, 20): (2, 15), (3, 20): (1, 2.5)},
                {(0, 20): (2, 15), (3, 20): (1, 2.5), (0, 18): (1, 1)}]
    for i, texts in enumerate(deliveries):
        rows = [(None, bytearray(t.encode()), "checks", 0, 10 * i + j, at + dt.timedelta(hours=(5 * i) % 7), 0)
                for j, t in enumerate(texts)]
        replay.write_slice(spark.createDataFrame(rows, TOPIC), f"{scratch}/in/slice-{i}")
        replay.await_all(live.run_live_revenue(replay.file_stream(spark, f"{scratch}/in"), f"{scratch}/table",
                                               f"{scratch}/checkpoint", f"{scratch}/rejects", trigger="availableNow"))
        got = {(r.docType, r.createDate.day): (r.receipts, float(r["sum"]))
               for r in live.current_revenue(spark, f"{scratch}/table").collect()}
        assert got == expected[min(i, 2)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["malformed"]
    # However many micro-batches there were, two snapshots are left.
    assert spark.read.parquet(f"{scratch}/table").select("batch").distinct().count() == 2


def test_full_run_serves_every_published_document_before_the_cutoff(spark, tiny):
    from kassa.plans import publish, serving
    cutoff = serving.DEFAULT_CUTOFF.date().isoformat()
    want = (publish.mixed_receipts(spark, tiny).where(F.col("createDate") < cutoff).groupBy("docType", "createDate")
            .agg((F.sum("sum") / 100).cast("decimal(28,2)").alias("sum")).collect())
    got = serving.lambda_full_run(spark, tiny).where(F.col("createDate") < cutoff).collect()
    assert want and {(r.docType, str(r.createDate), r["sum"]) for r in got} == {tuple(r) for r in want}


def test_a_topic_in_a_folder_is_read_whole(spark, tiny, scratch):
    from kassa.sources.topic import read_topic_files
    topic = spark.read.parquet(f"{tiny}/receipt_topic.parquet")
    topic.repartition(3).write.parquet(f"{scratch}/receipt_topic.parquet")
    query = (read_topic_files(spark, scratch).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
             .trigger(availableNow=True).start(f"{scratch}/copy"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/copy").count() == topic.count()
