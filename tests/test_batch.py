import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from kassa.sources.staging import read_staged_range, read_staged_text


def receipt(id_, doc_type=0, date="2021-06-05", total=100):
    return json.dumps({"id": id_, "docType": doc_type, "createDate": date, "sum": total,
                       "vatAmounts": [{"vatPercent": 1000, "vatSum": total}]})


def write_day(root, folder, lines):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    with open(os.path.join(root, folder, "part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_day_filter_prunes_partitions(spark, scratch):
    stage = os.path.join(scratch, "stage")
    write_day(stage, "year=2021/month=6/day=5", [receipt("a")])
    write_day(stage, "year=2021/month=6/day=7", [receipt("b")])
    staged = read_staged_text(spark, stage)
    from kassa.sources.staging import for_day
    plan = for_day(staged, dt.date(2021, 6, 5))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_range_reader_lists_only_requested_days(spark, scratch):
    from kassa.sources.staging import read_staged_range, staged_globs
    stage = os.path.join(scratch, "stage")
    # Made-up archive with padded and unpadded folder names.
    write_day(stage, "year=2021/month=6/day=5", [receipt("a")])
    write_day(stage, "year=2021/month=06/day=06", [receipt("b")])
    write_day(stage, "year=2021/month=6/day=30", [receipt("c")])
    write_day(stage, "year=2021/month=7/day=1", [receipt("d")])
    got = read_staged_range(spark, stage, dt.date(2021, 6, 5), dt.date(2021, 7, 1))
    assert sorted(json.loads(r.line)["id"] for r in got.collect()) == ["a", "b", "c", "d"]
    one = read_staged_range(spark, stage, dt.date(2021, 6, 6), dt.date(2021, 6, 6))
    assert [json.loads(r.line)["id"] for r in one.collect()] == ["b"]
    assert len(one.inputFiles()) == 1
    assert read_staged_range(spark, stage, dt.date(2022, 1, 1), dt.date(2022, 1, 2)).count() == 0
    assert staged_globs("/s", dt.date(2021, 6, 30), dt.date(2021, 7, 1)) == [
        "/s/year=2021/month={6,06}/day={30}", "/s/year=2021/month={7,07}/day={01,1}"]


def test_json_reader_agrees_with_column_decoding(spark, tiny, scratch):
    from kassa.functions.codec import decode_receipt
    from kassa.schemas import RECEIPT_FIELDS, RECEIPT
    from kassa.sources.staging import land_staged, read_receipts
    table = spark.read.parquet(os.path.join(tiny, "staged_receipts.parquet"))
    stage = os.path.join(scratch, "stage")
    land_staged(table, stage)
    scanned = read_receipts(spark, stage)
    assert scanned.columns[:len(RECEIPT_FIELDS)] == RECEIPT_FIELDS
    narrow = [f for f in RECEIPT_FIELDS if f != "items"]
    got = scanned.where(F.col("_corrupt_record").isNull()).select(*narrow, "year", "month", "day")
    decoded = table.where(F.trim("line") != "").select(decode_receipt(F.col("line")).alias("r"), "year", "month", "day")
    want = decoded.where("r.decodable").select(*[F.col("r")[n].alias(n) for n in narrow], "year", "month", "day")
    got_rows, want_rows = got.collect(), want.collect()
    assert len(got_rows) == len(want_rows) > 0
    assert sorted(map(str, got_rows)) == sorted(map(str, want_rows))


def test_a_range_may_start_before_the_archive_but_its_root_must_exist(spark, scratch):
    stage = os.path.join(scratch, "stage")
    write_day(stage, "year=2021/month=6/day=5", [receipt("a"), receipt("b")])
    assert read_staged_range(spark, stage, dt.date(2021, 6, 1), dt.date(2021, 7, 9)).count() == 2
    assert read_staged_range(spark, stage, dt.date(2020, 1, 1), dt.date(2020, 2, 9)).count() == 0
    with pytest.raises(Exception, match="does not exist|FileNotFound"):
        read_staged_range(spark, stage + "-typo", dt.date(2021, 6, 5), dt.date(2021, 6, 5))
