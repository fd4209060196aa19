"""Publishing in several runs: dates of documents, and rejected messages after repair."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from kassa.operators.repair import repair_payload
from kassa.plans import daily_publish, feed, publish, recovery
from kassa.sources.outbox import Outbox
from tests.oracle import spark_rows

INTEGERS = {"docType", "sum"}
RECEIPT = {"id": "r1", "docType": 0, "createDate": "2021-06-20", "sum": 500, "cashier": "O'Neil", "vatAmounts": [{"vatPercent": 1800, "vatSum": 500}]}


def as_integer(value):
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return int(value)
    return int(value) if isinstance(value, float) and value.is_integer() else value


def plainly_repaired(payload):
    """The same repairs in plain Python; None for what isn't one JSON object."""
    if payload is None:
        return None
    if '"' not in payload:
        payload = payload.replace("'", '"')
    try:
        receipt = json.loads(payload)
    except ValueError:
        return None
    if isinstance(receipt, list) and len(receipt) == 1:
        receipt = receipt[0]
    if not isinstance(receipt, dict):
        return None
    for name in INTEGERS & set(receipt):
        receipt[name] = as_integer(receipt[name])
    if isinstance(receipt.get("createDate"), str):
        day = receipt["createDate"].split("T")[0]
        receipt["createDate"] = re.sub(r"^(\d{4})-(\d\d?)-(\d\d?)$", lambda m: f"{m[1]}-{m[2]:0>2}-{m[3]:0>2}", day)
    if isinstance(receipt.get("vatAmounts"), list):
        receipt["vatAmounts"] = [{k: as_integer(v) if k in ("vatPercent", "vatSum") else v for k, v in entry.items()}
                                 if isinstance(entry, dict) else entry for entry in receipt["vatAmounts"]]
    return receipt


def made_up_payloads():
    """Receipts with one invented fault each, repairable or not."""
    changed = lambda **fields: json.dumps(RECEIPT | fields, ensure_ascii=False)
    plain = {k: v for k, v in RECEIPT.items() if k != "cashier"}
    return [
        json.dumps(plain).replace('"', "'"), json.dumps(RECEIPT).replace('"', "'"), f"[{changed()}]", f" [ {changed()} ]\n",
        f"[{changed()},{changed()}]", f"[[{changed()}]]", f"[{changed()}]]", "[]", "{}", "", None, "7", changed()[:60], changed() + changed(),
        changed(docType="3"), changed(sum="-42"), changed(sum=42.0), changed(sum=-42.0), changed(sum=42.5), changed(sum="42.0"), changed(sum="4 2"), changed(sum=True),
        changed(sum=None), changed(sum="99999999999999999999"), changed(sum=""), changed(sum=[1]),
        changed(createDate="2021-06-20T10:11:12"), changed(createDate="2021-6-2"), changed(createDate="2021-6-2T1"), changed(createDate="2021-02-30T00"),
        changed(createDate="21-6-2"), changed(createDate=20210620), changed(createDate=None),
        changed(vatAmounts=[{"vatPercent": "1800", "vatSum": 5.0}]), changed(vatAmounts=[None]), changed(vatAmounts=["5"]), changed(vatAmounts=[]),
        changed(vatAmounts={"vatPercent": "1800", "vatSum": 5}), changed(vatAmounts=[{"vatPercent": "1800"}], cashier="ə\n'\"", extra={"sum": "5"}),
    ]


def test_repairs_equal_plain_python(spark):
    payloads = made_up_payloads()
    found = [r[0] for r in spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
             .repartition(3).orderBy("i").select(repair_payload(F.col("payload"))).collect()]
    for payload, repaired in zip(payloads, found):
        want = plainly_repaired(payload)
        # Text beyond 64 bits stays text.
        if want and want.get("sum") == 99999999999999999999:
            want["sum"] = str(want["sum"])
        assert (json.loads(repaired) if repaired else None) == want, payload


def test_recovered_messages_are_published_once_and_the_rest_is_kept(spark, scratch):
    payloads = made_up_payloads()
    topic = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset long, payload string").withColumn("reason", F.lit("malformed"))
    outbox = Outbox(spark, scratch)
    recovery.recover(outbox, topic.where("offset < 20"))
    recovery.recover(outbox, topic)
    recovery.recover(outbox, topic)
    rows = {r["offset"]: (r["docType"], str(r["createDate"]), str(r["sum"]), str(r["vatSum"])) for r in recovery.recovered(outbox).collect()}
    assert recovery.recovered(outbox).count() == len(rows)
    assert rows[0] == (0, "2021-06-20", "5.00", "90.00") and rows[14][0] == 3 and rows[15][2] == "-0.42" and rows[27][1] == "2021-06-02"
    beyond = recovery.quarantined(outbox)
    assert sorted([*rows, *(r["offset"] for r in beyond.collect())]) == list(range(len(payloads)))
    assert {r["payload"] for r in beyond.collect()} <= set(payloads) and {r["reason"] for r in beyond.collect()} == {"malformed"}


def test_recovery_of_the_topic_equals_plain_repairs(spark, tiny):
    rejects = feed.rejected_receipts(spark, tiny)
    rows = [(r["partition"], r["offset"], json.dumps(plainly_repaired(r["payload"]))) for r in rejects.collect()]
    repaired = spark.createDataFrame(rows, "partition int, offset long, payload string")
    want = feed.rv.classify(repaired).where("reason is null").select("partition", "offset", *feed.rv.REVENUE_COLUMNS)
    assert spark_rows(recovery.reject_recovery(spark, tiny)) == spark_rows(want) != []


def documents(spark, rows):
    """Made-up sales, one line each unless ``lines`` says otherwise: (id, box, day, lines)."""
    headers = spark.createDataFrame([(i, 0, box, dt.datetime(2021, 6, day, 12), None) for i, box, day, _ in rows],
                                    "id string, docType int, cashBoxTaxNumber string, createdAt timestamp, sum long")
    lines = spark.createDataFrame([(f"{i}-{n}", i, n, 1, 100, 0, None, "code", 1800) for i, _, _, count in rows for n in range(count)],
                                  "lineId string, id string, lineNo int, itemQuantity int, itemPrice long, itemCodeType int, itemSum long, itemCode string, itemVatPercent int")
    return headers, lines


def test_numbers_go_on_and_a_broken_or_repeated_run_uses_none(spark, scratch, tiny):
    boxes, vat = (spark.read.parquet(f"{tiny}/{t}.parquet").limit(0) for t in ("cash_boxes", "rollback_vat"))
    outbox = Outbox(spark, scratch)
    run = lambda day, rows, change=lambda df: df: daily_publish.publish_date(outbox, dt.date(2021, 6, day), *map(change, documents(spark, rows)), vat, boxes)
    assert run(20, [("a", "x", 20, 2), ("a", "x", 20, 0), ("b", "y", 20, 1), ("empty", "x", 20, 0)])
    with pytest.raises(Exception, match="broken disk"):
        run(21, [("c", "y", 21, 1)], lambda df: df.withColumn("id", F.when(F.raise_error(F.lit("broken disk")).isNull(), F.col("id"))))
    assert run(21, [("c", "y", 21, 1)]) and not run(21, [("c", "y", 21, 1)])
    assert run(23, [("d", "x", 23, 2), ("e", "x", 23, 1), ("f", "z", 23, 1)])
    sent = {r["id"]: json.loads(r["value"]) for r in outbox.read("messages", daily_publish.MESSAGES).collect()}
    assert {i: (m["docNumber"], [item["itemNumber"] for item in m["items"]]) for i, m in sent.items()} == {
        "a": (0, [0, 1]), "b": (0, [0]), "c": (1, [1]), "d": (1, [2, 3]), "e": (2, [4]), "f": (0, [0])}


def test_daily_runs_publish_what_one_run_would(spark, tiny):
    daily = daily_publish.incremental_publish(spark, tiny).collect()
    once = publish.publish_job(spark, tiny).collect()
    as_dict = lambda rows: {r["id"]: (r["docType"], r["docNumber"], json.loads(r["value"])) for r in rows}
    assert as_dict(daily) == as_dict(once) and len(daily) == len(once)


def test_runs_are_delivered_in_order_and_repeated_only_if_they_broke_off(spark, scratch):
    outbox, got = Outbox(spark, scratch), []
    for text in ("one", "two"):
        outbox.add(text, messages=spark.createDataFrame([(None, bytearray(text.encode()), "checks")], "key binary, value binary, topic string"))

    def deliver(records, broken=False):
        got.extend(bytes(r["value"]).decode() for r in records.collect())
        if broken and got[-1] == "two":
            raise OSError("connection lost")

    with pytest.raises(OSError):
        outbox.send(lambda records: deliver(records, broken=True))
    outbox.send(deliver)
    outbox.send(deliver)
    assert got == ["one", "two", "two"]
