import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.operators.revenue import parse_revenue, rejected_messages, valid_types
from kassa.schemas import TOPIC

# A sale made up for the test: two loaves and a pen. Only its VAT entry is a known worked example (40 at 36.69 % is 14.68).
SALE_OF_TWO = json.dumps({
    "id": "TEST-SALE-0001", "currency": "AZN", "docType": 0, "docNumber": 17, "cashBoxTaxNumber": "90000017",
    "createDate": "2021-06-21", "sum": 1180, "cashSum": 180, "cashlessSum": 1000,
    "items": [{"itemNumber": 5, "itemQuantity": 2, "itemPrice": 340, "itemCodeType": 0, "itemSum": 680,
               "itemCode": "LOAF0002", "itemVatPercent": 1000},
              {"itemNumber": 6, "itemQuantity": 1, "itemPrice": 500, "itemCodeType": 0, "itemSum": 500,
               "itemCode": "PEN00001", "itemVatPercent": 1800}],
    "vatAmounts": [{"vatPercent": 3669, "vatSum": 40}]}, indent=2)

BASE = {"id": "r1", "docType": 0, "createDate": "2021-06-23", "sum": 100,
        "vatAmounts": [{"vatPercent": 1000, "vatSum": 100}]}


def with_(**kw):
    d = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up payloads, each breaking one rule of a valid receipt.
PAYLOADS = [
    (None, "malformed"),
    ("", "malformed"),
    ('{"id":"r1","docType":0,"createDate":"2021-06-23","sum":4', "malformed"),
    (with_().replace('"', "'"), "malformed"),
    (with_() + " trailing text", "malformed"),
    (with_() + with_(), "malformed"),
    (with_() + "}", "malformed"),
    (with_() + " junk}", "malformed"),
    (with_() + "," + with_(), "malformed"),
    (with_(createDate=20210623), "malformed"),
    (with_(id=5), None),
    (with_() + "\n", None),
    ("[" + with_() + "]", "malformed"),
    (with_(sum=42.5), "malformed"),
    (with_(sum=True), "malformed"),
    (with_(sum="42"), "malformed"),
    (with_(sum=1).replace('"sum": 1', '"sum": 42.0'), "malformed"),
    (with_(sum=...), "missing_field"),
    (with_(docType=None), "missing_field"),
    (with_(vatAmounts=...), "missing_field"),
    (with_(createDate=None), "missing_field"),
    (with_(vatAmounts=[None]), "bad_vat"),
    (with_(vatAmounts=[{"vatSum": 4}]), "bad_vat"),
    (with_(createDate="2021-02-30"), "bad_date"),
    (with_(createDate="2021-6-3"), "bad_date"),
    (with_(createDate="2021-06-23T00:00:00"), "bad_date"),
    (with_(vatAmounts=[{"vatPercent": 4000, "vatSum": 9223372036854775807}]), "overflow"),
    (with_(sum=2147483648), None),
    (with_(extra_field="x"), None),
    (with_(items="not a list"), None),
    (with_(docType=-1), None),
    (with_(docType=7), None),
    (with_(id=...), None),
]


def topic_of(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "checks", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC).withColumn("timestamp", F.current_timestamp())


def test_pretty_printed_receipt(spark):
    row = parse_revenue(topic_of(spark, [SALE_OF_TWO])).first()
    assert row.docType == 0
    assert str(row.createDate) == "2021-06-21"
    assert row.sum == Decimal("11.80")
    assert row.vatSum == Decimal("14.68")


def test_exact_mode(spark):
    row = parse_revenue(topic_of(spark, [SALE_OF_TWO]), mode="exact").first()
    assert row.vatSum == Decimal("14.68")


@pytest.mark.parametrize("payload,reason", PAYLOADS)
def test_reasons(spark, payload, reason):
    t = topic_of(spark, [payload])
    rejects = rejected_messages(t).collect()
    valid = parse_revenue(t).collect()
    assert len(rejects) + len(valid) == 1
    if reason is None:
        assert not rejects
    else:
        assert rejects[0].reason == reason
        assert rejects[0].payload == payload


def test_speed_type_filter(spark):
    t = topic_of(spark, [with_(docType=-1), with_(docType=-5), with_(docType=7), with_(docType=3)])
    kept = sorted(r.docType for r in valid_types(parse_revenue(t)).collect())
    assert kept == [3, 7]


def test_repeats_each_count(spark):
    t = topic_of(spark, [with_(), with_()])
    assert parse_revenue(t).count() == 2


def test_a_numeric_id_is_malformed_where_ids_are_needed(spark):
    from kassa.operators.validation import classify
    rows = spark.createDataFrame([(with_(id=5),), (with_(id=None),), (with_(),)], "payload string")
    found = classify(rows, require_id=True).select("id", "reason").collect()
    assert [tuple(r) for r in found] == [(None, "malformed"), (None, "missing_field"), ("r1", None)]
