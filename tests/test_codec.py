from pyspark.sql import functions as F

from kassa.functions.codec import decode_receipt, encode_receipt
from kassa.operators.feed import decode_messages
from kassa.schemas import RECEIPT_FIELDS
from kassa.sources.tables import read_table


def test_encode_then_decode_is_identity(spark, tiny):
    d = decode_messages(read_table(spark, tiny, "receipt_topic")).where(F.col("decodable"))
    fields = d.select(*RECEIPT_FIELDS)
    again = fields.select(encode_receipt(RECEIPT_FIELDS).alias("v")).select(decode_receipt(F.col("v")).alias("r"))
    assert again.where(~F.col("r.decodable")).count() == 0
    back = again.select(*[F.col("r")[n].alias(n) for n in RECEIPT_FIELDS])
    assert fields.count() > 0
    assert fields.exceptAll(back).count() == 0 and back.exceptAll(fields).count() == 0


def test_rollback_encoding_omits_missing_fields(spark):
    df = spark.createDataFrame([("x", 4, 10, None)], "id string, docType int, sum bigint, cashSum bigint")
    v = df.select(encode_receipt(["id", "docType", "sum", "cashSum"])).first()[0]
    assert v == '{"id":"x","docType":4,"sum":10}'


def test_decode_flags(spark):
    # Made-up payloads: a wrongly typed docType, wrongly typed items, a top-level array, no payload.
    rows = [('{"id":"a","docType":"x","sum":5}',), ('{"id":"a","items":"bad","sum":5}',), ("[1]",), (None,)]
    r = spark.createDataFrame(rows, "p string").select(decode_receipt(F.col("p")).alias("r")).collect()
    assert [x.r.decodable for x in r] == [False, True, False, False]
    assert r[0].r.id == "a" and r[0].r.docType is None and r[0].r.sum == 5
    assert r[1].r.items is None and r[1].r.sum == 5


def _strict_json(text):
    import json

    def no_constants(name):
        raise ValueError(name)
    try:
        return json.loads(text, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None


def _int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(1 << (bits - 1)) <= v < (1 << (bits - 1))


def brute_force_decode(payload):
    """Python's json module with the receipt typing rules: (decodable, fields)."""
    from kassa.schemas import RECEIPT_FIELDS
    empty = (False, {n: None for n in RECEIPT_FIELDS})
    if not payload:
        return empty
    obj = _strict_json(payload)
    if not isinstance(obj, dict):
        return empty
    ok, out = True, {}
    ints = {"docType": 32, "docNumber": 64, "sum": 64, "cashSum": 64, "cashlessSum": 64}
    for name in RECEIPT_FIELDS:
        v = obj.get(name)
        if name in ints:
            if v is None or _int(v, ints[name]):
                out[name] = v
            else:
                out[name], ok = None, False
        elif name == "vatAmounts":
            good = v is None or (isinstance(v, list) and all(
                e is None or (isinstance(e, dict) and all(e.get(k) is None or _int(e.get(k), 64)
                                                          for k in ("vatPercent", "vatSum"))) for e in v))
            if good:
                out[name] = None if v is None else [None if e is None else (e.get("vatPercent"), e.get("vatSum"))
                                                    for e in v]
            else:
                out[name], ok = None, False
        elif name == "items":
            out[name] = None if not isinstance(v, list) else len(v)
        else:
            out[name] = v if v is None or isinstance(v, str) else "<non-string>"
    return ok, out


def test_decode_matches_python_json(spark, data_dir):
    import os
    from kassa.plans.feed import json_decode
    from kassa.schemas import RECEIPT_FIELDS
    for sub in ("sf0.001", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        payloads = {(r.partition, r.offset): (None if r.value is None else bytes(r.value).decode("utf-8"))
                    for r in read_table(spark, root, "receipt_topic").collect()}
        for r in json_decode(spark, root).collect():
            ok, want = brute_force_decode(payloads[(r.partition, r.offset)])
            assert r.decodable == ok, (sub, r.partition, r.offset)
            for name in RECEIPT_FIELDS:
                got = r[name]
                if name == "vatAmounts" and got is not None:
                    got = [None if e is None else (e.vatPercent, e.vatSum) for e in got]
                if name == "items" and got is not None:
                    got = len(got)
                if want[name] == "<non-string>":
                    continue
                assert got == want[name], (sub, r.partition, r.offset, name)


def test_items_with_a_wrongly_typed_field_are_null(spark):
    # Made-up payloads: a string item number, a null item, a list of numbers, a lone object.
    rows = [('{"id":"a","sum":5,"items":[{"itemNumber":"x","itemPrice":5}]}',),
            ('{"id":"a","sum":5,"items":[null,{"itemPrice":5}]}',),
            ('{"id":"a","sum":5,"items":[1,2]}',),
            ('{"id":"a","sum":5,"items":{"itemPrice":5}}',)]
    r = [x.r for x in spark.createDataFrame(rows, "p string").select(decode_receipt(F.col("p")).alias("r")).collect()]
    assert all(x.decodable for x in r)
    assert r[0]["items"] is None and r[2]["items"] is None and r[3]["items"] is None
    assert r[1]["items"][0] is None and r[1]["items"][1].itemPrice == 5


def test_vat_entries_with_a_wrongly_typed_field(spark):
    # Made-up payloads: a string rate in one entry; a null entry and an entry without a base (still typed).
    rows = [('{"id":"a","vatAmounts":[{"vatPercent":"1","vatSum":4}]}',),
            ('{"id":"a","vatAmounts":[null,{"vatPercent":1000}]}',)]
    r = [x.r for x in spark.createDataFrame(rows, "p string").select(decode_receipt(F.col("p")).alias("r")).collect()]
    assert r[0].decodable is False and r[0].vatAmounts is None and r[0].id == "a"
    assert r[1].decodable is True and r[1].vatAmounts[0] is None and r[1].vatAmounts[1].vatPercent == 1000


def test_topic_publish_round_trip(spark, tiny):
    from kassa.operators.validation import classify
    from kassa.plans import publish, staged
    records = publish.topic_publish(spark, tiny)
    assert records.where(F.col("key").isNotNull() | (F.col("topic") != "checks")).count() == 0
    decoded = classify(records.select("value"), "value", require_id=True)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    got = sorted(map(tuple, decoded.select("id", "docType", "createDate", "sum", "vatSum").collect()))
    want = sorted(map(tuple, staged.receipt_revenue(spark, tiny).select("id", "docType", "createDate", "sum", "vatSum").collect()))
    assert got == want
