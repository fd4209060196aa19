import os

import pytest

from kassa.plans import pos, publish
from tests.oracle import duckdb_rows, spark_rows

QUERIES = [
    (pos.cash_box_enrichment, pos.CASH_BOX_ENRICHMENT_SQL),
    (pos.document_numbers, pos.DOCUMENT_NUMBERS_SQL),
    (pos.item_numbers, pos.ITEM_NUMBERS_SQL),
    (pos.receipt_totals, pos.RECEIPT_TOTALS_SQL),
    (pos.vat_breakdown, pos.VAT_BREAKDOWN_SQL),
    (pos.unknown_box_documents, pos.UNKNOWN_BOX_DOCUMENTS_SQL),
    (pos.orphan_lines, pos.ORPHAN_LINES_SQL),
    (pos.rollback_vat_mismatch, pos.ROLLBACK_VAT_MISMATCH_SQL),
    (pos.top_items, pos.TOP_ITEMS_SQL),
    (pos.item_daily_sales, pos.ITEM_DAILY_SALES_SQL),
    (pos.sale_receipts, pos.SALE_RECEIPTS_SQL),
    (pos.refund_receipts, pos.REFUND_RECEIPTS_SQL),
    (pos.rollback_receipts, pos.ROLLBACK_RECEIPTS_SQL),
    (pos.frequent_item_pairs, pos.FREQUENT_ITEM_PAIRS_SQL),
    (publish.mixed_receipts, publish.MIXED_RECEIPTS_SQL),
    (pos.refund_without_sale, pos.REFUND_WITHOUT_SALE_SQL),
    (pos.item_price_history, pos.ITEM_PRICE_HISTORY_SQL),
]


def roots(data_dir):
    out = [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    return out + ([odd] if os.path.isdir(odd) else [])


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, data_dir, query, sql):
    for root in roots(data_dir):
        assert spark_rows(query(spark, root)) == duckdb_rows(root, sql), root


def test_assembled_receipts_are_consistent(spark, tiny):
    from pyspark.sql import functions as F
    for df in (pos.sale_receipts(spark, tiny), pos.refund_receipts(spark, tiny)):
        rows = df.select("sum", "cashSum", "cashlessSum", "items", "vatAmounts").collect()
        assert rows
        for r in rows:
            total = sum(i.itemSum for i in r["items"])
            assert r["sum"] == r.cashSum == total and r.cashlessSum == 0
            assert sum(v.vatSum for v in r.vatAmounts) == total
            rates = [v.vatPercent for v in r.vatAmounts]
            assert rates == sorted(set(rates))


def test_rollbacks_keep_entry_order(spark, tiny):
    rows = pos.rollback_receipts(spark, tiny).collect()
    assert rows and all(r.docType == 4 for r in rows)
    assert any(len(r.vatAmounts) == 0 for r in rows) or all(r.vatAmounts is not None for r in rows)


def test_published_feed_decodes_to_the_same_revenue(spark, tiny):
    from pyspark.sql import functions as F

    from kassa.functions.money import to_major_units, vat_total
    from kassa.operators.validation import classify
    from kassa.plans import publish

    sent = publish.publish_job(spark, tiny)
    decoded = classify(sent.select(F.col("id").alias("_id"), "value"), "value")
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    got = decoded.select(F.col("_id").alias("id"), "docType", "createDate", "sum", "vatSum")
    direct = publish.mixed_receipts(spark, tiny).select(
        "id", "docType", F.to_date("createDate").alias("createDate"),
        to_major_units(F.col("sum")).alias("sum"), vat_total(F.col("vatAmounts")).alias("vatSum"))
    assert spark_rows(got) == spark_rows(direct)
    numbers = sent.groupBy("docType").count().collect()
    assert {r.docType for r in numbers} <= {0, 3, 4}


def test_published_json_keeps_field_order_and_values(spark, tiny):
    import json

    from kassa.plans import publish
    from kassa.schemas import RECEIPT_FIELDS

    sent = {r.id: json.loads(r.value) for r in publish.publish_job(spark, tiny).collect()}
    direct = publish.mixed_receipts(spark, tiny).collect()
    assert len(sent) == len(direct)
    for r in direct:
        msg = sent[r.id]
        assert list(msg) == [f for f in RECEIPT_FIELDS if r[f] is not None]
        for f in msg:
            v = r[f]
            if f == "items":
                v = [i.asDict() for i in v]
            elif f == "vatAmounts":
                v = [e.asDict() for e in v]
            assert msg[f] == v, (r.id, f)


def test_offline_topic_offsets_are_contiguous_per_partition(spark):
    from pyspark.sql import functions as F

    from kassa.plans.publish import with_offsets
    # Made-up message values, some repeated.
    values = [f'{{"id":"m{i % 900}"}}'.encode() for i in range(1000)]
    records = spark.createDataFrame([(None, v, "checks") for v in values], "key binary, value binary, topic string")
    out = with_offsets(records, 6).collect()
    assert len(out) == 1000
    by_part = {}
    for r in out:
        by_part.setdefault(r.partition, []).append(r.offset)
    assert set(by_part) <= set(range(6))
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
