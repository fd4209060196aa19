import math
import os

import pytest
from pyspark.sql import functions as F

from kassa.operators import revenue as rv
from kassa.plans import staged
from kassa.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such data")
    return path


def test_distinct_estimates_within_bounds(spark, root):
    exact = {r.createDate: r.n for r in rv.receipt_revenue(read_table(spark, root, "staged_receipts"))
             .groupBy("createDate").agg(F.countDistinct("id").alias("n")).collect()}
    got = {r.createDate: r.receipts for r in staged.approx_distinct_receipts(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_inputs_with_close_ranks(spark, root):
    rows = rv.dedup_receipts(rv.receipt_revenue(read_table(spark, root, "staged_receipts")))
    by_type = {}
    for r in rows.select("docType", "sum").collect():
        by_type.setdefault(r.docType, []).append(r.sum)
    for r in staged.approx_sum_quantiles(spark, root).collect():
        values = sorted(by_type[r.docType])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_size_per_type(spark, root):
    rows = rv.dedup_receipts(rv.receipt_revenue(read_table(spark, root, "staged_receipts")))
    n = {r.docType: r["count"] for r in rows.groupBy("docType").count().collect()}
    sample = staged.sampled_receipts(spark, root)
    assert sample.count() == sample.select("id").distinct().count()
    got = {r.docType: r["count"] for r in sample.groupBy("docType").count().collect()}
    for t, total in n.items():
        k = got.get(t, 0)
        assert abs(k - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
    inputs = {tuple(r) for r in rows.select("id", "docType", "createDate", "sum", "vatSum").collect()}
    assert {tuple(r) for r in sample.collect()} <= inputs
