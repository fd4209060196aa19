import datetime as dt
import json
import os

from kassa.__main__ import main


def test_report_command(spark, tiny, scratch):
    out = os.path.join(scratch, "report")
    assert main(["report", "receipt_totals", "--tables", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
