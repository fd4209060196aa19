import os

import pytest

from kassa.plans import feed, incremental, nightly, packed, serving, staged, streams, warehouse
from tests.oracle import duckdb_rows, spark_rows

QUERIES = [
    (feed.payload_text, feed.PAYLOAD_TEXT_SQL),
    (feed.parse_revenue, feed.PARSE_REVENUE_SQL),
    (feed.rejected_receipts, feed.REJECTED_RECEIPTS_SQL),
    (feed.valid_type_filter, feed.VALID_TYPE_FILTER_SQL),
    (feed.topic_tail, feed.TOPIC_TAIL_SQL),
    (feed.partition_parts, feed.PARTITION_PARTS_SQL),
    (feed.hourly_throughput, feed.HOURLY_THROUGHPUT_SQL),
    (feed.late_receipts, feed.LATE_RECEIPTS_SQL),
    (feed.box_daily_revenue, feed.BOX_DAILY_REVENUE_SQL),
    (feed.cashier_activity, feed.CASHIER_ACTIVITY_SQL),
    (feed.company_revenue, feed.COMPANY_REVENUE_SQL),
    (feed.store_type_revenue, feed.STORE_TYPE_REVENUE_SQL),
    (feed.refund_rate_by_box, feed.REFUND_RATE_BY_BOX_SQL),
    (feed.top_boxes_daily, feed.TOP_BOXES_DAILY_SQL),
    (feed.running_box_totals, feed.RUNNING_BOX_TOTALS_SQL),
    (feed.basket_size_stats, feed.BASKET_SIZE_STATS_SQL),
    (feed.vat_by_rate, feed.VAT_BY_RATE_SQL),
    (feed.duplicate_receipts, feed.DUPLICATE_RECEIPTS_SQL),
    (feed.document_gaps, feed.DOCUMENT_GAPS_SQL),
    (feed.receipt_consistency_audit, feed.RECEIPT_CONSISTENCY_AUDIT_SQL),
    (feed.heavy_hitter_items, feed.HEAVY_HITTER_ITEMS_SQL),
    (feed.receipt_backlog_by_box, feed.RECEIPT_BACKLOG_BY_BOX_SQL),
    (feed.box_offline_periods, feed.BOX_OFFLINE_PERIODS_SQL),
    (feed.vat_rate_mix_shift, feed.VAT_RATE_MIX_SHIFT_SQL),
    (feed.json_decode, feed.JSON_DECODE_SQL),
    (feed.cashier_shift_totals, feed.CASHIER_SHIFT_TOTALS_SQL),
    (warehouse.receipt_warehouse_load, warehouse.RECEIPT_WAREHOUSE_LOAD_SQL),
    (staged.staged_json_scan, staged.STAGED_JSON_SCAN_SQL),
    (staged.receipt_revenue, staged.RECEIPT_REVENUE_SQL),
    (staged.dedup_receipts, staged.DEDUP_RECEIPTS_SQL),
    (staged.daily_revenue, staged.DAILY_REVENUE_SQL),
    (staged.day_over_day_change, staged.DAY_OVER_DAY_CHANGE_SQL),
    (staged.net_revenue, staged.NET_REVENUE_SQL),
    (staged.vat_mode_differences, staged.VAT_MODE_DIFFERENCES_SQL),
    (streams.speed_job, streams.SPEED_JOB_SQL),
    (streams.stream_restart, streams.STREAM_RESTART_SQL),
    (streams.stream_sliding_revenue, streams.STREAM_SLIDING_REVENUE_SQL),
    (streams.stream_rejects_sink, streams.STREAM_REJECTS_SINK_SQL),
    (streams.raw_archive, streams.RAW_ARCHIVE_SQL),
    (streams.live_daily_revenue, streams.LIVE_DAILY_REVENUE_SQL),
    (streams.stream_box_counts, streams.STREAM_BOX_COUNTS_SQL),
    (streams.stream_box_sessions, streams.STREAM_BOX_SESSIONS_SQL),
    (streams.open_window_revenue, streams.OPEN_WINDOW_REVENUE_SQL),
    (nightly.nightly_revenue_run, nightly.NIGHTLY_REVENUE_RUN_SQL),
    (incremental.incremental_revenue_load, incremental.INCREMENTAL_REVENUE_LOAD_SQL),
    (packed.packed_corpus_stats, packed.PACKED_CORPUS_STATS_SQL),
    (serving.merged_revenue, serving.MERGED_REVENUE_SQL),
    (serving.serving_sql, serving.SERVING_SQL_SQL),
    (serving.batch_speed_reconciliation, serving.BATCH_SPEED_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, data_dir, query, sql):
    roots = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    for root in roots:
        assert spark_rows(query(spark, root)) == duckdb_rows(root, sql), root
