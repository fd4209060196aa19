"""Command line for the jobs, for ``spark-submit`` or ``python -m kassa``.

Examples::

    python -m kassa batch --staged /stage --out /views/batch --day 2021-06-23
    python -m kassa backfill --staged /stage --out /views/batch --first 2021-06-20 --last 2021-06-26
    python -m kassa speed --topic-files /topic --out /views/speed --checkpoint /ckpt/speed --rejects /views/rejects
    python -m kassa speed --kafka broker:9092 --out /views/speed --checkpoint /ckpt/speed
    python -m kassa archive --kafka broker:9092 --out /stage --checkpoint /ckpt/archive
    python -m kassa report daily_revenue --tables /tables --out /reports/daily_revenue
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

REPORTS = {
    "staged": ["receipt_revenue", "dedup_receipts", "daily_revenue", "day_over_day_change", "net_revenue",
               "approx_distinct_receipts", "approx_sum_quantiles", "sampled_receipts", "vat_mode_differences",
               "staged_json_scan"],
    "feed": ["payload_text", "json_decode", "json_encode", "parse_revenue", "rejected_receipts",
             "valid_type_filter", "topic_tail", "partition_parts", "hourly_throughput", "late_receipts",
             "duplicate_receipts", "document_gaps", "receipt_consistency_audit", "box_daily_revenue",
             "basket_size_stats", "cashier_activity", "company_revenue", "store_type_revenue", "refund_rate_by_box",
             "top_boxes_daily", "running_box_totals", "vat_by_rate", "heavy_hitter_items",
             "receipt_backlog_by_box", "box_offline_periods", "vat_rate_mix_shift"],
    "pos": ["cash_box_enrichment", "document_numbers", "item_numbers", "receipt_totals", "vat_breakdown",
            "unknown_box_documents", "orphan_lines", "rollback_vat_mismatch", "top_items", "item_daily_sales",
            "sale_receipts", "refund_receipts", "rollback_receipts", "frequent_item_pairs", "refund_without_sale"],
    "insights": ["revenue_forecast", "receipt_anomaly_scores", "box_behaviour_clusters"],
}


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _topic(spark, args):
    from kassa.sources.topic import read_topic, read_topic_files
    if args.kafka:
        return read_topic(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_per_batch)
    return read_topic_files(spark, args.topic_files, max_files_per_trigger=args.max_per_batch)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="kassa", description="Receipt analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch", help="recompute the batch view of one staged day")
    b.add_argument("--staged", required=True, help="root of the year=/month=/day= JSON-lines archive")
    b.add_argument("--out", required=True)
    b.add_argument("--rejects")
    b.add_argument("--day", required=True, type=_date)
    b.add_argument("--vat-mode", default="float", choices=["float", "exact"])

    g = sub.add_parser("batch-paths", help="recompute one view over any staged files")
    g.add_argument("--staged", required=True)
    g.add_argument("--paths", required=True, help="path or glob below the archive root")
    g.add_argument("--out", required=True)
    g.add_argument("--rejects")

    f = sub.add_parser("backfill", help="recompute the batch views of a range of staged days")
    f.add_argument("--staged", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--rejects")
    f.add_argument("--first", required=True, type=_date)
    f.add_argument("--last", required=True, type=_date)

    for name, text in (("speed", "run the speed layer"), ("archive", "archive raw payloads by arrival day")):
        s = sub.add_parser(name, help=text)
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka", help="bootstrap servers")
        src.add_argument("--topic-files", help="folder of Parquet files with Kafka's columns")
        s.add_argument("--topic", default="checks")
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--trigger", default="2 minutes", help="processing-time interval, or availableNow")
        s.add_argument("--max-per-batch", type=int,
                       help="cap on Kafka offsets (or topic files) per micro-batch; with a backlog, messages older "
                            "than the watermark of earlier micro-batches are dropped from windowed views")
        if name == "speed":
            s.add_argument("--rejects")
            s.add_argument("--processing-time", action="store_true", help="window by read time, not topic time")

    r = sub.add_parser("report", help="run a report over the project tables and write it as Parquet")
    r.add_argument("name", choices=sorted(n for names in REPORTS.values() for n in names))
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True)

    pub = sub.add_parser("publish", help="publish the receipt feed built from the point-of-sale tables")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--kafka", help="bootstrap servers; without it the feed is written as a Parquet topic")

    args = p.parse_args(argv)
    from kassa.session import build_session
    spark = build_session(f"kassa-{args.command}")

    if args.command == "batch":
        from kassa.plans.batch import run_batch
        from kassa.sources.staging import read_staged_range
        run_batch(spark, read_staged_range(spark, args.staged, args.day, args.day), args.out, args.day, args.rejects,
                  args.vat_mode)
    elif args.command == "batch-paths":
        from kassa.plans.batch import run_batch_paths
        run_batch_paths(spark, args.staged, args.paths, args.out, args.rejects)
    elif args.command == "backfill":
        from kassa.plans.batch import run_backfill
        from kassa.sources.staging import read_staged_range
        run_backfill(spark, read_staged_range(spark, args.staged, args.first, args.last), args.out, args.first,
                     args.last, args.rejects)
    elif args.command == "speed":
        from kassa.streaming.replay import await_all
        from kassa.streaming.speed import run_speed
        await_all(run_speed(_topic(spark, args), args.out, args.checkpoint, args.rejects, args.trigger,
                            None if args.processing_time else "timestamp"))
    elif args.command == "archive":
        from kassa.streaming.archive import archive_raw
        from kassa.streaming.replay import await_all
        await_all(archive_raw(_topic(spark, args), args.out, args.checkpoint, trigger=args.trigger))
    elif args.command == "report":
        import importlib
        module = next(m for m, names in REPORTS.items() if args.name in names)
        job = getattr(importlib.import_module(f"kassa.plans.{module}"), args.name)
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "publish":
        from kassa.plans.publish import publish_job
        publish_job(spark, args.tables, servers=args.kafka).count()
    return 0


if __name__ == "__main__":
    sys.exit(main())
