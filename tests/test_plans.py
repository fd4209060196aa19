import datetime as dt

from kassa.operators import revenue as rv
from kassa.operators.validation import REASONS, observe_rejects
from kassa.plans import feed, staged
from kassa.sources.staging import for_day
from kassa.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_path_has_no_python(spark, tiny):
    for df in (feed.parse_revenue(spark, tiny), staged.daily_revenue(spark, tiny), feed.box_daily_revenue(spark, tiny)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_uses_group_limit(spark, tiny):
    assert "WindowGroupLimit" in plan_of(feed.topic_tail(spark, tiny))
    assert "WindowGroupLimit" in plan_of(feed.top_boxes_daily(spark, tiny))


def test_day_filter_reaches_the_scan(spark, tiny):
    df = for_day(read_table(spark, tiny, "staged_receipts"), dt.date(2021, 6, 23))
    plan = plan_of(df)
    assert "PushedFilters: [" in plan and "EqualTo(year,2021)" in plan and "EqualTo(month,6)" in plan


def test_payload_parsed_once(spark, tiny):
    plan = plan_of(feed.parse_revenue(spark, tiny))
    assert plan.count("from_json(") == 1


def test_reject_counts_are_observed(spark, tiny):
    rejects, obs = observe_rejects(rv.rejected_messages(read_table(spark, tiny, "receipt_topic")))
    n = rejects.count()
    counts = obs.get
    assert set(counts) == set(REASONS)
    assert sum(counts.values()) == n > 0


def test_dates_do_not_depend_on_the_session_time_zone(spark, tiny):
    from kassa.plans import pos
    jobs = [feed.partition_parts, feed.hourly_throughput, feed.late_receipts, pos.item_daily_sales]
    utc = [sorted(map(tuple, job(spark, tiny).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(tuple, job(spark, tiny).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
