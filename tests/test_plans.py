"""The physical plans keep the properties the operators are built for."""

from deskflow.operators import rankings, reports
from deskflow.plans import dashboards
from deskflow.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _static_plan(spark, build) -> str:
    """The plan before adaptive execution re-plans it, so its shape is stable."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def test_trend_pushes_time_bounds_into_the_scan(spark, sf01):
    plan = _static_plan(spark, lambda: reports.ticket_trend(read_tables(spark, sf01)))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf01):
    plan = _static_plan(spark, lambda: rankings.recent_tickets(read_tables(spark, sf01)))
    # The plan prints top-down: final limit, then the shuffle, then the partial limit under it.
    final = plan.index("row_number(), 10, Final")
    shuffle = plan.index("Exchange hashpartitioning(requester_id", final)
    assert plan.index("row_number(), 10, Partial", shuffle) > shuffle


def test_triage_limits_before_looking_up_names(spark, sf01):
    plan = _static_plan(spark, lambda: rankings.triage_queue(read_tables(spark, sf01)))
    assert "TakeOrderedAndProject(limit=15" in plan
    # The 15 rows are broadcast and the users stream past them.
    assert "RightOuter, BuildLeft" in plan


def test_report_page_scans_tickets_once_for_its_counts(spark, sf01):
    plan = _static_plan(spark, lambda: dashboards.reports_page(spark, sf01))
    assert plan.count("ReusedExchange") >= 3
