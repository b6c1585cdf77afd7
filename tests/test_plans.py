"""Physical plans: JVM-only expressions, pushed filters, pruned columns, map-side reduction."""

import pytest

from snaplog.plans import activity


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = plan_text(activity.video_playlist_reach(spark, sf0001))
    assert "title" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_slice_reaches_the_scan(spark, sf0001):
    plan = plan_text(activity.day_slice(spark, sf0001))
    assert "GreaterThanOrEqual(timestp,2025-03-17), LessThan(timestp,2025-03-18)" in plan
