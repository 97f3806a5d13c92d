"""Plan shape of the batch reports: no pairing joins, no Python, partial top-k, pushed filters."""

import pytest

from clickscope.plans import ads, scans, sessions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [sessions.top_category_sessions,
                                    ads.ad_province_top, sessions.sample_sessions])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, report):
    plan = plan_text(report(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(scans.filter_time_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(action_time), GreaterThanOrEqual(action_time" in plan


def test_clicks_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(scans.filter_clicks(spark, sf001))
    scanned = plan[plan.index("FileScan parquet ["):].split("]")[0]
    assert "search_keyword" not in scanned and "click_product_id" in scanned
    assert "PushedFilters: [IsNotNull(click_product_id)]" in plan
