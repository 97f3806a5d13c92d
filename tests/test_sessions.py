"""Session metrics and bucket boundaries on hand-made sessions."""

import datetime as dt

import pytest

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
DURATIONS = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 59, 60, 179, 180, 599, 600, 1799, 1800]


def _cohort(spark, sessions):
    rows = []
    for sid, times in sessions.items():
        rows += [(sid, t) for t in times]
    return spark.createDataFrame(rows, "session_id string, action_time timestamp")


def test_shares_sum(spark, sf001):
    from clickscope.plans.sessions import session_stats as stats
    r = stats(spark, sf001).collect()[0].asDict()
    assert sum(r[k] for k in r if k.startswith("step_")) == pytest.approx(1.0)
    assert sum(r[k] for k in r if k.startswith("period_")) <= 1.0 + 1e-9
