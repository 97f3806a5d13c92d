"""Action log ingest: schema check per landed file, quarantine, and reloads that replace only their days."""

import datetime as dt
import os

from clickscope.plans.ingest import ingest_actions
from clickscope.schemas import ACTIONS


def _row(day, user, session, t, keyword=None, click=None):
    return (day, user, session, 1, t, keyword, click, click, None, None, None, None)


def test_ingest_checks_quarantines_and_replaces_days(spark, tmp_path):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    t1, t2 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 10)
    landed = str(tmp_path / "landed")
    # Made-up landed files: a good one, one with a wrong column type, and a reload of one day.
    good = os.path.join(landed, "good")
    spark.createDataFrame([_row(d1, 1, "a", t1, keyword="kw"), _row(d1, 2, "b", t1, click=7),
                           _row(d2, 3, "c", t2), _row(d2, None, "d", t2)], ACTIONS).write.parquet(good)
    bad = os.path.join(landed, "bad")
    spark.createDataFrame([("2024-03-01", "x")], "date string, user_id string").write.parquet(bad)
    out = str(tmp_path / "out")

    loaded = ingest_actions(spark, [good, bad], out)
    kinds = sorted((r["user_id"], r["action_kind"]) for r in loaded.collect())
    assert kinds == [(1, "search"), (2, "click"), (3, "view")]
    assert [r["path"] for r in spark.read.parquet(os.path.join(out, "rejected_files")).collect()] == [bad]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["session_id"], r["reason"]) for r in quarantined] == [("d", "missing user_id")]

    reload = os.path.join(landed, "reload")
    spark.createDataFrame([_row(d2, 9, "e", t2)], ACTIONS).write.parquet(reload)
    again = ingest_actions(spark, [reload], out)
    assert sorted((r["date"], r["user_id"]) for r in again.collect()) == [(d1, 1), (d1, 2), (d2, 9)]
