"""One-pass reports over every task equal the single-task jobs run one task at a time."""

from pyspark.sql import functions as F

from clickscope.plans import dispatch, pages, sessions
from clickscope.plans.common import valid_tasks
from tests.compare import normalise


def test_page_reports_equal_single_task_reports(spark, sf001):
    together = normalise(dispatch.task_page_reports(spark, sf001).collect())
    tasks = valid_tasks(spark, sf001, "page", min_flow=2)
    assert len(together) == len(tasks) >= 2
    one_by_one = normalise(r for p in tasks for r in pages.page_conversion_report(spark, sf001, p.task_id).collect())
    assert together == one_by_one


def test_page_rates_equal_single_task_rates(spark, sf001):
    together = normalise(dispatch.task_page_conversion(spark, sf001).collect())
    tasks = valid_tasks(spark, sf001, "page", min_flow=2)
    one_by_one = normalise(r for p in tasks for r in pages.page_conversion(spark, sf001, p.task_id)
                           .select(F.lit(p.task_id).alias("task_id"), "*").collect())
    assert together == one_by_one


def test_page_job_rerun_keeps_one_report_row_per_task(spark, sf001, tmp_path):
    out = str(tmp_path / "pages")
    pages.run_page_job(spark, sf001, 5, out)
    pages.run_page_job(spark, sf001, 6, out)
    pages.run_page_job(spark, sf001, 5, out)
    rows = spark.read.parquet(f"{out}/page_split_convert_rate").collect()
    assert sorted(r["task_id"] for r in rows) == [5, 6]
    six = pages.page_conversion_report(spark, sf001, 6).collect()[0]["convert_rate"]
    assert {r["task_id"]: r["convert_rate"] for r in rows}[6] == six


def test_session_statistics_and_sample_read_the_log_once_each(spark, sf001, tmp_path, monkeypatch):
    scans = {}

    def write(df, path, task_ids, then=sessions.write_task_result):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans[path.rsplit("/", 1)[1]] = plan.count("Relation [date#")
        then(df, path, task_ids)

    monkeypatch.setattr(sessions, "write_task_result", write)
    dispatch.run_session_tasks(spark, sf001, str(tmp_path / "results"))
    # The sample's draws are located before its table is written.
    assert scans["session_aggr_stat"] == scans["session_random_extract"] == 1
