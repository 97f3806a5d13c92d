"""Page-conversion reports and the page job of one task (demographics and time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import pages as pg
from clickscope.plans.common import task_cohort
from clickscope.session import checkpoint_root, new_work_dir, path_exists
from clickscope.sinks import upsert_partitions


def _task_rates(spark: SparkSession, source: str, task_id: int):
    params, cohort = task_cohort(spark, source, task_id, "all")
    if not params.page_flow or len(params.page_flow) < 2:
        raise ValueError(f"task {task_id} has no page flow of two or more pages")
    steps = pg.flow_steps(pg.flow_frame(spark, params.page_flow))
    return cohort.where(F.col("page_id").isin(sorted(set(params.page_flow)))), steps


def page_views(spark: SparkSession, source: str, task_id: int = 6) -> DataFrame:
    """Views of each distinct page of a task's flow (by default task 6), 0 when unseen."""
    cohort, steps = _task_rates(spark, source, task_id)
    pages = steps.select(F.col("from_page").alias("page_id")).unionByName(
        steps.select(F.col("to_page").alias("page_id")))
    return pg.page_views(cohort, pages)


def page_conversion(spark: SparkSession, source: str, task_id: int = 6) -> DataFrame:
    """View ratio of each neighbouring pair of a task's flow."""
    cohort, steps = _task_rates(spark, source, task_id)
    return pg.page_conversion(cohort, steps)


def page_conversion_report(spark: SparkSession, source: str, task_id: int = 6) -> DataFrame:
    """One row: the task id and its pipe-joined ``from_to=rate`` items."""
    cohort, steps = _task_rates(spark, source, task_id)
    return (pg.conversion_report(pg.page_conversion(cohort, steps))
            .select(F.lit(task_id).cast("int").alias("task_id"), "convert_rate"))


def run_page_job(spark: SparkSession, source: str, task_id: int, out: str) -> DataFrame:
    """Rates of a task's flow; upserts its one page_split_convert_rate row under ``out``.

    Returns the per-step rates the report row was folded from.
    """
    cohort, steps = _task_rates(spark, source, task_id)
    rates = pg.page_conversion(cohort, steps).select(F.lit(task_id).cast("int").alias("task_id"), "*")
    checkpoint_root(spark)
    rates = rates.checkpoint(eager=True)
    report = pg.conversion_report(rates, by=("task_id",))
    target = f"{out}/page_split_convert_rate"
    if path_exists(spark, target):
        upsert_partitions(spark, target, report, ["task_id"], "task_id")
    else:
        report.write.partitionBy("task_id").parquet(target)
    return rates


def page_conversion_job(spark: SparkSession, source: str, task_id: int = 5) -> DataFrame:
    """Run the page job of a task (by default task 5) into a fresh folder."""
    return run_page_job(spark, source, task_id, new_work_dir(spark, "page-job"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

_TASK6 = """
cohort AS (SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
           WHERE a.action_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
             AND a.action_time <= TIMESTAMPTZ '2024-03-30 23:59:59+00'),
steps(step, from_page, to_page) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 2), (4, 2, 3), (5, 3, 9999))
"""

_TASK5 = """
cohort AS (SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
           WHERE u.age BETWEEN 25 AND 60
             AND a.action_time >= TIMESTAMPTZ '2024-03-03 00:00:00+00'
             AND a.action_time < TIMESTAMPTZ '2024-03-10 00:00:00+00'),
steps(step, from_page, to_page) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7))
"""

_RATES = """,
pages AS (SELECT from_page AS page_id FROM steps UNION SELECT to_page FROM steps),
views AS (SELECT CAST(p.page_id AS BIGINT) AS page_id, count(c.page_id) AS view_count
          FROM pages p LEFT JOIN cohort c ON c.page_id = p.page_id GROUP BY p.page_id),
rates AS (
  SELECT CAST(s.step AS INTEGER) AS step, CAST(s.from_page AS BIGINT) AS from_page,
         CAST(s.to_page AS BIGINT) AS to_page,
         CASE WHEN f.view_count = 0 OR t.view_count = 0 THEN 0.0
              ELSE ((20000 * t.view_count + f.view_count) // (2 * f.view_count)) / 10000.0 END AS convert_rate
  FROM steps s JOIN views f ON f.page_id = s.from_page JOIN views t ON t.page_id = s.to_page)
"""

_JAVA_DOUBLE_TEXT = """CASE WHEN convert_rate = 0 THEN '0.0'
     WHEN convert_rate < 0.001 THEN CAST(CAST(round(convert_rate * 10000) AS INTEGER) AS VARCHAR) || '.0E-4'
     ELSE CAST(convert_rate AS VARCHAR) END"""

TASK6_PAGE_VIEWS_SQL = "WITH" + _TASK6 + _RATES + "SELECT * FROM views"

TASK6_PAGE_CONVERSION_SQL = "WITH" + _TASK6 + _RATES + "SELECT * FROM rates"

TASK6_CONVERSION_REPORT_SQL = "WITH" + _TASK6 + _RATES + f"""
SELECT 6 AS task_id,
       string_agg(CAST(from_page AS VARCHAR) || '_' || CAST(to_page AS VARCHAR) || '=' || ({_JAVA_DOUBLE_TEXT}),
                  '|' ORDER BY step) AS convert_rate
FROM rates
"""

TASK5_PAGE_CONVERSION_SQL = "WITH" + _TASK5 + _RATES + "SELECT 5 AS task_id, * FROM rates"
