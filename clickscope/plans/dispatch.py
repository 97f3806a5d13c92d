"""Running every task at once: validation, dispatch by type and task-tagged results.

Tasks are few and fixed, so their parameters are collected once and turned
into array expressions that tag each user or action with the tasks whose
cohort holds it (``plans.common.multi_task_cohort``). Each job type then runs
as one plan grouped by ``task_id`` rather than one plan per task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import categories as cat
from clickscope.operators import pages as pg
from clickscope.operators import products as prd
from clickscope.operators import sessions as ses
from clickscope.operators.filters import clicks as click_rows
from clickscope.operators.groups import MEMBERS
from clickscope.params import TaskParams, decode_tasks, dispatch_status
from clickscope.plans.common import (DEMOGRAPHICS, TIME_RANGE, fan_out, matching_task_ids, multi_task_cohort,
                                     share_identical, time_match, valid_tasks)
from clickscope.plans.products import HOT_GOODS_COLUMNS, TOP_PRODUCTS
from clickscope.plans.scans import TASK_CHECKS_CTE
from clickscope.plans.sessions import TOP_CATEGORIES, TOP_SESSIONS, write_session_tables
from clickscope.session import checkpoint_root, new_work_dir, path_exists
from clickscope.sinks import write_task_result
from clickscope.sources import read_actions, read_cities, read_products, read_tasks, read_users

BY_TASK = ("task_id",)

SESSION_TABLES = ["session_aggr_stat", "session_random_extract", "session_detail", "top10_category",
                  "top10_category_session"]
SESSION_REPORT_SCHEMA = ", ".join([
    "table_name string, task_id int, session_count bigint", *[f"{c} double" for c in ses.STAT_COLUMNS[1:]],
    "session_id string, start_time timestamp, end_time timestamp, search_keywords string",
    "user_id bigint, page_id bigint, action_time timestamp, search_keyword string",
    "click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string",
    "pay_category_ids string, pay_product_ids string",
    "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"])


def _ids(spark: SparkSession, tasks: list[TaskParams]) -> DataFrame:
    return spark.createDataFrame([(p.task_id,) for p in tasks], "task_id int")


def session_task_stats(spark: SparkSession, source: str, tasks: list[TaskParams]) -> DataFrame:
    """Session count and bucket shares per task; a task without sessions gets 0 and null shares."""
    reps, mapping = share_identical(spark, tasks, DEMOGRAPHICS)
    cohort = multi_task_cohort(spark, source, reps, demographics=True, time=False)
    stats = ses.session_stats(ses.session_metrics(cohort, BY_TASK), BY_TASK)
    per_rep = (_ids(spark, reps).join(stats, "task_id", "left")
               .select("task_id", F.coalesce("session_count", F.lit(0)).alias("session_count"),
                       *ses.STAT_COLUMNS[1:]))
    return fan_out(per_rep, mapping)


def task_session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Session statistics of every valid session task in one pass."""
    return session_task_stats(spark, source, valid_tasks(spark, source, "session"))


def page_task_rates(spark: SparkSession, source: str, tasks: list[TaskParams]) -> DataFrame:
    """Per task and step of its flow, the view ratio of the neighbouring pages."""
    reps, mapping = share_identical(spark, tasks, DEMOGRAPHICS + TIME_RANGE + ("page_flow",))
    cohort = (multi_task_cohort(spark, source, reps, demographics=True, time=True)
              .where(F.col("page_id").isin(sorted({page for p in reps for page in p.page_flow}))))
    flows = spark.createDataFrame([(p.task_id, list(p.page_flow)) for p in reps],
                                  "task_id int, page_flow array<bigint>")
    steps = pg.flow_steps(flows, by=BY_TASK)
    return fan_out(pg.page_conversion(cohort, steps, BY_TASK), mapping)


def task_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Page conversion of every valid page task (flow of two or more pages) in one pass."""
    return page_task_rates(spark, source, valid_tasks(spark, source, "page", min_flow=2))


def task_top_categories(spark: SparkSession, source: str, tasks: list[TaskParams]) -> DataFrame:
    reps, mapping = share_identical(spark, tasks, DEMOGRAPHICS)
    cohort = multi_task_cohort(spark, source, reps, demographics=True, time=False)
    top = cat.top_categories(cat.category_counts(cohort, by=BY_TASK), TOP_CATEGORIES, BY_TASK)
    return fan_out(top.select("task_id", "category_id", "click_count", "order_count", "pay_count"), mapping)


def task_top_category_sessions(spark: SparkSession, source: str) -> DataFrame:
    """For every valid session task, each leading category's ten most active sessions, in one pass."""
    reps, mapping = share_identical(spark, valid_tasks(spark, source, "session"), DEMOGRAPHICS)
    cohort = multi_task_cohort(spark, source, reps, demographics=True, time=False)
    top = cat.top_categories(cat.category_counts(cohort, by=BY_TASK), TOP_CATEGORIES, BY_TASK)
    sessions = cat.top_sessions_by_category(cat.category_session_clicks(cohort, top, BY_TASK), TOP_SESSIONS, BY_TASK)
    return fan_out(sessions.select("task_id", "category_id", "session_id", "click_count"), mapping)


def sink_task_result(spark: SparkSession, source: str) -> DataFrame:
    """Top categories of every valid session task, written twice; the rerun replaces each task's rows."""
    out = new_work_dir(spark, "top10-category")
    tasks = valid_tasks(spark, source, "session")
    for _ in range(2):
        write_task_result(task_top_categories(spark, source, tasks), out, [t.task_id for t in tasks])
    return spark.read.parquet(out).select(F.col("task_id").cast("int"), "category_id", "click_count",
                                          "order_count", "pay_count")


def run_session_tasks(spark: SparkSession, source: str, out: str) -> None:
    """The five session tables of every valid session task under ``out``, in one pass; reruns replace them."""
    sessions = valid_tasks(spark, source, "session")
    if sessions:
        reps, mapping = share_identical(spark, sessions, DEMOGRAPHICS)
        cohort = multi_task_cohort(spark, source, reps, demographics=True, time=False)
        write_session_tables(cohort, _ids(spark, reps), out, mapping)


def run_session_reports(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Run every session task and return all rows of the five tables, named by ``table_name``.

    Columns that a table lacks are null. Session tasks with unusable parameters go to
    ``out/task_rejections`` with the reason.
    """
    rejected = dispatch_status(decode_tasks(read_tasks(spark, source))).where(
        (F.col("task_type") == "session") & ~F.col("accepted"))
    (rejected.select("task_id", "task_type", F.col("reject_reason").alias("reason"))
     .write.mode("overwrite").parquet(os.path.join(out, "task_rejections")))
    run_session_tasks(spark, source, out)
    rows = spark.createDataFrame([], SESSION_REPORT_SCHEMA)
    for table in SESSION_TABLES:
        path = os.path.join(out, table)
        if path_exists(spark, path):
            stored = spark.read.parquet(path).withColumn("table_name", F.lit(table))
            rows = rows.unionByName(stored, allowMissingColumns=True)
    return rows


def session_report_all_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Run every session task into a fresh folder and return the rows of its tables."""
    return run_session_reports(spark, source, new_work_dir(spark, "session-reports"))


def run_tasks(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Validate every task, run the accepted ones by type, and report acceptance.

    Results go under ``out`` tagged with ``task_id`` (an earlier result of the
    same task is replaced); rejected tasks and their reasons go to
    ``out/task_rejections``.
    """
    checkpoint_root(spark)
    status = dispatch_status(decode_tasks(read_tasks(spark, source)))
    (status.where(~F.col("accepted")).select("task_id", "task_type", F.col("reject_reason").alias("reason"))
     .write.mode("overwrite").parquet(os.path.join(out, "task_rejections")))

    run_session_tasks(spark, source, out)

    pages = valid_tasks(spark, source, "page", min_flow=2)
    if pages:
        rates = page_task_rates(spark, source, pages).checkpoint(eager=True)
        ran = [t.task_id for t in pages]
        write_task_result(rates, os.path.join(out, "page_split_convert_rate_steps"), ran)
        write_task_result(pg.conversion_report(rates, BY_TASK), os.path.join(out, "page_split_convert_rate"), ran)

    products = valid_tasks(spark, source, "product")
    if products:
        write_task_result(task_top_products(spark, source, products), os.path.join(out, "hot_goods_info"),
                          [t.task_id for t in products])

    return status.select("task_id", "task_type", "accepted")


def task_dispatch(spark: SparkSession, source: str) -> DataFrame:
    """Run every task into a fresh folder and return which tasks were accepted."""
    return run_tasks(spark, source, new_work_dir(spark, "tasks"))


# Expected-result SQL (DuckDB, tables as views under their names) for the all-task reports.

_SESSION_TASK_TOPS = r"""
WITH tasks AS (
  SELECT task_id, task_param AS p FROM task
  WHERE task_type = 'session' AND json_valid(task_param) AND json_type(task_param) = 'OBJECT'
    AND (json_extract(task_param, '$.ages') IS NULL OR json_extract_string(task_param, '$.ages') = '[]'
         OR (json_array_length(task_param, '$.ages') = 2
             AND json_type(task_param, '$.ages[0]') IN ('BIGINT', 'UBIGINT')
             AND json_type(task_param, '$.ages[1]') IN ('BIGINT', 'UBIGINT')
             AND CAST(json_extract(task_param, '$.ages[0]') AS INTEGER)
                 <= CAST(json_extract(task_param, '$.ages[1]') AS INTEGER)))),
members AS (
  SELECT t.task_id, u.user_id FROM tasks t JOIN user_info u ON
    (json_array_length(p, '$.ages') IS DISTINCT FROM 2
     OR u.age BETWEEN CAST(json_extract(p, '$.ages[0]') AS INTEGER) AND CAST(json_extract(p, '$.ages[1]') AS INTEGER))
    AND (coalesce(json_array_length(p, '$.genders'), 0) = 0
         OR list_contains(CAST(json_extract(p, '$.genders') AS VARCHAR[]), u.sex))
    AND (coalesce(json_array_length(p, '$.professionals'), 0) = 0
         OR list_contains(CAST(json_extract(p, '$.professionals') AS VARCHAR[]), u.professional))
    AND (coalesce(json_array_length(p, '$.cities'), 0) = 0
         OR list_contains(CAST(json_extract(p, '$.cities') AS VARCHAR[]), u.city))),
cohort AS (SELECT m.task_id, a.* FROM members m JOIN user_visit_action a ON a.user_id = m.user_id),
clicks AS (SELECT task_id, click_category_id AS category_id, count(*) AS click_count FROM cohort
           WHERE click_category_id IS NOT NULL GROUP BY ALL),
orders AS (SELECT task_id, order_category_ids AS k, count(*) AS n FROM cohort GROUP BY ALL),
pays AS (SELECT task_id, pay_category_ids AS k, count(*) AS n FROM cohort GROUP BY ALL),
counts AS (
  SELECT c.task_id, c.category_id, c.click_count, coalesce(o.n, 0) AS order_count, coalesce(y.n, 0) AS pay_count
  FROM clicks c
  LEFT JOIN orders o ON o.task_id = c.task_id AND o.k = CAST(c.category_id AS VARCHAR)
  LEFT JOIN pays y ON y.task_id = c.task_id AND y.k = CAST(c.category_id AS VARCHAR)),
top10 AS (
  SELECT task_id, category_id, click_count, order_count, pay_count FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id
                                 ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rn
    FROM counts) WHERE rn <= 10)
"""

SESSION_TASKS_TOP_CATEGORIES_SQL = _SESSION_TASK_TOPS + "SELECT * FROM top10"

SESSION_TASKS_TOP_SESSIONS_SQL = _SESSION_TASK_TOPS + """,
session_clicks AS (
  SELECT c.task_id, c.click_category_id AS category_id, c.session_id, count(*) AS click_count
  FROM cohort c JOIN top10 t ON t.task_id = c.task_id AND t.category_id = c.click_category_id
  WHERE c.session_id IS NOT NULL GROUP BY ALL)
SELECT task_id, category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS rn
  FROM session_clicks) WHERE rn <= 10
"""


def task_page_reports(spark: SparkSession, source: str) -> DataFrame:
    """The pipe-joined conversion report row of every valid page task, in one pass."""
    tasks = valid_tasks(spark, source, "page", min_flow=2)
    return pg.conversion_report(page_task_rates(spark, source, tasks), BY_TASK)


def task_hot_products(spark: SparkSession, source: str) -> DataFrame:
    """Each area's three most clicked products for every valid product task, in one pass.

    Clicks are tagged with the product tasks whose time range holds them, then
    counted, ranked and labelled per task as the product job does for one.
    """
    return task_top_products(spark, source, valid_tasks(spark, source, "product"))


def task_top_products(spark: SparkSession, source: str, tasks: list[TaskParams]) -> DataFrame:
    """Each area's top products per product task; tasks with the same time range share the work."""
    reps, mapping = share_identical(spark, tasks, TIME_RANGE)
    clicks = click_rows(read_actions(spark, source))
    tagged = clicks.withColumn(MEMBERS, matching_task_ids(reps, time_match)).where(F.size(MEMBERS) > 0)
    counts = prd.area_product_clicks(tagged, read_users(spark, source), read_cities(spark, source),
                                     read_products(spark, source), BY_TASK)
    top = prd.top_products_by_area(counts, TOP_PRODUCTS, BY_TASK).select(*HOT_GOODS_COLUMNS)
    return fan_out(top, mapping)

TASK_ACCEPTANCE_SQL = "WITH" + TASK_CHECKS_CTE + """
SELECT task_id, task_type,
       valid AND coalesce(task_type IN ('session', 'page', 'product'), false)
             AND (task_type <> 'page' OR coalesce(len(page_flow), 0) >= 2) AS accepted
FROM params
"""

_TASK_COHORTS = """,
members AS (
  SELECT t.task_id, u.user_id FROM params t JOIN user_info u ON
    (t.age_lo IS NULL OR u.age BETWEEN t.age_lo AND t.age_hi)
    AND (coalesce(len(t.genders), 0) = 0 OR list_contains(t.genders, u.sex))
    AND (coalesce(len(t.professionals), 0) = 0 OR list_contains(t.professionals, u.professional))
    AND (coalesce(len(t.cities), 0) = 0 OR list_contains(t.cities, u.city))
  WHERE t.valid)
"""

SESSION_TASK_STATS_SQL = "WITH" + TASK_CHECKS_CTE + _TASK_COHORTS + """,
cohort AS (SELECT m.task_id, a.* FROM members m JOIN params t ON t.task_id = m.task_id AND t.task_type = 'session'
           JOIN user_visit_action a ON a.user_id = m.user_id),
metrics AS (
  SELECT task_id, session_id, count(*) AS step_count,
         CAST(floor(epoch(max(action_time))) AS BIGINT) - CAST(floor(epoch(min(action_time))) AS BIGINT)
           AS duration_seconds
  FROM cohort WHERE session_id IS NOT NULL GROUP BY task_id, session_id),
stats AS (
  SELECT task_id, count(*) AS session_count,
    count(*) FILTER (WHERE duration_seconds BETWEEN 1 AND 3) / count(*) AS period_1s_3s,
    count(*) FILTER (WHERE duration_seconds BETWEEN 4 AND 6) / count(*) AS period_4s_6s,
    count(*) FILTER (WHERE duration_seconds BETWEEN 7 AND 9) / count(*) AS period_7s_9s,
    count(*) FILTER (WHERE duration_seconds BETWEEN 10 AND 30) / count(*) AS period_10s_30s,
    count(*) FILTER (WHERE duration_seconds BETWEEN 31 AND 59) / count(*) AS period_30s_60s,
    count(*) FILTER (WHERE duration_seconds BETWEEN 60 AND 179) / count(*) AS period_1m_3m,
    count(*) FILTER (WHERE duration_seconds BETWEEN 180 AND 599) / count(*) AS period_3m_10m,
    count(*) FILTER (WHERE duration_seconds BETWEEN 600 AND 1799) / count(*) AS period_10m_30m,
    count(*) FILTER (WHERE duration_seconds >= 1800) / count(*) AS period_30m,
    count(*) FILTER (WHERE step_count BETWEEN 1 AND 3) / count(*) AS step_1_3,
    count(*) FILTER (WHERE step_count BETWEEN 4 AND 6) / count(*) AS step_4_6,
    count(*) FILTER (WHERE step_count BETWEEN 7 AND 9) / count(*) AS step_7_9,
    count(*) FILTER (WHERE step_count BETWEEN 10 AND 30) / count(*) AS step_10_30,
    count(*) FILTER (WHERE step_count BETWEEN 31 AND 60) / count(*) AS step_30_60,
    count(*) FILTER (WHERE step_count >= 61) / count(*) AS step_60
  FROM metrics GROUP BY task_id)
SELECT t.task_id, coalesce(s.session_count, 0) AS session_count, s.* EXCLUDE (task_id, session_count)
FROM params t LEFT JOIN stats s ON s.task_id = t.task_id
WHERE t.valid AND t.task_type = 'session'
"""

_PAGE_TASK_RATES = "WITH" + TASK_CHECKS_CTE + _TASK_COHORTS + """,
page_tasks AS (SELECT * FROM params WHERE valid AND task_type = 'page' AND len(page_flow) >= 2),
cohort AS (
  SELECT m.task_id, a.page_id FROM members m JOIN page_tasks t ON t.task_id = m.task_id
  JOIN user_visit_action a ON a.user_id = m.user_id
  WHERE (t.start_time IS NULL OR a.action_time >= t.start_time)
    AND (t.end_time IS NULL OR (t.end_inclusive AND a.action_time <= t.end_time)
         OR (NOT t.end_inclusive AND a.action_time < t.end_time))),
steps AS (
  SELECT task_id, CAST(i AS INTEGER) AS step, page_flow[i] AS from_page, page_flow[i + 1] AS to_page
  FROM page_tasks, range(1, len(page_flow)) r(i)),
pages AS (SELECT DISTINCT task_id, from_page AS page_id FROM steps UNION SELECT task_id, to_page FROM steps),
views AS (SELECT p.task_id, p.page_id, count(c.page_id) AS view_count
          FROM pages p LEFT JOIN cohort c ON c.task_id = p.task_id AND c.page_id = p.page_id GROUP BY ALL),
rates AS (
  SELECT s.task_id, s.step, s.from_page, s.to_page,
         CASE WHEN f.view_count = 0 OR t.view_count = 0 THEN 0.0
              ELSE ((20000 * t.view_count + f.view_count) // (2 * f.view_count)) / 10000.0 END AS convert_rate
  FROM steps s JOIN views f ON f.task_id = s.task_id AND f.page_id = s.from_page
  JOIN views t ON t.task_id = s.task_id AND t.page_id = s.to_page)
"""

PAGE_TASK_CONVERSION_SQL = _PAGE_TASK_RATES + "SELECT * FROM rates"

PAGE_TASK_REPORTS_SQL = _PAGE_TASK_RATES + """
SELECT task_id,
       string_agg(CAST(from_page AS VARCHAR) || '_' || CAST(to_page AS VARCHAR) || '=' ||
                  (CASE WHEN convert_rate = 0 THEN '0.0'
                        WHEN convert_rate < 0.001 THEN CAST(CAST(round(convert_rate * 10000) AS INTEGER) AS VARCHAR) || '.0E-4'
                        ELSE CAST(convert_rate AS VARCHAR) END), '|' ORDER BY step) AS convert_rate
FROM rates GROUP BY task_id
"""

PRODUCT_TASK_TOP_SQL = "WITH" + TASK_CHECKS_CTE + """,
product_tasks AS (SELECT * FROM params WHERE valid AND task_type = 'product'),
clicks AS (
  SELECT t.task_id, a.* FROM product_tasks t JOIN user_visit_action a
    ON (t.start_time IS NULL OR a.action_time >= t.start_time)
   AND (t.end_time IS NULL OR (t.end_inclusive AND a.action_time <= t.end_time)
        OR (NOT t.end_inclusive AND a.action_time < t.end_time))
  WHERE a.click_product_id IS NOT NULL),
agg AS (SELECT a.task_id, c.area, a.click_product_id AS product_id, count(*) AS click_count,
               string_agg(DISTINCT c.city_name, ',' ORDER BY c.city_name) AS city_names
        FROM clicks a JOIN user_info u ON a.user_id = u.user_id JOIN city_info c ON c.city_name = u.city
        GROUP BY ALL),
labelled AS (
  SELECT agg.*,
    CASE agg.area WHEN '华东大区' THEN 'A级' WHEN '华中大区' THEN 'B级' WHEN '东北大区' THEN 'C级'
                  WHEN '西北大区' THEN 'D级' ELSE 'E级' END AS area_level,
    p.product_name,
    CASE WHEN p.extend_info IS NULL OR NOT json_valid(p.extend_info) OR json_type(p.extend_info) <> 'OBJECT' THEN NULL
         WHEN json_extract(p.extend_info, '$.product_status') IS NULL THEN '自营'
         WHEN TRY_CAST(json_extract_string(p.extend_info, '$.product_status') AS DOUBLE) IS NULL THEN NULL
         WHEN TRY_CAST(json_extract_string(p.extend_info, '$.product_status') AS DOUBLE) = 0 THEN '自营'
         ELSE '第三方' END AS product_status
  FROM agg JOIN product_info p ON p.product_id = agg.product_id)
SELECT task_id, area, area_level, product_id, city_names, click_count, product_name, product_status FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id, area ORDER BY click_count DESC, product_id) AS rank
  FROM labelled) WHERE rank <= 3
"""

SESSION_TASK_TABLES_SQL = _SESSION_TASK_TOPS + """,
stats AS (""" + SESSION_TASK_STATS_SQL + """),
session_clicks AS (
  SELECT c.task_id, c.click_category_id AS category_id, c.session_id, count(*) AS click_count
  FROM cohort c JOIN top10 t ON t.task_id = c.task_id AND t.category_id = c.click_category_id
  WHERE c.session_id IS NOT NULL GROUP BY ALL),
frame AS (SELECT *, strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour FROM cohort
          WHERE action_time IS NOT NULL AND session_id IS NOT NULL),
per_hour AS (SELECT task_id, hour, count(*) AS n, sum(count(*)) OVER (PARTITION BY task_id) AS total
             FROM frame GROUP BY task_id, hour),
numbered AS (SELECT *, row_number() OVER (PARTITION BY task_id, hour ORDER BY action_time, session_id,
                                          page_id NULLS FIRST, search_keyword NULLS FIRST) - 1 AS pos FROM frame),
draws AS (SELECT task_id, hour, n, unnest(range(1, CAST(least(total, 1000) * n // total AS BIGINT) + 1)) AS i
          FROM per_hour),
drawn AS (
  SELECT r.task_id, r.session_id, r.action_time, r.search_keyword FROM draws d JOIN numbered r
    ON r.task_id = d.task_id AND r.hour = d.hour
   AND r.pos = ('0x' || substr(md5('42|' || d.hour || '|' || CAST(d.i AS VARCHAR)), 1, 15))::BIGINT % d.n),
extract AS (
  SELECT task_id, session_id, min(action_time) AS start_time, max(action_time) AS end_time,
         coalesce(string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword), '') AS search_keywords
  FROM drawn GROUP BY ALL),
every_row AS (
  SELECT 'session_aggr_stat' AS table_name, * FROM stats
  UNION ALL BY NAME SELECT 'session_random_extract' AS table_name, * FROM extract
  UNION ALL BY NAME
  SELECT 'session_detail' AS table_name, task_id, session_id, user_id, page_id, action_time, search_keyword,
         click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
  FROM cohort SEMI JOIN extract USING (task_id, session_id)
  UNION ALL BY NAME SELECT 'top10_category' AS table_name, * FROM top10
  UNION ALL BY NAME
  SELECT 'top10_category_session' AS table_name, task_id, category_id, session_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS rn
    FROM session_clicks) WHERE rn <= 10)
SELECT """ + ", ".join(c.split()[0] for c in SESSION_REPORT_SCHEMA.split(", ")) + " FROM every_row"
