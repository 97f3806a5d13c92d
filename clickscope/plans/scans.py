"""Scans, dimension labels, filters and joins as standalone reports.

Each takes a source folder. The filter reports apply the parameters of a
task from the task table: by default task 3's ages and attribute lists,
task 10's time range and task 11's full cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.functions.labels import product_status
from clickscope.functions.timekeys import with_time_keys
from clickscope.operators import filters as flt
from clickscope.operators.joins import enrich_clicks
from clickscope.operators.joins import join_actions_users as join_users
from clickscope.operators.products import area_levels as label_areas
from clickscope.params import TASK_PARAM_COLUMNS, decode_tasks, load_task
from clickscope.plans.common import task_cohort
from clickscope.sources import (read_actions, read_cities, read_products, read_tasks, read_users)


def scan_actions(spark: SparkSession, source: str) -> DataFrame:
    """The whole action log with its declared 12-column schema, checked against the stored one."""
    return read_actions(spark, source, verify=True)


def scan_users(spark: SparkSession, source: str) -> DataFrame:
    return read_users(spark, source)


def scan_products(spark: SparkSession, source: str) -> DataFrame:
    return read_products(spark, source)


def scan_cities(spark: SparkSession, source: str) -> DataFrame:
    return read_cities(spark, source)


def task_params(spark: SparkSession, source: str) -> DataFrame:
    """Every task's parameters decoded into typed columns, with a validity flag."""
    return decode_tasks(read_tasks(spark, source)).select(*TASK_PARAM_COLUMNS)


def filter_age(spark: SparkSession, source: str, task_id: int = 3) -> DataFrame:
    """Users within the task's inclusive age range."""
    p = load_task(spark, source, task_id)
    return flt.filter_age(read_users(spark, source), p.age_lo, p.age_hi)


def filter_attributes(spark: SparkSession, source: str, task_id: int = 3) -> DataFrame:
    """Users whose sex, profession and city are in the task's lists."""
    p = load_task(spark, source, task_id)
    return flt.filter_attributes(read_users(spark, source), p.genders, p.professionals, p.cities)


def filter_time_range(spark: SparkSession, source: str, task_id: int = 10) -> DataFrame:
    """Actions within the task's time range."""
    p = load_task(spark, source, task_id)
    return flt.filter_time(read_actions(spark, source), p.start_time, p.end_time, p.end_inclusive)


def filter_clicks(spark: SparkSession, source: str) -> DataFrame:
    return (flt.clicks(read_actions(spark, source))
            .select("user_id", "session_id", "action_time", "click_category_id", "click_product_id"))


def cohort_actions(spark: SparkSession, source: str, task_id: int = 11) -> DataFrame:
    """The actions of a task's cohort, honouring all of its conditions."""
    return task_cohort(spark, source, task_id, "all")[1]


def join_actions_users(spark: SparkSession, source: str) -> DataFrame:
    return join_users(read_actions(spark, source), read_users(spark, source))


def join_clicks_dimensions(spark: SparkSession, source: str) -> DataFrame:
    return enrich_clicks(flt.clicks(read_actions(spark, source)), read_users(spark, source),
                         read_cities(spark, source), read_products(spark, source))


def time_keys(spark: SparkSession, source: str) -> DataFrame:
    return (with_time_keys(read_actions(spark, source).select("session_id", "action_time"))
            .select("session_id", "action_time", "day_key", "hour_key", "minute_key"))


def area_levels(spark: SparkSession, source: str) -> DataFrame:
    return label_areas(read_cities(spark, source))


def product_statuses(spark: SparkSession, source: str) -> DataFrame:
    return read_products(spark, source).select(
        "product_id", "product_name", product_status("extend_info").alias("product_status"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

SCAN_ACTIONS_SQL = "SELECT * FROM user_visit_action"
SCAN_USERS_SQL = "SELECT * FROM user_info"
SCAN_PRODUCTS_SQL = "SELECT * FROM product_info"
SCAN_CITIES_SQL = "SELECT * FROM city_info"

USERS_AGED_20_TO_40_SQL = "SELECT * FROM user_info WHERE age BETWEEN 20 AND 40"

USERS_WITH_TASK3_ATTRIBUTES_SQL = """
SELECT * FROM user_info
WHERE sex IN ('女') AND professional IN ('engineer', 'teacher') AND city IN ('Lanqiao', 'Meixu')
"""

ACTIONS_IN_TASK10_RANGE_SQL = """
SELECT * FROM user_visit_action
WHERE action_time >= TIMESTAMPTZ '2024-03-12 08:00:00+00' AND action_time <= TIMESTAMPTZ '2024-03-12 20:00:00+00'
"""

PRODUCT_CLICKS_SQL = """
SELECT user_id, session_id, action_time, click_category_id, click_product_id
FROM user_visit_action WHERE click_product_id IS NOT NULL
"""

TASK11_COHORT_SQL = """
SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
WHERE u.age BETWEEN 37 AND 49 AND u.professional IN ('driver') AND u.city IN ('Jinguan', 'Hexi', 'Qingtan')
  AND a.action_time >= TIMESTAMPTZ '2024-03-02 00:00:00+00' AND a.action_time <= TIMESTAMPTZ '2024-03-07 12:00:00+00'
"""

ACTIONS_WITH_USERS_SQL = """
SELECT a.user_id, a.session_id, a.page_id, a.action_time, u.age, u.professional, u.city, u.sex
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
"""

CLICKS_WITH_DIMENSIONS_SQL = """
SELECT a.user_id, a.session_id, a.action_time, p.product_id, c.city_name, c.area, p.product_name, p.extend_info
FROM user_visit_action a
JOIN user_info u ON a.user_id = u.user_id
JOIN city_info c ON c.city_name = u.city
JOIN product_info p ON p.product_id = a.click_product_id
WHERE a.click_product_id IS NOT NULL
"""

ACTION_TIME_KEYS_SQL = """
SELECT session_id, action_time,
       strftime(action_time AT TIME ZONE 'UTC', '%Y%m%d') AS day_key,
       strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour_key,
       strftime(action_time AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute_key
FROM user_visit_action WHERE action_time IS NOT NULL
"""

CITY_AREA_LEVELS_SQL = """
SELECT city_id, city_name, area,
       CASE area WHEN '华东大区' THEN 'A级' WHEN '华中大区' THEN 'B级' WHEN '东北大区' THEN 'C级'
                 WHEN '西北大区' THEN 'D级' ELSE 'E级' END AS area_level
FROM city_info
"""

PRODUCT_STATUS_SQL = """
SELECT product_id, product_name,
  CASE WHEN extend_info IS NULL OR NOT json_valid(extend_info) OR json_type(extend_info) <> 'OBJECT' THEN NULL
       WHEN json_extract(extend_info, '$.product_status') IS NULL THEN '自营'
       WHEN TRY_CAST(json_extract_string(extend_info, '$.product_status') AS DOUBLE) IS NULL THEN NULL
       WHEN TRY_CAST(json_extract_string(extend_info, '$.product_status') AS DOUBLE) = 0 THEN '自营'
       ELSE '第三方' END AS product_status
FROM product_info
"""

# Each task's JSON parameters checked and typed; shared by the task-level expected-result SQL.
TASK_CHECKS_CTE = r"""
checked_text AS (
  SELECT task_id, task_type, task_param,
         coalesce(json_valid(task_param), false) AND json_type(CASE WHEN json_valid(task_param) THEN task_param
                                                                   ELSE '0' END) = 'OBJECT' AS is_object
  FROM task),
raw AS (
  SELECT task_id, task_type, is_object, CASE WHEN is_object THEN task_param ELSE '{}' END AS p
  FROM checked_text),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN coalesce(json_type(p, '$.ages'), 'NULL') ELSE 'NULL' END AS ages_type,
    CASE WHEN is_object THEN coalesce(json_type(p, '$.start_time'), 'NULL') ELSE 'NULL' END AS start_type,
    CASE WHEN is_object THEN coalesce(json_type(p, '$.end_time'), 'NULL') ELSE 'NULL' END AS end_type,
    CASE WHEN is_object THEN json_extract_string(p, '$.start_time') END AS start_text,
    CASE WHEN is_object THEN json_extract_string(p, '$.end_time') END AS end_text
  FROM raw),
checked AS (
  SELECT *,
    is_object
    AND (ages_type = 'NULL'
         OR (ages_type = 'ARRAY' AND json_array_length(p, '$.ages') = 0)
         OR (ages_type = 'ARRAY' AND json_array_length(p, '$.ages') = 2
             AND json_type(p, '$.ages[0]') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.ages[1]') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(p, '$.ages[0]') AS INTEGER)
                 <= TRY_CAST(json_extract_string(p, '$.ages[1]') AS INTEGER)))
    AND (start_type = 'NULL' OR (start_type = 'VARCHAR' AND (
         (regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_text, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(start_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL))))
    AND (end_type = 'NULL' OR (end_type = 'VARCHAR' AND (
         (regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_text, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(end_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL))))
    AND (NOT is_object OR coalesce(json_type(p, '$.page_flow'), 'NULL') = 'NULL'
         OR (json_type(p, '$.page_flow') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(p, '$.page_flow[*]'),
                                                       lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true)))
    AND (NOT is_object OR coalesce(json_type(p, '$.genders'), 'NULL') = 'NULL'
         OR (json_type(p, '$.genders') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(p, '$.genders[*]'), lambda x: json_type(x) = 'VARCHAR')), true)))
    AND (NOT is_object OR coalesce(json_type(p, '$.professionals'), 'NULL') = 'NULL'
         OR (json_type(p, '$.professionals') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(p, '$.professionals[*]'), lambda x: json_type(x) = 'VARCHAR')), true)))
    AND (NOT is_object OR coalesce(json_type(p, '$.cities'), 'NULL') = 'NULL'
         OR (json_type(p, '$.cities') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(p, '$.cities[*]'), lambda x: json_type(x) = 'VARCHAR')), true)))
    AS valid
  FROM fields),
params AS (
  SELECT task_id, task_type, valid,
    CASE WHEN valid AND ages_type = 'ARRAY' AND json_array_length(p, '$.ages') = 2
         THEN CAST(json_extract_string(p, '$.ages[0]') AS INTEGER) END AS age_lo,
    CASE WHEN valid AND ages_type = 'ARRAY' AND json_array_length(p, '$.ages') = 2
         THEN CAST(json_extract_string(p, '$.ages[1]') AS INTEGER) END AS age_hi,
    CASE WHEN valid AND coalesce(json_type(p, '$.genders'), 'NULL') <> 'NULL'
         THEN CAST(json_extract(p, '$.genders') AS VARCHAR[]) END AS genders,
    CASE WHEN valid AND coalesce(json_type(p, '$.professionals'), 'NULL') <> 'NULL'
         THEN CAST(json_extract(p, '$.professionals') AS VARCHAR[]) END AS professionals,
    CASE WHEN valid AND coalesce(json_type(p, '$.cities'), 'NULL') <> 'NULL'
         THEN CAST(json_extract(p, '$.cities') AS VARCHAR[]) END AS cities,
    CASE WHEN valid AND start_type = 'VARCHAR'
         THEN timezone('UTC', strptime(CASE WHEN length(start_text) = 10 THEN start_text || ' 00:00:00'
                                            ELSE start_text END, '%Y-%m-%d %H:%M:%S')) END AS start_time,
    CASE WHEN valid AND end_type = 'VARCHAR'
         THEN timezone('UTC', strptime(CASE WHEN length(end_text) = 10 THEN end_text || ' 00:00:00'
                                            ELSE end_text END, '%Y-%m-%d %H:%M:%S')) END AS end_time,
    CASE WHEN valid AND end_type = 'VARCHAR' THEN length(end_text) <> 10 END AS end_inclusive,
    CASE WHEN valid AND coalesce(json_type(p, '$.page_flow'), 'NULL') <> 'NULL'
         THEN CAST(json_extract(p, '$.page_flow') AS BIGINT[]) END AS page_flow
  FROM checked)
"""

TASK_PARAMS_SQL = "WITH" + TASK_CHECKS_CTE + "SELECT * FROM params"
