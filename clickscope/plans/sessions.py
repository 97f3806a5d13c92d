"""Session reports over the cohort of all known users, and the session job of one task.

The reports take a source folder holding the tables; the session job takes
a task id and honours the task's demographic conditions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import categories as cat
from clickscope.operators import sampling as smp
from clickscope.operators import sessions as ses
from clickscope.operators.groups import per_group
from clickscope.operators.joins import session_details as details_of
from clickscope.plans.common import fan_out, task_cohort, user_cohort
from clickscope.session import new_work_dir
from clickscope.sinks import write_task_result

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
TOP_CATEGORIES = 10
TOP_SESSIONS = 10

DETAIL_COLUMNS = ["user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
                  "pay_category_ids", "pay_product_ids"]


def session_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Steps and duration of every session of known users."""
    return ses.session_metrics(user_cohort(spark, source))


def session_duration_histogram(spark: SparkSession, source: str) -> DataFrame:
    return ses.duration_histogram(ses.session_metrics(user_cohort(spark, source)))


def session_step_histogram(spark: SparkSession, source: str) -> DataFrame:
    return ses.step_histogram(ses.session_metrics(user_cohort(spark, source)))


def session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Session count and bucket shares over all sessions of known users."""
    return ses.session_stats(ses.session_metrics(user_cohort(spark, source)))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    return cat.category_counts(user_cohort(spark, source))


def category_counts_split(spark: SparkSession, source: str) -> DataFrame:
    return cat.category_counts(user_cohort(spark, source), split_ids=True)


def top_categories(spark: SparkSession, source: str) -> DataFrame:
    return cat.top_categories(cat.category_counts(user_cohort(spark, source)), TOP_CATEGORIES)


def _top_session_frames(cohort: DataFrame):
    top = cat.top_categories(cat.category_counts(cohort), TOP_CATEGORIES)
    clicks = cat.category_session_clicks(cohort, top)
    return top, clicks, cat.top_sessions_by_category(clicks, TOP_SESSIONS)


def category_session_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Clicks per session on each of the ten leading categories."""
    return _top_session_frames(user_cohort(spark, source))[1]


def top_category_sessions(spark: SparkSession, source: str) -> DataFrame:
    """The ten most active sessions of each leading category."""
    return _top_session_frames(user_cohort(spark, source))[2]


def top_session_details(spark: SparkSession, source: str) -> DataFrame:
    """Every cohort action of the leading categories' top sessions."""
    cohort = user_cohort(spark, source)
    return details_of(cohort, _top_session_frames(cohort)[2]).select(*DETAIL_COLUMNS)


def hourly_quotas(spark: SparkSession, source: str) -> DataFrame:
    return smp.hourly_quotas(smp.sample_frame(user_cohort(spark, source)), SAMPLE_SIZE)


def sample_actions(spark: SparkSession, source: str) -> DataFrame:
    """1,000 action rows drawn with replacement, quotas per hour, seed 42."""
    return smp.sample_actions(smp.sample_frame(user_cohort(spark, source)), SAMPLE_SIZE, SAMPLE_SEED)


def sample_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Up to 1,000 distinct sessions, quotas per start hour, seed 42."""
    return smp.sample_sessions(smp.sample_frame(user_cohort(spark, source)), SAMPLE_SIZE, SAMPLE_SEED)


def sample_summary(spark: SparkSession, source: str) -> DataFrame:
    drawn = smp.sample_actions(smp.sample_frame(user_cohort(spark, source)), SAMPLE_SIZE, SAMPLE_SEED)
    return smp.summarize_sessions(drawn)


def session_details(spark: SparkSession, source: str) -> DataFrame:
    """Every cohort action (null times included) of the sessions drawn by ``sample_actions``."""
    cohort = user_cohort(spark, source)
    drawn = smp.sample_actions(smp.sample_frame(cohort), SAMPLE_SIZE, SAMPLE_SEED)
    return details_of(cohort, drawn).select(*DETAIL_COLUMNS)


def _these_tasks(stored: DataFrame, task_ids: DataFrame) -> DataFrame:
    return (stored.withColumn("task_id", F.col("task_id").cast("int"))
            .join(F.broadcast(task_ids), "task_id", "left_semi"))


def write_session_tables(cohort: DataFrame, task_ids: DataFrame, out: str,
                         mapping: DataFrame | None = None) -> None:
    """The five session tables for every task in ``cohort`` (with ``task_id`` or ``task_ids``), under ``out``.

    Writes session_aggr_stat, session_random_extract, session_detail,
    top10_category and top10_category_session, partitioned by task; a rerun
    replaces only the tasks present. Sampling quotas, rankings and
    statistics are computed for all tasks together, each table reading only the columns it needs. With a
    ``mapping`` from ``plans.common.share_identical``, ``cohort`` holds the
    representative tasks and every table is copied to the tasks they stand for.
    """
    by = ("task_id",)

    ran = [row.task_id for row in (task_ids if mapping is None else mapping).select("task_id").collect()]

    def store(df: DataFrame, table: str) -> None:
        write_task_result(df if mapping is None else fan_out(df, mapping), f"{out}/{table}", ran)

    stats = ses.session_stats(ses.session_metrics(cohort, by), by)
    # A task without sessions has a row too.
    store(task_ids.join(stats, "task_id", "left")
          .select("task_id", F.coalesce("session_count", F.lit(0)).alias("session_count"), *ses.STAT_COLUMNS[1:]),
          "session_aggr_stat")

    drawn = smp.sample_actions(smp.sample_frame(cohort), SAMPLE_SIZE, SAMPLE_SEED, by)
    summary = smp.summarize_sessions(drawn, by)
    store(summary.select("task_id", "session_id", "start_time", "end_time", "search_keywords"),
          "session_random_extract")
    # Later steps read back what was written: the sample is not drawn twice, and
    # their lineage starts at the stored table.
    spark = cohort.sparkSession
    sampled = _these_tasks(spark.read.parquet(f"{out}/session_random_extract"), task_ids).select("task_id", "session_id")
    detail = (per_group(cohort.join(F.broadcast(sampled.select("session_id").distinct()), "session_id", "left_semi"), by)
              .join(F.broadcast(sampled), ["task_id", "session_id"], "left_semi"))
    store(detail.select("task_id", *DETAIL_COLUMNS), "session_detail")

    top = cat.top_categories(cat.category_counts(cohort, by=by), TOP_CATEGORIES, by)
    store(top.select("task_id", "category_id", "click_count", "order_count", "pay_count"), "top10_category")
    top = _these_tasks(spark.read.parquet(f"{out}/top10_category"), task_ids)
    clicks = cat.category_session_clicks(cohort, top, by)
    top_sessions = cat.top_sessions_by_category(clicks, TOP_SESSIONS, by)
    store(top_sessions.select("task_id", "category_id", "session_id", "click_count"),
          "top10_category_session")


def run_session_job(spark: SparkSession, source: str, task_id: int, out: str) -> DataFrame:
    """The session job of one task, honouring its demographic conditions only.

    Returns the task's top10_category_session rows as stored.
    """
    _, cohort = task_cohort(spark, source, task_id, "demographics")
    tag = F.lit(task_id).cast("int").alias("task_id")
    ids = spark.createDataFrame([(task_id,)], "task_id int")
    write_session_tables(cohort.select(tag, "*"), ids, out)
    return (spark.read.parquet(f"{out}/top10_category_session")
            .where(F.col("task_id") == task_id)
            .select(F.col("task_id").cast("int"), "category_id", "session_id", "click_count"))


def session_report_job(spark: SparkSession, source: str, task_id: int = 3) -> DataFrame:
    """Run the session job of a task (by default task 3) into a fresh folder."""
    return run_session_job(spark, source, task_id, new_work_dir(spark, "session-job"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

_COHORT = """
cohort AS (SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id),
metrics AS (
  SELECT session_id, count(*) AS step_count,
         CAST(floor(epoch(max(action_time))) AS BIGINT) - CAST(floor(epoch(min(action_time))) AS BIGINT)
           AS duration_seconds
  FROM cohort WHERE session_id IS NOT NULL GROUP BY session_id)
"""

SESSION_METRICS_SQL = "WITH" + _COHORT + "SELECT * FROM metrics"

SESSION_DURATION_HISTOGRAM_SQL = "WITH" + _COHORT + """
SELECT 'period_1s_3s' AS bucket, count(*) FILTER (WHERE duration_seconds BETWEEN 1 AND 3) AS session_count FROM metrics
UNION ALL SELECT 'period_4s_6s', count(*) FILTER (WHERE duration_seconds BETWEEN 4 AND 6) FROM metrics
UNION ALL SELECT 'period_7s_9s', count(*) FILTER (WHERE duration_seconds BETWEEN 7 AND 9) FROM metrics
UNION ALL SELECT 'period_10s_30s', count(*) FILTER (WHERE duration_seconds BETWEEN 10 AND 30) FROM metrics
UNION ALL SELECT 'period_30s_60s', count(*) FILTER (WHERE duration_seconds BETWEEN 31 AND 59) FROM metrics
UNION ALL SELECT 'period_1m_3m', count(*) FILTER (WHERE duration_seconds BETWEEN 60 AND 179) FROM metrics
UNION ALL SELECT 'period_3m_10m', count(*) FILTER (WHERE duration_seconds BETWEEN 180 AND 599) FROM metrics
UNION ALL SELECT 'period_10m_30m', count(*) FILTER (WHERE duration_seconds BETWEEN 600 AND 1799) FROM metrics
UNION ALL SELECT 'period_30m', count(*) FILTER (WHERE duration_seconds >= 1800) FROM metrics
"""

SESSION_STEP_HISTOGRAM_SQL = "WITH" + _COHORT + """
SELECT 'step_1_3' AS bucket, count(*) FILTER (WHERE step_count BETWEEN 1 AND 3) AS session_count FROM metrics
UNION ALL SELECT 'step_4_6', count(*) FILTER (WHERE step_count BETWEEN 4 AND 6) FROM metrics
UNION ALL SELECT 'step_7_9', count(*) FILTER (WHERE step_count BETWEEN 7 AND 9) FROM metrics
UNION ALL SELECT 'step_10_30', count(*) FILTER (WHERE step_count BETWEEN 10 AND 30) FROM metrics
UNION ALL SELECT 'step_30_60', count(*) FILTER (WHERE step_count BETWEEN 31 AND 60) FROM metrics
UNION ALL SELECT 'step_60', count(*) FILTER (WHERE step_count >= 61) FROM metrics
"""

_SHARES = """
SELECT count(*) AS session_count,
  count(*) FILTER (WHERE duration_seconds BETWEEN 1 AND 3) / NULLIF(count(*), 0) AS period_1s_3s,
  count(*) FILTER (WHERE duration_seconds BETWEEN 4 AND 6) / NULLIF(count(*), 0) AS period_4s_6s,
  count(*) FILTER (WHERE duration_seconds BETWEEN 7 AND 9) / NULLIF(count(*), 0) AS period_7s_9s,
  count(*) FILTER (WHERE duration_seconds BETWEEN 10 AND 30) / NULLIF(count(*), 0) AS period_10s_30s,
  count(*) FILTER (WHERE duration_seconds BETWEEN 31 AND 59) / NULLIF(count(*), 0) AS period_30s_60s,
  count(*) FILTER (WHERE duration_seconds BETWEEN 60 AND 179) / NULLIF(count(*), 0) AS period_1m_3m,
  count(*) FILTER (WHERE duration_seconds BETWEEN 180 AND 599) / NULLIF(count(*), 0) AS period_3m_10m,
  count(*) FILTER (WHERE duration_seconds BETWEEN 600 AND 1799) / NULLIF(count(*), 0) AS period_10m_30m,
  count(*) FILTER (WHERE duration_seconds >= 1800) / NULLIF(count(*), 0) AS period_30m,
  count(*) FILTER (WHERE step_count BETWEEN 1 AND 3) / NULLIF(count(*), 0) AS step_1_3,
  count(*) FILTER (WHERE step_count BETWEEN 4 AND 6) / NULLIF(count(*), 0) AS step_4_6,
  count(*) FILTER (WHERE step_count BETWEEN 7 AND 9) / NULLIF(count(*), 0) AS step_7_9,
  count(*) FILTER (WHERE step_count BETWEEN 10 AND 30) / NULLIF(count(*), 0) AS step_10_30,
  count(*) FILTER (WHERE step_count BETWEEN 31 AND 60) / NULLIF(count(*), 0) AS step_30_60,
  count(*) FILTER (WHERE step_count >= 61) / NULLIF(count(*), 0) AS step_60
FROM metrics
"""

SESSION_STATS_SQL = "WITH" + _COHORT + _SHARES

_CATEGORY_COUNTS = """,
clicks AS (SELECT click_category_id AS category_id, count(*) AS click_count FROM cohort
           WHERE click_category_id IS NOT NULL GROUP BY 1),
orders AS (SELECT order_category_ids AS k, count(*) AS n FROM cohort WHERE order_category_ids IS NOT NULL GROUP BY 1),
pays AS (SELECT pay_category_ids AS k, count(*) AS n FROM cohort WHERE pay_category_ids IS NOT NULL GROUP BY 1),
counts AS (
  SELECT c.category_id, c.click_count, coalesce(o.n, 0) AS order_count, coalesce(p.n, 0) AS pay_count
  FROM clicks c LEFT JOIN orders o ON o.k = CAST(c.category_id AS VARCHAR)
  LEFT JOIN pays p ON p.k = CAST(c.category_id AS VARCHAR)),
top10 AS (
  SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank, *
  FROM counts ORDER BY rank LIMIT 10),
session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM cohort
  WHERE session_id IS NOT NULL AND click_category_id IN (SELECT category_id FROM top10) GROUP BY 1, 2),
top_sessions AS (
  SELECT * FROM (SELECT category_id,
      row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank,
      session_id, click_count FROM session_clicks) WHERE rank <= 10)
"""

CATEGORY_COUNTS_SQL = "WITH" + _COHORT + _CATEGORY_COUNTS + "SELECT * FROM counts"

CATEGORY_COUNTS_SPLIT_SQL = """
WITH cohort AS (SELECT row_number() OVER () AS rid, a.* FROM user_visit_action a
                JOIN user_info u ON a.user_id = u.user_id),
clicks AS (SELECT click_category_id AS category_id, count(*) AS click_count FROM cohort
           WHERE click_category_id IS NOT NULL GROUP BY 1),
order_ids AS (SELECT rid, trim(unnest(string_split(order_category_ids, ','))) AS p FROM cohort
              WHERE order_category_ids IS NOT NULL),
pay_ids AS (SELECT rid, trim(unnest(string_split(pay_category_ids, ','))) AS p FROM cohort
            WHERE pay_category_ids IS NOT NULL),
orders AS (SELECT CAST(p AS BIGINT) AS category_id, count(DISTINCT rid) AS n FROM order_ids
           WHERE regexp_full_match(p, '[+-]?[0-9]+') GROUP BY 1),
pays AS (SELECT CAST(p AS BIGINT) AS category_id, count(DISTINCT rid) AS n FROM pay_ids
         WHERE regexp_full_match(p, '[+-]?[0-9]+') GROUP BY 1)
SELECT c.category_id, c.click_count, coalesce(o.n, 0) AS order_count, coalesce(y.n, 0) AS pay_count
FROM clicks c LEFT JOIN orders o USING (category_id) LEFT JOIN pays y USING (category_id)
"""

TOP_CATEGORIES_SQL = "WITH" + _COHORT + _CATEGORY_COUNTS + "SELECT * FROM top10"

CATEGORY_SESSION_CLICKS_SQL = "WITH" + _COHORT + _CATEGORY_COUNTS + "SELECT * FROM session_clicks"

TOP_CATEGORY_SESSIONS_SQL = "WITH" + _COHORT + _CATEGORY_COUNTS + "SELECT * FROM top_sessions"

TOP_SESSION_DETAILS_SQL = "WITH" + _COHORT + _CATEGORY_COUNTS + """
SELECT user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM cohort WHERE session_id IN (SELECT session_id FROM top_sessions)
"""

_SAMPLE = """,
frame AS (SELECT *, strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour FROM cohort
          WHERE action_time IS NOT NULL AND session_id IS NOT NULL),
per_hour AS (SELECT hour, count(*) AS action_count FROM frame GROUP BY hour),
total AS (SELECT sum(action_count) AS n FROM per_hour),
quotas AS (SELECT hour, action_count, action_count / n AS share,
                  CAST((least(n, 1000) * action_count) // n AS BIGINT) AS quota FROM per_hour, total),
numbered AS (
  SELECT frame.*, row_number() OVER (PARTITION BY hour ORDER BY
      action_time ASC NULLS FIRST, session_id ASC NULLS FIRST, page_id ASC NULLS FIRST,
      search_keyword ASC NULLS FIRST, click_category_id ASC NULLS FIRST, click_product_id ASC NULLS FIRST,
      order_category_ids ASC NULLS FIRST, order_product_ids ASC NULLS FIRST, pay_category_ids ASC NULLS FIRST,
      pay_product_ids ASC NULLS FIRST, user_id ASC NULLS FIRST) - 1 AS pos
  FROM frame),
draws AS (SELECT hour, action_count, unnest(range(1, quota + 1)) AS draw FROM quotas WHERE quota > 0),
picks AS (SELECT hour, draw,
                 ('0x' || substr(md5('42|' || hour || '|' || CAST(draw AS VARCHAR)), 1, 15))::BIGINT
                   % action_count AS pos FROM draws),
drawn AS (SELECT p.hour, p.draw, n.user_id, n.session_id, n.page_id, n.action_time, n.search_keyword
          FROM picks p JOIN numbered n ON n.hour = p.hour AND n.pos = p.pos)
"""

HOURLY_QUOTAS_SQL = "WITH" + _COHORT + _SAMPLE + "SELECT hour, action_count, share, quota FROM quotas"

SAMPLE_ACTIONS_SQL = "WITH" + _COHORT + _SAMPLE + "SELECT * FROM drawn"

SAMPLE_SUMMARY_SQL = "WITH" + _COHORT + _SAMPLE + """
SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
       coalesce(string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword), '') AS search_keywords
FROM drawn GROUP BY session_id
"""

SAMPLED_SESSION_DETAILS_SQL = "WITH" + _COHORT + _SAMPLE + """
SELECT user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM cohort WHERE session_id IN (SELECT session_id FROM drawn)
"""

SAMPLE_SESSIONS_SQL = "WITH" + _COHORT + """,
frame AS (SELECT * FROM cohort WHERE action_time IS NOT NULL AND session_id IS NOT NULL),
sessions AS (SELECT session_id, min(action_time) AS start_time FROM frame GROUP BY session_id),
keyed AS (SELECT *, strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour,
                 ('0x' || substr(md5('42|' || session_id), 1, 15))::BIGINT AS h FROM sessions),
per_hour AS (SELECT hour, count(*) AS s FROM keyed GROUP BY hour),
total AS (SELECT sum(s) AS n FROM per_hour),
quotas AS (SELECT hour, (least(n, 1000) * s) // n AS quota FROM per_hour, total),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY h, session_id) AS rn FROM keyed)
SELECT r.hour, r.session_id, r.start_time FROM ranked r JOIN quotas q ON q.hour = r.hour WHERE r.rn <= q.quota
"""

TASK3_TOP_SESSIONS_SQL = """
WITH cohort AS (SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
                WHERE u.age BETWEEN 20 AND 40 AND u.sex IN ('女') AND u.professional IN ('engineer', 'teacher')
                  AND u.city IN ('Lanqiao', 'Meixu'))""" + _CATEGORY_COUNTS + """
SELECT 3 AS task_id, category_id, session_id, click_count FROM top_sessions
"""
