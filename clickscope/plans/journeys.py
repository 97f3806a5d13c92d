"""Reports on visitor behaviour over the whole action log, users known or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timekeys import parse_utc
from clickscope.operators import categories, journeys
from clickscope.operators.recommend import recommend_products
from clickscope.sources import read_actions, read_products


def user_retention(spark: SparkSession, source: str) -> DataFrame:
    """Of the users first seen on each day, how many are active again on each later day."""
    return journeys.user_retention(read_actions(spark, source))


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """How often each page is directly followed by each other page, or by the session's end."""
    return journeys.page_transitions(read_actions(spark, source))


def category_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """For each category, how many sessions click it, then order it, then pay for it."""
    return categories.purchase_funnel(read_actions(spark, source))


def products_clicked_together(spark: SparkSession, source: str) -> DataFrame:
    """For each product, the ten others most often clicked in the same session."""
    return journeys.products_clicked_together(read_actions(spark, source))


def product_clicks_before(spark: SparkSession, source: str, moment: str) -> DataFrame:
    """Product clicks of users before ``moment`` (UTC text)."""
    return (read_actions(spark, source)
            .where(F.col("user_id").isNotNull() & F.col("click_product_id").isNotNull()
                   & (F.col("action_time") < parse_utc(F.lit(moment))))
            .select("user_id", F.col("click_product_id").alias("product_id"),
                    F.col("click_category_id").alias("category_id")))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Ten products for every user active before 24 March 2024, learned from the clicks before that day."""
    return recommend_products(product_clicks_before(spark, source, "2024-03-24 00:00:00"), read_products(spark, source))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day FROM user_visit_action
              WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, day - first_day AS day_number, count(*) AS users, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = """
WITH ordered AS (
  SELECT session_id, action_time, page_id,
         lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS before
  FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL AND page_id IS NOT NULL),
views AS (SELECT page_id AS from_page,
                 lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
          FROM ordered WHERE before IS DISTINCT FROM page_id),
totals AS (SELECT from_page, count(*) AS n FROM views GROUP BY from_page)
SELECT from_page, to_page, count(*) AS transition_count, count(*) / any_value(n) AS share
FROM views JOIN totals USING (from_page) GROUP BY ALL
"""

CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH timed AS (SELECT * FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL),
orders AS (SELECT session_id, action_time, TRY_CAST(trim(c) AS BIGINT) AS category_id
           FROM (SELECT *, unnest(string_split(order_category_ids, ',')) AS c FROM timed)
           WHERE regexp_full_match(trim(c), '[+-]?[0-9]+')),
pays AS (SELECT session_id, action_time, TRY_CAST(trim(c) AS BIGINT) AS category_id
         FROM (SELECT *, unnest(string_split(pay_category_ids, ',')) AS c FROM timed)
         WHERE regexp_full_match(trim(c), '[+-]?[0-9]+')),
clicked AS (SELECT session_id, click_category_id AS category_id, min(action_time) AS t FROM timed
            WHERE click_category_id IS NOT NULL GROUP BY ALL),
ordered AS (SELECT session_id, category_id, min(o.action_time) AS t
            FROM clicked c JOIN orders o USING (session_id, category_id) WHERE o.action_time >= c.t GROUP BY ALL),
paid AS (SELECT DISTINCT session_id, category_id
         FROM ordered o JOIN pays p USING (session_id, category_id) WHERE p.action_time >= o.t)
SELECT c.category_id, count(*) AS clicked_sessions, count(o.t) AS ordered_sessions,
       count(p.session_id) AS paid_sessions
FROM clicked c LEFT JOIN ordered o USING (session_id, category_id) LEFT JOIN paid p USING (session_id, category_id)
GROUP BY c.category_id
"""

PRODUCTS_CLICKED_TOGETHER_SQL = """
WITH clicked AS (SELECT DISTINCT session_id, click_product_id AS p FROM user_visit_action
                 WHERE session_id IS NOT NULL AND click_product_id IS NOT NULL),
pairs AS (SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS session_count
          FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY ALL)
SELECT product_id, rank, other_product_id, session_count FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY session_count DESC, other_product_id) AS rank
  FROM pairs) WHERE rank <= 10
"""
