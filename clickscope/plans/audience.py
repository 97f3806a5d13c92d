"""Reports on the shop's users: daily activity, profiles, category audiences and search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import ads, audience
from clickscope.plans.ads import AD_CLICKS_CTE
from clickscope.sources import read_actions, read_ad_log, read_users


def daily_site_report(spark: SparkSession, source: str) -> DataFrame:
    """For each day, the users active that day, week and month, and how many sessions search, order and pay."""
    return audience.daily_report(read_actions(spark, source))


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """For each registered user, activity, purchases, favourite category and ad clicks."""
    clicks = ads.valid_clicks(read_ad_log(spark, source))
    return audience.user_profiles(read_users(spark, source), read_actions(spark, source), clicks)


def category_audience(spark: SparkSession, source: str) -> DataFrame:
    """Which ages, sexes, professions and cities each category attracts more than the shop as a whole."""
    return audience.category_audience(read_actions(spark, source), read_users(spark, source))


def search_keyword_report(spark: SparkSession, source: str) -> DataFrame:
    """Which search keywords lead to clicks and payments in the same session."""
    return audience.search_keywords(read_actions(spark, source))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

DAILY_SITE_SQL = """
WITH rows AS (SELECT *, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day FROM user_visit_action
              WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM rows),
active AS (SELECT DISTINCT user_id, day FROM rows),
users AS (SELECT date, count(DISTINCT CASE WHEN day = date THEN user_id END) AS users_1d,
                 count(DISTINCT CASE WHEN day > date - 7 THEN user_id END) AS users_7d,
                 count(DISTINCT user_id) AS users_30d
          FROM days LEFT JOIN active ON day BETWEEN date - 29 AND date GROUP BY date)
SELECT users.date, any_value(users_1d) AS users_1d, any_value(users_7d) AS users_7d, any_value(users_30d) AS users_30d,
       count(DISTINCT session_id) AS session_count,
       count(DISTINCT CASE WHEN search_keyword IS NOT NULL THEN session_id END) AS search_sessions,
       count(DISTINCT CASE WHEN coalesce(order_category_ids, order_product_ids) IS NOT NULL THEN session_id END)
         AS order_sessions,
       count(DISTINCT CASE WHEN coalesce(pay_category_ids, pay_product_ids) IS NOT NULL THEN session_id END)
         AS pay_sessions
FROM users LEFT JOIN rows ON day = users.date GROUP BY users.date
"""

USER_PROFILES_SQL = "WITH" + AD_CLICKS_CTE + """,
activity AS (
  SELECT user_id, min(action_time) AS first_active, max(action_time) AS last_active,
         count(DISTINCT CAST(action_time AT TIME ZONE 'UTC' AS DATE)) AS active_days,
         count(DISTINCT session_id) AS session_count,
         count(DISTINCT CASE WHEN coalesce(pay_category_ids, pay_product_ids) IS NOT NULL THEN session_id END)
           AS paid_sessions
  FROM user_visit_action GROUP BY user_id),
favourites AS (
  SELECT user_id, click_category_id AS favourite_category_id FROM user_visit_action
  WHERE click_category_id IS NOT NULL GROUP BY user_id, click_category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1),
ad_clicks AS (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id)
SELECT u.user_id, age, sex, professional, city, first_active, last_active, coalesce(active_days, 0) AS active_days,
       coalesce(session_count, 0) AS session_count, coalesce(paid_sessions, 0) AS paid_sessions,
       favourite_category_id, coalesce(n, 0) AS ad_click_count
FROM user_info u LEFT JOIN activity USING (user_id) LEFT JOIN favourites USING (user_id)
LEFT JOIN ad_clicks USING (user_id)
"""

CATEGORY_AUDIENCE_SQL = """
WITH traits AS (
  SELECT DISTINCT user_id, attribute, value FROM (
    SELECT user_id, 'sex' AS attribute, sex AS value FROM user_info
    UNION ALL SELECT user_id, 'professional', professional FROM user_info
    UNION ALL SELECT user_id, 'city', city FROM user_info
    UNION ALL SELECT user_id, 'age', CAST(age // 10 * 10 AS VARCHAR) FROM user_info) WHERE value IS NOT NULL),
visits AS (SELECT DISTINCT click_category_id AS category_id, user_id FROM user_visit_action
           WHERE click_category_id IS NOT NULL),
shop AS (SELECT attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
         FROM (SELECT DISTINCT user_id FROM visits) JOIN traits USING (user_id) GROUP BY attribute, value),
counts AS (SELECT category_id, attribute, value, count(*) AS visitors,
                  count(*) / sum(count(*)) OVER (PARTITION BY category_id, attribute) AS share
           FROM visits JOIN traits USING (user_id) GROUP BY category_id, attribute, value)
SELECT category_id, attribute, value, visitors, c.share, c.share / s.share AS affinity
FROM counts c JOIN shop s USING (attribute, value)
"""

SEARCH_KEYWORDS_SQL = r"""
WITH plain AS (
  SELECT session_id, action_time, coalesce(click_category_id, click_product_id) IS NOT NULL AS clicked,
         coalesce(pay_category_ids, pay_product_ids) IS NOT NULL AS paid,
         nullif(trim(regexp_replace(lower(translate(search_keyword,
           (SELECT string_agg(chr(CAST(c AS INTEGER)), '' ORDER BY c) FROM range(65281, 65375) r(c)),
           (SELECT string_agg(chr(CAST(c AS INTEGER)), '' ORDER BY c) FROM range(33, 127) r(c)))),
           '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), '') AS keyword
  FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL),
latest AS (SELECT *, max(CASE WHEN keyword IS NOT NULL THEN action_time END)
                       OVER (PARTITION BY session_id ORDER BY action_time) AS search_time FROM plain),
followed AS (SELECT session_id, search_time, bool_or(clicked) AS clicked, bool_or(paid) AS paid
             FROM latest WHERE search_time IS NOT NULL GROUP BY session_id, search_time)
SELECT keyword, count(DISTINCT p.session_id) AS searched_sessions,
       count(DISTINCT CASE WHEN f.clicked THEN p.session_id END) AS clicked_sessions,
       count(DISTINCT CASE WHEN f.paid THEN p.session_id END) AS paid_sessions
FROM plain p JOIN followed f ON f.session_id = p.session_id AND f.search_time = p.action_time
WHERE keyword IS NOT NULL GROUP BY keyword
"""
