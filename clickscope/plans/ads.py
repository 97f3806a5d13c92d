"""Ad-traffic reports over the stored ad log, and the sink demonstrations.

Reports screen clicks against the final blacklist: users listed in
``ad_blacklist`` plus every user with more than ``THRESHOLD`` clicks on one
ad in one UTC day. The streaming job (``clickscope.streaming``) screens batch
by batch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.adlines import ad_line_rejects as rejects_of
from clickscope.functions.adlines import parse_ad_clicks
from clickscope.operators import ads
from clickscope.session import new_work_dir
from clickscope.sinks import append_missing, replace_board, upsert_partitions
from clickscope.sources import read_actions, read_ad_blacklist, read_ad_log, read_click_store

THRESHOLD = 2
TOP_N = 3


def ad_parse_lines(spark: SparkSession, source: str) -> DataFrame:
    return parse_ad_clicks(read_ad_log(spark, source))


def ad_line_rejects(spark: SparkSession, source: str) -> DataFrame:
    return rejects_of(read_ad_log(spark, source))


def _clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.valid_clicks(read_ad_log(spark, source))


def ad_abusive_users(spark: SparkSession, source: str) -> DataFrame:
    return ads.abusive_users(ads.user_ad_counts(_clicks(spark, source)), THRESHOLD)


def ad_new_offenders(spark: SparkSession, source: str) -> DataFrame:
    flagged = ads.abusive_users(ads.user_ad_counts(_clicks(spark, source)), THRESHOLD)
    return ads.new_offenders(flagged, read_ad_blacklist(spark, source))


def _screened(spark: SparkSession, source: str) -> DataFrame:
    clicks = _clicks(spark, source)
    listed = ads.final_blacklist(clicks, read_ad_blacklist(spark, source), THRESHOLD)
    return ads.exclude_blacklisted(clicks, listed)


def ad_exclude_blacklisted(spark: SparkSession, source: str) -> DataFrame:
    return _screened(spark, source).select("log_offset", "event_time", "date", "province", "city",
                                           "user_id", "ad_id")


def ad_geo_counts(spark: SparkSession, source: str) -> DataFrame:
    return ads.geo_counts(_screened(spark, source))


def ad_province_clicks(spark: SparkSession, source: str) -> DataFrame:
    return ads.province_clicks(ads.geo_counts(_screened(spark, source)))


def ad_province_top(spark: SparkSession, source: str) -> DataFrame:
    counts = ads.province_clicks(ads.geo_counts(_screened(spark, source)))
    return (ads.top_ads_by_province(counts, TOP_N)
            .select("province", F.col("rank").cast("int"), "date", "ad_id", "click_count"))


def ad_province_top_daily(spark: SparkSession, source: str) -> DataFrame:
    counts = ads.province_clicks(ads.geo_counts(_screened(spark, source)))
    return (ads.top_ads_by_province(counts, TOP_N, per_day=True)
            .select("date", "province", F.col("rank").cast("int"), "ad_id", "click_count"))


def sink_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Merge per-day user-ad counts of the log into a copy of the stored click table.

    The copy is partitioned by day; the merge rewrites only the days the new
    counts touch, and new values replace stored ones.
    """
    target = new_work_dir(spark, "ad-user-click-store")
    read_click_store(spark, source).write.partitionBy("click_date").parquet(target)
    counts = (ads.user_ad_counts(_clicks(spark, source))
              .select(F.col("date").alias("click_date"), "user_id", "ad_id", "click_count"))
    upsert_partitions(spark, target, counts, ["click_date", "user_id", "ad_id"], "click_date")
    return spark.read.parquet(target).select("click_date", "user_id", "ad_id", "click_count")


def sink_insert_missing(spark: SparkSession, source: str) -> DataFrame:
    """Append newly flagged users to a copy of the stored blacklist, each once; rerunning adds nothing."""
    target = new_work_dir(spark, "ad-blacklist")
    read_ad_blacklist(spark, source).write.parquet(target)
    flagged = ad_abusive_users(spark, source)
    append_missing(spark, target, flagged, ["user_id"], fill={"listed_at": F.current_timestamp()})
    return spark.read.parquet(target).select("user_id")


def sink_top_n(spark: SparkSession, source: str, split: dt.date = dt.date(2024, 3, 16)) -> DataFrame:
    """Build the province leaderboard in two merges: totals of days before ``split``, then of all days."""
    target = new_work_dir(spark, "ad-province-top3")
    totals = ads.province_clicks(ads.geo_counts(_clicks(spark, source)))
    columns = ["date", "province", "ad_id", "click_count"]
    order = [F.desc("click_count"), F.asc("date"), F.asc("ad_id")]
    for part in (totals.where(F.col("date") < F.lit(split)), totals):
        replace_board(spark, target, part, ["date", "province", "ad_id"], ["province"], order, TOP_N, columns)
    return spark.read.parquet(target).select(*columns)


# Expected-result SQL (DuckDB, tables as views under their names) stating what each report returns.

AD_CLICKS_CTE = r"""
fields AS (
  SELECT log_offset, arrival_time, value,
         regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM ad_log),
parsed AS (
  SELECT log_offset, arrival_time, CAST(f[1] AS BIGINT) AS epoch_ms, f[2] AS province, f[3] AS city,
         CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS INTEGER) AS ad_id
  FROM fields
  WHERE value IS NOT NULL AND len(f) >= 5
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL),
clicks AS (
  SELECT DISTINCT ON (log_offset) log_offset, arrival_time,
         epoch_us(arrival_time) // 2000000 AS batch,
         timezone('UTC', epoch_ms(epoch_ms)) AS event_time, CAST(epoch_ms(epoch_ms) AS DATE) AS date,
         province, city, user_id, ad_id
  FROM parsed),
daily AS (SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL),
flagged AS (SELECT DISTINCT user_id FROM daily WHERE click_count > 2),
final_blacklist AS (SELECT user_id FROM ad_blacklist UNION SELECT user_id FROM flagged),
screened AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM final_blacklist)),
geo AS (SELECT date, province, city, ad_id, count(*) AS click_count FROM screened GROUP BY ALL),
province_totals AS (SELECT date, province, ad_id, sum(click_count)::BIGINT AS click_count FROM geo GROUP BY ALL)
"""

PARSED_AD_CLICKS_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT log_offset, timezone('UTC', epoch_ms(epoch_ms)) AS event_time, province, city, user_id, ad_id FROM parsed
"""

ABUSIVE_USERS_SQL = "WITH" + AD_CLICKS_CTE + "SELECT user_id FROM flagged"

NEW_OFFENDERS_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT user_id FROM flagged WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""

CLICKS_WITHOUT_BLACKLISTED_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT log_offset, event_time, date, province, city, user_id, ad_id FROM screened
"""

GEO_AD_COUNTS_SQL = "WITH" + AD_CLICKS_CTE + "SELECT * FROM geo"

PROVINCE_AD_CLICKS_SQL = "WITH" + AD_CLICKS_CTE + "SELECT * FROM province_totals"

PROVINCE_TOP_ADS_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT province, rank, date, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS rank
  FROM province_totals) WHERE rank <= 3
"""

PROVINCE_DAILY_TOP_ADS_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT date, province, rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank
  FROM province_totals) WHERE rank <= 3
"""

MERGED_CLICK_STORE_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT click_date, user_id, ad_id, click_count FROM ad_user_click_store s
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.date = s.click_date AND d.user_id = s.user_id AND d.ad_id = s.ad_id)
UNION ALL
SELECT date AS click_date, user_id, ad_id, click_count FROM daily
"""

BLACKLIST_AFTER_INSERT_SQL = "WITH" + AD_CLICKS_CTE + """
SELECT user_id FROM ad_blacklist
UNION ALL
SELECT user_id FROM flagged WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
"""

TWO_MERGE_PROVINCE_BOARD_SQL = "WITH" + AD_CLICKS_CTE + r""",
all_totals AS (SELECT date, province, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL),
first_board AS (
  SELECT date, province, ad_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS rank
    FROM all_totals WHERE date < DATE '2024-03-16') WHERE rank <= 3),
merged AS (
  SELECT * FROM first_board b WHERE NOT EXISTS (
    SELECT 1 FROM all_totals t WHERE t.date = b.date AND t.province = b.province AND t.ad_id = b.ad_id)
  UNION ALL SELECT * FROM all_totals)
SELECT date, province, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS rank
  FROM merged) WHERE rank <= 3
"""


def ad_blacklist_history(spark: SparkSession, source: str) -> DataFrame:
    """For each user the log reveals as abusive: when and on which day and ad it first crossed.

    Batches are 2-second periods of arrival time, as the stream job sees them.
    """
    return ads.offense_history(_clicks(spark, source), THRESHOLD)


BLACKLIST_HISTORY_SQL = "WITH" + AD_CLICKS_CTE + """,
ranked AS (SELECT date, user_id, ad_id, batch,
                  row_number() OVER (PARTITION BY date, user_id, ad_id ORDER BY batch) AS rn FROM clicks),
crossings AS (SELECT user_id, date, ad_id, batch AS first_batch FROM ranked WHERE rn = 3),
at_end AS (SELECT x.user_id, x.first_batch, x.date, x.ad_id, count(*) AS clicks_then
           FROM crossings x JOIN clicks c ON c.user_id = x.user_id AND c.date = x.date AND c.ad_id = x.ad_id
           WHERE c.batch <= x.first_batch GROUP BY ALL)
SELECT user_id, first_batch, date, ad_id, clicks_then FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_batch, date, ad_id) AS r FROM at_end)
WHERE r = 1
"""

AD_LINE_REJECTS_SQL = r"""
WITH fields AS (
  SELECT log_offset, arrival_time, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM ad_log),
split AS (
  SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '\s+') END AS f FROM fields),
typed AS (
  SELECT *, len(f) AS n,
         regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AS epoch_ok,
         regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS user_ok,
         regexp_full_match(coalesce(f[5], ''), '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AS ad_ok
  FROM split),
reasons AS (
  SELECT log_offset, arrival_time, value,
    CASE WHEN value IS NULL THEN 'null message'
         WHEN n = 0 THEN 'empty message'
         WHEN n < 5 THEN 'only ' || CAST(n AS VARCHAR) || ' fields'
         WHEN NOT epoch_ok THEN 'epoch_ms is not an integer'
         WHEN NOT user_ok THEN 'user_id is not an integer'
         WHEN NOT ad_ok THEN 'ad_id is not a 32-bit integer' END AS reason
  FROM typed)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""


def ad_blacklist_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per day, users banned from the ad stream and their clicks screened out afterwards."""
    return ads.ban_audit(_clicks(spark, source), read_ad_blacklist(spark, source), THRESHOLD)


def ad_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Payments credited to the buyer's last ad click within 24 hours before them, per day and ad."""
    payments = read_actions(spark, source).where(F.col("pay_category_ids").isNotNull()
                                                 | F.col("pay_product_ids").isNotNull())
    return ads.ad_conversions(_screened(spark, source), payments)


BLACKLIST_AUDIT_SQL = "WITH" + AD_CLICKS_CTE + """,
ranked AS (SELECT user_id, batch, row_number() OVER (PARTITION BY date, user_id, ad_id ORDER BY batch) AS rn
           FROM clicks),
bans AS (
  SELECT user_id, -1 AS first_batch, CAST(min(listed_at) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM ad_blacklist GROUP BY user_id
  UNION ALL
  SELECT user_id, min(batch), CAST(epoch_ms(min(batch) * 2000) AS DATE) FROM ranked
  WHERE rn = 3 AND user_id NOT IN (SELECT user_id FROM ad_blacklist) GROUP BY user_id)
SELECT b.date, count(DISTINCT b.user_id) AS offenders, count(c.log_offset) AS screened_clicks
FROM bans b LEFT JOIN clicks c ON c.user_id = b.user_id AND c.batch > b.first_batch GROUP BY b.date
"""

AD_CONVERSION_SQL = "WITH" + AD_CLICKS_CTE + """,
payments AS (SELECT row_number() OVER () AS payment, user_id, action_time FROM user_visit_action
             WHERE (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)
               AND user_id IS NOT NULL AND action_time IS NOT NULL),
credited AS (
  SELECT payment, arg_max(log_offset, (event_time, log_offset)) AS log_offset
  FROM payments p JOIN screened s ON s.user_id = p.user_id AND s.event_time <= p.action_time
                                 AND s.event_time >= p.action_time - INTERVAL 24 HOUR
  GROUP BY payment)
SELECT date, ad_id, count(DISTINCT s.log_offset) AS click_count, count(DISTINCT c.log_offset) AS converted_clicks,
       count(c.payment) AS payment_count
FROM screened s LEFT JOIN credited c ON c.log_offset = s.log_offset GROUP BY date, ad_id
"""


def ad_reach(spark: SparkSession, source: str) -> DataFrame:
    """How many different users each ad reaches, by day, by province and over the whole campaign."""
    return ads.reach(_screened(spark, source))


AD_REACH_SQL = "WITH" + AD_CLICKS_CTE + """,
per_user AS (SELECT date, province, ad_id, user_id, count(*) AS n FROM screened
             GROUP BY CUBE (date, province, ad_id), user_id)
SELECT date, province, ad_id, count(*) AS users, count(*) FILTER (n > 1) AS repeat_users, sum(n)::BIGINT AS click_count
FROM per_user GROUP BY date, province, ad_id
"""
