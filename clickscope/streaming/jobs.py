"""Starting the stream jobs, and reports that run them over a stored topic.

Each report streams the stored ``ad_log`` of a source folder with an
``availableNow`` trigger into a fresh folder under the checkpoint root, waits
for it and returns the final state of one output table.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.timekeys import utc_date
from clickscope.operators import ads
from clickscope.session import new_work_dir, path_exists
from clickscope.sinks import upsert_partitions
from clickscope.sources import table_path
from clickscope.streaming.pipeline import AdTopicJob, AdTrafficJob, UserCountsJob
from clickscope.streaming.source import read_ad_stream

THRESHOLD = 2
AVAILABLE_NOW = {"availableNow": True}
#: Files of a stored topic taken into one micro-batch.
MAX_FILES = 256


def upsert_changed(changed: DataFrame, out: str, keys: list[str]) -> None:
    """Upsert the keys an update-mode aggregation changed into the day-partitioned table at ``out``.

    The batch arrives in the stream's own session, where adaptive execution is
    off; the changed rows are persisted first and written adaptively, with the
    setting restored before the stream plans its next batch.
    """
    spark = changed.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    rows = changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.count() == 0:
            return
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        if path_exists(spark, out):
            upsert_partitions(spark, out, rows, keys, "date")
        else:
            rows.hint("rebalance", "date").write.partitionBy("date").parquet(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        rows.unpersist()


def start_job(job: AdTopicJob, lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a job on a stream of raw messages, by default every 2 seconds.

    The checkpoint keeps how far the source was read and the job's folder what was made of it. Started again
    with both, also by another process, the job goes on where it stopped and loses or repeats nothing.
    """
    return (lines.select("log_offset", "arrival_time", "value").writeStream.foreachBatch(job)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def start_ad_pipeline(lines: DataFrame, out: str, checkpoint: str, listed: DataFrame | str | None = None,
                      threshold: int = THRESHOLD, trigger: dict | None = None) -> tuple[AdTrafficJob, StreamingQuery]:
    """Start the ad-traffic job; ``listed`` holds users banned outside the stream (a table path is read for every batch)."""
    job = AdTrafficJob(out, listed, threshold)
    return job, start_job(job, lines, checkpoint, trigger)


def _run(spark: SparkSession, source: str, make_job, out: str | None = None,
         max_files_per_trigger: int | None = MAX_FILES):
    """Stream a source folder's stored ad log through a new job until it is consumed."""
    out = out or new_work_dir(spark, "ad-stream")
    job = make_job(os.path.join(out, "tables"))
    lines = read_ad_stream(spark, table_path(source, "ad_log"), max_files_per_trigger=max_files_per_trigger)
    start_job(job, lines, os.path.join(out, "checkpoint"), AVAILABLE_NOW).awaitTermination()
    return job


def run_ad_pipeline(spark: SparkSession, source: str, out: str | None = None,
                    max_files_per_trigger: int | None = MAX_FILES) -> AdTrafficJob:
    """Stream a source folder's stored ad log through the ad-traffic job until it is consumed."""
    return _run(spark, source, lambda path: AdTrafficJob(path, table_path(source, "ad_blacklist"), THRESHOLD), out,
                max_files_per_trigger)


def ad_traffic_stream_job(spark: SparkSession, source: str) -> DataFrame:
    """The final province leaderboard of the stream job."""
    return run_ad_pipeline(spark, source).read(spark, "ad_province_top3")


def stream_province_top(spark: SparkSession, source: str) -> DataFrame:
    return ad_traffic_stream_job(spark, source)


def stream_province_top_daily(spark: SparkSession, source: str) -> DataFrame:
    """The three leading ads of every day and province, as the stream job keeps them."""
    return run_ad_pipeline(spark, source).read(spark, "ad_province_top3_daily")


def stream_blacklist(spark: SparkSession, source: str) -> DataFrame:
    """The blacklist after the stream: listed users and each offender with its first batch."""
    return run_ad_pipeline(spark, source).read(spark, "ad_blacklist")


def stream_geo_ad_counts(spark: SparkSession, source: str) -> DataFrame:
    return run_ad_pipeline(spark, source).read(spark, "ad_stat")


def stream_click_trend(spark: SparkSession, source: str) -> DataFrame:
    """Screened clicks per minute and ad, as stored (``yyyyMMddHH``, ``mm``)."""
    return run_ad_pipeline(spark, source).read(spark, "ad_click_trend")


def ad_trend_last_hour(spark: SparkSession, source: str) -> DataFrame:
    return ads.last_hour(ads.trend_minutes(stream_click_trend(spark, source)))


def stream_sliding_counts(spark: SparkSession, source: str) -> DataFrame:
    """Screened clicks per ad in windows of 4 seconds that begin every 2 seconds."""
    return ads.windows_from_panes(run_ad_pipeline(spark, source).read(spark, "ad_click_panes"))


def stream_ad_source(spark: SparkSession, source: str) -> DataFrame:
    """The topic as parsed clicks, each once; messages that don't parse are kept with the reason."""
    return _run(spark, source, AdTopicJob).clicks(spark)


def stream_user_ad_counts(spark: SparkSession, source: str) -> DataFrame:
    """Running clicks per (day, user, ad) over the unscreened stream. A late click counts on its own day."""
    return _run(spark, source, UserCountsJob).read(spark, "ad_user_click_count").drop("earliest")


def start_watermarked_geo_counts(screened: DataFrame, out: str, checkpoint: str, delay: str = "1 hour",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Screened clicks per day, province, city and ad with an event-time watermark.

    Days are tumbling event-time windows, so once the watermark passes a
    day's end its state is dropped, and later clicks for that day are
    ignored (Spark compares arriving rows with the previous batch's
    watermark). Changed totals are upserted into the day-partitioned table.
    """
    counts = (screened.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 day").alias("day"), "province", "city", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(utc_date(F.col("day.start")).alias("date"), "province", "city", "ad_id", "click_count"))

    def write(changed: DataFrame, batch_id: int) -> None:
        upsert_changed(changed, out, ads.GEO_KEY)

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def stream_geo_ad_counts_watermark(spark: SparkSession, source: str) -> DataFrame:
    """Run the stream job, then the watermarked geographic totals over the clicks that its blacklist lets pass."""
    job = run_ad_pipeline(spark, source)
    out = new_work_dir(spark, "geo-watermark")
    screened = ads.screen_by_batch(job.stream_clicks(spark), job.read(spark, "ad_blacklist"))
    query = start_watermarked_geo_counts(screened, os.path.join(out, "table"), os.path.join(out, "checkpoint"),
                                         trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "table")).select(*ads.GEO_KEY, "click_count")


# Expected-result SQL (DuckDB, tables as views under their names) stating what the stream leaves behind.
# Arrival batch b = floor(arrival microseconds / 2,000,000). A key's crossing batch is the batch of its
# third click in batch order; a user offends in the earliest crossing batch of its keys.

STREAM_SCREENING_CTE = r"""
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
ranked AS (SELECT date, user_id, ad_id, batch,
                  row_number() OVER (PARTITION BY date, user_id, ad_id ORDER BY batch) AS rn FROM clicks),
offenders AS (SELECT user_id, min(batch) AS first_batch FROM ranked WHERE rn = 3 GROUP BY user_id),
listed AS (SELECT DISTINCT user_id FROM ad_blacklist),
passing AS (
  SELECT c.* FROM clicks c LEFT JOIN offenders o ON o.user_id = c.user_id
  WHERE c.user_id NOT IN (SELECT user_id FROM listed) AND (o.first_batch IS NULL OR c.batch <= o.first_batch)),
geo AS (SELECT date, province, city, ad_id, count(*) AS click_count FROM passing GROUP BY ALL),
board AS (
  SELECT date, province, ad_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS rank
    FROM (SELECT date, province, ad_id, sum(click_count)::BIGINT AS click_count FROM geo GROUP BY ALL))
  WHERE rank <= 3),
minutes AS (SELECT date_trunc('minute', event_time) AS minute_start, ad_id, count(*) AS click_count
            FROM passing GROUP BY ALL)
"""

STREAM_SOURCE_SQL = "WITH" + STREAM_SCREENING_CTE + "SELECT * FROM clicks"

STREAM_USER_AD_COUNTS_SQL = "WITH" + STREAM_SCREENING_CTE + """
SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

STREAM_BLACKLIST_SQL = "WITH" + STREAM_SCREENING_CTE + """
SELECT user_id, CAST(NULL AS BIGINT) AS first_batch FROM listed
UNION ALL
SELECT user_id, first_batch FROM offenders WHERE user_id NOT IN (SELECT user_id FROM listed)
"""

STREAM_GEO_COUNTS_SQL = "WITH" + STREAM_SCREENING_CTE + "SELECT * FROM geo"

STREAM_PROVINCE_BOARD_SQL = "WITH" + STREAM_SCREENING_CTE + "SELECT * FROM board"

STREAM_CLICK_TREND_SQL = "WITH" + STREAM_SCREENING_CTE + """
SELECT strftime(minute_start AT TIME ZONE 'UTC', '%Y%m%d%H') AS date,
       strftime(minute_start AT TIME ZONE 'UTC', '%M') AS minute, ad_id, click_count FROM minutes
"""

TREND_LAST_HOUR_SQL = "WITH" + STREAM_SCREENING_CTE + """
SELECT * FROM minutes WHERE minute_start >= (SELECT max(minute_start) FROM minutes) - INTERVAL 59 MINUTE
"""

STREAM_SLIDING_COUNTS_SQL = "WITH" + STREAM_SCREENING_CTE + """,
windows AS (
  SELECT p.*, s.k * 2000 + (epoch_ms(event_time) // 2000) * 2000 AS start_ms
  FROM passing p, (VALUES (0), (-1)) s(k))
SELECT timezone('UTC', epoch_ms(start_ms)) AS window_start, timezone('UTC', epoch_ms(start_ms + 4000)) AS window_end,
       strftime(event_time AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute, ad_id, count(*) AS click_count
FROM windows GROUP BY ALL
"""

STREAM_DAILY_BOARD_SQL = "WITH" + STREAM_SCREENING_CTE + """
SELECT date, province, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank
  FROM (SELECT date, province, ad_id, sum(click_count)::BIGINT AS click_count FROM geo GROUP BY ALL))
WHERE rank <= 3
"""
