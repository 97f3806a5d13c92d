"""The ad job on a hand-made stream: one batch at a time, all at once, and with a replayed batch.

Arrival batch b arrives at 2024-01-01 10:00:00 UTC plus 2b seconds; the
threshold is 2 clicks per day, user and ad.
"""

import datetime as dt
import os
import tempfile

import pytest

from clickscope.streaming.pipeline import AdTrafficJob

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC)
D1, D2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)

# (arrival batch, event time, city, user, ad); all in province P1. Made up for this test.
CLICKS = [
    (0, D1 + dt.timedelta(hours=10, seconds=1), "C1", 1, 1),
    (0, D1 + dt.timedelta(hours=10, seconds=2), "C1", 1, 1),
    (0, D1 + dt.timedelta(hours=10, seconds=3), "C2", 2, 2),
    (1, D1 + dt.timedelta(hours=10, seconds=4), "C1", 1, 1),
    (2, D1 + dt.timedelta(hours=10, seconds=5), "C1", 1, 2),
    (2, D1 + dt.timedelta(hours=10, minutes=1), "C2", 2, 2),
    (3, D2 + dt.timedelta(seconds=1), "C1", 1, 1),
    (3, D2 + dt.timedelta(seconds=2), "C1", 3, 3),
    (3, D2 + dt.timedelta(seconds=3), "C1", 3, 4),
]


def _lines(spark, batches):
    rows = []
    for i, (b, t, city, user, ad) in enumerate(CLICKS):
        if b in batches:
            ms = int(t.timestamp() * 1000)
            rows.append((i, BASE + dt.timedelta(seconds=2 * b, milliseconds=500), f"{ms} P1 {city} {user} {ad}"))
    return spark.createDataFrame(rows, "log_offset bigint, arrival_time timestamp, value string")


def _job(spark):
    listed = spark.createDataFrame([], "user_id bigint, listed_at timestamp")
    return AdTrafficJob(os.path.join(tempfile.mkdtemp(prefix="adjob-"), "tables"), listed, threshold=2)


def _state(spark, job):
    geo = sorted((r["date"].day, r["city"], r["ad_id"], r["click_count"]) for r in job.read(spark, "ad_stat").collect())
    board = sorted((r["date"].day, r["ad_id"], r["click_count"]) for r in job.read(spark, "ad_province_top3").collect())
    black = sorted(tuple(r) for r in job.read(spark, "ad_blacklist").collect())
    users = sorted(r["click_count"] for r in job.read(spark, "ad_user_click_count").collect())
    trend = sorted(tuple(r) for r in job.read(spark, "ad_click_trend").collect())
    return geo, board, black, users, trend


EXPECTED = (
    [(1, "C1", 1, 3), (1, "C2", 2, 2), (2, "C1", 3, 1), (2, "C1", 4, 1)],
    [(1, 1, 3), (1, 2, 2), (2, 3, 1)],
    [(1, 852051601)],
    [1, 1, 1, 1, 2, 3],
    [("2024010110", "00", 1, 3), ("2024010110", "00", 2, 1), ("2024010110", "01", 2, 1),
     ("2024010200", "00", 3, 1), ("2024010200", "00", 4, 1)],
)


@pytest.mark.parametrize("micro_batches", [[[0, 1, 2, 3]], [[0], [1], [2], [3]], [[0, 1], [2, 3]]])
def test_screening_by_arrival_batch(spark, micro_batches):
    job = _job(spark)
    for i, batches in enumerate(micro_batches):
        job(_lines(spark, batches), i)
    assert _state(spark, job) == EXPECTED


def test_replayed_batch_changes_nothing(spark):
    job = _job(spark)
    job(_lines(spark, [0, 1]), 0)
    job(_lines(spark, [2]), 1)
    job(_lines(spark, [2]), 1)
    job(_lines(spark, [3]), 2)
    assert _state(spark, job) == EXPECTED


def test_blacklist_table_is_reread_each_batch(spark):
    listed = os.path.join(tempfile.mkdtemp(prefix="listed-"), "ad_blacklist")
    spark.createDataFrame([(77,)], "user_id bigint").write.parquet(listed)
    job = AdTrafficJob(os.path.join(tempfile.mkdtemp(prefix="adjob-"), "tables"), listed, threshold=2)
    job(_lines(spark, [0, 1, 2]), 0)
    spark.createDataFrame([(3,)], "user_id bigint").write.mode("append").parquet(listed)
    job(_lines(spark, [3]), 1)
    geo = sorted((r["date"].day, r["ad_id"], r["click_count"]) for r in job.read(spark, "ad_stat").collect())
    assert (2, 3, 1) not in geo and (2, 4, 1) not in geo
    assert sorted(r["user_id"] for r in job.read(spark, "ad_blacklist").collect()) == [1, 3, 77]


def test_watermark_drops_clicks_behind_it(spark):
    from clickscope.operators.ads import CLICK_COLUMNS
    from clickscope.streaming.jobs import start_watermarked_geo_counts

    root = tempfile.mkdtemp(prefix="wm-")
    schema = ("log_offset bigint, arrival_time timestamp, batch bigint, event_time timestamp, date date, "
              "province string, city string, user_id bigint, ad_id int")
    day2 = D2 + dt.timedelta(hours=10)
    # Three landed files of screened clicks, made up for this test; the third holds a click a day
    # late. Spark drops late rows against the watermark of the previous batch, so the late click
    # comes after two batches have moved the watermark past its day.
    files = [[(1, day2, 0, day2, day2.date(), "P1", "C1", 5, 1)],
             [(3, day2, 1, day2 + dt.timedelta(minutes=30), day2.date(), "P1", "C1", 7, 1)],
             [(2, day2, 2, D1 + dt.timedelta(hours=10), D1.date(), "P1", "C1", 6, 1)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, "in", f"f{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(root, "in", "f*", "*.parquet")).select(*CLICK_COLUMNS))
    query = start_watermarked_geo_counts(stream, os.path.join(root, "out"), os.path.join(root, "ckpt"),
                                         delay="1 hour", trigger={"availableNow": True})
    query.awaitTermination()
    got = sorted((r["date"].day, r["ad_id"], r["click_count"])
                 for r in spark.read.parquet(os.path.join(root, "out")).collect())
    assert got == [(2, 1, 2)]


def test_batch_failing_before_its_commit_is_rerun_cleanly(spark):
    job = _job(spark)
    job(_lines(spark, [0, 1]), 0)
    commit = job._commit

    def fail_once(spark_, batch_id):
        job._commit = commit
        raise RuntimeError("lost the executor before the commit")

    job._commit = fail_once
    with pytest.raises(RuntimeError):
        job(_lines(spark, [2]), 1)
    job(_lines(spark, [2]), 1)
    job(_lines(spark, [3]), 2)
    assert _state(spark, job) == EXPECTED


def test_restarted_processor_resumes_from_stored_state(spark):
    job = _job(spark)
    job(_lines(spark, [0, 1]), 0)
    job._commit = lambda spark_, batch_id: (_ for _ in ()).throw(RuntimeError("stopped before the commit"))
    with pytest.raises(RuntimeError):
        job(_lines(spark, [2]), 1)
    restarted = AdTrafficJob(job.out, spark.createDataFrame([], "user_id bigint, listed_at timestamp"), threshold=2)
    restarted(_lines(spark, [2]), 1)
    restarted(_lines(spark, [3]), 2)
    assert _state(spark, restarted) == EXPECTED
