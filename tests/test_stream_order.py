"""The ad job gives the same tables for any order of messages; all clicks are made up for these tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickscope.operators import ads
from clickscope.streaming import jobs, pipeline, store

START = dt.datetime(2024, 1, 1, 23, 59, 50, tzinfo=dt.timezone.utc)
LINES = "log_offset bigint, arrival_time timestamp, value string"


def message(offset, batch, user, ad, city="C", late=0):
    """A click that arrives in the given 2-second batch and happened ``late`` batches before."""
    arrival = START + dt.timedelta(seconds=2 * batch + 1)
    clicked = int((arrival.timestamp() - 2 * late) * 1000)
    return offset, arrival, f"{clicked} P{city} {city} {user} {ad}"


def run(spark, folder, micro_batches, listed=None, threshold=2):
    job = pipeline.AdTrafficJob(str(folder), listed, threshold)
    for i, rows in enumerate(micro_batches):
        job(spark.createDataFrame(rows, LINES), i)
    return job


def tables(spark, job):
    names = ["ad_user_click_count", "ad_stat", "ad_click_trend", "ad_click_panes", "ad_province_top3_daily",
             "ad_province_top3", "ad_blacklist"]
    return {name: sorted(map(str, job.read(spark, name).collect())) for name in names}


@pytest.mark.parametrize("order", [[4, 3, 2, 1, 0], [3, 4, 0, 2, 1]])
def test_an_offence_found_late_takes_clicks_back(spark, tmp_path, order):
    clicks = [message(i, i, user=1, ad=1) for i in range(5)]
    job = run(spark, tmp_path / "job", [[clicks[i]] for i in order])
    assert job.read(spark, "ad_stat").agg(F.sum("click_count")).first()[0] == 3
    assert [r.first_batch for r in job.read(spark, "ad_blacklist").collect()] == [int(START.timestamp()) // 2 + 2]


def test_tables_do_not_depend_on_order_or_cuts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MOST_FOLDERS", 2)         # so that parts are merged as well
    generator = random.Random(8)
    clicks = [message(i, generator.randrange(12), generator.randrange(6), generator.randrange(3), generator.choice("AB"),
                      generator.randrange(4)) for i in range(90)]
    clicks += clicks[:9]                                  # delivered twice
    clicks += [(200, START, "no click"), (201, START, None)]
    listed = spark.createDataFrame([(5,), (5,)], "user_id bigint")
    expected = tables(spark, run(spark, tmp_path / "whole", [clicks], listed))
    generator.shuffle(clicks)
    job = run(spark, tmp_path / "cut", [clicks[i::4] for i in range(4)], listed)
    assert tables(spark, job) == expected
    assert sorted(r.reason for r in job.rejects(spark).collect()) == ["null message", "only 2 fields"]

    # The same by a plain loop over the clicks in order of arrival.
    seen, banned, passing = Counter(), {5: -1}, Counter()
    arrived = sorted({c[0]: c for c in clicks if c[0] < 200}.values(), key=lambda c: c[1])
    for when in sorted({c[1] for c in arrived}):
        batch = [c for c in arrived if c[1] == when]
        for _, _, value in batch:
            ms, _, city, user, ad = value.split()
            day = dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).date()
            seen[day, user, ad] += 1
            passing[day, city, int(ad)] += int(user) not in banned
        banned.update({int(user): when for (_, user, _), n in seen.items() if n > 2 and int(user) not in banned})
    found = {(r.date, r.city, r.ad_id): r.click_count for r in job.read(spark, "ad_stat").collect()}
    assert found == {key: n for key, n in passing.items() if n}


def test_a_million_offsets_in_a_row_are_one_range(spark, tmp_path):
    job = pipeline.AdTopicJob(str(tmp_path / "job"))
    lines = spark.range(1_000_000).selectExpr("id AS log_offset", "timestamp_seconds(1704067200 + id DIV 1000) AS arrival_time",
                                              "concat('1704067200000 P C ', id, ' 1') AS value")
    job(lines.where("id % 2 = 0 OR id > 600000"), 0)
    job(lines.where("id < 700000"), 1)
    job(lines.where("id = 5"), 2)
    assert [tuple(r) for r in job.read(spark, "seen_offsets").collect()] == [(0, 999_999)]
    assert job.clicks(spark).count() == 1_000_000


def test_one_click_on_a_full_day_writes_a_few_rows(spark, tmp_path):
    clicks = [message(i, i % 4, user=i, ad=i % 50, city=f"C{i % 70}") for i in range(3000)]
    job = run(spark, tmp_path / "job", [clicks, [message(3000, 5, 9999, 1)]])
    for name in ("ad_messages", "seen_offsets", "ad_user_click_count", "ad_stat", "ad_click_trend", "ad_click_panes"):
        assert spark.read.parquet(f"{job.out}/{name}/b=1/0").count() == 1
    assert job.read(spark, "ad_stat").agg(F.sum("click_count")).first()[0] == 3001


def test_the_source_goes_on_where_it_stopped(spark, tmp_path):
    rows = [message(i, i // 10, i, 1) for i in range(40)]
    for part in (rows[:25], rows[20:]):                   # five messages are delivered again after the stop
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        job = pipeline.AdTopicJob(str(tmp_path / "out"))
        lines = spark.readStream.schema(LINES).parquet(str(tmp_path / "topic"))
        jobs.start_job(job, lines, str(tmp_path / "checkpoint"), jobs.AVAILABLE_NOW).awaitTermination()
    assert sorted(r.log_offset for r in job.clicks(spark).collect()) == [*range(40)]


def test_sliding_windows_and_last_hour(spark, tmp_path):
    # Clicks of one ad at 23:59:51, 23:59:53 and 00:00:01, and one of another ad 70 minutes before.
    rows = [message(0, 0, 1, 1), message(1, 1, 2, 1), message(2, 5, 3, 1), message(3, 0, 4, 2, late=2100)]
    job = run(spark, tmp_path / "job", [rows])
    windows = ads.windows_from_panes(job.read(spark, "ad_click_panes")).where("ad_id = 1").orderBy("window_start", "minute")
    found = [((r.window_start.astimezone(dt.timezone.utc) - START).total_seconds(), r.minute, r.click_count)
             for r in windows.collect()]
    assert found == [(-2, "202401012359", 1), (0, "202401012359", 2), (2, "202401012359", 1),
                     (8, "202401020000", 1), (10, "202401020000", 1)]
    hour = ads.last_hour(ads.trend_minutes(job.read(spark, "ad_click_trend"))).collect()
    assert sorted((r.minute_start.minute, r.ad_id, r.click_count) for r in hour) == [(0, 1, 1), (59, 1, 2)]
