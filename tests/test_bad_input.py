"""Made-up malformed messages and parameters are rejected with a reason and never stop a job."""

import datetime as dt

from pyspark.sql import functions as F

from clickscope.functions.adlines import ad_line_rejects
from clickscope.functions.jsontext import json_object
from clickscope.params import decode_tasks
from clickscope.streaming.jobs import AVAILABLE_NOW, start_job
from clickscope.streaming.pipeline import AdTopicJob


def test_epochs_beyond_the_calendar_are_rejected(spark):
    now = dt.datetime(2024, 3, 1)
    rows = [(i, now, f"{epoch} p c 1 2") for i, epoch in enumerate([999999999999999, 123456789012345678, 1709251200000])]
    rejects = ad_line_rejects(spark.createDataFrame(rows, "log_offset long, arrival_time timestamp, value string"))
    assert {r.log_offset for r in rejects.collect()} == {0, 1}


def test_task_parameters_are_read_strictly(spark):
    cities = ",".join(f'"c{i}"' for i in range(5000))
    texts = ['{"ages": [20,40]} junk', '{"ages": "[20,40]"}', '{"cities": [1]}', '{"ages": [20,40]}', f'{{"cities": [{cities}]}}']
    tasks = spark.createDataFrame([(i, "session", t) for i, t in enumerate(texts)],
                                  "task_id int, task_type string, task_param string")
    rows = {r.task_id: r for r in decode_tasks(tasks).collect()}
    assert [rows[i].valid for i in range(5)] == [False, False, False, True, True]
    assert len(rows[4].cities) == 5000


def test_only_one_whole_json_object_counts(spark):
    good = ['{}', ' {"a": [1, "]}"]} ', '{"a": "}] junk"}']
    bad = ['{"a": [20, 40]}] junk}', '{"a": 0}]}', '{"a": 0}, {"b": 1}', '{"a": 0}, "x"]}', '{"a": 0},', '[{}]', '', '1', None, '{"a": 0']
    rows = spark.createDataFrame(list(enumerate(good + bad)), "i int, t string")
    found = {r.i for r in rows.where(json_object(F.col("t")).isNotNull()).collect()}
    assert found == set(range(len(good)))


def test_late_first_deliveries_are_kept(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 12)
    schema = "log_offset long, arrival_time timestamp, value string"
    for i, (offset, minutes) in enumerate([(1, 0), (2, 60), (3, -30), (1, 0)]):
        spark.createDataFrame([(offset, start + dt.timedelta(minutes=minutes), "v")], schema).coalesce(1).write.parquet(
            str(tmp_path / "in" / f"part={i}"))
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "*"))
    job = AdTopicJob(str(tmp_path / "out"))
    start_job(job, lines, str(tmp_path / "checkpoint"), AVAILABLE_NOW).awaitTermination()
    assert sorted(r.log_offset for r in job.rejects(spark).collect()) == [1, 2, 3]
