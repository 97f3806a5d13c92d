"""Task parameter decoding and dispatch validation on hand-made task rows."""

import datetime as dt

import pytest

from clickscope.params import decode_tasks, dispatch_status, load_task

TASKS = [
    (1, "session", "{}"),
    (2, "session", '{"ages": [], "genders": [], "professionals": [], "cities": []}'),
    (3, "session", '{"ages": [20, 40], "genders": ["女"], "cities": ["O\'Harra", "南岭市"]}'),
    (4, "session", '{"ages": [30]}'),
    (5, "page", '{"ages": [25, 60], "start_time": "2024-03-03", "end_time": "2024-03-10", "page_flow": [1, 2, 3]}'),
    (6, "page", '{"start_time": "2024-03-01 00:00:00", "end_time": "2024-03-30 23:59:59", "page_flow": [1, 2]}'),
    (7, "page", '{"page_flow": [4]}'),
    (8, "product", '{"ages": [18, 30], "page_flow": [1, 2, 3'),
    (9, "product", '{"ages": [40, 20]}'),
    (10, "product", '{"start_time": "2024-13-01"}'),
    (11, "session", '{"genders": ["男", 1]}'),
    (12, "session", '{"page_flow": ["a"]}'),
    (13, "report", "{}"),
    (14, "session", "null"),
    (15, "session", '{"ages": [20.5, 30]}'),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, f"t{i}", "2024-04-01 00:00:00", None, None, kind, "created", p) for i, kind, p in TASKS]
    df = spark.createDataFrame(rows, "task_id int, task_name string, create_time string, start_time string, "
                               "finish_time string, task_type string, task_status string, task_param string")
    return {r["task_id"]: r for r in dispatch_status(decode_tasks(df)).collect()}


def test_validity(decoded):
    valid = {i for i, r in decoded.items() if r["valid"]}
    assert valid == {1, 2, 3, 5, 6, 7, 13}


def test_typed_values(decoded):
    assert (decoded[3]["age_lo"], decoded[3]["age_hi"]) == (20, 40)
    assert decoded[3]["cities"] == ["O'Harra", "南岭市"]
    assert decoded[2]["genders"] == [] and decoded[2]["age_lo"] is None
    assert decoded[1]["genders"] is None
    assert decoded[5]["end_inclusive"] is False and decoded[6]["end_inclusive"] is True
    assert decoded[5]["start_time"] == dt.datetime(2024, 3, 3)
    assert decoded[5]["page_flow"] == [1, 2, 3]


def test_invalid_rows_have_null_parameters(decoded):
    r = decoded[9]
    assert r["age_lo"] is None and r["reason"]


def test_dispatch_acceptance(decoded):
    accepted = {i for i, r in decoded.items() if r["accepted"]}
    assert accepted == {1, 2, 3, 5, 6}
    assert "page_flow" in decoded[7]["reject_reason"]
    assert "unknown task type" in decoded[13]["reject_reason"]


def test_load_task_raises_on_bad_parameters(spark, sf001):
    with pytest.raises(ValueError):
        load_task(spark, sf001, 4)
    assert load_task(spark, sf001, 3).age_lo == 20
