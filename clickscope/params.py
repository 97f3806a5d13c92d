"""Task parameters: decoding, validation and the typed form jobs use.

A task row carries its parameters as JSON text with optional ``ages``
``[lo, hi]``, ``genders``, ``professionals`` and ``cities`` (string lists),
``start_time`` and ``end_time`` (``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``,
UTC) and ``page_flow`` (page ids). Absent fields and empty lists add no
condition. Validation runs in Spark over the whole task table; a single
task's row is then collected into :class:`TaskParams`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.jsontext import field_type, json_object
from clickscope.functions.timekeys import parse_utc
from clickscope.sources import read_tasks

JOB_TYPES = ("session", "page", "product")

_EMPTY_LIST = "ARRAY<VOID>"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

TASK_PARAM_COLUMNS = ["task_id", "task_type", "valid", "age_lo", "age_hi", "genders",
                      "professionals", "cities", "start_time", "end_time", "end_inclusive",
                      "page_flow"]


def _raw(field: str) -> Column:
    return F.get_json_object(F.col("task_param"), f"$.{field}")


def decode_tasks(tasks: DataFrame) -> DataFrame:
    """Decode every task's JSON into typed columns, with ``valid`` and a ``reason``.

    ``valid`` is false when the text is not a JSON object, ``ages`` is present
    but not empty or two integers ``lo <= hi``, a time is not a date or
    date-time, or a list holds values of the wrong type; every parameter
    column is then null.
    """
    tasks = tasks.withColumn("_object", json_object(F.col("task_param")))
    ages, start, end, flow = _raw("ages"), _raw("start_time"), _raw("end_time"), _raw("page_flow")
    age_arr = F.from_json(ages, "array<int>")
    lo, hi = F.get(age_arr, 0), F.get(age_arr, 1)

    def kind(field: str) -> Column:
        return field_type(F.col("_object"), field)

    def time_ok(field: str, raw: Column) -> Column:
        return kind(field).isNull() | ((kind(field) == "STRING") & raw.rlike(_TIME_TEXT) & parse_utc(raw).isNotNull())

    problems = [
        (F.col("_object").isNull(), "task_param is not a JSON object"),
        (kind("ages").isNotNull() & (kind("ages") != _EMPTY_LIST)
         & ~((kind("ages") == "ARRAY<BIGINT>") & (F.size(age_arr) == 2) & F.coalesce(lo <= hi, F.lit(False))),
         "ages must be two integers lo <= hi"),
        (~time_ok("start_time", start), "start_time is not yyyy-MM-dd or yyyy-MM-dd HH:mm:ss"),
        (~time_ok("end_time", end), "end_time is not yyyy-MM-dd or yyyy-MM-dd HH:mm:ss"),
        (kind("page_flow").isNotNull() & ~kind("page_flow").isin("ARRAY<BIGINT>", _EMPTY_LIST), "page_flow must be a list of integers"),
    ] + [
        (kind(f).isNotNull() & ~kind(f).isin("ARRAY<STRING>", _EMPTY_LIST), f"{f} must be a list of strings")
        for f in ("genders", "professionals", "cities")
    ]
    reason = None
    for cond, text in problems:
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    df = tasks.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

    def ok(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    return df.select(
        "task_id", "task_type", "valid",
        ok(F.when(ages != "[]", lo)).alias("age_lo"),
        ok(F.when(ages != "[]", hi)).alias("age_hi"),
        ok(F.from_json(_raw("genders"), "array<string>")).alias("genders"),
        ok(F.from_json(_raw("professionals"), "array<string>")).alias("professionals"),
        ok(F.from_json(_raw("cities"), "array<string>")).alias("cities"),
        ok(parse_utc(start)).alias("start_time"),
        ok(parse_utc(end)).alias("end_time"),
        ok(F.when(end.isNotNull(), F.length(end) != 10)).alias("end_inclusive"),
        ok(F.from_json(flow, "array<bigint>")).alias("page_flow"),
        "reason",
    )


def dispatch_status(decoded: DataFrame) -> DataFrame:
    """Whether each task can run: valid parameters, a known type, and two pages for page tasks."""
    reason = (F.when(~F.col("valid"), F.col("reason"))
               .when(~F.col("task_type").isin(*JOB_TYPES) | F.col("task_type").isNull(),
                     F.concat(F.lit("unknown task type "), F.coalesce(F.col("task_type"), F.lit("null"))))
               .when((F.col("task_type") == "page") & (F.coalesce(F.size("page_flow"), F.lit(0)) < 2),
                     "a page task needs a page_flow of at least two pages"))
    return (decoded.withColumn("reject_reason", reason)
                   .withColumn("accepted", F.col("reject_reason").isNull()))


@dataclass(frozen=True)
class TaskParams:
    """Typed parameters of one task. ``None`` or an empty tuple adds no condition."""

    task_id: int | None = None
    task_type: str | None = None
    age_lo: int | None = None
    age_hi: int | None = None
    genders: tuple[str, ...] | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None
    end_inclusive: bool = True
    page_flow: tuple[int, ...] | None = None

    def demographics_only(self) -> "TaskParams":
        return TaskParams(self.task_id, self.task_type, self.age_lo, self.age_hi, self.genders,
                          self.professionals, self.cities, page_flow=self.page_flow)

    def time_only(self) -> "TaskParams":
        return TaskParams(self.task_id, self.task_type, start_time=self.start_time,
                          end_time=self.end_time, end_inclusive=self.end_inclusive,
                          page_flow=self.page_flow)


def _tuple(v):
    return None if v is None else tuple(v)


def load_task(spark: SparkSession, source: str, task_id: int) -> TaskParams:
    """Decode and return one task's parameters; raise ``ValueError`` if it is unusable."""
    rows = (decode_tasks(read_tasks(spark, source)).where(F.col("task_id") == task_id)
            .withColumn("start_time", F.unix_micros("start_time"))
            .withColumn("end_time", F.unix_micros("end_time"))
            .collect())
    if not rows:
        raise ValueError(f"task {task_id} does not exist")
    r = rows[0]
    if not r["valid"]:
        raise ValueError(f"task {task_id} has unusable parameters: {r['reason']}")

    def instant(us):
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return None if us is None else epoch + dt.timedelta(microseconds=us)

    return TaskParams(
        task_id=r["task_id"], task_type=r["task_type"], age_lo=r["age_lo"], age_hi=r["age_hi"],
        genders=_tuple(r["genders"]), professionals=_tuple(r["professionals"]),
        cities=_tuple(r["cities"]), start_time=instant(r["start_time"]),
        end_time=instant(r["end_time"]),
        end_inclusive=True if r["end_inclusive"] is None else bool(r["end_inclusive"]),
        page_flow=_tuple(r["page_flow"]),
    )
