"""Cohorts shared by the jobs, for one task or for every task of a type at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.filters import cohort_actions
from clickscope.operators.groups import MEMBERS
from clickscope.operators.joins import micros_literal
from clickscope.params import TaskParams, decode_tasks, load_task
from clickscope.schemas import ACTION_COLUMNS
from clickscope.sources import read_actions, read_tasks, read_users


def user_cohort(spark: SparkSession, source: str) -> DataFrame:
    """All actions of known users: the cohort of a task without conditions."""
    return cohort_actions(read_actions(spark, source), read_users(spark, source), TaskParams())


def task_cohort(spark: SparkSession, source: str, task_id: int, honour: str) -> tuple[TaskParams, DataFrame]:
    """A task's parameters and its cohort; ``honour`` is ``demographics``, ``time`` or ``all``.

    Session jobs honour demographics only, product jobs the time range only,
    page jobs both.
    """
    params = load_task(spark, source, task_id)
    used = {"demographics": params.demographics_only(), "time": params.time_only(), "all": params}[honour]
    return params, cohort_actions(read_actions(spark, source), read_users(spark, source), used)


def valid_tasks(spark: SparkSession, source: str, task_type: str, min_flow: int = 0) -> list[TaskParams]:
    """Every task of ``task_type`` with usable parameters (the task table is small and fixed)."""
    rows = (decode_tasks(read_tasks(spark, source))
            .where(F.col("valid") & (F.col("task_type") == task_type))
            .withColumn("start_time", F.unix_micros("start_time"))
            .withColumn("end_time", F.unix_micros("end_time"))
            .orderBy("task_id").collect())
    out = []
    for r in rows:
        flow = None if r["page_flow"] is None else tuple(r["page_flow"])
        if min_flow and (flow is None or len(flow) < min_flow):
            continue
        out.append(TaskParams(
            task_id=r["task_id"], task_type=r["task_type"], age_lo=r["age_lo"], age_hi=r["age_hi"],
            genders=None if r["genders"] is None else tuple(r["genders"]),
            professionals=None if r["professionals"] is None else tuple(r["professionals"]),
            cities=None if r["cities"] is None else tuple(r["cities"]),
            start_time=_instant(r["start_time"]), end_time=_instant(r["end_time"]),
            end_inclusive=True if r["end_inclusive"] is None else bool(r["end_inclusive"]),
            page_flow=flow))
    return out


def _instant(us):
    import datetime as dt
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def demographic_match(p: TaskParams) -> Column:
    cond = F.lit(True)
    if p.age_lo is not None:
        cond = cond & F.col("age").between(p.age_lo, p.age_hi)
    for column, values in (("sex", p.genders), ("professional", p.professionals), ("city", p.cities)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return F.coalesce(cond, F.lit(False))


def time_match(p: TaskParams, column: str = "action_time") -> Column:
    t = F.col(column)
    cond = F.lit(True)
    if p.start_time is not None:
        cond = cond & (t >= micros_literal(p.start_time))
    if p.end_time is not None:
        end = micros_literal(p.end_time)
        cond = cond & ((t <= end) if p.end_inclusive else (t < end))
    return F.coalesce(cond, F.lit(False))


def matching_task_ids(tasks: list[TaskParams], condition) -> Column:
    """The ids of the tasks whose ``condition(task)`` holds for the row, as an array."""
    if not tasks:
        return F.array().cast("array<int>")
    ids = F.array(*[F.when(condition(p), F.lit(p.task_id)) for p in tasks])
    return F.filter(ids, lambda x: x.isNotNull())


def multi_task_cohort(spark: SparkSession, source: str, tasks: list[TaskParams],
                      demographics: bool, time: bool) -> DataFrame:
    """Actions that belong to any task's cohort, each once, with the ids of those tasks in ``task_ids``.

    Users are tagged with the ids of the tasks their attributes match and
    actions with the tasks whose time range holds them, each by one array
    expression over the (small) task list. The operators aggregate per set
    of tasks before they count for each task (:mod:`clickscope.operators.groups`).
    """
    every = F.array(*[F.lit(p.task_id) for p in tasks]) if tasks else F.array().cast("array<int>")
    users = read_users(spark, source).select("user_id", (matching_task_ids(tasks, demographic_match) if demographics
                                                         else every).alias(MEMBERS)).where(F.size(MEMBERS) > 0)
    actions = read_actions(spark, source)
    if not time:
        return actions.join(users, "user_id").select(MEMBERS, *ACTION_COLUMNS)
    timely = actions.withColumn("timely", matching_task_ids(tasks, time_match)).where(F.size("timely") > 0)
    return (timely.join(users, "user_id").withColumn(MEMBERS, F.array_intersect(MEMBERS, "timely"))
            .where(F.size(MEMBERS) > 0).select(MEMBERS, *ACTION_COLUMNS))


def share_identical(spark: SparkSession, tasks: list[TaskParams], fields: tuple[str, ...]):
    """Collapse tasks whose ``fields`` agree onto one representative each.

    Returns the representatives and a small frame ``(_rep, task_id)`` mapping
    each representative to every task it stands for; results computed for the
    representatives are fanned out with :func:`fan_out`. Tasks with equal
    parameters (an empty object and empty lists, say) are then computed once.
    """
    reps: dict[tuple, TaskParams] = {}
    mapping = []
    for p in tasks:
        key = tuple(None if getattr(p, f) in (None, ()) else getattr(p, f) for f in fields)
        rep = reps.setdefault(key, p)
        mapping.append((rep.task_id, p.task_id))
    return list(reps.values()), spark.createDataFrame(mapping, "_rep int, task_id int")


def fan_out(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Copy each representative's rows to every task it stands for (``task_id`` stays first)."""
    rest = [c for c in df.columns if c != "task_id"]
    return (df.withColumnRenamed("task_id", "_rep").join(F.broadcast(mapping), "_rep")
            .select("task_id", *rest))


DEMOGRAPHICS = ("age_lo", "age_hi", "genders", "professionals", "cities")
TIME_RANGE = ("start_time", "end_time", "end_inclusive")
