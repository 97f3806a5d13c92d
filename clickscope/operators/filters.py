"""Cohort filters: demographic conditions on users and a time range on actions.

Each unset parameter adds no predicate; set ones are ANDed. Every predicate
is a Column, so Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.joins import micros_literal
from clickscope.params import TaskParams
from clickscope.schemas import ACTION_COLUMNS


def filter_age(users: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Users with ``lo <= age <= hi``; null ages are left out. No bounds means no condition."""
    if lo is None and hi is None:
        return users
    if lo is None or hi is None or lo > hi:
        raise ValueError("an age range needs two bounds lo <= hi")
    return users.where(F.col("age").between(lo, hi))


def filter_attributes(users: DataFrame, genders=None, professionals=None, cities=None) -> DataFrame:
    """Users whose sex, profession and city are each in the given list, by exact text.

    An empty or absent list adds no condition; a null value never matches.
    """
    for column, values in (("sex", genders), ("professional", professionals), ("city", cities)):
        if values:
            users = users.where(F.col(column).isin(list(values)))
    return users


def filter_users(users: DataFrame, params: TaskParams) -> DataFrame:
    users = filter_age(users, params.age_lo, params.age_hi)
    return filter_attributes(users, params.genders, params.professionals, params.cities)


def filter_time(actions: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                end_inclusive: bool = True, column: str = "action_time") -> DataFrame:
    """Actions with ``start <= time`` and ``time <= end`` (``< end`` when not inclusive).

    Either bound may be absent. With any bound, null times are left out.
    """
    t = F.col(column)
    if start is not None:
        actions = actions.where(t >= micros_literal(start))
    if end is not None:
        actions = actions.where(t <= micros_literal(end) if end_inclusive else t < micros_literal(end))
    return actions


def clicks(actions: DataFrame, by: str = "product") -> DataFrame:
    """Click rows: those with a clicked product (``by="product"``) or category."""
    column = "click_product_id" if by == "product" else "click_category_id"
    return actions.where(F.col(column).isNotNull())


def cohort_actions(actions: DataFrame, users: DataFrame, params: TaskParams,
                   columns=tuple(ACTION_COLUMNS)) -> DataFrame:
    """Actions of the task's user cohort within its time range: the relation later steps share.

    Users are filtered first so the join carries only the cohort; unknown
    users drop out of the inner join. Jobs pass the parameters they honour
    (``TaskParams.demographics_only`` or ``time_only``).
    """
    cohort_users = filter_users(users, params).select("user_id")
    acts = filter_time(actions, params.start_time, params.end_time, params.end_inclusive)
    return acts.join(cohort_users, "user_id", "inner").select(*columns)
