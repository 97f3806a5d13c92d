"""Aggregating for many groups at once when a row may belong to several of them.

Instead of one copy per group, a row carries the ids of its groups in ``task_ids``. There are few different
sets of groups, so rows are first aggregated per set, and only the results are copied to the groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBERS = "task_ids"


def group_columns(rows: DataFrame, by: tuple[str, ...]) -> tuple[str, ...]:
    """The columns that tell a row's group, or its set of groups."""
    return (MEMBERS,) if by and MEMBERS in rows.columns else by


def per_group(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """One row per row and group, with the group's id in the column ``by``."""
    if group_columns(rows, by) == by:
        return rows
    return rows.select(F.explode(MEMBERS).alias(*by), *[c for c in rows.columns if c != MEMBERS])


def aggregate(rows: DataFrame, by: tuple[str, ...], keys: list[str],
              **values: tuple[Column, Callable[[str], Column]]) -> DataFrame:
    """Aggregate per group and ``keys``; each value names its aggregate and how partial ones are combined."""
    sets = group_columns(rows, by)
    partial = rows.groupBy(*sets, *keys).agg(*[first.alias(name) for name, (first, _) in values.items()])
    if sets == by:
        return partial
    return per_group(partial, by).groupBy(*by, *keys).agg(*[combine(name).alias(name) for name, (_, combine) in values.items()])


def count_rows(rows: DataFrame, by: tuple[str, ...], keys: list[str], name: str) -> DataFrame:
    return aggregate(rows, by, keys, **{name: (F.count(F.lit(1)), F.sum)})
