"""Privacy requests: store every table anew without the rows of given users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.adlines import with_parsed_fields
from clickscope.session import new_work_dir
from clickscope.sources import read_table, table_path


def without_users(table: DataFrame, user_ids: list[int]) -> DataFrame:
    """Rows of ``table`` whose ``user_id`` is null or none of ``user_ids``."""
    return table.where(F.col("user_id").isNull() | ~F.col("user_id").isin(user_ids))


def actions_without_users(actions: DataFrame, user_ids: list[int]) -> DataFrame:
    """The action log without the users' rows and without rows that name no user but one of their sessions.

    Only rows without a user are matched by session, so the rest of the log is not shuffled.
    """
    sessions = actions.where(F.col("user_id").isin(user_ids)).select("session_id").distinct()
    unnamed = actions.where(F.col("user_id").isNull()).join(sessions, "session_id", "left_anti")
    return without_users(actions.where(F.col("user_id").isNotNull()), user_ids).unionByName(unnamed)


def messages_without_users(lines: DataFrame, user_ids: list[int]) -> DataFrame:
    """Ad messages whose user field is none of ``user_ids``; messages that do not parse are searched too."""
    return without_users(with_parsed_fields(lines), user_ids).select(lines.columns)


ERASERS = {
    "user_info": without_users,
    "user_visit_action": actions_without_users,
    "ad_log": messages_without_users,
    "ad_blacklist": without_users,
    "ad_user_click_store": without_users,
}


def erase_users(spark: SparkSession, source: str, target: str, user_ids: list[int]) -> DataFrame:
    """Write the tables that hold user data from ``source`` to ``target`` without the rows of ``user_ids``.

    Returns ``table_name``, ``removed_rows`` and ``kept_rows`` for each. Rows are counted in the stored
    files, so a task that ran twice counts once. ``source`` stays as it is: the caller puts ``target`` in its
    place once all tables are written.
    """
    counts = []
    for name, erase in ERASERS.items():
        stored = read_table(spark, source, name)
        erase(stored, user_ids).write.parquet(table_path(target, name))
        kept = read_table(spark, target, name).count()
        counts.append((name, stored.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, removed_rows long, kept_rows long")


def erase_three_users(spark: SparkSession, source: str) -> DataFrame:
    """Erase users 3, 7 and 41 into a new folder and report the rows removed from each table."""
    return erase_users(spark, source, new_work_dir(spark, "erased"), [3, 7, 41])


# Expected-result SQL (DuckDB, tables as views under their names).
ERASED_ROWS_SQL = r"""
WITH erased AS (
  SELECT 'user_info' AS table_name, user_id IN (3, 7, 41) AS gone FROM user_info
  UNION ALL SELECT 'ad_blacklist', user_id IN (3, 7, 41) FROM ad_blacklist
  UNION ALL SELECT 'ad_user_click_store', user_id IN (3, 7, 41) FROM ad_user_click_store
  UNION ALL SELECT 'user_visit_action', user_id IN (3, 7, 41) OR (user_id IS NULL AND session_id IN (
    SELECT session_id FROM user_visit_action WHERE user_id IN (3, 7, 41) AND session_id IS NOT NULL))
  FROM user_visit_action
  UNION ALL SELECT 'ad_log', regexp_matches(value, '^\s*(\S+\s+){3}[+]?0*(3|7|41)(\s|$)') FROM ad_log)
SELECT table_name, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (gone IS NOT TRUE) AS kept_rows
FROM erased GROUP BY table_name
"""
