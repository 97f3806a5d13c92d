"""Loading the action log: schema check, action kinds, quarantine and a date-partitioned table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.labels import action_kind
from clickscope.schemas import ACTION_COLUMNS, ACTIONS
from clickscope.session import new_work_dir
from clickscope.sinks import empty_partitions
from clickscope.sources import table_path
from clickscope.sources.tables import SchemaMismatchError, check_schema

INGESTED_COLUMNS = ACTION_COLUMNS + ["action_kind"]


def _unusable_reason():
    c = F.col
    return (F.when(c("user_id").isNull(), "missing user_id")
             .when(c("session_id").isNull(), "missing session_id")
             .when(c("action_time").isNull(), "missing action_time"))


def ingest_actions(spark: SparkSession, files: list[str], out: str) -> DataFrame:
    """Load landed action files into ``out/actions``, partitioned by ``date``.

    A file whose stored schema differs from the declared one is rejected as
    a whole and listed in ``out/rejected_files``. Rows lacking a user,
    session or time go to ``out/quarantine`` with a reason. Usable rows get
    an ``action_kind`` (search, click, order, pay or view). Only the dates
    present in this load are replaced, so reloading a day leaves the others.
    """
    accepted, rejected = [], []
    for path in files:
        try:
            check_schema(spark.read.parquet(path).schema, ACTIONS, path)
            accepted.append(path)
        except SchemaMismatchError as err:
            rejected.append((path, str(err)))
    if rejected:
        (spark.createDataFrame(rejected, "path string, reason string")
         .write.mode("append").parquet(os.path.join(out, "rejected_files")))
    if not accepted:
        raise SchemaMismatchError("no landed file has the declared schema")

    # Rebalance on the day so each day's folder gets files of a useful size.
    rows = (spark.read.schema(ACTIONS).parquet(*accepted).withColumn("reason", _unusable_reason())
            .hint("rebalance", "date"))
    # Each loaded day is replaced in both tables, also where it has no row this time.
    days = (rows.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count("reason").alias("unusable"), F.count("*").alias("rows")).collect())
    unusable = rows.where(F.col("reason").isNotNull())
    usable = rows.where(F.col("reason").isNull()).drop("reason").withColumn("action_kind", action_kind())
    (unusable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .parquet(os.path.join(out, "quarantine")))
    (usable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .parquet(os.path.join(out, "actions")))
    empty_partitions(unusable, os.path.join(out, "quarantine"), "date", [d.date for d in days if not d.unusable])
    empty_partitions(usable, os.path.join(out, "actions"), "date", [d.date for d in days if d.unusable == d.rows])
    return spark.read.parquet(os.path.join(out, "actions")).select(*INGESTED_COLUMNS)


def action_log_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest a source folder's action log into a fresh folder and return the loaded rows."""
    return ingest_actions(spark, [table_path(source, "user_visit_action")], new_work_dir(spark, "ingest"))


INGESTED_ACTIONS_SQL = """
SELECT *, CASE WHEN search_keyword IS NOT NULL THEN 'search'
               WHEN click_category_id IS NOT NULL OR click_product_id IS NOT NULL THEN 'click'
               WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order'
               WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay'
               ELSE 'view' END AS action_kind
FROM user_visit_action
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND action_time IS NOT NULL
"""
