"""Batch readers with declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files, possibly partitioned by ``date``). Reading
with the declared schema keeps column order and types stable and lets Spark
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope import schemas


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(source: str, table: str) -> str:
    return os.path.join(source, f"{table}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, source: str, table: str, verify: bool = False) -> DataFrame:
    """Read one table of ``source`` with its declared schema.

    With ``verify`` the stored schema is compared first, so a file written
    with other types is rejected instead of failing deep inside a job.
    """
    declared = schemas.TABLES[table]
    path = table_path(source, table)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_actions(spark: SparkSession, source: str, verify: bool = False) -> DataFrame:
    """The action log: one row per logged search, click, order, payment or view."""
    return read_table(spark, source, "user_visit_action", verify)


def read_users(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "user_info")


def read_products(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "product_info")


def read_cities(spark: SparkSession, source: str | None = None, jdbc_url: str | None = None,
                jdbc_table: str = "city_info", jdbc_properties: dict | None = None) -> DataFrame:
    """The city-to-area dimension, from Parquet or from a database over JDBC."""
    if jdbc_url:
        df = spark.read.jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.CITIES.fields])
    return read_table(spark, source, "city_info")


def read_tasks(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "task")


def read_ad_log(spark: SparkSession, source: str) -> DataFrame:
    """Raw messages of the ad-click topic as a static table."""
    return read_table(spark, source, "ad_log")


def read_ad_blacklist(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "ad_blacklist")


def read_click_store(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "ad_user_click_store")
