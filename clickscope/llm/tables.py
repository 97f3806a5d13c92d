"""Readers for the text tables, and rows told apart by id and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import table_path


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of ``source_dir`` with its stored schema."""
    return spark.read.parquet(table_path(source_dir, table))


def with_digest(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the text's ``digest``, which tells rows apart that share an id. Null is like empty."""
    return documents.select("doc_id", "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def same_row(a: str, b: str):
    """Whether the rows aliased ``a`` (with ``text``) and ``b`` (with ``digest``) have the same id and text."""
    digest = F.unhex(F.sha2(F.coalesce(f"{a}.text", F.lit("")), 256))
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (digest == F.col(f"{b}.digest"))


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` without the rows whose ``doc_id`` and ``digest`` are in ``rejected``."""
    return documents.alias("d").join(rejected.alias("r"), same_row("d", "r"), "left_anti")
