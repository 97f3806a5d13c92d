"""The ad-click topic as a streaming DataFrame of ``log_offset, arrival_time, value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.schemas import AD_LOG
from clickscope.session import path_exists

_GLOB = set("*?[{")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_ad_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw ad messages from Parquet files landing under ``path``, or from Kafka.

    With ``kafka`` (reader options such as ``kafka.bootstrap.servers`` and
    ``subscribe``), the record offset, broker timestamp and value text become
    ``log_offset``, ``arrival_time`` and ``value``; the message key is unused.
    An offset is unique only in its partition, whose number goes in front of it.
    A single file is streamed through a glob matching it, since the file
    source lists folders.
    """
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(F.shiftleft(F.col("partition").cast("long"), 44).bitwiseOR(F.col("offset")).alias("log_offset"), F.col("timestamp").alias("arrival_time"),
                          F.col("value").cast("string").alias("value"))
    if path is None:
        raise ValueError("give a path or Kafka options")
    if not (_GLOB & set(path)) and path_exists(spark, path) and not _is_dir(spark, path):
        path = path + "*"
    reader = spark.readStream.schema(AD_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
