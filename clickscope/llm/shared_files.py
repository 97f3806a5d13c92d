"""Hand a small file to every Python worker, and keep intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickscope.session import checkpoint_root, new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def publish_file(spark: SparkSession, content: bytes, purpose: str) -> str:
    """Store ``content`` in the shared folder and have Spark fetch it to each executor.

    Returns the name to pass to ``SparkFiles.get`` in a worker. Executors that
    join later fetch it too. Meant for files of a few megabytes.
    """
    name = f"{purpose}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'files')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there.

    The shuffle files it took are deleted at once: nothing reads them again, and
    jobs of many steps would otherwise keep those of every step on disk.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
