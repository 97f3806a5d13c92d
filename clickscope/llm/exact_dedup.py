"""Find documents with equal texts without trusting a digest and without hot groups.

Texts are combined in three steps, each of which compares them in full: within
a task before the shuffle, within a salted part of their digest's group, and
over all salts. A text repeated in a third of all rows thus reaches the last
step as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import tables
from clickscope.llm.shared_files import settled

#: Parts that a digest's rows are dealt to before they are combined over all salts.
SALTS = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def equal_text_groups(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: the ``doc_id`` kept for its text, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The largest ``doc_id`` of a group stays. A null ``doc_id`` stays only if its
    text has no other. Rows repeated with one ``doc_id`` count each and are all
    kept or all dropped. Other columns are ignored.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("body"))
    hashed = texts.withColumn("digest", digest(F.col("body")))
    salted = (hashed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
              .groupBy("digest", "salt", "body")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "body")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # A digest almost always has one text, and then it alone leads from a document to its group.
    by_digest = settled(groups.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size")))
    members = hashed.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    found = members.join(by_digest.where("texts = 1").drop("texts"), "digest")
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = hashed.join(shared, "digest", "left_semi")
        found = found.unionByName(
            clashing.join(groups, ["digest", "body"])
            .select("digest", "doc_id", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_equal_texts(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text, that of the largest ``doc_id``.

    An id may stand for several texts. Of rows that repeat an id with its text, the smallest stays.
    """
    marked = settled(equal_text_groups(documents).groupBy("doc_id", "text_sha256")
                     .agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
                     .where("NOT kept OR copies > 1"))
    repeated = marked.where("kept")
    rows = documents.alias("d")
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
            & (F.sha2(normalised(F.col("d.text")), 256) == F.col("m.text_sha256")))
    single = rows.join(marked.alias("m"), same, "left_anti")
    if repeated.isEmpty():
        return single
    return single.unionByName(
        rows.join(repeated.alias("m"), same, "left_semi").groupBy("doc_id", normalised(F.col("text")))
        .agg(F.min(F.struct(*documents.columns)).alias("row")).select("row.*"))


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stands for each text of the ``documents`` table."""
    return equal_text_groups(tables.read(spark, source_dir, "documents"))


#: The same result for the ``documents`` table.
EQUAL_DOCUMENTS_SQL = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS body FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
