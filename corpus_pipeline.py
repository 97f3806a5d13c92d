"""Turn raw documents into packed training sequences, one stage after another.

Each stage reads what the one before it wrote to the shared work folder, so a
lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import exact_dedup, language, packing, personal_data, simhash, tables
from clickscope.llm.bpe import default_vocabulary
from clickscope.session import new_work_dir


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language.keep_recognised(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", recognise_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the packed pieces."""
    docs, folder = tables.read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
