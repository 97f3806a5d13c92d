"""Bounded labelled samples for training classifiers, and hashed word features."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer documents aren't trained on, so a sample fits the driver.
MAX_TRAINING_CHARS = 200_000
#: Parts in which a label's documents are first ranked.
SHARES = 64


def id_remainder(modulus: int):
    """CRC-32 of the ``doc_id`` written as text, modulo ``modulus``; decides what is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[str, object]]:
    """(text, label) of at most ``per_class`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. The order, and so the model trained
    on it, depends on the rows alone and not on how they are stored.
    """
    usable = documents.where(F.length("text").between(1, MAX_TRAINING_CHARS)).select("doc_id")
    order = [F.xxhash64("doc_id"), "doc_id"]
    # The first of each label are among the first of its shares, so no task sorts a whole label.
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARES))
    within, among = Window.partitionBy("label", share).orderBy(*order), Window.partitionBy("label").orderBy(*order)
    chosen = (labels.where("label IS NOT NULL").select("doc_id", "label").join(usable, "doc_id")
              .withColumn("place", F.row_number().over(within)).where(F.col("place") <= per_class)
              .withColumn("place", F.row_number().over(among)).where(F.col("place") <= per_class))
    # At most per_class ids for each label.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.place, str(r.label), r.doc_id, r.text or ""))
    return [(r.text or "", r.label) for r in rows]


def hashed(feature: str, buckets: int) -> int:
    """The row of a feature in a table of ``buckets`` rows, the same in every process."""
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % buckets
