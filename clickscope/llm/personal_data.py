"""Find personal data by fixed patterns, and more of it by the contexts in which it stands.

What the patterns find seeds a graph between contexts (the words around a
mention) and the mentioned texts. A context is trusted as far as its mentions
are known personal data, a text as far as the places where it stands are
trusted, and a place as far as the better of its contexts. Texts trusted in one
round help to trust further contexts in the next. At last, unseen identifiers
are added where both they and their place are trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.llm import tables
from clickscope.llm.batches import text_blocks
from clickscope.llm.shared_files import settled

#: In the order in which spans of different kinds at one place are listed.
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A context needs this many different trusted texts of a kind before it can vouch for others.
MIN_VOUCHERS = 3
#: Texts and places below this trust add nothing.
MIN_TRUST = 0.7

# An address starts where a run of its first characters does. The first two patterns take such runs whole, so that no
# part of a text is tried again from each of its characters; the match counts only if its group is there.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A whole run of characters that identifiers consist of, with a digit in it.
_RUN = re.compile(r"(?<![A-Za-z0-9@._+/-])[A-Za-z@._+/-]*[0-9][A-Za-z0-9@._+/-]*")
#: Shorter texts are no identifiers.
_IDENTIFIER_CHARS = 6
#: Characters around a mention that its context is read from.
_CONTEXT_CHARS = 60


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every valid match, by start and then kind; a match that fails its test is dropped."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        if "." in text:
            found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(
                len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m.group())) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: two words before it, and one on each side. Digits count alike."""
    before = _DIGIT.sub("0", text[max(0, start - _CONTEXT_CHARS):start].lower()).split()
    after = _DIGIT.sub("0", text[end:end + _CONTEXT_CHARS].lower()).split()
    found = []
    if len(before) > 1:
        found.append(f"{before[-2]} {before[-1]} _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def identifier_spans(text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
    """Spans that could be identifiers and don't touch a taken span.

    An identifier has a digit and six characters or more, and no punctuation at its ends but a first ``@`` or ``+``.
    """
    found = []
    for run in _RUN.finditer(text):
        start = run.end() - len(run.group().lstrip("._/-"))
        end = run.start() + len(run.group().rstrip("@._+/-"))
        if end - start >= _IDENTIFIER_CHARS:
            found.append((start, end))
    return [(a, b) for a, b in found if not any(start < b and a < end for start, _, end in taken)]


def mentions(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document its base ``spans``, and the ``near`` texts and contexts of these and of possible identifiers."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
    near = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string()),
                      ("contexts", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            spans, around = [], []
            for text in texts:
                base = base_spans(text)
                spans.append([dict(start=a, kind=kind, end=b) for a, kind, b in base])
                places = [(a, b, kind) for a, kind, b in base]
                if _DIGIT.search(text):
                    places += [(a, b, None) for a, b in identifier_spans(text, base)]
                around.append([dict(start=a, end=b, kind=kind, value=text[a:b].lower(), contexts=contexts(text, a, b))
                               for a, b, kind in places])
            yield pa.RecordBatch.from_arrays(
                [*map(rows.column, keep), pa.array(spans, pa.list_(span)), pa.array(around, pa.list_(near))],
                names=[*keep, "spans", "near"])

    found = StructType.fromDDL("spans array<struct<start:long,kind:string,end:long>>, "
                               "near array<struct<start:long,end:long,kind:string,value:string,contexts:array<string>>>")
    rows = documents.select(*keep, "text")
    return rows.mapInArrow(find, StructType([*rows.drop("text").schema, *found]))


def trusted_places(near: DataFrame, rounds: int = ROUNDS, min_vouchers: int = MIN_VOUCHERS,
                   min_trust: float = MIN_TRUST) -> DataFrame:
    """Texts that are trusted as personal data, where they stand in trusted contexts: ``value``, ``contexts``, ``kind``.

    ``near`` has a ``value``, its ``kind`` if a fixed pattern found it, and its ``contexts`` per row.
    """
    places = settled(near.groupBy("value", "contexts").agg(F.max("kind").alias("seed")))
    seeds = (places.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind")).distinct()
             .withColumn("trust", F.lit(1.0)))
    links = places.select("value", "contexts", F.explode("contexts").alias("context"))
    members = links.select("context", "value").distinct()
    # With fewer texts than that, a context can't vouch in any round.
    sizes = members.groupBy("context").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_vouchers)
    members = settled(members.join(sizes, "context"))
    links = settled(links.join(sizes.select("context"), "context"))
    stands = places.groupBy("value").agg(F.count("*").alias("places"))
    stands = settled(stands.join(links.select("value").distinct(), "value", "left_semi"))
    known = seeds
    for _ in range(rounds):
        vouching = (members.join(known, "value").groupBy("context", "kind")
                    .agg((F.sum("trust") / F.max("texts")).alias("trust"),
                         F.count_if(F.col("trust") >= min_trust).alias("vouchers"))
                    .where(F.col("vouchers") >= min_vouchers))
        around = settled(links.join(vouching, "context").groupBy("value", "contexts", "kind")
                         .agg(F.max("trust").alias("place_trust")))
        # Places without a vouching context count as zero.
        found = (around.join(seeds, "value", "left_anti").groupBy("value", "kind")
                 .agg(F.sum("place_trust").alias("total")).join(stands, "value")
                 .select("value", "kind", (F.col("total") / F.col("places")).alias("trust")))
        known = seeds.unionByName(found)
    best = around.join(known, ["value", "kind"]).where(
        (F.col("trust") >= min_trust) & (F.col("place_trust") >= min_trust))
    return best.groupBy("value", "contexts").agg(
        F.max_by("kind", F.struct("trust", "place_trust", "kind")).alias("kind"))


def find_personal_data(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns to ``keep``, its ``base`` spans and ``all_spans``, each by start and then kind.

    A null or empty text has no spans. Repeated rows give repeated results; other columns are ignored.
    """
    rows = settled(mentions(documents, keep).withColumn("row", F.monotonically_increasing_id()))
    near = rows.select("row", F.explode("near").alias("n")).select("row", "n.*")
    trusted = trusted_places(near.select("value", "kind", "contexts"))
    added = (near.where("kind IS NULL").drop("kind").join(trusted, ["value", "contexts"])
             .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added")))
    order = F.array(*map(F.lit, KINDS))
    none = F.array().cast("array<struct<start:long,kind:string,end:long>>")
    both = F.concat("spans", F.coalesce("added", none))
    ranked = F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return rows.join(added, "row", "left").select(*keep, F.col("spans").alias("base"), ranked.alias("all_spans"))


def listed(spans: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    ``n_chars`` follows the text. Rows may repeat a ``doc_id``: each text is masked by its own spans.
    """
    spans = (find_personal_data(tables.with_digest(documents), ("doc_id", "digest")).where(F.size("all_spans") > 0)
             .groupBy("doc_id", "digest").agg(F.first("all_spans").alias("found")))

    # Text between the spans, each cut once; a span inside an earlier one adds nothing.
    def replace(done, span):
        start = F.greatest(span["start"], done["at"])
        gap = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (start - done["at"]).cast("int"))
        name = F.when(span["end"] > done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("found", start, replace, lambda done: F.concat(
        done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.col("found").isNull() | F.col("text").isNull(), F.col("text")).otherwise(masked)
    joined = (documents.alias("d").join(spans.alias("s"), tables.same_row("d", "s"), "left")
              .select("d.*", "s.found").withColumn("text", text))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the ``documents`` table."""
    found = find_personal_data(tables.read(spark, source_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("all_spans").alias("spans"))
