"""Find lines that repeat an earlier line of the corpus, exactly or with small changes.

Lines are compared as sets of words by an exact similarity join. Each line's
words are ordered from rare to common; two lines of Jaccard similarity ``t``
must share a word among the first few, at places and with lengths that leave
room for enough common words. Lines that pass these filters are compared in
full under the rarest word they share, and their links are counted at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import tables
from clickscope.llm.shared_files import settled

SIMILARITY = 0.8
#: Words are counted in this many hash buckets (a power of two), so the order of rarity has a fixed
#: size. Any order that all lines share gives the same result; a good one gives fewer candidates.
BUCKET_BITS = 16
#: The lines that share a rare word are compared in parts of about this many.
LINES_AT_ONCE = 1024
#: A part has about this many words in all its lines, at most.
LINE_WORDS_AT_ONCE = 1_000_000

#: White space besides the blank.
OTHER_SPACES = "\t\n\v\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def words_of(text: Column) -> Column:
    """The words of a text, repeats included, without regard to the case of letters. Some may be empty."""
    spaced = reduce(lambda done, space: F.replace(done, F.lit(space), F.lit(" ")), OTHER_SPACES, text)
    return F.split(F.lower(spaced), " ")


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" " + OTHER_SPACES)) == ""


def rarity_ranks(documents: DataFrame) -> DataFrame:
    """One row: an array that gives each hash bucket of words its rank, the rarest first."""
    words = documents.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND((1 << BUCKET_BITS) - 1).alias("bucket")).count()
    every = documents.sparkSession.range(1 << BUCKET_BITS).withColumnRenamed("id", "bucket")
    filled = every.join(counts, "bucket", "left").select(F.coalesce("count", F.lit(0)).alias("n"), "bucket")
    by_count = filled.agg(F.array_sort(F.collect_list(F.struct("n", "bucket"))).alias("order"))
    ranked = by_count.select(F.transform("order", lambda o, rank: F.struct(o["bucket"], rank.alias("rank"))).alias("ranks"))
    return ranked.select(F.transform(F.array_sort("ranks"), lambda r: r["rank"].cast("long")).alias("ranks"))


def numbered_words(line: Column) -> Column:
    """The different words of a line as numbers, the rarest first, by the column ``ranks``.

    A word's number is its hash with the bucket's bits replaced by the bucket's rank, in front. Two different words of a
    pair of lines get the same number once in 10^18 comparisons.
    """
    low = (1 << BUCKET_BITS) - 1

    # Every bucket has a rank; saying so lets Spark sort plain longs.
    def number(code: Column) -> Column:
        rank = F.coalesce(F.get(F.col("ranks"), code.bitwiseAND(low).cast("int")), F.lit(0).cast("long"))
        return F.shiftleft(rank, 63 - BUCKET_BITS).bitwiseOR(F.shiftrightunsigned(code, BUCKET_BITS + 1))

    codes = F.array_distinct(F.transform(words_of(line), lambda word: F.xxhash64(word)))
    return F.sort_array(F.transform(F.array_remove(codes, F.xxhash64(F.lit(""))), number))


def line_classes(documents: DataFrame, ranks: Column, similarity: float) -> DataFrame:
    """One row per different line with words: first place, word count, rarest words as numbers, and two sketches.

    A sketch has one bit for each of 64 groups of words, set if the line has an odd number of the group's. The first counts
    all words and the second half of them, so both together tell longer lines apart.
    """
    lines = documents.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
    numbered = lines.where(~is_blank(F.col("line"))).withColumn("ranks", ranks).select(
        "doc_id", "line_no", F.unhex(F.sha2("line", 256)).alias("digest"), numbered_words(F.col("line")).alias("words"))
    size = F.size("words")
    first_words = F.slice("words", 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)

    def sketch(bit: Callable[[Column], Column]) -> Column:
        return F.aggregate("words", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
            F.call_function("shiftleft", bit(word), word.bitwiseAND(63).cast("int"))))

    one = F.lit(1).cast("long")
    every, half = sketch(lambda word: one), sketch(lambda word: F.shiftright(word, 6).bitwiseAND(one))
    return (numbered
            .select("digest", F.struct("doc_id", "line_no").alias("place"),
                    F.struct(size.alias("n"), every.alias("every"), half.alias("half"),
                             first_words.alias("rare")).alias("line"))
            .groupBy("digest").agg(F.min("place").alias("place"), F.first("line").alias("line"))
            .select("digest", "place", "line.*"))


def may_be_similar(x: Callable[[str], Column], y: Callable[[str], Column], similarity: float) -> Column:
    """Whether two lines that share a word have lengths, places of the word and sketches that fit; ``x`` gives a field."""
    total = x("n") + y("n")
    shared = F.least(x("n") - x("at"), y("n") - y("at"))
    needed = similarity / (1 + similarity) * total - 1e-9
    long_enough = F.least(x("n"), y("n")) >= similarity * F.greatest(x("n"), y("n")) - 1e-9
    # Each bit in which two sketches differ stands for a word that only one of the lines has.
    every, half = (x(name).bitwiseXOR(y(name)) for name in ("every", "half"))
    unshared = F.bit_count(half) + F.bit_count(every.bitwiseXOR(half))
    return long_enough & (shared >= needed) & (unshared <= total - 2 * needed)


def are_similar(x: Column, y: Column, similarity: float) -> Column:
    """Whether two lines of one rare word are similar and share no rarer word, under which they would meet again."""
    # Equal words just before this one are rarer and shared, which settles most cases cheaply.
    before = [F.get(line["words"], line["at"] - 1) for line in (x, y)]
    common = F.array_intersect(x["words"], y["words"])
    enough = F.size(common) >= similarity / (1 + similarity) * (x["n"] + y["n"]) - 1e-9
    return (F.coalesce(before[0] != before[1], F.lit(True)) & may_be_similar(x.getField, y.getField, similarity)
            & enough & (F.get(common, F.lit(0)) == x["word"]))


def partnered_words(classes: DataFrame, similarity: float) -> DataFrame:
    """The rare words under which a line has a partner that may be similar, once however many partners there are."""
    # Both sides of the join have the same columns in the same order, so Spark deals the rows by word once for both.
    index = classes.select("n", "every", "half", "line", F.posexplode("rare").alias("at", "word"))
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    partner = (x("word") == y("word")) & (x("line") != y("line")) & may_be_similar(x, y, similarity)
    return index.alias("x").join(index.alias("y"), partner, "left_semi")


def word_sets(documents: DataFrame, wanted: DataFrame, ranks: Column) -> DataFrame:
    """``line``, ``place`` and all ``words`` of the ``wanted`` lines, read again where they first stand."""
    lines = documents.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("line_no", "text"))
    # Rows may repeat a doc_id with another text, so a line is known by its digest.
    found = (lines.join(wanted.select("line", "digest", "place", "place.*"), ["doc_id", "line_no"])
             .where(F.unhex(F.sha2("text", 256)) == F.col("digest")).dropDuplicates(["line"]))
    return found.withColumn("ranks", ranks).select("line", "place", numbered_words(F.col("text")).alias("words"))


def similar_lines(documents: DataFrame, classes: DataFrame, ranks: Column, similarity: float) -> DataFrame:
    """``place``, number of ``links`` and whether it comes ``later`` than a similar one, of each line with similar ones.

    Lines that share a rare word are compared within one row of bounded size, so no row is made for a pair.
    """
    partnered = settled(partnered_words(classes, similarity))
    wanted = classes.select("line", "digest", "place").join(partnered.select("line").distinct(), "line")
    sets = settled(word_sets(documents, wanted, ranks))
    # The lines of a frequent word are cut into parts, and every two parts are compared in a group of their own.
    parts = partnered.groupBy("word").agg(F.greatest(
        F.ceil(F.count("*") / LINES_AT_ONCE), F.ceil(F.sum("n") / LINE_WORDS_AT_ONCE)).cast("int").alias("parts"))
    part, other = F.col("part"), F.col("other")
    members = (partnered.join(parts, "word").withColumn("part", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(sets, "line"))
    groups = members.groupBy("word", F.least(part, other).alias("low"), F.greatest(part, other).alias("high")).agg(
        F.collect_list(F.struct("word", "part", "line", "place", "n", "at", "every", "half", "words")).alias("lines"))
    across = F.col("low") != F.col("high")

    def compared(x: Column) -> Column:
        others = F.filter("lines", lambda y: (x["line"] != y["line"]) & ((x["part"] != y["part"]) == across)
                          & are_similar(x, y, similarity))
        return F.struct(x["line"].alias("line"), x["place"].alias("place"),
                        F.transform(others, lambda y: y["place"] < x["place"]).alias("earlier"))

    found = groups.where(F.size("lines") > 1).select(F.explode(F.transform("lines", compared)).alias("found")).select("found.*")
    return settled(found.groupBy("line", "place").agg(
        F.sum(F.size("earlier")).alias("links"), F.max(F.array_contains("earlier", True)).alias("later"))
        .where("links > 0").select("place", "links", "later"))


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``n_lines``, the numbers of its ``kept_lines``, ``n_removed`` and ``links``.

    A line is removed if an earlier line, by ``doc_id`` and place, is equal or
    has a Jaccard similarity of at least ``similarity``. ``links`` counts the
    different lines of the corpus that are similar to those that first stand in
    this document. Lines without words are neither compared nor removed; a null
    text counts as empty. Rows that repeat a ``doc_id`` share one result.
    """
    ranks = settled(rarity_ranks(documents)).scalar()
    classes = settled(line_classes(documents, ranks, similarity).withColumn("line", F.monotonically_increasing_id()))
    similar = similar_lines(documents, classes, ranks, similarity)
    links = similar.groupBy("place.doc_id").agg(F.sum("links").alias("links"))
    first = classes.select("place").join(similar.where("later").select("place"), "place", "left_anti")
    kept = first.groupBy("place.doc_id").agg(F.array_sort(F.collect_list("place.line_no")).alias("kept"))
    # Lines without words always stay.
    blank = F.filter(F.transform(lines_of(F.col("text")), lambda line, i: F.when(is_blank(line), i)), lambda i: i.isNotNull())
    own = documents.select("doc_id", F.size(lines_of(F.col("text"))).alias("n_lines"), blank.alias("blank"))
    both = F.array_sort(F.concat("blank", F.coalesce("kept", F.array().cast("array<int>"))))
    return (own.join(kept, "doc_id", "left").join(links, "doc_id", "left")
            .select("doc_id", "n_lines", both.alias("kept_lines"), (F.col("n_lines") - F.size(both)).alias("n_removed"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with the repeated lines cut out of ``text``; ``n_chars`` follows it."""
    kept = repeated_lines(documents, similarity).where("n_removed > 0").select("doc_id", "kept_lines").distinct()
    text = F.array_join(F.transform("kept_lines", lambda i: F.get(lines_of(F.col("text")), i)), "\n")
    joined = documents.join(kept, "doc_id", "left").withColumn(
        "text", F.when(F.col("kept_lines").isNull(), F.col("text")).otherwise(text))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which lines of each document in the ``documents`` table repeat an earlier one."""
    return repeated_lines(tables.read(spark, source_dir, "documents"))
