"""Jobs on the ad-click topic, run on every micro-batch of a stream by ``foreachBatch``.

Each job first takes in the messages: a message delivered again is dropped however late it comes, since the
offsets seen are kept as ranges, and messages that don't parse are kept with the reason. What follows depends
on the job; :class:`AdTrafficJob` screens abusive users and keeps the totals.

Screening goes by arrival batches, periods of ``batch_seconds`` of arrival time. A user offends in the first
arrival batch at whose end some (day, user, ad) count exceeds the threshold, and loses the clicks of all later
ones. Messages may reach the job in any order: per key the earliest arrival batches are kept, and when an
offence turns out to be earlier than known, clicks already counted behind it are taken back. The tables are
therefore the same for any order and any cut into micro-batches.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.adlines import arrival_batch, event_date, with_parsed_fields
from clickscope.functions.timekeys import utc_format
from clickscope.operators import ads
from clickscope.streaming.store import Batch, BatchStore, PartTable, sum_counts

#: Bits of an offset that don't tell its block. The offsets seen are stored and compared by block.
OFFSET_BITS = 24
#: Part of the blacklist that holds a user; a batch reads those of its users.
USER_BUCKET = "pmod(hash(user_id), 64)"
DAY = 86_400
#: Stands before every arrival batch, for users listed from the start.
NEVER = -(1 << 62)
#: Width of the counts that sliding windows are made of.
PANE = "2 seconds"

TOP_COLUMNS = "date date, province string, ad_id int, click_count bigint"
REJECT_COLUMNS = ["log_offset", "arrival_time", "value", "reason"]


def join_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges ``first`` to ``last`` of whole numbers, with those that touch or overlap made one."""
    block = F.shiftright("first", OFFSET_BITS)
    order = Window.partitionBy(block).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    return (ranges.withColumn("starts", starts).withColumn("island", F.sum("starts").over(order))
            .groupBy(block.alias("block"), "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("first", "last"))


def outside_ranges(rows: DataFrame, ranges: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` lies in none of the ranges. Ranges and rows meet sorted, block by block."""
    block = F.shiftright(column, OFFSET_BITS)
    both = rows.withColumn("upto", F.lit(None).cast("bigint")).unionByName(
        ranges.select(F.col("first").alias(column), F.col("last").alias("upto")), allowMissingColumns=True)
    order = Window.partitionBy(block).orderBy(column, F.asc_nulls_last("upto"))
    covered = F.max("upto").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("covered", covered)
            .where(F.col("upto").isNull() & (F.col("covered").isNull() | (F.col("covered") < F.col(column))))
            .drop("upto", "covered"))


def _earliest(batches: Column, n: int) -> Column:
    return F.slice(F.array_sort(batches), 1, n)


def _merge_user_counts(n: int):
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ads.USER_AD_KEY).agg(
            F.sum("click_count").alias("click_count"),
            _earliest(F.flatten(F.collect_list("earliest")), n).alias("earliest"))
    return merge


def _merge_blacklist(rows: DataFrame) -> DataFrame:
    """One row per user; a user listed from outside has no first batch, whatever else is known."""
    return rows.groupBy("user_id").agg(F.when(F.count("first_batch") == F.count(F.lit(1)), F.min("first_batch"))
                                       .alias("first_batch"))


def _parts(rows: DataFrame, *parts: str) -> list[set[str]]:
    """The parts that the rows fall in, for each way to name them."""
    return [*map(set, rows.agg(*[F.collect_set(F.expr(f"CAST({part} AS string)")) for part in parts]).first())]


class AdTopicJob:
    """``foreachBatch`` processor that stores the topic's messages, each once; call it as ``job(lines, batch_id)``.

    A subclass adds its tables and what it does with each micro-batch of new clicks.
    """

    def __init__(self, out: str, tables: dict[str, PartTable] | None = None, batch_seconds: int = 2):
        self.out, self.batch_seconds = out, batch_seconds
        self.store = BatchStore(out, {
            "ad_messages": PartTable(
                "log_offset bigint, arrival_time timestamp, batch bigint, event_time timestamp, date date, province string, "
                "city string, user_id bigint, ad_id int, value string, reason string",
                f"batch * {batch_seconds} DIV {DAY}"),
            "seen_offsets": PartTable("first bigint, last bigint", f"shiftright(first, {OFFSET_BITS})", join_ranges),
            **(tables or {})})

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        # The stream hands each batch over in a session without adaptive execution, which only its own
        # stateful operators need. The setting is put back before the stream plans its next batch.
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        try:
            batch = self.store.begin(spark, batch_id)
            messages = batch.add(self._unseen(lines, batch), "ad_messages")
            offset = F.col("log_offset")
            seen = join_ranges(messages.select(offset.alias("first"), offset.alias("last")))
            clicks = messages.where("reason IS NULL").select(*ads.CLICK_COLUMNS)
            with ThreadPoolExecutor(1) as pool:
                stored = pool.submit(batch.add, seen, "seen_offsets")
                last = clicks.agg(F.max("batch")).first()[0]
                if last is not None:
                    self.process(clicks, batch)
                    batch.notes["last_batch"] = max(last, batch.notes.get("last_batch", last))
                stored.result()
            self._commit(spark, batch)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def _unseen(self, lines: DataFrame, batch: Batch) -> DataFrame:
        """The messages that were not delivered before, parsed."""
        spark = lines.sparkSession
        lines = lines.select("log_offset", "arrival_time", "value").dropDuplicates(["log_offset"])
        if batch.parts.get("seen_offsets"):
            touched, = _parts(lines, f"shiftright(log_offset, {OFFSET_BITS})")
            lines = outside_ranges(lines, batch.read(spark, "seen_offsets", touched), "log_offset")
        return (with_parsed_fields(lines).withColumn("date", event_date("event_time"))
                .withColumn("batch", arrival_batch("arrival_time", self.batch_seconds))
                .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))

    def process(self, clicks: DataFrame, batch: Batch) -> None:
        """What the job does with new clicks, besides storing them."""

    def _commit(self, spark: SparkSession, batch: Batch) -> None:
        self.store.commit(spark, batch)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A result table after the newest committed batch."""
        return self.store.newest(spark).read(spark, table)

    def clicks(self, spark: SparkSession) -> DataFrame:
        """All clicks so far, screened or not."""
        return self.read(spark, "ad_messages").where("reason IS NULL").select(*ads.CLICK_COLUMNS)

    def stream_clicks(self, spark: SparkSession) -> DataFrame:
        """The clicks as a stream, for jobs that follow this one."""
        columns = self.store.tables["ad_messages"].columns
        return (spark.readStream.schema(columns).parquet(os.path.join(self.out, "ad_messages", "b=*", "*", "part=*"))
                .where("reason IS NULL").select(*ads.CLICK_COLUMNS))

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Messages that don't parse, with their raw text and the reason."""
        return self.read(spark, "ad_messages").where("reason IS NOT NULL").select(*REJECT_COLUMNS)


class UserCountsJob(AdTopicJob):
    """Keeps ``ad_user_click_count``: clicks per (day, user, ad), and each key's ``earliest`` arrival batches."""

    def __init__(self, out: str, threshold: int = 2, tables: dict[str, PartTable] | None = None, batch_seconds: int = 2):
        self.threshold = threshold
        super().__init__(out, {
            "ad_user_click_count": PartTable("date date, user_id bigint, ad_id int, click_count bigint, earliest array<bigint>",
                                             "date", _merge_user_counts(threshold + 1)),
            **(tables or {})}, batch_seconds)

    def process(self, clicks: DataFrame, batch: Batch) -> None:
        batch.add(self._counts(clicks), "ad_user_click_count")

    def _counts(self, clicks: DataFrame) -> DataFrame:
        """Per key, its clicks and the arrival batches of the first ones, enough to tell when it exceeds the threshold.

        Clicks are first counted per arrival batch, so that a key has at most a day's arrival batches to sort
        unless its messages are late.
        """
        n = self.threshold + 1
        batches = F.transform(_earliest(F.collect_list(F.struct("batch", "n")), n),
                              lambda b: F.array_repeat(b["batch"], F.least(b["n"], F.lit(n)).cast("int")))
        return (clicks.groupBy(*ads.USER_AD_KEY, "batch").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*ads.USER_AD_KEY).agg(F.sum("n").alias("click_count"),
                                               F.slice(F.flatten(batches), 1, n).alias("earliest")))


class AdTrafficJob(UserCountsJob):
    """The whole ad-traffic job: screening, regional totals, leaderboards and trend.

    ``listed`` holds users banned outside the stream: a table path, read again for every batch so that
    users added meanwhile are screened from then on, or a DataFrame.
    """

    def __init__(self, out: str, listed: DataFrame | str | None = None, threshold: int = 2, top_n: int = 3,
                 batch_seconds: int = 2):
        self.listed, self.top_n = listed, top_n
        super().__init__(out, threshold, {
            "ad_blacklist": PartTable("user_id bigint, first_batch bigint", USER_BUCKET,
                                      _merge_blacklist),
            "ad_stat": PartTable("date date, province string, city string, ad_id int, click_count bigint", "date",
                                 sum_counts(*ads.GEO_KEY)),
            "ad_click_trend": PartTable("date string, minute string, ad_id int, click_count bigint", "left(date, 8)",
                                        sum_counts("date", "minute", "ad_id")),
            "ad_click_panes": PartTable("pane timestamp, minute string, ad_id int, click_count bigint", "left(minute, 8)",
                                        sum_counts("pane", "minute", "ad_id")),
            "ad_province_top3_daily": PartTable(TOP_COLUMNS, "date"),
            "ad_province_top3": PartTable(TOP_COLUMNS, "0"),
        }, batch_seconds)

    def process(self, clicks: DataFrame, batch: Batch) -> None:
        changes, taken_back = self._changes(clicks, batch)
        minute = utc_format("event_time", "mm").alias("minute")
        keys = {"ad_stat": ads.GEO_KEY,
                "ad_click_trend": [utc_format("event_time", "yyyyMMddHH").alias("date"), minute, "ad_id"],
                "ad_click_panes": [F.window("event_time", PANE).start.alias("pane"),
                                   utc_format("event_time", "yyyyMMddHHmm").alias("minute"), "ad_id"]}
        # The tables don't depend on each other, so Spark may work on all of them at once.
        with ThreadPoolExecutor(len(keys)) as pool:
            [*pool.map(lambda name: batch.add(changes.groupBy(*keys[name]).agg(F.sum("click_count").alias("click_count")),
                                              name), keys)]
        self._rank(batch, clicks.sparkSession, taken_back)

    def _listed(self, spark: SparkSession) -> DataFrame:
        if self.listed is None:
            return spark.range(0).withColumnRenamed("id", "user_id")
        listed = spark.read.parquet(self.listed) if isinstance(self.listed, str) else self.listed
        return listed.select(F.col("user_id").cast("bigint")).distinct()

    def _offences(self, clicks: DataFrame, days: set[str], known: DataFrame, batch: Batch) -> DataFrame:
        """Users who offend earlier than ``known``, with their ``first_batch``; adds the clicks to the user counts."""
        before = batch.read(clicks.sparkSession, "ad_user_click_count", days)
        added = batch.add(self._counts(clicks), "ad_user_click_count")
        touched = before.join(added.select(*ads.USER_AD_KEY), ads.USER_AD_KEY, "left_semi")
        crossing = F.get("earliest", F.lit(self.threshold))
        now = (_merge_user_counts(self.threshold + 1)(touched.unionByName(added)).where(crossing.isNotNull())
               .groupBy("user_id").agg(F.min(crossing).alias("first_batch")))
        known = known.select("user_id", F.coalesce("first_batch", F.lit(NEVER)).alias("known"))
        return (now.join(known, "user_id", "left").where("known IS NULL OR first_batch < known")
                .select("user_id", "first_batch"))

    def _changes(self, clicks: DataFrame, batch: Batch) -> tuple[DataFrame, bool]:
        """Clicks to count (``click_count`` 1) and clicks of earlier micro-batches to take back (-1), if there are any."""
        spark = clicks.sparkSession
        stored = batch.read(spark, "ad_blacklist")
        listed = (self._listed(spark).join(stored, "user_id", "left_anti")
                  .withColumn("first_batch", F.lit(None).cast("bigint")))
        days, buckets = _parts(clicks, "date", USER_BUCKET)
        known = batch.read(spark, "ad_blacklist", buckets).unionByName(listed)
        found = batch.add(self._offences(clicks, days, known, batch).unionByName(listed), "ad_blacklist")
        passing = ads.screen_by_batch(clicks, batch.read(spark, "ad_blacklist", buckets)).withColumn("click_count", F.lit(1))
        first = found.agg(F.min("first_batch")).first()[0]
        if first is None or first >= batch.notes.get("last_batch", first):
            return passing, False
        # Only clicks that arrived after an offence found just now can have been counted wrongly.
        earlier = self.store.newest(spark, before=batch.number)
        since = first * self.batch_seconds // DAY
        days = {day for day in earlier.parts["ad_messages"] if int(day) >= since}
        moved = found.where("first_batch IS NOT NULL").join(known.withColumnRenamed("first_batch", "known"), "user_id", "left")
        counted = (earlier.read(spark, "ad_messages", days).where("reason IS NULL").join(moved, "user_id")
                   .where("batch > first_batch AND (known IS NULL OR batch <= known)"))
        return passing.unionByName(counted.select(*ads.CLICK_COLUMNS, F.lit(-1).alias("click_count"))), True

    def _rank(self, batch: Batch, spark: SparkSession, taken_back: bool) -> None:
        """Rank the changed days anew, and the provinces over all days from the days' leaders.

        Totals that only grow can't let in a row of an unchanged day, so the last board is enough for those
        unless clicks were taken back.
        """
        days = batch.changed["ad_stat"]
        totals = ads.province_clicks(batch.read(spark, "ad_stat", days))
        daily = ads.top_ads_by_province(totals, self.top_n, per_day=True).drop("rank")
        others = batch.read(spark, "ad_province_top3_daily" if taken_back else "ad_province_top3")
        leaders = others.where(~F.col("date").cast("string").isin(*days)).unionByName(daily)
        with ThreadPoolExecutor(2) as pool:
            boards = [pool.submit(batch.replace, daily, "ad_province_top3_daily", days),
                      pool.submit(batch.replace, ads.top_ads_by_province(leaders, self.top_n), "ad_province_top3", {"0"})]
            [board.result() for board in boards]
