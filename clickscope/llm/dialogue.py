"""Find faults in conversations and repair their structure at the lowest cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, who has the last word. Each conversation's rows stream through one
task in turn order. For every way the repaired part can end, the task carries the
cheapest edits so far from one Arrow batch to the next, and per row it keeps only a
number that names the choice made. When the conversation ends, these numbers lead
back along the cheapest way.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a repaired conversation can stand: empty, after the system, the user or the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, and where that leads.
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns that a conversation needs at its end.
MISSING_AT_END = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: From any place the rest of a repair can be followed from any other for 10 more, so dearer ways are lost.
HOPELESS = 10
#: Bytes of a conversation held in memory; beyond them its rows wait in a scratch file of the task.
HELD_BYTES = 32 << 20

#: What can happen to one row, with a turn inserted before it or not.
EDITS = ("D", "K", "R", "IK", "IR")
_BLANKS = " \t\n\x0b\f\r"
#: Characters of text in one batch of results.
OUTPUT_CHARS = 4 << 20
EDITED = "place long, edit string, cost int, role string, text string"


def inspect(conversations: DataFrame) -> DataFrame:
    """Each row with its ``place`` in the conversation (from 1) and its first ``fault``, or null.

    A row is ``blank`` without a visible character, ``duplicate`` if its conversation had the same role and
    text before, and ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. Rows are ordered by turn, those
    without one first, and within a turn by role and text. Null texts count as blank, null roles as no role,
    and rows without a conversation as one conversation. ``gap`` and ``illegal`` compare a row with the one
    before it: turns missing in between, and a change of roles that no sound conversation has.
    """
    rows = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    change = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    return (rows.withColumn("copy", F.row_number().over(same))
            .withColumn("place", F.row_number().over(order).cast("long"))
            .withColumn("fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~end.isin(".", "!", "?"), "truncated"))
            .withColumn("gap", F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)))
            .withColumn("illegal", F.coalesce(~change.isin("su", "ua", "au"), F.lit(False)))
            .drop("copy"))


class Repairs:
    """The choices for every kind of row, made once and then looked up.

    A front gives, for each place that a repair can have reached, its cost above the cheapest one and its
    rank among the others by the letters of its edits. No such string of letters begins another one, so their
    order stays as it is whatever follows.
    """

    START = ((0, 0), None, None, None)

    def __init__(self):
        self._known: dict[tuple, int] = {}
        self._steps: list[tuple] = []

    def step(self, front: tuple, kind: str) -> tuple[int, tuple]:
        """The number of the choice for a row of ``kind`` at ``front``, and the next front."""
        if (front, kind) not in self._known:
            self._known[front, kind] = len(self._steps)
            self._steps.append(self._choose(front, kind))
        number = self._known[front, kind]
        return number, self._steps[number][0]

    def before(self, number: int, place: int) -> tuple[int, str]:
        """Where the cheapest way to ``place`` came from, and its edits at this row."""
        return self._steps[number][1][place]

    @staticmethod
    def _choose(front: tuple, kind: str) -> tuple:
        best: dict[int, tuple] = {}
        for origin, reached in enumerate(front):
            if reached is None:
                continue
            ways = [(origin, DELETE, "D")]
            if kind != "faulty":
                cut = TRUNCATED if kind.endswith("truncated") else 0
                added = USER if origin != USER else ASSISTANT
                for place, letters in ((origin, ""), (added, "I")):
                    cost = cut + INSERT * len(letters)
                    if (place, kind[0]) in FOLLOWS:
                        ways.append((FOLLOWS[place, kind[0]], cost, letters + "K"))
                    ways.append((ASSISTANT if place == USER else USER, cost + REROLE, letters + "R"))
            for place, cost, letters in ways:
                way = (reached[0] + cost, reached[1], letters, origin)
                best[place] = min(best.get(place, way), way)
        least = min(way[0] for way in best.values())
        best = {place: way for place, way in best.items() if way[0] - least <= HOPELESS}
        ranks = {place: rank for rank, place in enumerate(sorted(best, key=lambda place: best[place][1:3]))}
        return (tuple((best[p][0] - least, ranks[p]) if p in best else None for p in range(4)),
                {place: (way[3], way[2]) for place, way in best.items()})


class _Held:
    """The rows of one conversation with their choices, in memory or, if many, in a file that ends with the task."""

    def __init__(self):
        self._batches: list[pa.RecordBatch] = []
        self._bytes, self._file, self._writer, self._written = 0, None, None, 0

    def add(self, batch: pa.RecordBatch) -> None:
        self._batches.append(batch)
        self._bytes += batch.get_total_buffer_size()
        if self._bytes > HELD_BYTES:
            if self._file is None:
                self._file = tempfile.TemporaryFile()
                self._writer = pa.ipc.new_file(self._file, batch.schema)
            for held in self._batches:
                self._writer.write_batch(held)
            self._written += len(self._batches)
            self._batches, self._bytes = [], 0

    def close(self) -> tuple[int, Callable[[int], pa.RecordBatch]]:
        """The number of batches, and a function that gives one of them."""
        if self._file is None:
            return len(self._batches), self._batches.__getitem__
        self._writer.close()
        stored, rest, written = pa.ipc.open_file(self._file), self._batches, self._written
        return written + len(rest), lambda i: stored.get_batch(i) if i < written else rest[i - written]


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Slices of the batches with one ``conv_id`` each, the first column."""
    for batch in batches:
        start = 0
        for conv_id, rows in groupby(batch.column(0).to_pylist()):
            stop = start + sum(1 for _ in rows)
            yield conv_id, batch.slice(start, stop - start)
            start = stop


def _edited(held: _Held, repairs: Repairs, front: tuple) -> Iterator[dict]:
    """The rows of a finished conversation in order with their edits, inserted rows among them."""
    count, batch_at = held.close()
    ends = {place: (reached[0] + INSERT * MISSING_AT_END[place], reached[1])
            for place, reached in enumerate(front) if reached is not None}
    last = place = min(ends, key=ends.get)
    edits = [b""] * count
    for i in reversed(range(count)):
        numbers = batch_at(i).column("choice").to_numpy()
        found = bytearray(len(numbers))
        for row in reversed(range(len(numbers))):
            place, letters = repairs.before(int(numbers[row]), place)
            found[row] = EDITS.index(letters)
        edits[i] = bytes(found)
    place, at = EMPTY, 0

    def inserted() -> dict:
        return {"place": at, "edit": "I", "cost": INSERT, "role": ROLES[place], "text": ""}

    for i in range(count):
        for row, code in zip(batch_at(i).to_pylist(), edits[i]):
            letters, at = EDITS[code], row["place"]
            if letters[0] == "I":
                place = ASSISTANT if place == USER else USER
                yield inserted()
            edit, cut = letters[-1], TRUNCATED if row["kind"].endswith("truncated") else 0
            if edit == "D":
                yield {"place": at, "edit": edit, "cost": DELETE, "role": row["role"], "text": row["text"]}
                continue
            if edit == "K":
                place = FOLLOWS[place, row["kind"][0]]
                yield {"place": at, "edit": edit, "cost": cut, "role": row["role"], "text": row["text"]}
            else:
                place = ASSISTANT if place == USER else USER
                yield {"place": at, "edit": edit, "cost": cut + REROLE, "role": ROLES[place], "text": row["text"]}
    for _ in range(MISSING_AT_END[last]):
        place = ASSISTANT if place == USER else USER
        yield inserted()


def _finished(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The edited rows of all conversations, one after another."""
    repairs, held, front, current = Repairs(), None, None, None
    for conv_id, rows in _stretches(batches):
        if held is None or conv_id != current:
            if held is not None:
                yield from ({"conv_id": current, **row} for row in _edited(held, repairs, front))
            held, front, current = _Held(), Repairs.START, conv_id
        numbers = []
        for kind in rows.column("kind").to_pylist():
            number, front = repairs.step(front, kind)
            numbers.append(number)
        held.add(rows.append_column("choice", pa.array(numbers, pa.uint32())))
    if held is not None:
        yield from ({"conv_id": current, **row} for row in _edited(held, repairs, front))


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, row by row and in order.

    ``edit`` is K for a row that stays, R for one given another role, I for an inserted turn without text and
    D for a deleted one; the repaired conversation is all rows but the deleted ones. Blank and duplicate rows
    always go, and a truncated row costs extra if it stays. Of equally cheap repairs, the one whose letters come
    first in ASCII order is taken. A conversation's rows follow each other in one partition, in the order of
    :func:`inspect`; ``place`` is that of the original row, or of the one that an inserted turn stands beside.
    """
    initial = F.left("role", F.lit(1))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "faulty")
            .otherwise(F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                                F.coalesce("fault", F.lit("")))))
    rows = (inspect(conversations).select("conv_id", "place", kind.alias("kind"), "role", "text")
            .sortWithinPartitions("conv_id", "place"))
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(EDITED)])
    arrow_schema = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for row in _finished(batches):
            made.append(row)
            size += len(row["text"]) + 64
            if size > OUTPUT_CHARS:
                yield pa.RecordBatch.from_pylist(made, schema=arrow_schema)
                made, size = [], 0
        yield pa.RecordBatch.from_pylist(made, schema=arrow_schema)

    return rows.mapInArrow(edit, schema)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair`: the ``cost``, the letters of all edits and a digest of what remains."""
    schema = StructType([repaired.schema["conv_id"],
                         *StructType.fromDDL("cost long, audit string, repaired_sha256 string")])
    arrow_schema = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, stretches in groupby(_stretches(batches), key=lambda stretch: stretch[0]):
            cost, audit, lines, first = 0, [], hashlib.sha256(), True
            for _, rows in stretches:
                for edit, price, role, text in zip(*(rows.column(name).to_pylist() for name in
                                                     ("edit", "cost", "role", "text"))):
                    cost += price
                    audit.append(edit)
                    if edit != "D":
                        lines.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                        first = False
            done.append({"conv_id": conv_id, "cost": cost, "audit": "".join(audit),
                         "repaired_sha256": lines.hexdigest()})
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist(done, schema=arrow_schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=arrow_schema)

    return repaired.mapInArrow(digest, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turns, rows by fault, impossible changes of role, and its cheapest repair."""

    def count(condition: str) -> Column:
        return F.expr(f"count_if({condition})")

    faults = inspect(conversations).groupBy("conv_id").agg(
        F.sum("gap").cast("long").alias("gaps"), *[count(f"fault = '{name}'").alias(name) for name in
                                                   ("blank", "duplicate", "truncated")],
        count("illegal").alias("illegal"))
    digests = repair_digests(repair(conversations)).withColumnRenamed("conv_id", "repaired_id")
    return faults.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
