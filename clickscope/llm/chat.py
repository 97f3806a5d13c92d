"""Format threads of replies as training conversations.

Messages form trees. Self-joins that double their reach each round follow the
replies from every leaf to its root; each tree's branches are ranked by score,
and every chosen path becomes one text with marked turns and a loss mask.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.shared_files import settled

#: A turn is ``<|turn|>role``, a line break, the text and ``<|end|>``.
TURN, END = "<|turn|>", "<|end|>"
#: Strings that steer this or other common chat templates. Inside a text, a backslash after
#: their first character disarms them; one more is added where there already are some.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_TO_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TO_RESTORE = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """``text`` without any control string; :func:`restore` gives it back."""
    return _TO_ESCAPE.sub(lambda m: m.group() + "\\", text)


def restore(text: str) -> str:
    return _TO_RESTORE.sub(lambda m: m.group()[0], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and the spans of it that count in the loss: what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :func:`format_turns` was given."""
    turns = [part.removesuffix(END).partition("\n") for part in formatted.split(TURN)[1:]]
    return [(restore(role), restore(text)) for role, _, text in turns]


def paths_to_root(messages: DataFrame) -> DataFrame:
    """Each leaf's path: ``conv_id``, ``leaf``, ``message`` and ``depth`` (0 at the leaf), for the best leaf per tree.

    ``messages`` has ``conv_id``, ``message`` (unique in its conversation),
    ``parent`` (null at a root) and ``score``. A branch is worth the sum of its
    scores; ties go to the longer branch and then to the smaller leaf. A parent
    that doesn't exist makes its replies roots.
    """
    nodes = messages.select("conv_id", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("conv_id", F.col("message").alias("parent")).distinct()
    known = nodes.where("parent IS NOT NULL").join(parents, ["conv_id", "parent"])
    jumps = [settled(known.select("conv_id", "message", F.col("parent").alias("up")))]
    # After round i, worth and steps cover the first 2**i messages of each way up.
    reach = settled(nodes.join(jumps[0], ["conv_id", "message"], "left")
                    .select("conv_id", "message", "up", F.col("score").alias("worth"), F.lit(1).alias("steps")))
    root = F.col("message")
    reach = reach.withColumn("root", F.when(F.col("up").isNull(), root))
    while not reach.where("up IS NOT NULL").isEmpty():
        above = reach.select("conv_id", F.col("message").alias("up"), F.col("up").alias("next"),
                             F.col("worth").alias("more"), F.col("steps").alias("further"), F.col("root").alias("top"))
        # Messages whose way up is complete stay as they are.
        moved = reach.where("up IS NOT NULL").join(above, ["conv_id", "up"]).select(
            "conv_id", "message", F.col("next").alias("up"),
            (F.col("worth") + F.coalesce("more", F.lit(0.0))).alias("worth"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
            F.coalesce("root", "top").alias("root"))
        reach = settled(reach.where("up IS NULL").unionByName(moved))
        jumps.append(reach.where("up IS NOT NULL").select("conv_id", "message", "up"))
    leaves = reach.join(known.select("conv_id", F.col("parent").alias("message")).distinct(),
                        ["conv_id", "message"], "left_anti")
    order = Window.partitionBy("conv_id", "root").orderBy(F.desc("worth"), F.desc("steps"), "message")
    best = leaves.withColumn("branch", F.row_number().over(order)).where("branch = 1")
    path = settled(best.select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).alias("depth")))
    for i, jump in enumerate(jumps):
        higher = path.join(jump, ["conv_id", "message"]).select(
            "conv_id", "leaf", F.col("up").alias("message"), (F.col("depth") + (1 << i)).alias("depth"))
        path = settled(path.unionByName(higher))
    return path


def format_threads(messages: DataFrame) -> DataFrame:
    """One conversation per tree's best branch: ``conv_id``, ``leaf``, ``formatted`` and its ``loss_spans``.

    Besides the columns of :func:`paths_to_root`, ``messages`` has ``role`` and ``text``; nulls in them count as empty.
    """

    def build(turns: pd.Series) -> pd.DataFrame:
        built = [format_turns([(t["role"], t["text"]) for t in path]) for path in turns]
        return pd.DataFrame({"formatted": [b[0] for b in built],
                             "loss_spans": [[{"start": a, "stop": b} for a, b in b[1]] for b in built]})

    formatted = F.pandas_udf(build, "formatted string, loss_spans array<struct<start:long,stop:long>>")
    turn = F.struct((-F.col("depth")).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    threads = (paths_to_root(messages).join(messages.select("conv_id", "message", "role", "text"), ["conv_id", "message"])
               .groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return threads.select("conv_id", "leaf", formatted("turns").alias("made")).select("conv_id", "leaf", "made.*")


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Conversations as trees of one branch: each row answers the one before it by ``turn``.

    Rows without a turn come first; rows of one turn are ordered by role and text. Repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "role", "text", F.row_number().over(order).alias("message"))
    return numbered.withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn(
        "score", F.lit(1.0))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what is read back from the result.

    ``turns_sha256`` covers each turn's role and text, ``loss_sha256`` all text that counts in the loss.
    """

    def digest(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans):
            turns = read_turns(text)
            learned = "".join(restore(text[s["start"]:s["stop"]]) for s in spans)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    made = F.pandas_udf(digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                "formatted_chars long")
    threads = settled(format_threads(replies_in_order(conversations)))
    return threads.select("conv_id", made("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
