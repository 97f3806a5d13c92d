"""Conversation repair against a search over all edits; the conversations are made up for these tests."""

import hashlib
import heapq
import random

import pyarrow as pa

from clickscope.llm import dialogue

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest_by_search(rows):
    """Cost, edits and lines of the cheapest repair of ``(role, text, fault)`` rows, trying the cheapest first."""
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, i, end, lines = heapq.heappop(waiting)
        if i == len(rows) and end in ("", "a"):
            return cost, audit, lines
        if (i, end) in done:
            continue
        done.add((i, end))
        steps = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, end, lines))
            if fault not in ("blank", "duplicate"):
                cut = 3 if fault else 0
                steps += [(cut, "K", i + 1, role, text)] + [(cut + 3, "R", i + 1, new, text) for new in ("user", "assistant")]
        for price, letter, place, role, text in steps:
            if (end, role[:1]) in NEXT:
                heapq.heappush(waiting, (cost + price, audit + letter, place, NEXT[end, role[:1]], (*lines, f"{role}:{text}")))


def test_repairs_equal_a_search_over_all_edits(spark):
    generator = random.Random(2)
    rows = [(conv, generator.choice([None, *range(9)]), generator.choice(["user", "assistant", "system", "tool", None]),
             generator.choice([None, " \n", "Yes.", "cut off", *(f"Line {i}!" for i in range(30))]), "clash")
            for conv in [*range(60), None] for _ in range(generator.randint(1, 12))]
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    report = {r.conv_id: r for r in dialogue.repair_report(conversations).collect()}
    assert set(report) == {*range(60), None}
    for conv, found in report.items():
        own = sorted(((turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv),
                     key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        turns = [turn for turn, _, _ in own if turn is not None] or [0]
        assert found.gaps == max(turns) - min(turns) + 1 - len(set(turns))
        checked = []
        for i, (_, role, text) in enumerate(own):
            copy = any(other[1:] == (role, text) for other in own[:i])
            fault = "blank" if not text.strip() else "duplicate" if copy else None if text[-1] in ".!?" else "truncated"
            checked.append((role, text, fault))
        faults = [fault for *_, fault in checked]
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(checked, checked[1:]))
        cost, audit, lines = cheapest_by_search(checked)
        assert (found.cost, found.audit) == (cost, audit)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert dialogue.repair_report(conversations.limit(0)).count() == 0


def test_a_giant_conversation_waits_on_disk(monkeypatch):
    kinds = random.Random(4).choices(["u", "a", "s", "-", "faulty", "utruncated"], k=5000)

    def batches():
        for start in range(0, 5000, 300):
            part = kinds[start:start + 300]
            yield pa.RecordBatch.from_pydict({"conv_id": [7] * len(part), "place": range(start + 1, start + 1 + len(part)),
                                              "kind": part, "role": [k[0] for k in part], "text": ["x"] * len(part)})

    in_memory = list(dialogue._finished(batches()))
    monkeypatch.setattr(dialogue, "HELD_BYTES", 10_000)
    assert list(dialogue._finished(batches())) == in_memory
    cost, audit, _ = cheapest_by_search([(k[0], "x", {"faulty": "blank", "utruncated": "truncated"}.get(k)) for k in kinds])
    assert "".join(row["edit"] for row in in_memory) == audit and sum(row["cost"] for row in in_memory) == cost
