"""Products clicked together, with the pairs dealt to many tasks and a long session paired in blocks."""

from collections import Counter
from itertools import permutations

from clickscope.operators import journeys


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(journeys, "PAIRS_PER_TASK", 50)
    monkeypatch.setattr(journeys, "SESSION_BLOCK", 4)
    sessions = {"long": range(30), "short": [3, 5, 8], "one": [7], "other": [5, 3]}      # 435 + 3 + 0 + 1 pairs
    rows = [(name, product) for name, clicks in sessions.items() for product in clicks]
    rows += [("short", 3), (None, 5), ("one", None)]
    counts = Counter(pair for clicks in sessions.values() for pair in permutations(clicks, 2))
    expected = set()
    for product in range(30):
        others = sorted((-n, other) for (one, other), n in counts.items() if one == product)[:3]
        expected |= {(product, rank, other, -n) for rank, (n, other) in enumerate(others, 1)}

    found = journeys.products_clicked_together(
        spark.createDataFrame(rows, "session_id string, click_product_id long"), n=3)
    assert {tuple(r) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "other_product_id" in plan and ", 9), REPARTITION_BY_NUM" in plan
    assert "session_id" not in plan and "Join" not in plan      # pairs come from lists, made in one pass over the log


def test_no_clicks_give_no_pairs(spark):
    empty = spark.createDataFrame([], "session_id string, click_product_id long")
    assert journeys.products_clicked_together(empty).count() == 0
