"""Recommendations against scoring every product of the catalogue for every user."""

import random
from collections import Counter

from clickscope.operators.recommend import OWN_CATEGORY_GAIN, recommend_products

CLICKS = "user_id long, product_id long, category_id long"


def plain_recommendations(clicks, catalogue, n):
    per_product = Counter(p for _, p, _ in clicks)
    votes = Counter((p, c) for _, p, c in clicks if c is not None)
    category = {}
    for (p, c), _ in sorted(votes.items(), key=lambda item: (-item[1], item[0][1])):
        category.setdefault(p, c)
    lists = {}
    for user in {u for u, _, _ in clicks}:
        own = [p for u, p, _ in clicks if u == user]
        share = Counter(category[p] for p in own if p in category)
        scores = {p: per_product[p] * (1 + OWN_CATEGORY_GAIN * (share[category.get(p)] / len(own)))
                  for p in catalogue if p in per_product and p not in own}
        lists[user] = sorted(scores, key=lambda p: (-scores[p], p))[:n]
    return lists


def test_lists_equal_a_full_scoring(spark):
    rng = random.Random(3)
    clicks = [(min(int(rng.expovariate(0.15)), 30), p, rng.choice([p % 5, p % 5, 9, None]))
              for p in (min(int(rng.expovariate(0.05)), 59) for _ in range(500))]
    clicks += [(77, p, 1) for p in range(60)] + [(78, 1000, None)]  # a crawler, and a product outside the catalogue
    catalogue = [p for p in range(80) if p % 7]
    products = spark.createDataFrame([(p,) for p in catalogue * 2], "product_id long")
    found = {}
    for row in recommend_products(spark.createDataFrame(clicks, CLICKS), products, 6).orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append(row.product_id)
    wanted = {user: best for user, best in plain_recommendations(clicks, catalogue, 6).items() if best}
    assert found == wanted and 77 not in found and len(found[78]) == 6


def test_two_users_with_different_tastes_get_different_lists(spark):
    clicks = [(u, p, p // 10) for u in range(3, 9) for p in (10, 11, 20, 21)] + [(1, 12, 1), (2, 22, 2)]
    products = spark.createDataFrame([(p,) for p in range(30)], "product_id long")
    found = recommend_products(spark.createDataFrame(clicks, CLICKS), products, 2).where("user_id < 3").collect()
    assert {(r.user_id, r["rank"], r.product_id) for r in found} == {(1, 1, 10), (1, 2, 11), (2, 1, 20), (2, 2, 21)}
