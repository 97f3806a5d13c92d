"""The line join against a plain comparison of all pairs of lines."""

import random

from clickscope.llm import line_dedup
from clickscope.llm.shared_files import settled


def word_set(line):
    return frozenset(line.lower().split())


def made_up_documents():
    """Lines of a few words, most of them changed copies of others, with ids given twice and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["the"] * 20
    stems = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 30))] for _ in range(25)]

    def line():
        words = list(rng.choice(stems))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(rng.randint(1, 6))) for _ in range(45)]
    rows = list(enumerate(texts)) + [(50, None), (51, ""), (52, " \n\t"), (53, "THE  w1\tW2"), (54, "the w1 w2")]
    return rows + [(55, " ".join(f"long{i}" for i in range(5000)))] * 2


def test_kept_lines_and_links_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    places = {}
    for doc_id, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            places[doc_id, number] = line
    first = {}
    for place in sorted(places):
        if word_set(places[place]):
            first.setdefault(places[place], place)
    links, later = dict.fromkeys((r[0] for r in rows), 0), set()
    lines = sorted(first, key=first.get)
    for i, b in enumerate(lines):
        for a in lines[:i]:
            u, v = word_set(a), word_set(b)
            if 5 * len(u & v) >= 4 * len(u | v):
                later.add(first[b])
                links[first[a][0]] += 1
                links[first[b][0]] += 1
    kept = {doc_id: [] for doc_id in links}
    for place in sorted(places):
        line = places[place]
        if not word_set(line) or (first[line] == place and place not in later):
            kept[place[0]].append(place[1])
    assert len(later) > 20

    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.repeated_lines(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.kept_lines, r.links) for r in found} == {d: (kept[d], links[d]) for d in kept}


def test_columns_named_like_the_join_s_own_stay(spark):
    documents = spark.createDataFrame([(1, "a b c", 3, "x"), (2, "a b c\nd", 5, "y")],
                                      "doc_id long, text string, line int, words string")
    documents = documents.selectExpr("*", "length(text) as n_chars")
    rows = line_dedup.drop_repeated_lines(documents).select("doc_id", "text", "line", "words").collect()
    assert {tuple(r) for r in rows} == {(1, "a b c", 3, "x"), (2, "d", 5, "y")}


def rows_kept_on_the_way(monkeypatch):
    """The sizes of all tables that the join stores, and the links it counts, filled while it runs."""
    sizes, links = [], []

    def recorded(df):
        done = settled(df)
        sizes.append(done.count())
        if "links" in done.columns:
            links.extend(r.links for r in done.select("links").collect())
        return done

    monkeypatch.setattr(line_dedup, "settled", recorded)
    return sizes, links


def alike(n_lines):
    return [(n, " ".join(f"w{i}" for i in range(20)) + f" own{n}") for n in range(n_lines)]


def test_pairs_that_outnumber_the_lines_are_compared_in_steps(spark, monkeypatch):
    sizes, links = rows_kept_on_the_way(monkeypatch)
    monkeypatch.setattr(line_dedup, "LINES_AT_ONCE", 5)
    found = line_dedup.repeated_lines(spark.createDataFrame(alike(12), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed, r.links) for r in found} == {(n, int(n > 0), 11) for n in range(12)}
    assert sum(links) == 2 * 66 and max(sizes) < 66


def test_links_of_many_similar_lines_are_counted_without_a_row_for_each(spark, monkeypatch):
    sizes, links = rows_kept_on_the_way(monkeypatch)
    found = line_dedup.repeated_lines(spark.createDataFrame(alike(100), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed, r.links) for r in found} == {(n, int(n > 0), 99) for n in range(100)}
    # At most one row for each of a line's five rarest words, where there are 4950 pairs.
    assert sum(links) == 2 * 4950 and max(sizes) <= 500


def test_lines_are_compared_without_python_workers(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return settled(df)

    monkeypatch.setattr(line_dedup, "settled", recorded)
    found = line_dedup.repeated_lines(spark.createDataFrame(alike(3), "doc_id long, text string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {(r.doc_id, r.links) for r in found.collect()} == {(n, 2) for n in range(3)}
    assert not [plan for plan in plans if "InArrow" in plan or "Python" in plan or "Pandas" in plan]
