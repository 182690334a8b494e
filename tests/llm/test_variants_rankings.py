"""Spelling variants, near vectors and ranked documents against plain Python versions. All rows are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstar.llm import neighbours, ranking, spelling, words

DOCS = "doc_id bigint, text string, word string, n string, id int, score string"


def documents(spark, texts):
    """Documents with columns of the caller's own, named like those that the operators use."""
    rows = [(i, t, "mine", "mine", 1, None) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(texts, ratio=10):
    found = Counter(run.translate({i: i + 32 for i in range(65, 91)}) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {x: n for x, n in found.items() if len(x) >= 7 and n >= 2}
    near = {a: [b for b in found if one_edit_apart(a, b)] for a in found}
    best = {a: min(near[a], key=lambda b: (-found[b], b)) for a in found if near[a]}
    form = {a: b for a, b in best.items() if found[b] >= ratio * found[a]}
    rows = set()
    for a in found:
        root = a
        while root in form:
            root = form[root]
        rows.add((a, form.get(a), root, found[a], len(near[a]), found[form[a]] if a in form else None))
    return rows


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    bases = ["marketplace", "aaaaaaaa", "Éclairage", "straÿsse", "k" * 62, "kl" * 32, "voyelles"]
    texts = [f"{b} " * (600 if b == "marketplace" else 40) for b in bases]
    for b in bases:
        for _ in range(12):
            at, letter = draw.randrange(len(b)), draw.choice("akléÿ")
            for new in (b[:at] + b[at + 1:], b[:at] + letter + b[at:], b[:at] + letter + b[at + 1:]):
                texts.append(f"{new}, " * draw.choice([1, 2, 3, 4, 30]))
    texts += ["harbourline " * 400, "harbourlin " * 30, "harbourli " * 2]  # one form leads to the next
    texts += [None, "", "short words only", "MarketPlace1marketplace×÷", "k" * 3000 + " " + "k" * 3001, "k" * 3000 + "-" + "k" * 3001]
    got = [tuple(r) for r in spelling.spelling_variants(documents(spark, enumerate(texts))).collect()]
    assert sorted(got, key=str) == sorted(variants(texts), key=str)
    assert ("harbourli", "harbourlin", "harbourline", 2, 1, 30) in got
    assert spelling.spelling_variants(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(documents(spark, []), ratio=1)


def test_long_texts_are_counted_in_pieces():
    text = b"one two  three " * 50 + b"x" * 90
    pattern = re.compile(rb"[a-z]+")
    assert words.count_matches(pattern, text, piece=7) == Counter(pattern.findall(text))


def near_by_comparison(rows, k):
    """Recall of (query, rank, vec, score) rows needs the true best: per query id, the k best scores."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows])
    scores = x @ x.T
    return {int(i): np.sort(scores[q][ids != i])[::-1][:k] for q, i in enumerate(ids) if i % 20 == 0}


@pytest.mark.parametrize("kind", ["unit", "lengths", "clusters"])
def test_near_vectors_find_most_of_the_best(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    monkeypatch.setattr(neighbours, "QUERIES", 40)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(2000, 24))
    if kind == "clusters":
        x = x[draw.integers(0, 30, len(x))] + x / 100
    x /= np.linalg.norm(x, axis=1)[:, None] if kind == "unit" else 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10)
    lists = {}
    for r in sorted(got.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r.query_id != r.vec_id and r.score == pytest.approx(x[r.query_id] @ x[r.vec_id], rel=1e-12)
        lists.setdefault(r.query_id, []).append(r)
    best = near_by_comparison(rows, 10)
    assert lists.keys() == best.keys() and all([r["rank"] for r in v] == list(range(1, 11)) for v in lists.values())
    found = sum(sum(r.score >= best[q][-1] - 1e-9 for r in v) for q, v in lists.items())
    assert found >= 0.95 * 10 * len(best)


def test_near_vectors_with_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, [-3.0, 0.5]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [0.0, 0.0]),
            (8, []), (None, [1.0, 1.0]), (0, [1.0, 2.0]), *((i, [2.0, 2.0]) for i in range(20, 70))]
    schema = "vec_id bigint, embedding array<float>"
    ask = lambda data, **kw: neighbours.near_vectors(spark.createDataFrame(data, schema).withColumn("shard", F.lit("x")), F.col("vec_id") % 20 == 0, **kw)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in ask(rows, k=3).collect())
    assert got == [(0, 1, 20, 6.0), (0, 2, 21, 6.0), (0, 3, 22, 6.0), (20, 1, 21, 8.0), (20, 2, 22, 8.0), (20, 3, 23, 8.0),
                   (40, 1, 20, 8.0), (40, 2, 21, 8.0), (40, 3, 22, 8.0), (60, 1, 20, 8.0), (60, 2, 21, 8.0), (60, 3, 22, 8.0)]
    assert [(r.vec_id, r.score) for r in ask(rows[:3]).orderBy("rank").collect()] == [(1, 1.0), (2, -2.0)]
    assert ask([]).collect() == ask(rows[3:9]).collect() == ask(rows[:1]).collect() == []


def ranked(docs, items, k):
    terms = lambda t: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)})))
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    docs = [(i, c) for i, c in docs if c]
    count, length = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    asked = {}
    for i, t in items:
        if i is not None:
            asked.setdefault(i, set()).update(terms(t))
    rows = []
    for item, found in asked.items():
        scores = []
        for doc, c in docs:
            m = 10 + 90 * c.total() * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in found if t in c)
            scores += [(-score, doc)] if score else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_ranked_documents_equal_a_plain_sum(spark, monkeypatch):
    draw = random.Random(6)
    words = [draw.choice("abcdeé") * draw.randint(1, 4) + draw.choice("xyz7") for _ in range(90)]
    prose = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choice(words).title() for _ in range(n))
    docs = [(i, prose(draw.randint(1, 90))) for i in range(150)] + [(200 + i, "axx same text") for i in range(30)]
    docs += [(300, None), (301, ""), (302, " .,\n"), (303, prose(30_000)), (None, prose(5)), (2, docs[2][1])]
    items = [(i, prose(draw.randint(1, 40))) for i in range(25)] + [(30, None), (31, "unknown"), (None, "axx"), (32, "same same"), (32, "TEXT"), (33, " ".join(words))]
    monkeypatch.setattr(ranking, "TERMS", 13)
    monkeypatch.setattr(ranking, "DOCUMENTS", 20)
    for size in (1 << 20, 900):
        monkeypatch.setattr(ranking, "QUERY_BYTES", size)
        got = ranking.rank_documents(documents(spark, docs), spark.createDataFrame(items, "item_id int, text string"), k=7)
        assert sorted(map(tuple, got.collect())) == ranked(docs, items, 7)
    empty = spark.createDataFrame([], "item_id int, text string")
    assert ranking.rank_documents(documents(spark, docs), empty).collect() == []
    assert ranking.rank_documents(documents(spark, []), spark.createDataFrame(items, empty.schema)).collect() == []
