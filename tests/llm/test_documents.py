"""Document operators against plain Python versions, on small made-up corpora with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstar.llm import language, mixing, packing, passages, quality, similar

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, near copies, shared passages, repeated rows and nulls."""
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") * draw.randint(1, 3) + draw.choice("xyzé") for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = prose(40), prose(120)
    texts = [prose(draw.randint(60, 200)) for _ in range(60)]
    texts += [f"{prose(50)}\n{shared}\t{prose(30)}" for _ in range(8)] + [base] * 5
    texts += [base.replace(base.split()[k], "new", 1) for k in range(4, 9)]
    texts += ["", None, "  \n ", "one", "one", "a b c", "word " * 3000, "x" * 50_000, " a b \x85 c"]
    out = [(i, t, "en", f"s{i % 4}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return out + [out[3], (3, "another text with an old id", "en", "s1", 0), (None, base, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages(docs, rows):
    first = {}
    for i, text, *_ in rows:
        for k in range(len(split(text)) - 12) if i is not None else ():
            window = tuple(split(text)[k:k + 13])
            first[window] = min(first.get(window, i), i)
    expected = Counter()
    for i, text, *_ in rows:
        ws, gone = split(text), set()
        for k in range(len(ws) - 12) if i is not None else ():
            if first[tuple(ws[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = b" ".join(x for k, x in enumerate(ws) if k not in gone)
        expected[i, len(ws), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    cut = passages.remove_repeated_passages(docs.withColumn("n_removed", F.lit("clash")))
    got = cut.select("doc_id", "n_words", "n_removed", passages.words_digest("text").alias("d"), "removed", "lang").collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.d) for r in got) == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got) and sum(n for _, _, n, _ in expected)


def test_similar_documents(docs, rows):
    sets = [(i, frozenset(tuple(ws[k:k + 5]) for k in range(len(ws) - 4)) or frozenset([tuple(ws)]))
            for i, text, *_ in rows if i is not None and (ws := split(text))]
    links, parent = defaultdict(set), {i: i for i, _ in sets}
    root = lambda i: i if parent[i] == i else root(parent[i])
    for (a, x), (b, y) in combinations(sets, 2):
        if a != b and len(x & y) >= 0.8 * len(x | y):
            links[a].add(b), links[b].add(a)
            parent[max(root(a), root(b))] = min(root(a), root(b))
    got = similar.similar_documents(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id in parent} == {i: root(i) for i in parent}
    assert {r.doc_id: r.n_links for r in got if r.doc_id in parent and r.doc_id != 3} == {i: len(links[i]) for i in parent if i != 3}


def test_versions_that_drift_apart_stay_one_class(spark):
    draw, rows, expected = random.Random(2), [], {}
    ids = draw.sample(range(10_000), 600)
    for chain in range(20):
        words, own = [f"w{chain}x{k}" for k in range(400)], ids[chain * 30:chain * 30 + 30]
        # Invented versions: each shares 0.85 of its shingles with the next and less than 0.8 with all others.
        rows += [(i, " ".join(words[8 * k:8 * k + 104])) for k, i in enumerate(own)]
        expected |= dict.fromkeys(own, min(own))
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows) and [r for r in got if r.class_id != expected[r.doc_id]] == []


def test_links_of_a_comparison_lead_to_one_row():
    # The versions 1, 3, 4, 2 each resemble only the next.
    sets = {i: np.arange(8 * k, 8 * k + 100, dtype=np.uint32).tobytes() for k, i in enumerate((1, 3, 4, 2))}
    table = pa.table({"entry": [1, 2, 3, 4], "copies": [1] * 4, "buckets": [[7]] * 4, "shingles": [sets[i] for i in (1, 2, 3, 4)],
                      "bucket": [7] * 4, "block": [0] * 4, "left": [0] * 4, "right": [0] * 4})
    assert similar._links(table, 0.8).to_pydict() == {"a": [1, 2, 3, 4], "b": [1] * 4, "links": [1, 1, 2, 2]}


def test_large_buckets_are_split_and_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, similar.similar_documents(docs.where("doc_id is not null")).collect()))
    monkeypatch.setattr(similar, "LEAF", 3)
    assert sorted(map(tuple, similar.similar_documents(docs.where("doc_id is not null")).collect())) == whole


def test_quality_counts_and_verdicts(docs, rows):
    got = quality.measure(docs).select("doc_id", "_quality.*").collect()
    expected = Counter()
    for i, text, *_ in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows, covered = Counter(zip(ws, ws[1:], ws[2:])), set()
        for k, window in enumerate(zip(ws, ws[1:], ws[2:])):
            covered |= {k, k + 1, k + 2} if windows[window] > 1 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[i, len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(covered)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    plan = quality.keep_good_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Exchange hashpartitioning" not in plan


def test_quality_keeps_prose_and_drops_junk(spark):
    prose = "The cat of the house is on the mat and it was there for a while with a friend . " * 1
    good = " ".join(f"{prose} {k} {k * 7} apples" for k in range(8))
    junk = [None, "", "word " * 200, " | ".join(f"item{k}" for k in range(90)), " ".join(f"BUY{k}!!" for k in range(90))]
    docs = spark.createDataFrame(list(enumerate([" ".join(f"the {k}th of {k * 3} birds" for k in range(30)), *junk])), "doc_id bigint, text string")
    assert [r.doc_id for r in quality.keep_good_documents(docs).collect()] == [0] and good


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, f"s{i % 5}" if i % 5 else None, int(draw.lognormvariate(5, 1))) for i in range(3000)] + [(0, None, 0), (None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.draw_copies(docs)
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.draw_copies(docs.repartition(7)).collect()))
    taken = got.groupBy("source", "target", "source_size").agg(F.sum(F.col("size") * F.col("copies") * F.col("rows")).alias("n")).collect()
    assert sum(r.target for r in taken) == pytest.approx(sum(s or 0 for *_, s in rows))
    assert all(abs(r.n - r.target) < 0.01 * r.target and r.target <= 3 * r.source_size + 1e-6 for r in taken)
    assert got.agg(F.max("copies")).first()[0] <= 3


def test_capped_targets_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 10), ("c", 290), ("d", 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30 and d at 0; a and c share the other 970 as 1 to 3, and c stops at 870.
    assert got == {"a": pytest.approx(242.5), "b": 30, "c": pytest.approx(727.5), "d": 0}


def test_packing_round_trip(docs, rows, tmp_path):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    got = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 1024 + 1


def test_two_pieces_replace_a_small_one():
    bins, offsets = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len({bins[0], bins[2], bins[3]}) == 1 and bins[1] != bins[0] and offsets[0] == 0


def test_language_model(docs, rows):
    got = language.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 1)).collect()
    lower = lambda text: [re.sub(rb"[A-Z]", lambda m: m[0].lower(), x) for x in split(text)] + [0]
    counts = Counter(x for i, text, *_ in rows if i is not None and i % 3 != 1 for x in lower(text))
    total, different = sum(counts.values()), len(counts)
    base = Counter((i, len(lower(text)), sum(counts[x] > 0 for x in lower(text)), total, round(float(sum(
        np.log10((counts[x] + 0.5) / (total + 0.5 * (different + 1))) for x in lower(text))), 5)) for i, text, *_ in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == base
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)


def test_clusters_find_words_that_alternate():
    pairs = np.zeros((20, 20))
    pairs[:10, 10:], pairs[10:, :10] = 5, 5
    classes = language.exchange_clusters(pairs, 2)
    assert len(set(classes[:10])) == len(set(classes[10:])) == 1 and classes[0] != classes[10]


def test_empty_tables(nothing):
    for result in (passages.remove_repeated_passages(nothing), similar.similar_documents(nothing), quality.keep_good_documents(nothing),
                   mixing.mix_documents(nothing), packing.pack_documents(nothing), language.score_texts(nothing.withColumn("learn", F.lit(True)))):
        assert result.collect() == []
