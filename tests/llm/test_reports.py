"""The text reports and the corpus pipeline over a small folder, against plain Python.  All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from marketstar.llm import language, mixing, packing, passages, quality
from marketstar.llm.columns import free_name
from tests.llm.test_documents import SCHEMA, split

EXTRA = ("owner", "hashes", "spans", "copies", "size", "unit", "row", "own", "block", "order", "_words", "_quality", "_row", "number")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = [draw.choice("abcdefgh") * draw.randint(1, 3) + draw.choice("xyzé") for _ in range(600)]
    prose = lambda n: " ".join("the" if draw.random() < 0.1 else draw.choice(words) for _ in range(n))
    shared, base = prose(60), prose(150)
    texts = [prose(draw.randint(60, 300)) for _ in range(80)] + [f"{prose(60)}\n{shared}\n{prose(40)}" for _ in range(6)] + [base] * 4
    texts += ["# * $5 <b> | & %", "\n".join(["same line here"] * 30), prose(40), "the end </s> <s> " * 15 + prose(80), "", None]
    return [(i, t, "pt" if i % 10 == 0 else "en", f"s{i % 3}", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_quality_report(spark, rows, folder):
    stop_words = {x for words in quality.STOP_WORDS.values() for x in words.split()}
    expected = {}
    for i, text, lang, *_ in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(ws, ws[1:], ws[2:]))
        covered = {k + j for k, t in enumerate(triples) if Counter(triples)[t] > 1 for j in range(3)} if len(ws) < 400 else set()
        lines = [x for x in (text or "").split("\n") if x.strip()]
        chars, n = len("".join(ws)), max(len(ws), 1)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        repeated = len(lines) - len(set(lines))
        failed = len(ws) < 50 or 100 * len(covered) > 50 * len(ws)
        kept = (not failed and 2 <= chars / n <= 12 and symbols / n <= 0.1 and (text or "").count("!") / n <= 0.1
                and (lang == "pt" or sum(x.lower() in stop_words for x in ws) / n >= 0.02) and repeated / max(len(lines), 1) <= 0.5)
        expected[i] = (len(ws), chars, symbols, repeated, len(covered), failed, kept)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept)
           for r in quality.quality_report(spark, folder).collect()}
    assert got == expected and len({x[-1] for x in got.values()}) == 2


def test_passage_report(spark, rows, folder):
    first, expected = {}, {}
    for i, text, *_ in rows:
        ws, gone = split(text), set()
        for k in range(len(ws) - 12):
            if first.setdefault(tuple(ws[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected[i] = len(ws), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(ws) if k not in gone)).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.repeated_passage_report(spark, folder).collect()}
    assert got == expected


def test_mix_report(spark, rows, folder):
    got = mixing.mix_report(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(split(text)) for i, text, *_ in rows}
    source, taken = {i: s for i, _, _, s, _ in rows}, defaultdict(int)
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r["size"]
    total = sum(r["size"] for r in got)
    assert {s: round(n / total, 1) for s, n in taken.items()} == {"s0": 0.2, "s1": 0.3, "s2": 0.5}


def test_language_report(spark, rows, folder):
    got = language.language_report(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, *_ in rows}


def test_stages_keep_columns_of_any_name(spark, rows):
    docs = spark.createDataFrame([(*r, *(f"{name} {r[0]}" for name in EXTRA)) for r in rows], f"{SCHEMA}, " + ", ".join(f"`{n}` string" for n in EXTRA))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        kept = out.collect()
        assert kept and all(r[x] == f"{x} {r.doc_id}" for r in kept for x in EXTRA), name
    pieces = packing.split_into_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").selectExpr("*", "'a' AS block", "'b' AS row", "'c' AS order")
    assert {(r.block, r.row, r.order) for r in packing.pack_pieces(pieces).collect()} == {("a", "b", "c")}
    assert free_name(docs, "Owner") == "_Owner"


def test_pipeline(spark, rows, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    verdict = {r.doc_id: r.kept for r in quality.quality_report(spark, folder).collect()}
    left = {r.doc_id for r in got}
    assert left and all(verdict[i] for i in left)
    copies = [i for i, text, *_ in rows if [t for _, t, *_ in rows].count(text) > 1]
    assert len(left & set(copies)) <= 1
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
