"""Page, archive, search and counting operators against plain Python versions. All rows are made up."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstar.llm import archive, counts, pages, search
from marketstar.llm.components import connected_components

PAGES = "page_id bigint, url string, html string"


def test_main_text_leaves_out_everything_else():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> --><article><header><h1>A &amp; B</h1></header>
        <p>One <b>two</b>\n  three<br>four<p>Five &lt;six&gt; &eacute;<ul><li>x<li>y</ul><aside>More</aside><form><input>Send</form>
        <script>if (a < b) "</p>"</script></article><section id="comments"><p>First!</p></section><footer>&copy;</footer></body>"""
    assert pages.main_text(page) == "A & B\nOne two three four\nFive <six> é\nx\ny"


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>Story</p></main><div class='sidebar'>More</div></div>",
    "<article class='post comments-open'><p>Story</p></article><div id='comments'><article class='comment'>First!</article></div>",
    "<div class='has-sidebar'><div role='main' id='no-sidebar'><p>Story</p><div class='related'><article>Other</article></div></div></div>",
    "<nav><article>Teaser</article></nav><div class='social'><article><p>Story</p></article></div>"])
def test_names_do_not_drop_the_article(page):
    assert pages.main_text(page) == "Story"


@pytest.mark.parametrize("page,text", [
    ("<article><section id='related-work'><h2 id='related'>Related work</h2><p>A</p></section><h2 id='sharing-data'>Sharing data</h2></article>",
     "Related work\nA\nSharing data"),
    ("<article><p>Use the <code class='nav'>nav</code> tag</p><div class='comments'>First!</div></article>", "Use the nav tag"),
    ("<header class='entry-header'><h1>Title</h1></header><div id='site-footer'>Us</div><div class='text'>Story</div>", "Title\nStory")])
def test_names_alone_drop_no_sections_headings_or_words(page, text):
    assert pages.main_text(page) == text


def test_the_wrapper_finds_the_content_without_names(spark):
    page = ("<body><div class='x1'>Our paper</div><h1>Title {0}</h1><div class='x2'><p>Story {0} begins here.</p><ul><li><a href='/s'>Source {0}</a></ul></div>"
            "<div class='x3'><a href='/a'>Read {0} next</a></div></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(30, "http://b.example", page.format(30))]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"Title {i}\nStory {i} begins here.\nSource {i}" for i in range(12))
    assert got[30] == "Our paper\nTitle 30\nStory 30 begins here.\nSource 30\nRead 30 next"


def test_ends_of_very_deep_elements_do_not_end_the_article():
    page = f"<div><article><p>One</p>{'<div>' * 400}<p>Two<p>Three</p>{'</div>' * 400}<p>Four</p></article></div><p>Other</p>"
    assert pages.main_text(page) == "One\nTwo\nThree\nFour"


def test_wrappers_drop_what_a_host_repeats(spark):
    page = "<html><body><div class='top'>Welcome to our site</div><div class='story'><p>Story {0} begins</p><p>and ends {0}</p></div></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://b.example", "<b>" * 3000 + "deep"), (23, "http://b.example", "cut <p"), rows[0]]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[4] == "Story 4 begins\nand ends 4"
    assert (got[20], got[21], got[22], got[23]) == ("", "", "deep", "cut")
    assert pages.extract_main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_wrappers_drop_what_repeats_inside_articles(spark):
    page = ("<body><article><h1>Title {0}</h1><div class='box'>Read us daily</div><p>Story {0} begins</p><p>All rights reserved</p>"
            "<p>and ends {0}</p></article></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)]
    rows += [(i, f"http://copies.example/{i}", page.format(7)) for i in range(20, 40)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"Title {i}\nStory {i} begins\nand ends {i}" for i in range(12))
    # Copies of one page say nothing about what is template.
    assert got[30] == "Title 7\nRead us daily\nStory 7 begins\nAll rights reserved\nand ends 7"


def test_archive_round_trip(spark, tmp_path):
    rows = [(5, "http://a/5", "same é"), (2, "http://a/2", "same é"), (9, None, None), (7, "http://a/7", ""), (8, "http://a b/\r\n", "other"),
            (2, "http://a/2", "same é"), (None, "http://a/n", "other")]
    archive.write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    got = sorted((tuple(r) for r in archive.read_archive(spark, str(tmp_path / "a")).collect()), key=str)
    digest = lambda x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    fact = lambda i, text, kind, to=None: (i, len(text.encode()), digest(text), kind, to)
    assert got == sorted([fact(5, "same é", "revisit", 2), fact(2, "same é", "response"), fact(2, "same é", "revisit", 2),
                          fact(9, "", "revisit", 7), fact(7, "", "response"), fact(8, "other", "response"), fact(None, "other", "revisit", 8)], key=str)
    records = archive.original_records(spark, str(tmp_path / "a")).collect()
    whole = next(bytes(r.record) for r in records if r.page_id == 8)
    head, _, body = whole.partition(b"\r\n\r\n")
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\nother\r\n\r\n")
    assert f"Content-Length: {len(body) - 4}".encode() in head
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3


def test_search_finds_the_best_with_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES", 40)
    draw = random.Random(1)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += [(100, rows[100][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 6), (304, [float("inf")] * 6), (None, [1.0] * 6), (400, [2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    used = [(i, np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))).astype(int)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    expected = []
    for k, (i, v) in enumerate(used):
        if i % 100 == 0:
            best = sorted((-int(v @ x), j) for n, (j, x) in enumerate(used) if n != k)[:10]
            expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    got = search.top_inner_products(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert search.top_inner_products(table.limit(0), F.col("vec_id") % 100 == 0).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_automaton_agrees_with_greedy_matching(seed):
    draw = random.Random(seed)
    pieces = {bytes([b]) for b in b"abc"} | {bytes(draw.choices(b"abc", k=draw.randint(2, 6))) for _ in range(15)}
    automaton = counts.build_automaton(pieces)
    for _ in range(50):
        word = rest = bytes(draw.choices(b"abc", k=draw.randint(0, 20)))
        expected = 0
        while rest:
            rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in pieces):]
            expected += 1
        assert counts.count_pieces(word, automaton) == expected


def test_piece_counts_of_odd_texts(spark):
    assert os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, "the of  and\n"), (2, None), (None, ""), (4, "the")], "doc_id bigint, text string")
    assert {r.doc_id: (r.n_words, r.n_pieces) for r in counts.count_word_pieces(docs).collect()} == {1: (3, 3), 2: (0, 0), None: (0, 0), 4: (1, 1)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
