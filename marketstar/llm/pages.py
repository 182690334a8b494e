"""Extract the main text of web pages by wrappers learned from the pages of each host.

A page's DOM tree, with runs of like siblings folded into one, is aligned with those of other pages of its
host by simple tree matching.  A block of text that a node has on nearly every page is template, inside an
article as well as around it.  The slot that holds most of the text that varies from page to page is the content.
Around it, lists of links are left out.  Containers named after menus, adverts, comments and the like are left out
everywhere; headings and the text of a line stay, whatever their names.  Partial wrappers are merged in two steps,
so no task sees all pages of a host.
"""

from __future__ import annotations

import html
import json
import operator
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

#: Different pages of a host that must have a text for it to count as template, and the least share of all.
SUPPORT, CONSTANT = 8, 0.9
DEEPEST = 150  # elements nested deeper lie side by side, as in browsers
WINDOW = 64  # after so many more pages, a wrapper forgets texts that few pages have
GROUPS = 64  # partial wrappers of a host are merged in so many groups first

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
_NOT_TEXT = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "canvas",
                    "object", "video", "audio", "dialog", "menu"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
_HOLDERS = {"div", "section", "ul", "ol", "dl", "table", "tbody", "tr", "td", "center", "details", "figure"}  # what a name can drop
_PAGE = {"html", "body", "main", "article"}
#: Words that name parts of a page outside the article.
_LABELS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside rail
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager header footer masthead cookie cookies consent gdpr notice notices
    alert popup modal overlay newsletter subscribe signup login share sharing social related recommended recommendations
    comment comments respond disqus replies widget widgets toolbar skip""".split())
#: Words that say nothing more beside them; with any other word, as in related-work, a name is not one of those.
_NEUTRAL = set("""area bar block bottom box btn button buttons col column container group inner items left link links list main outer page
    panel post posts right section site slot small stories text thread top unit wrap wrapper""".split())
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""",
                    re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
#: An open tag of the first kind ends open elements of the second, up to the nearest of the third.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_NO_WRAPPER = [None, [], [], None]


def _is_furniture(name: str) -> bool:
    words = set(re.findall("[a-z]+", name))
    return bool(words & _LABELS) and words <= _LABELS | _NEUTRAL


class Node:
    """An element with its texts and elements in page order."""

    __slots__ = ("tag", "label", "never", "drop", "head", "items")

    def __init__(self, tag: str, attributes: str = "", inside: bool = False):
        found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        # Ids are often made from headings, so one counts only where no class says more.
        names = found.get("class", "").lower().split() or [found.get("id", "").lower()]
        self.tag = "main" if found.get("role") == "main" else tag
        self.label = f"{self.tag}.{found.get('class', '')}"
        self.never = tag in _NOT_TEXT or found.get("role", "").lower() in _ROLES
        self.head = tag == "header" and not inside or any("header" in n for n in names)
        self.drop = self.never or tag == "header" and not inside or self.tag in _HOLDERS and any(map(_is_furniture, names))
        self.items: list = []


def parse(source: str) -> Node:
    """The DOM tree of a page; unclosed and misplaced tags are mended much as browsers do."""
    root = Node("html")
    stack, place, article = [root], 0, False
    deeper: Counter[str] = Counter()  # open elements below the deepest on the stack
    while place < len(source):
        match = _TOKEN.search(source, place)
        if not match:
            stack[-1].items.append(source[place:])
            break
        if match.start() > place:
            stack[-1].items.append(source[place:match.start()])
        place = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if deeper.get(tag):
                deeper[tag] -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag or tag == "main" == stack[depth].tag:
                    del stack[depth:]
                    deeper.clear()
                    break
                if tag in _INLINE and stack[depth].tag not in _INLINE:
                    break
            continue
        closed, within = _CLOSES.get(tag, (set(), set()))
        if tag not in _INLINE and tag not in _RAW:
            closed, within = closed | {"p"}, within | {"article", "div", "section", "main", "td", "li", "blockquote", "body"} - closed
        hidden = bool(deeper) and any(deeper.get(t) for t in within)
        for depth in range(len(stack) - 1, 0, -1):
            if hidden or stack[depth].tag in within:
                break
            if stack[depth].tag in closed:
                del stack[depth:]
                deeper.clear()
                break
        node = Node(tag, match[3], any(n.tag in ("article", "main") for n in stack))
        stack[-1].items.append(node)
        # What holds the main element or the first article stays, whatever its name; later ones can be comments.
        if (node.tag == "main" or node.tag == "article" and not article) and not any(n.never for n in [*stack, node]):
            article = True
            for above in stack:
                above.drop = False
        if tag == "h1":  # a header with the title of the article stays; a site's own name is template
            for above in stack:
                above.drop = above.drop and (above.never or not above.head)
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, place)
            place = end.end() if end else len(source)
        elif tag not in _VOID and not match[3].endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                deeper[tag] += 1
    return root


def _parts(node: Node) -> Iterator[str | Node]:
    """The blocks of text directly in a node, with white space joined, and its block elements, in page order."""
    text: list[str] = []

    def inline(items: list) -> Iterator[str | Node]:
        for item in items:
            if isinstance(item, str):
                text.append(item)
            elif item.tag == "br":
                text.append("\n")
            elif item.tag not in _INLINE:
                yield from end()
                yield item
            elif not item.drop:
                yield from inline(item.items)

    def end() -> Iterator[str]:
        block = _SPACE.sub(" ", html.unescape("".join(text))).strip(" ")
        text.clear()
        if block:
            yield block

    yield from inline(node.items)
    yield from end()


def _key(block: str) -> str:
    return f"{zlib.crc32(block.encode('utf-8', 'replace')):x}.{len(block)}"


def _fold(node: Node, page: int) -> list:
    """A node for matching: [label, pages, texts, children, size, repeated]; runs of like siblings become one.

    texts has, for each block of text, the number of pages with it and the digests of some of these.  size is the
    length of all of them, and repeated tells whether a page has several such nodes side by side.
    """
    texts, children, size = {}, [], 0
    for part in _parts(node):
        if isinstance(part, str):
            texts[_key(part)] = [1, [page]]
            size += len(part)
        elif not part.drop:
            children.append(_fold(part, page))
    labels = Counter(child[0] for child in children)
    for child in children:
        child[5] = labels[child[0]] > 1
    return [node.label, 1, texts, _unique(children), size, False]


def _pool(a: dict, b: dict, count: Callable[[int, int], int]) -> dict:
    """The texts of two nodes; count gives the pages of a text that both have."""
    out = dict(a)
    for key, (pages, some) in b.items():
        known = out.get(key)
        out[key] = [count(known[0], pages), sorted({*known[1], *some})[:SUPPORT]] if known else [pages, some]
    return out


def _unique(children: list) -> list:
    """Fold siblings of one label into the first, so that a list is never longer than its labels."""
    first: dict[str, list] = {}
    for node in children:
        known = first.setdefault(node[0], node)
        if known is not node:
            first[node[0]] = [node[0], max(known[1], node[1]), _pool(known[2], node[2], max), _unique(known[3] + node[3]),
                              known[4] + node[4], known[5] or node[5]]
    return list(first.values())


def _matches(a: list, b: list) -> list[tuple[int, int]]:
    """Simple tree matching of two lists of children: the largest ordered set of pairs with equal labels."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else 0)
    i = j = 0
    pairs = []
    while i < len(a) and j < len(b):
        if a[i][0] == b[j][0] and best[i][j] == best[i + 1][j + 1] + 1:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def _align(a: list, b: list) -> list:
    """Merge two lists of nodes; where texts differ from page to page, none of them stays, which makes a slot."""
    out, i, j = [], 0, 0
    for x, y in [*_matches(a, b), (len(a), len(b))]:
        out += a[i:x] + b[j:y]
        if x < len(a):
            p, q = a[x], b[y]
            pages = p[1] + q[1]
            # A node on few of many pages is no template; without it, odd pages don't make wrappers grow.
            below = [n for n in _align(p[3], q[3]) if pages < 64 or n[1] >= pages / 20]
            texts = _pool(p[2], q[2], operator.add)
            if pages // WINDOW > max(p[1], q[1]) // WINDOW:
                texts = {k: t for k, t in texts.items() if t[0] > pages / WINDOW}
            out.append([p[0], pages, texts, below, p[4] + q[4], p[5] or q[5]])
        i, j = x + 1, y + 1
    return _unique(out)


def _induce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host and batch of pages."""
    for batch in batches:
        wrappers: dict[str, list] = {}
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            tree = [_fold(parse(source), zlib.crc32(source.encode("utf-8", "replace")))]
            wrappers[host] = _align(wrappers[host], tree) if host in wrappers else tree
        groups = [zlib.crc32(str(batch.column("page_id")[0]).encode()) % GROUPS] * len(wrappers)
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(groups, pa.int32()),
                                          pa.array(list(map(json.dumps, wrappers.values())), pa.string())], ["host", "part", "wrapper"])


def _merge(table: pa.Table) -> pa.Table:
    merged: list | None = None
    for wrapper in sorted(table["wrapper"].to_pylist()):
        merged = json.loads(wrapper) if merged is None else _align(merged, json.loads(wrapper))
    return table.slice(0, 1).set_column(table.schema.get_field_index("wrapper"), "wrapper", pa.array([json.dumps(merged)]))


def _template(node: list, pages: int) -> list:
    """What is template in a node of a wrapper, and how much text varies: [label, texts, children, size, repeated].

    A text must be on nearly all pages that have the article around it, or else on nearly all of the host.
    """
    label, own, texts, children, size, repeated = node
    of = own if label.split(".")[0] in ("article", "main") else pages
    same = [k for k, (n, some) in texts.items() if len(some) >= SUPPORT and n >= CONSTANT * of]
    below = [_template(child, of) for child in children]
    varying = size - sum(texts[k][0] * int(k.split(".")[1]) for k in same) + sum(child[3] for child in below)
    return [label, same, below, varying, repeated]


def _choose(node: list, half: float, above: bool = True) -> list | None:
    """The final wrapper: [label, template texts, children, place], without nodes that say nothing.

    place is "slot" for the innermost single container with more than half of all varying text, "way" for
    those around it, else null.
    """
    label, same, below, varying, repeated = node
    tag = label.split(".")[0]
    chosen = above and varying > half and not repeated and tag in _HOLDERS | _PAGE
    below = [c for c in (_choose(child, half, chosen and tag not in ("article", "main")) for child in below) if c]
    place = None if not chosen else "way" if any(child[3] for child in below) else "slot"
    return [label, same, below, place] if same or below or place else None


def _finish(table: pa.Table) -> pa.Table:
    """The wrapper of a host from its last parts."""
    merged = _merge(table)
    root = json.loads(merged["wrapper"][0].as_py())[0]
    template = _template(root, root[1])
    chosen = _choose(template, template[3] / 2, root[1] >= SUPPORT)
    return merged.set_column(merged.schema.get_field_index("wrapper"), "wrapper", pa.array([json.dumps(chosen)]))


def _is_link_list(node: Node) -> bool:
    """Whether more than half of a node's text is in links.  Headings are none."""
    def measure(items: list, linked: bool) -> Iterator[tuple[int, int]]:
        for item in items:
            if isinstance(item, str):
                length = len(item.strip())
                yield length * linked, length
            elif re.fullmatch("h[1-6]", item.tag):
                yield 0, sum(n for _, n in measure(item.items, False))
            elif not item.drop:
                yield from measure(item.items, linked or item.tag == "a")
    sizes = list(measure([node], False))
    return 2 * sum(n for n, _ in sizes) > sum(n for _, n in sizes)


def _read(node: Node, wrapper: list, blocks: list[str], regions: bool, inside: bool) -> None:
    """Add the texts of a node's blocks; regions: only those within an article or main element count."""
    inside = inside or node.tag in ("article", "main")
    _, template, below, place = wrapper
    slots = {w[0]: w for w in below}
    for part in _parts(node):
        if not isinstance(part, str):
            known = slots.get(part.label, _NO_WRAPPER)
            if not part.drop and not (place == "way" and not known[3] and _is_link_list(part)):
                _read(part, known, blocks, regions, inside)
        elif (inside or not regions) and not (template and _key(part) in template):
            blocks.append(part)


def _has_region(node: Node) -> bool:
    return any(not isinstance(x, str) and not x.drop and (x.tag in ("article", "main") or _has_region(x)) for x in node.items)


def main_text(source: str, wrapper: list | None = None) -> str:
    """The text of a page's article, one line per block; wrapper is that of its host."""
    tree, blocks = parse(source), []
    _read(tree, wrapper or _NO_WRAPPER, blocks, _has_region(tree), False)
    return "\n".join(blocks)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str | None, list | None] = {None: None}
        texts = []
        for source, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
            if wrapper not in known:
                known[wrapper] = json.loads(wrapper)
            texts.append(main_text(source, known[wrapper]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (page_id, url, html): (page_id, url, text).

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by line feeds.  A null or empty page has an empty text.  Pages without a url share one wrapper, and
    repeated rows count as pages of their own.  Fewer than 8 different pages of a host can't show what is
    template: there, only tags and names decide.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    schema = "host string, part int, wrapper string"
    wrappers = (pages.select("page_id", "host", "html").mapInArrow(_induce, schema)
                .groupBy("host", "part").applyInArrow(_merge, schema)
                .groupBy("host").applyInArrow(_finish, schema).select("host", "wrapper").checkpoint())
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url string, text string")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many characters it has."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
