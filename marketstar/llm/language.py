"""A class-based n-gram language model (Brown clustering) learned from and scored over whole corpora.

The class of a word says most about which words follow.  Exchange clustering finds the classes of the most
frequent words and of all others by their last letters.  Every word of the corpus then joins the class that its
own predecessors predict best, rare ones with the help of words that end alike.  A text's probability is that of
each word's class after the class of the word before, and of the word in its class.

Word tables grow with the corpus, so they stay spread by word hash.  Words that make up a fixed share of all tokens
are few, whatever the corpus, so every task knows their classes; documents ask the hash ranges only for the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstar.llm import words as w
from marketstar.llm.columns import hash_ranges
from marketstar.session import checkpoint_root

FREQUENT = 767  # words that are clustered by themselves
ENDINGS = 256  # units for all others
UNITS = FREQUENT + 1 + ENDINGS  # with the end of a text
CLASSES = 64
COMMON = 1 << 17  # a word with one of so many tokens is common: there are never more such words
PASSES = 2  # over all words, each with the classes of the one before
WEIGHT = 2.0  # words with the same ending count as much as so many occurrences of a word
RANGE_BYTES = 8 << 20  # text for each hash range of words
HELD = 2_000_000  # counts that a task holds before it sends them on
_END = FREQUENT
_WORDS = pa.schema([("range", pa.int32()), ("hashes", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary())])
_ASKED = pa.schema([*_WORDS, ("keys", pa.binary()), ("words", pa.binary())])
_REPLY = pa.schema([("range", pa.int32()), *((n, pa.binary()) for n in ("keys", "base", "score", "known", "uses"))])


def _read(chunk: pa.RecordBatch) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """Words in lower case, 56 bits of their hashes, and the hash of their last three bytes."""
    found = w.split_words(chunk.column("text"), lower=True)
    tails = w.range_hashes(found.data.astype(np.uint64), np.maximum(found.ends - 3, found.starts), found.ends) % np.uint64(ENDINGS)
    return found, found.hashes() & np.uint64((1 << 56) - 1), tails.astype(np.int64)


def _keys(chunk: pa.RecordBatch, found: w.Words, hashes: np.ndarray) -> np.ndarray:
    """A key for each row; only equal rows share one."""
    ids = chunk.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)
    return w.mix(w.range_hashes(hashes, found.first[:-1], found.first[1:]) + w.mix(ids + np.uint64(1))).view(np.int64)


def _find(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in the sorted ones known, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


@dataclass
class _Units:
    """The clustered units: frequent words in the order of their hashes, the end of a text, and endings."""

    frequent: np.ndarray
    classes: np.ndarray | None = None

    def of(self, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
        at, there = _find(hashes, self.frequent)
        return np.where(there, at, FREQUENT + 1 + tails)

    def before(self, found: w.Words, hashes: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class before each word, and that of the last word of each text; an end stands before a text."""
        classes = np.insert(self.classes[self.of(hashes, tails)], found.first[:-1], self.classes[_END])
        last = found.first[1:] + np.arange(len(found.counts))
        return np.delete(classes, last), classes[last]


def _combine(hashes: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal pairs of hash and code, in their order."""
    if not len(hashes):
        return hashes, codes, counts
    order = np.lexsort((codes, hashes))
    hashes, codes = hashes[order], codes[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (codes[1:] != codes[:-1]))))
    return hashes[new], codes[new], np.add.reduceat(counts[order], new)


def _targets(hashes: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each hash range with the places of its hashes."""
    target = ((hashes >> np.uint64(24)) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(target[order], prepend=-1)), len(order))
    for a, b in zip(cuts, cuts[1:]):
        yield int(target[order[a]]), order[a:b]


def _tally(batches: Iterable[pa.RecordBatch], ranges: int, units: _Units | None = None) -> Iterator[pa.RecordBatch]:
    """Count words by their ending and, given units with classes, by the class before them."""
    def send(hashes, codes, counts):
        rows = [(r, w.pack_hashes(hashes[i], 7), w.pack(codes[i]), w.pack(counts[i])) for r, i in _targets(hashes, ranges)]
        return pa.RecordBatch.from_pydict(dict(zip(_WORDS.names, zip(*rows))), _WORDS)

    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for chunk in w.chunks(batches, "text"):
        found, hashes, codes = _read(chunk)
        if units:
            codes = codes + ENDINGS * units.before(found, hashes, codes)[0]
        held.append(_combine(hashes, codes, np.ones(len(hashes), np.int64)))
        if sum(len(h[0]) for h in held) > HELD:
            held = [_combine(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > HELD // 2:
                yield send(*held[0])
                held = [tuple(x[:0] for x in held[0])]
    last = _combine(*map(np.concatenate, zip(*held)))
    if len(last[0]):
        yield send(*last)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return w.unpack_hashes(row["hashes"], 7), w.unpack(row["codes"]), w.unpack(row["counts"])


def _merge(table: pa.Table) -> pa.Table:
    """One row for a hash range, with equal pairs added up."""
    hashes, codes, counts = _combine(*map(np.concatenate, zip(*map(_unpack, table.to_pylist()))))
    return pa.table([table["range"][:1], [w.pack_hashes(hashes, 7)], [w.pack(codes)], [w.pack(counts)]], schema=_WORDS)


def _common(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The words of packed rows that occur at least so often: (hash, code, n)."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes, codes, counts = _unpack(row)
            kept = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (hashes.view(np.int64), codes, counts)], ["hash", "code", "n"])


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [w.unpack(c) for c in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([sum(int(c.sum()) for c in counts)]), pa.array([sum(map(len, counts))])], ["tokens", "words"])


def _transitions(batches: Iterable[pa.RecordBatch], units: _Units) -> Iterator[pa.RecordBatch]:
    """How often each unit follows each other in this task's texts; a text starts after an end."""
    total = np.zeros(UNITS * UNITS, np.int64)
    for chunk in w.chunks(batches, "text"):
        found, hashes, tails = _read(chunk)
        row = np.insert(units.of(hashes, tails), found.first[1:], _END)
        if len(row):
            total += np.bincount(np.concatenate(([_END], row[:-1])) * UNITS + row, minlength=len(total))
    yield _rows(total.reshape(UNITS, UNITS))


def _rows(table: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(table.any(1))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([w.pack(table[i]) for i in used], pa.binary())], ["unit", "next"])


def _add_rows(table: pa.Table) -> pa.Table:
    return pa.table({"unit": table["unit"][:1], "next": [w.pack(sum(w.unpack(x) for x in table["next"].to_pylist()))]})


def _sum_tables(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of tables of a fixed size, sent by all tasks as rows of _rows()."""
    total = np.zeros(shape)
    for r in parts.groupBy("unit").applyInArrow(_add_rows, "unit int, next binary").toLocalIterator():
        total[r.unit] = w.unpack(bytes(r.next))
    return total


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """The class of each unit, from how often units follow each other.

    Each unit in turn moves to the class that makes the corpus likeliest under class transitions, until a
    sweep moves none.  The most frequent units start in classes of their own.
    """
    def g(x):
        return x * np.log(np.maximum(x, 1))

    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, a = pairs[u, u], of[u]
            member[u] = 0
            after, before = pairs[u] @ member, pairs[:, u] @ member
            table[a] -= after
            table[:, a] -= before
            table[a, a] -= own
            # Other classes keep their own totals, whichever class takes the unit.
            rows, columns, diagonal = table.sum(1) + before, table.sum(0) + after, np.diag(table)
            gain = ((g(table + after) - g(table)).sum(1) + (g(table + before[:, None]) - g(table)).sum(0)
                    - g(diagonal + after) - g(diagonal + before) + g(diagonal) + g(diagonal + after + before + own)
                    - g(rows + after.sum() + own) + g(rows) - g(columns + before.sum() + own) + g(columns))
            best = int(gain.argmax())
            best = a if gain[a] >= gain[best] - 1e-6 else best
            of[u], member[u, best] = best, 1
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            moved += best != a
        if not moved:
            break
    return of


@dataclass
class _Placing:
    """Finds the class of a word: the one that its predecessors' classes predict best."""

    gains: np.ndarray  # by class before and class: log of how much likelier than by chance
    endings: np.ndarray  # by ending: how often each class comes before such words, as WEIGHT occurrences

    @classmethod
    def learn(cls, moves: np.ndarray, endings: np.ndarray) -> _Placing:
        chance = (moves.sum(0) + 1e-3) / (moves.sum() + 1e-3 * CLASSES)
        return cls(np.log((moves + chance) / (moves.sum(1, keepdims=True) + 1) / chance), endings)

    def unseen(self) -> np.ndarray:
        """The class of new words of each ending."""
        return (self.endings @ self.gains).argmax(1)

    def place(self, row: dict) -> tuple[np.ndarray, ...]:
        """The hashes, counts and classes of a packed row's words, and their counts by the class before."""
        hashes, codes, counts = _unpack(row)
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
        before = np.bincount(word * CLASSES + codes // ENDINGS, counts, len(first) * CLASSES).reshape(-1, CLASSES)
        classes = ((before + self.endings[codes[first] % ENDINGS]) @ self.gains).argmax(1)
        return hashes[first], np.add.reduceat(counts, first), classes, before


def _place(batches: Iterable[pa.RecordBatch], placing: _Placing) -> Iterator[pa.RecordBatch]:
    """For all words of this task: rows with the tokens of each class after each, and a last one with its words."""
    total = np.zeros((CLASSES + 1, CLASSES), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            _, _, classes, before = placing.place(row)
            total[:CLASSES] += (before.T @ np.eye(CLASSES)[classes]).astype(np.int64)
            total[CLASSES] += np.bincount(classes, minlength=CLASSES)
    yield _rows(total)


def _placed(batches: Iterable[pa.RecordBatch], placing: _Placing) -> Iterator[pa.RecordBatch]:
    """Packed rows of words with their classes as codes."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes, counts, classes, _ = placing.place(row)
            yield pa.RecordBatch.from_arrays([pa.array([row["range"]], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                w.pack_hashes(hashes, 7), w.pack(classes), w.pack(counts)))], schema=_WORDS)


@dataclass
class _Model:
    """What every task knows: tables of fixed size and the common words, in the order of their hashes."""

    units: _Units
    steps: np.ndarray  # log10 probability of each class, and of the end, after each class
    sizes: np.ndarray  # of each class: tokens and half of its words and a new one
    unseen: np.ndarray  # class of new words by ending
    common: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def score(self, before: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words of these classes and counts after words of the classes before."""
        return self.steps[before, classes] + np.log10((counts + 0.5) / self.sizes[classes])


def _ask(batches: Iterable[pa.RecordBatch], ranges: int, model: _Model) -> Iterator[pa.RecordBatch]:
    """Send each document's words that are not common to their hash ranges, with the class before and the ending."""
    for chunk in w.chunks(batches, "text"):
        found, hashes, tails = _read(chunk)
        rest = np.flatnonzero(~_find(hashes, model.common)[1])
        if not len(rest):
            continue
        keys, texts = _keys(chunk, found, hashes), found.texts[rest]
        codes = (tails + ENDINGS * model.units.before(found, hashes, tails)[0])[rest]
        hashes, rows = hashes[rest], []
        for target, own in _targets(hashes, ranges):  # texts stay in their order
            at = np.flatnonzero(np.diff(texts[own], prepend=-1))
            rows.append((target, w.pack_hashes(hashes[own], 7), w.pack(codes[own]), b"",
                         keys[texts[own[at]]].tobytes(), w.pack(np.diff(np.append(at, len(own))))))
        yield pa.RecordBatch.from_pydict(dict(zip(_ASKED.names, zip(*rows))), _ASKED)


def _answer(asked: pa.Table, known: pa.Table, ranges: int, model: _Model) -> pa.Table:
    """For one hash range: each document's sums over its words there, sent to the document's own range."""
    out = {n: [] for n in _REPLY.names}
    if len(asked):
        rows = asked.to_pylist()
        keys = np.concatenate([np.repeat(np.frombuffer(r["keys"], np.int64), w.unpack(r["words"])) for r in rows])
        hashes = w.unpack_hashes(b"".join(r["hashes"] for r in rows), 7)
        codes = np.concatenate([w.unpack(r["codes"]) for r in rows])
        counts, classes = np.zeros(len(keys), np.int64), model.unseen[codes % ENDINGS]
        for row in known.to_pylist():
            words, its_classes, its_counts = _unpack(row)
            at, there = _find(hashes, words)
            counts, classes = np.where(there, its_counts[at], counts), np.where(there, its_classes[at], classes)
        values = np.log10(counts + 0.5), model.score(codes // ENDINGS, classes, counts), counts > 0, np.ones(len(keys))
        documents, at = np.unique(keys, return_inverse=True)
        sums = [np.bincount(at, v) for v in values]
        for target, own in _targets(documents.view(np.uint64), ranges):
            for name, value in zip(_REPLY.names, (target, documents[own].tobytes(), *(s[own].tobytes() for s in sums))):
                out[name].append(value)
    return pa.table(out, _REPLY)


def _gather(table: pa.Table) -> pa.Table:
    """Add up what the hash ranges say about each document; equal rows share a key, so uses counts them all."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    values = [np.frombuffer(b"".join(table[n].to_pylist()), np.float64) for n in _REPLY.names[2:]]
    order = np.lexsort((*values, keys))  # a fixed order of adding, for equal results in every run
    keys, at = np.unique(keys[order], return_inverse=True)
    return pa.table([keys, *(np.bincount(at, v[order], len(keys)) for v in values)], ["key", "base", "score", "known", "uses"])


def _score(batches: Iterable[pa.RecordBatch], model: _Model) -> Iterator[pa.RecordBatch]:
    """Per row: its tokens, and sums over its common words and its end."""
    for chunk in w.chunks(batches, "text"):
        found, hashes, tails = _read(chunk)
        before, last = model.units.before(found, hashes, tails)
        at, there = _find(hashes, model.common)
        texts, own, before = found.texts[there], at[there], before[there]
        add = lambda values: np.bincount(texts, values, len(found.counts))
        counts = model.counts[own]
        common = add(np.ones(len(own)))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), chunk.column("learn"), *map(pa.array, (
                _keys(chunk, found, hashes), found.counts + 1, common.astype(np.int64), found.counts - common,
                add(np.log10(counts + 0.5)), add(model.score(before, model.classes[own], counts)) + model.steps[last, CLASSES]))],
            ["doc_id", "learn", "key", "n_tokens", "common", "rest", "common_base", "common_score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of docs (doc_id, text, learn) where learn is true, and score all of them.

    Returns doc_id, learn, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10
    probability by smoothed word counts) and score (by the class model).  A text is its words with A-Z in
    lower case, then an end.  Null and blank texts are just an end.  A null learn is false; repeated rows
    each count.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    learned = docs.where("learn")
    ranges, ends = hash_ranges(docs, RANGE_BYTES), learned.count()
    packed = from_arrow_schema(_WORDS)

    def tally(units: _Units | None = None) -> DataFrame:
        return (learned.mapInArrow(lambda b: _tally(b, ranges, units), packed)
                .groupBy("range").applyInArrow(_merge, packed).checkpoint())

    def common(words: DataFrame) -> np.ndarray:
        rows = words.mapInArrow(lambda b: _common(b, total / COMMON), "hash bigint, code bigint, n bigint").collect()
        return np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 3)

    counted = tally()
    total, different = counted.mapInArrow(_sizes, "tokens bigint, words bigint").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    top = common(counted)
    top = top[np.lexsort((top[:, 0], -top[:, 2]))[:FREQUENT]]
    units = _Units(np.sort(top[:, 0]).astype(np.uint64))
    pairs = _sum_tables(learned.mapInArrow(lambda b: _transitions(b, units), "unit int, next binary"), (UNITS, UNITS))
    units.classes = exchange_clusters(pairs, CLASSES)

    member = np.eye(CLASSES)[units.classes]
    endings = (member.T @ pairs).T[FREQUENT + 1:] + 1e-3
    endings *= WEIGHT / endings.sum(1, keepdims=True)
    to_end = member.T @ pairs[:, _END]
    pairs[:, _END] = 0
    moves = member.T @ pairs @ member
    contexts = tally(units)
    for _ in range(PASSES):
        placing = _Placing.learn(moves, endings)
        table = _sum_tables(contexts.mapInArrow(lambda b, p=placing: _place(b, p), "unit int, next binary"), (CLASSES + 1, CLASSES))
        moves, words = table[:CLASSES], table[CLASSES]
    placed = contexts.mapInArrow(lambda b: _placed(b, placing), packed).checkpoint()

    steps = np.column_stack((moves, to_end)) + 0.5
    known = common(placed)
    model = _Model(units, np.log10(steps / steps.sum(1, keepdims=True)), moves.sum(0) + 0.5 * (words + 1), placing.unseen(),
                   known[:, 0].astype(np.uint64), known[:, 1], known[:, 2])

    documents = (docs.mapInArrow(lambda b: _ask(b, ranges, model), from_arrow_schema(_ASKED)).groupBy("range")
                 .cogroup(placed.groupBy("range")).applyInArrow(lambda a, b: _answer(a, b, ranges, model), from_arrow_schema(_REPLY))
                 .groupBy("range").applyInArrow(_gather, "key bigint, base double, score double, known double, uses double"))
    scored = docs.mapInArrow(lambda b: _score(b, model),
                             f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learn boolean, key bigint, n_tokens bigint, "
                             "common bigint, rest double, common_base double, common_score double")
    total, different = total + ends, different + (ends > 0)
    own = lambda name: F.coalesce(F.col(name) * F.col("rest") / F.col("uses"), F.lit(0.0))  # equal rows were counted together
    return scored.join(documents, "key", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("common") + F.round(own("known")).cast("bigint") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common_base") + own("base") + float(np.log10(ends + 0.5))
         - F.col("n_tokens") * float(np.log10(total + 0.5 * (different + 1)))).alias("base_score"),
        (F.col("common_score") + own("score")).alias("score"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model learned from four fifths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (fold != 1).alias("learn"))
    return score_texts(docs).withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
