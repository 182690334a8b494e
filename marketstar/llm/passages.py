"""Cut passages out of documents that an earlier document already has.

Every window of 13 words gets a Rabin-Karp hash.  A window counts as repeated if a document with a
smaller id has it too; overlapping repeated windows merge into maximal intervals, which are cut out.

Plan: each task hashes the windows of a few megabytes of text at a time.  Repeats inside such a
chunk are settled at once and leave it as intervals; of the rest, one hash per window and chunk goes
to a task for comparison, packed as bytes.  So a passage that millions of documents share arrives there
once per chunk, not once per document.  The task is chosen by the least hash of five words inside the
window, which neighbouring windows mostly share.  Answers travel packed, too, by the hash of their
document's id, and are merged to one row per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.llm import words as w
from marketstar.llm.columns import free_name, hash_ranges

#: Bytes of a window's hash that are compared within its hash range, besides the range itself.
WIDTH = 7
#: Words whose hash chooses where a window is compared.
ANCHOR = 5
#: Bytes of text for each task that compares windows.
RANGE_BYTES = 2 << 20
_FOUND = pa.schema([("range", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary()),
                    ("owner", pa.int64()), ("digest", pa.int64()), ("spans", pa.binary())])
_MARKS = pa.schema([("owner", pa.int64()), ("hashes", pa.binary()),
                    ("spans", pa.list_(pa.struct([("digest", pa.int64()), ("spans", pa.binary())])))])


def _runs(texts: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of the maximal intervals that sorted windows of size words cover."""
    if not len(starts):
        return texts, starts, starts
    new = np.concatenate(([True], (np.diff(starts) > size) | (np.diff(texts) > 0)))
    last = np.concatenate((new[1:], [True]))
    return texts[new], starts[new], starts[last] + size


def _digests(found: w.Words, hashes: np.ndarray) -> np.ndarray:
    """One number for the word sequence of each text; tells rows with the same id apart."""
    return w.range_hashes(hashes, found.first[:-1], found.first[1:]).view(np.int64)


def _anchors(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The least hash of ANCHOR consecutive words inside each window of size words."""
    words = min(ANCHOR, size)
    begin = np.arange(len(hashes) - words + 1)
    parts = w.range_hashes(hashes, begin, begin + words)
    least = parts[starts]
    for step in range(1, size - words + 1):
        np.minimum(least, parts[starts + step], out=least)
    return least


def _groups(ids: np.ndarray, ranges: int) -> np.ndarray:
    """The task that gathers what is found out about each document."""
    return (w.mix(ids.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)


def _packed(groups: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
    """One row per group of hashes that are sorted by group and id."""
    cuts = np.append(np.flatnonzero(np.diff(groups.astype(np.int64), prepend=-1)), len(groups))
    for a, b in zip(cuts, cuts[1:]):
        at = np.flatnonzero(np.concatenate(([True], np.diff(ids[a:b]) != 0)))
        yield {"range": int(groups[a]), "ids": w.pack(ids[a:b][at]), "counts": w.pack(np.diff(np.append(at, b - a))),
               "hashes": w.pack_hashes(hashes[a:b], WIDTH)}


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and hashes of all rows that _packed() made."""
    table = table.filter(pa.compute.is_valid(table["hashes"]))
    ids = [np.repeat(w.unpack(i), w.unpack(n)) for i, n in zip(table["ids"].to_pylist(), table["counts"].to_pylist())]
    return np.concatenate([np.zeros(0, np.int64), *ids]), w.unpack_hashes(b"".join(table["hashes"].to_pylist()), WIDTH)


def _find(batches: Iterable[pa.RecordBatch], size: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Settle repeats inside each chunk; send the first window of each hash to its hash range."""
    for chunk in w.chunks(batches, "text"):
        found = w.split_words(chunk.column("text"))
        ids = chunk.column("id").to_numpy(zero_copy_only=False)
        hashes = found.hashes()
        starts, windows = found.windows(size, hashes)
        if not len(starts):
            continue
        texts = found.texts[starts]
        rank = np.unique(ids, return_inverse=True)[1]
        order = np.lexsort((rank[texts], windows))
        new = np.concatenate(([True], np.diff(windows[order]) > 0))
        first = order[new]
        owner = np.empty(len(order), np.int64)
        owner[order] = np.repeat(rank[texts[first]], np.diff(np.append(np.flatnonzero(new), len(order))))
        late = np.flatnonzero(rank[texts] > owner)

        digests = _digests(found, hashes)
        groups = _groups(ids, ranges)
        run_texts, run_starts, run_ends = _runs(texts[late], starts[late], size)
        cuts = np.flatnonzero(np.diff(run_texts, prepend=-1, append=len(ids)))
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            text = run_texts[a]
            spans = np.stack((run_starts[a:b], run_ends[a:b]), 1) - found.first[text]
            rows.append({"range": int(groups[text]), "owner": int(ids[text]), "digest": int(digests[text]),
                         "spans": w.pack(spans.ravel())})

        target = _anchors(hashes, starts[first], size) % np.uint64(ranges)
        order = np.lexsort((rank[texts[first]], target))
        target, order = target[order], first[order]
        rows += _packed(target, ids[texts[order]], windows[order])
        yield pa.RecordBatch.from_pylist(rows, _FOUND)


def _compare(table: pa.Table, ranges: int) -> pa.Table:
    """For one range of windows: the hashes of each document that a document with a smaller id has."""
    ids, hashes = _unpacked(table)
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    late = np.flatnonzero(ids > np.repeat(ids[starts], np.diff(np.append(starts, len(ids)))))
    groups = _groups(ids[late], ranges)
    order = np.lexsort((ids[late], groups))
    rows = _packed(groups[order], ids[late][order], hashes[late][order])
    return pa.concat_tables([table.filter(pa.compute.is_valid(table["owner"])).cast(_FOUND),
                             pa.Table.from_pylist(list(rows), _FOUND)])


def _merge(table: pa.Table) -> pa.Table:
    """One row per document of a group: its repeated hashes, and the intervals settled in chunks."""
    spans = table.filter(pa.compute.is_valid(table["owner"])).group_by(["owner", "digest", "spans"]).aggregate([]).sort_by("owner")
    ids, hashes = _unpacked(table)
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    known = spans["owner"].to_numpy()
    owners = np.unique(np.concatenate((ids, known)))
    places = [np.append(np.searchsorted(x, owners), len(x)) for x in (ids, known)]
    packed = pa.Array.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer((places[0] * WIDTH).astype(np.int32)),
                                                              pa.py_buffer(w.pack_hashes(hashes, WIDTH))])
    parts = pa.StructArray.from_arrays([spans[n].combine_chunks() for n in ("digest", "spans")], ["digest", "spans"])
    return pa.Table.from_arrays([pa.array(owners), packed, pa.ListArray.from_arrays(pa.array(places[1], pa.int32()), parts)],
                                schema=_MARKS)


def _cut(batches: Iterable[pa.RecordBatch], size: int, text: str, marks: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rebuild each text without the words that its marks cover; marks names their columns of hashes and spans."""
    for chunk in w.chunks(batches, text):
        found = w.split_words(chunk.column(text))
        hashes = found.hashes()
        counts = found.counts
        edges = np.zeros(len(found.starts) + 1, np.int64)  # +1 where a repeated window starts, -1 behind its end
        packed, place = w.text_bytes(chunk.column(marks[0]))
        spans_of = chunk.column(marks[1]).to_pylist()
        marked = (np.diff(place) > 0) | np.array([bool(m) for m in spans_of], bool)
        if marked.any():
            digests = _digests(found, hashes)
            starts, windows = found.windows(size, hashes)
            low = windows & np.uint64((1 << 8 * WIDTH) - 1)
            at = np.searchsorted(starts, found.first)
            for i in np.flatnonzero(marked):
                own = slice(at[i], at[i + 1])
                hit = starts[own][np.isin(low[own], w.unpack_hashes(packed[place[i]:place[i + 1]], WIDTH))]
                np.add.at(edges, hit, 1)
                np.add.at(edges, hit + size, -1)
                for m in spans_of[i] or ():
                    if m["digest"] == digests[i]:
                        spans = w.unpack(m["spans"]).reshape(-1, 2) + found.first[i]
                        np.add.at(edges, spans[:, 0], 1)
                        np.add.at(edges, spans[:, 1], -1)
        gone = np.cumsum(edges[:-1]) > 0
        removed = np.add.reduceat(np.append(gone, False), found.first[:-1]) * (counts > 0) if len(gone) else counts * 0
        texts, spans = chunk.column(text).to_pylist(), [[] for _ in counts]
        for i in np.flatnonzero(removed):
            a, b = found.first[i], found.first[i + 1]
            step = np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)
            runs = np.stack((np.flatnonzero(step > 0), np.flatnonzero(step < 0)), 1)
            begin = np.append(found.starts[a:b], found.offsets[i + 1])
            keep, place = [], found.offsets[i]
            for x, y in runs:
                keep.append(found.data[place:begin[x]].tobytes())
                place = begin[y]
            keep.append(found.data[place:found.offsets[i + 1]].tobytes())
            texts[i] = b"".join(keep).decode()
            spans[i] = [{"start": int(x), "end": int(y)} for x, y in runs]
        new = {text: texts, "n_words": counts, "n_removed": removed, "removed": spans}
        yield pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else chunk.column(f.name) for f in schema], schema=schema)


def remove_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Return docs with every passage cut from text_col that a document with a smaller id has.

    All other columns stay.  Three are added, replacing any of the same names: n_words (before the
    cut), n_removed, and removed, the intervals of word numbers cut out ({start, end}, end exclusive).

    A word goes if a window of size words covers it whose word sequence also starts in a document
    with a smaller id; windows are judged on the input.  Texts shorter than size words, empty and null
    texts stay as they are.  Rows with the same id never cut each other.  A row without an id stays
    whole and cuts nothing.  White space around kept words is kept.
    """
    measures = {"n_words": "bigint", "n_removed": "bigint", "removed": "array<struct<start:int,end:int>>"}
    docs = docs.drop(*measures)

    keyed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                         F.col(text_col).alias("text"))
    ranges = hash_ranges(keyed, RANGE_BYTES)
    found = keyed.mapInArrow(lambda batches: _find(batches, size, ranges), _spark_schema(_FOUND))
    marks = (found.groupBy("range").applyInArrow(lambda table: _compare(table, ranges), _spark_schema(_FOUND))
             .groupBy("range").applyInArrow(_merge, _spark_schema(_MARKS)))
    owner, *names = (free_name(docs, name) for name in _MARKS.names)
    joined = docs.join(marks.toDF(owner, *names), F.col(id_col) == F.col(owner), "left").drop(owner)
    result = T.StructType([*docs.schema.fields, *(T.StructField(n, T._parse_datatype_string(t))
                                                  for n, t in measures.items())])
    schema = _arrow_schema(result)
    return joined.mapInArrow(lambda batches: _cut(batches, size, text_col, names, schema), result)


def _spark_schema(schema: pa.Schema) -> T.StructType:
    from pyspark.sql.pandas.types import from_arrow_schema
    return from_arrow_schema(schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words before the cut, words removed, and a digest of the words kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", words_digest("text").alias("kept_sha256"))


def words_digest(text: str):
    """SHA-256 of a text's words, joined by one space."""
    joined = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return F.sha2(F.trim(joined).cast("binary"), 256)
