"""Pack tokenized documents into training sequences of a fixed length (best-two-fit).

Only documents longer than a sequence are cut.  Pieces go to blocks of some ten thousand; in each, a
sequence is filled greedily with the longest piece that fits, then its smallest piece gives way to two
others if they leave a smaller gap.  Only lengths and ids move; the tokens stay where they are read.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.columns import free_name
from marketstar.session import checkpoint_root

#: Pieces that one task packs together; more of them leave smaller gaps.
BLOCK = 30_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: The split of text before byte pairs are merged, as byte_bpe_50k.json has it, written without backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special tokens of a byte-level BPE tokenizer file, with their ids."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Byte-level files write each byte as a printable character: its own, or the next one from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    return ranks, special


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary, limit: int, end: int) -> Iterator[pa.RecordBatch]:
    import tiktoken

    ranks, special = vocabulary.value
    encoder = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
            cuts = [0, *range(len(ids) % limit or limit, len(ids) + 1, limit)]
            rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32"])


def split_into_pieces(docs: DataFrame, tokenizer: str, limit: int = 1024, end: int = 2) -> DataFrame:
    """Token pieces of each document: where each starts, its length and the CRC-32 of its ids.

    A document's ids are those of the byte-level BPE file tokenizer, then end.  One of more than limit
    ids is cut into pieces of limit; only the first may be shorter.  A null or empty text is one id long.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    return docs.select("doc_id", "text").mapInArrow(lambda b: _pieces(b, vocabulary, limit, end), PIECES)


def best_two_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; items are 1 to limit long."""
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    there = sum(1 << n for n, items in enumerate(waiting) if items)  # bit n: an item of length n waits

    def take(n: int) -> int:
        nonlocal there
        item = waiting[n].pop()
        if not waiting[n]:
            there &= ~(1 << n)
        return item

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    bins, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while there:
        held, gap = [], limit
        while gap and (n := longest(gap)) > 0:
            held.append(take(n))
            gap -= n
        if gap and len(held) > 1:
            small = int(lengths[held[-1]])
            best, a = (small, 0, 0), longest(gap + small - 1)
            while a > 0 and 2 * a > best[0]:
                b = longest(min(a, gap + small - a))
                if b == a and len(waiting[a]) < 2:
                    b = longest(a - 1)
                if b > 0:
                    best = max(best, (a + b, a, b))
                if best[0] == gap + small:
                    break
                a = longest(a - 1)
            if best[1]:
                out = held.pop()
                held += [take(best[1]), take(best[2])]
                waiting[small].append(out)
                there |= 1 << small
        at = 0
        for item in held:
            bins[item], offsets[item] = number, at
            at += lengths[item]
        number += 1
    return bins, offsets


def _pack(rows: pa.Table, limit: int, block: str, order: str) -> pa.Table:
    rows = rows.sort_by([("length", "ascending"), (order, "ascending")])
    bins, offsets = best_two_fit(rows["length"].to_numpy(), limit)
    sequences = rows[block].to_numpy() * (1 << 32) + bins
    return (rows.drop_columns([block, order]).append_column("sequence_id", pa.array(sequences))
            .append_column("offset", pa.array(offsets)))


def pack_pieces(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length; other columns stay.

    Offsets in a sequence follow each other without gaps.  Repeated rows are packed like any others.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    blocks = max(1, -(-pieces.count() // BLOCK))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint"
    block, order = free_name(pieces, "block"), free_name(pieces, "order")
    return (pieces.withColumn(order, F.xxhash64(*pieces.columns)).withColumn(block, F.pmod(order, F.lit(blocks)).cast("bigint"))
            .groupBy(block).applyInArrow(lambda rows: _pack(rows, limit, block, order), schema))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Cut documents into pieces and give each its place in a sequence of at most limit tokens.

    tokenizer is a byte-level BPE file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(split_into_pieces(docs, tokenizer, limit), limit)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' place in the document and in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
