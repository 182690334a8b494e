"""Count the word pieces of texts without building them.

The vocabulary is a trie.  Each node knows how many pieces the longest-match rule completes when no edge
fits the next byte, and the node to go on from, so a word takes time in proportion to its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketstar.llm import words as w
from marketstar.llm.packing import read_vocabulary

Automaton = tuple[dict[int, int], list[int], list[int], list[int]]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Edges by node * 256 + byte; per node: where a failed match goes on, pieces that it completes, and
    pieces that the rest makes if the word ends there.  Every single byte must be a piece."""
    edges, parents, is_piece = {}, [(0, 0)], [False]
    for piece in pieces:
        node = 0
        for byte in piece:
            below = edges.get(node << 8 | byte)
            if below is None:
                below = edges[node << 8 | byte] = len(parents)
                parents.append((node, byte))
                is_piece.append(False)
            node = below
        is_piece[node] = True
    depth = [0] * len(parents)
    for node in range(1, len(parents)):
        depth[node] = depth[parents[node][0]] + 1
    onward, popped, rest = [0] * len(parents), [0] * len(parents), [0] * len(parents)
    for node in sorted(range(1, len(parents)), key=depth.__getitem__):
        if is_piece[node]:
            popped[node] = 1
        else:
            parent, byte = parents[node]
            count, at = popped[parent], onward[parent]
            while (below := edges.get(at << 8 | byte)) is None:
                count, at = count + popped[at], onward[at]
            onward[node], popped[node] = below, count
        rest[node] = popped[node] + rest[onward[node]]
    return edges, onward, popped, rest


def count_pieces(word: bytes, automaton: Automaton) -> int:
    """Pieces of a word when each is the longest that fits."""
    edges, onward, popped, rest = automaton
    node = total = 0
    for byte in word:
        while (below := edges.get(node << 8 | byte)) is None:
            total += popped[node]
            node = onward[node]
        node = below
    return total + rest[node]


def _count(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    automaton = shared.value
    for chunk in w.chunks(batches, "text"):
        found = w.split_words(chunk.column("text"))
        _, first, back = np.unique(found.hashes(), return_index=True, return_inverse=True)
        data = found.data.tobytes()
        sizes = np.array([count_pieces(b" " + data[a:b], automaton)
                          for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())], np.int64)
        sums = np.concatenate(([0], np.cumsum(sizes[back])))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(found.counts), pa.array(np.diff(sums[found.first]))],
            ["doc_id", "n_words", "n_pieces"])


def count_word_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Words and word pieces of each text: (doc_id, n_words, n_pieces).

    tokenizer is a byte-level BPE file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR; its tokens
    serve as pieces, those with a leading space at the start of a word.  Null and blank texts have none.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = list(read_vocabulary(tokenizer)[0])
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    return docs.select("doc_id", "text").mapInArrow(lambda b: _count(b, shared),
                                                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_pieces bigint")


def piece_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words and word pieces."""
    return count_word_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
