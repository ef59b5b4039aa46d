"""Packing documents into training sequences of fixed length.

Documents are tokenized, ended by a separator, and cut wherever a full
sequence is reached; what is left of each is packed by Karmarkar-Karp
multiway differencing.  Every piece starts as a partial partition with one
filled window; the two partitions with the largest imbalance are merged again
and again, the fullest windows of one with the emptiest of the other, until
one partition of near-equal windows remains.  Since documents may be cut, the
excess of an overfull window moves to windows with room, and the number of
windows rises only when the tokens exceed their capacity.

Packing works on bounded groups inside each task, so no text or token is
shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.byte_bpe import SPLIT_PATTERN, added_tokens, default_vocabulary, load_ranks, shared_encoder
from kinfold.llm.tables import documents

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 1024  # remainders packed together
_ID_BYTES = 4
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@lru_cache(maxsize=2)
def shared_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """One tokenizer per worker process; it knows the added tokens of the vocabulary, such as ``<|endoftext|>``."""
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(vocabulary),
                             special_tokens=added_tokens(vocabulary))


def encode(text: str, vocabulary: str) -> bytes:
    """The token ids of ``text``, little-endian unsigned 32-bit; added tokens of the vocabulary get their own ids."""
    try:
        return shared_tokenizer(vocabulary).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # its pattern matcher gives up on very long white space
        added = added_tokens(vocabulary)
        parts = re.split(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})", text) if added else [text]
        return b"".join(added[p].to_bytes(_ID_BYTES, "little") if p in added else shared_encoder(vocabulary).encode(p) for p in parts)


def _leaves(tree) -> list[int]:
    """Item numbers below nested pairs."""
    found, open_nodes = [], [tree]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, tuple):
            open_nodes.extend(node)
        elif node is not None:
            found.append(node)
    return found


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` lists of item numbers with nearly equal totals (Karmarkar-Karp)."""
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []  # partial partitions: minus the imbalance, a tie-break, falling totals above the least, contents
    for i, size in enumerate(sizes):
        totals = np.zeros(windows, np.int64)
        totals[0] = size
        heap.append((-size if windows > 1 else 0, i, totals, [i] + [None] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, totals, items = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        joined = totals + others[::-1]
        order = np.argsort(-joined, kind="stable")
        pairs = [a if b is None else b if a is None else (a, b) for a, b in zip(items, reversed(more), strict=True)]
        joined = joined[order] - joined[order[-1]]
        heapq.heappush(heap, (-int(joined[0]), number, joined, [pairs[i] for i in order]))
    return [_leaves(tree) for tree in heap[0][3]]


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(item, start, length)`` parts, none above ``capacity``, as few as the total allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    packed, excess = [], []
    for items in difference(sizes, windows):
        parts, room = [], capacity
        for i in sorted(items):
            if sizes[i] > room:
                excess.append((i, room, sizes[i] - room))
            if room:
                parts.append((i, 0, min(room, sizes[i])))
            room -= min(room, sizes[i])
        packed.append((room, parts))
    packed.sort(key=lambda window: -window[0])
    for item, start, length in excess:
        for at, (room, parts) in enumerate(packed):
            if room and length:
                used = min(room, length)
                parts.append((item, start, used))
                packed[at] = room - used, parts
                start, length = start + used, length - used
    return [parts for _, parts in packed if parts]


def pack(encoded: Iterable[tuple[int | None, bytes]], capacity: int, group: int) -> Iterator[list[tuple]]:
    """Pack ``(doc_id, packed ids)`` documents; yields the pieces of each sequence."""
    rest: list[tuple[int | None, int, bytes]] = []

    def flush() -> Iterator[list[tuple]]:
        for parts in fill_windows([len(ids) // _ID_BYTES - start for _, start, ids in rest], capacity):
            pieces, offset = [], 0
            for i, skipped, length in parts:
                doc_id, start, ids = rest[i]
                start += skipped
                pieces.append((doc_id, start, length, ids[start * _ID_BYTES:(start + length) * _ID_BYTES],
                               len(ids) // _ID_BYTES, offset))
                offset += length
            yield pieces
        rest.clear()

    for doc_id, ids in encoded:
        tokens = len(ids) // _ID_BYTES
        full = tokens - tokens % capacity
        for start in range(0, full, capacity):
            yield [(doc_id, start, capacity, ids[start * _ID_BYTES:(start + capacity) * _ID_BYTES], tokens, 0)]
        if tokens > full:
            rest.append((doc_id, full, ids))
        if len(rest) >= group:
            yield from flush()
    yield from flush()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """Pack the rows of ``docs`` (``doc_id, text``; other columns are ignored) into token sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the separator that ends each document), ``sequence_id`` and
    ``offset`` in that sequence, gapless from 0.  A null or empty text is its
    separator alone; an added token of the vocabulary that stands in a text
    gets its own id; repeated rows are packed each.  Only the last tokens of
    a sequence are missing, at most one sequence's worth per ``group`` of
    remainders.
    """
    end = END_OF_DOCUMENT.to_bytes(_ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = ((doc_id.as_py(), encode(text.as_py() or "", vocabulary) + end)
                   for batch in batches for doc_id, text in zip(batch.column(0), batch.column(1), strict=True))
        sequence, rows = TaskContext.get().partitionId() << 33, []
        for pieces in pack(encoded, capacity, group):
            rows.extend((*piece[:5], sequence, piece[5]) for piece in pieces)
            sequence += 1
            if len(rows) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of all documents with a checksum of their ids."""
    pieces = pack_documents(documents(spark, folder), vocabulary or default_vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
