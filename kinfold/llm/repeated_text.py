"""Removing long strings that occur more than once in a corpus.

Every string of 200 bytes that starts at two places is found by suffix
sorting.  One suffix array over a whole corpus fits no machine, so the work
is dealt out by content: each 200-byte window is keyed by its smallest hash
of 48 neighbouring bytes, equal windows have equal keys, and neighbouring
windows with one key travel together as a segment.  Keys seen once hold no
repeats and are dropped; segments that are equal as a whole are counted, not
shipped.  Of the others one copy each meets its key's segments in one task,
which sorts their suffixes in two stages: only suffixes smaller than their
successors are sorted directly, scans over the buckets of first bytes put the
rest in order, and neighbours with 200 bytes in common are repeats.

A key with very many different segments would make one task large; its
windows are counted one by one instead, spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import documents
from kinfold.session import materialize

WINDOW = 200
_GRAM = 48
_SPAN = WINDOW - _GRAM + 1  # grams in a window
_BLOCK_BYTES = 1 << 20
_CROWDED = 4096  # different segments of one key that are still sorted in one task
_BASE = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_BASE)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(99)).integers(0, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    up, down = np.full(size, _GOLDEN), np.full(size, np.uint64(pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class RollingHash:
    """Hashes of any substrings of one text in constant time each."""

    def __init__(self, data: bytes) -> None:
        size = 1 << max(12, (len(data) + 1).bit_length())
        up, self._down = _powers(size)
        codes = _byte_codes()[np.frombuffer(data, np.uint8)]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)])))

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        value ^= value >> np.uint64(31)
        value *= _GOLDEN
        return value ^ (value >> np.uint64(29))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """``start, windows, key, body hash, looped`` of the segments of one text.

    ``looped`` marks a segment whose key occurs in it at several places; only
    such a segment can repeat a window within itself.
    """
    if len(data) < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, bool))
    rolling = RollingHash(data)
    grams = rolling(slice(0, len(data) - _GRAM + 1), slice(_GRAM, len(data) + 1))
    key = _least_in_window(grams, _SPAN)
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    count = np.diff(np.append(first, len(key)))
    body = rolling(first, first + count - 1 + WINDOW)
    places = np.searchsorted(at := np.flatnonzero(np.isin(grams, key[first])), first)
    ends = np.searchsorted(at, first + count - 1 + _SPAN)
    looped = np.zeros(len(first), bool)
    for i in np.flatnonzero(ends - places > 1):
        looped[i] = (grams[at[places[i]:ends[i]]] == key[first[i]]).sum() > 1
    return first, count, key[first].view(np.int64), body.view(np.int64), looped


def suffix_order(text: bytes, depth: int = WINDOW) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    data = np.frombuffer(text, np.uint8)
    size = len(data)
    run_end = np.where(np.append(data[1:] != data[:-1], True), np.arange(size), size)
    run_end = np.minimum.accumulate(run_end[::-1])[::-1]
    smaller = (run_end < size - 1) & (np.append(data, 0)[np.minimum(run_end + 1, size - 1)] > data)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(data[direct], kind="stable")]
    heads = np.searchsorted(data[direct], np.arange(257))
    for head, end in zip(heads, heads[1:]):  # one bucket at a time: only its sort keys are in memory
        direct[head:end] = sorted(direct[head:end].tolist(), key=lambda i: text[i:i + depth])
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []

    def induce(suffixes: np.ndarray) -> None:
        """Put the larger predecessors of sorted suffixes next in their buckets."""
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            first = data[before]
            before = before[np.argsort(first, kind="stable")]
            counts = np.bincount(first, minlength=256)
            at = 0
            for byte in np.flatnonzero(counts):
                buckets[byte].append(before[at:at + counts[byte]])
                at += counts[byte]

    induce(np.array([size]))
    for byte in range(256):
        at = 0
        while at < len(buckets[byte]):  # a bucket grows while it is scanned when its byte repeats
            induce(buckets[byte][at])
            at += 1
        ordered.extend(buckets[byte])
        own = direct[heads[byte]:heads[byte + 1]]
        induce(own)
        ordered.append(own)
    return np.concatenate(ordered)


def common_prefixes(text: bytes, order: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, counted in eights up to ``depth``."""
    words = np.ndarray((len(text) + 1,), "<u8", text + bytes(depth + 8), strides=(1,))
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        alive = alive[words[np.minimum(order[alive] + offset, len(text))] == words[np.minimum(order[alive - 1] + offset, len(text))]]
        shared[alive] = offset + 8
    return shared


def without_periods(data: bytes) -> np.ndarray:
    """Places of ``data`` that are left when long runs of one repeated unit lose most of their units.

    Each window that starts at a place left out equals one a unit further on,
    and no other window changes, so the rest shows the same repeats.
    """
    left, room = np.frombuffer(data, np.uint8), 3 * WINDOW
    places = np.arange(len(left))
    for unit in range(1, _SPAN + 1):
        if len(left) <= 2 * room:
            break
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (left[unit:] == left[:-unit]).view(np.int8), [0]))))
        keep = np.ones(len(left), bool)
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start > room + unit:
                keep[start + WINDOW:start + WINDOW + (end - start - room) // unit * unit] = False
        left, places = left[keep], places[keep]
    return places


def repeated_windows(bodies: list[bytes]) -> list[np.ndarray]:
    """For each segment which of its windows occur twice or more in ``bodies``."""
    if any(len(b) > 6 * WINDOW for b in bodies):
        places = [without_periods(b) for b in bodies]
        found = _sorted_repeats([np.frombuffer(b, np.uint8)[at].tobytes() for b, at in zip(bodies, places)])
        marked = [np.ones(len(b) - WINDOW + 1, bool) for b in bodies]
        for mask, at, own in zip(marked, places, found):
            mask[at[:len(own)]] = own
        return marked
    return _sorted_repeats(bodies)


def _sorted_repeats(bodies: list[bytes]) -> list[np.ndarray]:
    text = b"".join(bodies)
    ends = np.cumsum([len(b) for b in bodies])
    usable = np.ones(len(text), bool)
    for end in ends:
        usable[end - WINDOW + 1:end] = False  # a window must end in its own segment
    order = suffix_order(text)
    order = order[usable[order]]
    same = common_prefixes(text, order) >= WINDOW
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) - 1]] = True
    return [repeated[end - len(b):end - WINDOW + 1] for end, b in zip(ends, bodies, strict=True)]


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges covered by the marked windows of a segment."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return [{"start": int(a), "end": int(b) - 1 + WINDOW} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_SEGMENT = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                      ("key", pa.int64()), ("body", pa.int64()), ("looped", pa.bool_())])
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.schema([("key", pa.int64()), ("body", pa.int64()), ("runs", _RUNS)])


def _identified(docs: DataFrame) -> DataFrame:
    """Documents named by id and text hash, so that repeated or missing ids do no harm."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("mark"))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns, rows = [], 0
        for doc_id, text, mark in zip(*batch.columns, strict=True):
            found = segments(text.as_py().encode())
            size = len(found[0])
            if size:
                columns.append((np.full(size, -1 if doc_id.as_py() is None else doc_id.as_py()), np.full(size, mark.as_py()), *found))
                rows += size
            if rows > 50_000:
                yield _batch(columns)
                columns, rows = [], 0
        if columns:
            yield _batch(columns)


def _batch(columns: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*columns), _SEGMENT)], schema=_SEGMENT)


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the segments of a partition in blocks that hold whole keys."""
    keys, hashes, bodies, size = [], [], [], 0

    def finish() -> pa.RecordBatch:
        marked = [_runs(m) for m in repeated_windows(bodies)]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(hashes, pa.int64()), pa.array(marked, _RUNS)],
                                          schema=_FOUND)

    for batch in batches:
        for key, body, data in zip(*batch.columns, strict=True):
            if size > _BLOCK_BYTES and key.as_py() != keys[-1]:
                yield finish()
                keys, hashes, bodies, size = [], [], [], 0
            keys.append(key.as_py())
            hashes.append(body.as_py())
            bodies.append(data.as_py())
            size += len(bodies[-1])
    if bodies:
        yield finish()


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of a segment, named by a digest of its bytes."""
    for batch in batches:
        for key, body, data in zip(*batch.columns, strict=True):
            text = data.as_py()
            digests = [hashlib.blake2b(text[i:i + WINDOW], digest_size=16).digest() for i in range(len(text) - WINDOW + 1)]
            yield pa.RecordBatch.from_pydict({"key": [key.as_py()] * len(digests), "body": [body.as_py()] * len(digests),
                                              "at": pa.array(range(len(digests)), pa.int32()), "window": digests})


def _bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, body, data``: the bytes of the named segments, cut out of their documents."""
    lists = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("key", "body", "start", "windows")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(*batch.columns, strict=True):
                data, cuts = text.as_py().encode(), cuts.as_py()
                yield pa.RecordBatch.from_pydict({
                    "key": [c["key"] for c in cuts], "body": [c["body"] for c in cuts],
                    "data": [data[c["start"]:c["start"] + c["windows"] - 1 + WINDOW] for c in cuts]})

    named = _identified(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    return named.join(lists, ["doc_id", "mark"]).select("text", "cuts").mapInArrow(cut, "key long, body long, data binary").dropDuplicates(
        ["key", "body"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, spans``: byte ranges of each document covered by strings that also start elsewhere.

    ``mark`` is the hash of the text; a missing ``doc_id`` is -1 here.
    """
    found = _identified(docs).mapInArrow(
        _split, "doc_id long, mark long, start int, windows int, key long, body long, looped boolean")
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("looped").alias("loops")).where("n > 1 OR loops")
    occurrences = materialize(found.join(shared.select("key"), "key"))
    distinct = occurrences.groupBy("key", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.max("looped").alias("looped"),
        F.min(F.struct("doc_id", "mark", "start", "windows")).alias("first"))
    mixed = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("looped").alias("loops")).where("kinds > 1 OR loops")
    wanted = distinct.join(mixed, "key").select("key", "body", "first.*", "kinds")
    crowded = F.col("kinds") > _CROWDED
    sortable = _bodies(docs, wanted.where(~crowded)).repartition("key").sortWithinPartitions("key").mapInArrow(
        _sort_blocks, "key long, body long, runs array<struct<start:int,end:int>>")
    windows = _bodies(docs, wanted.where(crowded)).mapInArrow(_each_window, "key long, body long, at int, window binary")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = windows.join(twice, "window").groupBy("key", "body").agg(
        F.collect_list(F.expr(f"struct(at AS start, at + {WINDOW} AS end)")).alias("runs"))
    partial = sortable.unionByName(counted) if mixed.where(crowded).limit(1).count() else sortable
    whole = F.expr(f"array(struct(0 AS start, windows - 1 + {WINDOW} AS end))")
    runs = distinct.select("key", "body", "copies").join(partial, ["key", "body"], "left")
    return occurrences.join(runs, ["key", "body"]).select(
        "doc_id", "mark", "start", F.when(F.col("copies") > 1, whole).otherwise(F.col("runs")).alias("runs")).where(
        F.size("runs") > 0).select("doc_id", "mark", F.expr(
            "transform(runs, r -> struct(r.start + start AS start, r.end + start AS end))").alias("runs")).groupBy(
        "doc_id", "mark").agg(F.flatten(F.collect_list("runs")).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they overlap or touch."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def _without(text: Column | str, spans: Column | str, whole_characters: bool = False) -> Column:
    """Struct of the bytes left after removing ``spans``, the bytes removed and the number of ranges.

    ``whole_characters`` also takes what is left of characters cut in two.
    """

    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for text, own in zip(texts, ranges, strict=True):
                data, at, kept = (text or "").encode(), 0, []
                spans = merged([(s["start"], s["end"]) for s in own] if own is not None else [])
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                left = b"".join(kept)
                if whole_characters and spans:
                    left = left.decode("utf-8", "ignore").encode()
                rows.append((left, sum(e - s for s, e in spans), len(spans)))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return F.pandas_udf(remove, "kept binary, n_removed long, n_spans long")(text, spans)


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add ``repeats`` (``kept`` bytes, ``n_removed``, ``n_spans``) to every row of ``docs``.

    Each byte inside a 200-byte string that starts at least twice in the
    corpus goes, every copy included; repeated rows count as copies.  Texts
    are judged as UTF-8 and as they came; null counts as empty.
    """
    spans = repeated_spans(docs).select(F.col("doc_id").alias("__doc"), F.col("mark").alias("__mark"), F.col("spans").alias("__spans"))
    own = [F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)) == F.col("__doc"),
           F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__mark")]
    return docs.join(spans, own, "left").select(*[docs[c] for c in docs.columns], 
                                              _without(docs["text"], F.col("__spans"), whole_characters).alias("repeats"))


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings taken out of ``text``; ``n_chars`` follows if present.

    A character cut through by a removed range goes as a whole.  Documents
    left without text are dropped.
    """
    cleaned = without_repeats(docs, whole_characters=True)
    text = F.col("repeats.kept").cast("string")
    columns = [text.alias("text") if c == "text" else F.char_length(text).cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else F.col(c) for c in docs.columns]
    return cleaned.select(*columns).where(F.length(F.trim("text")) > 0)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "repeats.n_removed",
        "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
