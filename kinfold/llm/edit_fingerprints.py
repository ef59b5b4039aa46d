"""Document fingerprints that keep edit distance visible.

Randomised edit embedding: a pointer walks over the characters of a text and,
at each step, writes the character below it and stays or moves on as a shared
random table says for that step and character.  Two texts that differ by few
edits soon walk in step again, so their outputs differ in few places: edit
distance becomes Hamming distance.  Texts are cut at places their own
characters choose, so an inserted passage does not shift the rest, and all
pieces of a batch walk together in numpy.

The fingerprint samples the output: for each of 128 hash functions the least
hash over all runs of output symbols, kept to one byte.  The share of equal
bytes estimates the share of text in common.  Bands of whole least hashes,
mixed to 64-bit keys, find candidates; comparing fingerprints verifies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import documents
from kinfold.operators.graph import connected_components
from kinfold.session import materialize

SLOTS = 128
BAND_SLOTS = 3
LIKENESS = 0.5
_RUN = 32  # output symbols per hashed run; shorter where a piece begins, so that short texts have several
_LONGEST_PIECE = 2048
_CUT_ONE_IN = 256
_GROUP_CHARS = 2_000_000
_TILE = 4000  # nodes of a band that are compared with as many others at once
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _shared_randomness() -> tuple[np.ndarray, np.ndarray]:
    """The walk's moves per step and symbol, and one odd multiplier per slot; the same in every process."""
    random = np.random.Generator(np.random.PCG64(20240131))
    moves = random.integers(0, 2, (4096, 256), np.uint8).astype(np.int32)
    moves[:, 0] = 0  # the end of a piece is never left
    return moves, random.integers(0, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)


def _pieces(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols with a zero after every piece, where pieces start there, and whose they are."""
    mixed = codes.astype(np.uint64) * _GOLDEN
    symbols = ((mixed >> np.uint64(40)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    context = mixed.copy()
    for back in (1, 2, 3):
        context[back:] += mixed[:-back] * np.uint64(2 * back + 1)
    begins = np.zeros(len(codes), bool)
    begins[1:] = ((context * _GOLDEN) >> np.uint64(33))[:-1] % np.uint64(_CUT_ONE_IN) == 0
    begins[0] = True
    begins[1:] |= owner[1:] != owner[:-1]
    starts = np.flatnonzero(begins)
    offset = np.arange(len(codes)) - starts[np.cumsum(begins) - 1]
    starts = np.flatnonzero(offset % _LONGEST_PIECE == 0)
    number = np.zeros(len(codes), np.int64)
    number[starts] = 1
    flat = np.zeros(len(codes) + len(starts), np.uint8)
    flat[np.arange(len(codes)) + np.cumsum(number) - 1] = symbols
    return flat, starts + np.arange(len(starts)), owner[starts]


def _walk(flat: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs that the walks write, with their owners."""
    moves, _ = _shared_randomness()
    at, whose = starts.astype(np.int64), owner
    hashes, owners, step = [], [], 0
    while len(at):
        run = np.full(len(at), step + 1, np.uint64)
        for _ in range(min(_RUN, max(4, step // 2))):
            symbol = flat[at]
            run *= _GOLDEN
            run += symbol
            at += moves[step % len(moves)][symbol]
            step += 1
        hashes.append(run ^ (run >> np.uint64(29)))
        owners.append(whose)
        going = flat[at] != 0
        at, whose = at[going], whose[going]
    return np.concatenate(hashes), np.concatenate(owners)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` bytes per text; an empty text has only 255."""
    return sketches(texts)[0]


def sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and, per text, one 64-bit key for each band of ``BAND_SLOTS`` least hashes."""
    result = np.full((len(texts), SLOTS), 255, np.uint8)
    keys = np.zeros((len(texts), SLOTS // BAND_SLOTS), np.uint64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return result, keys.view(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    hashes, owners = _walk(*_pieces(codes, owner))
    order = np.argsort(owners, kind="stable")
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
    for slot, factor in enumerate(_shared_randomness()[1]):
        least = np.minimum.reduceat(hashes * factor, first)
        result[owners[first], slot] = (least * _GOLDEN) >> np.uint64(56)
        if (band := slot // BAND_SLOTS) < keys.shape[1]:
            mixed = (keys[owners[first], band] ^ least ^ np.uint64(slot)) * _GOLDEN
            keys[owners[first], band] = mixed ^ (mixed >> np.uint64(29))
    return result, keys.view(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common text of fingerprint rows, from 0 to 1."""
    equal = (a == b).mean(axis=-1)
    return np.maximum(0.0, (equal - 1 / 256) / (1 - 1 / 256))


def sketch_column(text: Column | str) -> Column:
    """Fingerprint (``mark``) and band keys (``keys``) of a text column; null counts as empty."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows: list[tuple[bytes, np.ndarray]] = []
            for group in _groups((t or "") for t in texts):
                rows.extend((mark.tobytes(), keys) for mark, keys in zip(*sketches(group), strict=True))
            yield pd.DataFrame(rows, columns=["mark", "keys"])

    return F.pandas_udf(compute, "mark binary, keys array<long>")(text)


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def verified_links(rows: Iterable[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links ``a, b, likeness`` between rows ``key, node, mark`` that come sorted by ``key``.

    The first row of a key represents it.  Rows unlike it are compared with
    the first of them, and so on until every row has a link or represents
    itself.  Only representatives are held from one batch to the next.
    """
    carried = None
    for batch in rows:
        batch = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        if batch.empty:
            continue
        keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
        marks = np.frombuffer(b"".join(batch["mark"]), np.uint8).reshape(-1, SLOTS)
        left, last = np.arange(len(keys)), []
        while len(left):
            first = np.concatenate(([True], keys[left[1:]] != keys[left[:-1]]))
            heads = left[first]
            head = heads[np.cumsum(first) - 1]
            if keys[heads[-1]] == keys[-1]:
                last.append(heads[-1])
            alike = likeness(marks[left], marks[head])
            linked = (alike >= least) & ~first
            yield pd.DataFrame({"a": nodes[head[linked]], "b": nodes[left[linked]], "likeness": alike[linked]})
            left = left[~first & ~linked]
        carried = batch.iloc[last]


def crossing_links(rows: Iterable[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """All links ``a, b, likeness`` between rows ``cell, component, node, mark`` of one cell and different components.

    Rows come sorted by ``cell``; a cell that goes on in the next batch waits for it.
    """
    def links(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        cells, components, nodes = (batch[c].to_numpy() for c in ("cell", "component", "node"))
        marks = np.frombuffer(b"".join(batch["mark"]), np.uint8).reshape(-1, SLOTS)
        for apart in range(1, len(cells)):
            a = np.flatnonzero(cells[apart:] == cells[:-apart])
            if not len(a):
                return
            a = a[components[a] != components[a + apart]]
            alike = likeness(marks[a], marks[a + apart])
            found = alike >= least
            if found.any():
                yield pd.DataFrame({"a": nodes[a[found]], "b": nodes[a[found] + apart], "likeness": alike[found]})

    waiting = None
    for batch in rows:
        if batch.empty:
            continue
        batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        whole = batch["cell"] != batch["cell"].iloc[-1]
        yield from links(batch[whole])
        waiting = batch[~whole]
    if waiting is not None:
        yield from links(waiting)


def band_cells(members: DataFrame) -> DataFrame:
    """``node, component, cell`` for ``key, node, component``: nodes of one key and different components share a cell.

    The nodes outside the largest component of a key are dealt over tiles and
    meet all others of the key; the largest component need not meet itself.
    """
    sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows")).groupBy("key").agg(
        F.max(F.struct("rows", "component")).alias("largest"), F.sum("rows").alias("rows"))
    dealt = members.join(sizes.select("key", "largest.component", F.ceil(F.col("largest.rows") / _TILE).alias("blocks"),
                                      F.ceil((F.col("rows") - F.col("largest.rows")) / _TILE).alias("tiles")).withColumnRenamed(
                                          "component", "main"), "key")
    # Tiles of the largest component have negative numbers.
    inside = F.col("component") == F.col("main")
    tiled = dealt.withColumn("tile", F.when(inside, -1 - F.pmod(F.xxhash64("node"), "blocks")).otherwise(F.pmod(F.xxhash64("node"), "tiles"))).withColumn(
        "other", F.explode(F.sequence(F.when(inside, 0).otherwise(-F.col("blocks")), F.col("tiles") - 1)))
    return tiled.select("node", "component", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"))


def _links_between_components(marks: DataFrame, banded: DataFrame, apart: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """The links between nodes that share a band but that ``links`` does not connect.

    ``banded`` holds the ``node, head, key`` of every shared band, ``apart`` those of them that are unlike their head.
    Only bands of several components are looked at.
    """
    labels = connected_components(links, "a", "b")

    def labelled(rows: DataFrame, node: str, component: str) -> DataFrame:
        return rows.join(labels.toDF(node, component), node, "left").withColumn(component, F.coalesce(component, node))

    mixed = labelled(labelled(apart, "node", "component"), "head", "other").where("component != other").select("key").distinct()
    shared = banded.join(mixed, "key", "left_semi")
    members = materialize(labelled(shared.select("key", "node").unionByName(shared.select("key", F.col("head").alias("node")).distinct()),
                                   "node", "component"), free_shuffles=True)
    placed = band_cells(members).join(marks.select("node", "mark"), "node").repartition("cell").sortWithinPartitions("cell").select(
        "cell", "component", "node", "mark")
    return placed.mapInPandas(lambda rows: crossing_links(rows, least), "a long, b long, likeness double")


def near_links(marks: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``a, b, likeness`` between the nodes of ``marks`` (``node, first_id, mark, keys``), ``a`` the representative.

    Each node is first compared once with every different node that heads one
    of its bands.  Only where that fails do fingerprints travel per band.  Last,
    nodes of one band that are not connected yet are all compared, so whatever is
    alike in a band is connected.
    """
    place = F.struct(F.col("first_id").isNull().alias("last"), "first_id", "node")
    every = marks.select("node", place.alias("place"), F.explode("keys").alias("key"))
    heads = every.groupBy("key").agg(F.min("place").alias("head"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    banded = materialize(every.join(heads.select("key", F.col("head.node").alias("head")), "key").where("node != head").select(
        "node", "head", "key"), free_shuffles=True)
    own = marks.select("node", "mark")

    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series(likeness(np.frombuffer(b"".join(a), np.uint8).reshape(-1, SLOTS),
                                     np.frombuffer(b"".join(b), np.uint8).reshape(-1, SLOTS)))

    compared = materialize(banded.select("node", "head").distinct().join(own, "node").join(own.toDF("head", "other"), "head").select(
        F.col("head").alias("a"), F.col("node").alias("b"), F.pandas_udf(verify, "double")("mark", "other").alias("likeness")), free_shuffles=True)
    unlike = compared.where(F.col("likeness") < least).select(F.col("a").alias("head"), F.col("b").alias("node"))
    apart = materialize(banded.join(unlike, ["node", "head"]), free_shuffles=True)
    placed = apart.select("node", "key").join(
        marks.select("node", "first_id", "mark"), "node").repartition("key").sortWithinPartitions(
        "key", F.col("first_id").asc_nulls_last(), "node").select("key", "node", "mark")
    further = placed.mapInPandas(lambda rows: verified_links(rows, least), "a long, b long, likeness double")
    links = materialize(compared.where(F.col("likeness") >= least).unionByName(further).dropDuplicates(["a", "b"]), free_shuffles=True)
    return materialize(links.unionByName(_links_between_components(marks, banded, apart, links, least).dropDuplicates(["a", "b"])), free_shuffles=True)


def distinct_marks(every: DataFrame) -> DataFrame:
    """One node for each different fingerprint of ``doc_id, mark, keys``, with its smallest ``doc_id``."""
    return every.groupBy(F.xxhash64("mark").alias("node")).agg(
        F.min("doc_id").alias("first_id"), F.first("mark").alias("mark"), F.first("keys").alias("keys"))


def near_copies(docs: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``doc_id, near_id, likeness``: documents linked to the first documents like them.

    Every document that shares a band is compared with the representatives of
    that band until one is like it, so a band shared by very many copies
    gives one link each, not all pairs.  Documents with equal fingerprints
    are linked to the first of them and compared with others through it.
    """
    every = materialize(docs.select("doc_id", sketch_column("text").alias("s")).select("doc_id", "s.*"))
    marks = materialize(distinct_marks(every))
    first = marks.select("node", "first_id")
    equal = every.select("doc_id", F.xxhash64("mark").alias("node")).join(first, "node").where("doc_id > first_id").select(
        "doc_id", F.col("first_id").alias("near_id"), F.lit(1.0).alias("likeness"))
    linked = near_links(marks, least).join(first.toDF("a", "near_id"), "a").join(first.toDF("b", "doc_id"), "b").where(
        "doc_id IS NOT NULL AND near_id IS NOT NULL")
    return equal.unionByName(linked.select("doc_id", "near_id", "likeness"))


def with_classes(every: DataFrame, least: float = LIKENESS) -> DataFrame:
    """Replace ``keys`` of rows with ``doc_id, mark, keys`` by ``class_id``: the smallest ``doc_id`` reachable through verified links."""
    marks = materialize(distinct_marks(every), free_shuffles=True)
    labels = connected_components(near_links(marks, least), "a", "b")
    placed = marks.select("node", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return every.drop("keys").withColumn("node", F.xxhash64("mark")).join(
        placed.join(named, "component").select("node", "class_id"), "node").drop("node")


def with_next_rows(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Range-partition ``doc_id, text`` so that each document's successor is the next row of its partition.

    Adds ``copy``: true for the one row per partition that repeats the first
    document of the next (of the first, after the last).  Partitions are
    sorted; only one text per partition is shipped twice.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text").withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    shares = [i / blocks for i in range(1, blocks)]
    bounds = np.unique(np.array(keyed.approxQuantile("key", shares, 1 / (8 * blocks)) if shares else [], np.float64))

    def block(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.float64), "right"), dtype="int32")

    placed = keyed.withColumn("block", F.pandas_udf(block, "int")("key"))
    heads = sorted(placed.groupBy("block").agg(F.min("key")).collect())  # one number per partition
    copies = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    if not copies:
        return placed.select("doc_id", "text", F.lit(False).alias("copy"))
    first = F.broadcast(spark.createDataFrame(copies, "key long, target int"))
    repeated = keyed.join(first, "key").select("doc_id", "text", "key", F.col("target").alias("block"), F.lit(True).alias("copy"))
    both = placed.select("doc_id", "text", "key", "block", F.lit(False).alias("copy")).unionByName(repeated)
    return both.repartitionById(blocks, F.col("block")).sortWithinPartitions("copy", "key").select("doc_id", "text", "copy")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_ROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("mark", pa.binary()),
                  ("edited_mark", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                  ("keys", pa.list_(pa.int64()))])


def compare_with_edits(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    """Fingerprint all but the last row, each against its edited text and the row after it."""
    ids, texts = zip(*rows, strict=True)
    changed = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    (marks, keys), other = sketches(list(texts)), fingerprints(changed)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).digest() for t in changed]),
        pa.array([m.tobytes() for m in marks[:-1]]), pa.array([m.tobytes() for m in other]),
        pa.array(likeness(marks[:-1], other)), pa.array(likeness(marks[:-1], marks[1:])),
        pa.array(list(keys[:-1]), pa.list_(pa.int64()))], schema=_ROW)


def document_edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version of it, with their likeness.

    The replacement comes from the next document by ``doc_id``; after the
    last comes the first.  ``class_id`` is the first document of the verified
    near copies that a document belongs to, itself if it has none.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text, copy in zip(*batch.columns, strict=True):
                rows.append((doc_id.as_py(), text.as_py() or ""))
                size += len(rows[-1][1])
                if copy.as_py():
                    yield compare_with_edits(rows)
                    return  # further copies repeat the same id
                if size >= _GROUP_CHARS and len(rows) > 1:
                    yield compare_with_edits(rows)
                    rows, size = rows[-1:], len(rows[-1][1])

    compared = materialize(with_next_rows(documents(spark, folder)).mapInArrow(
        compute, "doc_id long, n_chars long, edited_sha256 binary, mark binary, edited_mark binary, "
                 "near_edited double, near_next double, keys array<long>"), free_shuffles=True)

    def text(name: str) -> Column:
        return F.lower(F.hex(name))

    return with_classes(compared).select(
        "doc_id", "n_chars", text("edited_sha256").alias("edited_sha256"), text("mark").alias("fingerprint"),
        text("edited_mark").alias("edited_fingerprint"), "near_edited", "near_next", "class_id")
