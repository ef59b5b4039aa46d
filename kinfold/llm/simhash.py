"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint takes the majority bit of the hashes of a text's word shingles,
so near copies differ in few bits.  Fingerprints are linked by exact tiled
comparison: numpy exclusive-or and bit counts over tiles of fingerprints,
leaving out the parts whose population counts differ by more than the radius
(such pairs cannot be within it).

Comparing every tile with every other would grow with the square of the
corpus.  Two fingerprints within ``radius`` bits agree completely in at least
one of ``radius + 1`` bit bands, so tiles hold fingerprints that agree in the
leading bits of one band; no pair within the radius is lost.  A band value
shared by very many fingerprints is cut into several tiles by population
count, and each task compares one pair of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.llm.tables import documents
from kinfold.operators.graph import connected_components
from kinfold.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE = 4096
_ROWS = 256  # rows compared at once: 256 x 4096 words of 8 bytes are 8 MB
_BITS = 64


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The unsigned fingerprint of one text.

    A-Z are lower-cased; words are runs of anything but space and the control
    characters tab to carriage return.  A text with fewer words than a
    shingle has one shingle, its whole word sequence; a text without words
    (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())],
                          np.uint64)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return fingerprints(text)


def link_forest(values: np.ndarray, radius: int) -> np.ndarray:
    """For each unsigned fingerprint the index of the representative of its group within ``values``.

    Fingerprints are in one group when a chain of pairs at most ``radius``
    bits apart connects them.  All pairs are compared except those whose
    population counts rule them out.
    """
    weight = np.bitwise_count(values)
    order = np.argsort(weight, kind="stable")
    ranked, weight = values[order], weight[order].astype(np.int64)
    label = np.arange(len(ranked))
    for at in range(0, len(ranked), _ROWS):
        rows = ranked[at:at + _ROWS]
        stop = int(np.searchsorted(weight, weight[min(at + _ROWS, len(ranked)) - 1] + radius, "right"))
        near = np.bitwise_count(rows[:, None] ^ ranked[None, at:stop]) <= radius
        for i in np.flatnonzero(near.sum(1) > 1):
            members = at + np.flatnonzero(near[i])
            labels = np.unique(label[members])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    group = np.empty(len(values), np.int64)
    group[order] = order[label]
    return group


def _banded(marks: DataFrame, radius: int, total: int, tile: int) -> DataFrame:
    """One row per fingerprint and band: the band and the leading bits that pick its tile."""
    bands = radius + 1
    width = _BITS // bands
    used = min(width, max(0, math.ceil(math.log2(max(1, total) / tile))))
    keys = [F.struct(F.lit(b).alias("band"),
                     F.expr(f"shiftrightunsigned(mark, {b * width + width - used}) & {(1 << used) - 1}L").alias("value"))
            for b in range(bands)]
    return marks.select("mark", F.explode(F.array(*keys)).alias("key")).select("mark", "key.*")


def near_links(marks: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``radius`` bits apart, directly or through others.

    ``marks`` has distinct 64-bit numbers in ``mark``.  A tile yields at most
    one link per fingerprint, never all pairs of a dense group.
    """
    marks = marks.select("mark").where("mark IS NOT NULL")
    keyed = _banded(marks, radius, marks.count(), tile).withColumn("ones", F.bit_count("mark"))
    full = F.sum("n").over(Window.partitionBy("band", "value"))
    sizes = keyed.groupBy("band", "value", "ones").agg(F.count(F.lit(1)).alias("n")).withColumn("rows", full)
    split = sizes.where(F.col("rows") > 2 * tile).groupBy("band", "value").agg(
        F.collect_list(F.struct("ones", F.ceil(F.col("n") / tile).cast("int").alias("tiles"))).alias("parts"))
    partners = f"""
        flatten(transform(filter(parts, p -> abs(p.ones - ones) <= {radius}),
                          p -> transform(sequence(0, p.tiles - 1), i -> p.ones * 1000000L + i)))"""
    own = "ones * 1000000L + pmod(xxhash64(mark), filter(parts, p -> p.ones = ones)[0].tiles)"
    placed = keyed.join(split, ["band", "value"], "left").selectExpr(
        "mark", "band", "value", f"IF(parts IS NULL, 0L, {own}) AS own",
        f"explode(IF(parts IS NULL, array(0L), {partners})) AS other")
    pairs = placed.selectExpr("mark", "band", "value", "least(own, other) AS low", "greatest(own, other) AS high")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["mark"].to_numpy(np.int64)
        first = link_forest(values.view(np.uint64), radius)
        linked = first != np.arange(len(values))
        return pd.DataFrame({"a": values[first[linked]], "b": values[linked]})

    return pairs.groupBy("band", "value", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, mark, component_id, component, text_hash`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``mark`` is the fingerprint and ``component`` that of the group; ``component_id`` the smallest ``doc_id``
    among the documents reachable through fingerprints at most ``radius``
    bits apart.  Null and wordless texts share fingerprint zero and are
    linked like any other.  Repeated rows are all returned.  A row without
    ``doc_id`` belongs to its group but never names it.
    """
    marked = materialize(docs.select("doc_id", simhash_column("text", shingle_words).alias("mark"),
                                     F.xxhash64("text").alias("text_hash")))
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    links = near_links(marks, radius)
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "mark")
    placed = marks.join(labels, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(named, "component").select("mark", "component_id", "component"), "mark").select(
        "doc_id", "mark", "component_id", "component", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay.  Different texts that share a ``doc_id`` are judged
    each by its own group; of full copies one stays.  Rows without ``doc_id``
    cannot be told apart by it and stay.
    """
    survivors = near_duplicate_groups(docs, shingle_words, radius).where("doc_id = component_id").groupBy(
        "component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.doc_id", F.col("first.text_hash").alias("__hash"))
    kept = docs.withColumn("__hash", F.xxhash64("text")).join(survivors, ["doc_id", "__hash"], "left_semi").dropDuplicates(
        ["doc_id", "__hash"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_simhashes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
