"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves.  In each group, in order, every ``FAN`` neighbouring digests
are hashed into one until a single subroot is left; the subroots, in the order of
their groups, are hashed into the root the same way.

Proofs come from pointer jumping.  A node above the leaves first holds the
siblings on the hop to its parent.  Repeated self-joins append the segments of
the node it points to and take over that node's pointer, which doubles the
distance each time until every node points to the root.  The leaves of one
run share their run's segments, so these are made once for ``FAN`` leaves.

Defined cases: a missing value differs from an empty one; a null group is a group and
comes first; rows that tie on the order are ordered by digest; repeated rows
are leaves of their own; an empty table gives an empty result; further columns
are kept by ``with_proofs`` and ignored by ``manifest_report``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.ordering import with_positions
from kinfold.session import materialize

FAN = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_FEW_GROUPS = 100_000  # up to this many groups, a table of some numbers for each is broadcast
_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: str) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the UTF-8 length, a colon and the value."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, hop: F.sha2(F.concat(hop["left"], digest, hop["right"]), 256))


def _levels(digests: int) -> int:
    """How often so many digests are hashed together until one is left."""
    levels = 0
    while digests > 1:
        digests, levels = -(-digests // FAN), levels + 1
    return levels


def _siblings(digests: Column, at: Column) -> Column:
    """The digests left and right of place ``at`` (from 0) in their run."""
    return F.array(F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                            F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "").alias("right")))


def _climb(nodes: DataFrame, levels: int, kind: str) -> tuple[DataFrame, DataFrame]:
    """Hash the nodes of every tree together, ``levels`` times at most, until one is left.

    ``nodes`` has ``tree``, ``width`` (how many nodes the tree has on this level),
    ``i`` (the node's place there), ``name`` and ``digest``.  Returns the tops in the same form, and
    ``name, up, segments`` for the hop from each lower node to its parent.
    """
    tops = nodes.where("width = 1")
    hops = nodes.limit(0).select("name", F.col("name").alias("up"), F.array().cast(_PROOF).alias("segments"))
    for level in range(levels):
        run = F.sort_array(F.collect_list(F.struct("i", "name", "digest"))).alias("run")
        name = F.concat_ws("/", F.lit(f"{kind}{level}"), "tree", "place")
        runs = materialize(nodes.where("width > 1").groupBy("tree", "width", F.floor(F.col("i") / FAN).alias("place")).agg(run).select(
            "tree", F.ceil(F.col("width") / FAN).alias("width"), F.col("place").alias("i"), name.alias("name"),
            F.sha2(F.array_join(F.col("run.digest"), ""), 256).alias("digest"), "run"))
        hops = hops.unionByName(runs.select("run", F.col("name").alias("up"), F.posexplode("run").alias("at", "node")).select(
            F.col("node.name").alias("name"), "up", _siblings(F.col("run.digest"), F.col("at")).alias("segments")))
        nodes = runs.drop("run")
        tops = tops.unionByName(nodes.where("width = 1"))
    return tops, hops


def _jump(hops: DataFrame, root: str, depth: int) -> DataFrame:
    """Lengthen every hop until it reaches ``root``, at most ``depth`` parents away."""
    distance = 1
    while distance < depth:
        onwards = hops.select(F.col("name").alias("stop"), F.col("up").alias("next"), F.col("segments").alias("more"))
        longer = hops.where(F.col("up") != root).join(onwards, F.col("up") == F.col("stop")).select(
            "name", F.col("next").alias("up"), F.concat("segments", "more").alias("segments"))
        hops = materialize(hops.where(F.col("up") == root).unionByName(longer))
        distance *= 2
    return hops


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row; ``leaf`` names the column of its digest.

    ``proof`` lists for each hop from the leaf to the root the siblings on both
    sides, joined.  The columns of ``rows`` must be of types that can be sorted.
    """
    placed = with_positions(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("grp"), F.col(leaf).alias("digest"),
                                        *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)]),
                            [F.col(c).asc_nulls_first() for c in ("grp", *[f"order{i}" for i in range(len(order))], "digest")], "at")
    trees = materialize(placed.groupBy("grp").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("leaves")))
    most, groups = trees.agg(F.max("leaves"), F.count(F.lit(1))).first()
    if not groups:
        return rows.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_PROOF).alias("proof")).limit(0)

    def small(per_group: DataFrame) -> DataFrame:
        return F.broadcast(per_group) if groups <= _FEW_GROUPS else per_group

    own = trees.select(F.col("grp").alias("own_grp"), "tree", "leaves")
    runs = materialize(placed.join(small(own), F.col("grp").eqNullSafe(F.col("own_grp"))).groupBy(
        "tree", "leaves", F.floor((F.col("at") - F.col("tree")) / FAN).alias("i")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("run")).withColumn(
        "name", F.concat_ws("/", F.lit("leaves"), "tree", "i")))
    hashed = F.when(F.col("leaves") == 1, F.col("run.digest")[0]).otherwise(F.sha2(F.array_join(F.col("run.digest"), ""), 256))
    nodes = runs.select("tree", F.ceil(F.col("leaves") / FAN).alias("width"), "i", "name", hashed.alias("digest"))
    inner, upper = max(0, _levels(most) - 1), _levels(groups)
    subroots, hops = _climb(nodes, inner, "inner")
    ranked = with_positions(subroots, [F.col("tree")], "rank").select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups).cast("long").alias("width"), (F.col("rank") - 1).alias("i"), "name", "digest")
    tops, upper_hops = _climb(ranked, upper, "upper")
    root = tops.first()
    paths = _jump(hops.unionByName(upper_hops), root["name"], inner + upper)
    tops_of = subroots.select(F.col("tree").alias("own_tree"), F.col("digest").alias("subroot"))
    found = runs.join(paths.select("name", "segments"), "name", "left").join(small(tops_of), F.col("tree") == F.col("own_tree"))
    first = F.when(F.col("leaves") > 1, _siblings(F.col("run.digest"), F.col("place"))).otherwise(F.array().cast(_PROOF))
    return found.select("*", F.posexplode("run").alias("place", "member")).select(
        "member.row.*", "subroot", F.lit(root["digest"]).alias("root"),
        F.concat(first, F.coalesce("segments", F.array().cast(_PROOF))).alias("proof"))


def manifest_report(docs: DataFrame, received_text: str) -> DataFrame:
    """Check received documents against the manifest of ``docs``.

    The column ``received_text`` holds the text as received.  The root is
    recomputed from each received document and its proof; it is ``verified``
    only if nothing changed.
    """
    received = [received_text if f == "text" else f for f in DOCUMENT_FIELDS]
    leaves = docs.select("doc_id", "lang", row_digest(*DOCUMENT_FIELDS).alias("leaf"), row_digest(*received).alias("received"))
    proofs = with_proofs(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda hop: F.concat(hop["left"], hop["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col("received"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
