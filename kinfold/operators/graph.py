"""Connected components of large graphs with DataFrame joins and aggregations.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
couple of ``min`` aggregations (pre-aggregated map-side) and joins, so a node
with millions of neighbours never has its neighbourhood collected in one
task.  After convergence every component is a star around its least node.
Each round's edges are checkpointed to the session's checkpoint folder, which
cuts the lineage and lets lost executors recover from the last round.

Nodes may be of any orderable type (numbers, strings, structs), so several
kinds of node can share one graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.session import materialize, work_dir

MAX_ROUNDS = 200


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("a"), F.least("u", "m").alias("m"))
    # Every edge (a, b) with a < b is re-attached to the least node around a.
    return edges.join(lowest, "a").select(F.col("m").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
    spokes = edges.join(lowest, "b").where(F.col("a") != F.col("m")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    centre = lowest.select(F.col("m").alias("a"), "b")
    return spokes.unionByName(centre).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the least node of its component.

    Edges are undirected; a self-loop adds an isolated node.
    """
    work_dir(edges.sparkSession)  # make sure checkpoints have a shared folder
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    current = materialize(_canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))))
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)))
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")


def account_components(relations: DataFrame) -> DataFrame:
    """Groups of accounts connected through shared parties.

    Only parties related to two or more accounts can join accounts, so the
    graph solved is the much smaller one of accounts linked to the least
    account of each such party (star edges, linear in relation rows); every
    other account is its own component.  Returns ``account_id, component_id``
    (the least account id of the component) and the distinct account and
    party counts of the component.
    """
    links = relations.where(F.col("account_id").isNotNull() & F.col("party_id").isNotNull()).select(
        "account_id", "party_id").distinct()
    hubs = links.groupBy("party_id").agg(F.min("account_id").alias("hub"), F.count(F.lit(1)).alias("accounts"))
    shared = links.join(hubs.where(F.col("accounts") >= 2), "party_id").where(F.col("account_id") != F.col("hub"))
    labels = connected_components(shared.select(F.col("hub").alias("src"), F.col("account_id").alias("dst")),
                                  "src", "dst")
    accounts = links.select("account_id").distinct()
    comp = accounts.join(labels.select(F.col("node").alias("account_id"), "component"), "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("component_id"))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_accounts"))
    parties = links.join(comp, "account_id").groupBy("component_id").agg(
        F.count_distinct("party_id").alias("component_parties"))
    return comp.join(sizes, "component_id").join(parties, "component_id").select(
        "account_id", "component_id", "component_accounts", "component_parties")
