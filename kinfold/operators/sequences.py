"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A window partitioned by the key puts all of a key's rows in one task.  Here
the rows are instead range-partitioned on (key, order), so a hot key is split
over many partitions by its order columns.  Each partition computes its
part of the scan locally (a window per partition and key, which is bounded
by the partition size); only keys that cross a partition boundary need
corrections, and those keys are at most two per partition, so their
per-partition summaries form a table with at most a few rows per partition
that is broadcast back.

Supported per row, in (key, order) order:

- ``prev_<c>`` / ``next_<c>``: the previous / next row's value within the key;
- ``has_prev`` / ``has_next``: whether such a row exists;
- ``running``: how many rows up to and including this one satisfy a predicate;
- ``later_min``: the minimum of a column over the strictly later rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.session import materialize, work_dir

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33

# A key with at most this many rows is scanned by one task with a plain window.
HOT_KEY_ROWS = 1_000_000


def largest_key_rows(df: DataFrame, key: str) -> int:
    """Rows of the most frequent key (one partially pre-aggregated count per key)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0


def scan_within_key(df: DataFrame, key: str, order: Sequence[str], lag: Sequence[str] = (),
                    lead: Sequence[str] = (), running: Column | None = None, later_min: str | None = None,
                    partitions: int | None = None, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add neighbour values, a running count and a later minimum within ``key`` in ``order``.

    Rows with a null key form one group.  ``order`` should make rows of a
    key unique (ties are broken arbitrarily but consistently).  When no key
    has more than ``hot_key_rows`` rows a plain window per key is used;
    otherwise keys are split over partitions as described above.
    """
    if largest_key_rows(df, key) <= hot_key_rows:
        return _window_scan(df, key, order, lag, lead, running, later_min)
    return _split_scan(df, key, order, lag, lead, running, later_min, partitions)


def _window_scan(df: DataFrame, key: str, order: Sequence[str], lag: Sequence[str], lead: Sequence[str],
                 running: Column | None, later_min: str | None) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # Later rows come first here: a frame that only grows is read once, one that shrinks is read anew for every row.
    backwards = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    flag = (running if running is not None else F.lit(False)).cast("int")
    rn = F.row_number().over(w)
    return df.select(
        *df.columns,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in lag],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in lead],
        (rn > 1).alias("has_prev"),
        (rn < F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias(
            "has_next"),
        F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long").alias("running"),
        *([F.min(later_min).over(backwards).alias("later_min")] if later_min else []),
    )


def _split_scan(df: DataFrame, key: str, order: Sequence[str], lag: Sequence[str], lead: Sequence[str],
                running: Column | None, later_min: str | None, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    base = df.withColumn("__flag", (running if running is not None else F.lit(False)).cast("int"))
    ordered = base.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    ids = ordered.withColumn("__id", F.monotonically_increasing_id())
    ids = ids.withColumn("__part", F.shiftright("__id", _SHIFT)).withColumn(
        "__idx", F.col("__id") - F.shiftleft("__part", _SHIFT)).drop("__id")
    work_dir(spark)
    ids = materialize(ids)  # one materialization for the local scan and the boundary summaries

    group = Window.partitionBy("__part", key).orderBy("__idx")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    backwards = Window.partitionBy("__part", key).orderBy(F.col("__idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ids.select(
        "*",
        F.row_number().over(group).alias("__rn"),
        F.count(F.lit(1)).over(whole).alias("__cnt"),
        F.sum("__flag").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__run"),
        *[F.lag(c).over(group).alias(f"__lag_{c}") for c in lag],
        *[F.lead(c).over(group).alias(f"__lead_{c}") for c in lead],
        *([F.min(later_min).over(backwards).alias("__later")]
          if later_min else []),
    )

    # Keys that can cross a partition boundary: the first and last key of every partition.
    ends = ids.groupBy("__part").agg(F.min_by(key, "__idx").alias("first"), F.max_by(key, "__idx").alias("last"))
    edge_keys = ends.select(F.col("first").alias("__k")).unionByName(ends.select(F.col("last").alias("__k"))).distinct()
    edges = local.join(F.broadcast(edge_keys), F.col(key).eqNullSafe(F.col("__k")), "left_semi")
    per_part = edges.groupBy("__part", key).agg(
        F.min_by(F.struct(*[F.col(c) for c in lead] or [F.lit(None)]), "__idx").alias("__first"),
        F.max_by(F.struct(*[F.col(c) for c in lag] or [F.lit(None)]), "__idx").alias("__last"),
        F.sum("__flag").alias("__flags"),
        (F.min(later_min) if later_min else F.lit(None)).alias("__min"),
    )
    across = Window.partitionBy(key).orderBy("__part")
    fixes = per_part.select(
        F.col("__part").alias("__fpart"), F.col(key).alias("__fkey"),
        F.lag("__last").over(across).alias("__prev_last"),
        F.lead("__first").over(across).alias("__next_first"),
        F.coalesce(F.sum("__flags").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__run_before"),
        F.min("__min").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("__min_after"),
    )
    # At most a few rows per partition: bounded by the partition count, safe to broadcast.
    fixed = local.join(F.broadcast(fixes), (F.col("__part") == F.col("__fpart"))
                       & F.col(key).eqNullSafe(F.col("__fkey")), "left")
    first, last = F.col("__rn") == 1, F.col("__rn") == F.col("__cnt")
    out = fixed.select(
        *df.columns,
        *[F.when(first, F.col("__prev_last")[c]).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}") for c in lag],
        *[F.when(last, F.col("__next_first")[c]).otherwise(F.col(f"__lead_{c}")).alias(f"next_{c}") for c in lead],
        (~first | F.col("__prev_last").isNotNull()).alias("has_prev"),
        (~last | F.col("__next_first").isNotNull()).alias("has_next"),
        (F.col("__run") + F.coalesce("__run_before", F.lit(0))).cast("long").alias("running"),
        *([F.least("__later", "__min_after").alias("later_min")] if later_min else []),
    )
    return out
