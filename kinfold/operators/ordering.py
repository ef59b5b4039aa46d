"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort keys and sorted within
partitions; each row's position is its partition's offset (a running total
over one count per partition, a table with as many rows as partitions) plus
its index inside the partition.  The numbered rows are checkpointed once, so
the counts and the positions come from the same materialization even when
the input is nondeterministic or the range bounds would be sampled anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.session import materialize, work_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``name`` column in the order of ``order``.

    Rows that tie on ``order`` get consecutive positions in arbitrary order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = ordered.withColumn("__id", F.monotonically_increasing_id())
    ids = ids.withColumn("__part", F.shiftright("__id", _PARTITION_SHIFT)).withColumn(
        "__index", F.col("__id") - F.shiftleft("__part", _PARTITION_SHIFT))
    work_dir(df.sparkSession)
    ids = materialize(ids)
    counts = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ids.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + F.col("__index") + F.lit(1))
        .drop("__id", "__part", "__index", "__offset")
    )
