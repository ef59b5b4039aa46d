"""The skew-safe ordered scan against plain key-partitioned windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinfold.operators.sequences import scan_within_key


def test_scan_matches_windows_with_a_hot_key(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        key = 0 if rng.random() < 0.5 else rng.choice([None, *range(1, 40)])
        rows.append((key, rng.randrange(100), i, rng.choice([None, rng.randrange(1000)]), rng.random() < 0.6))
    df = spark.createDataFrame(rows, "k long, t long, id long, v long, flag boolean")
    split = scan_within_key(df, "k", ["t", "id"], lag=["v", "t"], lead=["v"], running=F.col("flag"),
                            later_min="v", partitions=13, hot_key_rows=100)
    plain = scan_within_key(df, "k", ["t", "id"], lag=["v", "t"], lead=["v"], running=F.col("flag"),
                            later_min="v")
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select(
        "*", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"), F.lead("v").over(w).alias("next_v"),
        F.lag("id").over(w).isNotNull().alias("has_prev"), F.lead("id").over(w).isNotNull().alias("has_next"),
        F.sum(F.col("flag").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running"),
        F.min("v").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("later_min"))
    cols = ["id", "prev_v", "prev_t", "next_v", "has_prev", "has_next", "running", "later_min"]
    expected = sorted(tuple(r) for r in exp.select(cols).collect())
    assert sorted(tuple(r) for r in split.select(cols).collect()) == expected
    assert sorted(tuple(r) for r in plain.select(cols).collect()) == expected
    # The hot key really is split over several partitions.
    ordered = df.repartitionByRange(13, "k", "t", "id")
    assert ordered.where(F.col("k") == 0).select(F.spark_partition_id()).distinct().count() > 3


def test_the_later_minimum_reads_the_rows_of_a_key_once(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id AS t", "id AS v")
    for most in (1000, 10):
        plan = scan_within_key(df, "k", ["t"], later_min="v", partitions=4, hot_key_rows=most).select("t", "later_min")._jdf.queryExecution().toString()
        local = [line for line in plan.splitlines() if "Window" in line and "min(v" in line]
        assert local and not any("RowFrame, 1, unboundedfollowing" in line for line in local)
