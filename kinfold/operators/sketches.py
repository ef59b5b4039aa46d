"""Approximate and top-k summaries that stay cheap on the full relation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, counted: dict[str, str]) -> DataFrame:
    """Exact rows and approximate distinct counts per value of ``group`` (null its own group)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.approx_count_distinct(col, rsd=DISTINCT_RSD).alias(name) for name, col in counted.items()],
    )


def fanout_quantiles(df: DataFrame, key: str, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Rows per non-null key: exact key count and maximum, approximate quantiles."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", list(probabilities), QUANTILE_ACCURACY)
    names = [f"p{round(p * 100)}" for p in probabilities]
    return per_key.agg(F.count(F.lit(1)).alias("accounts"), F.max("n").alias("max_relations"), q.alias("q")).select(
        "accounts", "max_relations", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def top_keys(df: DataFrame, key: str, distinct_of: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with most rows (ties by key), with distinct ``distinct_of`` values each."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("relations"), F.count_distinct(distinct_of).alias("parties"))
    top = counts.orderBy(F.desc("relations"), F.asc(key)).limit(k)
    # At most k rows remain, so an unpartitioned window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc("relations"), F.asc(key)))
    return top.select(rank.alias("rank"), key, "relations", "parties")
