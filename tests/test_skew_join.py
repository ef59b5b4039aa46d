"""The skew-aware join equals Spark's join for every join type."""

import random

import pytest

from kinfold.operators.nesting import JOIN_TYPES, join_tables, skew_join


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(8)
    left = [(rng.choice([0] * 30 + [1, 2, 3, None, 9]), i) for i in range(400)]  # key 0 hot on the left
    right = [(rng.choice([5] * 30 + [1, 2, 0, None, 7]), 1000 + i) for i in range(300)]  # key 5 hot on the right
    right += [(0, 5000), (0, 5001)]
    return (spark.createDataFrame(left, "lk long, lv long"), spark.createDataFrame(right, "rk long, rv long"))


@pytest.mark.parametrize("join_type", JOIN_TYPES)
def test_skew_join_matches_plain_join(sides, join_type):
    left, right = sides
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    got = sorted((tuple(r) for r in skew_join(left, right, "lk", "rk", join_type, hot_key_rows=50).collect()), key=key)
    exp = sorted((tuple(r) for r in join_tables(left, right, ["lk"], ["rk"], join_type).collect()), key=key)
    assert got == exp
    assert exp
