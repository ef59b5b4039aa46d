"""Join and nesting operators: fold child rows into one ordered JSON array per parent.

A first pass measures the arrays.  A parent whose array would exceed the byte
limit gets several arrays: its elements are numbered in order by range
partitioning, so no task ever collects a hot parent's elements, and none is left
out.  Joins treat each of these parts as a key of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.ordering import with_positions
from kinfold.session import materialize

# An array over the limit continues in parts of this many UTF-8 bytes, which tasks can hold and convert several times over.
PART_BYTES = 10_000_000

# An encoded column's name, or a function that encodes an element from its columns, given as a struct or by name.
Element = str | Callable[[Column | Mapping[str, Column]], Column]

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")

_SPARK_JOIN = {
    "inner": "inner", "left": "left", "right": "right", "full": "full",
    "semi": "left_semi", "anti": "left_anti",
}


def join_tables(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                right_keys: Sequence[str], join_type: str) -> DataFrame:
    """Equi-join ``left`` and ``right`` on pairwise equal keys; nulls never match.

    ``join_type`` is one of inner, left, right, full, semi, anti.  Columns of
    both sides are kept under their own names, so callers should alias or
    prefix clashing names first.  Spark picks the physical join (broadcast
    only below its size threshold, else sort-merge with AQE skew splitting).
    """
    if join_type not in _SPARK_JOIN:
        raise ValueError(f"unknown join type {join_type!r}; expected one of {JOIN_TYPES}")
    cond = None
    for lk, rk in zip(left_keys, right_keys, strict=True):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return left.join(right, cond, _SPARK_JOIN[join_type])


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column of ``df`` to ``prefix + name``."""
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def attach_children(parents: DataFrame, children: DataFrame, key: str,
                    drop_child_columns: Sequence[str] = ()) -> DataFrame:
    """Left-join child columns to parent rows on ``key``, keeping parents without children.

    The child's copy of ``key`` and ``drop_child_columns`` are dropped; parent
    columns win.  Several matching children repeat the parent row.
    """
    kept = [c for c in children.columns if c != key and c not in drop_child_columns]
    right = children.select(F.col(key).alias("__child_key"), *kept)
    joined = parents.join(right, parents[key] == right["__child_key"], "left")
    return joined.drop("__child_key")


def attach_arrays(parents: DataFrame, nested: DataFrame, key: str) -> DataFrame:
    """``attach_children`` for arrays of ``nest_children``, whose parts are joined one by one.

    The parts of a long array so stay in the tasks that made them.
    """
    last = nested.where("part > 0").groupBy(F.col(key).alias("__long_key")).agg(F.max("part").alias("__last"))
    no_part = F.lit(0).cast("long")
    # Few parents have arrays over the limit, so their list is small.
    places = parents.join(F.broadcast(last), parents[key] == last["__long_key"], "left").select(
        *[parents[c] for c in parents.columns], F.explode(F.sequence(no_part, F.coalesce("__last", no_part))).alias("__place"))
    right = nested.select(F.col(key).alias("__child_key"), *[c for c in nested.columns if c != key])
    joined = places.join(right, (places[key] == right["__child_key"]) & (places["__place"] == right["part"]), "left")
    return joined.drop("__child_key", "__place")


def nest_children(children: DataFrame, key: str, element: Element, sort_columns: Sequence[str],
                  max_bytes: int, kept: Sequence[str] = ()) -> DataFrame:
    """Collect each parent's child elements into one ordered JSON array.

    ``children`` has the parent ``key``, the columns to order by, those ``kept`` and
    the encoded ``element``.  A function in place of its name encodes an element from the other
    columns; this is then done after the shuffle, which moves no text.  Elements are sorted
    ascending by ``sort_columns`` (nulls first), then by their text or the columns ``kept``; copies
    are kept.  Children with a null key are dropped.

    Returns ``key, child_count, array_bytes, part, array_json``: one row with
    part 0 per parent, or several, numbered from 0 in element order, when the
    array exceeds ``max_bytes`` UTF-8 bytes.  ``child_count`` and
    ``array_bytes`` always describe the whole array.
    """
    nested = collect_children(children, key, element, sort_columns, max_bytes, kept).withColumn(
        "array_json", array_text(F.col("elements"), element))
    return nested.select(
        key, F.coalesce("whole.child_count", F.size("elements").cast("long")).alias("child_count"),
        F.coalesce("whole.array_bytes", F.octet_length("array_json").cast("long")).alias("array_bytes"), "part", "array_json")


def nest_elements(children: DataFrame, key: str, element: Element, sort_columns: Sequence[str],
                  max_bytes: int, kept: Sequence[str] = ()) -> DataFrame:
    """``nest_children`` with ``elements``, an array of structs, in place of ``array_json``.

    ``array_text`` encodes them; done after a join, no text is sorted for it.
    """
    nested = collect_children(children, key, element, sort_columns, max_bytes, kept)
    return nested.select(
        key, F.coalesce("whole.child_count", F.size("elements").cast("long")).alias("child_count"),
        F.coalesce("whole.array_bytes", F.octet_length(array_text(F.col("elements"), element)).cast("long")).alias("array_bytes"), "part", "elements")


def array_text(elements: Column, element: Element) -> Column:
    """The JSON array of ``elements``, each encoded already or by a function."""
    return F.concat(F.lit("["), F.array_join(F.transform(elements, lambda e: e[element] if isinstance(element, str) else element(e)), ","), F.lit("]"))


def ordered_elements(columns: Sequence[str]) -> Column:
    """Aggregate: the elements of a group as an array of structs, in the order of ``columns``."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def collect_children(children: DataFrame, key: str, element: Element, sort_columns: Sequence[str],
                     max_bytes: int, kept: Sequence[str] = ()) -> DataFrame:
    """``key, part, elements, whole`` for ``nest_children``: ``elements`` is an array of structs, not yet text.

    ``whole`` has the count and bytes of an array in several parts, else it is null.
    """
    columns = [*sort_columns, *([element] if isinstance(element, str) else []), *kept]
    elements = children.where(F.col(key).isNotNull()).select(key, *columns)
    size = F.octet_length(F.col(element) if isinstance(element, str) else element({c: F.col(c) for c in columns})).cast("long")
    sized = elements.select(key, size.alias("__size")).groupBy(key).agg(
        F.count(F.lit(1)).alias("child_count"), (F.sum("__size") + F.count(F.lit(1)) + F.lit(1)).alias("array_bytes"),
        F.greatest(F.lit(1), F.floor((F.lit(min(max_bytes, PART_BYTES)) - 2) / (F.max("__size") + 1))).alias("__per_part"))
    large = materialize(sized.where(F.col("array_bytes") > F.lit(max_bytes)))
    ordered = ordered_elements(columns).alias("elements")
    whole = F.struct("child_count", "array_bytes").alias("whole")
    if large.isEmpty():
        none = F.lit(None).cast("struct<child_count: long, array_bytes: long>").alias("whole")
        return elements.groupBy(key).agg(ordered).select(key, F.lit(0).cast("long").alias("part"), "elements", none)
    long_arrays = F.broadcast(large.select(key, "__per_part"))
    numbered = with_positions(elements.join(long_arrays, key), [F.col(c) for c in (key, *columns)], "__at")
    first = numbered.groupBy(key).agg(F.min("__at").alias("__first"))
    parts = numbered.join(F.broadcast(first), key).withColumn("part", F.floor((F.col("__at") - F.col("__first")) / F.col("__per_part")))
    short = elements.join(long_arrays, key, "left_anti").withColumn("part", F.lit(0).cast("long"))
    collected = short.unionByName(parts.select(short.columns)).groupBy(key, "part").agg(ordered)
    sizes = large.select(F.col(key).alias("__key"), whole)
    return collected.join(F.broadcast(sizes), F.col(key) == F.col("__key"), "left").select(key, "part", "elements", "whole")


# --- equi-joins that stay balanced when a key is hot ------------------------------------------------

# A key with more rows than this on one side is joined separately, salted.
HOT_JOIN_KEY_ROWS = 1_000_000
# At most this many hot keys are handled explicitly (there are at most rows / threshold).
MAX_HOT_KEYS = 10_000


def _hot_keys(df: DataFrame, key: str, threshold: int) -> dict:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > threshold)
    rows = counts.limit(MAX_HOT_KEYS + 1).collect()
    return {} if len(rows) > MAX_HOT_KEYS else {r[key]: r["n"] for r in rows}


def _null_columns(df: DataFrame) -> list:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def hot_keys(df: DataFrame, key: str, hot_key_rows: int = HOT_JOIN_KEY_ROWS) -> dict:
    """Keys with more than ``hot_key_rows`` rows and their counts (empty when there are too many to list)."""
    return _hot_keys(df, key, hot_key_rows)


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, join_type: str,
              hot_key_rows: int = HOT_JOIN_KEY_ROWS, hot_left: dict | None = None,
              hot_right: dict | None = None) -> DataFrame:
    """``join_tables`` on one key column, exact for every join type, with hot keys split across tasks.

    Keys with more than ``hot_key_rows`` rows on a side are found with one
    pre-aggregated count.  Other keys use the ordinary join.  For a hot key,
    the side where it is hot is salted over several tasks and the other side
    is replicated once per salt, so the pairs are produced in parallel; rows
    without a partner are restored with anti-joins against the (tiny) sets of
    hot keys present on each side.  Adaptive execution alone can split only
    the non-preserved side of an outer join, so this is what keeps a left,
    right or full join balanced.  ``hot_left`` / ``hot_right`` may pass
    counts already found with ``hot_keys`` when one pair of inputs is joined
    several times.
    """
    if join_type not in _SPARK_JOIN:
        raise ValueError(f"unknown join type {join_type!r}; expected one of {JOIN_TYPES}")
    hot_l = hot_left if hot_left is not None else _hot_keys(left, left_key, hot_key_rows)
    hot_r = hot_right if hot_right is not None else _hot_keys(right, right_key, hot_key_rows)
    if not hot_l and not hot_r:
        return join_tables(left, right, [left_key], [right_key], join_type)
    # Each hot key is salted on the side where it has more rows.
    big_left = [k for k in set(hot_l) | set(hot_r) if hot_l.get(k, 0) >= hot_r.get(k, 0)]
    big_right = [k for k in set(hot_l) | set(hot_r) if hot_l.get(k, 0) < hot_r.get(k, 0)]
    hot = big_left + big_right
    salts = max(2, min(1000, -(-max([*hot_l.values(), *hot_r.values()]) // hot_key_rows)))

    def cold(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNull() | ~F.col(key).isin(hot))

    out = join_tables(cold(left, left_key), cold(right, right_key), [left_key], [right_key], join_type)
    semi_like = join_type in ("semi", "anti")
    for keys, left_is_big in ((big_left, True), (big_right, False)):
        if not keys:
            continue
        lh = left.where(F.col(left_key).isin(keys))
        rh = right.where(F.col(right_key).isin(keys))
        big, small = (lh, rh) if left_is_big else (rh, lh)
        big_key, small_key = (left_key, right_key) if left_is_big else (right_key, left_key)
        small_keys = F.broadcast(small.select(F.col(small_key).alias("__k")).distinct())
        if semi_like:
            if left_is_big:
                part = lh.join(small_keys, F.col(left_key) == F.col("__k"), "left_semi" if join_type == "semi"
                               else "left_anti")
            else:  # every hot key exists on the big right side: all left rows match
                part = lh if join_type == "semi" else lh.where(F.lit(False))
            out = out.unionByName(part)
            continue
        salted = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
        copies = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        sl, sr = (salted, copies) if left_is_big else (copies, salted)
        pairs = sl.join(sr, (sl[left_key] == sr[right_key]) & (sl["__salt"] == sr["__salt"]), "inner").drop("__salt")
        part = pairs.select(*left.columns, *right.columns)
        preserves_big = (join_type in ("left", "full")) if left_is_big else (join_type in ("right", "full"))
        if preserves_big:  # big rows whose key the small side lacks (small rows always find partners)
            lonely = big.join(small_keys, F.col(big_key) == F.col("__k"), "left_anti")
            lonely = (lonely.select(*left.columns, *_null_columns(right)) if left_is_big
                      else lonely.select(*_null_columns(left), *right.columns))
            part = part.unionByName(lonely)
        out = out.unionByName(part)
    return out
