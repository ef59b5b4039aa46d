"""The Merkle manifest against a tree built in plain Python. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kinfold.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(digests):
    """The top of ``digests`` and for each of them its siblings, level by level."""
    level, at, paths = list(digests), list(range(len(digests))), [[] for _ in digests]
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            paths[leaf] += level[run:i] + level[i + 1:run + 8]
            at[leaf] = i // 8
        level = [_h("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("sizes", [{None: 1, "": 9, "de": 65, "en": 600, "zz": 8}, {"en": 1}, {"en": 7}, {"en": 70},
                                   {f"l{i:02}": 1 for i in range(10)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows, number = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            number += 7
            text = [None, "", "Ünï ", f"Text {i}"][i % 4]
            rows.append((number, None if i % 5 else "web", lang, i, text, text if i % 3 else "changed", "clash"))
    got = {r["doc_id"]: r.asDict() for r in manifest.manifest_report(spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(3)), "received").collect()}
    tops = []
    for lang in sizes:
        own = [r for r in rows if r[2] == lang]
        tops.append((own, *_tree([_leaf(r) for r in own])))
    root, upper = _tree([top for _, top, _ in tops])
    assert len(got) == len(rows)
    for (own, subroot, paths), above in zip(tops, upper):
        for row, path in zip(own, paths):
            found = got[row[0]]
            assert (found["leaf"], found["subroot"], found["root"], found["proof_sha256"]) == (
                _leaf(row), subroot, root, _h("".join(path + above)))
            assert found["verified"] == (found["folded_root"] == root) == (row[4] == row[5])


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "s", "en", 1, "a", "a", "r")] * 3 + [(2, "s", "en", 1, "b", "b", "r")]
    got = manifest.manifest_report(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    empty = manifest.manifest_report(spark.createDataFrame([], SCHEMA), "received")
    assert empty.collect() == [] and empty.columns == list(got[0].asDict())
