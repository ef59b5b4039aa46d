"""Near copies, repeated strings and edit fingerprints against brute force. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from kinfold.llm import edit_fingerprints, repeated_text, simhash


def prose(seed, words=120):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(words))


def test_simhash_takes_the_majority_bits_of_shingle_hashes():
    text = "One two\tTHREE four five\nsix one two three four five six"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == expected
    assert simhash.simhash("Two WORDS") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_links_connect_exactly_the_fingerprints_within_the_radius(spark):
    random.seed(5)
    values = {random.getrandbits(64) for _ in range(150)}
    for value in list(values)[:60]:
        for _ in range(4):
            value ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 5)))
            values.add(value)
    values |= {sum(1 << b for b in random.sample(range(8), 3)) for _ in range(60)}  # crowded: equal in most bands
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "mark long"), tile=16).collect()

    def groups(pairs):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in signed}

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups([(r["a"], r["b"]) for r in links]) == groups(near)


def test_one_document_of_each_near_duplicate_group_stays(spark, docs):
    rows = [(5, prose(1)), (3, prose(1)), (9, prose(2)), (9, prose(2)), (7, None), (8, ""), (None, prose(3))]
    kept = simhash.drop_near_duplicates(docs(rows))
    assert kept.columns == docs(rows).columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 7, 9]
    assert simhash.drop_near_duplicates(docs([])).count() == 0


def test_different_texts_with_one_id_are_kept(spark, docs):
    a, b, c = prose(61, 200), prose(62, 200), prose(63, 200)
    kept = simhash.drop_near_duplicates(docs([(1, a), (1, b), (1, b), (0, c), (1, c)]))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(0, c), (1, a), (1, b)])


def test_suffix_order_and_common_prefixes():
    random.seed(3)
    for _ in range(100):
        text = bytes(random.choices(b"ab\xff", k=random.randint(1, 40)))
        order = repeated_text.suffix_order(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeats_inside_periodic_runs():
    rng = random.Random(2)
    for _ in range(40):
        bodies = []
        for _ in range(rng.randint(1, 3)):
            parts = [bytes(rng.choices(b"ab ", k=rng.choice([1, 2, 7, 50, 150]))) * rng.randint(0, 60) + bytes(rng.choices(b"abc", k=rng.randint(70, 300)))
                     for _ in range(3)]
            bodies.append(b"".join(parts))
        counts = Counter(b[i:i + 200] for b in bodies for i in range(len(b) - 199))
        expected = [[counts[b[i:i + 200]] > 1 for i in range(len(b) - 199)] for b in bodies]
        assert [m.tolist() for m in repeated_text.repeated_windows(bodies)] == expected
    assert repeated_text.repeated_windows([b"ab" * 500_000])[0].all()


def covered(texts, size=200):
    places = {}
    for d, text in enumerate(texts):
        for i in range(len(text) - size + 1):
            places.setdefault(text[i:i + size], []).append((d, i))
    masks = [np.zeros(len(t), bool) for t in texts]
    for at in places.values():
        for d, i in at if len(at) > 1 else ():
            masks[d][i:i + size] = True
    return masks


def test_repeated_strings_are_removed_everywhere(spark, docs, monkeypatch):
    shared = prose(11, 60)
    rows = [(1, prose(1) + shared + prose(2)), (2, shared[3:] + "é" + prose(3)), (3, prose(4) + shared[:250]), (4, "ab" * 400),
            (5, prose(5)), (6, prose(5)), (6, prose(5)), (7, None), (None, prose(1)[:230]), (8, "x" * 199), (9, "y" * 201)]
    texts = [(t or "").encode() for _, t in rows]
    expected = sorted((i or -1, int(m.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~m].tobytes()).hexdigest())
                      for (i, _), t, m in zip(rows, texts, covered(texts), strict=True))
    for crowded in (4096, 1):  # the second run counts windows one by one
        monkeypatch.setattr(repeated_text, "_CROWDED", crowded)
        found = repeated_text.without_repeats(docs(rows)).select("doc_id", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("h"))
        assert sorted((r["doc_id"] or -1, r["n_removed"], r["h"]) for r in found.collect()) == expected
    assert repeated_text.drop_repeated_text(docs([])).count() == 0


def test_fingerprints_follow_shared_text():
    a, b = prose(21, 400), prose(22, 400)
    small = a[:900] + "inserted words" + a[900:]
    marks = edit_fingerprints.fingerprints([a, small, edit_fingerprints.edited(a, b), b, a, ""])
    to_a = edit_fingerprints.likeness(marks, marks[0])
    assert to_a[0] == to_a[4] == 1 and to_a[1] > 0.8 and 0.15 < to_a[2] < 0.6 and to_a[3] < 0.1 and to_a[5] < 0.1


def test_next_document_follows_in_id_order(spark, docs):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)]
    placed = edit_fingerprints.with_next_rows(docs(rows), blocks=5).withColumn("p", F.spark_partition_id()).collect()
    ordered = sorted(dict(rows))
    following = {a: b for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
    pairs = [(a, b) for a, b in zip(placed, placed[1:], strict=False) if a["p"] == b["p"] and not a["copy"]]
    assert {a["doc_id"]: b["doc_id"] for a, b in pairs} == following


def test_near_copies_link_to_the_first(spark, docs):
    a = prose(31, 300)
    links = edit_fingerprints.near_copies(docs([(4, a), (2, a[:700] + prose(33, 30) + a[700:]), (3, prose(32, 300)), (9, a)])).collect()
    assert {(r["doc_id"], r["near_id"]) for r in links} == {(4, 2), (9, 4)}


def test_copies_behind_an_unlike_representative_are_linked():
    a, b = edit_fingerprints.fingerprints([prose(41, 300), prose(42, 300)])
    rows = pd.DataFrame({"key": [7] * 5 + [8], "node": [1, 2, 3, 4, 5, 6], "mark": [m.tobytes() for m in (a, b, b, a, b, b)]})
    for size in (6, 2, 1):  # a key may go on in the next batch
        batches = [rows[at:at + size] for at in range(0, 6, size)]
        links = pd.concat(edit_fingerprints.verified_links(batches, 0.5))
        assert set(zip(links["a"], links["b"], strict=True)) == {(1, 4), (2, 3), (2, 5)}


def test_a_chain_of_likeness_is_connected(spark, monkeypatch):
    # Each fingerprint is like its neighbours only; all share one band, whose head is the first.
    first, second = bytes(128), bytes([1] * 60 + [0] * 68)
    third = bytes([1] * 60 + [2] * 60 + [0] * 8)
    rows = [(1, 1, first, [7]), (2, 2, second, [7]), (3, 3, third, [7]), (4, 4, bytes([9] * 128), [7])]
    for tile in (1000, 1):
        monkeypatch.setattr(edit_fingerprints, "_TILE", tile)
        links = edit_fingerprints.near_links(spark.createDataFrame(rows, "node long, first_id long, mark binary, keys array<long>")).collect()
        assert {frozenset((r["a"], r["b"])) for r in links} == {frozenset((1, 2)), frozenset((2, 3))}


def test_a_large_component_does_not_meet_itself_in_its_band(spark, monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "_TILE", 10)
    component = {n: 0 if n < 200 else n for n in range(203)}
    rows = edit_fingerprints.band_cells(spark.createDataFrame([(7, n, c) for n, c in component.items()], "key long, node long, component long")).collect()
    cells = {}
    for row in rows:
        cells.setdefault(row["cell"], []).append(row["node"])
    met = {(a, b) for nodes in cells.values() for a in nodes for b in nodes if component[a] < component[b]}
    assert met == {(a, b) for a in component for b in component if component[a] < component[b]}
    assert len(rows) < 300  # each of the 200 once, not once for every 10 others


def test_every_document_has_the_class_of_its_near_copies(spark, docs, tmp_path):
    a = prose(51, 300)
    rows = [(4, a), (2, a[:700] + prose(53, 30) + a[700:]), (3, prose(52, 300)), (9, a), (5, None), (6, "")]
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = edit_fingerprints.document_edit_fingerprints(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {4: 2, 2: 2, 3: 3, 9: 2, 5: 5, 6: 5}
