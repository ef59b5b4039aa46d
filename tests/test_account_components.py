"""Account components through shared parties against union-find."""

import random

from kinfold.operators.graph import account_components
from tests.helpers import frames, relation
from tests.test_ordering_and_graph import union_find


def test_account_components_match_brute_force(spark):
    rng = random.Random(2)
    rels = [relation(rng.randrange(60), 1000 + rng.randrange(90)) for _ in range(120)]
    rels += [relation(None, 5), relation(7, None), relation(500, 2000)]
    _, rel, _ = frames(spark, relations=rels)
    links = {(r[1], r[2]) for r in rels if r[1] is not None and r[2] is not None}
    labels = union_find([(("a", a), ("p", p)) for a, p in links])
    expected = {}
    for a, _ in links:
        root = labels[("a", a)]
        members = [n for n in labels if labels[n] == root]
        expected[a] = (min(n[1] for n in members if n[0] == "a"), sum(n[0] == "a" for n in members),
                       sum(n[0] == "p" for n in members))
    got = {r["account_id"]: (r["component_id"], r["component_accounts"], r["component_parties"])
           for r in account_components(rel).collect()}
    assert got == expected
