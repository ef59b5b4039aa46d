"""Differences between deliveries, against whole events built anew for every load date."""

import collections
import datetime as dt
import json
import os
from importlib.resources import files

import duckdb
import pytest

from kinfold.operators import deltas
from kinfold.sources import tables as sources
from tests.helpers import D1, D2, account, address, frames, relation


def _dump(value):
    return None if value is None else json.dumps(value, sort_keys=True)


def _states(con, day):
    """{event_key: payload} from all rows delivered until ``day``, by the plain-SQL statement of the events."""
    con.sql(f"""CREATE OR REPLACE TEMP VIEW accounts AS SELECT * FROM every_accounts WHERE load_date <= '{day}' AND account_id IS NOT NULL
                QUALIFY load_date = max(load_date) OVER (PARTITION BY account_id)""")
    for name in ("party_relations", "party_addresses"):
        con.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM every_{name} WHERE load_date <= '{day}'")
    rows = con.sql(files("kinfold.plans").joinpath("contract_events.sql").read_text()).fetchall()
    least = {}
    for key, payload in rows:
        least[key] = min(payload, least.get(key, payload))
    return {key: json.loads(payload) for key, payload in least.items()}


def _elements(state):
    return collections.Counter(_dump(e) for e in state.get("partyRelations", []))


def _differences(con):
    days = con.sql("""SELECT DISTINCT load_date FROM (SELECT load_date FROM every_accounts UNION SELECT load_date FROM every_party_relations
                      UNION SELECT load_date FROM every_party_addresses) WHERE load_date IS NOT NULL ORDER BY 1""").fetchall()
    out, before = collections.Counter(), {}
    for (day,) in days:
        now = _states(con, day)
        for key, state in now.items():
            old = before.get(key, {})
            for member in state.keys() - {"partyRelations"}:
                a, b = _dump(old.get(member, {}).get("newValue")), _dump(state[member].get("newValue"))
                if a != b:
                    out[day, key, member, "UPDATE" if old else "INSERT", b, a] += 1
            gained, lost = _elements(state) - _elements(old), _elements(old) - _elements(state)
            out.update({(day, key, "partyRelations", "INSERT", e, None): n for e, n in gained.items()})
            out.update({(day, key, "partyRelations", "DELETE", None, e): n for e, n in lost.items()})
        before = now
    return out


def _parsed(rows):
    def value(text):
        return None if text is None else _dump(json.loads(text))

    return collections.Counter((*r[:4], value(r[4]), value(r[5])) for r in rows)


@pytest.mark.parametrize(("scale", "accounts"), [("sf0.001", "account_id % 4 = 1"), ("odd", "account_id IS NULL OR account_id % 40 = 1")])
def test_differences_equal_those_of_whole_events(spark, data_dir, scale, accounts):
    """On a part of the accounts, because whole events for each of 90 load dates take minutes."""
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not available")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("accounts", "party_relations", "party_addresses"):
        chosen = "true" if name == "party_addresses" else accounts
        con.sql(f"CREATE TABLE every_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet') WHERE {chosen}")
    got = _parsed(deltas.delivery_deltas(sources.accounts(spark, folder).where(accounts), sources.party_relations(spark, folder).where(accounts),
                                         sources.party_addresses(spark, folder)).collect())
    assert got and got == _differences(con)


def test_first_address_replaces_the_element_without_one(spark, monkeypatch):
    monkeypatch.setattr(deltas, "_COPIES_AT_ONCE", 2)
    tables = frames(spark, [account(1), account(1, load_date=D2, t1="Other"), account(2, load_date=D2), account(None)],
                    [relation(1, 7)] * 5 + [relation(2, 7), relation(1, 8), relation(3, 7), relation(None, 7)],
                    [address(7, load_date=D2), address(8, line1=None, load_date=D2)])
    rows = deltas.delivery_deltas(*tables).where("member = 'partyRelations'").collect()
    counts = collections.Counter((r["load_date"], r["event_key"], r["operation"], "partyAddress" in (r["new_value"] or r["old_value"]))
                                 for r in rows)
    # Party 8's address has no first line, so its element stays as it is.
    assert counts == {(D1, "1", "INSERT", False): 6, (D2, "1", "DELETE", False): 5, (D2, "1", "INSERT", True): 5,
                      (D2, "2", "INSERT", True): 1}
    titles = deltas.account_changes(tables[0]).where("event_key = '1' AND operation = 'UPDATE'").collect()
    assert [r["member"] for r in titles] == ["contractTitle"] and "Other" in titles[0]["new_value"]
