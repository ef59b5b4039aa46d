"""Small builders for hand-written test rows.

Every value here (names, tax ids, branch codes, addresses) is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from kinfold.sources.tables import ACCOUNTS_SCHEMA, ADDRESSES_SCHEMA, CHANGES_SCHEMA, EVENT_LOG_SCHEMA, RELATIONS_SCHEMA

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.UTC)


def account(account_id, load_date=D1, active=1, source="SYS", start=T0, t1="Title One", t2=None, tax_type="TIN",
            tax_id="ABCD00000000000001", branch="BRANCH01", country="Canada"):
    return (load_date, active, account_id, source, start, t1, t2, tax_type, tax_id, branch, country)


def relation(account_id, party_id, rtype="F-N", start=T0, load_date=D1):
    return (load_date, account_id, party_id, rtype, start)


def address(party_id, line1="1 Main Street", line2=None, city="Town", postal="00501", country="Canada",
            start=dt.date(2019, 1, 1), load_date=D1):
    return (load_date, party_id, line1, line2, city, postal, country, start)


def frames(spark, accounts=(), relations=(), addresses=()):
    return (spark.createDataFrame(list(accounts), ACCOUNTS_SCHEMA),
            spark.createDataFrame(list(relations), RELATIONS_SCHEMA),
            spark.createDataFrame(list(addresses), ADDRESSES_SCHEMA))


def change(change_id, account_id, op, changed_at, received_at=None, **attrs):
    base = dict(source_sys="SYS", active_ind=1, legal_title_1="T", legal_title_2=None, tax_id_type="TIN",
                tax_id="X", branch_code="B", country="Canada")
    base.update(attrs)
    return (change_id, account_id, op, changed_at, received_at or changed_at, base["source_sys"], base["active_ind"],
            base["legal_title_1"], base["legal_title_2"], base["tax_id_type"], base["tax_id"], base["branch_code"],
            base["country"])


def changes_frame(spark, rows):
    return spark.createDataFrame(list(rows), CHANGES_SCHEMA)


def log_frame(spark, rows):
    return spark.createDataFrame(list(rows), EVENT_LOG_SCHEMA)


def payloads(df):
    """{event_key: [parsed payloads]} of an events frame."""
    out = {}
    for r in df.collect():
        out.setdefault(r["event_key"], []).append(json.loads(r["payload_json"]) if r["payload_json"] else None)
    return out


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).astimezone(dt.UTC)
