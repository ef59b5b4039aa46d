"""Tables rebuilt from events equal the tables the events came from. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from kinfold.operators import contract, oversized, restored
from kinfold.session import materialize
from tests.helpers import account, address, frames, log_frame, relation, ts

T = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def _log(messages):
    return materialize(messages.select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.lit(T).cast("timestamp").alias("published_at")))


def test_tables_survive_the_way_through_the_topic(spark):
    acc, rel, addr = frames(
        spark, [account(1, t1='A "quoted" title', t2=" "), account(2, t1=None, t2="Ω", tax_type=None, start=ts("1900-01-01T00:00:00+00:00")),
                account(3, source=None, tax_id=None, branch=None, country=None)],
        [relation(1, p, start=ts("2021-05-05T10:00:00.123+05:30")) for p in range(30)] + [relation(2, 7, rtype=None), relation(2, None)],
        [address(p, postal="00501", line2=None if p % 2 else "x", start=None if p == 3 else dt.date(2019, 1, 1)) for p in range(0, 30, 3)])
    whole = contract.event_messages(contract.contract_documents(acc, rel, addr))
    related = addr.join(rel, "party_id", "left_semi")
    for limit in (oversized.BROKER_MESSAGE_LIMIT, 2000):  # the second sends the relations of account 1 one by one
        log = _log(oversized.broker_messages(whole, oversized.oversized_relations(acc, rel, addr, limit)))
        assert log.count() == (3 if limit > 2000 else 33)
        tables = restored.source_tables(materialize(restored.restored_rows(log)))
        for name, source in (("accounts", acc), ("party_relations", rel), ("party_addresses", related)):
            back = tables[name]
            assert sorted(map(str, back.collect())) == sorted(map(str, source.select(back.columns).collect())), name


def test_the_latest_usable_message_counts(spark):
    good = '{"payload":{"contractCountry":{"newValue":"%s"},"contractStartDateTime":{"newValue":5},"partyRelations":%s}}'
    # Broken messages, made up for this test.
    values = [("a", good % ("old", "[]")), ("a", good % ("new", '[{"partyIdentifier":{"newValue":"x"}},{"partyIdentifier":{"newValue":"8"}}]')),
              ("a", '{"payload":[1]}'), ("a", '{"payload":{}} x'), ("a", '{"payload"'), ("b", good % ("b", "[]")), ("b", None),
              ("c", None), ("c", good % ("c", "7")), (None, good % ("no key", "[]"))]
    log = log_frame(spark, [("t", 0, i, k, v, T) for i, (k, v) in enumerate(values)])
    rows = restored.restored_rows(log).orderBy("contract_id", "relation_no").collect()
    assert [(r["contract_id"], r["relation_no"], r["country"], r["account_start_date"], r["party_id"]) for r in rows] == [
        ("a", 1, "new", None, None), ("a", 2, "new", None, 8), ("c", 0, "c", None, None)]
    assert [r["kafka_offset"] for r in log.where(~restored.is_usable(F.col("msg_value"))).orderBy("kafka_offset").collect()] == [2, 3, 4]
