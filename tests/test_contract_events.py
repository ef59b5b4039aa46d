"""Behaviour of the contract event mapping on small hand-written inputs."""

import datetime as dt
import json
import re
from functools import partial

from pyspark.sql import functions as F

from kinfold.operators import contract, nesting
from kinfold.plans import contract as plans
from tests.helpers import D2, account, address, frames, payloads, relation, ts


def test_every_account_row_gives_an_event_inactive_and_copies_included(spark):
    acc, rel, addr = frames(spark, [account(1, active=0), account(2), account(2)], [], [])
    got = payloads(contract.contract_events(acc, rel, addr))
    assert len(got["1"]) == 1 and len(got["2"]) == 2


def test_null_scalar_keeps_its_cell_and_old_value_never_appears(spark):
    acc, rel, addr = frames(spark, [account(1, branch=None, source=None)], [], [])
    text = contract.contract_events(acc, rel, addr).first()["payload_json"]
    doc = json.loads(text)
    assert doc["contractBranchCode"] == {"operation": "INSERT"}
    assert doc["sourceSystemIdentifier"] == {"operation": "INSERT"}
    assert "oldValue" not in text


def test_title_lines_follow_their_source_column(spark):
    acc, rel, addr = frames(spark, [account(1, t1=None, t2="Second"), account(2, t1=None, t2=None),
                                    account(3, t1=" ", t2="  padded ")], [], [])
    got = {k: v[0]["contractTitle"]["newValue"] for k, v in payloads(contract.contract_events(acc, rel, addr)).items()}
    assert got["1"] == [{"contractTitleLineType": "lgl_ttl_ln_2", "contractTitleLine": "Second"}]
    assert got["2"] == []
    assert [x["contractTitleLine"] for x in got["3"]] == [" ", "  padded "]


def test_both_tax_fields_null_give_an_empty_object(spark):
    acc, rel, addr = frames(spark, [account(1, tax_type=None, tax_id=None)], [], [])
    doc = payloads(contract.contract_events(acc, rel, addr))["1"][0]
    assert doc["taxIdentifier"] == {"operation": "INSERT", "newValue": {}}


def test_party_without_address_and_address_without_line_one(spark):
    acc, rel, addr = frames(
        spark, [account(1)], [relation(1, 10), relation(1, 11)],
        [address(11, line1=None, city="Set anyway")])
    rels = payloads(contract.contract_events(acc, rel, addr))["1"][0]["partyRelations"]
    assert [r["partyIdentifier"]["newValue"] for r in rels] == ["10", "11"]
    assert all("partyAddress" not in r for r in rels)


def test_single_space_line_one_is_an_address(spark):
    acc, rel, addr = frames(spark, [account(1)], [relation(1, 10)], [address(10, line1=" ")])
    rels = payloads(contract.contract_events(acc, rel, addr))["1"][0]["partyRelations"]
    assert rels[0]["partyAddress"]["newValue"]["addressLine1"] == " "


def test_account_without_relations_has_no_relations_member(spark):
    acc, rel, addr = frames(spark, [account(1)], [relation(2, 10)], [])
    doc = payloads(contract.contract_events(acc, rel, addr))["1"][0]
    assert "partyRelations" not in doc


def test_two_addresses_repeat_the_relation(spark):
    acc, rel, addr = frames(spark, [account(1), account(1, load_date=dt.date(2024, 1, 2))], [relation(1, 10)],
                            [address(10, line1="A"), address(10, line1="B")])
    got = payloads(contract.contract_events(acc, rel, addr))["1"]
    assert len(got) == 2
    for doc in got:
        assert [r["partyAddress"]["newValue"]["addressLine1"] for r in doc["partyRelations"]] == ["A", "B"]


def test_orphans_vanish_and_null_account_id_still_publishes(spark):
    acc, rel, addr = frames(spark, [account(None), account(1)], [relation(None, 10), relation(99, 11)],
                            [address(12)])
    got = payloads(contract.contract_events(acc, rel, addr))
    assert set(got) == {None, "1"}
    assert "partyRelations" not in got[None][0] and "partyRelations" not in got["1"][0]
    assert got[None][0]["contractIdentifier"] == {"operation": "INSERT"}


def test_instants_are_written_in_utc_with_milliseconds(spark):
    start = ts("2020-01-01T01:00:00.000+05:30")
    acc, rel, addr = frames(spark, [account(1, start=start)], [relation(1, 10, start=start)], [])
    doc = payloads(contract.contract_events(acc, rel, addr))["1"][0]
    assert doc["contractStartDateTime"]["newValue"] == "2019-12-31T19:30:00.000Z"
    assert doc["partyRelations"][0]["partyRelationStartDateTime"]["newValue"] == "2019-12-31T19:30:00.000Z"


def test_instants_do_not_depend_on_the_session_zone(spark):
    start = ts("2020-06-01T12:00:00.123+00:00")
    acc, rel, addr = frames(spark, [account(1, start=start)], [], [])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        doc = payloads(contract.contract_events(acc, rel, addr))["1"][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert doc["contractStartDateTime"]["newValue"] == "2020-06-01T12:00:00.123Z"


def test_elements_sorted_by_party_type_start_then_address_nulls_first(spark):
    acc, rel, addr = frames(
        spark, [account(1)],
        [relation(1, 20, "F-S"), relation(1, 10, "F-S"), relation(1, 10, None), relation(1, 10, "F-N"),
         relation(1, None, "F-N")],
        [address(20, line1="B"), address(20, line1=None), address(20, line1="A")])
    rels = payloads(contract.contract_events(acc, rel, addr))["1"][0]["partyRelations"]
    order = [(r["partyIdentifier"].get("newValue"), r["partyRelationshipType"].get("newValue"),
              r.get("partyAddress", {}).get("newValue", {}).get("addressLine1")) for r in rels]
    assert order == [(None, "F-N", None), ("10", None, None), ("10", "F-N", None), ("10", "F-S", None),
                     ("20", "F-S", None), ("20", "F-S", "A"), ("20", "F-S", "B")]


def test_payload_members_are_in_schema_order(spark):
    acc, rel, addr = frames(spark, [account(1)], [relation(1, 10)], [address(10)])
    text = contract.contract_events(acc, rel, addr).first()["payload_json"]
    keys = list(json.loads(text))
    assert keys == ["contractIdentifier", "sourceSystemIdentifier", "contractStartDateTime", "contractTitle",
                    "taxIdentifier", "contractBranchCode", "contractCountry", "partyRelations"]


def test_relations_over_the_limit_continue_in_further_payloads(spark):
    acc, rel, addr = frames(spark, [account(1), account(2)], [relation(1, p) for p in range(50)] + [relation(2, 7)],
                            [address(p) for p in range(50)])
    full = {r["event_key"]: r for r in contract.contract_documents(acc, rel, addr).collect()}
    limit = len(full["2"]["payload_json"].encode()) + 10
    rows = contract.contract_documents(acc, rel, addr, max_bytes=limit).orderBy("part").collect()
    parts = [r for r in rows if r["account_id"] == 1]
    assert [r["payload_json"] for r in rows if r["event_key"] == "2"] == [full["2"]["payload_json"]]
    assert len(parts) > 1 and [r["part"] for r in parts] == list(range(len(parts)))
    assert {r["payload_bytes"] for r in parts} == {len(full["1"]["payload_json"].encode("utf-8"))}
    whole, documents = json.loads(full["1"]["payload_json"]), [json.loads(r["payload_json"]) for r in parts]
    assert [e for d in documents for e in d.pop("partyRelations")] == whole.pop("partyRelations")
    assert all(d == whole for d in documents)
    assert all(m["value"] for m in contract.event_messages(contract.contract_documents(acc, rel, addr, limit)).collect())


def test_long_relations_are_held_in_small_parts_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(nesting, "PART_BYTES", 1000)
    acc, rel, addr = frames(spark, [account(1), account(2)], [relation(1, p) for p in range(200)] + [relation(2, p) for p in range(20)], [])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        nested = contract.nested_relations(rel, addr, max_bytes=10_000).collect()
        rows = contract.contract_documents(acc, rel, addr, max_bytes=10_000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(len(r["relations_json"]) for r in nested if r["account_id"] == 1) <= 1000
    assert [r["part"] for r in nested if r["account_id"] == 2] == [0] and len(rows) == len(nested)
    assert len({r["task"] for r in rows if r["account_id"] == 1}) > 3


def test_relations_are_encoded_after_they_were_moved(spark):
    _, rel, addr = frames(spark, [], [relation(1, 10), relation(1, 9)], [address(10)])
    nested = contract.nested_relations(rel, addr).select("account_id", "relations_json")
    above, below = nested._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(account_id", 1)
    assert "collect_list" in above and "StructsToJson" not in below


def test_relations_are_encoded_after_events_were_joined_and_sorted(spark):
    docs = contract.contract_documents(*frames(spark, [account(1, load_date=D2), account(2), account(1)], [relation(1, 9)], [address(9)]),
                                       sorted_by=("load_date",))
    above, below = docs.select("load_date", "payload_json")._jdf.queryExecution().executedPlan().toString().split("Sort [load_date", 1)
    assert "array_join" in above and "array_join" not in below and "Join [account_id" in below


def test_written_events_are_compared_by_digest(spark, tmp_path):
    tables = frames(spark, [account(1), account(1), account(None)], [relation(1, 9)], [address(9)])
    for name, df in zip(("accounts", "party_relations", "party_addresses"), tables, strict=True):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = plans.json_roundtrip_check(spark, str(tmp_path))
    assert found.count() == 0
    below = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(event_key", 1)[1]
    assert "sha2(" in below


def test_no_part_of_a_long_relation_array_is_dropped(spark, monkeypatch, tmp_path):
    tables = frames(spark, [account(1), account(2), account(3)], [relation(1, p) for p in range(50)] + [relation(2, 7)], [])
    for name, df in zip(("accounts", "party_relations", "party_addresses"), tables, strict=True):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(plans.ops, "nested_relations", partial(contract.nested_relations, max_bytes=2000))
    for rows in (plans.nest_party_relations(spark, str(tmp_path)).where("account_id = 1").collect(),
                 plans.join_account_parties(spark, str(tmp_path)).where("event_key = '1'").collect()):
        elements = [e["partyIdentifier"]["newValue"] for r in rows for e in json.loads(r["relations_json"])]
        assert len(rows) > 3 and {r["relation_count"] for r in rows} == {50} and sorted(elements, key=int) == [str(p) for p in range(50)]


def test_messages_carry_header_keys_and_payload(spark):
    acc, rel, addr = frames(spark, [account(1), account(2), account(None)], [], [])
    docs = contract.contract_documents(acc, rel, addr)
    msgs = contract.event_messages(docs).collect()
    values = [json.loads(m["value"]) for m in msgs]
    ids = {v["eventHeader"]["eventIdentifier"] for v in values}
    assert len(ids) == 3
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    assert len({v["eventHeader"]["eventDateTime"] for v in values}) == 1
    assert all(list(v) == ["eventHeader", "keys", "payload"] for v in values)
    assert all(v["eventHeader"]["MajorSchemaVersion"] == 1 and v["eventHeader"]["MinorSchemaVersion"] == 0
               for v in values)
    by_key = {m["key"]: json.loads(m["value"]) for m in msgs}
    assert by_key[None]["keys"] == [{"keyField": "contractIdentifier"}]
    assert by_key["1"]["keys"] == [{"keyField": "contractIdentifier", "keyValue": "1"}]


def test_fixed_header_identifiers_and_time_can_be_supplied(spark):
    acc, rel, addr = frames(spark, [account(1)], [], [])
    docs = contract.contract_documents(acc, rel, addr)
    when = dt.datetime(2024, 5, 1, 8, 30, tzinfo=dt.UTC)
    msg = contract.event_messages(docs, event_id=F.md5(F.col("event_key")), event_time=F.lit(when)).first()
    head = json.loads(msg["value"])["eventHeader"]
    assert head["eventDateTime"] == "2024-05-01T08:30:00.000Z"
    assert head["eventIdentifier"] == "c4ca4238a0b923820dcc509a6f75849b"


def test_plan_has_no_python_and_no_single_partition_exchange(spark, sf0001):
    import os

    def read(name):
        return spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))

    events = contract.contract_events(read("accounts"), read("party_relations"), read("party_addresses"))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan and "RoundRobinPartitioning" not in plan


def test_spread_only_redistributes_under_split_input(spark):
    from kinfold.sources.tables import spread

    slots = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(slots * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == slots


def test_job_writes_once_and_publishes_the_written_lines(spark, tmp_path):
    from kinfold.plans.contract import run_contract_job, written_messages

    acc, rel, addr = frames(spark, [account(1), account(2), account(None)], [relation(1, 10)], [address(10)])
    out = str(tmp_path / "events")
    report = run_contract_job(spark, acc, rel, addr, out, event_time=dt.datetime(2024, 1, 1, tzinfo=dt.UTC))
    assert report.count() == 0
    msgs = written_messages(spark, out).collect()
    assert sorted((m["key"] or "") for m in msgs) == ["", "1", "2"]
    assert all(json.loads(m["value"])["eventHeader"]["eventDateTime"] == "2024-01-01T00:00:00.000Z" for m in msgs)
    run_contract_job(spark, acc, rel, addr, out)  # a rerun replaces the folder
    assert spark.read.text(out).count() == 3
