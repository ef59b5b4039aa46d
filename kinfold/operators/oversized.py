"""Events that no broker takes in one message: every relation travels in a message of its own.

The relations of an account over the limit are numbered across tasks, so its
array is never built.  Its event is sent without them but with
their number, so a consumer knows when it has them all.  Each message has a key
of its own (``7#12`` for relation 12 of account 7), so a topic that keeps the latest
message per key keeps every relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import PART_MARK, change_cell
from kinfold.functions.json import add_member, to_compact_json
from kinfold.operators import contract
from kinfold.operators.ordering import with_positions

BROKER_MESSAGE_LIMIT = 1_000_000

_RELATIONS_MARK = ',"partyRelations":['


def oversized_accounts(accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                       limit: int = BROKER_MESSAGE_LIMIT) -> DataFrame:
    """``account_id, relations``: accounts with an event over ``limit`` bytes, and how many relations it has."""
    arrays = contract.relation_elements(relations.where("account_id IS NOT NULL"), addresses).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("relations"), (F.sum(F.octet_length("element_json")) + F.count(F.lit(1)) + 1).alias("array_bytes"))
    own = accounts.where("account_id IS NOT NULL").groupBy("account_id").agg(
        F.max(F.octet_length(contract.account_payload_json())).alias("own_bytes"))
    whole = F.col("own_bytes") + F.lit(contract.RELATIONS_OVERHEAD) + F.col("array_bytes")
    return own.join(arrays, "account_id").where(whole > limit).select("account_id", "relations")


def oversized_relations(accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                        limit: int = BROKER_MESSAGE_LIMIT) -> DataFrame:
    """The relations of all oversized events: ``event_key, relation_no`` (from 1), ``relations, element_json``.

    Only these accounts' elements are encoded, sorted and numbered; several
    rows of one account share one array, which is given once.
    """
    large = oversized_accounts(accounts, relations, addresses, limit)
    elements = contract.relation_elements(relations.join(large, "account_id", "left_semi"), addresses)
    order = [F.col(c).asc_nulls_first() for c in ("account_id", *contract.ELEMENT_SORT, "element_json")]
    numbered = with_positions(elements, order, "at")
    arrays = numbered.groupBy("account_id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("relations"))
    return numbered.join(arrays, "account_id").select(
        F.col("account_id").cast("string").alias("event_key"), (F.col("at") - F.col("first") + 1).alias("relation_no"),
        "relations", "element_json")


def relation_messages(elements: DataFrame, event_time: Column | None = None) -> DataFrame:
    """``key, value``: one event for each row of ``oversized_relations``, holding that relation alone."""
    members = to_compact_json(F.struct(change_cell(F.col("event_key")).alias("contractIdentifier"),
                                       F.col("relation_no").alias("partyRelationNumber"), F.col("relations").alias("partyRelationCount")))
    payload = add_member(members, "partyRelations", F.concat(F.lit("["), F.col("element_json"), F.lit("]")))
    return contract.event_messages(elements.select(
        F.concat_ws(PART_MARK, "event_key", "relation_no").alias("event_key"), payload.alias("payload_json")), event_time=event_time)


def without_relations(event: Column, count: Column) -> Column:
    """An encoded event with the number of its relations in place of the relations."""
    head = F.when(F.instr(event, _RELATIONS_MARK) > 0, F.substring_index(event, _RELATIONS_MARK, 1)).otherwise(
        event.substr(F.lit(1), F.length(event) - 2))
    return F.concat(head, F.lit(',"partyRelationCount":'), count.cast("string"), F.lit("}}"))


def broker_messages(messages: DataFrame, elements: DataFrame, event_time: Column | None = None) -> DataFrame:
    """What is sent for the whole events ``messages`` (``key, value``), given the ``oversized_relations`` among them."""
    counts = elements.where("relation_no = 1").select(F.col("event_key").alias("large_key"), "relations")
    value = F.when(F.col("relations").isNull(), F.col("value")).otherwise(without_relations(F.col("value"), F.col("relations")))
    events = messages.select("key", "value").join(counts, F.col("key") == F.col("large_key"), "left").select("key", value.alias("value"))
    return events.unionByName(relation_messages(elements, event_time))
