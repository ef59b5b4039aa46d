"""Parties as entities: one event per party with its addresses and all its accounts.

Both kinds of child elements are encoded, measured and collected together,
under a key of party and kind, so a party with very many accounts costs no more than
its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import change_cell
from kinfold.functions.json import add_member, to_compact_json
from kinfold.operators.contract import ADDRESS_COLUMNS, MAX_PAYLOAD_BYTES, address_cell
from kinfold.operators.nesting import nest_children

_CONTRACT_SORT = ["account_id", "relation_type", "relation_start_date"]


def party_children(accounts: DataFrame, relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Encoded addresses and contract relations of parties, with the columns that order them.

    Relations of unknown accounts are left out; several rows of one account don't repeat them.
    """
    homes = addresses.select("party_id", F.lit("partyAddresses").alias("member"), *ADDRESS_COLUMNS,
                             to_compact_json(address_cell()).alias("element_json")).where("element_json IS NOT NULL")
    element = F.struct(change_cell(F.col("account_id").cast("string")).alias("contractIdentifier"),
                       change_cell(F.col("relation_type")).alias("partyRelationshipType"),
                       change_cell(F.col("relation_start_date")).alias("partyRelationStartDateTime"))
    contracts = relations.join(accounts.select("account_id"), "account_id", "left_semi").select(
        "party_id", F.lit("contractRelations").alias("member"), *_CONTRACT_SORT, to_compact_json(element).alias("element_json"))
    return homes.unionByName(contracts, allowMissingColumns=True).where("party_id IS NOT NULL").withColumn(
        "owner", F.struct("party_id", "member"))


def party_events(accounts: DataFrame, relations: DataFrame, addresses: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``event_key, payload_json``: one event per party of the relations or addresses.

    An array over ``max_bytes`` continues in further rows, which repeat the other members.
    """
    nested = nest_children(party_children(accounts, relations, addresses), "owner", "element_json",
                           [*ADDRESS_COLUMNS, *_CONTRACT_SORT], max_bytes)
    parties = relations.select("party_id").unionByName(addresses.select("party_id")).where("party_id IS NOT NULL").distinct()
    payload = to_compact_json(F.struct(change_cell(F.col("party_id").cast("string")).alias("partyIdentifier")))
    events = parties
    for member in ("partyAddresses", "contractRelations"):
        array = nested.where(F.col("owner.member") == member).select("owner.party_id", F.col("array_json").alias(member))
        events = events.join(array, "party_id", "left")
        payload = add_member(payload, member, F.col(member))
    return events.select(F.col("party_id").cast("string").alias("event_key"), payload.alias("payload_json"))
