"""The contract event mapping: accounts, party relations and addresses to nested events.

Shape of one event (JSON member order is schema order)::

    eventHeader  {eventIdentifier, eventType, MajorSchemaVersion, MinorSchemaVersion, eventDateTime}
    keys         [{keyField: "contractIdentifier", keyValue: account id}]
    payload      {contractIdentifier, sourceSystemIdentifier, contractStartDateTime,
                  contractTitle, taxIdentifier, contractBranchCode, contractCountry,
                  partyRelations: [{partyIdentifier, partyRelationshipType,
                                    partyRelationStartDateTime, partyAddress}]}

Every attribute is an INSERT change cell.  The plan is: relations left-join
addresses on party id, each pair becomes an encoded child element, elements
are nested per account (size-gated, see ``nesting``), and account rows
left-join their nested array.  Nothing is deduplicated: two addresses repeat a
relation, two account rows give two events; orphan relations and addresses
vanish in the joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions import cells
from kinfold.functions.json import add_member, to_compact_json
from kinfold.operators.nesting import array_text, attach_arrays, attach_children, nest_children, nest_elements

# Relations beyond this many UTF-8 bytes continue in further payloads of the same account.
MAX_PAYLOAD_BYTES = 100_000_000

ADDRESS_COLUMNS = ["address_line_1", "address_line_2", "city", "postal_code",
                   "country_of_address", "address_start_date"]

# Child elements are ordered by these relation and address columns, nulls first.
ELEMENT_SORT = ["party_id", "relation_type", "relation_start_date", *ADDRESS_COLUMNS]

_RELATIONS_MEMBER = "partyRelations"
RELATIONS_OVERHEAD = len(f',"{_RELATIONS_MEMBER}":')


def relations_with_addresses(relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each relation row once per matching address row, or once with null address columns."""
    return attach_children(relations, addresses, "party_id", drop_child_columns=["load_date"])


def address_cell() -> Column:
    """The optional address cell over the address columns of the current frame."""
    return cells.optional_address_cell(*[F.col(c) for c in ADDRESS_COLUMNS])


def encoded_relation(row: Column | Mapping[str, Column]) -> Column:
    """One encoded child element from the ``ELEMENT_SORT`` columns, given as a struct or by name."""
    return to_compact_json(cells.party_relation_element(
        row["party_id"], row["relation_type"], row["relation_start_date"], cells.optional_address_cell(*[row[c] for c in ADDRESS_COLUMNS])))


def relation_element_json() -> Column:
    """One encoded child element over the relation and address columns of the current frame."""
    return encoded_relation({c: F.col(c) for c in ELEMENT_SORT})


def relation_elements(relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """One encoded child element per relation and matching address.

    Columns: account_id, the ``ELEMENT_SORT`` columns and ``element_json``.
    """
    joined = relations_with_addresses(relations, addresses)
    return joined.select("account_id", *ELEMENT_SORT, relation_element_json().alias("element_json"))


def nested_relations(relations: DataFrame, addresses: DataFrame,
                     max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """One row per non-null account id of the relations with its ordered element array.

    Columns: account_id, relation_count, relations_bytes, part, relations_json.
    An array over ``max_bytes`` continues in further rows (``part`` 1, 2, ...).
    """
    nested = nest_children(relations_with_addresses(relations, addresses), "account_id", encoded_relation, ELEMENT_SORT, max_bytes)
    return nested.select(
        "account_id",
        F.col("child_count").alias("relation_count"),
        F.col("array_bytes").alias("relations_bytes"),
        "part",
        F.col("array_json").alias("relations_json"),
    )


def relation_arrays(relations: DataFrame, addresses: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``nested_relations`` with ``elements``, the relations not yet encoded, in place of ``relations_json``."""
    nested = nest_elements(relations_with_addresses(relations, addresses), "account_id", encoded_relation, ELEMENT_SORT, max_bytes)
    return nested.withColumnsRenamed({"child_count": "relation_count", "array_bytes": "relations_bytes"})


def account_payload() -> Column:
    """The account part of the payload, over the account columns of the current frame."""
    return cells.contract_payload(
        F.col("account_id"), F.col("source_sys"), F.col("account_start_date"),
        F.col("legal_title_1"), F.col("legal_title_2"), F.col("tax_id_type"), F.col("tax_id"),
        F.col("branch_code"), F.col("country"),
    )


def account_payload_json() -> Column:
    """The account part of the payload as JSON."""
    return to_compact_json(account_payload())


def contract_documents(accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                       max_bytes: int = MAX_PAYLOAD_BYTES, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Account rows with their encoded payload and its size.

    Keeps every account column and adds event_key, relation_count (null
    without relations), payload_bytes (of the whole event), part and
    payload_json.  Relations over ``max_bytes`` continue in further rows with
    ``part`` 1, 2, ..., each repeating the other members.  Each task's rows are
    in the order of the account columns ``sorted_by``.
    """
    return documents_with_nested(accounts, relation_arrays(relations, addresses, max_bytes), sorted_by=sorted_by)


def documents_with_nested(accounts: DataFrame, nested: DataFrame, key: str = "account_id",
                          sorted_by: Sequence[str] = ()) -> DataFrame:
    """Attach already nested relations (see ``nested_relations`` and ``relation_arrays``) to account rows and encode payloads.

    The account part is encoded before the join, so payload sizes are plain
    arithmetic on joined columns and reports never build a payload.  Relations
    not yet encoded are encoded last, so joining and sorting move no text of theirs.
    """
    encoded = accounts.withColumn("__account_json", account_payload_json()).withColumn(
        "__account_bytes", F.octet_length("__account_json").cast("long"))
    docs = attach_arrays(encoded, nested, key)
    if sorted_by:
        docs = docs.sortWithinPartitions(*sorted_by)
    if "elements" in nested.columns:
        docs = docs.withColumn("relations_json", array_text(F.col("elements"), encoded_relation)).drop("elements")
    no_relations = F.col("relation_count").isNull()
    payload_bytes = F.when(no_relations, F.col("__account_bytes")).otherwise(
        F.col("__account_bytes") + F.lit(RELATIONS_OVERHEAD) + F.col("relations_bytes"))
    payload = F.when(no_relations, F.col("__account_json")).otherwise(
        add_member(F.col("__account_json"), _RELATIONS_MEMBER, F.col("relations_json")))
    return (
        docs.withColumn("payload_bytes", payload_bytes)
        .withColumn("part", F.coalesce("part", F.lit(0)))
        .withColumn("payload_json", payload)
        .withColumn("event_key", F.col("account_id").cast("string"))
        .drop("__account_json", "__account_bytes", "relations_json", "relations_bytes")
    )


def relations_of(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """The relation rows of the given accounts, so that a run over some accounts encodes no others."""
    return relations.join(accounts.select("account_id"), "account_id", "left_semi")


def contract_events(accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                    max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``event_key, payload_json``: one event payload per account row."""
    return contract_documents(accounts, relations, addresses, max_bytes).select("event_key", "payload_json")


def event_messages(documents: DataFrame, event_id: Column | None = None,
                   event_time: Column | None = None, keep: tuple[str, ...] = (), event_type: str = cells.EVENT_TYPE,
                   key_field: str = cells.KEY_FIELD) -> DataFrame:
    """Keyed messages ``key, value`` for documents with an ``event_key`` and ``payload_json``.

    ``value`` is the whole event {eventHeader, keys, payload}.  The header id
    is a random UUID per row and the time the query start, unless given.
    Columns named in ``keep`` are carried along.
    """
    head = to_compact_json(F.struct(
        cells.event_header(event_id, event_time, event_type).alias("eventHeader"),
        cells.event_keys(F.col("event_key"), key_field).alias("keys"),
    ))
    value = add_member(head, "payload", F.col("payload_json"))
    return documents.select(*keep, F.col("event_key").alias("key"), value.alias("value"))
