"""Master data rebuilt from the events of a topic, for consumers without the source tables.

Each value is taken from its place in the event and converted on its own: an
absent or unconvertible one is null and spoils no other.  Relations that
travelled in messages of their own (see ``oversized``) are put back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import PART_MARK, TITLE_LINE_TAGS
from kinfold.functions.json import parse_one
from kinfold.operators.topic import latest_messages

ACCOUNT_COLUMNS = ["source_sys", "account_start_date", "legal_title_1", "legal_title_2", "tax_id_type", "tax_id", "branch_code", "country"]
RELATION_COLUMNS = ["party_id", "relation_type", "relation_start_date"]
ADDRESS_COLUMNS = ["address_line_1", "address_line_2", "city", "postal_code", "country_of_address", "address_start_date"]


def _text(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "string")


def _list(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "array<variant>")


def is_usable(value: Column) -> Column:
    """True for a delete marker and for one complete JSON object whose payload is an object."""
    payload = F.try_variant_get(parse_one(value), "$.payload", "map<string, variant>")
    return value.isNull() | (payload.isNotNull() & F.ltrim(value).startswith("{"))


def _title(lines: Column, tag: str) -> Column:
    return _text(F.get(F.filter(lines, lambda line: _text(line, "$.contractTitleLineType") == tag), 0), "$.contractTitleLine")


def _relation_values(relation: Column) -> list[Column]:
    address = "$.partyAddress.newValue."
    return [
        _text(relation, "$.partyIdentifier.newValue").try_cast("bigint").alias("party_id"),
        _text(relation, "$.partyRelationshipType.newValue").alias("relation_type"),
        F.try_to_timestamp(_text(relation, "$.partyRelationStartDateTime.newValue")).alias("relation_start_date"),
        _text(relation, address + "addressLine1").alias("address_line_1"), _text(relation, address + "addressLine2").alias("address_line_2"),
        _text(relation, address + "addressCity").alias("city"), _text(relation, address + "addressPostalCode").alias("postal_code"),
        _text(relation, address + "addressCountry").alias("country_of_address"),
        _text(relation, address + "addressStartDate").try_cast("date").alias("address_start_date")]


def restored_rows(log: DataFrame) -> DataFrame:
    """One row per relation of every live contract: ``contract_id, relation_no`` and the source columns.

    The latest usable message of a key counts; a contract whose latest is a
    delete marker is absent.  A contract without relations has one row with ``relation_no`` 0.
    """
    live = latest_messages(log.where(is_usable(F.col("msg_value")))).where("msg_value IS NOT NULL").select(
        "msg_key", F.try_parse_json("msg_value").alias("event"))
    lines = _list(F.col("event"), "$.payload.contractTitle.newValue")
    contracts = live.where(~F.contains("msg_key", F.lit(PART_MARK))).select(
        F.col("msg_key").alias("contract_id"),
        _text(F.col("event"), "$.payload.sourceSystemIdentifier.newValue").alias("source_sys"),
        F.try_to_timestamp(_text(F.col("event"), "$.payload.contractStartDateTime.newValue")).alias("account_start_date"),
        _title(lines, TITLE_LINE_TAGS[0]).alias("legal_title_1"), _title(lines, TITLE_LINE_TAGS[1]).alias("legal_title_2"),
        _text(F.col("event"), "$.payload.taxIdentifier.newValue.taxIdType").alias("tax_id_type"),
        _text(F.col("event"), "$.payload.taxIdentifier.newValue.taxId").alias("tax_id"),
        _text(F.col("event"), "$.payload.contractBranchCode.newValue").alias("branch_code"),
        _text(F.col("event"), "$.payload.contractCountry.newValue").alias("country"),
        _text(F.col("event"), "$.payload.partyRelationCount").try_cast("bigint").alias("apart"),
        _list(F.col("event"), "$.payload.partyRelations").alias("relations"))
    whole = contracts.where("apart IS NULL").select(
        "contract_id", *ACCOUNT_COLUMNS, F.posexplode_outer("relations").alias("place", "relation")).withColumn(
        "relation_no", F.coalesce(F.col("place") + 1, F.lit(0)))
    parts = live.where(F.contains("msg_key", F.lit(PART_MARK))).select(
        F.substring_index("msg_key", PART_MARK, 1).alias("contract_id"),
        F.substring_index("msg_key", PART_MARK, -1).try_cast("int").alias("relation_no"),
        F.get(_list(F.col("event"), "$.payload.partyRelations"), 0).alias("relation"))
    apart = contracts.where("apart IS NOT NULL").drop("relations").join(parts, "contract_id").where("relation_no <= apart")
    columns = ["contract_id", "relation_no", *ACCOUNT_COLUMNS, "relation"]
    return whole.select(columns).unionByName(apart.select(columns)).select(*columns[:-1], *_relation_values(F.col("relation")))


def source_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """Accounts, relations and addresses out of ``restored_rows``, with the source tables' column names."""
    account = F.col("contract_id").try_cast("bigint").alias("account_id")
    return {
        "accounts": rows.where("relation_no <= 1").select(account, *ACCOUNT_COLUMNS),
        "party_relations": rows.where("relation_no > 0").select(account, *RELATION_COLUMNS),
        "party_addresses": rows.where("address_line_1 IS NOT NULL").select("party_id", *ADDRESS_COLUMNS).distinct(),
    }
