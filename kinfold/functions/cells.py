"""Change-cell column builders for the contract event document.

A change cell wraps one attribute as ``{operation, newValue, oldValue}``.  The
contract job only emits INSERT cells; ``oldValue`` is a typed null so that the
cell also serializes to formats that reject untyped nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT = "INSERT"

# Event envelope constants of the contract topic.
EVENT_TYPE = "MDM-Contract"
MAJOR_SCHEMA_VERSION = 1
MINOR_SCHEMA_VERSION = 0
KEY_FIELD = "contractIdentifier"
# Stands between an account's key and the number of a relation that travels in a message of its own.
PART_MARK = "#"

# Tags of the two legal title lines, named after their source columns.
TITLE_LINE_TAGS = ("lgl_ttl_ln_1", "lgl_ttl_ln_2")


def change_cell(value: Column, operation: str = INSERT, old_value: Column | None = None) -> Column:
    """Wrap ``value`` (scalar, struct or array) as a change cell."""
    old = old_value if old_value is not None else F.when(F.lit(False), value)
    return F.struct(
        F.lit(operation).alias("operation"),
        value.alias("newValue"),
        old.alias("oldValue"),
    )


def title_lines(title_1: Column, title_2: Column) -> Column:
    """Tagged array of the non-null title lines; tags follow the source column."""
    tagged = F.array(
        F.struct(F.lit(TITLE_LINE_TAGS[0]).alias("contractTitleLineType"), title_1.alias("contractTitleLine")),
        F.struct(F.lit(TITLE_LINE_TAGS[1]).alias("contractTitleLineType"), title_2.alias("contractTitleLine")),
    )
    return F.filter(tagged, lambda line: line["contractTitleLine"].isNotNull())


def tax_identifier(tax_id_type: Column, tax_id: Column) -> Column:
    """Tax id type and value grouped in one struct, never null itself."""
    return F.struct(tax_id_type.alias("taxIdType"), tax_id.alias("taxId"))


def address_value(line_1: Column, line_2: Column, city: Column, postal_code: Column,
                  country: Column, start_date: Column) -> Column:
    return F.struct(
        line_1.alias("addressLine1"),
        line_2.alias("addressLine2"),
        city.alias("addressCity"),
        postal_code.cast("string").alias("addressPostalCode"),
        country.alias("addressCountry"),
        start_date.alias("addressStartDate"),
    )


def optional_address_cell(line_1: Column, line_2: Column, city: Column, postal_code: Column,
                          country: Column, start_date: Column) -> Column:
    """Address cell, or null when address line 1 is null (other fields are then ignored)."""
    return F.when(
        line_1.isNotNull(),
        change_cell(address_value(line_1, line_2, city, postal_code, country, start_date)),
    )


def party_relation_element(party_id: Column, relation_type: Column, relation_start: Column,
                           address_cell: Column) -> Column:
    """One child record of ``partyRelations``."""
    return F.struct(
        change_cell(party_id.cast("string")).alias("partyIdentifier"),
        change_cell(relation_type).alias("partyRelationshipType"),
        change_cell(relation_start).alias("partyRelationStartDateTime"),
        address_cell.alias("partyAddress"),
    )


def contract_payload(account_id: Column, source_sys: Column, start: Column, title_1: Column,
                     title_2: Column, tax_id_type: Column, tax_id: Column, branch_code: Column,
                     country: Column) -> Column:
    """The account part of the contract payload, without ``partyRelations``."""
    return F.struct(
        change_cell(account_id.cast("string")).alias("contractIdentifier"),
        change_cell(source_sys).alias("sourceSystemIdentifier"),
        change_cell(start).alias("contractStartDateTime"),
        change_cell(title_lines(title_1, title_2)).alias("contractTitle"),
        change_cell(tax_identifier(tax_id_type, tax_id)).alias("taxIdentifier"),
        change_cell(branch_code).alias("contractBranchCode"),
        change_cell(country).alias("contractCountry"),
    )


def event_header(event_id: Column | None = None, event_time: Column | None = None, event_type: str = EVENT_TYPE) -> Column:
    """Event header: id (random UUID by default), type, schema version and event time.

    ``event_time`` defaults to the query's start instant, shared by all rows.
    Callers that run several actions should pass one fixed instant instead.
    """
    return F.struct(
        (event_id if event_id is not None else F.expr("uuid()")).alias("eventIdentifier"),
        F.lit(event_type).alias("eventType"),
        F.lit(MAJOR_SCHEMA_VERSION).alias("MajorSchemaVersion"),
        F.lit(MINOR_SCHEMA_VERSION).alias("MinorSchemaVersion"),
        (event_time if event_time is not None else F.current_timestamp()).alias("eventDateTime"),
    )


def event_keys(key: Column, field: str = KEY_FIELD) -> Column:
    """The business key as an array of one name/value pair."""
    return F.array(F.struct(F.lit(field).alias("keyField"), key.cast("string").alias("keyValue")))
