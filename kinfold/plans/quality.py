"""Data-quality and profiling jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import quality, sketches
from kinfold.sources import tables

_SOURCES = ("accounts", "party_relations", "party_addresses")


def orphan_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Relations whose account is missing; the events drop them."""
    return quality.orphan_relations(tables.accounts(spark, folder), tables.party_relations(spark, folder))


def orphan_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of parties without relations; they never reach an event."""
    return quality.orphan_addresses(tables.party_relations(spark, folder), tables.party_addresses(spark, folder))


def accounts_without_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts published without party relations."""
    return quality.accounts_without_relations(tables.accounts(spark, folder), tables.party_relations(spark, folder))


def parties_without_address(spark: SparkSession, folder: str) -> DataFrame:
    """Related parties whose events carry no address."""
    return quality.parties_without_address(tables.party_relations(spark, folder),
                                           tables.party_addresses(spark, folder))


def parties_with_several_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Parties with more than one address row."""
    return quality.parties_with_several_addresses(tables.party_addresses(spark, folder))


def repeated_account_party_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Account and party pairs occurring in several relation rows."""
    return quality.repeated_account_party_pairs(tables.party_relations(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per delivered master-data table."""
    names = (*_SOURCES, "account_changes")
    return quality.duplicate_rows({n: tables.read_table(spark, folder, n) for n in names})


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks and distinct values of every column of the three source tables."""
    return quality.column_profile({n: tables.read_table(spark, folder, n) for n in _SOURCES})


def code_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Case and spacing variants of delivered code values."""
    acc = tables.accounts(spark, folder)
    rel = tables.party_relations(spark, folder)
    return quality.code_values({
        "accounts.source_sys": (acc, "source_sys"),
        "accounts.tax_id_type": (acc, "tax_id_type"),
        "accounts.country": (acc, "country"),
        "party_relations.relation_type": (rel, "relation_type"),
    })


def approx_distinct_by_relation_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct parties and accounts per relation type."""
    return sketches.approx_distinct_by(tables.party_relations(spark, folder), "relation_type",
                                       {"parties": "party_id", "accounts": "account_id"}).select(
        "relation_type", "rows", "parties", "accounts")


def relation_fanout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of relations per account."""
    return sketches.fanout_quantiles(tables.party_relations(spark, folder), "account_id")


def top_accounts_by_relations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts with most relation rows."""
    return sketches.top_keys(tables.party_relations(spark, folder), "account_id", "party_id", 20)


# --- the same reports stated in plain SQL (used by the tests as independent checks) ---------

ORPHAN_RELATIONS_SQL = """
SELECT r.account_id, count(*) AS relations, count(DISTINCT r.party_id) AS parties, min(r.load_date) AS first_load_date
FROM party_relations r
WHERE r.account_id IS NULL OR r.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY r.account_id
"""

ORPHAN_ADDRESSES_SQL = """
SELECT a.party_id, count(*) AS address_rows
FROM party_addresses a
WHERE a.party_id IS NULL OR a.party_id NOT IN (SELECT party_id FROM party_relations WHERE party_id IS NOT NULL)
GROUP BY a.party_id
"""

ACCOUNTS_WITHOUT_RELATIONS_SQL = """
SELECT account_id, count(*) AS account_rows, max(load_date) AS last_load_date
FROM accounts
WHERE account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM party_relations WHERE account_id IS NOT NULL)
GROUP BY account_id
"""

PARTIES_WITHOUT_ADDRESS_SQL = """
SELECT r.party_id, count(*) AS relations,
       coalesce((SELECT count(*) FROM party_addresses a WHERE a.party_id = r.party_id), 0) AS address_rows
FROM party_relations r
WHERE r.party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_addresses a WHERE a.party_id = r.party_id AND a.address_line_1 IS NOT NULL)
GROUP BY r.party_id
"""

PARTIES_WITH_SEVERAL_ADDRESSES_SQL = """
SELECT party_id, count(*) AS address_rows,
       count(DISTINCT (address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date))
           AS distinct_addresses
FROM party_addresses
WHERE party_id IS NOT NULL
GROUP BY party_id
HAVING count(*) >= 2
"""

REPEATED_ACCOUNT_PARTY_PAIRS_SQL = """
SELECT account_id, party_id, count(*) AS rows,
       count(*) - count(DISTINCT (load_date, account_id, party_id, relation_type, relation_start_date))
           AS identical_rows,
       count(DISTINCT relation_type) AS relation_types
FROM party_relations
WHERE account_id IS NOT NULL AND party_id IS NOT NULL
GROUP BY account_id, party_id
HAVING count(*) >= 2
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH g AS (
    SELECT 'accounts' AS t, count(*) AS n FROM accounts
    GROUP BY load_date, active_ind, account_id, source_sys, account_start_date, legal_title_1, legal_title_2,
             tax_id_type, tax_id, branch_code, country
    UNION ALL
    SELECT 'party_relations', count(*) FROM party_relations
    GROUP BY load_date, account_id, party_id, relation_type, relation_start_date
    UNION ALL
    SELECT 'party_addresses', count(*) FROM party_addresses
    GROUP BY load_date, party_id, address_line_1, address_line_2, city, postal_code, country_of_address,
             address_start_date
    UNION ALL
    SELECT 'account_changes', count(*) FROM account_changes
    GROUP BY change_id, account_id, op, changed_at, received_at, source_sys, active_ind, legal_title_1,
             legal_title_2, tax_id_type, tax_id, branch_code, country
)
SELECT t AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, sum(n - 1)::BIGINT AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM g GROUP BY t
"""

CODE_VALUE_REPORT_SQL = """
WITH v AS (
    SELECT 'accounts.source_sys' AS column_name, source_sys AS value FROM accounts
    UNION ALL SELECT 'accounts.tax_id_type', tax_id_type FROM accounts
    UNION ALL SELECT 'accounts.country', country FROM accounts
    UNION ALL SELECT 'party_relations.relation_type', relation_type FROM party_relations
), c AS (
    SELECT column_name, value, upper(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS rows
    FROM v WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value, canonical, rows, count(*) OVER (PARTITION BY column_name, canonical) AS variants FROM c
"""

TOP_ACCOUNTS_BY_RELATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, account_id) AS INTEGER) AS rank, account_id,
       count(*) AS relations, count(DISTINCT party_id) AS parties
FROM party_relations WHERE account_id IS NOT NULL
GROUP BY account_id
ORDER BY rank LIMIT 20
"""


def _profile_sql() -> str:
    """Per table and column: rows, nulls, blank texts and distinct values, one SELECT per column."""
    parts = []
    for table in _SOURCES:
        for field in tables.SCHEMAS[table].fields:
            c = field.name
            text = field.dataType.typeName() == "string"
            blanks = f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))" if text else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, {blanks} AS blanks, "
                         f"count(DISTINCT {c}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()
