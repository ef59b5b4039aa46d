"""Change-feed and snapshot jobs over a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators import changes as ops
from kinfold.operators import snapshots
from kinfold.session import new_work_path
from kinfold.sinks.tables import write_keyed_table
from kinfold.sources import tables
from kinfold.streaming.common import VersionedTable

DEFAULT_AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.UTC)
DEFAULT_DIFF_DATES = (dt.date(2024, 1, 31), dt.date(2024, 3, 31))


def latest_account_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each account: a row of its most recent load date."""
    return snapshots.latest_snapshot(tables.accounts(spark, folder))


def account_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts delivered on several load dates, with their number of versions."""
    return snapshots.restatements(tables.accounts(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str, first: dt.date = DEFAULT_DIFF_DATES[0],
                  second: dt.date = DEFAULT_DIFF_DATES[1]) -> DataFrame:
    """Accounts as of ``second`` classified against their state as of ``first``."""
    return snapshots.snapshot_diff(tables.accounts(spark, folder), first, second)


def dedup_account_changes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The change feed with redelivered copies removed, written as a table keyed by change_id."""
    deduped = ops.dedup_changes(tables.account_changes(spark, folder))
    table = write_keyed_table(deduped, path or new_work_path(spark, "changes-dedup"), ["change_id"])
    return table.select("change_id", "account_id", "op", "changed_at", "received_at", "copies")


def apply_account_changes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Latest delivered state with every change upserted in commit order, merged into the master table.

    The master is a versioned table: version -1 holds the delivered state,
    version 0 the merge of the change feed.  The merge keeps each account's
    applied order key, so merging the same changes again leaves the content
    unchanged and a rerun is harmless.
    """
    master = VersionedTable(spark, path or new_work_path(spark, "account-master"))
    snapshot = snapshots.latest_snapshot(tables.accounts(spark, folder))
    master.write(ops.master_from_snapshot(snapshot), -1)
    master.write(ops.merge_changes(master.read(), tables.account_changes(spark, folder)), 0)
    return ops.visible_master(master.read())


def account_state_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each account's state at ``as_of`` from the change feed alone."""
    return ops.state_as_of(tables.account_changes(spark, folder), as_of)


def account_scd2_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Type-2 account history with validity intervals, written as a table keyed by account and version.

    Each version is closed (``valid_to`` set, ``is_current`` false) by the
    account's next applied change.
    """
    history = ops.scd2_history(tables.account_changes(spark, folder))
    return write_keyed_table(history, path or new_work_path(spark, "account-history"), ["account_id", "version"])


def attribute_change_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per-attribute INSERT, UPDATE and DELETE cells with old and new values."""
    return ops.attribute_change_cells(tables.account_changes(spark, folder))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived late or were overtaken by a later change of their account."""
    return ops.late_changes(tables.account_changes(spark, folder))


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily change, delivery and account counts per operation."""
    return ops.daily_change_counts(tables.account_changes(spark, folder))


def deleted_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose last applied change deletes them."""
    return ops.deleted_accounts(tables.account_changes(spark, folder)).select("account_id", "event_key")




# --- the same jobs stated in plain SQL (used by the tests as independent checks) ------------

_APPLIED_CTE = """
applied AS (
    SELECT * EXCLUDE (rn), upper(trim(op)) AS op_norm
    FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM account_changes)
    WHERE rn = 1 AND upper(trim(op)) IN ('I', 'U', 'D')
)"""

ACCOUNT_RESTATEMENTS_SQL = """
SELECT account_id, count(*) AS deliveries, count(DISTINCT load_date) AS load_dates,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(DISTINCT (active_ind, source_sys, account_start_date, legal_title_1, legal_title_2, tax_id_type,
                       tax_id, branch_code, country)) AS versions
FROM accounts WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(DISTINCT load_date) >= 2
"""

DEDUP_ACCOUNT_CHANGES_SQL = """
SELECT change_id, any_value(account_id) AS account_id, any_value(op) AS op, any_value(changed_at) AS changed_at,
       any_value(received_at) AS received_at, count(*) AS copies
FROM account_changes GROUP BY change_id
"""

ACCOUNT_STATE_AS_OF_SQL = "WITH " + _APPLIED_CTE + """,
last AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM applied WHERE changed_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
)
SELECT account_id, source_sys, active_ind, legal_title_1, legal_title_2, tax_id_type, tax_id, branch_code, country,
       change_id AS as_of_change_id
FROM last WHERE rn = 1 AND op_norm <> 'D'
"""

ACCOUNT_SCD2_HISTORY_SQL = "WITH " + _APPLIED_CTE + """,
seq AS (
    SELECT *, lead(changed_at) OVER w AS valid_to,
           sum(CASE WHEN op_norm <> 'D' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS version
    FROM applied WINDOW w AS (PARTITION BY account_id ORDER BY changed_at, change_id)
)
SELECT account_id, source_sys, active_ind, legal_title_1, legal_title_2, tax_id_type, tax_id, branch_code, country,
       CAST(version AS INTEGER) AS version, change_id, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM seq WHERE op_norm <> 'D'
"""

LATE_CHANGES_SQL = """
WITH first AS (
    SELECT change_id, any_value(account_id) AS account_id, any_value(changed_at) AS changed_at,
           min(received_at) AS received_at
    FROM account_changes GROUP BY change_id
), x AS (
    SELECT change_id, account_id,
           CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
           coalesce(min(received_at) OVER (PARTITION BY account_id ORDER BY changed_at, change_id
                                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < received_at, false)
               AS overtaken
    FROM first
)
SELECT * FROM x WHERE delay_seconds > 3600 OR overtaken
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, op, count(DISTINCT change_id) AS changes,
       count(*) AS deliveries, count(DISTINCT account_id) AS accounts
FROM account_changes GROUP BY ALL
"""

STREAM_DEDUP_CHANGES_SQL = """
SELECT DISTINCT change_id, account_id, op, changed_at, received_at FROM account_changes
"""

# The latest delivered row per account; among rows of the same latest date the
# row that is greatest column by column (nulls lowest), as the Spark job picks.
LATEST_ACCOUNT_SNAPSHOT_SQL = """
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS deliveries,
           row_number() OVER (PARTITION BY account_id ORDER BY load_date DESC, active_ind DESC NULLS LAST,
               source_sys DESC NULLS LAST, account_start_date DESC NULLS LAST, legal_title_1 DESC NULLS LAST,
               legal_title_2 DESC NULLS LAST, tax_id_type DESC NULLS LAST, tax_id DESC NULLS LAST,
               branch_code DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM accounts WHERE account_id IS NOT NULL
)
SELECT account_id, load_date, deliveries, active_ind, source_sys, account_start_date, legal_title_1, legal_title_2,
       tax_id_type, tax_id, branch_code, country
FROM r WHERE rn = 1
"""

APPLY_ACCOUNT_CHANGES_SQL = "WITH " + _APPLIED_CTE + """,
snapshot AS (""" + LATEST_ACCOUNT_SNAPSHOT_SQL + """),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                   FROM applied) WHERE rn = 1
)
SELECT coalesce(l.account_id, s.account_id) AS account_id,
       CASE WHEN l.account_id IS NULL THEN s.source_sys ELSE l.source_sys END AS source_sys,
       CASE WHEN l.account_id IS NULL THEN s.active_ind ELSE l.active_ind END AS active_ind,
       CASE WHEN l.account_id IS NULL THEN s.legal_title_1 ELSE l.legal_title_1 END AS legal_title_1,
       CASE WHEN l.account_id IS NULL THEN s.legal_title_2 ELSE l.legal_title_2 END AS legal_title_2,
       CASE WHEN l.account_id IS NULL THEN s.tax_id_type ELSE l.tax_id_type END AS tax_id_type,
       CASE WHEN l.account_id IS NULL THEN s.tax_id ELSE l.tax_id END AS tax_id,
       CASE WHEN l.account_id IS NULL THEN s.branch_code ELSE l.branch_code END AS branch_code,
       CASE WHEN l.account_id IS NULL THEN s.country ELSE l.country END AS country,
       l.change_id AS last_change_id
FROM snapshot s FULL JOIN last l ON s.account_id = l.account_id
WHERE l.account_id IS NULL OR l.op_norm <> 'D'
"""

SNAPSHOT_DIFF_SQL = """
WITH a AS (SELECT * FROM accounts WHERE account_id IS NOT NULL),
s1 AS (
    SELECT DISTINCT a.* EXCLUDE (load_date) FROM a
    JOIN (SELECT account_id, max(load_date) AS d FROM a WHERE load_date <= DATE '2024-01-31' GROUP BY account_id) m
      ON a.account_id = m.account_id AND a.load_date = m.d
),
s2 AS (
    SELECT DISTINCT a.* EXCLUDE (load_date) FROM a
    JOIN (SELECT account_id, max(load_date) AS d FROM a WHERE load_date <= DATE '2024-03-31' GROUP BY account_id) m
      ON a.account_id = m.account_id AND a.load_date = m.d
),
n1 AS (SELECT account_id, count(*) AS n FROM s1 GROUP BY account_id),
n2 AS (SELECT account_id, count(*) AS n FROM s2 GROUP BY account_id),
differs AS (
    SELECT account_id FROM (SELECT * FROM s1 EXCEPT SELECT * FROM s2)
    UNION SELECT account_id FROM (SELECT * FROM s2 EXCEPT SELECT * FROM s1 WHERE account_id IN (SELECT account_id FROM s1))
),
single AS (
    SELECT s1.account_id,
           list_filter([
               CASE WHEN s1.active_ind IS DISTINCT FROM s2.active_ind THEN 'active_ind' END,
               CASE WHEN s1.source_sys IS DISTINCT FROM s2.source_sys THEN 'source_sys' END,
               CASE WHEN s1.account_start_date IS DISTINCT FROM s2.account_start_date THEN 'account_start_date' END,
               CASE WHEN s1.legal_title_1 IS DISTINCT FROM s2.legal_title_1 THEN 'legal_title_1' END,
               CASE WHEN s1.legal_title_2 IS DISTINCT FROM s2.legal_title_2 THEN 'legal_title_2' END,
               CASE WHEN s1.tax_id_type IS DISTINCT FROM s2.tax_id_type THEN 'tax_id_type' END,
               CASE WHEN s1.tax_id IS DISTINCT FROM s2.tax_id THEN 'tax_id' END,
               CASE WHEN s1.branch_code IS DISTINCT FROM s2.branch_code THEN 'branch_code' END,
               CASE WHEN s1.country IS DISTINCT FROM s2.country THEN 'country' END], lambda x: x IS NOT NULL) AS cols
    FROM s1 JOIN s2 ON s1.account_id = s2.account_id
    WHERE s1.account_id IN (SELECT account_id FROM n1 WHERE n = 1) AND s1.account_id IN (SELECT account_id FROM n2 WHERE n = 1)
)
SELECT n2.account_id,
       CASE WHEN n1.account_id IS NULL THEN 'INSERT' WHEN d.account_id IS NOT NULL THEN 'UPDATE' ELSE 'UNCHANGED' END
           AS change,
       CASE WHEN n1.account_id IS NOT NULL THEN single.cols END AS changed_columns
FROM n2 LEFT JOIN n1 ON n1.account_id = n2.account_id
LEFT JOIN (SELECT DISTINCT account_id FROM differs) d ON d.account_id = n2.account_id
LEFT JOIN single ON single.account_id = n2.account_id
"""

ATTRIBUTE_CHANGE_CELLS_SQL = "WITH " + _APPLIED_CTE + """,
seq AS (
    SELECT *, lag(op_norm) OVER w AS prev_op,
           lag(source_sys) OVER w AS p_source_sys, lag(active_ind) OVER w AS p_active_ind,
           lag(legal_title_1) OVER w AS p_legal_title_1, lag(legal_title_2) OVER w AS p_legal_title_2,
           lag(tax_id_type) OVER w AS p_tax_id_type, lag(tax_id) OVER w AS p_tax_id,
           lag(branch_code) OVER w AS p_branch_code, lag(country) OVER w AS p_country
    FROM applied WINDOW w AS (PARTITION BY account_id ORDER BY changed_at, change_id)
),
cells AS (
    SELECT change_id, account_id, op_norm, coalesce(prev_op IN ('I', 'U'), false) AS had, attribute, old, new
    FROM seq, (VALUES ('source_sys'), ('active_ind'), ('legal_title_1'), ('legal_title_2'), ('tax_id_type'),
                      ('tax_id'), ('branch_code'), ('country')) v(attribute),
    LATERAL (SELECT CASE attribute WHEN 'source_sys' THEN p_source_sys WHEN 'active_ind' THEN CAST(p_active_ind AS VARCHAR)
                     WHEN 'legal_title_1' THEN p_legal_title_1 WHEN 'legal_title_2' THEN p_legal_title_2
                     WHEN 'tax_id_type' THEN p_tax_id_type WHEN 'tax_id' THEN p_tax_id
                     WHEN 'branch_code' THEN p_branch_code ELSE p_country END AS old,
                    CASE attribute WHEN 'source_sys' THEN source_sys WHEN 'active_ind' THEN CAST(active_ind AS VARCHAR)
                     WHEN 'legal_title_1' THEN legal_title_1 WHEN 'legal_title_2' THEN legal_title_2
                     WHEN 'tax_id_type' THEN tax_id_type WHEN 'tax_id' THEN tax_id
                     WHEN 'branch_code' THEN branch_code ELSE country END AS new)
)
SELECT change_id, attribute, account_id,
       CASE WHEN op_norm <> 'D' AND NOT had AND new IS NOT NULL THEN 'INSERT'
            WHEN op_norm <> 'D' AND had AND old IS DISTINCT FROM new THEN 'UPDATE'
            WHEN op_norm = 'D' AND had AND old IS NOT NULL THEN 'DELETE' END AS operation,
       CASE WHEN had THEN old END AS old_value,
       CASE WHEN op_norm <> 'D' THEN new END AS new_value
FROM cells
WHERE (op_norm <> 'D' AND NOT had AND new IS NOT NULL) OR (op_norm <> 'D' AND had AND old IS DISTINCT FROM new)
   OR (op_norm = 'D' AND had AND old IS NOT NULL)
"""


def _change_events_sql() -> str:
    """Change events in SQL: the contract payload over each applied change's after-image (no start date)."""
    from importlib.resources import files

    events = files("kinfold.plans").joinpath("contract_events.sql").read_text()
    body = "\n".join(line for line in events.splitlines() if not line.startswith("--")).lstrip()
    body = body.replace("SELECT CAST(a.account_id AS VARCHAR) AS event_key,",
                        "SELECT a.change_id, a.op_norm, CAST(a.account_id AS VARCHAR) AS event_key,")
    body = body.replace("FROM accounts a", """FROM (
    SELECT * EXCLUDE (rn), upper(trim(op)) AS op_norm, NULL::TIMESTAMPTZ AS account_start_date
    FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM account_changes)
    WHERE rn = 1 AND upper(trim(op)) IN ('I', 'U', 'D')) a""")
    return ("SELECT change_id, event_key, CASE WHEN op_norm = 'D' THEN NULL ELSE payload_json END AS payload_json "
            f"FROM ({body})")


STREAM_CHANGE_EVENTS_SQL = _change_events_sql()
