"""Contract event jobs over a folder of Parquet tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
folder holds ``accounts``, ``party_relations`` and ``party_addresses`` (and,
for some jobs, other tables) as Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import cells
from kinfold.functions.json import to_compact_json
from kinfold.operators import contract as ops
from kinfold.operators import oversized
from kinfold.operators.nesting import JOIN_TYPES, attach_arrays, hot_keys, prefixed, skew_join
from kinfold.operators.ordering import with_positions
from kinfold.session import new_work_path
from kinfold.sinks import json_lines, kafka
from kinfold.sinks.tables import write_table
from kinfold.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.accounts(spark, folder), tables.party_relations(spark, folder),
            tables.party_addresses(spark, folder))


def contract_events(spark: SparkSession, folder: str) -> DataFrame:
    """One contract event payload per account row: ``event_key, payload_json``."""
    return ops.contract_events(*_inputs(spark, folder))


def contract_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed message frame handed to the topic writer: ``key, value``."""
    return ops.event_messages(ops.contract_documents(*_inputs(spark, folder)))


# --- the building blocks, one frame each -------------------------------------------------


def event_header(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields per account row: random id, fixed type and version, one run time."""
    header = cells.event_header()
    return tables.accounts(spark, folder).select(
        F.col("account_id").cast("string").alias("event_key"),
        header["eventIdentifier"].alias("event_identifier"),
        header["eventType"].alias("event_type"),
        header["MajorSchemaVersion"].alias("major_version"),
        header["MinorSchemaVersion"].alias("minor_version"),
        header["eventDateTime"].alias("event_time"),
    )


def event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The business key of each account row as a one-element name/value array."""
    key = F.col("account_id").cast("string")
    return tables.accounts(spark, folder).select(
        key.alias("event_key"), to_compact_json(cells.event_keys(key)).alias("keys_json"))


def change_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar account attributes wrapped as INSERT cells."""
    def cell(c):
        return to_compact_json(cells.change_cell(c))
    return tables.accounts(spark, folder).select(
        F.col("account_id").cast("string").alias("event_key"),
        cell(F.col("account_id").cast("string")).alias("id_cell"),
        cell(F.col("source_sys")).alias("source_cell"),
        cell(F.col("account_start_date")).alias("start_cell"),
        cell(F.col("branch_code")).alias("branch_cell"),
        cell(F.col("country")).alias("country_cell"),
    )


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged title-line array cell and its length per account row."""
    titles = cells.title_lines(F.col("legal_title_1"), F.col("legal_title_2"))
    return tables.accounts(spark, folder).select(
        F.col("account_id").cast("string").alias("event_key"),
        to_compact_json(cells.change_cell(titles)).alias("title_cell"),
        F.size(titles).alias("title_count"),
    )


def tax_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tax id type and value as one cell per account row."""
    tax = cells.tax_identifier(F.col("tax_id_type"), F.col("tax_id"))
    return tables.accounts(spark, folder).select(
        F.col("account_id").cast("string").alias("event_key"),
        to_compact_json(cells.change_cell(tax)).alias("tax_cell"),
    )


def optional_address(spark: SparkSession, folder: str) -> DataFrame:
    """The address cell of each address row, null without address line 1."""
    return tables.party_addresses(spark, folder).select(
        "party_id", to_compact_json(ops.address_cell()).alias("address_cell"))


def party_relation_elements(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded child element per relation and matching address."""
    _, relations, addresses = _inputs(spark, folder)
    return ops.relation_elements(relations, addresses).select("account_id", "party_id", "element_json")


def join_party_address(spark: SparkSession, folder: str) -> DataFrame:
    """Relations with their parties' address columns; relations without an address kept."""
    _, relations, addresses = _inputs(spark, folder)
    return ops.relations_with_addresses(relations, addresses)


def nest_party_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's ordered relation elements as a JSON array; one too long for a row continues in further rows."""
    _, relations, addresses = _inputs(spark, folder)
    return ops.nested_relations(relations, addresses).select("account_id", "relation_count", "relations_json")


def join_account_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows with their nested relations; null (not empty) without relations."""
    accounts, relations, addresses = _inputs(spark, folder)
    return attach_arrays(accounts, ops.nested_relations(relations, addresses), "account_id").select(
        F.col("account_id").cast("string").alias("event_key"), "load_date", "relation_count", "relations_json")


def join_tables_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts joined to party relations on account id under every join type, labelled.

    Hot account ids (such as a pooled account) are joined with salting, so
    no join type sends all of one account's relations to one task.
    """
    left = prefixed(tables.accounts(spark, folder).select("account_id", "load_date"), "left_")
    right = prefixed(tables.party_relations(spark, folder).select("account_id", "party_id", "load_date"), "right_")
    frames = []
    hot_left, hot_right = hot_keys(left, "left_account_id"), hot_keys(right, "right_account_id")
    for join_type in JOIN_TYPES:
        joined = skew_join(left, right, "left_account_id", "right_account_id", join_type,
                           hot_left=hot_left, hot_right=hot_right)
        if join_type in ("semi", "anti"):
            joined = joined.select("*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns])
        frames.append(joined.select(
            F.lit(join_type).alias("join_type"), "left_account_id", "left_load_date",
            "right_account_id", "right_party_id", "right_load_date"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each source table, duplicates and null keys included."""
    counts = [
        tables.read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("source"), "rows")
        for name in ("accounts", "party_relations", "party_addresses")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def sort_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Events ranked by numeric account id, null ids first."""
    events = tables.accounts(spark, folder).select("account_id", F.col("account_id").cast("string").alias("event_key"))
    return with_positions(events, [F.col("account_id").asc_nulls_first()]).select("position", "event_key")


def sort_by_event_key(spark: SparkSession, folder: str) -> DataFrame:
    """Events ranked by the text of their key (code point order), null keys first."""
    events = tables.accounts(spark, folder).select(F.col("account_id").cast("string").alias("event_key"))
    return with_positions(events, [F.col("event_key").asc_nulls_first()]).select("position", "event_key")


# --- restricted and summarized runs ----------------------------------------------------------

DEFAULT_LOAD_DATE = dt.date(2024, 1, 1)


def events_for_load_date(accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                         load_date: dt.date) -> DataFrame:
    """Events of one delivery: all three inputs restricted to ``load_date`` first."""
    def on_date(df):
        return df.where(F.col("load_date") == F.lit(load_date))
    return ops.contract_events(on_date(accounts), on_date(relations), on_date(addresses))


def contract_events_for_load_date(spark: SparkSession, folder: str,
                                  load_date: dt.date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Events built only from rows delivered on ``load_date`` (filters reach the scans)."""
    return events_for_load_date(*_inputs(spark, folder), load_date)


def active_contract_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of active accounts only; relations and addresses are not filtered."""
    accounts, relations, addresses = _inputs(spark, folder)
    active = accounts.where(F.col("active_ind") == 1)
    return ops.contract_events(active, ops.relations_of(active, relations), addresses)


def contract_event_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Events per source system and load date, and how many carry relations."""
    docs = ops.contract_documents(*_inputs(spark, folder)).where("part = 0")
    return docs.groupBy("source_sys", "load_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("relation_count").alias("with_relations"),
        F.coalesce(F.sum("relation_count"), F.lit(0)).cast("long").alias("relation_elements"),
    )


def message_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payload sizes per source system, for topic capacity planning."""
    docs = ops.contract_documents(*_inputs(spark, folder)).where("part = 0")
    return docs.groupBy("source_sys").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("payload_bytes").cast("long").alias("total_bytes"),
        F.max("payload_bytes").cast("long").alias("max_bytes"),
        F.max(F.coalesce("relation_count", F.lit(0))).cast("long").alias("max_relations"),
    )


def oversized_events(documents: DataFrame, limit: int = oversized.BROKER_MESSAGE_LIMIT) -> DataFrame:
    """Events whose payload, sized without building it, is over ``limit`` bytes."""
    return documents.where((F.col("payload_bytes") > F.lit(limit)) & (F.col("part") == 0)).select(
        "event_key", "payload_bytes", F.coalesce("relation_count", F.lit(0)).cast("long").alias("relation_count"))


def oversized_event_relations(spark: SparkSession, folder: str, path: str | None = None,
                              topic_options: Mapping[str, str] | None = None) -> DataFrame:
    """Every relation of the events too large for the broker, staged and published as messages of their own.

    Their accounts' other members are sent with the number of relations that belong to them.
    """
    out = path or new_work_path(spark, "oversized")
    accounts, relations, addresses = _inputs(spark, folder)
    elements = write_table(oversized.oversized_relations(accounts, relations, addresses), f"{out}/relations")
    large = accounts.withColumn("event_key", F.col("account_id").cast("string")).join(elements, "event_key", "left_semi")
    events = ops.event_messages(large.withColumn("payload_json", ops.account_payload_json()))
    outbox = write_table(oversized.broker_messages(events, elements), f"{out}/outbox")
    if topic_options:
        kafka.publish(outbox, topic_options)
    return elements


def oversized_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Events too large for the broker: reported, never truncated or split."""
    return oversized_events(ops.contract_documents(*_inputs(spark, folder)))


REVIEW_FRACTION = 0.01
REVIEW_SEED = 20240101


def review_sample(spark: SparkSession, folder: str, fraction: float = REVIEW_FRACTION,
                  seed: int = REVIEW_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of events, with their source system."""
    accounts, relations, addresses = _inputs(spark, folder)
    # Chosen by a hash of the row, so the sample is the same under any partitioning and only its events are built.
    draw = F.pmod(F.xxhash64(F.lit(seed), *accounts.columns), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    drawn = accounts.where(draw)
    docs = ops.contract_documents(drawn, ops.relations_of(drawn, relations), addresses)
    return docs.select("source_sys", "event_key", "payload_json")


# --- sinks -------------------------------------------------------------------------------------


def write_events(documents: DataFrame, path: str, event_time: dt.datetime | None = None,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Write full events (header, keys, payload) as JSON Lines into ``path``.

    ``event_time`` fixes the header time of the
    run; by default it is the write's start.  With ``partition_by`` only the
    partition folders written are replaced.
    """
    when = F.lit(event_time).cast("timestamp") if event_time is not None else None
    msgs = ops.event_messages(documents, event_time=when, keep=partition_by)
    json_lines.write_lines(msgs, path, partition_by=partition_by)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Event lines of a JSON Lines folder with their key and payload text."""
    lines = json_lines.read_lines(spark, path)
    return lines.select(json_lines.event_key_of(F.col("value")).alias("event_key"),
                        json_lines.payload_of(F.col("value")).alias("payload_json"),
                        F.col("value").alias("line"))


def sink_events_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the events to a JSON Lines folder (replacing it) and read the lines back."""
    out = path or new_work_path(spark, "contract-events")
    write_events(ops.contract_documents(*_inputs(spark, folder)), out)
    return read_events(spark, out).select("event_key", "line")


def events_by_load_date_folders(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write events into one folder per load date, then count each folder's events."""
    out = path or new_work_path(spark, "events-by-load-date")
    # A folder per date needs each task's rows in that order; they are sorted before their payloads are encoded.
    write_events(ops.contract_documents(*_inputs(spark, folder), sorted_by=("load_date",)), out, partition_by=("load_date",))
    written = spark.read.text(out)  # partition discovery restores load_date
    key = json_lines.event_key_of(F.col("value"))
    return written.groupBy(F.col("load_date").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(key).alias("distinct_keys"))


def json_roundtrip_check(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Events before writing versus events read back; lists unmatched copies (none when correct).

    Only digests of the payloads are shuffled.
    """
    from kinfold.operators.topic import multiset_difference
    from kinfold.sources.events_json import parse_event_payloads

    out = path or new_work_path(spark, "roundtrip")
    docs = ops.contract_documents(*_inputs(spark, folder))
    write_events(docs, out)
    digest = F.sha2("payload_json", 256).alias("digest")
    before = docs.select("event_key", digest)
    after = parse_event_payloads(json_lines.read_lines(spark, out), "value").select("event_key", digest)
    diff = multiset_difference(before, after, ["event_key"], "digest", ("written", "read"))
    return diff.select("side", F.explode(F.array_repeat("event_key", F.col("copies").cast("int"))).alias("event_key"))


# --- the same jobs stated in plain SQL (used by the tests as independent checks) ------------


def _contract_sql() -> str:
    from importlib.resources import files

    return files("kinfold.plans").joinpath("contract_events.sql").read_text()


def _cell_sql(value: str) -> str:
    return f"""'{{"operation":"INSERT"' || coalesce(',"newValue":' || to_json({value}), '') || '}}'"""


_UTC_SQL = "strftime(timezone('UTC', {}), '%Y-%m-%dT%H:%M:%S.%gZ')"

EVENT_KEYS_SQL = """
SELECT CAST(account_id AS VARCHAR) AS event_key,
       '[{"keyField":"contractIdentifier"' || coalesce(',"keyValue":' || to_json(CAST(account_id AS VARCHAR)), '')
       || '}]' AS keys_json
FROM accounts
"""

CHANGE_CELLS_SQL = f"""
SELECT CAST(account_id AS VARCHAR) AS event_key,
       {_cell_sql("CAST(account_id AS VARCHAR)")} AS id_cell,
       {_cell_sql("source_sys")} AS source_cell,
       {_cell_sql(_UTC_SQL.format("account_start_date"))} AS start_cell,
       {_cell_sql("branch_code")} AS branch_cell,
       {_cell_sql("country")} AS country_cell
FROM accounts
"""

TITLE_LINES_SQL = """
SELECT CAST(account_id AS VARCHAR) AS event_key,
       '{"operation":"INSERT","newValue":[' || concat_ws(',',
           CASE WHEN legal_title_1 IS NOT NULL THEN '{"contractTitleLineType":"lgl_ttl_ln_1","contractTitleLine":' || to_json(legal_title_1) || '}' END,
           CASE WHEN legal_title_2 IS NOT NULL THEN '{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":' || to_json(legal_title_2) || '}' END)
       || ']}' AS title_cell,
       CAST((legal_title_1 IS NOT NULL)::INT + (legal_title_2 IS NOT NULL)::INT AS INTEGER) AS title_count
FROM accounts
"""

TAX_IDENTIFIER_SQL = """
SELECT CAST(account_id AS VARCHAR) AS event_key,
       '{"operation":"INSERT","newValue":{' || concat_ws(',', '"taxIdType":' || to_json(tax_id_type),
                                                        '"taxId":' || to_json(tax_id)) || '}}' AS tax_cell
FROM accounts
"""

OPTIONAL_ADDRESS_SQL = """
SELECT party_id,
       CASE WHEN address_line_1 IS NOT NULL THEN
           '{"operation":"INSERT","newValue":{' || concat_ws(',',
               '"addressLine1":' || to_json(address_line_1),
               '"addressLine2":' || to_json(address_line_2),
               '"addressCity":' || to_json(city),
               '"addressPostalCode":' || to_json(postal_code),
               '"addressCountry":' || to_json(country_of_address),
               '"addressStartDate":' || to_json(strftime(address_start_date, '%Y-%m-%d'))) || '}}'
       END AS address_cell
FROM party_addresses
"""

JOIN_PARTY_ADDRESS_SQL = """
SELECT r.load_date, r.account_id, r.party_id, r.relation_type, r.relation_start_date,
       a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address, a.address_start_date
FROM party_relations r LEFT JOIN party_addresses a ON r.party_id = a.party_id
"""

JOIN_TABLES_SQL = """
SELECT 'inner' AS join_type, a.account_id AS left_account_id, a.load_date AS left_load_date,
       r.account_id AS right_account_id, r.party_id AS right_party_id, r.load_date AS right_load_date
FROM accounts a JOIN party_relations r ON a.account_id = r.account_id
UNION ALL
SELECT 'left', a.account_id, a.load_date, r.account_id, r.party_id, r.load_date
FROM accounts a LEFT JOIN party_relations r ON a.account_id = r.account_id
UNION ALL
SELECT 'right', a.account_id, a.load_date, r.account_id, r.party_id, r.load_date
FROM accounts a RIGHT JOIN party_relations r ON a.account_id = r.account_id
UNION ALL
SELECT 'full', a.account_id, a.load_date, r.account_id, r.party_id, r.load_date
FROM accounts a FULL JOIN party_relations r ON a.account_id = r.account_id
UNION ALL
SELECT 'semi', a.account_id, a.load_date, NULL::BIGINT, NULL::BIGINT, NULL::DATE
FROM accounts a WHERE EXISTS (SELECT 1 FROM party_relations r WHERE r.account_id = a.account_id)
UNION ALL
SELECT 'anti', a.account_id, a.load_date, NULL::BIGINT, NULL::BIGINT, NULL::DATE
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM party_relations r WHERE r.account_id = a.account_id)
"""

SOURCE_ROW_COUNTS_SQL = """
SELECT 'accounts' AS source, count(*) AS rows FROM accounts
UNION ALL SELECT 'party_relations', count(*) FROM party_relations
UNION ALL SELECT 'party_addresses', count(*) FROM party_addresses
"""


def _events_sql(accounts_filter: str = "", inputs_filter: str = "") -> str:
    """The contract events SQL with the accounts (and optionally all inputs) restricted."""
    sql = _contract_sql()
    if accounts_filter:
        sql = sql.replace("FROM accounts a", f"FROM (SELECT * FROM accounts WHERE {accounts_filter}) a")
    if inputs_filter:
        sql = sql.replace("FROM party_relations r", f"FROM (SELECT * FROM party_relations WHERE {inputs_filter}) r")
        sql = sql.replace("LEFT JOIN party_addresses a",
                          f"LEFT JOIN (SELECT * FROM party_addresses WHERE {inputs_filter}) a")
    return sql


ACTIVE_CONTRACT_EVENTS_SQL = _events_sql("active_ind = 1")
CONTRACT_EVENTS_FOR_LOAD_DATE_SQL = _events_sql("load_date = DATE '2024-01-01'", "load_date = DATE '2024-01-01'")

SORT_BY_ACCOUNT_SQL = """
SELECT row_number() OVER (ORDER BY account_id NULLS FIRST) AS position, CAST(account_id AS VARCHAR) AS event_key
FROM accounts
"""

SORT_BY_EVENT_KEY_SQL = """
SELECT row_number() OVER (ORDER BY CAST(account_id AS VARCHAR) NULLS FIRST) AS position,
       CAST(account_id AS VARCHAR) AS event_key
FROM accounts
"""

NEST_PARTY_RELATIONS_SQL = _contract_sql().split("SELECT CAST(a.account_id AS VARCHAR) AS event_key")[0].rstrip() + """
SELECT n.account_id, (SELECT count(*) FROM element e WHERE e.account_id = n.account_id) AS relation_count,
       n.relations_json
FROM nested n
"""

JOIN_ACCOUNT_PARTIES_SQL = _contract_sql().split("SELECT CAST(a.account_id AS VARCHAR) AS event_key")[0].rstrip() + """
SELECT CAST(a.account_id AS VARCHAR) AS event_key, a.load_date,
       CASE WHEN n.account_id IS NOT NULL
            THEN (SELECT count(*) FROM element e WHERE e.account_id = a.account_id) END AS relation_count,
       n.relations_json
FROM accounts a LEFT JOIN nested n ON a.account_id = n.account_id
"""

PARTY_RELATION_ELEMENTS_SQL = _contract_sql().replace("    WHERE r.account_id IS NOT NULL\n", "").split(
    "SELECT CAST(a.account_id AS VARCHAR) AS event_key")[0].rstrip().rsplit("),\nnested AS", 1)[0] + """
)
SELECT account_id, party_id, element_json FROM element
"""

INCREMENTAL_CONTRACT_EVENTS_SQL = _events_sql("load_date > DATE '2024-02-15'")

_DOCS_SQL = _contract_sql().split("SELECT CAST(a.account_id AS VARCHAR) AS event_key")[0].rstrip() + """,
docs AS (
    SELECT a.*, (SELECT count(*) FROM element e WHERE e.account_id = a.account_id AND n.account_id IS NOT NULL)
               AS relation_count,
           n.account_id IS NOT NULL AS has_relations,
""" + "           " + _contract_sql().split("SELECT CAST(a.account_id AS VARCHAR) AS event_key,")[1].split(
    "FROM accounts a")[0].strip().rstrip(",") + """
    FROM accounts a LEFT JOIN nested n ON a.account_id = n.account_id
)
"""

CONTRACT_EVENT_COUNTS_BY_SOURCE_SQL = _DOCS_SQL + """
SELECT source_sys, load_date, count(*) AS events, count(*) FILTER (WHERE has_relations) AS with_relations,
       coalesce(sum(relation_count) FILTER (WHERE has_relations), 0) AS relation_elements
FROM docs GROUP BY source_sys, load_date
"""

MESSAGE_SIZE_PROFILE_SQL = _DOCS_SQL + """
SELECT source_sys, count(*) AS events, sum(octet_length(encode(payload_json)))::BIGINT AS total_bytes,
       max(octet_length(encode(payload_json)))::BIGINT AS max_bytes,
       max(CASE WHEN has_relations THEN relation_count ELSE 0 END) AS max_relations
FROM docs GROUP BY source_sys
"""

OVERSIZED_MESSAGES_SQL = _DOCS_SQL + """
SELECT CAST(account_id AS VARCHAR) AS event_key, octet_length(encode(payload_json))::BIGINT AS payload_bytes,
       CASE WHEN has_relations THEN relation_count ELSE 0 END AS relation_count
FROM docs WHERE octet_length(encode(payload_json)) > 1000000
"""

OVERSIZED_EVENT_RELATIONS_SQL = _DOCS_SQL + """,
large AS (SELECT DISTINCT account_id FROM docs WHERE octet_length(encode(payload_json)) > 1000000)
SELECT CAST(n.account_id AS VARCHAR) AS event_key, e.relation_no, json_array_length(n.relations_json)::BIGINT AS relations,
       CAST(json_extract(n.relations_json, '$[' || (e.relation_no - 1) || ']') AS VARCHAR) AS element_json
FROM nested n JOIN large USING (account_id),
     LATERAL (SELECT unnest(range(1, json_array_length(n.relations_json)::BIGINT + 1)) AS relation_no) e
"""

EVENTS_BY_LOAD_DATE_FOLDERS_SQL = """
SELECT load_date, count(*) AS events, count(DISTINCT account_id) AS distinct_keys FROM accounts GROUP BY load_date
"""

JSON_ROUNDTRIP_CHECK_SQL = "SELECT NULL::VARCHAR AS side, NULL::VARCHAR AS event_key WHERE false"


# --- the whole job ---------------------------------------------------------------------------


def written_messages(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` messages read from a JSON Lines folder of events: exactly the written lines."""
    lines = json_lines.read_lines(spark, path)
    return lines.select(json_lines.event_key_of(F.col("value")).alias("key"), F.col("value"))


def messages_to_send(spark: SparkSession, accounts: DataFrame, relations: DataFrame, addresses: DataFrame, output: str,
                     event_time: dt.datetime, limit: int = oversized.BROKER_MESSAGE_LIMIT) -> DataFrame:
    """The messages for the event lines below ``output``, none over the broker's limit for its relations."""
    elements = write_table(oversized.oversized_relations(accounts, relations, addresses, limit),
                           f"{output.rstrip('/')}_oversized_relations")
    return oversized.broker_messages(written_messages(spark, output), elements, F.lit(event_time).cast("timestamp"))


def run_contract_job(spark: SparkSession, accounts: DataFrame, relations: DataFrame, addresses: DataFrame,
                     output: str, topic_options: dict[str, str] | None = None,
                     event_time: dt.datetime | None = None) -> DataFrame:
    """The contract event job: build the events once, write them, publish the written lines.

    The events are written as JSON Lines to ``output`` (replaced on rerun);
    those over the broker's message limit are also listed in
    ``output + "_oversized"``.  With ``topic_options`` (Kafka writer options carrying
    run-time credentials) the very lines written are published as keyed
    messages, so both sinks see the same event ids and time; an oversized
    event leaves its relations to messages of their own.  Returns the
    report of oversized events.
    """
    when = event_time or dt.datetime.now(dt.UTC)
    docs = ops.contract_documents(accounts, relations, addresses)
    write_events(docs, output, event_time=when)
    oversized_events(docs).write.mode("overwrite").parquet(f"{output.rstrip('/')}_oversized")
    if topic_options:
        kafka.publish(messages_to_send(spark, accounts, relations, addresses, output, when), topic_options)
    return spark.read.parquet(f"{output.rstrip('/')}_oversized")
