"""Declared schemas of the master-data tables and readers that apply them.

Every reader applies a fixed schema instead of inferring one, so a renamed or
missing column fails loudly and the scan only reads the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("active_ind", T.IntegerType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("source_sys", T.StringType()),
    T.StructField("account_start_date", T.TimestampType()),
    T.StructField("legal_title_1", T.StringType()),
    T.StructField("legal_title_2", T.StringType()),
    T.StructField("tax_id_type", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("country", T.StringType()),
])

RELATIONS_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("party_id", T.LongType()),
    T.StructField("relation_type", T.StringType()),
    T.StructField("relation_start_date", T.TimestampType()),
])

ADDRESSES_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("party_id", T.LongType()),
    T.StructField("address_line_1", T.StringType()),
    T.StructField("address_line_2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("country_of_address", T.StringType()),
    T.StructField("address_start_date", T.DateType()),
])

# The eight account attributes a change carries (full after-image).
ACCOUNT_ATTRIBUTES = [
    "source_sys", "active_ind", "legal_title_1", "legal_title_2",
    "tax_id_type", "tax_id", "branch_code", "country",
]

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_sys", T.StringType()),
    T.StructField("active_ind", T.IntegerType()),
    T.StructField("legal_title_1", T.StringType()),
    T.StructField("legal_title_2", T.StringType()),
    T.StructField("tax_id_type", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("country", T.StringType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

MATCH_LABELS_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("party_id_a", T.LongType()),
    T.StructField("party_id_b", T.LongType()),
    T.StructField("is_match", T.IntegerType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

SEND_LOG_SCHEMA = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value_sha256", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS_SCHEMA,
    "party_relations": RELATIONS_SCHEMA,
    "party_addresses": ADDRESSES_SCHEMA,
    "account_changes": CHANGES_SCHEMA,
    "raw_feed_lines": FEED_LINES_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
    "party_match_labels": MATCH_LABELS_SCHEMA,
    "send_log": SEND_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over all task slots.

    A scan splits by file and row group, so a small table stored as one row
    group is read by a single task and every per-row step before the first
    shuffle would run on one core.  Such input is redistributed round-robin
    to the default parallelism; a scan that already has that many splits (any
    large table) is returned unchanged, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, folder: str, name: str, spread_input: bool = True) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``.

    Known tables are read with their declared schema; other tables (such as
    the shared order tables) are read as stored.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return spread(df) if spread_input else df


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def party_relations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_relations")


def party_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_addresses")


def account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_changes")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_feed_lines")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def send_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "send_log")


def match_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_match_labels")
