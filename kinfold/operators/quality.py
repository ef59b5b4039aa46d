"""Data-quality reports over the delivered master data.

All reports are aggregations and anti-joins; none collects rows per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinfold.functions.text import canonical_code, is_blank


def orphan_relations(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Relations naming no known account; null account ids form one extra group."""
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    orphans = relations.join(known, "account_id", "left_anti")  # null ids never match, so they stay
    return orphans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("relations"),
        F.count_distinct("party_id").alias("parties"),
        F.min("load_date").alias("first_load_date"),
    )


def orphan_addresses(relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Address rows of parties without any relation; null party ids form one extra group."""
    related = relations.select("party_id").where(F.col("party_id").isNotNull()).distinct()
    return addresses.join(related, "party_id", "left_anti").groupBy("party_id").agg(
        F.count(F.lit(1)).alias("address_rows"))


def accounts_without_relations(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Accounts that will be published without party relations."""
    related = relations.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return accounts.where(F.col("account_id").isNotNull()).join(related, "account_id", "left_anti").groupBy(
        "account_id").agg(F.count(F.lit(1)).alias("account_rows"), F.max("load_date").alias("last_load_date"))


def parties_without_address(relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Related parties without an address row carrying line 1."""
    rel = relations.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(
        F.count(F.lit(1)).alias("relations"))
    addr = addresses.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(
        F.count(F.lit(1)).alias("address_rows"),
        F.max(F.col("address_line_1").isNotNull()).alias("has_line_1"))
    joined = rel.join(addr, "party_id", "left")
    return joined.where(~F.coalesce(F.col("has_line_1"), F.lit(False))).select(
        "party_id", "relations", F.coalesce(F.col("address_rows"), F.lit(0)).cast("long").alias("address_rows"))


ADDRESS_VALUE_COLUMNS = ["address_line_1", "address_line_2", "city", "postal_code", "country_of_address",
                         "address_start_date"]


def parties_with_several_addresses(addresses: DataFrame) -> DataFrame:
    """Parties with two or more address rows, and how many distinct addresses those are."""
    return addresses.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(
        F.count(F.lit(1)).alias("address_rows"),
        F.count_distinct(F.struct(*ADDRESS_VALUE_COLUMNS)).alias("distinct_addresses"),
    ).where(F.col("address_rows") >= 2)


def repeated_account_party_pairs(relations: DataFrame) -> DataFrame:
    """Account and party pairs in several relation rows: copies and relation types among them."""
    return relations.where(F.col("account_id").isNotNull() & F.col("party_id").isNotNull()).groupBy(
        "account_id", "party_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*relations.columns)).alias("__distinct"),
        F.count_distinct("relation_type").alias("relation_types"),
    ).where(F.col("rows") >= 2).select(
        "account_id", "party_id", "rows", (F.col("rows") - F.col("__distinct")).alias("identical_rows"),
        "relation_types")


def duplicate_rows(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, extra copies and rows occurring more than once."""
    out = None
    for name, df in frames.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        summary = groups.agg(
            F.sum("__n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("__n") - 1).cast("long").alias("extra_copies"),
            F.sum(F.when(F.col("__n") > 1, 1).otherwise(0)).cast("long").alias("repeated_groups"),
        ).select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                 F.coalesce("extra_copies", F.lit(0)).alias("extra_copies"),
                 F.coalesce("repeated_groups", F.lit(0)).alias("repeated_groups"))
        out = summary if out is None else out.unionByName(summary)
    return out


def column_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blank texts and distinct non-null values.

    Columns are unpivoted to (column, value) pairs so one aggregation handles
    every column, instead of one distinct aggregate per column.
    """
    out = None
    for name, df in frames.items():
        text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     F.lit(c in text_cols).alias("is_text"))
            for c in df.columns
        ]))
        melted = df.select(cells.alias("c")).select("c.*")
        per_value = melted.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
            F.sum(F.when(F.col("is_text") & F.col("value").isNotNull() & is_blank(F.col("value")), F.col("n"))
                  .otherwise(0)).cast("long").alias("blanks"),
            F.count("value").alias("distinct_values"),
        )
        prof = prof.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                           "distinct_values")
        out = prof if out is None else out.unionByName(prof)
    return out


def code_values(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Delivered code values with their trimmed upper-case form and how many variants share it."""
    out = None
    for label, (df, col) in columns.items():
        vals = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("column_name"), "value", "rows")
        out = vals if out is None else out.unionByName(vals)
    out = out.withColumn("canonical", canonical_code(F.col("value")))
    # One row per distinct delivered value: small enough for a window per canonical form.
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "canonical"))
    return out.select("column_name", "value", "canonical", "rows", variants.alias("variants"))
