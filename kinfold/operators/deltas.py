"""What each delivery changed in every account's contract event.

An account's state at a load date is its event payload made from all rows
delivered until then.  No state is ever built: the account part is compared
row by row, and each relation element is a pair of dates, the one on which it
enters its account's event and the one on which it leaves again.  An element
leaves only when the first address of its party arrives: until then the
relation stands there without an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.json import add_member, to_compact_json, value_json
from kinfold.operators import contract
from kinfold.operators.nesting import attach_children

COLUMNS = ("load_date", "event_key", "member", "operation", "new_value", "old_value")
_COPIES_AT_ONCE = 10_000


def _delivered(table: DataFrame, key: str) -> DataFrame:
    return table.where(F.col(key).isNotNull() & F.col("load_date").isNotNull())


def account_changes(accounts: DataFrame) -> DataFrame:
    """Changed members of the account part: one row per load date, account and member with another value.

    Of several rows on one load date the one whose payload text is least counts.
    """
    payloads = _delivered(accounts, "account_id").select("account_id", "load_date", contract.account_payload().alias("payload"))
    members = payloads.schema["payload"].dataType.names
    values = F.struct(*[value_json(F.col("payload")[m]["newValue"]).alias(m) for m in members])
    states = payloads.select("account_id", "load_date", to_compact_json(F.col("payload")).alias("text"), values.alias("new")).groupBy(
        "account_id", "load_date").agg(F.min_by("new", "text").alias("new"))
    compared = states.withColumn("old", F.lag("new").over(Window.partitionBy("account_id").orderBy("load_date")))
    cells = F.array(*[F.struct(F.lit(m).alias("member"), F.col("new")[m].alias("new_value"), F.col("old")[m].alias("old_value"))
                      for m in members])
    operation = F.when(F.col("old").isNull(), "INSERT").otherwise("UPDATE")
    return compared.select("load_date", F.col("account_id").cast("string").alias("event_key"), operation.alias("operation"),
                           F.inline(cells)).where(~F.col("new_value").eqNullSafe(F.col("old_value"))).select(*COLUMNS)


def _address_versions(addresses: DataFrame) -> DataFrame:
    """Each address from its load date on, and per party the time without any until the first one."""
    dated = _delivered(addresses, "party_id")
    none = [F.lit(None).cast(dated.schema[c].dataType).alias(c) for c in contract.ADDRESS_COLUMNS]
    missing = dated.groupBy("party_id").agg(F.min("load_date").alias("until")).select(
        "party_id", *none, F.lit(None).cast("date").alias("since"), "until")
    return dated.select("party_id", *contract.ADDRESS_COLUMNS, F.col("load_date").alias("since"),
                        F.lit(None).cast("date").alias("until")).unionByName(missing)


def relation_changes(accounts: DataFrame, relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Relation elements that accounts gained or lost, one row per element and copy.

    Gains and losses are added up per account, load date and element, so an
    element replaced by an equal one is no change.
    """
    first = _delivered(accounts, "account_id").groupBy("account_id").agg(F.min("load_date").alias("first_state"))
    pairs = attach_children(_delivered(relations, "account_id").join(first, "account_id"), _address_versions(addresses), "party_id")
    gained = pairs.withColumn("gained", F.greatest("load_date", "since", "first_state")).where("until IS NULL OR until > gained")
    steps = F.array(F.struct(F.col("gained").alias("load_date"), F.lit(1).alias("step")),
                    F.struct(F.col("until").alias("load_date"), F.lit(-1).alias("step")))
    net = gained.select("account_id", contract.relation_element_json().alias("element"), F.inline(steps)).where(
        "load_date IS NOT NULL").groupBy("account_id", "load_date", "element").agg(F.sum("step").alias("net")).where("net <> 0")
    # Copies are listed in blocks, so that no array grows with their number.
    blocks = net.withColumn("from", F.explode(F.sequence(F.lit(0), F.abs("net") - 1, F.lit(_COPIES_AT_ONCE).cast("long"))))
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(_COPIES_AT_ONCE), F.abs("net") - F.col("from")))))
    is_gain = F.col("net") > 0
    return copies.select("load_date", F.col("account_id").cast("string").alias("event_key"), F.lit("partyRelations").alias("member"),
                         F.when(is_gain, "INSERT").otherwise("DELETE").alias("operation"),
                         F.when(is_gain, F.col("element")).alias("new_value"), F.when(~is_gain, F.col("element")).alias("old_value"))


def delivery_deltas(accounts: DataFrame, relations: DataFrame, addresses: DataFrame) -> DataFrame:
    """``load_date, event_key, member, operation, new_value, old_value``: what each delivery changed in each event.

    Applied by load date, an account's rows give its latest state.  Rows
    without an account id or load date are left out, and so are relations of
    accounts never delivered.
    """
    return account_changes(accounts).unionByName(relation_changes(accounts, relations, addresses))


def delta_messages(deltas: DataFrame, event_time: Column | None = None) -> DataFrame:
    """``load_date, key, value``: one event per difference, its payload holding the load date and the changed member."""
    cell = F.concat(F.lit('{"operation":"'), "operation", F.lit('"'), F.coalesce(F.concat(F.lit(',"newValue":'), "new_value"), F.lit("")),
                    F.coalesce(F.concat(F.lit(',"oldValue":'), "old_value"), F.lit("")), F.lit("}"))
    dated = to_compact_json(F.struct(F.col("load_date").alias("loadDate"), F.col("member").alias("changedMember")))
    return contract.event_messages(deltas.select("load_date", "event_key", add_member(dated, "change", cell).alias("payload_json")),
                                   event_time=event_time, keep=("load_date",), event_type="MDM-Contract-Change")
