"""A second entity mapping: customers with their orders as one change-cell event each.

It reuses the contract machinery: cells, size-gated nesting and member
splicing, applied to the shared order tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import change_cell
from kinfold.functions.json import add_member, to_compact_json
from kinfold.operators.contract import MAX_PAYLOAD_BYTES
from kinfold.operators.nesting import attach_arrays, nest_children


def order_elements(orders: DataFrame) -> DataFrame:
    """``o_custkey, o_orderkey, element_json`` per order."""
    element = F.struct(
        change_cell(F.col("o_orderkey").cast("string")).alias("orderIdentifier"),
        change_cell(F.col("o_orderstatus")).alias("orderStatus"),
        change_cell(F.to_date("o_orderdate")).alias("orderDate"),
        change_cell(F.col("o_totalprice").cast("decimal(18,2)").cast("string")).alias("orderTotal"),
    )
    return orders.select("o_custkey", "o_orderkey", to_compact_json(element).alias("element_json"))


def customer_events(customers: DataFrame, orders: DataFrame, nations: DataFrame,
                    max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``event_key, payload_json``: one event per customer row with its orders sorted by order key."""
    nested = nest_children(order_elements(orders), "o_custkey", "element_json", ["o_orderkey"], max_bytes)
    nation = nations.select(F.col("n_nationkey"), F.col("n_name"))
    cust = customers.join(nation, customers["c_nationkey"] == nation["n_nationkey"], "left")
    docs = attach_arrays(cust, nested.withColumnRenamed("o_custkey", "c_custkey"), "c_custkey")
    head = to_compact_json(F.struct(
        change_cell(F.col("c_custkey").cast("string")).alias("customerIdentifier"),
        change_cell(F.col("c_name")).alias("customerName"),
        change_cell(F.col("n_name")).alias("customerNation"),
        change_cell(F.col("c_mktsegment")).alias("customerSegment"),
    ))
    payload = F.when(F.col("child_count").isNull(), head).otherwise(add_member(head, "orders", F.col("array_json")))
    return docs.select(F.col("c_custkey").cast("string").alias("event_key"), payload.alias("payload_json"))
