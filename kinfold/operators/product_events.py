"""Products as entities: one event per product with its suppliers and the order lines that each of them served."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import change_cell
from kinfold.functions.json import add_member, to_compact_json
from kinfold.operators.contract import MAX_PAYLOAD_BYTES
from kinfold.operators.nesting import attach_arrays, nest_children

_LINE_SORT = ["l_orderkey", "l_linenumber", "l_shipdate"]


def supplied_lines(lines: DataFrame, orders: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``l_partkey, l_suppkey, lines_json``: the ordered lines of each product and supplier; no supplier counts as one."""
    def encoded(line: Column | Mapping[str, Column]) -> Column:
        return to_compact_json(F.struct(change_cell(line["l_orderkey"].cast("string")).alias("orderIdentifier"),
                                        change_cell(F.to_date(line["o_orderdate"])).alias("orderDate"),
                                        change_cell(line["l_linenumber"]).alias("lineNumber"),
                                        change_cell(F.to_date(line["l_shipdate"])).alias("shipDate")))

    dated = lines.where("l_partkey IS NOT NULL").join(orders.select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    children = dated.select(F.struct("l_partkey", "l_suppkey").alias("served"), *_LINE_SORT, "o_orderdate")
    return nest_children(children, "served", encoded, _LINE_SORT, max_bytes, ("o_orderdate",)).select("served.*", "part", F.col("array_json").alias("lines_json"))


def product_events(products: DataFrame, suppliers: DataFrame, lines: DataFrame, orders: DataFrame,
                   max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """``event_key, payload_json``: one event per row of ``products``.

    An array over ``max_bytes`` continues in further elements or rows, which repeat the other members.
    """
    served = supplied_lines(lines, orders, max_bytes).join(
        suppliers.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"), "left")
    supplier = to_compact_json(F.struct(change_cell(F.col("l_suppkey").cast("string")).alias("supplierIdentifier"),
                                        change_cell(F.col("s_name")).alias("supplierName")))
    elements = served.select(F.col("l_partkey").alias("p_partkey"), "l_suppkey", "part",
                             add_member(supplier, "orderLines", F.col("lines_json")).alias("supplier_json"))
    nested = nest_children(elements, "p_partkey", "supplier_json", ["l_suppkey", "part"], max_bytes).select(
        "p_partkey", "part", F.col("array_json").alias("suppliers_json"))
    product = to_compact_json(F.struct(
        change_cell(F.col("p_partkey").cast("string")).alias("productIdentifier"), change_cell(F.col("p_name")).alias("productName"),
        change_cell(F.col("p_brand")).alias("productBrand"), change_cell(F.col("p_type")).alias("productType")))
    return attach_arrays(products, nested, "p_partkey").select(
        F.col("p_partkey").cast("string").alias("event_key"), add_member(product, "suppliers", F.col("suppliers_json")).alias("payload_json"))
