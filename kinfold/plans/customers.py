"""Customer events over the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.customer_orders import customer_events
from kinfold.sources import tables


def customer_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """One change-cell event per customer with its orders nested."""
    return customer_events(tables.read_table(spark, folder, "customer"), tables.read_table(spark, folder, "orders"),
                           tables.read_table(spark, folder, "nation"))
