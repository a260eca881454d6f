"""What the marketplace stock was worth on each snapshot day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.constants import DEFAULT_COMPANY, DEFAULT_WAREHOUSE
from consigna.operators.costs import cost_as_of
from consigna.operators.items import barcode_items
from consigna.operators.stock import newest_extracts
from consigna.session import checkpoint_root
from consigna.sources.tables import Tables


def stock_value_history(stocks: DataFrame, barcodes: DataFrame, ledger: DataFrame, warehouse: str = DEFAULT_WAREHOUSE,
                        company: str = DEFAULT_COMPANY) -> DataFrame:
    """Per snapshot day: ``units``, ``stock_value`` at the unit costs known when the day began, and
    ``uncosted_units``, which have no item or no cost yet and add no value.

    Each day counts its newest extract. Ledger rows created later never change an earlier day. Units are summed
    per day and barcode, then per day and item, before any lookup.
    """
    checkpoint_root(stocks.sparkSession)
    rows = newest_extracts(stocks).groupBy("last_change_date", "barcode").agg(F.sum("quantity_full").alias("units"))
    held = (rows.join(barcode_items(barcodes), "barcode", "left")
            .groupBy("last_change_date", "item_code").agg(F.sum("units").alias("units")).checkpoint())
    costs = cost_as_of(held.filter("item_code IS NOT NULL").select("item_code", "last_change_date"), ledger, "last_change_date", warehouse, company)
    valued = held.join(costs, ["item_code", "last_change_date"], "left")
    units, cost = F.col("units"), F.col("unit_cost")
    return valued.groupBy("last_change_date").agg(
        F.sum(units).cast("bigint").alias("units"), F.coalesce(F.sum(units * cost), F.lit(0.0)).alias("stock_value"),
        F.coalesce(F.sum(F.when(cost.isNull(), units)), F.lit(0)).cast("bigint").alias("uncosted_units"))


def run_stock_value_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_value_history(t.stock_snapshots, t.item_barcodes, t.valuation_ledger)
