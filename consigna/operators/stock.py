"""Stock snapshots: newest extract per day, storage cost, current position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consigna.functions.constants import DEFAULT_STORAGE_RATE
from consigna.operators.tariffs import tariff_table


def newest_extracts(stocks: DataFrame) -> DataFrame:
    """For each snapshot day keep the rows of its newest extract, each whole row once.

    The newest extract per day is a one-row-per-day aggregate (bounded by the number of calendar
    days), broadcast into a semi-join, so the snapshot rows are never sorted or grouped by day.
    Repeated rows are then removed by a distinct over all columns.
    """
    newest = stocks.groupBy("last_change_date").agg(F.max("extract_date").alias("extract_date"))
    kept = stocks.join(F.broadcast(newest), ["last_change_date", "extract_date"], "left_semi")
    return kept.distinct()


def with_storage_cost(stock: DataFrame, tariffs: DataFrame,
                      default_rate: float = DEFAULT_STORAGE_RATE) -> DataFrame:
    """Add ``cost_storage = quantity_full * rate`` (double).

    The rate is the subject's tariff storage rate matched on exact text. ``default_rate`` replaces a
    missing rate (no tariff row, a NULL rate, or an ambiguous subject) but not a zero rate.
    """
    rates = tariff_table(tariffs).select(F.col("subject").alias("_subject"),
                                            F.col("cost_storage").alias("_rate"))
    joined = stock.join(rates, stock["subject"] == rates["_subject"], "left")
    rate = F.coalesce(F.col("_rate"), F.lit(float(default_rate)))
    return joined.withColumn("cost_storage", F.col("quantity_full").cast("double") * rate) \
                 .drop("_subject", "_rate")


def current_stock_rows(stocks: DataFrame) -> DataFrame:
    """The stock rows of the newest snapshot of each barcode and warehouse: per pair the greatest
    snapshot day and within it the greatest extract; whole repeated rows count once; rows without
    a barcode are left out. The newest (day, extract) is one struct ``max`` per pair, joined back."""
    rows = stocks.filter(F.col("barcode").isNotNull()).distinct()
    newest = rows.groupBy("barcode", "warehouse_name").agg(
        F.max(F.struct("last_change_date", "extract_date")).alias("_n"))
    newest = newest.select("barcode", "warehouse_name",
                           F.col("_n.last_change_date").alias("last_change_date"),
                           F.col("_n.extract_date").alias("extract_date"))
    return rows.join(newest, ["barcode", "warehouse_name", "last_change_date", "extract_date"], "inner")


def latest_stock_position(stocks: DataFrame) -> DataFrame:
    """Current stock per barcode and warehouse from the newest snapshot of each pair.

    Per pair, the greatest snapshot day and within it the greatest extract; whole repeated rows
    count once. Output: ``barcode``, ``warehouse_name``, ``as_of``, ``quantity``, ``quantity_full``.

    Units are summed per snapshot (pair, day, extract) first; a second aggregation keeps, per pair,
    the sums of the greatest (day, extract). No row is joined back, and both aggregations combine
    map-side, so a barcode held in many snapshots is reduced before it is shuffled.
    """
    rows = stocks.filter(F.col("barcode").isNotNull()).distinct()
    per_snapshot = rows.groupBy("barcode", "warehouse_name", "last_change_date", "extract_date").agg(
        F.sum("quantity").alias("q"), F.sum("quantity_full").alias("qf"))
    newest = per_snapshot.groupBy("barcode", "warehouse_name").agg(
        F.max(F.struct("last_change_date", "extract_date", "q", "qf")).alias("_n"))
    return newest.select("barcode", "warehouse_name", F.col("_n.last_change_date").alias("as_of"),
                         F.col("_n.q").cast("bigint").alias("quantity"),
                         F.col("_n.qf").cast("bigint").alias("quantity_full"))
