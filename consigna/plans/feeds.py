"""Analytics over the marketplace feeds: sales reconciliation, weekly article sales, return rates,
order cancellations, the current stock position and how many days of stock are left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.columns import article_of, is_blank, normalize_brand, week_start
from consigna.functions.constants import RETURN, SALE
from consigna.operators.dedupe import distinct_lines, latest_version
from consigna.operators.periods import as_date, in_range, period_calendar
from consigna.operators.stock import latest_stock_position
from consigna.sources.tables import Tables


def latest_sales(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest version of every sale: greatest change time, a reversal winning a tie. With
    ``columns``, only those (and the key and order columns) are kept."""
    return latest_version(sales, "sale_id", ["last_change_date_and_time", "is_storno"], columns)


def latest_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest state of every order line: greatest change time, a cancellation winning a tie.
    With ``columns``, only those (and the key and order columns) are kept."""
    return latest_version(orders, "odid", ["last_change_date_and_time", "is_cancel"], columns)


def sale_settlement_reconciliation(sales: DataFrame, settlement: DataFrame) -> DataFrame:
    """Units sold per barcode and month as the sales feed reports them (latest version, sales
    only, no reversals) against the settled SALE lines, and the difference. Both sides are
    aggregated to (barcode, month) before a full outer join."""
    feed = (latest_sales(sales, ["barcode", "date", "quantity"])
            .filter(F.col("sale_id").startswith("S") & (F.col("is_storno") == 0) & F.col("barcode").isNotNull())
            .groupBy("barcode", F.trunc("date", "month").alias("month"))
            .agg(F.sum("quantity").alias("feed_units")))
    settled = distinct_lines(settlement.filter((F.col("supplier_oper_name") == SALE) & F.col("barcode").isNotNull()),
                             ["barcode", "sale_dt", "quantity"])
    settled = (settled.groupBy("barcode", F.trunc("sale_dt", "month").alias("month"))
               .agg(F.sum("quantity").alias("settled_units")))
    out = feed.join(settled, ["barcode", "month"], "full")
    f = F.coalesce("feed_units", F.lit(0)).cast("bigint")
    s = F.coalesce("settled_units", F.lit(0)).cast("bigint")
    return out.select("barcode", "month", f.alias("feed_units"), s.alias("settled_units"), (f - s).alias("diff"))


def weekly_article_sales(settlement: DataFrame, sale: str = SALE, ret: str = RETURN) -> DataFrame:
    """Per normalised brand, article and Monday week of sale: SALE ``units`` and ``revenue``, and
    ``returns``, the number of return lines of the same key. Keys come from SALE lines."""
    # Copies of a line are whole-row repeats, so keys derived from the row are equal across copies
    # too: de-duplicating the derived keys is exact and keeps long article names out of the shuffle.
    keyed = settlement.filter(F.col("supplier_oper_name").isin(sale, ret)).select(
        "rrd_id",
        normalize_brand("brand_name").alias("brand"),
        F.coalesce(article_of("sa_name"), F.lit("unknown")).alias("article"),
        week_start(F.to_date("sale_dt")).alias("week"),
        "supplier_oper_name", "quantity", "retail_price_withdisc_rub")
    keyed = distinct_lines(keyed, keyed.columns)
    is_sale = F.col("supplier_oper_name") == sale
    agg = keyed.groupBy("brand", "article", "week").agg(
        F.count(F.when(is_sale, 1)).alias("_n"),
        F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(is_sale, F.col("retail_price_withdisc_rub"))), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.when(~is_sale, 1)).cast("bigint").alias("returns"))
    return agg.filter(F.col("_n") > 0).drop("_n")


def return_rate_by_article(settlement: DataFrame, sale: str = SALE, ret: str = RETURN) -> DataFrame:
    """Per article and month of sale: SALE units, RETURN units and their share.

    The article is the text of ``sa_name`` before the first '/' (``unknown`` without a name). Each
    settlement line counts once. ``return_rate`` is NULL for a month with returns but no sold
    units. One aggregation per (article, month), combined map-side, so a best-selling article
    never lands whole in one task.
    """
    keyed = settlement.filter(F.col("supplier_oper_name").isin(sale, ret)).select(
        "rrd_id", F.coalesce(article_of("sa_name"), F.lit("unknown")).alias("article"),
        F.trunc(F.to_date("sale_dt"), "month").alias("month"), "supplier_oper_name", "quantity")
    keyed = distinct_lines(keyed, keyed.columns)
    is_sale = F.col("supplier_oper_name") == sale
    agg = keyed.groupBy("article", "month").agg(
        F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(~is_sale, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"))
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return agg.select("article", "month", "sold_units", "returned_units", rate.alias("return_rate"))


def stock_cover_days(stocks: DataFrame, settlement: DataFrame, as_of, window_days: int = 28,
                     sale: str = SALE) -> DataFrame:
    """Days of stock left per barcode at ``as_of``.

    ``stock_units`` is the current position (newest snapshot of each barcode and warehouse on or
    before ``as_of``, summed over warehouses); ``sold_units`` the SALE units of the ``window_days``
    whole days ending on ``as_of``; ``daily_units`` their daily mean; ``cover_days`` stock over
    daily units, NULL when nothing sold. Blank barcodes are not products and are left out. Each side
    is reduced to one row per barcode before a full outer join, so a barcode with stock and no
    sales (or sales and no stock) is kept.
    """
    if window_days < 1:
        raise ValueError("the sales window needs at least one day")
    day = as_date(as_of)
    first = day - dt.timedelta(days=window_days - 1)
    current = latest_stock_position(stocks.filter((F.col("last_change_date") <= F.lit(day)) & ~is_blank("barcode")))
    held = current.groupBy("barcode").agg(F.sum("quantity").alias("stock_units"))
    lines = settlement.filter((F.col("supplier_oper_name") == sale) & in_range("sale_dt", first, day, True)
                              & ~is_blank("barcode"))
    sold = distinct_lines(lines, ["barcode", "quantity"]).groupBy("barcode").agg(F.sum("quantity").alias("sold_units"))
    out = held.join(sold, "barcode", "full")
    stock_units = F.coalesce("stock_units", F.lit(0)).cast("bigint")
    sold_units = F.coalesce("sold_units", F.lit(0)).cast("bigint")
    out = out.select("barcode", stock_units.alias("stock_units"), sold_units.alias("sold_units"),
                     (sold_units / F.lit(float(window_days))).alias("daily_units"))
    cover = F.when(F.col("daily_units") > 0, F.col("stock_units") / F.col("daily_units"))
    return out.withColumn("cover_days", cover)


def order_cancellation_rate(orders: DataFrame) -> DataFrame:
    """Per subject and month of order: order lines, cancelled lines and their share."""
    latest = latest_orders(orders, ["subject", "date"])
    agg = latest.groupBy("subject", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("is_cancel"), 1)).alias("cancelled"))
    return agg.select("subject", "month", F.col("orders").cast("bigint"), F.col("cancelled").cast("bigint"),
                      (F.col("cancelled") / F.col("orders")).alias("rate"))


def order_outcomes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """What became of every order line: ``outcome`` (returned, sold, cancelled or open), ``order_time``,
    ``first_sale_time`` and ``payout`` (returns included).

    Both feeds send versions; the latest state of each order line and sale counts. Sales whose latest state is a
    reversal have no effect, however late it comes. Sales without an order line in the feed keep a row of their own.
    Each side is reduced to one row per order line before they meet.
    """
    lines = latest_orders(orders, ["date", "is_cancel"]).select("odid", F.col("date").alias("order_time"), "is_cancel")
    counted = latest_sales(sales.filter(F.col("sale_id").isNotNull()), ["odid", "date", "for_pay"]).filter((F.col("is_storno") != 1) & F.col("odid").isNotNull())
    back = F.col("sale_id").startswith("R")
    sold = counted.groupBy("odid").agg(F.bool_or(back).alias("returned"), F.min(F.when(~back, F.col("date"))).alias("first_sale_time"),
                                       F.sum("for_pay").alias("payout"))
    outcome = (F.when(F.col("returned"), "returned").when(F.col("returned").isNotNull(), "sold")
               .when(F.col("is_cancel"), "cancelled").otherwise("open"))
    return lines.join(sold, "odid", "full").select("odid", outcome.alias("outcome"), "order_time", "first_sale_time",
                                                   F.coalesce(F.col("payout").cast("double"), F.lit(0.0)).alias("payout"))


def run_order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_outcomes(t.order_feed, t.sale_feed)


def run_period_calendar(spark: SparkSession, root: str) -> DataFrame:
    return period_calendar(Tables(spark, root).settlement_lines, "sale_dt")


def run_sale_settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sale_settlement_reconciliation(t.sale_feed, t.settlement_lines)


def run_weekly_article_sales(spark: SparkSession, root: str) -> DataFrame:
    return weekly_article_sales(Tables(spark, root).settlement_lines)


def run_order_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return order_cancellation_rate(Tables(spark, root).order_feed)


def run_latest_stock_position(spark: SparkSession, root: str) -> DataFrame:
    return latest_stock_position(Tables(spark, root).stock_snapshots)


def run_return_rate_by_article(spark: SparkSession, root: str) -> DataFrame:
    return return_rate_by_article(Tables(spark, root).settlement_lines)


def run_stock_cover_days(spark: SparkSession, root: str, as_of="2023-12-31", window_days: int = 28) -> DataFrame:
    t = Tables(spark, root)
    return stock_cover_days(t.stock_snapshots, t.settlement_lines, as_of, window_days)
