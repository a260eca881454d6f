"""Replenishment: how many units of each item to buy, and where to ship them.

Velocity comes from the sales feed over a lookback window; seasonality from last year's settlement
lines; stock from the snapshot on the first day of the window. Per item, all inputs are aggregates
joined on the item's barcodes, so the plan is a handful of aggregations and joins whatever the
number of items.

    v    = units sold / lookback
    h    = cycle_days + lead_days;   d1 = as_of + h;   d2 = as_of + 2h
    k(d) = units(month of d - 12 months) / units(month of d - 13 months), or 1 if either is 0
    buy  = v * (k(d1) + k(d2)) / 2 * cycle_days - (stock - v * lead_days)

When ``d1`` and ``d2`` fall in the same month, ``k(d1)`` is used for both. The result is neither
rounded nor floored at 0; an item without a barcode gets 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.columns import is_blank
from consigna.functions.constants import DEFAULT_COMPANY, DEFAULT_WAREHOUSE, SALE
from consigna.operators.dedupe import distinct_lines, latest_version
from consigna.operators.periods import add_months, as_date, in_range
from consigna.operators.stock import current_stock_rows, latest_stock_position, newest_extracts
from consigna.plans.feeds import latest_sales
from consigna.sources.tables import Tables


def demand_base(items: DataFrame, barcodes: DataFrame, sales: DataFrame, stocks: DataFrame, as_of,
                lookback: int, brand: str | None = None, whole_last_day: bool = False,
                corrected: bool = False) -> DataFrame:
    """Per sellable item (not a template): ``item_code``, ``item_name``, ``stock_uom``, the smallest
    ``barcode``, ``sales_qty`` (units of the latest version of each sale on any of its barcodes in
    ``[as_of - lookback, as_of]``) and ``remainder_qty`` (stock on its barcodes on the window's first
    day, newest extract, each row once).

    The first day's stock is what was held before the window's sales, as the report reads it;
    ``corrected=True`` takes the current stock at ``as_of`` instead (the newest snapshot on or before
    ``as_of`` of each barcode and warehouse)."""
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=lookback)
    sellable = items.filter(~F.col("has_variants"))
    if brand is not None:
        sellable = sellable.filter(F.col("brand") == brand)
    sellable = sellable.select("item_code", "item_name", "stock_uom")
    links = barcodes.filter(F.col("barcode").isNotNull()).select(F.col("parent").alias("item_code"), "barcode").distinct()
    sold = (latest_version(sales, "sale_id", ["last_change_date_and_time", "is_storno"],
                           ["barcode", "date", "quantity"])
            .filter(in_range("date", first, as_of, whole_last_day))
            .groupBy("barcode").agg(F.sum("quantity").alias("_sold")))
    if corrected:
        held = current_stock_rows(stocks.filter(F.col("last_change_date") <= F.lit(as_of)))
    else:
        held = newest_extracts(stocks.filter(F.col("last_change_date") == F.lit(first)))
    stock = held.groupBy("barcode").agg(F.sum("quantity").alias("_stock"))
    per_item = (links.join(sold, "barcode", "left").join(stock, "barcode", "left")
                .groupBy("item_code").agg(F.min("barcode").alias("barcode"),
                                          F.sum("_sold").alias("_sold"), F.sum("_stock").alias("_stock")))
    out = sellable.join(per_item, "item_code", "left")
    return out.select("item_code", "item_name", "stock_uom", "barcode",
                      F.coalesce("_sold", F.lit(0)).cast("bigint").alias("sales_qty"),
                      F.coalesce("_stock", F.lit(0)).cast("bigint").alias("remainder_qty"))


def season_months(target) -> tuple[dt.date, dt.date]:
    """First days of the months 12 and 13 months before the month of ``target``."""
    m = as_date(target).replace(day=1)
    return add_months(m, -12), add_months(m, -13)


def seasonality(settlement: DataFrame, targets: list, whole_month: bool = False,
                all_barcodes: bool = True) -> DataFrame:
    """Per non-blank barcode of SALE lines: for each target date ``i``, ``units_a_i`` (units in the
    month 12 months before the target's month), ``units_b_i`` (13 months before) and
    ``coefficient_i = a / b``, or 1 when either is 0. Only lines of the needed months are de-duplicated.

    As in the profit report, only sales at 00:00:00 count on a month's last day, unless ``whole_month``
    is set. With ``all_barcodes=False`` only barcodes sold in the needed months appear, and
    only those months are read.
    """
    months = sorted({m for t in targets for m in season_months(t)})
    lines = settlement.filter((F.col("supplier_oper_name") == SALE) & ~is_blank("barcode"))
    window = None
    for m in months:
        end = add_months(m, 1) - dt.timedelta(days=1)
        w = in_range("sale_dt", m, end, whole_last_day=whole_month)
        window = w if window is None else window | w
    sold = distinct_lines(lines.filter(window), ["barcode", "sale_dt", "quantity"])
    aggs = []
    for i, t in enumerate(targets):
        a, b = season_months(t)
        for name, m in (("units_a", a), ("units_b", b)):
            end = add_months(m, 1) - dt.timedelta(days=1)
            inside = in_range("sale_dt", m, end, whole_last_day=whole_month)
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).cast("bigint").alias(f"{name}_{i}"))
    per = sold.groupBy("barcode").agg(*aggs)
    if all_barcodes:
        per = lines.select("barcode").distinct().join(per, "barcode", "left").fillna(0)
    for i in range(len(targets)):
        a, b = F.col(f"units_a_{i}"), F.col(f"units_b_{i}")
        per = per.withColumn(f"coefficient_{i}", F.when((a == 0) | (b == 0), F.lit(1.0)).otherwise(a / b))
    return per


def purchase_plan(demand: DataFrame, settlement: DataFrame, as_of, lookback: int, cycle_days: int,
                  lead_days: int) -> DataFrame:
    """Add ``purchase_goods`` to the demand rows (see the module formula)."""
    as_of = as_date(as_of)
    h = cycle_days + lead_days
    d1, d2 = as_of + dt.timedelta(days=h), as_of + dt.timedelta(days=2 * h)
    same_month = (d1.year, d1.month) == (d2.year, d2.month)
    targets = [d1] if same_month else [d1, d2]
    k = seasonality(settlement, targets, all_barcodes=False)
    k = k.select("barcode", *[F.col(f"coefficient_{i}").alias(f"_k{i}") for i in range(len(targets))])
    out = demand.join(k, "barcode", "left")
    k1 = F.coalesce(F.col("_k0"), F.lit(1.0))
    k2 = k1 if same_month else F.coalesce(F.col("_k1"), F.lit(1.0))
    v = F.col("sales_qty") / lookback
    buy = v * (k1 + k2) / 2 * cycle_days - (F.col("remainder_qty") - v * lead_days)
    buy = F.when(F.col("barcode").isNull(), F.lit(0.0)).otherwise(buy)
    return out.select(*demand.columns, buy.cast("double").alias("purchase_goods"))


# Jobs over the stored tables.

AS_OF, LOOKBACK, CYCLE, LEAD = "2023-07-03", 30, 30, 14


def shipment_plan(sales: DataFrame, stocks: DataFrame, barcodes: DataFrame, ledger: DataFrame, start, end, cover_days: int = 44,
                  warehouse: str = DEFAULT_WAREHOUSE, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Units of each item to ship from the seller's ``warehouse`` to each marketplace warehouse.

    ``need_qty`` is what ``cover_days`` of sales take beyond the current stock there, at the pace of the sales from
    ``start`` until before ``end``. If an item is short, the warehouse whose stock lasts least is served first, then the
    next (ties: by name); ``ship_qty`` is what each gets. Only pairs with sales and a need have a row.

    Sales and stock are summed per barcode and warehouse before the lookup of items, so the running sum sees
    one row per warehouse of an item.
    """
    start, end = as_date(start), as_date(end)
    days, pair = (end - start).days, ["item_code", "warehouse_name"]
    sold = (latest_sales(sales, ["barcode", "date", "quantity", "warehouse_name"])
            .filter(F.col("sale_id").startswith("S") & (F.col("is_storno") == 0) & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            .groupBy("barcode", "warehouse_name").agg(F.sum("quantity").alias("sold"), F.lit(0).cast("bigint").alias("held")))
    held = latest_stock_position(stocks).select("barcode", "warehouse_name", F.lit(0).cast("bigint").alias("sold"), F.col("quantity").alias("held"))
    items = barcodes.groupBy("barcode").agg(F.min("parent").alias("item_code"))
    need = F.ceil((F.col("sold_qty") * cover_days - F.col("stock_qty") * days) / days)
    wanted = (sold.union(held).filter("warehouse_name IS NOT NULL").join(items.filter("item_code IS NOT NULL"), "barcode")
              .groupBy(*pair).agg(F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_qty"), F.coalesce(F.sum("held"), F.lit(0)).alias("stock_qty"))
              .withColumn("need_qty", need).filter("sold_qty > 0 AND need_qty > 0"))
    own = (ledger.filter(~F.col("is_cancelled") & (F.col("warehouse") == warehouse) & (F.col("company") == company))
           .groupBy("item_code").agg(F.floor(F.sum("actual_qty")).cast("bigint").alias("available")))
    before = Window.partitionBy("item_code").orderBy(F.col("stock_qty") / F.col("sold_qty"), "warehouse_name").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("available", F.lit(0)) - F.coalesce(F.sum("need_qty").over(before), F.lit(0))
    return wanted.join(own, "item_code", "left").select(
        *pair, "sold_qty", "stock_qty", "need_qty", F.greatest(F.least("need_qty", left), F.lit(0)).cast("bigint").alias("ship_qty"))


def run_shipment_plan(spark: SparkSession, root: str, start="2023-12-02", end="2024-01-01") -> DataFrame:
    t = Tables(spark, root)
    return shipment_plan(t.sale_feed, t.stock_snapshots, t.item_barcodes, t.valuation_ledger, start, end)


def run_demand_base(spark: SparkSession, root: str, as_of=AS_OF, lookback: int = LOOKBACK) -> DataFrame:
    t = Tables(spark, root)
    return demand_base(t.catalog_items, t.item_barcodes, t.sale_feed, t.stock_snapshots, as_of, lookback)


def run_seasonality_coefficients(spark: SparkSession, root: str, target="2023-08-16") -> DataFrame:
    k = seasonality(Tables(spark, root).settlement_lines, [target])
    return k.select("barcode", F.col("units_a_0").alias("units_a"), F.col("units_b_0").alias("units_b"),
                    F.col("coefficient_0").alias("coefficient"))


def run_purchase_plan(spark: SparkSession, root: str, as_of=AS_OF, lookback: int = LOOKBACK,
                      cycle_days: int = CYCLE, lead_days: int = LEAD) -> DataFrame:
    t = Tables(spark, root)
    demand = demand_base(t.catalog_items, t.item_barcodes, t.sale_feed, t.stock_snapshots, as_of, lookback)
    return purchase_plan(demand, t.settlement_lines, as_of, lookback, cycle_days, lead_days)
