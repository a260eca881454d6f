"""Profit and loss over reporting periods, and per-sale profit.

The settlement table is the main fact. Every period measure (revenue, commission, payout, units,
logistics, units per warehouse, and the line counts that cost of goods needs) comes out of one
aggregation per (period, barcode) over one scan of the settlement lines: the range filter and the
operation filter reach the Parquet scan, copies of a line are dropped by a shuffle on ``rrd_id``
that carries only the needed columns, and the period is attached by a broadcast day calendar. The
per-(period, barcode) summary is small (periods x barcodes) and absorbs any hot barcode map-side;
cost of goods joins that summary, never the raw lines, to the item costs.

Known distortions of the report, kept by default and switched off by ``corrected=True``:

* a sale late on a period's last day counts in no period (times are compared with the bare end date);
* cost of goods counts the item's unit cost once per sale line, ignoring quantity;
* snapshot storage takes one day's stock to stand for the whole period;
* a ratio over zero sales is its numerator, and totals add ratios up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.columns import normalize_brand, ratio, safe_ratio
from consigna.functions.constants import (COMMISSION, DEFAULT_COMPANY, DEFAULT_STORAGE_RATE,
                                          DEFAULT_WAREHOUSE, ESTIMATE_HORIZON_DAYS, ESTIMATE_RATE,
                                          LOGISTICS, OFFICE_COLUMNS, SALE, STATEMENT, WEEK_DAYS)
from consigna.operators.costs import item_period_costs, period_average_cost, range_average_cost
from consigna.operators.dedupe import distinct_lines
from consigna.operators.items import barcode_items, resolve_items
from consigna.operators.periods import (Period, as_date, assign_period, in_range, period_frame,
                                        period_ranges, window_filter)
from consigna.operators.stock import newest_extracts, with_storage_cost
from consigna.sources.tables import Tables

SUMMARY_COLUMNS = ["rrd_id", "sale_dt", "supplier_oper_name", "barcode", "office_name", "quantity",
                   "retail_price_withdisc_rub", "retail_commission", "for_pay", "delivery_rub"]

PNL_METRICS = ["sales_amount", "amount_commission_wb", "commission_percent_wb", "amount_logistics",
               "logistics_percent_wb", "cost_storage", "storage_percent_wb", "supplier_remuneration",
               "calculated_supplier_remuneration", "amount_purchases", "purchase_percent", "net_profit",
               "net_profit_percent", "calculated_net_profit", "calculated_net_profit_percent",
               "total_qty"]

#: Ratios and the amounts that they divide by the sales amount.
RATIO_AMOUNTS = {"commission_percent_wb": "amount_commission_wb", "logistics_percent_wb": "amount_logistics",
                 "storage_percent_wb": "cost_storage", "purchase_percent": "amount_purchases", "net_profit_percent": "net_profit",
                 "calculated_net_profit_percent": "calculated_net_profit"}


def _filters(df: DataFrame, brand_col: str, subject_col: str, brand=None, subject=None) -> DataFrame:
    if brand is not None:
        df = df.filter(F.col(brand_col) == brand)
    if subject is not None:
        df = df.filter(F.col(subject_col) == subject)
    return df


def period_line_summary(settlement: DataFrame, periods: list[Period], brand: str | None = None,
                        subject: str | None = None, offices=OFFICE_COLUMNS,
                        whole_last_day: bool = False, sale: str = SALE,
                        logistics: str = LOGISTICS) -> DataFrame:
    """Per ``(period_start, barcode)``: SALE revenue, commission, payout, units, line count and
    units per named warehouse, and LOGISTICS cost. Lines count once per ``rrd_id``."""
    lines = _filters(settlement, "brand_name", "subject_name", brand, subject)
    lines = lines.filter(F.col("supplier_oper_name").isin(sale, logistics)
                         & window_filter("sale_dt", periods, whole_last_day))
    lines = distinct_lines(lines, SUMMARY_COLUMNS)
    lines = assign_period(lines, "sale_dt", periods, whole_last_day)
    is_sale = F.col("supplier_oper_name") == sale
    is_log = F.col("supplier_oper_name") == logistics
    aggs = [
        F.sum(F.when(is_sale, F.col("retail_price_withdisc_rub"))).alias("sales_amount"),
        F.sum(F.when(is_sale, F.col("retail_commission"))).alias("amount_commission_wb"),
        F.sum(F.when(is_sale, F.col("for_pay"))).alias("supplier_remuneration"),
        F.sum(F.when(is_sale, F.col("quantity"))).alias("total_qty"),
        F.count(F.when(is_sale, F.lit(1))).alias("sale_lines"),
        F.sum(F.when(is_log, F.col("delivery_rub"))).alias("amount_logistics"),
    ]
    aggs += [F.sum(F.when(is_sale & (F.col("office_name") == office), F.col("quantity"))).alias(name)
             for office, name in offices]
    return lines.groupBy("period_start", "barcode").agg(*aggs)


def period_sales_totals(summary: DataFrame, frame: DataFrame) -> DataFrame:
    """Per period: ``sales_amount``, ``amount_commission_wb``, ``supplier_remuneration``,
    ``total_qty``, ``amount_logistics``; empty periods give 0."""
    per = summary.groupBy("period_start").agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("amount_commission_wb").alias("amount_commission_wb"),
        F.sum("supplier_remuneration").alias("supplier_remuneration"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("amount_logistics").alias("amount_logistics"))
    out = frame.select("period_start").join(per, "period_start", "left")
    return out.select(
        "period_start",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("sales_amount", "amount_commission_wb", "supplier_remuneration")],
        F.coalesce(F.col("total_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("total_qty"),
        F.coalesce(F.col("amount_logistics").cast("double"), F.lit(0.0)).alias("amount_logistics"))


def units_by_office(summary: DataFrame, frame: DataFrame, offices=OFFICE_COLUMNS) -> DataFrame:
    """Per period: SALE units for each named warehouse, one column each; 0 when none."""
    names = [name for _, name in offices]
    per = summary.groupBy("period_start").agg(*[F.sum(n).alias(n) for n in names])
    out = frame.select("period_start").join(per, "period_start", "left")
    return out.select("period_start",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _costed_summary(summary: DataFrame, barcodes: DataFrame, ledger: DataFrame, periods: list[Period],
                    warehouse: str, company: str) -> DataFrame:
    """The per-(period, barcode) summary with ``unit_cost``: the period's average cost of the item
    behind the barcode, 0 without an item or without qualifying ledger rows."""
    items = barcode_items(barcodes)
    costs = period_average_cost(ledger, periods, warehouse, company)
    out = summary.join(items, "barcode", "left").join(costs, ["item_code", "period_start"], "left")
    return out.withColumn("unit_cost", F.coalesce(F.col("avg_cost"), F.lit(0.0)))


def _purchases():
    return [F.sum(F.col("sale_lines") * F.col("unit_cost")).alias("amount_purchases"),
            F.sum(F.col("total_qty") * F.col("unit_cost")).alias("corrected_purchases")]


def period_cost_of_goods(summary: DataFrame, frame: DataFrame, barcodes: DataFrame,
                         ledger: DataFrame, periods: list[Period],
                         warehouse: str = DEFAULT_WAREHOUSE,
                         company: str = DEFAULT_COMPANY) -> DataFrame:
    """Per period: ``amount_purchases`` (the period's average unit cost of the line's item, once per
    SALE line, as the report does) and ``corrected_purchases`` (times the line's quantity). Lines
    whose barcode maps to no item add 0."""
    costed = _costed_summary(summary.filter(F.col("sale_lines") > 0), barcodes, ledger, periods, warehouse, company)
    per = costed.groupBy("period_start").agg(*_purchases())
    out = frame.select("period_start").join(per, "period_start", "left")
    return out.select("period_start",
                      F.coalesce("amount_purchases", F.lit(0.0)).alias("amount_purchases"),
                      F.coalesce("corrected_purchases", F.lit(0.0)).alias("corrected_purchases"))


def snapshot_storage_by_period(stocks: DataFrame, tariffs: DataFrame, periods: list[Period],
                               brand: str | None = None, subject: str | None = None,
                               default_rate: float = DEFAULT_STORAGE_RATE,
                               first_days_only: bool = False) -> DataFrame:
    """Per period: ``cost_storage`` of the snapshot taken on the period's first day, and
    ``corrected_storage`` summed over every snapshot day of the period. 0 when none.

    With ``first_days_only`` only the periods' first days are read (the day list reaches the
    Parquet scan), and ``corrected_storage`` is left out: a caller that needs the first-day figure
    alone then reads one snapshot day per period instead of every day of the range.
    """
    per = _snapshot_storage_sums(stocks, tariffs, periods, brand, subject, default_rate, first_days_only)
    frame = period_frame(stocks.sparkSession, periods)
    out = frame.select("period_start").join(per, "period_start", "left")
    cols = ["cost_storage"] if first_days_only else ["cost_storage", "corrected_storage"]
    return out.select("period_start", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols])


def _snapshot_storage_sums(stocks: DataFrame, tariffs: DataFrame, periods: list[Period], brand, subject,
                           default_rate: float, first_days_only: bool) -> DataFrame:
    """``period_start``, ``cost_storage``, ``corrected_storage`` for periods with snapshot rows."""
    first, last = periods[0].start, periods[-1].end
    rows = _filters(stocks, "brand", "subject", brand, subject)
    if first_days_only:
        rows = rows.filter(F.col("last_change_date").isin(*[p.start for p in periods]))
    else:
        rows = rows.filter(F.col("last_change_date").between(F.lit(first), F.lit(last)))
    rows = with_storage_cost(newest_extracts(rows), tariffs, default_rate)
    rows = assign_period(rows.select("last_change_date", "cost_storage"), "last_change_date", periods)
    return rows.groupBy("period_start").agg(
        F.sum(F.when(F.col("last_change_date") == F.col("period_start"), F.col("cost_storage"))).alias("cost_storage"),
        F.sum("cost_storage").alias("corrected_storage"))


def statement_storage_by_period(headers: DataFrame, periods: list[Period], company: str | None = None,
                                customer: str | None = None) -> DataFrame:
    """Per period: storage charged in submitted commission statements whose start and end dates both
    lie inside the period. 0 when none."""
    per = _statement_storage_sums(headers, periods, company, customer)
    frame = period_frame(headers.sparkSession, periods)
    out = frame.select("period_start").join(per, "period_start", "left")
    return out.select("period_start", F.coalesce(F.col("cost_storage").cast("double"), F.lit(0.0)).alias("cost_storage"))


def _statement_storage_sums(headers: DataFrame, periods: list[Period], company, customer) -> DataFrame:
    """``period_start``, ``cost_storage`` for periods with qualifying statements."""
    st = headers.filter((F.col("doc_type") == STATEMENT) & (F.col("docstatus") == 1)
                        & (F.col("agreement_type") == COMMISSION))
    if company is not None:
        st = st.filter(F.col("company") == company)
    if customer is not None:
        st = st.filter(F.col("customer") == customer)
    st = assign_period(st.select("start_date", "end_date", "amount_storage"), "start_date", periods)
    st = st.filter((F.col("end_date") >= F.col("period_start")) & (F.col("end_date") <= F.col("period_end")))
    return st.groupBy("period_start").agg(F.sum(F.coalesce("amount_storage", F.lit(0))).alias("cost_storage"))


def period_pnl(settlement: DataFrame, barcodes: DataFrame, ledger: DataFrame, stocks: DataFrame,
               tariffs: DataFrame, periods: list[Period], headers: DataFrame | None = None,
               storage: str = "snapshot", brand: str | None = None, subject: str | None = None,
               warehouse: str = DEFAULT_WAREHOUSE, company: str = DEFAULT_COMPANY,
               statement_company: str | None = None, statement_customer: str | None = None,
               include_offices: bool = True, corrected: bool = False) -> DataFrame:
    """Profit and loss: one row per period with revenue, marketplace charges, storage, cost of
    goods, profits and ratios (fractions of sales), then units per named warehouse.

    ``storage`` is ``"snapshot"`` (the stock snapshot of the period's first day) or
    ``"statements"`` (storage charged in commission statements inside the period).
    """
    spark = settlement.sparkSession
    frame = period_frame(spark, periods)
    summary = period_line_summary(settlement, periods, brand, subject, whole_last_day=corrected)
    costed = _costed_summary(summary, barcodes, ledger, periods, warehouse, company)
    office_names = [name for _, name in OFFICE_COLUMNS] if include_offices else []
    per = costed.groupBy("period_start").agg(
        *[F.sum(c).alias(c) for c in ("sales_amount", "amount_commission_wb", "supplier_remuneration",
                                      "total_qty", "amount_logistics")],
        *_purchases(), *[F.sum(n).alias(n) for n in office_names])
    purchases = "corrected_purchases" if corrected else "amount_purchases"
    if storage == "snapshot":
        st = _snapshot_storage_sums(stocks, tariffs, periods, brand, subject, DEFAULT_STORAGE_RATE,
                                    first_days_only=not corrected)
        st = st.select("period_start", F.col("corrected_storage" if corrected else "cost_storage").alias("_storage"))
    elif storage == "statements":
        if headers is None:
            raise ValueError("statement storage needs the trade document headers")
        st = _statement_storage_sums(headers, periods, statement_company, statement_customer)
        st = st.select("period_start", F.col("cost_storage").alias("_storage"))
    else:
        raise ValueError("storage must be 'snapshot' or 'statements'")
    # One row per period: both period-sized aggregates join the period list, empty periods give 0.
    pnl = frame.join(per, "period_start", "left").join(st, "period_start", "left").select(
        "period_start", "label",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("sales_amount", "amount_commission_wb", "supplier_remuneration", "amount_logistics")],
        F.coalesce(F.col("total_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("total_qty"),
        F.coalesce(F.col(purchases), F.lit(0.0)).alias("amount_purchases"),
        F.coalesce(F.col("_storage").cast("double"), F.lit(0.0)).alias("cost_storage"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in office_names])
    r = safe_ratio if corrected else ratio
    s = F.col("sales_amount")
    calc = s - F.col("amount_commission_wb") - F.col("amount_logistics") - F.col("cost_storage")
    net = F.col("supplier_remuneration") - F.col("amount_purchases")
    calc_net = calc - F.col("amount_purchases")
    cols = [
        "period_start", "label", "sales_amount", "amount_commission_wb",
        r("amount_commission_wb", s).alias("commission_percent_wb"),
        "amount_logistics", r("amount_logistics", s).alias("logistics_percent_wb"),
        "cost_storage", r("cost_storage", s).alias("storage_percent_wb"),
        "supplier_remuneration", calc.alias("calculated_supplier_remuneration"),
        "amount_purchases", r("amount_purchases", s).alias("purchase_percent"),
        net.alias("net_profit"), r(net, s).alias("net_profit_percent"),
        calc_net.alias("calculated_net_profit"), r(calc_net, s).alias("calculated_net_profit_percent"),
        "total_qty",
    ]
    return pnl.select(*cols, *office_names)


def with_total_row(report: DataFrame, measures: list[str], label_col: str = "label",
                   label: str = "Total") -> DataFrame:
    """Append one row holding the sum of each measure column; other columns are NULL."""
    total = report.agg(*[F.sum(m).cast(report.schema[m].dataType).alias(m) for m in measures])
    total = total.withColumn(label_col, F.lit(label))
    return report.unionByName(total, allowMissingColumns=True)


def pnl_matrix(pnl: DataFrame, periods: list[Period], metrics: list[str] = PNL_METRICS,
               column_names: list[str] | None = None, corrected: bool = False) -> DataFrame:
    """One row per metric, one column per period, then ``total``.

    The total adds the period values, ratios included, as the report does; with ``corrected=True``
    a ratio's total is the ratio of the totals (NULL without sales, or if ``metrics`` lacks its amounts).
    """
    names = column_names or [_scrub(p.label) for p in periods]
    starts = [p.start for p in periods]
    long = pnl.select("period_start", F.stack(F.lit(len(metrics)), *[
        x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))]).alias("metric", "value"))
    wide = long.groupBy("metric").pivot("period_start", starts).agg(F.first("value"))
    wide = wide.select("metric", *[F.col(f"`{s.isoformat()}`").alias(n) for s, n in zip(starts, names)])
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0.0)))
    wide = wide.withColumn("total", total)
    if not corrected:
        return wide
    # One row per metric, so a single window holds them all.
    totals = F.map_from_entries(F.collect_list(F.struct("metric", "total")).over(Window.partitionBy(F.lit(0))))
    amount = F.create_map(*[F.lit(x) for pair in RATIO_AMOUNTS.items() for x in pair])[F.col("metric")]
    return wide.withColumn("total", F.when(amount.isNull(), F.col("total")).otherwise(safe_ratio(totals[amount], totals[F.lit("sales_amount")])))


def _scrub(label: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in label.lower())


def _estimated_storage(stock, units) -> Column:
    """The rough storage formula: ``(stock - units / 7 * 60) * 0.5 * 7``."""
    return ((stock - units / WEEK_DAYS * ESTIMATE_HORIZON_DAYS) * ESTIMATE_RATE * WEEK_DAYS).cast("double")


def _opening_stock(stocks: DataFrame, day) -> DataFrame:
    """One row: ``stock``, the snapshot units on ``day`` (newest extract, each row once)."""
    rows = newest_extracts(stocks.filter(F.col("last_change_date") == F.lit(as_date(day))))
    return rows.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("stock"))


def storage_estimate(stocks: DataFrame, settlement: DataFrame, start, end,
                     brand: str | None = None, subject: str | None = None,
                     whole_last_day: bool = False) -> DataFrame:
    """Rough storage cost of a range: ``(stock - units / 7 * 60) * 0.5 * 7``, whatever the range
    length; it can be negative. ``stock`` is the snapshot units on ``start`` (newest extract, each
    row once), ``units`` the SALE units in the range. One row: ``stock``, ``units``, ``storage``."""
    s = _filters(stocks, "brand", "subject", brand, subject)
    lines = _filters(settlement, "brand_name", "subject_name", brand, subject)
    lines = lines.filter((F.col("supplier_oper_name") == SALE)
                         & in_range("sale_dt", start, end, whole_last_day))
    units = distinct_lines(lines, ["quantity"]).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint"))
    tot = _opening_stock(s, start).select("stock", units.scalar().alias("units"))
    return tot.select("stock", "units", _estimated_storage(F.col("stock"), F.col("units")).alias("storage"))


def sale_profit(settlement: DataFrame, barcodes: DataFrame, items: DataFrame, ledger: DataFrame,
                stocks: DataFrame, start, end, storage_total: DataFrame | None = None,
                warehouse: str = DEFAULT_WAREHOUSE, company: str = DEFAULT_COMPANY,
                corrected: bool = False) -> DataFrame:
    """Profit of every SALE line in ``[start, end]``, with logistics and storage spread evenly.

    With ``n`` SALE lines: ``amount_purchases = cost - logistics / n - storage / n`` and
    ``net_profit = for_pay - amount_purchases``, where ``cost`` is the item's average valuation
    rate over the range, once per line. The report subtracts the overheads, which raises profit;
    ``corrected=True`` adds them and multiplies the cost by quantity. Storage is the rough estimate
    unless ``storage_total`` (a one-row frame with ``cost_storage``) is given. No SALE lines, no rows.

    The range totals (SALE line count, logistics, SALE units) come from one aggregation over the
    same de-duplicated lines, and the per-line overhead from that one row is a single scalar
    subquery referenced once: it runs once and reaches every line as a value, so the range is read
    twice (lines and totals) and no line is paired with another.
    """
    window = in_range("sale_dt", start, end, corrected)
    lines = settlement.filter(F.col("supplier_oper_name").isin(SALE, LOGISTICS) & window)
    lines = distinct_lines(lines, ["supplier_oper_name", "barcode", "quantity", "for_pay", "sale_dt",
                                   "delivery_rub"])
    is_sale = F.col("supplier_oper_name") == SALE
    totals = lines.agg(
        F.count(F.when(is_sale, F.lit(1))).alias("n"),
        F.coalesce(F.sum(F.when(~is_sale, F.col("delivery_rub"))), F.lit(0)).cast("double").alias("logistics"),
        F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"))
    if storage_total is None:
        storage = _estimated_storage(_opening_stock(stocks, start).select("stock").scalar(), F.col("units"))
    else:
        storage = storage_total.select(F.col("cost_storage").cast("double")).scalar()
    n = F.col("n")
    overhead = totals.select(F.try_divide(F.col("logistics"), n) + F.try_divide(storage, n)).scalar()
    costs = range_average_cost(ledger, start, end, warehouse, company)
    out = resolve_items(lines.filter(is_sale), barcodes, items, details=costs)
    cost = F.coalesce(F.col("avg_cost"), F.lit(0.0))
    if corrected:
        cost = cost * F.col("quantity")
    purchases = cost + F.col("_overhead") if corrected else cost - F.col("_overhead")
    out = out.withColumn("_overhead", overhead).withColumn("amount_purchases", purchases)
    return out.select("rrd_id", "barcode", "item_code", "item_name", "quantity",
                      F.col("for_pay").cast("double").alias("for_pay"), "sale_dt", "amount_purchases",
                      (F.col("for_pay").cast("double") - F.col("amount_purchases")).alias("net_profit"))


def brand_margin_trend(settlement: DataFrame, barcodes: DataFrame, ledger: DataFrame, periods: list[Period],
                       warehouse: str = DEFAULT_WAREHOUSE, company: str = DEFAULT_COMPANY) -> DataFrame:
    """Net profit per period and normalised brand.

    ``revenue`` and ``payout`` are the SALE lines' discounted retail value and ``for_pay``;
    ``logistics`` the LOGISTICS lines' delivery cost; ``cost_of_goods`` the SALE units times the
    period's average unit cost of the barcode's item (0 without an item or a qualifying ledger row);
    ``net_profit = payout - logistics - cost_of_goods`` and ``margin`` its share of revenue (NULL
    without revenue). Sale times count over whole days, the last day of a period included.

    Lines are first reduced to one row per (period, brand, barcode) map-side, so a best-selling
    barcode is summed before any shuffle, and only that summary meets the item costs.
    """
    lines = settlement.filter(F.col("supplier_oper_name").isin(SALE, LOGISTICS)
                              & window_filter("sale_dt", periods, whole_last_day=True))
    lines = distinct_lines(lines, ["sale_dt", "supplier_oper_name", "brand_name", "barcode", "quantity",
                                   "retail_price_withdisc_rub", "for_pay", "delivery_rub"])
    lines = assign_period(lines.withColumn("brand", normalize_brand("brand_name")), "sale_dt", periods,
                          whole_last_day=True)
    is_sale = F.col("supplier_oper_name") == SALE
    summary = lines.groupBy("period_start", "brand", "barcode").agg(
        F.sum(F.when(is_sale, F.col("retail_price_withdisc_rub"))).alias("revenue"),
        F.sum(F.when(is_sale, F.col("for_pay"))).alias("payout"),
        F.sum(F.when(is_sale, F.col("quantity"))).alias("units"),
        F.sum(F.when(~is_sale, F.col("delivery_rub"))).alias("logistics"))
    costs = period_average_cost(ledger, periods, warehouse, company)
    costed = summary.join(barcode_items(barcodes), "barcode", "left") \
                    .join(costs, ["item_code", "period_start"], "left")
    per = costed.groupBy("period_start", "brand").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("payout").cast("double"), F.lit(0.0)).alias("payout"),
        F.coalesce(F.sum("logistics").cast("double"), F.lit(0.0)).alias("logistics"),
        F.coalesce(F.sum(F.col("units") * F.coalesce(F.col("avg_cost"), F.lit(0.0))), F.lit(0.0))
         .alias("cost_of_goods"))
    net = F.col("payout") - F.col("logistics") - F.col("cost_of_goods")
    return per.select(F.col("period_start").alias("month"), "brand", "revenue", "payout", "logistics",
                      "cost_of_goods", net.alias("net_profit"),
                      F.when(F.col("revenue") != 0, net / F.col("revenue")).alias("margin"))


# Jobs over the stored tables, with the standard report setup.

def _periods(start, end, grain):
    return period_ranges(start, end, grain)


def run_period_sales_totals(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                            grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    periods = _periods(start, end, grain)
    return period_sales_totals(period_line_summary(t.settlement_lines, periods), period_frame(spark, periods))


def run_units_by_office(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                        grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    periods = _periods(start, end, grain)
    return units_by_office(period_line_summary(t.settlement_lines, periods), period_frame(spark, periods))


def run_period_cost_of_goods(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                             grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    periods = _periods(start, end, grain)
    summary = period_line_summary(t.settlement_lines, periods)
    return period_cost_of_goods(summary, period_frame(spark, periods), t.item_barcodes,
                                t.valuation_ledger, periods)


def run_period_average_cost(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                            grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    return item_period_costs(t.valuation_ledger, _periods(start, end, grain))


def run_snapshot_storage_by_period(spark: SparkSession, root: str, start="2022-01-01",
                                   end="2022-12-31", grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    return snapshot_storage_by_period(t.stock_snapshots, t.subject_tariffs, _periods(start, end, grain))


def run_statement_storage_by_period(spark: SparkSession, root: str, start="2022-01-01",
                                    end="2022-12-31", grain: str = "month") -> DataFrame:
    t = Tables(spark, root)
    return statement_storage_by_period(t.trade_headers, _periods(start, end, grain))


def run_storage_estimate(spark: SparkSession, root: str, start="2022-03-01",
                         end="2022-03-31") -> DataFrame:
    t = Tables(spark, root)
    return storage_estimate(t.stock_snapshots, t.settlement_lines, start, end)


def run_period_pnl(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                   grain: str = "month", storage: str = "snapshot", include_offices: bool = False,
                   corrected: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return period_pnl(t.settlement_lines, t.item_barcodes, t.valuation_ledger, t.stock_snapshots,
                      t.subject_tariffs, _periods(start, end, grain), headers=t.trade_headers,
                      storage=storage, include_offices=include_offices, corrected=corrected)


def run_pnl_matrix(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                   grain: str = "quarter") -> DataFrame:
    periods = _periods(start, end, grain)
    pnl = run_period_pnl(spark, root, start, end, grain)
    names = [f"q{i + 1}" for i in range(len(periods))] if grain == "quarter" else None
    return pnl_matrix(pnl, periods, column_names=names)


def run_report_total_row(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31",
                         grain: str = "month") -> DataFrame:
    pnl = run_period_pnl(spark, root, start, end, grain)
    pnl = pnl.select("period_start", "label", "sales_amount", "net_profit", "net_profit_percent", "total_qty")
    return with_total_row(pnl, ["sales_amount", "net_profit", "net_profit_percent", "total_qty"])


def run_sale_profit(spark: SparkSession, root: str, start="2022-03-01", end="2022-03-31") -> DataFrame:
    t = Tables(spark, root)
    return sale_profit(t.settlement_lines, t.item_barcodes, t.catalog_items, t.valuation_ledger,
                       t.stock_snapshots, start, end)


def run_resolve_barcode_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = distinct_lines(t.settlement_lines, ["barcode"])
    return resolve_items(lines, t.item_barcodes, t.catalog_items).select(
        "rrd_id", "barcode", "item_code", "item_name")


def run_brand_margin_trend(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    t = Tables(spark, root)
    return brand_margin_trend(t.settlement_lines, t.item_barcodes, t.valuation_ledger, _periods(start, end, "month"))
