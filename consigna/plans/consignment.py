"""Consignment balance: goods handed to the commission agent and what became of them.

Handed goods are the lines of commission sales orders; the agent reports sales in weekly commission
statements and sends goods back on return delivery notes. Each side is one header-line join and one
aggregation per item; the three per-item results are joined on the item code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.constants import COMMISSION, DELIVERY_NOTE, SALES_ORDER, STATEMENT
from consigna.operators.periods import as_date
from consigna.operators.items import barcode_items
from consigna.operators.stock import latest_stock_position
from consigna.sources.tables import Tables

STATUSES = ("Any", "Greater than zero", "Zero")


def _document_lines(headers: DataFrame, lines: DataFrame, doc_type: str, on_date, item_group=None,
                    item_code=None, company=None, agreement=None, customer=None, extra=None) -> DataFrame:
    h = headers.filter((F.col("doc_type") == doc_type) & (F.col("docstatus") == 1)
                       & (F.col("agreement_type") == COMMISSION))
    if on_date is not None:
        h = h.filter(F.col("transaction_date") <= F.lit(as_date(on_date)))
    if company is not None:
        h = h.filter(F.col("company") == company)
    if agreement is not None:
        h = h.filter(F.col("agreement") == agreement)
    if customer is not None:
        h = h.filter(F.col("customer") == customer)
    if extra is not None:
        h = h.filter(extra)
    h = h.select(F.col("name").alias("_doc"), F.col("customer").alias("_customer"))
    lines = lines.select("parent", "item_code", "item_name", "item_group", "uom", "qty", "amount", "award")
    if item_group is not None:
        lines = lines.filter(F.col("item_group") == item_group)
    if item_code is not None:
        lines = lines.filter(F.col("item_code") == item_code)
    return lines.join(h, lines["parent"] == h["_doc"], "inner")


def consignment_balance(headers: DataFrame, lines: DataFrame, on_date=None, status: str = "Any",
                        item_code: str | None = None, item_group: str | None = None,
                        company: str | None = None, customer: str | None = None,
                        agreement: str | None = None, corrected: bool = False) -> DataFrame:
    """Per item handed over: ``handed_qty``, ``sales_qty``, ``sales_amount`` (statement amounts less
    the agent's award), ``return_qty``, ``remainder_qty = handed - sales - return`` and
    ``corrected_remainder`` (returns counted by absolute value).

    The report groups by item only, so ``customer``, ``item_name`` and ``stock_uom`` (the unit on the line) are
    the smallest values among the item's order lines, and the customer filter narrows only the orders. Status
    ``"Greater than zero"`` keeps every non-zero remainder, negatives included, as the report does;
    ``corrected=True`` keeps only positive remainders, and groups the balance by customer and item.
    """
    if status not in STATUSES:
        raise ValueError(f"status must be one of {STATUSES}")
    common = dict(on_date=on_date, item_group=item_group, item_code=item_code, company=company,
                  agreement=agreement)
    orders = _document_lines(headers, lines, SALES_ORDER, customer=customer, **common)
    stmt_customer = customer if corrected else None
    reported = _document_lines(headers, lines, STATEMENT, customer=stmt_customer, **common)
    returned = _document_lines(headers, lines, DELIVERY_NOTE, customer=stmt_customer,
                               extra=F.col("is_return"), **common)
    keys = ["item_code", "_customer"] if corrected else ["item_code"]
    handed = orders.groupBy(*keys).agg(
        *([] if corrected else [F.min("_customer").alias("_customer")]),
        F.min("item_name").alias("item_name"), F.min("uom").alias("stock_uom"),
        F.sum("qty").alias("handed_qty"))
    sold = reported.groupBy(*keys).agg(
        F.sum("qty").alias("sales_qty"),
        (F.sum("amount") - F.sum(F.coalesce("award", F.lit(0)))).alias("sales_amount"))
    back = returned.groupBy(*keys).agg(F.sum("qty").alias("return_qty"),
                                       F.abs(F.sum("qty")).alias("abs_return_qty"))
    out = handed.join(sold, keys, "left").join(back, keys, "left")
    z = F.lit(0.0)
    out = out.select(
        "item_code", F.col("_customer").alias("customer"), "item_name", "stock_uom",
        F.col("handed_qty").cast("double").alias("handed_qty"),
        F.coalesce(F.col("sales_qty").cast("double"), z).alias("sales_qty"),
        F.coalesce(F.col("sales_amount").cast("double"), z).alias("sales_amount"),
        F.coalesce(F.col("return_qty").cast("double"), z).alias("return_qty"),
        F.coalesce(F.col("abs_return_qty").cast("double"), z).alias("_abs_return"))
    out = out.withColumn("remainder_qty", F.col("handed_qty") - F.col("sales_qty") - F.col("return_qty"))
    out = out.withColumn("corrected_remainder", F.col("handed_qty") - F.col("sales_qty") - F.col("_abs_return"))
    out = out.drop("_abs_return")
    rem = F.col("corrected_remainder") if corrected else F.col("remainder_qty")
    if status == "Greater than zero":
        out = out.filter(rem > 0 if corrected else rem != 0)
    elif status == "Zero":
        out = out.filter(rem == 0)
    return out


def run_consignment_balance(spark: SparkSession, root: str, on_date="2023-06-30", status: str = "Any") -> DataFrame:
    t = Tables(spark, root)
    return consignment_balance(t.trade_headers, t.trade_lines, on_date, status)


def consignment_stock_check(balance: DataFrame, position: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Goods the agent should still hold against the stock the marketplace reports, per item: ``book_qty`` (the
    ``corrected_remainder`` of ``consignment_balance``), ``market_qty`` (units of ``latest_stock_position``) and
    their ``difference``.

    Items found on one side only count 0 on the other. Stock under barcodes without an item is kept under item
    ``'0'``, so the market total is that of the stock position.
    """
    book = balance.groupBy("item_code").agg(F.sum("corrected_remainder").alias("book_qty"))
    units = position.groupBy("barcode").agg(F.sum("quantity_full").alias("quantity_full"))
    market = (units.join(barcode_items(barcodes), "barcode", "left")
              .groupBy(F.coalesce("item_code", F.lit("0")).alias("item_code")).agg(F.sum("quantity_full").alias("market_qty")))
    book_qty, market_qty = F.coalesce("book_qty", F.lit(0.0)), F.coalesce("market_qty", F.lit(0)).cast("bigint")
    return book.join(market, "item_code", "full").select(
        "item_code", book_qty.alias("book_qty"), market_qty.alias("market_qty"), (market_qty - book_qty).alias("difference"))


def run_consignment_stock_check(spark: SparkSession, root: str, on_date="2023-12-31") -> DataFrame:
    t = Tables(spark, root)
    balance = consignment_balance(t.trade_headers, t.trade_lines, on_date)
    return consignment_stock_check(balance, latest_stock_position(t.stock_snapshots), t.item_barcodes)


def consignment_ageing(headers: DataFrame, lines: DataFrame, on_date) -> DataFrame:
    """Which goods handed to commission agents are unsold, per order line: ``remaining_qty``, its value and the
    days since the order.

    An item's used units (sold, returned, or taken back by negative order lines) come off its oldest lots first:
    by order date, order, line number and line name. Used-up lots keep their row with 0.
    """
    day = F.lit(as_date(on_date))
    documents = headers.filter((F.col("docstatus") == 1) & (F.col("agreement_type") == COMMISSION) & (F.col("transaction_date") <= day))
    documents = documents.select(F.col("name").alias("parent"), "doc_type", "is_return", "customer", "transaction_date")
    handled = lines.select("name", "parent", "idx", "item_code", "qty", "base_amount").join(documents, "parent")
    kind, qty = F.col("doc_type"), F.col("qty")

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, qty)), F.lit(0))

    used = handled.groupBy("item_code").agg(F.greatest(
        total(kind == STATEMENT) + F.abs(total((kind == DELIVERY_NOTE) & F.col("is_return"))) - total((kind == SALES_ORDER) & (qty < 0)), F.lit(0)).alias("_used"))
    older = Window.partitionBy("item_code").orderBy("transaction_date", "parent", "idx", "name").rowsBetween(Window.unboundedPreceding, -1)
    lots = handled.filter((kind == SALES_ORDER) & (qty > 0)).withColumn("_older", F.coalesce(F.sum("qty").over(older), F.lit(0))).join(used, "item_code")
    left = (qty - F.least(F.greatest(F.col("_used") - F.col("_older"), F.lit(0)), qty)).cast("double")
    return lots.select(F.col("name").alias("line"), F.col("parent").alias("sales_order"), "item_code", "customer", qty.cast("double").alias("qty"),
                       left.alias("remaining_qty"), (F.col("base_amount").cast("double") * left / qty.cast("double")).alias("remaining_value"),
                       F.date_diff(day, "transaction_date").alias("age_days"))


def run_consignment_ageing(spark: SparkSession, root: str, on_date="2023-12-31") -> DataFrame:
    t = Tables(spark, root)
    return consignment_ageing(t.trade_headers, t.trade_lines, on_date)
