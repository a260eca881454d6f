"""Trends and hierarchies over trade documents.

* ``trend_pivot``: quantity and amount per fiscal period by one dimension, with totals.
* ``trend_drilldown``: the same with a subtotal row per dimension value followed by its detail rows.
* ``entity_matrix``: value or quantity per customer, supplier, item or project and period.
* ``tree_rollup``: each node of a nested-set tree (territories, customer, item or supplier groups)
  with its own value plus that of all its descendants, in tree order.
* ``order_type_rollup``: sales order value per order type under a made-up root.

Periods become conditional sums of one aggregation (never one query per period). Tree rollups use
running sums over the nested-set positions, so no node is ever paired with every other node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.columns import is_blank
from consigna.functions.constants import (DELIVERY_NOTE, PURCHASE_ORDER, PURCHASE_RECEIPT, QUOTATION,
                                          SALES_INVOICE, SALES_ORDER)
from consigna.operators.periods import Period, as_date, period_ranges
from consigna.sources.tables import Tables

POSTED_TYPES = (SALES_INVOICE, DELIVERY_NOTE, PURCHASE_RECEIPT, "Purchase Invoice")
SELLING_TYPES = (SALES_INVOICE, DELIVERY_NOTE, SALES_ORDER)
BUYING_TYPES = (PURCHASE_ORDER, "Purchase Invoice", PURCHASE_RECEIPT)
DIMENSIONS = ("item", "item_group", "customer", "customer_group", "supplier", "supplier_group",
              "territory", "project")


def _scrub(label: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in label.lower()).strip("_")


def _dimension(dim: str, doc_type: str, suppliers: DataFrame | None):
    """(key column, extra columns) of a dimension, as expressions over the header-line join."""
    if dim == "item":
        return F.col("l_item_code"), [F.min("l_item_name").alias("item_name")], "item_code"
    if dim == "item_group":
        return F.col("l_item_group"), [], "item_group"
    if dim == "customer":
        key = F.col("party_name") if doc_type == QUOTATION else F.col("customer")
        return key, [F.min("customer_name").alias("customer_name"), F.min("territory").alias("territory")], "customer"
    if dim == "customer_group":
        return F.col("customer_group"), [], "customer_group"
    if dim == "supplier":
        extra = [F.min("supplier_group").alias("supplier_group")] if suppliers is not None else []
        return F.col("supplier"), extra, "supplier"
    if dim == "supplier_group":
        if suppliers is None:
            raise ValueError("the supplier group dimension needs the suppliers table")
        return F.col("supplier_group"), [], "supplier_group"
    if dim == "territory":
        return F.col("territory"), [], "territory"
    if dim == "project":
        if doc_type in SELLING_TYPES:
            return F.col("project"), [], "project"
        if doc_type in BUYING_TYPES:
            return F.col("l_project"), [], "project"
        raise ValueError(f"{doc_type} documents cannot be grouped by project")
    raise ValueError(f"dimension must be one of {DIMENSIONS}")


def trend_facts(headers: DataFrame, lines: DataFrame, doc_type: str, company: str | None, start, end,
                date_col: str | None = None, suppliers: DataFrame | None = None) -> DataFrame:
    """Lines of submitted documents of one type and company dated in ``[start, end]``, with header
    columns. Closed sales orders are dropped. Adds ``_date``."""
    if date_col is None:
        date_col = "posting_date" if doc_type in POSTED_TYPES else "transaction_date"
    h = headers.filter((F.col("doc_type") == doc_type) & (F.col("docstatus") == 1))
    if company is not None:
        h = h.filter(F.col("company") == company)
    if doc_type == SALES_ORDER:
        h = h.filter(F.col("status") != "Closed")
    h = h.filter(F.col(date_col).between(F.lit(as_date(start)), F.lit(as_date(end))))
    h = h.withColumn("_date", F.col(date_col))
    if suppliers is not None:
        h = h.join(suppliers.select(F.col("name").alias("supplier"), "supplier_group"), "supplier", "left")
    ln = lines.select(*[F.col(c).alias(f"l_{c}") for c in lines.columns])
    return ln.join(h, F.col("l_parent") == F.col("name"), "inner")


def trend_pivot(headers: DataFrame, lines: DataFrame, doc_type: str, based_on: str, periods: list[Period],
                company: str | None = None, date_col: str | None = None,
                suppliers: DataFrame | None = None, names: list[str] | None = None) -> DataFrame:
    """Quantity (``stock_qty``) and amount (``base_net_amount``) per period by one dimension, then
    ``total_qty`` and ``total_amount``. A period without lines is NULL. Columns are ``qty_<name>``
    and ``amt_<name>`` with period names from ``names`` or the labels. ``periods`` come from ``period_ranges`` or, for
    the slices of a fiscal year, from ``fiscal_periods``."""
    facts = trend_facts(headers, lines, doc_type, company, periods[0].start, periods[-1].end, date_col, suppliers)
    if based_on == "customer" and doc_type == QUOTATION:
        facts = facts.filter(F.col("quotation_to") == "Customer")
    if based_on == "project":
        key_col = "project" if doc_type in SELLING_TYPES else "l_project"
        facts = facts.filter(F.col(key_col).isNotNull())
    key, extra, key_name = _dimension(based_on, doc_type, suppliers)
    names = names or [_scrub(p.label) for p in periods]
    aggs = []
    for p, n in zip(periods, names):
        inside = F.col("_date").between(F.lit(p.start), F.lit(p.end))
        aggs.append(F.sum(F.when(inside, F.col("l_stock_qty"))).cast("double").alias(f"qty_{n}"))
        aggs.append(F.sum(F.when(inside, F.col("l_base_net_amount"))).cast("double").alias(f"amt_{n}"))
    aggs.append(F.sum("l_stock_qty").cast("double").alias("total_qty"))
    aggs.append(F.sum("l_base_net_amount").cast("double").alias("total_amount"))
    return facts.groupBy(key.alias(key_name)).agg(*extra, *aggs)


def trend_drilldown(headers: DataFrame, lines: DataFrame, doc_type: str, based_on: str, group_by: str,
                    periods: list[Period], company: str | None = None, date_col: str | None = None,
                    suppliers: DataFrame | None = None, names: list[str] | None = None) -> DataFrame:
    """Per ``based_on`` value a subtotal row (``group_by`` key NULL) followed by one row per
    ``group_by`` value (item, customer or supplier), each with the period and total measures.
    Customers are matched by their code."""
    if based_on == group_by:
        raise ValueError("based_on and group_by must differ")
    facts = trend_facts(headers, lines, doc_type, company, periods[0].start, periods[-1].end, date_col, suppliers)
    key, _, key_name = _dimension(based_on, doc_type, suppliers)
    sub, _, sub_name = _dimension(group_by, doc_type, suppliers)
    facts = facts.select(key.alias(key_name), sub.alias(sub_name), "_date", "l_stock_qty", "l_base_net_amount")
    names = names or [_scrub(p.label) for p in periods]
    aggs = []
    for p, n in zip(periods, names):
        inside = F.col("_date").between(F.lit(p.start), F.lit(p.end))
        aggs.append(F.sum(F.when(inside, F.col("l_stock_qty"))).cast("double").alias(f"qty_{n}"))
        aggs.append(F.sum(F.when(inside, F.col("l_base_net_amount"))).cast("double").alias(f"amt_{n}"))
    aggs += [F.sum("l_stock_qty").cast("double").alias("total_qty"),
             F.sum("l_base_net_amount").cast("double").alias("total_amount"),
             F.grouping_id().alias("_level")]
    out = facts.rollup(key_name, sub_name).agg(*aggs).filter(F.col("_level") < 3)
    return out.orderBy(F.col(key_name).asc_nulls_first(), F.col("_level").desc(),
                       F.col(sub_name).asc_nulls_first()).drop("_level")


ENTITY_SOURCES = {
    # entity: (key column, value measure, quantity measure, from lines?)
    "customer": ("customer", "base_net_total", "total_qty", False),
    "supplier": ("supplier", "base_net_total", "total_qty", False),
    "project": ("project", "base_net_total", "total_qty", False),
    "item": ("item_code", "base_amount", "stock_qty", True),
    "item_group": ("item_group", "base_amount", "qty", True),
}


def entity_matrix(headers: DataFrame, lines: DataFrame, doc_type: str, entity: str, measure: str,
                  periods: list[Period], start, end, company: str | None = None,
                  names: list[str] | None = None) -> DataFrame:
    """Value or quantity per entity and period (0 when none), then ``total``. Facts are submitted
    documents dated in ``[start, end]`` (the unmoved range); blank projects are dropped."""
    key, value, qty, from_lines = ENTITY_SOURCES[entity]
    m = value if measure == "value" else qty
    date_col = "transaction_date" if doc_type in (SALES_ORDER, PURCHASE_ORDER, QUOTATION) else "posting_date"
    h = headers.filter((F.col("doc_type") == doc_type) & (F.col("docstatus") == 1)
                       & F.col(date_col).between(F.lit(as_date(start)), F.lit(as_date(end))))
    if company is not None:
        h = h.filter(F.col("company") == company)
    if from_lines:
        facts = lines.select("parent", key, m).join(h.select(F.col("name").alias("parent"), date_col), "parent")
    else:
        facts = h.select(key, m, date_col)
    if entity == "project":
        facts = facts.filter(~is_blank("project"))
    names = names or [_scrub(p.label) for p in periods]
    aggs = [F.coalesce(F.sum(F.when(F.col(date_col).between(F.lit(p.start), F.lit(p.end)), F.col(m))), F.lit(0))
            .cast("double").alias(n) for p, n in zip(periods, names)]
    out = facts.groupBy(key).agg(*aggs)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total", total)


def tree_rollup(tree: DataFrame, own: DataFrame, tree_type: str) -> DataFrame:
    """Each node of one nested-set tree with ``depth`` and ``value``: its own value plus all its
    descendants'. ``own`` has ``node`` and ``own`` (values naming no node count nowhere).

    With positions ``lft < rgt`` numbering a depth-first walk, the descendants of a node are the
    nodes whose ``lft`` lies in ``[lft, rgt]``, and the depth of a node is the number of intervals
    open at its ``lft``. Both come from running sums over the positions of the tree's ``lft`` and
    ``rgt`` marks, joined back by position.
    """
    nodes = tree.filter(F.col("tree_type") == tree_type).select("tree_type", "name", "parent", "lft", "rgt")
    own_per = own.groupBy(F.col("node").alias("name")).agg(F.sum("own").alias("own"))
    nodes = nodes.join(own_per, "name", "left").withColumn("own", F.coalesce(F.col("own").cast("double"), F.lit(0.0)))
    marks = nodes.select("tree_type", F.col("lft").alias("pos"), F.col("own").alias("v"), F.lit(1).alias("open"),
                         F.lit(0).alias("close")) \
        .unionByName(nodes.select("tree_type", F.col("rgt").alias("pos"), F.lit(0.0).alias("v"), F.lit(0).alias("open"),
                                  F.lit(1).alias("close")))
    running = Window.partitionBy("tree_type").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = marks.select("pos", F.sum("v").over(running).alias("s"),
                         (F.sum("open").over(running) - F.sum("close").over(running)).alias("depth_after"))
    at_lft = marks.select(F.col("pos").alias("lft"), F.col("s").alias("s_lft"), F.col("depth_after"))
    at_rgt = marks.select(F.col("pos").alias("rgt"), F.col("s").alias("s_rgt"))
    out = nodes.join(at_lft, "lft").join(at_rgt, "rgt")
    value = F.col("s_rgt") - F.col("s_lft") + F.col("own")
    return out.select("name", "parent", (F.col("depth_after") - 1).cast("int").alias("depth"),
                      F.col("lft").cast("int"), value.alias("value")).orderBy("lft")


def order_type_rollup(headers: DataFrame, start, end, company: str | None = None,
                      root: str = "Order Types") -> DataFrame:
    """Sales order value per non-blank order type, under ``root`` which holds their sum. Types are
    listed from every sales order; values come from submitted orders dated in ``[start, end]``."""
    orders = headers.filter(F.col("doc_type") == SALES_ORDER)
    types = orders.filter(~is_blank("order_type")).select(F.col("order_type").alias("name")).distinct()
    live = orders.filter((F.col("docstatus") == 1)
                         & F.col("transaction_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    if company is not None:
        live = live.filter(F.col("company") == company)
    per = live.groupBy(F.col("order_type").alias("name")).agg(F.sum("base_net_total").alias("_v"))
    rows = types.join(per, "name", "left").select(
        "name", F.lit(root).alias("parent"), F.coalesce(F.col("_v").cast("double"), F.lit(0.0)).alias("value"))
    top = rows.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")).select(
        F.lit(root).alias("name"), F.lit(None).cast("string").alias("parent"), "value")
    return top.unionByName(rows)


# Jobs over the stored tables.

COMPANY = "ТК Северная Торговля"


def fiscal_year_comparison(headers: DataFrame, lines: DataFrame, first_month: int = 4) -> DataFrame:
    """Sales per company, item group and fiscal quarter, with the amount of the same quarter one fiscal year before
    (NULL if it had no line).

    ``fiscal_year`` is the calendar year in which the fiscal year starts, with ``first_month``. Lines of submitted
    sales invoices count by posting date, returns as stored; lines without an item group are a group of their own.
    """
    invoices = headers.filter((F.col("doc_type") == SALES_INVOICE) & (F.col("docstatus") == 1) & F.col("posting_date").isNotNull())
    shifted = F.add_months("posting_date", 1 - first_month)
    invoices = invoices.select(F.col("name").alias("parent"), "company", F.year(shifted).alias("fiscal_year"), F.quarter(shifted).alias("quarter"))
    keys = ["company", "item_group", "fiscal_year", "quarter"]
    sums = lines.select("parent", "item_group", "stock_qty", "base_net_amount").join(invoices, "parent").groupBy(*keys).agg(
        F.coalesce(F.sum("stock_qty"), F.lit(0)).cast("double").alias("qty"), F.coalesce(F.sum("base_net_amount"), F.lit(0)).cast("double").alias("amount"))
    # A quarter's amount, offered to the year after it.
    earlier = sums.select(*[F.col(k).alias(f"_{k}") for k in ("company", "item_group", "quarter")],
                          (F.col("fiscal_year") + 1).alias("_fiscal_year"), F.col("amount").alias("previous_amount"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return sums.join(earlier, same, "left").select(*keys, "qty", "amount", "previous_amount")


def run_fiscal_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fiscal_year_comparison(t.trade_headers, t.trade_lines)


def run_trend_pivot(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    t = Tables(spark, root)
    periods = period_ranges(start, end, "quarter")
    out = trend_pivot(t.trade_headers, t.trade_lines, SALES_INVOICE, "item", periods, COMPANY,
                      names=[f"q{i + 1}" for i in range(len(periods))])
    return out


def run_trend_drilldown(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    t = Tables(spark, root)
    periods = period_ranges(start, end, "year")
    out = trend_drilldown(t.trade_headers, t.trade_lines, SALES_ORDER, "customer", "item", periods, COMPANY)
    return out.select("customer", "item_code", F.col("total_qty").alias("qty"), F.col("total_amount").alias("amount"))


def run_entity_matrix(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    t = Tables(spark, root)
    periods = period_ranges(start, end, "month")
    return entity_matrix(t.trade_headers, t.trade_lines, SALES_ORDER, "customer", "value", periods, start, end,
                         COMPANY, names=[f"m{i + 1:02d}" for i in range(len(periods))])


def run_territory_tree_rollup(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    t = Tables(spark, root)
    orders = t.trade_headers.filter((F.col("doc_type") == SALES_ORDER) & (F.col("docstatus") == 1)
                                    & F.col("transaction_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    own = orders.select(F.col("territory").alias("node"), F.col("base_net_total").alias("own"))
    return tree_rollup(t.group_tree, own, "Territory")


def run_order_type_rollup(spark: SparkSession, root: str, start="2022-01-01", end="2022-12-31") -> DataFrame:
    return order_type_rollup(Tables(spark, root).trade_headers, start, end)
