"""Table audits of trade documents.

Each audit returns every fault in the whole table as rows, instead of stopping at the first fault of
one document. Document links are checked with joins on the link keys; nothing is looked up per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.columns import is_blank
from consigna.functions.constants import COMMISSION, DELIVERY_NOTE, LOGISTICS, SALE, SALES_INVOICE, STATEMENT
from consigna.operators.dedupe import distinct_lines
from consigna.operators.tariffs import tariff_table
from consigna.sources.tables import Tables

MISMATCH_FIELDS = ("customer", "company", "project", "currency")


def _non_commission_invoices(headers: DataFrame) -> DataFrame:
    return headers.filter((F.col("doc_type") == SALES_INVOICE)
                          & ~F.coalesce(F.col("agreement_type") == COMMISSION, F.lit(False)))


def missing_predecessors(headers: DataFrame, lines: DataFrame, so_required: bool = True,
                         dn_required: bool = True, exempt_order: DataFrame | None = None,
                         exempt_delivery: DataFrame | None = None) -> DataFrame:
    """Sales invoice lines lacking a required sales order (rule ``order``) or delivery note (rule
    ``delivery``) link. Returns and commission invoices are exempt; point-of-sale invoices need no
    order and stock-updating invoices no delivery note. ``exempt_order`` / ``exempt_delivery``
    list customers (column ``customer``) excused from a rule."""
    inv = _non_commission_invoices(headers).filter(~F.col("is_return")).select(
        F.col("name").alias("invoice"), "customer", "is_pos", "update_stock")
    ln = lines.select(F.col("name").alias("line"), "parent", "sales_order", "delivery_note")
    rows = ln.join(inv, ln["parent"] == inv["invoice"], "inner")
    parts = []
    rules = []
    if so_required:
        rules.append(("order", is_blank("sales_order") & ~F.coalesce(F.col("is_pos"), F.lit(False)), exempt_order))
    if dn_required:
        rules.append(("delivery", is_blank("delivery_note") & ~F.coalesce(F.col("update_stock"), F.lit(False)),
                      exempt_delivery))
    for rule, cond, exempt in rules:
        hit = rows.filter(cond)
        if exempt is not None:
            hit = hit.join(exempt.select("customer").distinct(), "customer", "left_anti")
        parts.append(hit.select("invoice", "line", F.lit(rule).alias("rule")))
    if not parts:
        return rows.select("invoice", "line", F.lit(None).cast("string").alias("rule")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predecessor_mismatches(headers: DataFrame, lines: DataFrame, fields=MISMATCH_FIELDS,
                           link: str = "sales_order") -> DataFrame:
    """Non-commission invoices that differ from a document their lines name in ``link`` (``sales_order``
    or ``delivery_note``), one row per differing field (NULL equals NULL only): ``invoice``, ``link``
    under its own name, ``field``. Named documents that do not exist are skipped."""
    inv = _non_commission_invoices(headers).select(F.col("name").alias("invoice"),
                                                   *[F.col(f).alias(f"_i_{f}") for f in fields])
    links = (lines.filter(~is_blank(link)).select("parent", link).distinct())
    named = headers.select(F.col("name").alias("_named"), *[F.col(f).alias(f"_o_{f}") for f in fields])
    pairs = (links.join(inv, links["parent"] == inv["invoice"], "inner")
             .join(named, links[link] == named["_named"], "inner"))
    diffs = F.array(*[F.when(~F.col(f"_i_{f}").eqNullSafe(F.col(f"_o_{f}")), F.lit(f)) for f in fields])
    out = pairs.select("invoice", link, F.explode(diffs).alias("field"))
    return out.filter(F.col("field").isNotNull())


def cancel_blockers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Statements that cannot be cancelled: Closed ones, and those named (through a line's
    ``sales_order``) by a submitted sales invoice, with those invoices, distinct and sorted."""
    st = headers.filter(F.col("doc_type") == STATEMENT).select(F.col("name").alias("statement"), "status")
    inv = headers.filter((F.col("doc_type") == SALES_INVOICE) & (F.col("docstatus") == 1)).select(
        F.col("name").alias("_inv"))
    billed = (lines.select("parent", "sales_order").join(inv, F.col("parent") == F.col("_inv"), "inner")
              .groupBy(F.col("sales_order").alias("_st")).agg(F.array_sort(F.collect_set("_inv")).alias("_invoices")))
    out = st.join(billed, st["statement"] == billed["_st"], "left")
    closed = F.coalesce(F.col("status") == "Closed", F.lit(False))
    return (out.filter(closed | F.col("_invoices").isNotNull())
            .select("statement", closed.alias("closed"),
                    F.coalesce(F.col("_invoices"), F.array().cast("array<string>")).alias("invoices")))


def constraint_violations(headers: DataFrame, lines: DataFrame, whole_uoms=("Шт",)) -> DataFrame:
    """Every required, unique, enum and link fault of the trade documents, one row per
    ``(table, key, rule)`` with a ``detail``. Rules: header names unique; statements need customer,
    agreement, start and end date; ``docstatus`` is 0, 1 or 2; every line's parent exists; a
    statement period does not start after it ends (a warning); quantities in whole-number units have
    no fraction."""
    def text(*parts) -> Column:
        return F.concat(*[F.coalesce(p.cast("string"), F.lit("NULL")) if isinstance(p, Column) else F.lit(p) for p in parts])

    def faults(rows: DataFrame, table: str, **rules: Column) -> DataFrame:
        """One row per ``name`` and rule whose detail is not NULL."""
        found = F.array(*[F.struct(F.lit(rule).alias("rule"), detail.alias("detail")) for rule, detail in rules.items()])
        return (rows.select(F.col("name").alias("key"), F.explode(found).alias("f")).filter("f.detail IS NOT NULL")
                .select(F.lit(table).alias("table"), "key", "f.rule", "f.detail"))

    missing = F.array_compact(F.array(*[F.when(is_blank(F.col(c).cast("string")), F.lit(c)) for c in ("customer", "agreement", "start_date", "end_date")]))
    status, start, end = F.col("docstatus"), F.col("start_date"), F.col("end_date")
    # Rows that share a name have one row per rule together.
    by_name = headers.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when((F.col("doc_type") == STATEMENT) & (F.size(missing) > 0), text("missing ", F.array_join(missing, ", ")))).alias("required"),
        F.min(F.when(~F.coalesce(status.isin(0, 1, 2), F.lit(False)), text("docstatus ", status))).alias("enum"),
        F.min(F.when(start > end, text("warning: start ", start, " after end ", end))).alias("period"))
    of_headers = faults(by_name, "trade_headers", unique=F.when(F.col("n") > 1, text("name appears ", F.col("n"), " times")),
                        required=F.col("required"), enum=F.col("enum"), period=F.col("period"))
    parents = headers.select(F.col("name").alias("_parent")).distinct()
    uom, qty = F.col("uom"), F.col("qty")
    of_lines = faults(lines.join(parents, F.col("parent") == F.col("_parent"), "left"), "trade_lines",
                      link=F.when(F.col("_parent").isNull(), text("parent ", F.col("parent"), " does not exist")),
                      whole=F.when(uom.isin(*whole_uoms) & (qty != F.floor(qty)), text("qty ", qty, " in ", uom)))
    return of_headers.union(of_lines)


def project_mismatches(statements: DataFrame, projects: DataFrame) -> DataFrame:
    """Statements naming a project that does not exist, or that belongs to another customer (a
    project without a customer fits anyone). ``projects`` has ``project`` and ``customer``, one row
    per project. Output: ``statement``, ``customer``, ``project``, ``reason``."""
    st = statements.filter((F.col("doc_type") == STATEMENT) & ~is_blank("project")).select(
        F.col("name").alias("statement"), "customer", "project")
    reg = projects.select(F.col("project").alias("_project"), F.col("customer").alias("_owner"))
    out = st.join(reg, st["project"] == reg["_project"], "left")
    reason = (F.when(F.col("_project").isNull(), F.lit("missing"))
              .when(~is_blank("_owner") & ~F.col("_owner").eqNullSafe(F.col("customer")), F.lit("other customer")))
    return out.select("statement", "customer", "project", reason.alias("reason")).filter(F.col("reason").isNotNull())


def invoice_delivery_audit(headers: DataFrame, lines: DataFrame, fields=MISMATCH_FIELDS) -> DataFrame:
    """Every difference between a non-commission sales invoice and the delivery notes that its lines name:
    ``invoice``, ``delivery_note``, ``item_code`` ('' for the header) and ``field``, one row however many lines show it.

    Headers are compared in ``fields``. An invoiced item that the note lacks differs in ``item_code``; otherwise
    its ``uom`` and ``conversion_factor`` must occur among the note's lines of the item. NULL equals only NULL.
    Lines are reduced to their distinct values before they meet.
    """
    noted = headers.filter(F.col("doc_type") == DELIVERY_NOTE).select(F.col("name").alias("delivery_note"), *[F.col(f).alias(f"_{f}") for f in fields])
    billed = _non_commission_invoices(headers).select(F.col("name").alias("invoice"), *fields)
    values = ["item_code", "uom", "conversion_factor"]
    invoiced = lines.filter(F.col("delivery_note").isNotNull()).select(F.col("parent").alias("invoice"), "delivery_note", *values).distinct()
    invoiced = invoiced.join(billed.select("invoice"), "invoice", "left_semi").join(noted.select("delivery_note"), "delivery_note", "left_semi")
    pairs = invoiced.select("invoice", "delivery_note").distinct().join(billed, "invoice").join(noted, "delivery_note")
    differing = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_{f}")), F.lit(f)) for f in fields]))
    top = pairs.select("invoice", "delivery_note", F.lit("").alias("item_code"), F.explode(differing).alias("field"))

    delivered = lines.select(F.col("parent").alias("_note"), *[F.col(v).alias(f"_{v}") for v in values]).distinct()

    def lacking(rows: DataFrame, on: list[str]) -> DataFrame:
        """Rows whose values ``on`` no line of their note has, under the name of the last of them."""
        known = delivered.select("_note", *[f"_{v}" for v in on]).distinct()
        same = [F.col("delivery_note") == F.col("_note"), *[F.col(v).eqNullSafe(F.col(f"_{v}")) for v in on]]
        return rows.join(known, same, "left_anti").select("invoice", "delivery_note", "item_code", F.lit(on[-1]).alias("field")).distinct()

    absent = lacking(invoiced, ["item_code"])
    present = invoiced.join(absent, ["invoice", "delivery_note", "item_code"], "left_anti")
    return top.union(absent).union(lacking(present, ["item_code", "uom"])).union(lacking(present, ["item_code", "conversion_factor"]))


def run_invoice_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoice_delivery_audit(t.trade_headers, t.trade_lines)


def tariff_charge_audit(settlement: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What the marketplace charged per settlement report and subject against what the tariffs lead to expect.

    ``commission_charged`` comes from sale lines and ``delivery_charged`` from logistics lines. Expected are the
    subject's percentage of the discounted sale prices, and delivery there and back for every unit sold. Subjects
    without exactly one tariff row have NULL expectations and ``overcharge``. Lines are summed before the lookup.
    """
    wanted = settlement.filter(F.col("supplier_oper_name").isin(SALE, LOGISTICS))
    lines = distinct_lines(wanted, ["realizationreport_id", "subject_name", "supplier_oper_name", "quantity", "retail_commission",
                                    "retail_price_withdisc_rub", "delivery_rub"])
    is_sale = F.col("supplier_oper_name") == SALE

    def total(of: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(column))), F.lit(0))

    sums = lines.groupBy("realizationreport_id", "subject_name").agg(
        total(is_sale, "quantity").cast("bigint").alias("units"), total(is_sale, "retail_commission").cast("double").alias("commission_charged"),
        total(is_sale, "retail_price_withdisc_rub").cast("double").alias("_price"), total(~is_sale, "delivery_rub").cast("double").alias("delivery_charged"))
    rates = tariff_table(tariffs).filter("valid").select(F.col("subject").alias("subject_name"), F.col("wb_percentage_remuneration").cast("double").alias("_fee"),
                                                         F.col("cost").cast("double").alias("_cost"))
    out = sums.join(rates, "subject_name", "left").withColumns(
        {"commission_expected": F.col("_price") * F.col("_fee") / 100, "delivery_expected": 2 * F.col("_cost") * F.col("units")})
    over = F.col("commission_charged") + F.col("delivery_charged") - F.col("commission_expected") - F.col("delivery_expected")
    return out.select("realizationreport_id", "subject_name", "units", "commission_charged", "commission_expected", "delivery_charged",
                      "delivery_expected", over.alias("overcharge"))


def run_tariff_charge_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tariff_charge_audit(t.settlement_lines, t.subject_tariffs)


def run_missing_predecessors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_predecessors(t.trade_headers, t.trade_lines)


def run_predecessor_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return predecessor_mismatches(t.trade_headers, t.trade_lines)


def run_cancel_blockers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cancel_blockers(t.trade_headers, t.trade_lines)


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return constraint_violations(t.trade_headers, t.trade_lines)
