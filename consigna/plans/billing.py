"""Commission statements after they are built: totals, invoicing, payments, projects, status and
order follow-up.

The agent's weekly statement lists what it sold (quantity, rate, and its award, the fee it keeps).
These functions turn whole tables of statements into the amounts and drafts an accountant would
otherwise produce one document at a time. They return rows; nothing is posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.columns import is_blank, or_else, zero_if_null
from consigna.functions.constants import COMPANY_CURRENCY, SALES_INVOICE, SALES_ORDER, STATEMENT
from consigna.sources.sinks import reload_table
from consigna.sources.tables import Tables


def statements_of(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("doc_type") == STATEMENT)


def statement_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per statement: the agent's ``fee`` (sum of awards), the ``commission_charge`` booked against
    it (minus the fee), the ``amount_principal`` due to the seller (line amounts ``qty * rate`` less
    the fee), and both in company currency through the header's exchange rate. A statement without
    lines gives 0."""
    st = statements_of(headers).select("name", "conversion_rate")
    per = lines.groupBy("parent").agg(
        F.sum(zero_if_null("award")).alias("_fee"),
        F.sum(F.col("qty") * F.col("rate")).alias("_amount"))
    out = st.join(per, st["name"] == per["parent"], "left")
    fee = F.coalesce(F.col("_fee"), F.lit(0)).cast("double")
    principal = (F.coalesce(F.col("_amount"), F.lit(0)) - F.coalesce(F.col("_fee"), F.lit(0))).cast("double")
    rate = F.col("conversion_rate").cast("double")
    return out.select("name", fee.alias("fee"), (-fee).alias("commission_charge"),
                      principal.alias("amount_principal"), (fee * rate).alias("base_fee"),
                      (principal * rate).alias("base_amount_principal"))


def invoice_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Draft invoice lines for the unbilled remainder of every submitted statement line.

    Kept: lines with a non-zero ``qty`` that are either valued at 0 or billed below their amount
    (by absolute value). ``amount`` is the unbilled part, ``base_amount`` that at the header's rate;
    ``qty`` is ``amount / rate`` when the line has a rate and was partly billed, else the quantity
    not returned. The award is copied whole.
    """
    st = statements_of(headers).filter(F.col("docstatus") == 1).select(
        F.col("name").alias("statement"), "conversion_rate")
    billed = zero_if_null("billed_amt")
    keep = (F.col("qty") != 0) & ((F.col("base_amount") == 0) | (F.abs(billed) < F.abs(F.col("amount"))))
    ln = lines.filter(keep).join(st, lines["parent"] == st["statement"], "inner")
    amount = F.col("amount") - billed
    qty = F.when((F.col("rate") != 0) & (billed != 0), F.try_divide(amount, F.col("rate"))) \
           .otherwise(F.col("qty") - zero_if_null("returned_qty"))
    return ln.select(F.col("name").alias("line"), "statement", "item_code",
                     qty.cast("double").alias("qty"), amount.cast("double").alias("amount"),
                     (amount * F.col("conversion_rate")).cast("double").alias("base_amount"),
                     F.col("award").cast("double").alias("award"))


def cost_centres(register: DataFrame, key: str) -> DataFrame:
    """One ``cost_center`` per ``key`` of a register: the smallest if several, none for NULL or empty ones."""
    return register.filter("cost_center <> ''").groupBy(key).agg(F.min("cost_center").alias("cost_center"))


def item_cost_centres(items: DataFrame, item_register: DataFrame, group_register: DataFrame) -> DataFrame:
    """The cost centre of every item that has one: its own, else that of its item group in the catalogue."""
    own = cost_centres(item_register, "item_code").withColumnRenamed("cost_center", "_own")
    grouped = items.select("item_code", "item_group").join(cost_centres(group_register, "item_group"), "item_group")
    return own.join(cost_centres(grouped, "item_code"), "item_code", "full").select(
        "item_code", F.coalesce("_own", "cost_center").alias("cost_center"))


def bill_statements(headers: DataFrame, lines: DataFrame, items: DataFrame, item_register: DataFrame, group_register: DataFrame,
                    project_register: DataFrame, folder: str) -> DataFrame:
    """Draft one invoice per submitted statement that has unbilled lines, and return what each books to which
    cost centre: ``line_count`` and the sums of ``qty``, ``amount``, ``base_amount`` and ``award``.

    Writes ``lines`` (those of ``invoice_lines`` with their ``cost_center``) and ``invoices`` (one per statement, with
    its parties and totals) under ``folder``. A line's cost centre is its item's, else that of the item's group, else that
    of the statement's project, else NULL. The registers hold ``item_code``, ``item_group`` or ``project`` and a
    ``cost_center``. Each run replaces all drafts, so a stopped run is simply repeated.
    """
    spark = headers.sparkSession
    by_item = item_cost_centres(items, item_register, group_register)
    by_project = cost_centres(project_register, "project").withColumnRenamed("cost_center", "_of_project")
    parties = statements_of(headers).select(F.col("name").alias("statement"), "company", "customer", "currency", "project")
    drafts = (invoice_lines(headers, lines).join(by_item, "item_code", "left")
              .join(parties.join(by_project, "project").select("statement", "_of_project"), "statement", "left")
              .withColumn("cost_center", F.coalesce("cost_center", "_of_project")).drop("_of_project"))
    reload_table(drafts, f"{folder}/lines")
    drafts = spark.read.schema(drafts.schema).parquet(f"{folder}/lines")
    sums = [F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("qty", "amount", "base_amount", "award")]
    booked = drafts.groupBy("statement", "cost_center").agg(F.count(F.lit(1)).alias("line_count"), *sums)
    totals = booked.groupBy("statement").agg(F.sum("line_count").alias("line_count"), *sums)
    reload_table(totals.join(parties.drop("project"), "statement"), f"{folder}/invoices")
    return booked


def payment_drafts(headers: DataFrame, company_currency_account: bool = True,
                   party_amount=None, bank_amount=None,
                   company_currency: str = COMPANY_CURRENCY) -> DataFrame:
    """Draft payments of submitted statements not yet billed (``per_billed`` to 2 places not above
    0). The total is the rounded total or else the grand total, in company currency when the party
    account is kept in it. ``outstanding`` is that less advances (``party_amount`` replaces both);
    ``paid_amount`` its absolute value; ``received_amount`` equals it in company currency, else
    ``bank_amount`` or the paid amount at the exchange rate."""
    st = statements_of(headers).filter((F.col("docstatus") == 1) & (F.round("per_billed", 2) <= 0))
    if company_currency_account:
        total = or_else("base_rounded_total", "base_grand_total")
    else:
        total = or_else("rounded_total", "grand_total")
    outstanding = total - zero_if_null("advance_paid")
    if party_amount is not None:
        outstanding = F.lit(party_amount)
    paid = F.abs(outstanding)
    other = paid * F.col("conversion_rate")
    if bank_amount is not None:
        other = or_else(F.lit(bank_amount), other)
    received = F.when(F.col("currency") == company_currency, paid).otherwise(other)
    return st.select("name", outstanding.cast("double").alias("outstanding"),
                     paid.cast("double").alias("paid_amount"), received.cast("double").alias("received_amount"))


def project_drafts(headers: DataFrame) -> DataFrame:
    """One external project per submitted statement, named after it, costed at its grand total."""
    st = statements_of(headers).filter(F.col("docstatus") == 1)
    return st.select(F.col("name").alias("project_name"), F.lit("External").alias("project_type"),
                     "customer", F.col("base_grand_total").cast("double").alias("estimated_costing"))


def apply_status_changes(headers: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply bulk ``(name, request)`` status requests to submitted statements.

    A ``Closed`` request closes a statement unless it is Cancelled, already Closed or fully billed;
    any other request turns a Closed statement back into Draft. Statements without a request keep
    their status. Output: ``name``, ``old_status``, ``status``.
    """
    st = statements_of(headers).filter(F.col("docstatus") == 1).select("name", "status", "per_billed")
    req = requests.select(F.col("name").alias("_name"), F.col("request").alias("_request"))
    out = st.join(req, st["name"] == req["_name"], "left")
    status = F.col("status")
    close = (F.col("_request") == "Closed")
    new = (F.when(F.col("_request").isNull(), status)
           .when(close, F.when(status.isin("Cancelled", "Closed") | (F.col("per_billed") >= 100), status)
                 .otherwise(F.lit("Closed")))
           .otherwise(F.when(status == "Closed", F.lit("Draft")).otherwise(status)))
    return out.select("name", status.alias("old_status"), new.alias("status"))


def open_statements(headers: DataFrame) -> DataFrame:
    """Statements not cancelled, with their billing status (``Not Billed`` when blank) and whether
    they are paid (``per_billed >= 100``)."""
    st = statements_of(headers).filter(F.col("docstatus") < 2)
    billing = F.when(is_blank("billing_status"), F.lit("Not Billed")).otherwise(F.col("billing_status"))
    indicator = F.when(F.col("per_billed") >= 100, F.lit("Paid")).otherwise(F.lit("Not Paid"))
    return st.select("name", billing.alias("billing_status"), indicator.alias("indicator")).distinct()


def invoice_write_offs(headers: DataFrame) -> DataFrame:
    """Automatic write-offs of sales invoices that ask for them: ``grand_total - paid_amount -
    total_advance`` rounded half away from zero to 2 places, and that at the exchange rate."""
    inv = headers.filter((F.col("doc_type") == SALES_INVOICE)
                         & F.coalesce(F.col("write_off_outstanding_amount_automatically"), F.lit(False)))
    amount = F.round(F.col("grand_total") - zero_if_null("paid_amount") - zero_if_null("total_advance"), 2)
    base = F.round(amount * F.col("conversion_rate"), 2)
    return inv.select("name", amount.cast("double").alias("write_off_amount"),
                      base.cast("double").alias("base_write_off_amount"))


def order_backlog(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sales order line: ``to_procure`` (stock quantity not yet ordered from suppliers, in the
    line's unit, when positive), and whether the line can still be delivered or billed. Only
    submitted orders that are neither Closed nor On Hold can be either."""
    so = headers.filter(F.col("doc_type") == SALES_ORDER).select(
        F.col("name").alias("_order"), "docstatus", F.col("status").alias("_status"),
        "per_billed", "skip_delivery_note")
    ln = lines.drop("sales_order").join(so, lines["parent"] == so["_order"], "inner")
    raw = F.try_divide(F.col("stock_qty") - zero_if_null("ordered_qty"), F.col("conversion_factor"))
    to_procure = F.when(F.col("conversion_factor") == 0, F.lit(None)).when(raw > 0, raw).otherwise(F.lit(0))
    live = (F.col("docstatus") == 1) & ~F.col("_status").isin("Closed", "On Hold")
    false = F.lit(False)
    deliverable = (live & (F.col("qty") > zero_if_null("delivered_qty"))
                   & ~F.coalesce(F.col("delivered_by_supplier"), false)
                   & ~F.coalesce(F.col("skip_delivery_note"), false))
    billable = live & (F.col("per_billed") < 99.99)
    return ln.select(F.col("name").alias("line"), F.col("_order").alias("sales_order"), "item_code",
                     to_procure.cast("double").alias("to_procure"),
                     F.coalesce(deliverable, false).alias("deliverable"),
                     F.coalesce(billable, false).alias("billable"))


def attach_agreement(docs: DataFrame, agreements: DataFrame) -> DataFrame:
    """Copy ``agreement_type`` from the agreement register onto documents. Only an agreement of
    the document's own customer qualifies; otherwise the type is NULL.
    ``agreements`` has ``agreement``, ``customer`` and ``agreement_type``, one row per agreement."""
    reg = agreements.select(F.col("agreement").alias("_agreement"), F.col("customer").alias("_customer"),
                            F.col("agreement_type").alias("_type"))
    out = docs.drop("agreement_type").join(
        reg, (docs["agreement"] == reg["_agreement"]) & (docs["customer"] == reg["_customer"]), "left")
    return out.withColumnRenamed("_type", "agreement_type").drop("_agreement", "_customer")


def attach_projected_qty(lines: DataFrame, bins: DataFrame) -> DataFrame:
    """Add ``projected_qty`` by item and warehouse (0 when the pair has no stock record).
    ``bins`` has ``item_code``, ``warehouse`` and ``projected_qty``, one row per pair."""
    b = bins.select(F.col("item_code").alias("_i"), F.col("warehouse").alias("_w"),
                    F.col("projected_qty").alias("_p"))
    out = lines.join(b, (lines["item_code"] == b["_i"]) & (lines["warehouse"] == b["_w"]), "left")
    return out.withColumn("projected_qty", F.coalesce(F.col("_p").cast("double"), F.lit(0.0))).drop("_i", "_w", "_p")


# Jobs over the stored tables.

def run_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return statement_totals(t.trade_headers, t.trade_lines)


def run_invoice_drafts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoice_lines(t.trade_headers, t.trade_lines)


def run_payment_drafts(spark: SparkSession, root: str) -> DataFrame:
    return payment_drafts(Tables(spark, root).trade_headers)


def run_project_drafts(spark: SparkSession, root: str) -> DataFrame:
    return project_drafts(Tables(spark, root).trade_headers)


def run_open_statements(spark: SparkSession, root: str) -> DataFrame:
    return open_statements(Tables(spark, root).trade_headers)


def run_invoice_write_offs(spark: SparkSession, root: str) -> DataFrame:
    return invoice_write_offs(Tables(spark, root).trade_headers)


def run_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_backlog(t.trade_headers, t.trade_lines)
