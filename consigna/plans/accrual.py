"""Payouts that a month's sales have earned but that are not settled yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.constants import SALE
from consigna.operators.dedupe import distinct_lines
from consigna.operators.periods import as_date
from consigna.sources.tables import Tables


def month_number(day: str) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def payout_accrual(settlement: DataFrame, start, end, history: int = 36, sale: str = SALE) -> DataFrame:
    """Per month of sale from ``start`` to ``end``: ``settled_payout`` (settled by the month's last day),
    ``estimated_payout`` and ``final_payout`` (settled at any time). Months without sales have a row of zeros.

    The estimate multiplies the settled payout by how much earlier months still grew, age by age: the payout known
    one month later over that known before, summed over all months of sale that had reached that age by then (the chain
    ladder of insurers). It uses nothing settled after the row's month, and sales of at most ``history`` months before
    ``start``. Without such sales it equals the settled payout.

    Lines are summed by month and age first; what follows handles one row per pair of calendar months.
    """
    first, last = [d.year * 12 + d.month - 1 for d in (as_date(start), as_date(end))]
    lines = settlement.filter(F.col("supplier_oper_name") == sale).select(
        "rrd_id", month_number("sale_dt").alias("month"), F.greatest(month_number("rr_dt") - month_number("sale_dt"), F.lit(0)).alias("age"), "for_pay")
    paid = (distinct_lines(lines, lines.columns).filter(F.col("month").between(first - history, last))
            .groupBy("month", "age").agg(F.sum("for_pay").cast("double").alias("paid")))
    months = settlement.sparkSession.range(first - history, last + 1).select(F.col("id").cast("int").alias("month"))
    ages = months.select("month", F.explode(F.sequence(F.lit(0), last - F.col("month"))).alias("age"))
    by_age, by_month = Window.partitionBy("month").orderBy("age"), Window.partitionBy("age").orderBy("month")
    known = ages.join(paid, ["month", "age"], "left").withColumn("known", F.sum(F.coalesce("paid", F.lit(0.0))).over(by_age))
    grown = known.withColumn("later", F.lead("known").over(by_age)).filter("later IS NOT NULL").select(
        (F.col("month") + F.col("age") + 1).alias("month"), F.sum("known").over(by_month).alias("known"), F.sum("later").over(by_month).alias("later"))
    growth = grown.filter("known > 0 AND later > 0").groupBy("month").agg(F.product(F.col("later") / F.col("known")).alias("growth"))
    totals = paid.groupBy("month").agg(F.sum("paid").alias("final"), F.sum(F.when(F.col("age") == 0, F.col("paid"))).alias("settled"))
    settled = F.coalesce("settled", F.lit(0.0))
    return months.filter(F.col("month") >= first).join(totals, "month", "left").join(growth, "month", "left").select(
        F.make_date(F.floor(F.col("month") / 12), F.col("month") % 12 + 1, F.lit(1)).alias("month"), settled.alias("settled_payout"),
        (settled * F.coalesce("growth", F.lit(1.0))).alias("estimated_payout"), F.coalesce("final", F.lit(0.0)).alias("final_payout"))


def run_payout_accrual(spark: SparkSession, root: str, start="2022-01-01", end="2023-12-31") -> DataFrame:
    return payout_accrual(Tables(spark, root).settlement_lines, start, end)
