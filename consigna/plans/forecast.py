"""Weekly sales forecasts per barcode.

A linear model learns how past averages of different length lead to the units of a quarter. It is fitted on
quarters that lie before the forecast, each seen from its first day, and pools all barcodes: one alone sells too
seldom to learn from.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.columns import is_blank, week_start
from consigna.functions.constants import SALE
from consigna.operators.dedupe import distinct_lines
from consigna.operators.periods import as_date
from consigna.session import checkpoint_root
from consigna.sources.tables import Tables

#: Weeks before the forecast, from and to, whose average sales the model sees.
SPANS = {"last_8": (8, 0), "last_26": (26, 0), "last_52": (52, 0), "year_ago": (52, 39)}


def weekly_units(settlement: DataFrame, sale: str = SALE) -> DataFrame:
    """Units sold per barcode and Monday week of sale; blank barcodes are left out."""
    lines = settlement.filter((F.col("supplier_oper_name") == sale) & ~is_blank("barcode"))
    lines = distinct_lines(lines.select("rrd_id", "barcode", week_start(F.to_date("sale_dt")).alias("week_start"), "quantity"),
                           ["barcode", "week_start", "quantity"])
    return lines.groupBy("barcode", "week_start").agg(F.sum("quantity").alias("units"))


def past_averages(weekly: DataFrame, start: dt.date, horizon: int) -> DataFrame:
    """Per barcode sold before ``start``: its average weekly units over each of ``SPANS``, and over the
    ``horizon`` weeks from ``start`` (``target``)."""
    def between(first: dt.date, last: dt.date):
        return (F.col("week_start") >= F.lit(first)) & (F.col("week_start") < F.lit(last))

    def mean(first: dt.date, last: dt.date):
        return F.coalesce(F.sum(F.when(between(first, last), F.col("units"))), F.lit(0)) / ((last - first).days / 7)

    week = dt.timedelta(weeks=1)
    ends = {name: (start - a * week, start - b * week) for name, (a, b) in SPANS.items()} | {"target": (start, start + horizon * week)}
    seen = F.count_if(F.col("week_start") < F.lit(start))
    return (weekly.groupBy("barcode").agg(seen.alias("_seen"), *[mean(*e).alias(name) for name, e in ends.items()])
            .filter("_seen > 0").drop("_seen"))


def demand_forecast(settlement: DataFrame, start, horizon: int = 13, lessons: int = 3) -> DataFrame:
    """Forecast the weekly units of every barcode sold before ``start`` (a Monday) for ``horizon`` weeks:
    ``barcode``, ``week_start``, ``actual_units`` (0 without sales), ``baseline_units`` (the average of the last
    eight weeks) and ``forecast_units``.

    The model learns from the ``lessons`` stretches of ``horizon`` weeks before ``start``, so sales from ``start``
    on change no forecast. Without any earlier sales there are no rows.
    """
    checkpoint_root(settlement.sparkSession)
    start = as_date(start)
    weekly = weekly_units(settlement).checkpoint()
    past = weekly.filter(F.col("week_start") < F.lit(start))
    origins = [start - dt.timedelta(weeks=horizon * (i + 1)) for i in range(lessons)]
    gather = VectorAssembler(inputCols=list(SPANS), outputCol="features")
    learned = gather.transform(reduce(DataFrame.union, [past_averages(past, o, horizon) for o in origins])).checkpoint()
    now = gather.transform(past_averages(past, start, horizon))
    if learned.isEmpty():
        guess = now.withColumn("prediction", F.col("last_8"))
    else:
        guess = LinearRegression(labelCol="target", solver="normal", regParam=0.001).fit(learned).transform(now)
    weeks = F.array(*[F.lit(start + dt.timedelta(weeks=i)) for i in range(horizon)])
    rows = guess.select("barcode", F.explode(weeks).alias("week_start"), F.col("last_8").alias("baseline_units"),
                        F.greatest("prediction", F.lit(0.0)).alias("forecast_units"))
    return rows.join(weekly, ["barcode", "week_start"], "left").select(
        "barcode", "week_start", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"), "baseline_units", "forecast_units")


def run_demand_forecast(spark: SparkSession, root: str, start="2023-10-02") -> DataFrame:
    return demand_forecast(Tables(spark, root).settlement_lines, start)
