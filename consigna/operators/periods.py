"""Reporting periods.

A report covers ``[start, end]`` split into weeks, months, quarters, half years or years. The start
moves back to the Monday, the first of the month or the fiscal year start, so the first period can begin before
``start``; the last period is cut at ``end``. Labels come from the period end (``Week 5 2021``,
``Feb 2021``, ``Quarter 1 2021``, ``Jan-Jun 2021``, or the fiscal year's name); weeks use the ISO year, and a label
that repeats gets the period's start date added so every period keeps its own column.

The period list is tiny (one entry per period) and is computed on the Spark driver. Facts are
tagged with their period by an equi-join on the day to a broadcast calendar with one row per day of
the range, a size fixed by the parameters and not by the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.functions.columns import midnight
from consigna.functions.constants import MONTH_NAMES

GRAINS = ("week", "month", "quarter", "half_year", "year")
_MONTHS_PER = {"month": 1, "quarter": 3, "half_year": 6, "year": 12}


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date
    label: str


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift; the day is clipped to the target month's length."""
    m = d.month - 1 + months
    year, month = d.year + m // 12, m % 12 + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def fiscal_year_start(d: dt.date, start_month: int = 1, start_day: int = 1) -> dt.date:
    candidate = dt.date(d.year, start_month, start_day)
    return candidate if candidate <= d else dt.date(d.year - 1, start_month, start_day)


def fiscal_year_name(first_day: dt.date) -> str:
    if (first_day.month, first_day.day) == (1, 1):
        return str(first_day.year)
    return f"{first_day.year}-{first_day.year + 1}"


def _label(grain: str, start: dt.date, end: dt.date, fiscal_start: tuple[int, int]) -> str:
    if grain == "week":
        iso = end.isocalendar()
        return f"Week {iso[1]} {iso[0]}"
    if grain == "month":
        return f"{MONTH_NAMES[end.month - 1]} {end.year}"
    if grain == "quarter":
        return f"Quarter {(end.month - 1) // 3 + 1} {end.year}"
    if grain == "half_year":
        return f"{MONTH_NAMES[start.month - 1]}-{MONTH_NAMES[end.month - 1]} {end.year}"
    return fiscal_year_name(fiscal_year_start(end, *fiscal_start))


def period_ranges(start, end, grain: str = "month",
                  fiscal_start: tuple[int, int] = (1, 1)) -> list[Period]:
    """The periods of a report range, in order, with no cap on their number."""
    start, end = as_date(start), as_date(end)
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if end < start:
        raise ValueError("the end date cannot be before the start date")
    if grain == "week":
        cursor = start - dt.timedelta(days=start.weekday())
    elif grain == "year":
        cursor = fiscal_year_start(start, *fiscal_start)
    else:
        cursor = start.replace(day=1)
    spans = []
    while True:
        if grain == "week":
            stop = cursor + dt.timedelta(days=6)
        else:
            stop = add_months(cursor, _MONTHS_PER[grain]) - dt.timedelta(days=1)
        stop = min(stop, end)
        spans.append((cursor, stop))
        if stop == end:
            break
        cursor = stop + dt.timedelta(days=1)
    labels = [_label(grain, a, b, fiscal_start) for a, b in spans]
    periods = []
    for (a, b), label in zip(spans, labels):
        if labels.count(label) > 1:
            label = f"{label} ({a.isoformat()})"
        periods.append(Period(a, b, label))
    return periods


FISCAL_GRAINS = {"month": 1, "quarter": 3, "half_year": 6, "year": 12}


def fiscal_periods(year_start, year_end, grain: str = "quarter") -> list[Period]:
    """Slices of one fiscal year of 1, 3, 6 or 12 months, as trend reports use them.

    Slices start at the fiscal year's first day and step by whole months; the last one is cut at
    ``year_end``. A slice is labelled by the abbreviated name of its first month (``Apr``), or of
    its first and last months (``Apr-Jun``), which is unique within one fiscal year.
    """
    start, end = as_date(year_start), as_date(year_end)
    if grain not in FISCAL_GRAINS:
        raise ValueError(f"grain must be one of {tuple(FISCAL_GRAINS)}")
    if end < start:
        raise ValueError("the fiscal year cannot end before it starts")
    periods, cursor = [], start
    while cursor <= end:
        stop = min(add_months(cursor, FISCAL_GRAINS[grain]) - dt.timedelta(days=1), end)
        first, last = MONTH_NAMES[cursor.month - 1], MONTH_NAMES[stop.month - 1]
        periods.append(Period(cursor, stop, first if grain == "month" else f"{first}-{last}"))
        cursor = stop + dt.timedelta(days=1)
    return periods


def period_month_names(period: Period) -> list[str]:
    """Full English names of the calendar months a period touches, in order (``April``, ...)."""
    names, cursor = [], period.start.replace(day=1)
    while cursor <= period.end:
        names.append(cursor.strftime("%B"))
        cursor = add_months(cursor, 1)
    return names


def assign_fiscal_periods(facts: DataFrame, date_col: str, year_start, year_end,
                          grain: str = "quarter") -> DataFrame:
    """Tag each fact dated inside the fiscal year with its slice: ``period_start``, ``period_end``,
    ``label`` and ``months`` (the slice's full month names). Facts outside the year drop out."""
    periods = fiscal_periods(year_start, year_end, grain)
    months = F.create_map(*[x for p in periods
                            for x in (F.lit(p.start), F.array(*[F.lit(m) for m in period_month_names(p)]))])
    tagged = assign_period(facts, date_col, periods, whole_last_day=True)
    return tagged.withColumn("months", months[F.col("period_start")])


def period_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """One row per period: ``period_start``, ``period_end``, ``label``.

    Built from literals inside the JVM, so the optimizer knows its size and broadcasts it.
    """
    rows = [F.struct(F.lit(p.start).alias("period_start"), F.lit(p.end).alias("period_end"),
                     F.lit(p.label).alias("label")) for p in periods]
    return spark.range(1).select(F.inline(F.array(*rows)))


def day_calendar(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """One row per day of the periods, tagged with its period; small enough to broadcast."""
    frame = period_frame(spark, periods)
    days = frame.select("period_start", "period_end", "label",
                        F.explode(F.sequence("period_start", "period_end")).alias("day"))
    return F.broadcast(days)


def assign_period(facts: DataFrame, time_col: str, periods: list[Period],
                  whole_last_day: bool = False) -> DataFrame:
    """Tag each fact with the period its ``time_col`` falls in; facts outside every period drop out.

    By default a timestamp on a period's last day counts only at exactly 00:00:00 (the report
    compares times with the bare end date); later times that day fall in no period. This under-
    counts the last day of every period. ``whole_last_day=True`` counts the whole day.
    """
    spark = facts.sparkSession
    cal = day_calendar(spark, periods)
    t = F.col(time_col)
    tagged = facts.join(cal, F.to_date(t) == cal["day"], "inner").drop("day")
    is_timestamp = dict(facts.dtypes)[time_col].startswith("timestamp")
    if is_timestamp and not whole_last_day:
        tagged = tagged.filter(t <= midnight("period_end"))
    return tagged


def day_start(d) -> Column:
    """A zone-less timestamp literal at 00:00:00 of ``d``."""
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp_ntz")


def in_range(time_col: str, start, end, whole_last_day: bool = False) -> Column:
    """``start 00:00 <= t <= end 00:00:00`` (or to the end of ``end`` with ``whole_last_day``)."""
    start, end = as_date(start), as_date(end)
    t = F.col(time_col)
    lo = day_start(start)
    if whole_last_day:
        return (t >= lo) & (t < day_start(end + dt.timedelta(days=1)))
    return (t >= lo) & (t <= day_start(end))


def window_filter(time_col: str, periods: list[Period], whole_last_day: bool = False) -> Column:
    """A range predicate covering all periods, pushed to the scan ahead of the calendar join."""
    return in_range(time_col, periods[0].start, periods[-1].end, whole_last_day)


def period_calendar(days: DataFrame, day: str) -> DataFrame:
    """All reporting periods from the earliest to the latest ``day`` of ``days``: ``grain``, ``period_start``,
    ``period_end`` (its last day) and ``label``.

    Weeks start on Mondays, months and quarters on the first of the range's first month, years on 1 January.
    Periods follow each other without gaps and the last one ends with the range; labels name the end. Spark
    expands the periods, so their number has no limit. No days give no rows.
    """
    span = days.agg(F.min(F.to_date(day)).alias("first"), F.max(F.to_date(day)).alias("last"))
    grains = ((F.lit("weekly"), F.trunc("first", "week"), F.make_ym_interval(F.lit(0), F.lit(0)), 7),
              (F.lit("monthly"), F.trunc("first", "month"), F.make_ym_interval(F.lit(0), F.lit(1)), 0),
              (F.lit("quarterly"), F.trunc("first", "month"), F.make_ym_interval(F.lit(0), F.lit(3)), 0),
              (F.lit("yearly"), F.trunc("first", "year"), F.make_ym_interval(F.lit(1), F.lit(0)), 0))
    listed = []
    for grain, start, months, n_days in grains:
        step = F.make_dt_interval(F.lit(n_days)) if n_days else months
        after = F.date_add("period_start", n_days) if n_days else (F.col("period_start") + months).cast("date")
        rows = span.select(grain.alias("grain"), "last", F.explode(F.sequence(start, F.col("last"), step)).alias("period_start"))
        listed.append(rows.select("grain", "period_start", F.least(F.date_sub(after, 1), F.col("last")).alias("period_end")))
    end = F.col("period_end")
    label = (F.when(F.col("grain") == "weekly", F.concat_ws(" ", F.lit("Week"), F.weekofyear(end), F.extract(F.lit("YEAROFWEEK"), end)))
             .when(F.col("grain") == "monthly", F.concat_ws(" ", F.monthname(end), F.year(end)))
             .when(F.col("grain") == "quarterly", F.concat_ws(" ", F.lit("Quarter"), F.quarter(end), F.year(end)))
             .otherwise(F.year(end).cast("string")))
    return reduce(DataFrame.union, listed).withColumn("label", label)
