"""Column expressions used across reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    return col(c).cast("double")


def or_else(a, b) -> Column:
    """``a or b`` in the pricing sense: ``b`` when ``a`` is NULL or zero."""
    a = col(a)
    return F.when(a.isNull() | (a == 0), col(b)).otherwise(a)


def zero_if_null(c) -> Column:
    return F.coalesce(col(c), F.lit(0))


def ratio(x, total) -> Column:
    """``x / total``, or ``x`` itself when ``total`` is zero (the report's ratio rule)."""
    x, total = col(x), col(total)
    return F.when(total == 0, x).otherwise(x / total)


def safe_ratio(x, total) -> Column:
    """``x / total``, NULL when ``total`` is zero or NULL."""
    return F.try_divide(col(x), col(total))


def off(x, pct) -> Column:
    """``x`` less ``pct`` percent."""
    x = col(x)
    return x - x * (col(pct) / 100)


def unit_profit(price, fee_pct, cost, delivery) -> Column:
    """Net profit of one unit sold at ``price``: less the marketplace fee, the cost, and delivery
    both ways."""
    price = col(price)
    return price - price * (col(fee_pct) / 100) - col(cost) - 2 * col(delivery)


def solve_discount(target, base_price, promo_pct, fee_pct, cost, delivery) -> Column:
    """Site discount at which a unit sold from ``base_price`` with ``promo_pct`` earns ``target``.

    NULL when any divisor (100 - fee, 100 - promo, base price) is zero.
    """
    need = F.lit(target) + 2 * col(delivery) + col(cost)
    step = F.try_divide(need * 100, F.lit(100) - col(fee_pct))
    step = F.try_divide(step * 100, F.lit(100) - col(promo_pct))
    step = F.try_divide(step * 100, col(base_price))
    return F.lit(100) - step


def normalize_brand(c) -> Column:
    """Brand names compared across feeds: non-breaking spaces as spaces, trimmed, lower case."""
    return F.lower(F.trim(F.translate(col(c), NBSP, " ")))


def article_of(sa_name) -> Column:
    """Article of a marketplace ``sa_name`` (``article/colour``): the text before the first '/'."""
    return F.split_part(col(sa_name), F.lit("/"), F.lit(1))


def colour_of(sa_name) -> Column:
    """Colour of a marketplace ``sa_name``: the second '/'-separated part, '' when there is none."""
    return F.split_part(col(sa_name), F.lit("/"), F.lit(2))


def midnight(day) -> Column:
    """A date as a zone-less timestamp at 00:00:00."""
    return col(day).cast("timestamp_ntz")


def week_start(day) -> Column:
    """Monday on or before ``day``."""
    return F.date_trunc("week", col(day)).cast("date")


def is_blank(c) -> Column:
    c = col(c)
    return c.isNull() | (F.trim(c) == "")
