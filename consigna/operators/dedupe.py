"""De-duplication of feeds.

Settlement lines can arrive more than once as whole copies; feeds re-send a key with a later change
time. Both are resolved with hash aggregation, which combines map-side, so a key that holds a large
share of the rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(settlement: DataFrame, columns: Sequence[str] | None = None,
                   key: str = "rrd_id") -> DataFrame:
    """One row per settlement line id.

    Copies of a line are whole-row repeats, so a hash ``distinct`` over the projected columns keeps
    exactly one row per id; it combines map-side and needs no sort. Project first: only the columns a
    report needs travel through the shuffle. Columns computed from the row (a normalised brand, an
    article cut from a long name) are equal across copies too, so a frame holding ``key`` and such
    derived columns can be passed instead, which keeps long text out of the shuffle.
    """
    if columns is None:
        return settlement.dropDuplicates([key])
    wanted = [key] + [c for c in columns if c != key]
    return settlement.select(*wanted).distinct()


def latest_version(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row that is greatest by the ``order`` columns.

    Remaining ties go to the greatest kept row, so the result does not depend on the input order.
    One struct ``max`` per key: a partial aggregate, not a sort of every key's history.

    ``columns`` names what the caller reads from the kept row; the key and order columns are always
    kept. Only those columns travel through the shuffle, and column pruning reaches the scan. Without
    it every column is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        cols = df.columns
    else:
        wanted = set(keys) | set(order) | set(columns)
        cols = [c for c in df.columns if c in wanted]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*cols).alias("_row"))
    best = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.max(ranked).alias("_best"))
    return best.select("_best._row.*")
