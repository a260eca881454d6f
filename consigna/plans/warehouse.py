"""Packing and labels.

Packing slips pack the items of a delivery note into numbered cases; a slip line's quantity is per
case, so a line packs ``qty * (|to_case_no - from_case_no| + 1)`` units. All checks work over whole
tables with aggregates per (delivery, item) joined back, never per slip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.functions.constants import DELIVERY_NOTE, PACKING_SLIP
from consigna.sources.tables import Tables


def _slips(headers: DataFrame, statuses=(0, 1)) -> DataFrame:
    s = headers.filter(F.col("doc_type") == PACKING_SLIP)
    if statuses is not None:
        s = s.filter(F.col("docstatus").isin(*statuses))
    return s.select(F.col("name").alias("slip"), F.col("delivery_note").alias("delivery"),
                    "from_case_no", "to_case_no")


def _due(headers: DataFrame, lines: DataFrame) -> DataFrame:
    dn = headers.filter(F.col("doc_type") == DELIVERY_NOTE).select(F.col("name").alias("delivery"))
    return (lines.join(dn, lines["parent"] == dn["delivery"], "inner")
            .groupBy("delivery", "item_code").agg(F.sum("qty").alias("due")))


def _slip_lines(headers: DataFrame, lines: DataFrame, statuses=(0, 1)) -> DataFrame:
    s = _slips(headers, statuses)
    return lines.select("parent", "idx", "item_code", "qty").join(s, F.col("parent") == F.col("slip"), "inner")


def packed_quantities(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery and item on it: ``due`` and ``packed`` on draft and submitted slips (0 if none)."""
    units = F.col("qty") * (F.abs(F.col("to_case_no") - F.col("from_case_no")) + 1)
    packed = (_slip_lines(headers, lines).groupBy("delivery", "item_code")
              .agg(F.sum(units).alias("packed")))
    out = _due(headers, lines).join(packed, ["delivery", "item_code"], "left")
    return out.select("delivery", "item_code", F.col("due").cast("double").alias("due"),
                      F.coalesce(F.col("packed"), F.lit(0)).cast("double").alias("packed"))


def overpacked_slips(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Slip items that take the packed total above the quantity due, with the advised limit.

    ``qty`` is the item's last line on the slip, ``cases = to - from + 1``, ``others`` the units
    packed for the item on slips of the delivery with a different first case. A fault is
    ``qty * cases + others > due`` with ``cases`` non-zero; the advised (exclusive) limit is
    ``(due - others) / cases + 1``.
    """
    sl = _slip_lines(headers, lines)
    units = F.col("qty") * (F.abs(F.col("to_case_no") - F.col("from_case_no")) + 1)
    by_case = sl.groupBy("delivery", "item_code", "from_case_no").agg(F.sum(units).alias("_case_units"))
    total = Window.partitionBy("delivery", "item_code")
    by_case = by_case.withColumn("others", F.sum("_case_units").over(total) - F.col("_case_units"))
    last = sl.groupBy("slip", "item_code").agg(
        F.max_by(F.struct("qty", "delivery", "from_case_no", "to_case_no"), "idx").alias("_l"))
    last = last.select("slip", "item_code", F.col("_l.qty").alias("qty"), F.col("_l.delivery").alias("delivery"),
                       F.col("_l.from_case_no").alias("from_case_no"), F.col("_l.to_case_no").alias("to_case_no"))
    out = (last.join(by_case.select("delivery", "item_code", "from_case_no", "others"),
                     ["delivery", "item_code", "from_case_no"], "left")
           .join(_due(headers, lines), ["delivery", "item_code"], "left"))
    cases = F.col("to_case_no") - F.col("from_case_no") + 1
    others = F.coalesce(F.col("others"), F.lit(0))
    due = F.coalesce(F.col("due"), F.lit(0))
    packed_total = F.col("qty") * cases + others
    out = out.filter((cases != 0) & (packed_total > due))
    return out.select("slip", "item_code", packed_total.cast("double").alias("packed_total"),
                      due.cast("double").alias("due"),
                      (F.try_divide(due - others, cases) + 1).cast("double").alias("limit"))


def stray_packed_items(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Slip items that have no line on the delivery note the slip names (or the note is missing)."""
    sl = _slip_lines(headers, lines, statuses=None).select("slip", "delivery", "item_code").distinct()
    due = _due(headers, lines).select("delivery", "item_code")
    return sl.join(due, ["delivery", "item_code"], "left_anti").select("slip", "delivery", "item_code")


def tally_scans(scans: DataFrame, codes: DataFrame) -> DataFrame:
    """Turn barcode scan events into packing slip lines.

    ``scans``: ``slip``, ``scan_seq`` (order of scanning), ``code`` (a barcode), ``serial_no`` and
    ``batch_no`` (either may be blank). ``codes``: ``barcode``, ``item_code``. One unit per scan; per
    slip and item: ``qty``, the serials joined by newline in scan order, the last non-empty batch and
    the last barcode scanned. A barcode of several items counts as the smallest item code. Scans of unknown codes form lines with ``item_code`` NULL and
    ``rejected`` true, so nothing is dropped silently.
    """
    known = codes.select(F.col("barcode").alias("code"), "item_code").groupBy("code").agg(F.min("item_code").alias("item_code"))
    s = scans.join(known, "code", "left")
    serial = F.when(F.trim(F.col("serial_no")) != "", F.struct("scan_seq", "serial_no"))
    batch = F.when(F.trim(F.col("batch_no")) != "", F.col("batch_no"))
    agg = s.groupBy("slip", "item_code", F.when(F.col("item_code").isNull(), F.col("code")).alias("_unknown")).agg(
        F.count(F.lit(1)).alias("qty"),
        F.array_sort(F.collect_list(serial)).alias("_serials"),
        F.max_by(batch, F.when(batch.isNotNull(), F.col("scan_seq"))).alias("batch_no"),
        F.max_by("code", "scan_seq").alias("barcode"))
    return agg.select("slip", "item_code", F.col("qty").cast("bigint").alias("qty"),
                      F.array_join(F.transform("_serials", lambda x: x["serial_no"]), "\n").alias("serial_no"),
                      "batch_no", "barcode", F.col("item_code").isNull().alias("rejected"))


def label_rows(label_lines: DataFrame, items: DataFrame, barcodes: DataFrame) -> DataFrame:
    """One printable row per copy: ``item_code``, ``item_name``, variant ``colour`` and ``size``
    (read from the variant code ``ARTICLE-colour-size``), the item's first barcode (lowest ``idx``,
    then text) and ``copy`` (1..qty). ``label_lines`` has ``item_code`` and ``qty``."""
    first = barcodes.filter(F.col("barcode").isNotNull()).groupBy(F.col("parent").alias("item_code")).agg(
        F.min(F.struct(F.coalesce(F.col("idx"), F.lit(2 ** 31 - 1)), "barcode")).alias("_b"))
    it = items.select("item_code", "item_name", "variant_of")
    rest = F.when(F.col("variant_of").isNotNull() & F.col("item_code").startswith(F.concat(F.col("variant_of"), F.lit("-"))),
                  F.expr("substring(item_code, length(variant_of) + 2)"))
    out = label_lines.select("item_code", "qty").join(it, "item_code", "left").join(first, "item_code", "left")
    out = out.withColumn("_rest", rest)
    size = F.substring_index("_rest", "-", -1)
    colour = F.when(F.instr("_rest", "-") > 0,
                    F.expr("substring(_rest, 1, length(_rest) - length(substring_index(_rest, '-', -1)) - 1)"))
    copies = F.array_repeat(F.lit(1), F.greatest(F.col("qty").cast("int"), F.lit(0)))
    return out.select("item_code", "item_name", colour.alias("colour"), F.when(F.col("_rest").isNotNull(), size).alias("size"),
                      F.col("_b.barcode").alias("barcode"),
                      F.posexplode(copies).alias("_pos", "_one")).select(
        "item_code", "item_name", "colour", "size", "barcode", (F.col("_pos") + 1).alias("copy"))


def run_packed_quantities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return packed_quantities(t.trade_headers, t.trade_lines)


def run_overpacked_slips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overpacked_slips(t.trade_headers, t.trade_lines)


def run_stray_packed_items(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stray_packed_items(t.trade_headers, t.trade_lines)
