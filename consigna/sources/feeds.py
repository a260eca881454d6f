"""Loading the marketplace feeds into stored tables.

Feeds arrive as landed files (JSON pages from the marketplace, or Parquet) and are read with the
declared schemas, never inferred. Each loader is idempotent: loading the same files again leaves
the stored table as it was.

* settlement lines: appended, one row per line id, skipping ids already stored;
* stock: per snapshot day only the newest extract counts, each row once, with its storage cost; a
  day is replaced whole, and never by an older extract than the one stored; a stream may bring one extract
  in several parts, which add up;
* sales and orders: the newest version of each sale or order line replaces older ones, in a table
  partitioned by change day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from consigna.functions.constants import DEFAULT_STORAGE_RATE
from consigna.operators.dedupe import latest_version
from consigna.operators.periods import as_date
from consigna.operators.stock import newest_extracts, with_storage_cost
from consigna.session import checkpoint_root
from consigna.sources.marketplace import FEEDS, QUARANTINE, read_checked, read_pages
from consigna.sources.schemas import ORDER_FEED, SALE_FEED, SETTLEMENT_LINES, STOCK_SNAPSHOTS, SUBJECT_TARIFFS
from consigna.operators.tariffs import ambiguous_subjects, tariff_table
from consigna.session import fresh_folder
from consigna.sources.sinks import (append_new, append_rows, empty_partitions, overwrite_partitions, read_stored,
                                    reload_table, staged)
from consigna.sources.tables import table_path

STOCK_STORED = StructType(STOCK_SNAPSHOTS.fields + [StructField("cost_storage", DoubleType(), True)])

# Stored settlement lines are partitioned by settlement month.
SETTLEMENT_PARTITION = "rr_month"
SETTLEMENT_STORED = StructType(SETTLEMENT_LINES.fields + [StructField(SETTLEMENT_PARTITION, SETTLEMENT_LINES["rr_dt"].dataType, True)])


def read_landed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Landed feed files read with a declared schema. JSON files are the marketplace's pages, whose own
    field names are mapped to the schema; CSV columns are matched by their header."""
    if fmt == "json":
        return read_pages(spark, path, next(name for name, (_, target) in FEEDS.items() if target == schema))
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).csv(path)
    return reader.parquet(path)


def load_settlement(pages: DataFrame, store: str) -> DataFrame:
    """Append landed settlement lines not yet stored (by ``rrd_id``); returns the stored lines."""
    batch = pages.select(*SETTLEMENT_LINES.fieldNames()).withColumn(SETTLEMENT_PARTITION, F.trunc("rr_dt", "month"))
    stored = append_new(batch, store, "rrd_id", SETTLEMENT_STORED, SETTLEMENT_PARTITION)
    return stored.drop(SETTLEMENT_PARTITION)


def stored_settlement(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, store, SETTLEMENT_STORED).drop(SETTLEMENT_PARTITION)


def prepare_stock(batch: DataFrame, tariffs: DataFrame, default_rate: float = DEFAULT_STORAGE_RATE) -> DataFrame:
    """Per snapshot day the rows of the newest extract, each row once, with ``cost_storage``."""
    rows = newest_extracts(batch.select(*STOCK_SNAPSHOTS.fieldNames()))
    return with_storage_cost(rows, tariffs, default_rate).select(*STOCK_STORED.fieldNames())


def load_stock(batch: DataFrame, tariffs: DataFrame, store: str,
               default_rate: float = DEFAULT_STORAGE_RATE, in_parts: bool = False) -> DataFrame:
    """Keep the newest extract of each snapshot day of the batch in the stored stock table.

    A day of the batch replaces the stored day, unless that comes from a newer extract: an older one changes
    nothing, not even the cost of stored rows. With ``in_parts``, rows of the stored extract are added to its
    day instead, each once, so an extract may arrive in any number of batches. Returns the stored table."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    # Only the batch's snapshot days (one value per calendar day) are read from the stored table.
    days = [r[0] for r in batch.select("last_change_date").distinct().collect()]
    stored = read_stored(spark, store, STOCK_STORED).filter(F.col("last_change_date").isin(*days))
    known = stored.groupBy("last_change_date").agg(F.max("extract_date").alias("_stored")).checkpoint()
    rows = newest_extracts(batch.select(*STOCK_SNAPSHOTS.fieldNames()))
    rows = rows.join(F.broadcast(known), "last_change_date", "left").select(*STOCK_SNAPSHOTS.fieldNames(), "_stored")  # one row per day
    newer = F.col("_stored").isNull() | (F.col("extract_date") > F.col("_stored"))
    same = F.col("extract_date") == F.col("_stored")

    def priced(some: DataFrame) -> DataFrame:
        return with_storage_cost(some, tariffs, default_rate).select(*STOCK_STORED.fieldNames()).checkpoint()

    whole = priced(rows.filter(newer if in_parts else newer | same).drop("_stored"))
    if in_parts:
        add = priced(rows.filter(same).drop("_stored").subtract(stored.drop("cost_storage")))
        append_rows(add, store, "last_change_date")
    overwrite_partitions(whole, store, "last_change_date")
    return read_stored(spark, store, STOCK_STORED)


def log_ambiguous_subjects(tariffs: DataFrame, store: str) -> DataFrame:
    """Add the subjects with more than one tariff row, whose stock got the default storage rate, to the list
    kept beside the stock table ``store``; returns the list: ``subject``, ``n_rows``, ``logged_at``."""
    path = f"{store.rstrip('/')}-ambiguous-subjects"
    ambiguous_subjects(tariffs).withColumn("logged_at", F.localtimestamp()).write.mode("append").parquet(path)
    return tariffs.sparkSession.read.parquet(path)


def merge_versions(batch: DataFrame, store: str, schema: StructType, key: str, order: list[str],
                   day_col: str = "last_change_date") -> DataFrame:
    """Merge a feed batch into a table partitioned by change day, keeping the newest version of each key.

    Where the batch's keys are stored is found from the key column alone; whole rows are read only from the
    days that hold them, and only days whose rows change are rewritten. Merging a batch again, or in parts in
    any order, gives the same table. Returns the days that gain or lose a key: ``day_col``, ``rows_before`` and
    ``rows_after``.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    batch = staged(latest_version(batch.select(*schema.fieldNames()), key, order))
    stored, keys = read_stored(spark, store, schema), batch.select(key)
    # Change days are few (one value per calendar day); listing them lets scans skip every other day.
    held = [r[0] for r in stored.select(key, day_col).join(keys, key, "left_semi").select(day_col).distinct().collect()]
    old = stored.filter(F.col(day_col).isin(*held)).join(keys, key, "left_semi")
    content = F.xxhash64(*schema.fieldNames())
    was = old.select(F.col(key).alias("_key"), F.col(day_col).alias("_day"), content.alias("_content"))
    # Stored first, so that the filter below meets plain columns; Spark would try all ways to write the hash of many.
    merged = staged(latest_version(old.unionByName(batch), key, order).withColumn("_now", content))
    changed = staged(merged.join(was, merged[key] == was["_key"], "left").filter(F.col("_content").isNull() | (F.col("_content") != F.col("_now"))))
    moves = changed.filter(F.col("_day").isNull() | (F.col("_day") != F.col(day_col)))
    moved = moves.select(day_col).union(moves.select("_day")).filter(F.col(day_col).isNotNull()).distinct()
    days = {r[0] for r in changed.select(day_col).union(changed.select("_day")).distinct().collect()} - {None}
    before = stored.filter(F.col(day_col).isin(*days))
    out = staged(before.join(changed.select(key), key, "left_anti").unionByName(changed.select(*schema.fieldNames())))
    counts = [rows.groupBy(day_col).agg(F.count(F.lit(1)).alias(name)) for rows, name in ((before.select(day_col), "rows_before"), (out, "rows_after"))]
    changes = moved.join(counts[0], day_col, "left").join(counts[1], day_col, "left").fillna(0, ["rows_before", "rows_after"]).checkpoint()
    left = {r[0] for r in out.select(day_col).distinct().collect()}
    overwrite_partitions(out, store, day_col)
    if days - left:
        empty_partitions(spark, store, day_col, days - left, schema)
    return changes


def merge_sales(batch: DataFrame, store: str) -> DataFrame:
    """Merge sales into their stored table (greatest change time; a reversal wins a tie); returns the days that
    gain or lose a sale."""
    return merge_versions(batch, store, SALE_FEED, "sale_id", ["last_change_date_and_time", "is_storno", "last_change_date"])


def merge_orders(batch: DataFrame, store: str) -> DataFrame:
    """Merge order lines into their stored table (greatest change time; a cancellation wins a tie); returns the
    days that gain or lose an order line."""
    batch = batch.withColumn("cancel_dt", F.when(F.col("is_cancel"), F.col("cancel_dt")))
    return merge_versions(batch, store, ORDER_FEED, "odid", ["last_change_date_and_time", "is_cancel", "last_change_date"])


def load_sales(batch: DataFrame, store: str) -> DataFrame:
    """Newest version of every sale in a table partitioned by change day, which is returned. Returns, reversals
    and rows without barcode are kept."""
    merge_sales(batch, store)
    return read_stored(batch.sparkSession, store, SALE_FEED)


def load_orders(batch: DataFrame, store: str) -> DataFrame:
    """Latest state of every order line in a table partitioned by change day, which is returned."""
    merge_orders(batch, store)
    return read_stored(batch.sparkSession, store, ORDER_FEED)


def load_feed(feed: str, batch: DataFrame, store: str, tariffs: DataFrame | None = None,
              default_rate: float = DEFAULT_STORAGE_RATE, in_parts: bool = False) -> DataFrame:
    """Apply typed rows of ``feed`` (stocks, orders, sales or settlement) to its stored table."""
    if feed == "stocks":
        return load_stock(batch, tariffs, store, default_rate, in_parts)
    return {"orders": load_orders, "sales": load_sales, "settlement": load_settlement}[feed](batch, store)


def keep_faults(records: DataFrame, feed: str, path: str) -> None:
    """Add the records with a ``reason`` to the quarantine at ``path``, each once however often it is loaded."""
    faults = records.filter("reason IS NOT NULL").select(F.lit(feed).alias("feed"), "page", "reason", "record")
    stored = read_stored(records.sparkSession, path, StructType.fromDDL(QUARANTINE))
    append_rows(faults.subtract(stored).checkpoint(), path)


def load_pages(spark: SparkSession, path: str, feed: str, store: str, quarantine: str, tariffs: DataFrame | None = None,
               default_rate: float = DEFAULT_STORAGE_RATE) -> DataFrame:
    """Load the JSON pages of ``feed`` under ``path`` into its stored table, which is returned.

    Pages may have any size and come in any order, and loading them again changes nothing. What cannot be
    stored goes to ``quarantine`` with its page and a reason: pages that are no complete array of records, and
    records with an unreadable value or without their id or change time."""
    checkpoint_root(spark)
    # Loading reads the records several times, but pages are parsed once. Only faults keep their page and text.
    records, fault = read_checked(spark, path, feed), F.col("reason").isNotNull()
    records = staged(records.withColumns({c: F.when(fault, F.col(c)) for c in ("page", "record")}))
    keep_faults(records, feed, quarantine)
    sound = records.filter("reason IS NULL").select(*FEEDS[feed][1].fieldNames())
    return load_feed(feed, sound, store, tariffs, default_rate)


def daily_totals(feed: str, stored: DataFrame) -> DataFrame:
    """Rows, units and amount of a stored feed per change day (settlement day for settlement lines): the
    amount is the storage cost of stocks, the total price of orders and the payout of sales and settlement."""
    day = "rr_dt" if feed == "settlement" else "last_change_date"
    amount = {"stocks": "cost_storage", "orders": "total_price"}.get(feed, "for_pay")
    return stored.groupBy(F.lit(feed).alias("feed"), F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col(amount).cast("double")), F.lit(0.0)).alias("amount"))


def import_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Bulk import of a reference table (tariffs, subjects, agreements) into its declared schema."""
    return read_landed(spark, path, schema, fmt)


def import_subject_tariffs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Import the tariff table and quarantine conflicting subjects: one row per subject text with
    ``n_rows`` and ``valid``; a subject with several rows keeps no values."""
    return tariff_table(import_table(spark, path, SUBJECT_TARIFFS, fmt))


# Jobs: load the feeds found under a data folder into fresh stored tables under the checkpoint root.

def run_load_settlement_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    pages = read_landed(spark, table_path(root, "settlement_lines"), SETTLEMENT_LINES)
    stored = load_settlement(pages, store or fresh_folder(spark, "settlement"))
    return stored.select("rrd_id", "rr_dt", "barcode", "supplier_oper_name", "quantity", "for_pay")


def run_load_stock_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    batch = read_landed(spark, table_path(root, "stock_snapshots"), STOCK_SNAPSHOTS)
    tariffs = read_landed(spark, table_path(root, "subject_tariffs"), SUBJECT_TARIFFS)
    store = store or fresh_folder(spark, "stock")
    stored = load_stock(batch, tariffs, store)
    log_ambiguous_subjects(tariffs, store)
    return stored.select("last_change_date", "extract_date", "barcode", "warehouse_name", "nm_id", "quantity",
                         "quantity_full", "subject", "cost_storage")


def run_load_sale_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    batch = read_landed(spark, table_path(root, "sale_feed"), SALE_FEED)
    stored = load_sales(batch, store or fresh_folder(spark, "sales"))
    return stored.select("sale_id", "last_change_date", "last_change_date_and_time", "nm_id", "barcode",
                         "for_pay", "is_storno", "quantity")


def run_load_order_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    batch = read_landed(spark, table_path(root, "order_feed"), ORDER_FEED)
    stored = load_orders(batch, store or fresh_folder(spark, "orders"))
    return stored.select("odid", "last_change_date_and_time", "date", "nm_id", "is_cancel", "cancel_dt",
                         "total_price")


def run_reload_settlement_range(spark: SparkSession, root: str, start="2022-01-01", end="2022-03-31",
                                store: str | None = None) -> DataFrame:
    lines = read_landed(spark, table_path(root, "settlement_lines"), SETTLEMENT_LINES)
    chosen = lines.filter(F.col("rr_dt").between(F.lit(as_date(start)), F.lit(as_date(end)))).dropDuplicates(["rrd_id"])
    store = store or fresh_folder(spark, "settlement-adhoc")
    reload_table(chosen, store)
    return read_stored(spark, store, SETTLEMENT_LINES).select("rrd_id", "rr_dt", "barcode", "quantity", "for_pay")


def run_import_subject_tariffs(spark: SparkSession, root: str) -> DataFrame:
    return import_subject_tariffs(spark, table_path(root, "subject_tariffs"))
