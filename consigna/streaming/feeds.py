"""Keep a stored feed (stocks, orders, sales or settlement lines) current from a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from consigna.functions.constants import DEFAULT_STORAGE_RATE
from consigna.session import checkpoint_root
from consigna.sources.feeds import keep_faults, load_feed
from consigna.sources.marketplace import FEEDS, check_records


def landed_stream(spark: SparkSession, feed: str, landing: str, fmt: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed rows from the files under ``landing``. Rows of JSON pages also have the columns that
    ``check_records`` adds."""
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {sorted(FEEDS)}")
    reader = spark.readStream.option("recursiveFileLookup", True)
    reader = reader.format("text").option("wholetext", True) if fmt == "json" else reader.schema(FEEDS[feed][1]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing)
    return check_records(files, feed) if fmt == "json" else files


def sound_rows(batch: DataFrame, feed: str, fmt: str, quarantine: str) -> DataFrame:
    """The storable rows of a batch of ``landed_stream``; the others go to ``quarantine``."""
    if fmt != "json":
        return batch
    checkpoint_root(batch.sparkSession)
    batch = batch.checkpoint()
    keep_faults(batch, feed, quarantine)
    return batch.filter("reason IS NULL").select(*FEEDS[feed][1].fieldNames())


def stream_feed(spark: SparkSession, feed: str, landing: str, store: str, checkpoint: str,
                tariffs: DataFrame | None = None, default_rate: float = DEFAULT_STORAGE_RATE,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                fmt: str = "parquet") -> StreamingQuery:
    """Start a stream that applies every landed file of ``feed`` to the stored table.

    JSON files are the marketplace's own pages; what cannot be stored is kept in ``<store>-quarantine`` with a
    reason. Stocks keep each snapshot day's newest extract, however many files or batches it comes in
    (``tariffs`` prices the storage); orders and sales keep the newest version of each order line or sale,
    settlement lines are added once. Each micro-batch goes through the same idempotent loader as a batch load,
    so a replayed batch changes nothing.
    """
    if feed == "stocks" and tariffs is None:
        raise ValueError("stocks need the tariffs that price their storage")
    files = landed_stream(spark, feed, landing, fmt, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = sound_rows(batch, feed, fmt, f"{store.rstrip('/')}-quarantine")
        load_feed(feed, rows, store, tariffs, default_rate, in_parts=True)

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
