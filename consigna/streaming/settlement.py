"""Append settlement pages as they land and keep the weekly commission statements current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consigna.functions.columns import week_start
from consigna.plans.statements import rebuild_weeks
from consigna.sources.feeds import SETTLEMENT_PARTITION, SETTLEMENT_STORED, load_settlement
from consigna.sources.sinks import read_stored
from consigna.streaming.feeds import landed_stream, sound_rows


def stream_settlement_statements(spark: SparkSession, landing: str, settlement_store: str,
                                 statements_folder: str, checkpoint: str, company: str | None = None,
                                 customer: str | None = None, max_files_per_trigger: int | None = None,
                                 available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Start a stream over settlement pages landed under ``landing`` (one folder per page).

    Each micro-batch appends the lines whose ``rrd_id`` is not stored yet, then rebuilds whole every
    week that the batch's lines fall in, from all stored lines of those weeks. A page that arrives
    twice, or is replayed after a restart, adds no lines and rebuilds the same statements. JSON files are the
    marketplace's own pages; what cannot be stored is kept in ``<settlement_store>-quarantine``.

    A week's lines lie in at most two settlement months, so only those month partitions of the
    stored table are read; the month list (two per touched week at most) is the only thing
    brought to the driver.
    """
    pages = landed_stream(spark, "settlement", landing, fmt, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = sound_rows(batch, "settlement", fmt, f"{settlement_store.rstrip('/')}-quarantine").persist()
        weeks = batch.select(week_start("rr_dt").alias("week_start")).distinct()
        load_settlement(batch, settlement_store)
        months = weeks.select(F.explode(F.array(F.trunc("week_start", "month"),
                                                F.trunc(F.date_add("week_start", 6), "month"))).alias("m")).distinct()
        touched = [r.m for r in months.collect()]
        stored = read_stored(spark, settlement_store, SETTLEMENT_STORED)
        stored = stored.filter(F.col(SETTLEMENT_PARTITION).isin(*touched)).drop(SETTLEMENT_PARTITION)
        rebuild_weeks(stored, weeks, statements_folder, company, customer)
        batch.unpersist()

    writer = pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
