"""Keep the stock table current from a stream of landed stock extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from consigna.functions.constants import DEFAULT_STORAGE_RATE
from consigna.streaming.feeds import stream_feed


def stream_stock_feed(spark: SparkSession, landing: str, store: str, checkpoint: str, tariffs: DataFrame,
                      default_rate: float = DEFAULT_STORAGE_RATE, max_files_per_trigger: int | None = None,
                      available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Start a stream over the extract files landed under ``landing`` (one folder per extract).

    Each micro-batch replaces the snapshot days it carries with their newest extract, each row once,
    with the storage cost; a day already stored from a newer extract is left alone, so an old
    extract arriving late changes nothing. Progress is checkpointed under ``checkpoint``; a
    restart continues from the files not yet processed.
    """
    return stream_feed(spark, "stocks", landing, store, checkpoint, tariffs, default_rate,
                       max_files_per_trigger, available_now, fmt)
