"""Mixture-controlled packing of documents into fixed-length training sequences.

Every source is a queue of documents with a target share of all tokens. Deficit round-robin serves the
source that is furthest behind its share, so any run of sequences holds the sources in their target
proportions to within a document. Documents are dealt over segments that are packed in parallel; each
segment starts from the deficits that the segments before it leave.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.llm.tokens import default_tokenizer, encoder
from consigna.sources.tables import read_table

PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary")


def serving_order(source: np.ndarray, tokens: np.ndarray, share: np.ndarray, deficit: np.ndarray) -> np.ndarray:
    """The order in which deficit round-robin serves documents.

    ``source`` and ``tokens`` describe the documents in queue order; ``share`` and ``deficit`` belong to the
    sources. Serving a document credits every source with its share of those tokens and debits the source
    served; the next document comes from the source with the largest deficit that still has one.
    """
    queues = np.argsort(source, kind="stable")
    head = np.searchsorted(source[queues], np.arange(len(share)))
    stop = np.searchsorted(source[queues], np.arange(len(share)), "right")
    credit = np.where(head < stop, deficit, -np.inf)
    order = np.empty(len(source), np.int64)
    for i in range(len(source)):
        s = int(credit.argmax())
        order[i] = d = queues[head[s]]
        credit += share * tokens[d]
        credit[s] -= tokens[d]
        head[s] += 1
        if head[s] == stop[s]:
            credit[s] = -np.inf
    return order


def cut(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and each piece's document, when documents of ``tokens`` ids lie end to end and
    are cut every ``length`` ids."""
    ends = np.cumsum(tokens)
    total = int(ends[-1]) if len(ends) else 0
    starts = np.union1d((ends - tokens)[tokens > 0], np.arange(0, total, length))
    return starts, np.searchsorted(ends, starts, "right")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   shares: Mapping[str, float] | None = None, segment_chars: int = 12_000_000) -> DataFrame:
    """Pack the ids of every document, each closed by ``end_id``, into sequences of ``length`` ids.

    ``docs`` has doc_id, source and text; other columns are ignored. ``shares`` gives sources their target
    weights; without it each source's share is its part of all text. Returns one row per piece of a
    document with its place in the document and in the sequence and its ids (little-endian unsigned 32-bit).
    Sequences are full except the last of each segment of about ``segment_chars`` characters. A null or
    empty text is a document of ``end_id`` alone; a null source is a queue of its own; repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    rows = docs.select("doc_id", "source", "text")
    total = rows.agg(F.sum(size)).first()[0] or 0
    segments = max(1, round(total / segment_chars))
    segment: Column = F.pmod(F.xxhash64("doc_id", "source"), F.lit(segments)).alias("segment")
    amounts = (rows.groupBy(segment, "source").agg(F.sum(size).alias("chars")))
    if shares is None:
        weight: Column = F.sum("chars").over(Window.partitionBy("source"))
    else:
        given = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in shares.items()))
        weight = F.coalesce(given[F.col("source")], F.lit(0.0))
    # What each source is behind its share when a segment starts, in characters. Sources are few, and a
    # segment has one row for each, so these windows run over small tables.
    whole = amounts.groupBy("segment").agg(F.sum("chars").alias("all_chars"))
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.withColumn("all_before", F.coalesce(F.sum("all_chars").over(before), F.lit(0)))
    own_before = Window.partitionBy("source").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    amounts = amounts.select("*", weight.cast("double").alias("weight"),
                             F.coalesce(F.sum("chars").over(own_before), F.lit(0)).alias("own_before"))
    plan = amounts.join(whole, "segment")
    plan = plan.toDF(*plan.columns)  # columns of its own, apart from those of ``rows``

    def pack(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by([("doc_id", "ascending")]).combine_chunks()
        texts, codes = left["text"].combine_chunks(), {s: i for i, s in enumerate(right["source"].to_pylist())}
        ids, starts = encoder(tokenizer).encode(texts)
        source = np.array([codes[s] for s in left["source"].to_pylist()], np.int64)
        tokens = np.diff(starts) + 1
        weights, total_weight = right["weight"].to_numpy(), (right["weight"].to_numpy().sum() or 1.0)
        share = weights / total_weight
        behind = share * right["all_before"].to_numpy() - right["own_before"].to_numpy()
        order = serving_order(source, tokens, share, behind * tokens.sum() / right["chars"].to_numpy().sum())
        closed = np.insert(ids, starts[1:], end_id).astype("<u4")
        first = np.cumsum(tokens) - tokens
        begins, which = cut(tokens[order], length)
        placed = np.cumsum(tokens[order]) - tokens[order]
        doc, start = order[which], begins - placed[which]
        lengths = np.diff(np.append(begins, tokens.sum()))
        at = first[doc] + start
        return pa.table({
            "doc_id": left["doc_id"].combine_chunks().take(pa.array(doc)), "start": start, "length": lengths,
            "doc_tokens": tokens[doc], "sequence_id": (int(key[0].as_py()) << 32) + begins // length,
            "offset": begins % length,
            "token_bytes": pa.array([closed[i:i + n].tobytes() for i, n in zip(at, lengths)], pa.binary())})

    return rows.withColumn("segment", segment).groupBy("segment").cogroup(plan.groupBy("segment")).applyInArrow(pack, PIECE)


def run_pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; each piece with a checksum of its ids instead of the ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
