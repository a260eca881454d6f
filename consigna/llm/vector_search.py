"""Exact top-k search by inner product with vector-approximation files.

Vectors lie in blocks that keep, beside the exact components, a small cell number for each component. The
cells alone bound every inner product from both sides. Each block is scanned by its cells; exact vectors
are then read in the order of their upper bounds until no other vector can reach the k-th best result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.session import checkpoint_root
from consigna.sources.tables import read_table

VECTORS = "block long, vec_ids binary, dims int, vectors binary, cells binary, lowest binary, width binary"


def quantise(x: np.ndarray, cells: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers of all components, and each dimension's lowest value and cell width."""
    low = x.min(0)
    width = np.maximum((x.max(0) - low) / cells, 1e-9)
    return np.clip((x - low) / width, 0, cells - 1).astype(np.uint8), low, width


def vector_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (vec_id, vector array<double>) into blocks of up to ``rows`` vectors, each with its cells.
    Shorter vectors count as ending in zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                own = part["vector"].to_pylist()
                dims = max(map(len, own))
                x = np.zeros((len(own), dims))
                for row, v in zip(x, own):
                    row[:len(v)] = v
                cells, low, width = quantise(x) if dims else (np.zeros((len(own), 0), np.uint8), x[0], x[0])
                ids = part["vec_id"].to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pylist([{
                    "block": int(ids[0]), "vec_ids": ids.tobytes(), "dims": dims, "vectors": x.tobytes(),
                    "cells": cells.tobytes(), "lowest": low.tobytes(), "width": width.tobytes()}], schema=BLOCK_SCHEMA)

    return vectors.select("vec_id", "vector").mapInArrow(run, VECTORS)


BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("vec_ids", pa.binary()), ("dims", pa.int32()),
                          *((n, pa.binary()) for n in ("vectors", "cells", "lowest", "width"))])


def _padded(data: bytes, rows: int, dims: int, wanted: int, kind: type = np.float64) -> np.ndarray:
    x = np.frombuffer(data, kind).reshape(rows, dims)
    return x if dims == wanted else np.pad(x, ((0, 0), (0, wanted - dims)))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray,
                 low: np.ndarray, width: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for each query, without the query itself: query, id and score."""
    middle = low + (cells + 0.5) * width
    guess = queries @ middle.T
    # A component lies within half a cell of the middle; the last term covers rounding.
    slack = np.abs(queries) @ (width / 2) + 1e-6 * (1 + np.abs(queries) @ np.abs(middle).max(0, initial=0))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in range(len(queries)):
        other = np.flatnonzero(ids != query_ids[q])
        upper = guess[q, other] + slack[q]
        if len(other) > k:
            kth_lower = np.partition(guess[q, other], len(other) - k)[len(other) - k] - slack[q]
            near = upper >= kth_lower
            other, upper = other[near], upper[near]
        order = np.argsort(-upper, kind="stable")
        other, upper = other[order], upper[order]
        scores, done = np.empty(len(other)), 0
        while done < len(other):
            if done >= k and np.partition(scores[:done], done - k)[done - k] > upper[done]:
                break
            step = slice(done, min(done + 4 * k, len(other)))
            scores[step] = vectors[other[step]] @ queries[q]
            done = step.stop
        best = np.lexsort((ids[other[:done]], -scores[:done]))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[other[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 10_000, query_rows: int = 5_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` marks.

    ``vectors`` has vec_id and vector (array<double> of whole numbers with products below 2^53); other
    columns are ignored. A row is no result of its own query; rows with equal vec_id all count as that row.
    Ties go to the smaller vec_id. Returns query_id, rank, vec_id and score.

    Blocks of queries meet blocks of vectors in parallel tasks. Each meeting leaves at most ``k`` rows a
    query, which a last window reduces to ``k``.
    """
    checkpoint_root(vectors.sparkSession)
    n_rows, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()

    def gathered(rows: DataFrame, n: int, size: int) -> DataFrame:
        """Blocks as full as they can be, since every block of queries meets every block of vectors."""
        return vector_blocks(rows.select("vec_id", "vector").dropDuplicates(["vec_id"]).coalesce(max(1, -(-n // size))), size)

    blocks = gathered(vectors, n_rows, block_rows).checkpoint()
    queries = gathered(vectors.filter(is_query), n_queries, query_rows).select(
        F.col("vec_ids").alias("query_ids"), F.col("dims").alias("query_dims"), F.col("vectors").alias("queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                ids, query_ids = np.frombuffer(b["vec_ids"], "<i8"), np.frombuffer(b["query_ids"], "<i8")
                dims = max(b["dims"], b["query_dims"])
                low, width = (_padded(b[n], 1, b["dims"], dims)[0] for n in ("lowest", "width"))
                query, vec, score = search_block(
                    _padded(b["queries"], len(query_ids), b["query_dims"], dims), query_ids, _padded(b["vectors"], len(ids), b["dims"], dims),
                    ids, _padded(b["cells"], len(ids), b["dims"], dims, np.uint8), low, width, k)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(np.rint(score).astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = queries.crossJoin(blocks).repartition(n, "block", F.crc32("query_ids"))  # blocks, not rows
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Each twentieth embedding's 20 nearest among all embeddings, on components in steps of 1/64.

    Embeddings that are null or hold a null, infinite or undefined component take no part.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull())
    whole = F.transform(x, lambda v: F.floor(v * 64).cast("double"))
    return nearest(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
