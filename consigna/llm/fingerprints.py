"""Context-triggered piecewise fingerprints of documents, and how alike two of them are.

A rolling hash over the last seven characters cuts a text wherever it hits a pattern, so the cuts depend on
the text around them only, and an edit moves no cut elsewhere. Every chunk leaves one letter. How rare the
pattern is (the block size) grows with the text, which keeps fingerprints short. A fingerprint holds the
letters for its block size and for the next larger one, so texts of up to about twice the length compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consigna.llm.host_rules import let
from consigna.llm.tokens import in_small_slices, with_columns

WINDOW = 7
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, in place."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def rolling_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the last ``WINDOW`` characters at every character of all texts, and where each text
    starts, the end last. Windows do not reach back beyond their text."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    gap = "\0" * (WINDOW - 1)
    codes = np.frombuffer(gap.join(["", *texts.to_pylist()]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    codes += np.uint64(1)
    codes[np.repeat(np.cumsum(lengths + WINDOW - 1) - lengths - WINDOW + 1, WINDOW - 1) + np.tile(np.arange(WINDOW - 1), len(lengths))] = 0
    n = len(codes) - WINDOW + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(WINDOW):
        rolled *= np.uint64(0x100000001B3)
        rolled += codes[k:k + n]
    inside = np.ones(len(rolled), bool)
    for k in range(WINDOW - 1):  # windows that end in the gap before a text
        at = np.cumsum(lengths + WINDOW - 1)[:-1] - WINDOW + 1 + k
        inside[at] = False
    return mixed(rolled[inside]), np.append(0, np.cumsum(lengths))


def signatures(rolled: np.ndarray, starts: np.ndarray, bits: np.ndarray) -> list[str]:
    """One letter a chunk for each text. A chunk ends where the lowest ``bits`` of the hash are all set, after
    four times the usual length (repetitive text may never hit the pattern), or with its text."""
    if not len(rolled):
        return [""] * (len(starts) - 1)
    wanted = (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)
    wanted = np.repeat(wanted, np.diff(starts))
    edges = np.union1d(starts, np.flatnonzero((rolled & wanted) == wanted) + 1).astype(np.int64)
    gaps, edges = np.diff(edges), edges[:-1]
    longest = 4 * (wanted[edges].astype(np.int64) + 1)
    parts = -(-gaps // longest)
    edges = np.repeat(edges, parts) + np.repeat(longest, parts) * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    letters = LETTERS[(mixed(np.add.reduceat(mixed(rolled.copy()), edges)) >> np.uint64(58)).astype(np.int64)]
    cuts = np.searchsorted(edges, starts)
    return [letters[i:j].tobytes().decode() for i, j in zip(cuts, cuts[1:])]


def fingerprint_texts(texts: pa.Array, chunks: int = 64) -> list[str]:
    """``bits:letters:letters`` for each text: the letters for chunks of 2**bits characters on average, and
    for chunks of twice that. ``bits`` is the smallest that leaves about ``chunks`` chunks at most. Null
    counts as empty, which is ``0::``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rolled, starts = rolling_hash(texts)
    bits = np.ceil(np.log2(np.maximum(np.diff(starts) / chunks, 1))).astype(np.int64)
    return [f"{b}:{x}:{y}" for b, x, y in zip(bits, signatures(rolled, starts, bits), signatures(rolled, starts, bits + 1))]


def fingerprint(docs: DataFrame, **columns: str) -> DataFrame:
    """Add a fingerprint of each text column: ``fingerprint(docs, print="text")`` adds ``print`` from ``text``.

    Whole texts count, whatever their length. Equal texts have equal fingerprints, and null is like an
    empty text. All rows and columns are kept; columns with a new column's name are replaced.
    """
    first = next(iter(columns.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, first, 1_000_000):
            yield from with_columns(part, {new: pa.array(fingerprint_texts(part[text]), pa.string()) for new, text in columns.items()})

    kept = [f for f in docs.schema.fields if f.name not in columns]
    return docs.mapInArrow(run, T.StructType([*kept, *(T.StructField(c, T.StringType()) for c in columns)]))


def likeness(a: Column, b: Column, run: int = 4) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1 (equal fingerprints).

    It is one minus the edit distance of their letters over the longer one's length, at the smallest block
    size that both have; 0 if they have none, or if no ``run`` letters in a row (in short fingerprints, half
    of the letters) occur in both, as chance alone makes single letters agree. Null if either fingerprint is null.
    """
    def part(x: Column, i: int) -> Column:
        return F.split_part(x, F.lit(":"), F.lit(i))

    def grams(x: Column, n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(x) - n + 1, F.lit(1))), lambda i: F.substr(x, i, n))

    def compare(p: Column) -> Column:
        x, y = p["x"], p["y"]
        shorter = F.least(F.length(x), F.length(y))
        alike = let(F.greatest(F.least(F.lit(run), F.floor(shorter / 2).cast("int")), F.lit(1)), lambda n: F.arrays_overlap(grams(x, n), grams(y, n)))
        return F.when(alike, 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))).otherwise(0.0)

    size_a, size_b = part(a, 1).cast("int"), part(b, 1).cast("int")
    letters = F.struct(F.when(size_a >= size_b, part(a, 2)).otherwise(part(a, 3)).alias("x"),
                       F.when(size_b >= size_a, part(b, 2)).otherwise(part(b, 3)).alias("y"))
    return (F.when(a == b, 1.0).when(F.abs(size_a - size_b) <= 1, let(letters, compare))
            .when(a.isNotNull() & b.isNotNull(), 0.0))
