"""Exact ranked search for words, over bit-sliced Bloom signatures.

Every document's words set bits in a Bloom filter. The filters of a block of documents lie side by side, so one
row of bits says which documents may hold a word. Rows weighted and summed give upper bounds of all scores in the
block at once. The documents with the highest bounds are scored from their texts, which gives a score that each
query's results reach at least; then all documents whose bound reaches it are scored. Nothing else can be in the
result, so it is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.llm.tokens import in_small_slices
from consigna.session import fresh_folder
from consigna.sources.tables import read_table

#: Everything in ASCII but letters and digits separates terms.
BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"
#: A word found at least so many times also sets bits for that, which tightens the bounds.
TIMES = np.array([1, 2, 4, 8])
HASHES = 4
RESULT = "item_id long, rank int, doc_id long, score long"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct term of each text: the text's number, the term's 64-bit hash and how often it occurs;
    and how many terms each text has, with repeats."""
    plain = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), BETWEEN, " ")
    # ascii_lower misreads slices of an array; here it gets a new one.
    words = pc.split_pattern(pc.ascii_lower(pc.utf8_trim(plain, " ")), " ")
    numbered = words.flatten().dictionary_encode()
    distinct = numbered.dictionary.to_pylist()
    term = numbered.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    if "" in distinct:  # what splitting leaves of a text without terms
        some = term != distinct.index("")
        term, doc = term[some], doc[some]
    pair, times = np.unique(doc * max(len(distinct), 1) + term, return_counts=True)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)
    return pair // max(len(distinct), 1), hashes[pair % max(len(distinct), 1)], times, np.bincount(doc, minlength=len(texts))


def bit_rows(hashes: np.ndarray, level: int, n_rows: int) -> np.ndarray:
    """The rows, ``HASHES`` for each term, whose bits say that a document holds it ``TIMES[level]`` times."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(HASHES * level)
    x = hashes[:, None] ^ (seeds * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(n_rows)).astype(np.int64)


BLOCK = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("found_in", pa.binary()),
                   ("n_rows", pa.int64()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("bits", pa.binary())])


def sign_documents(docs: DataFrame, bits_per_term: int = 12) -> DataFrame:
    """Signature blocks of documents with about equally many terms, so that long documents get longer filters.

    A first row for each batch of documents carries its counts: documents with a term, all terms, and in how many
    documents each term occurs. Documents without terms are in no block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text", 16_000_000):
            doc, term, times, lengths = term_counts(part["text"])
            distinct, found_in = np.unique(term, return_counts=True)
            yield row(n_docs=int((lengths > 0).sum()), n_terms=int(lengths.sum()), terms=distinct.tobytes(), found_in=found_in.tobytes())
            level = np.searchsorted(TIMES, times, "right")
            n_keys = np.bincount(doc, level, len(lengths))
            size = np.where((lengths > 0) & np.asarray(part["doc_id"].is_valid()), np.ceil(np.log2(np.maximum(n_keys, 4) * bits_per_term)), 0).astype(int)
            ids = part["doc_id"].fill_null(0).to_numpy()
            for s in np.unique(size[size > 0]):
                members = np.flatnonzero(size == s)
                width = max(8, (1 << 26) >> s)
                for some in (members[i:i + width] for i in range(0, len(members), width)):
                    column = np.full(len(lengths), -1)
                    column[some] = np.arange(len(some))
                    grid = np.zeros((1 << s, len(some)), bool)
                    own = column[doc] >= 0
                    for j in range(len(TIMES)):
                        held = own & (level > j)
                        grid[bit_rows(term[held], j, 1 << s), column[doc[held]][:, None]] = True
                    yield row(n_rows=1 << s, doc_ids=ids[some].astype("<i8").tobytes(), lengths=lengths[some].astype("<i8").tobytes(),
                              bits=np.packbits(grid, axis=1).tobytes())

    def row(**values: int | bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([values], schema=BLOCK)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "n_docs long, n_terms long, terms binary, found_in binary, "
                                                                         "n_rows long, doc_ids binary, lengths binary, bits binary")


@dataclass
class Queries:
    """A bounded set of queries: their ids, the hashes of all their terms in order, and each query's weight for
    each term (0 for terms that it lacks); ``n_docs`` and ``n_terms`` of the collection."""
    ids: list
    terms: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length holds its scores back: 100 at the mean length."""
        return 10 + 90 * lengths * self.n_docs // max(self.n_terms, 1)

    def bounds(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's documents, and an upper bound of each query's score for each of them."""
        ids, lengths = (np.frombuffer(block[k], "<i8") for k in ("doc_ids", "lengths"))
        bits = np.frombuffer(block["bits"], np.uint8).reshape(block["n_rows"], -1)
        m = self.damping(lengths)
        most = [1e9 * t / (1000.0 * t + 8 * m) for t in TIMES[1:] - 1] + [np.full(len(ids), 1e6)]
        gain = np.diff(np.stack([np.zeros(len(ids)), *most]), axis=0).astype(np.float32)
        total = np.zeros((len(self.ids), len(ids)), np.float32)
        weights, step = self.weights.astype(np.float32), max(1, (1 << 22) // len(ids))
        for i in range(0, len(self.terms), step):
            worth = np.zeros((len(self.terms[i:i + step]), len(ids)), np.float32)
            for j in range(len(TIMES)):
                held = np.bitwise_and.reduce(bits[bit_rows(self.terms[i:i + step], j, block["n_rows"])], axis=1)
                some = np.flatnonzero(held.any(1))
                worth[some] += np.unpackbits(held[some], axis=1, count=len(ids)) * gain[j]
            total += weights[:, i:i + step] @ worth
        return ids, total * np.float32(1.001) + 1  # more than rounding can lose

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Each query's exact score for each text."""
        doc, term, times, lengths = term_counts(texts)
        at = np.searchsorted(self.terms, term)
        known = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == term) if len(self.terms) else np.zeros(0, int)
        doc, at, times = doc[known], at[known], times[known]
        part = 1_000_000_000 * times // (1000 * times + 8 * self.damping(lengths)[doc])
        total, step = np.zeros((len(self.ids), len(texts)), np.int64), max(1, (1 << 22) // max(len(self.terms), 1))
        for i in range(0, len(texts), step):
            some = (doc >= i) & (doc < i + step)
            grid = np.zeros((len(self.terms), min(step, len(texts) - i)))
            grid[at[some], doc[some] - i] = part[some]
            total[:, i:i + step] = self.weights @ grid  # whole numbers under 2**53, so exact
        return total


def best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores above 0; of equal ones, those with smaller ids."""
    order = np.argsort(ids, kind="stable")
    top = order[np.argsort(-score[:, order], axis=1, kind="stable")[:, :k]]
    rows = np.repeat(np.arange(len(score)), top.shape[1])
    above = score[rows, top.ravel()] > 0
    return rows[above], top.ravel()[above]


def read_queries(items: DataFrame, most: int, cells: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The queries in ascending order of item_id, a bounded number at a time: ids and their distinct terms."""
    ids, terms, known = [], [], set()
    for r in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        own = term_counts(pa.array([r.text], pa.string()))[1]
        if ids and r.item_id == ids[-1]:
            terms[-1] = np.union1d(terms[-1], own)
        else:
            if ids and (len(ids) == most or (len(ids) + 1) * (len(known) + len(own)) > cells):
                yield ids, terms
                ids, terms, known = [], [], set()
            ids.append(r.item_id)
            terms.append(own)
        known.update(own.tolist())
    if ids:
        yield ids, terms


def weigh(ids: list, terms: list[np.ndarray], signed: DataFrame) -> Queries:
    """Weights from how many documents hold each term."""
    every = np.unique(np.concatenate(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(every), np.int64)
        for batch in batches:
            for held, found in zip(batch["terms"].to_pylist(), batch["found_in"].to_pylist()):
                _, mine, theirs = np.intersect1d(every, np.frombuffer(held, np.uint64), assume_unique=True, return_indices=True)
                total[mine] += np.frombuffer(found, np.int64)[theirs]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    n_docs, n_terms = signed.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    counted = signed.filter("terms IS NOT NULL").select("terms", "found_in").mapInArrow(count, "term long, n long")
    found = dict(counted.groupBy("term").agg(F.sum("n")).collect())
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[i] + 1))) if i in found else 0 for i in range(len(every))], np.int64)
    weights = np.zeros((len(ids), len(every)))
    for i, own in enumerate(terms):
        at = np.searchsorted(every, own)
        weights[i, at] = worth[at]
    used = weights.any(0)
    return Queries(ids, every[used], weights[:, used], n_docs or 0, n_terms or 0)


def score_documents(docs: DataFrame, wanted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best of the ``wanted`` documents (doc_id) for each query, by their texts: item (its place among
    ``queries``), rank, doc_id and score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text"):
            ids, score = part["doc_id"].to_numpy(), queries.scores(part["text"])
            item, doc = best(score, ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[doc]), pa.array(score[item, doc])], names=["item", "doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (texts.mapInArrow(run, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_items: int = 256, cells: int = 4_000_000) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text):
    item_id, rank from 1, doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased. A term's weight
    falls with the number of documents that hold it, and what a document gets for it rises with its occurrences
    and falls with the document's length. Equal scores go by doc_id, and documents that score 0 are left out.

    Null texts have no terms. Items with equal ids are one. Repeated documents all count and may all be listed; a
    document without doc_id counts but is never listed. Without documents or items there are no rows. Items are
    taken ``block_items`` at a time, fewer if they have many terms (``cells`` bounds items times terms), so the
    weights that tasks get are at most 32 MB, but for a single item with millions of terms.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "lexical-search")
    sign_documents(docs).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    blocks = signed.filter("bits IS NOT NULL").select("n_rows", "doc_ids", "lengths", "bits")
    found = spark.createDataFrame([], RESULT)
    for turn, (ids, terms) in enumerate(read_queries(items, block_items, cells)):
        queries = weigh(ids, terms, signed)

        def highest(batches: Iterator[pa.RecordBatch], queries: Queries = queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    docs, bound = queries.bounds(block)
                    item, doc = best(bound, docs, k)
                    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(docs[doc]), pa.array(bound[item, doc])], names=["item", "doc_id", "bound"])

        order = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
        first = (blocks.mapInArrow(highest, "item long, doc_id long, bound float")
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("doc_id").distinct())
        least = np.ones(len(ids))
        for r in score_documents(docs, F.broadcast(first), queries, k).filter(F.col("rank") == k).collect():  # k rows an item at most
            least[r.item] = r.score

        def possible(batches: Iterator[pa.RecordBatch], queries: Queries = queries, least: np.ndarray = least) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    docs, bound = queries.bounds(block)
                    yield pa.RecordBatch.from_arrays([pa.array(docs[(bound >= least[:, None]).any(0)])], names=["doc_id"])

        blocks.mapInArrow(possible, "doc_id long").write.parquet(f"{folder}/possible-{turn}")
        # A stored table has a known size, so Spark broadcasts it only if it is small.
        wanted = spark.read.parquet(f"{folder}/possible-{turn}")
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
        found = found.union(score_documents(docs, wanted, queries, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
