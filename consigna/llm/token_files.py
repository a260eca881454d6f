"""Tokenised documents in compact files that give quick access to single short documents.

A store has two Parquet folders. ``dictionary`` holds one zstandard dictionary, trained on serialized id
arrays. ``blocks`` holds runs of documents in ascending doc_id order: every document is a zstandard frame
of its own, compressed with the shared dictionary, and each block carries the dictionary's hash and an
index of where its frames start. Reading one document decompresses that document only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.llm.learning import text_sample
from consigna.llm.tokens import default_tokenizer, encoder, in_small_slices
from consigna.session import fresh_folder
from consigna.sources.tables import read_table

BLOCK = ("shard int, first_doc long, last_doc long, ids_before long, n_ids long, doc_ids binary, lengths binary, "
         "frame_starts binary, frames binary, dictionary_hash string")
DOCUMENT = "shard int, doc_id long, start_in_shard long, n_tokens long, token_bytes binary"


def train_dictionary(docs: DataFrame, tokenizer: str, size: int = 65_536, sample: int = 1_000,
                     longest: int = 20_000) -> bytes:
    """A compression dictionary from the id arrays of at most ``sample`` documents, chosen by a hash of
    doc_id; of these, empty ones and those over ``longest`` characters are passed over. Empty if there is too little text to train on; documents are
    then compressed without one. It affects the size of files, never their content."""
    rows = text_sample(docs, sample).filter(F.length("text").between(1, longest)).orderBy("doc_id").select("text").collect()
    ids, starts = encoder(tokenizer).encode(pa.array([r[0] for r in rows], pa.string()))
    arrays = [ids[i:j].tobytes() for i, j in zip(starts, starts[1:])]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples
        return b""


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_docs: int = 1_000,
                      level: int = 3) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored), close each document with ``end_id`` and
    write them to ``path`` in ascending doc_id order.

    A null or empty text is a document of ``end_id`` alone. Rows with the same doc_id are all kept, in the
    order of their texts; a null doc_id comes first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    trained = train_dictionary(rows, tokenizer)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, bytearray(trained))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=level, **_dictionary(trained))
        for part in in_small_slices(batches, "text"):
            ids, starts = encoder(tokenizer).encode(part["text"])
            closed = np.insert(ids, starts[1:], end_id).astype("<u4")
            ends = starts + np.arange(len(starts))
            keys = part["doc_id"]
            for i in range(0, part.num_rows, block_docs):
                cuts = ends[i:i + block_docs + 1]
                frames = [press.compress(closed[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
                doc_ids = keys.slice(i, block_docs)
                n = int(cuts[-1] - cuts[0])
                known = doc_ids.drop_null()
                row = {"shard": shard, "first_doc": known[0].as_py() if len(known) else None,
                       "last_doc": known[-1].as_py() if len(known) else None, "ids_before": before, "n_ids": n,
                       "doc_ids": _longs(doc_ids).tobytes(), "lengths": np.diff(cuts).astype("<i8").tobytes(),
                       "frame_starts": np.cumsum([0, *map(len, frames)]).astype("<i8").tobytes(),
                       "frames": b"".join(frames), "dictionary_hash": digest}
                before += n
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks"))


#: Stands for a null doc_id inside a block.
NO_ID = np.iinfo(np.int64).min
BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), *((n, pa.int64()) for n in ("first_doc", "last_doc", "ids_before", "n_ids")),
                          *((n, pa.binary()) for n in ("doc_ids", "lengths", "frame_starts", "frames")), ("dictionary_hash", pa.string())])


def _longs(keys: pa.Array) -> np.ndarray:
    return keys.fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype("<i8")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of a store: shard, doc_id, start_in_shard, n_tokens and token_bytes (little-endian
    unsigned 32-bit ids). With ``doc_id``, only the blocks that can hold it are read and only its frames
    decompressed. Fails if a block was written with another dictionary."""
    digest, trained = spark.read.parquet(f"{path}/dictionary").select("hash", "dictionary").first()
    trained = bytes(trained)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(**_dictionary(trained))
        for batch in batches:
            for row in range(batch.num_rows):
                b = batch.slice(row, 1).to_pylist()[0]
                if b["dictionary_hash"] != digest:
                    raise ValueError(f"shard {b['shard']} needs the dictionary {b['dictionary_hash']}")
                keys, lengths, cuts = (np.frombuffer(b[k], "<i8") for k in ("doc_ids", "lengths", "frame_starts"))
                starts, frames = b["ids_before"] + np.cumsum(lengths) - lengths, memoryview(b["frames"])
                at = np.arange(len(keys)) if doc_id is None else np.flatnonzero(keys == doc_id)
                out = [press.decompress(frames[cuts[i]:cuts[i + 1]]) for i in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), b["shard"], np.int32)), pa.array(keys[at], mask=keys[at] == NO_ID),
                     pa.array(starts[at]), pa.array([len(x) // 4 for x in out], pa.int64()), pa.array(out, pa.binary())],
                    names=["shard", "doc_id", "start_in_shard", "n_tokens", "token_bytes"])

    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_id is not None:
        blocks = blocks.filter(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    return blocks.mapInArrow(unpack, DOCUMENT)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids all earlier shards hold, for each shard."""
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))


def run_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and give each document's place and checksum."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer or default_tokenizer())
    return (read_token_files(spark, path)
            .select("shard", "doc_id", "start_in_shard", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))
            .join(F.broadcast(shard_starts(spark, path)), "shard")  # one row per written file
            .select("doc_id", (F.col("start_in_shard") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))
