"""Byte-level BPE encoding and decoding with a pair occurrence index.

Merging works on the distinct pieces of a whole batch at once. An index maps each mergeable pair to all
the places where it occurs; the lowest active rank is applied to all its places, and the lists of the
pairs that each merge makes are extended. A pair that holds a merged symbol always ranks after the merge
that made the symbol, so ascending ranks give what merging each piece by itself gives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consigna.llm.tokens import BYTE_LETTERS, PIECES, RunEncoder, arrow_slices, default_tokenizer, in_small_slices, with_columns
from consigna.sources.tables import read_table

class PairIndexCodec(RunEncoder):
    """Encodes and decodes texts with the vocabulary of a byte-level BPE ``tokenizer.json``.

    ``keep`` bounds the number of text runs whose ids are remembered between calls.
    """

    def __init__(self, path: str, keep: int = 800_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], BYTE_LETTERS
        values = {c: b for b, c in letters.items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*vocab.values(), *added.values(), 0) + 1
        super().__init__(added, keep)
        self.size = size
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            if token not in added:
                self.bytes_of[i] = bytes(values[c] for c in token)
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        self.first = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = [vocab[a] for a, _ in pairs]
        self.right = [vocab[b] for _, b in pairs]
        self.made = [vocab[a + b] for a, b in pairs]
        keys = np.array(self.left, np.int64) * size + np.array(self.right, np.int64)
        self.ranks = np.append(np.argsort(keys), len(keys))
        self.keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        #: For each two bytes, the place of their pair among all mergeable byte pairs, by rank.
        two = self.rank(np.repeat(self.first, 256), np.tile(self.first, 256))
        self.byte_ranks = np.unique(two)
        self.byte_pairs = np.searchsorted(self.byte_ranks, two).astype(np.uint16)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; the number of merges where there is none."""
        keys = a * self.size + b
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.made))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as bytes of 32-bit integers."""
        flat, none = np.frombuffer(b"".join(pieces), np.uint8), len(self.made)
        n, ends = len(flat), np.cumsum([len(p) for p in pieces], dtype=np.int64)
        if not n:
            return [b""] * len(pieces)
        # Symbols are a linked list; place n stands for "outside the piece" and holds no symbol.
        symbols = np.append(self.first[flat], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[ends > 0] - 1] = n
        before[np.append(0, ends[ends < n])] = n
        codes = self.byte_pairs[flat[:-1].astype(np.uint16) * np.uint16(256) + flat[1:]]
        codes[ends[(ends > 0) & (ends < n)] - 1] = len(self.byte_ranks) - 1
        order = np.argsort(codes, kind="stable")
        starts = np.searchsorted(codes[order], np.arange(len(self.byte_ranks) + 1))
        places: dict[int, list[np.ndarray]] = {
            r: [order[i:j]] for r, i, j in zip(self.byte_ranks.tolist(), starts[:-1].tolist(), starts[1:].tolist())
            if i < j and r < none}
        active = sorted(places)
        while active:
            r = heappop(active)
            a, b, new = self.left[r], self.right[r], self.made[r]
            found = places.pop(r)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]  # others were used by earlier merges
            if a == b:
                at = self._apart(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = new, -1
            after[at], before[following] = following, at
            previous = before[at]
            where = np.concatenate([previous, at])
            new_ranks = self.rank(np.concatenate([symbols[previous], symbols[at]]),
                                  np.concatenate([symbols[at], symbols[following]]))
            fit = np.flatnonzero((new_ranks < none) & (where < n))
            if not len(fit):
                continue
            fit = fit[np.argsort(new_ranks[fit], kind="stable")]
            new_ranks, where = new_ranks[fit], where[fit]
            cuts = [0, *(np.flatnonzero(np.diff(new_ranks)) + 1).tolist(), len(fit)]
            for i, j in zip(cuts, cuts[1:]):
                k = int(new_ranks[i])
                if k in places:
                    places[k].append(where[i:j])
                else:
                    places[k] = [where[i:j]]
                    heappush(active, k)
        kept = symbols[:n] >= 0
        out = symbols[:n][kept].astype("<u4").tobytes()
        cuts = (4 * np.append(0, np.cumsum(kept))[np.append(0, ends)]).tolist()
        return [out[i:j] for i, j in zip(cuts, cuts[1:])]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of the ascending places of a pair of two equal symbols, those that merge from the left
        without overlap."""
        touches = np.append(False, after[at[:-1]] == at[1:]) if len(at) else np.zeros(0, bool)
        index = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(touches, 0, index)) if len(at) else index
        return at[(index - run_start) % 2 == 0]

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        split = [PIECES.findall(r) for r in runs]
        pieces = list(dict.fromkeys(chain.from_iterable(split)))
        ids = dict(zip(pieces, self.merge([p.encode() for p in pieces])))
        return [b"".join(map(ids.__getitem__, s)) for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> PairIndexCodec:
    return PairIndexCodec(path)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add an ``ids`` array<int> column with the BPE ids of ``text``; a column of that name is replaced.

    A null or empty text gives an empty array. All other columns and rows are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, text):
            flat, starts = codec(tokenizer).encode(part[text])
            yield from with_columns(part, {ids: pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32)), pa.array(flat.view(np.int32)))})

    kept = [f for f in docs.schema.fields if f.name != ids]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add a ``text`` column with the decoded ``ids``; null or empty ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_slices(batches, 256):
            own = codec(tokenizer)
            texts = [own.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in part[ids]]
            yield from with_columns(part, {text: pa.array(texts, pa.string())})

    kept = [f for f in encoded.schema.fields if f.name != text]
    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))


def run_bpe_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from them."""
    path = tokenizer or default_tokenizer()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, path).drop("text"), path)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
