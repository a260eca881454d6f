"""Helpers shared by the token operators: text runs, the library encoder, and small Arrow batches."""

from __future__ import annotations

import os
import re
import struct
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: White space and the non-space text after it. Byte-level BPE never joins text across the start of a
#: white-space run, so each run can be encoded by itself. (U+001C to U+001F are no white space there.)
RUNS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

#: The pieces that merges never cross, as the vocabulary's pre-tokenizer cuts them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = byte_letters()


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def arrow_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def in_small_slices(batches: Iterator[pa.RecordBatch], text: str, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``chars`` bytes of ``text``, or of one row if that is longer."""
    for batch in batches:
        ends = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch[batch.schema.names.index(text)]])
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + chars, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """``batch`` with the columns of ``new`` at its end, in place of columns with those names."""
    old = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in new}
    yield pa.RecordBatch.from_arrays([*old.values(), *new.values()], names=[*old, *new])


class RunEncoder(ABC):
    """Encodes columns of texts, each distinct text run once.

    Arrow splits the texts and numbers their distinct runs, so Python touches only runs that it has not
    met before. ``keep`` bounds the number of runs remembered between calls. A text that holds a special
    token's string, or white space before a space (where runs are not simply space-separated), takes a
    slower way with the same result.
    """

    def __init__(self, special: dict[str, int], keep: int = 800_000):
        self.keep, self.special, self.runs = keep, special, {}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.odd = "|".join([r"[\s\x0b\x{85}\p{Z}] ", *(rf"\Q{t}\E" for t in special)])

    @abstractmethod
    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of each run as little-endian unsigned 32-bit integers."""

    def _known(self, runs: list[str]) -> list[bytes]:
        found = list(map(self.runs.get, runs))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            new = list(dict.fromkeys(runs[i] for i in missing))
            if len(self.runs) + len(new) > self.keep:
                self.runs.clear()
            ids = dict(zip(new, self.encode_runs(new)))
            for i in missing:
                found[i] = ids[runs[i]]
            self.runs.update(ids)
        return found

    def _slow(self, text: str) -> bytes:
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(x for p in parts if p for x in (
            [np.array([self.special[p]], "<u4").tobytes()] if p in self.special else self._known(RUNS.findall(p))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's ids start, with the end last.

        Null texts count as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        starts = words.offsets.to_numpy()
        first = starts[:-1] - starts[0]
        numbered = words.flatten().dictionary_encode()
        which = numbered.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ids = self._known([" " + w for w in numbered.dictionary.to_numpy(zero_copy_only=False).tolist()])
        openings = numbered.dictionary.take(pa.array(which[first])).to_pylist()
        plain = iter(self._known([h for h, o in zip(openings, odd) if h and not o]))
        heads = [self._slow(t.as_py()) if o else next(plain) if h else b"" for t, o, h in zip(texts, odd, openings)]
        which[first] = len(ids) + np.arange(len(heads))
        sizes = np.array([len(x) // 4 for x in chain(ids, heads)], np.int64)
        flat = np.frombuffer(b"".join(chain(ids, heads)), "<u4")
        taken = sizes[which]
        ends = np.append(0, np.cumsum(taken))
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], taken) + np.arange(ends[-1])
        return flat[at], ends[np.append(first, len(which))]


class LibraryEncoder(RunEncoder):
    """Takes the ids of each piece from the tokenizers library."""

    def __init__(self, path: str, keep: int = 800_000):
        library = Tokenizer.from_file(path)
        super().__init__({t.content: i for i, t in library.get_added_tokens_decoder().items()}, keep)
        self.tokenize = library.model.tokenize

    @staticmethod
    def _packed(tokens: list) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        space, tokenize, pieces, found = BYTE_LETTERS[0x20], self.tokenize, {}, []
        for r in runs:
            if r[0] == " " and r.isascii() and r[1:].isalpha():  # a plain word is one piece and needs no cutting
                found.append(self._packed(tokenize(space + r[1:])))
                continue
            for p in (split := PIECES.findall(r)):
                if p not in pieces:
                    pieces[p] = self._packed(tokenize(p.encode().decode("latin-1").translate(BYTE_LETTERS)))
            found.append(b"".join(map(pieces.__getitem__, split)))
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)
