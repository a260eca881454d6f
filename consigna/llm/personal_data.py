"""Finds personal data in texts with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The random field then labels the
other words that hold digits or an @. Neighbouring words share a potential, and so do words that repeat or
resemble each other anywhere in the document, so that a number known from one place is also recognised
where it stands without its usual form. Beliefs are found by loopy message passing over all links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consigna.llm.learning import text_sample
from consigna.llm.tokens import in_small_slices, with_columns
from consigna.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
EDGE = " \t\n\r\x0b\x0c.,;:!?\"'()[]{}<>#$%&*|"

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Leftmost non-overlapping addresses: a local part, @, and a domain with a dot."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_patterns(text: str) -> dict[str, list[Span]]:
    """Spans by kind, in code points, ends exclusive."""
    found = {"email": emails(text)}
    found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split("."))]
    found["card"] = [m.span() for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15] if "+" in text else []
    return found


@dataclass
class Words:
    """Words that hold a digit or an @, with their documents and places."""
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: list[list[str]]
    alike: list[str]


def marked_words(texts: list[str]) -> Words:
    doc, start, end, features, alike = [], [], [], [], []
    for i, text in enumerate(texts):
        for m in MARKED.finditer(text):
            word = m[0]
            core = word.strip(EDGE)
            if not core:
                continue
            a = m.start() + word.index(core)
            digits = digits_of(core)
            shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core[:40])))
            before = text[max(0, a - 24):a].split()
            doc.append(i)
            start.append(a)
            end.append(a + len(core))
            features.append([f"shape {shape}", f"digits {min(len(digits), 20)}", f"before {before[-1].lower() if before else ''}",
                             f"sign {text[a - 1:a] if a else ''}", f"at {'@' in core}", f"dots {min(core.count('.'), 4)}",
                             f"check {luhn(digits) if 16 <= len(digits) <= 19 else ''}"])
            # Numbers resemble each other by their last seven digits, so prefixes and spacing do not matter.
            alike.append(digits[-7:] if len(digits) >= 7 and "@" not in core else core.lower())
    return Words(np.array(doc, np.int64), np.array(start, np.int64), np.array(end, np.int64), features, alike)


def links(words: Words, near: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Chain links between words at most ``near`` characters apart, and skip links from each word that has
    others like it in its document to a node they share. Shared nodes are numbered after the words."""
    n = len(words.doc)
    follows = (words.doc[1:] == words.doc[:-1]) & (words.start[1:] - words.end[:-1] <= near)
    chain = np.flatnonzero(follows)
    groups: dict[tuple[int, str], list[int]] = {}
    for i in range(n):
        if len(words.alike[i]) >= 6:
            groups.setdefault((int(words.doc[i]), words.alike[i]), []).append(i)
    skip = [(i, n + g) for g, members in enumerate(m for m in groups.values() if len(m) > 1) for i in members]
    return np.stack([chain, chain + 1], 1), np.array(skip, np.int64).reshape(-1, 2)


def shared_labels(labels: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """``labels`` with those of the shared nodes: the label of a recognised word linked to it, else 0."""
    nodes = np.zeros(skip[:, 1].max() + 1 - len(labels) if len(skip) else 0, np.int64)
    np.maximum.at(nodes, skip[:, 1] - len(labels), labels[skip[:, 0]])
    return np.concatenate([labels, nodes])


def known_labels(words: Words, found: list[dict[str, list[Span]]]) -> np.ndarray:
    """0 for words outside all pattern spans, else 1 + the number of the kind they overlap."""
    labels = np.zeros(len(words.doc), np.int64)
    by_doc = np.searchsorted(words.doc, np.arange(len(found) + 1))
    for d, spans in enumerate(found):
        a, b = by_doc[d], by_doc[d + 1]
        for k, kind in enumerate(KINDS):
            for s, e in spans[kind] if b > a else ():
                i, j = np.searchsorted(words.end[a:b], s, "right"), np.searchsorted(words.start[a:b], e)
                labels[a + i:a + j] = k + 1
    return labels


@dataclass
class SkipChainField:
    """Log potentials: of a label for each feature, of two neighbours, and of two similar words."""
    weights: dict[str, np.ndarray]
    prior: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, words: Words, known: np.ndarray, rounds: int = 1_000) -> np.ndarray:
        """Label probabilities of each word. Words that patterns found keep their label, and so does the node
        they share with words like them, however many those are. Messages pass until they settle; ``rounds``
        ends those that never do."""
        chain, skip = links(words)
        known = shared_labels(known, skip)
        unary = np.zeros((len(known), len(self.prior)))
        # A word of a shape that no text had in learning, such as a hash, is no entity unless one like it is.
        strange = np.eye(len(self.prior))[0] * 8
        unary[:len(words.doc)] = [self.prior + sum(self.weights.get(f, strange if f.startswith("shape ") else 0) for f in fs) for fs in words.features]
        fixed = known > 0
        unary[fixed] = -30
        unary[fixed, known[fixed]] = 0
        edges = np.concatenate([chain, chain[:, ::-1], skip, skip[:, ::-1]])
        tables = np.exp(np.concatenate([np.repeat(t[None], len(e), 0) for t, e in (
            (self.chain, chain), (self.chain.T, chain), (self.skip, skip), (self.skip.T, skip))]))
        a, b = len(chain), len(skip)
        back = np.concatenate([np.arange(a) + a, np.arange(a), 2 * a + b + np.arange(b), 2 * a + np.arange(b)])
        messages = np.zeros((len(edges), unary.shape[1]))
        total = unary
        for _ in range(rounds if len(edges) else 0):
            out = total[edges[:, 0]] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", out, tables))
            change = new - new.max(1, keepdims=True) - messages
            messages = messages + 0.5 * change
            total = unary.copy()
            np.add.at(total, edges[:, 1], messages)
            if np.abs(change).max() < 1e-3:
                break
        total = total[:len(words.doc)]
        chance = np.exp(total - total.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def train(texts: list[str], rounds: int = 200) -> SkipChainField:
    """Learn the potentials piece by piece from texts in which the patterns mark the entities: a softmax
    over the features, and how often linked words carry each two labels beyond chance. Words like a marked one in the same text
    count as marked too."""
    found = [find_patterns(t) for t in texts]
    words = marked_words(texts)
    labels, n = known_labels(words, found), len(KINDS) + 1
    chain, skip = links(words)
    nodes = shared_labels(labels, skip)
    bare = labels[skip[:, 0]] == 0
    labels[skip[bare, 0]] = nodes[skip[bare, 1]]
    nodes[:len(labels)] = labels
    seen = Counter(f for fs in words.features for f in fs)
    index = {f: i for i, f in enumerate(sorted(f for f, c in seen.items() if c >= 3))}
    rows = np.array([i for i, fs in enumerate(words.features) for f in fs if f in index], np.int64)
    cols = np.array([index[f] for fs in words.features for f in fs if f in index], np.int64)
    w, prior, target = np.zeros((len(index), n)), np.zeros(n), np.eye(n)[labels]
    for _ in range(rounds if len(labels) else 0):
        z = prior + np.stack([np.bincount(rows, w[cols, k], len(labels)) for k in range(n)], 1)
        p = np.exp(z - z.max(1, keepdims=True))
        error = target - p / p.sum(1, keepdims=True)
        prior += error.mean(0)
        w += (np.stack([np.bincount(cols, error[rows, k], len(index)) for k in range(n)], 1) - 0.1 * w) / (
            1 + np.bincount(cols, minlength=len(index))[:, None])
    share = (np.bincount(labels, minlength=n) + 1) / (len(labels) + n)

    def pair(edges: np.ndarray, agree: float) -> np.ndarray:
        """``agree`` pseudo-counts on equal labels stand for links that the sample may lack."""
        both = np.outer(share, share) + agree * np.diag(share)
        np.add.at(both, (nodes[edges[:, 0]], nodes[edges[:, 1]]), 1)
        return np.log(both / both.sum()) - np.log(np.outer(share, share))

    return SkipChainField({f: w[i] for f, i in index.items()}, prior, pair(chain, 1), pair(skip, 20))


def find_all(texts: list[str], field: SkipChainField, sure: float = 0.9) -> list[tuple[dict[str, list[Span]], dict[str, list[Span]]]]:
    """For each text, the patterns' spans and those spans with the ones that the field adds."""
    base = [find_patterns(t) for t in texts]
    merged = [{k: list(v) for k, v in b.items()} for b in base]
    words = marked_words(texts)
    if len(words.doc):
        known = known_labels(words, base)
        chance = field.beliefs(words, known)
        best = chance.argmax(1)
        for i in np.flatnonzero((known == 0) & (best > 0) & (chance.max(1) >= sure)):
            merged[words.doc[i]][KINDS[best[i] - 1]].append((int(words.start[i]), int(words.end[i])))
    return [(b, {k: sorted(v) for k, v in m.items()}) for b, m in zip(base, merged)]


def spans_text(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k in KINDS for s, e in spans[k])


def fit_field(docs: DataFrame, limit: int = 1_500, longest: int = 20_000) -> SkipChainField:
    """Train on at most ``limit`` documents of up to ``longest`` characters that hold a digit or an @."""
    marked = docs.select("doc_id", "text").filter((F.length("text") <= longest) & F.col("text").rlike("[0-9@]"))
    return train([r.text for r in text_sample(marked, limit).orderBy(F.xxhash64("doc_id"), "doc_id").collect()])


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Add base_spans and spans (kind:start:end, comma-joined) and redacted (the text with every span
    replaced by its kind in brackets) to ``docs``; columns of those names are replaced.

    Whole texts are searched. A null text has no spans and stays null. All rows and columns are kept.
    """
    new = ["base_spans", "spans", "redacted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text"):
            texts = part["text"].to_pylist()
            found = find_all([t or "" for t in texts], field)
            yield from with_columns(part, {
                "base_spans": pa.array([spans_text(b) for b, _ in found], pa.string()), "spans": pa.array([spans_text(a) for _, a in found], pa.string()),
                "redacted": pa.array([t and redact(t, a) for t, (_, a) in zip(texts, found)], pa.string())})

    kept = [f for f in docs.schema.fields if f.name not in new]
    return docs.mapInArrow(run, T.StructType([*kept, *(T.StructField(c, T.StringType()) for c in new)]))


def redact(text: str, spans: dict[str, list[Span]]) -> str:
    """Replace spans by their kind; of overlapping spans the first, then longest, names the whole stretch."""
    out, at = [], 0
    for s, e, kind in sorted(((s, e, k) for k, v in spans.items() for s, e in v), key=lambda x: (x[0], -x[1])):
        if s >= at:
            out += [text[at:s], f"[{kind.upper()}]"]
        at = max(at, e)
    return "".join([*out, text[at:]])


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of what the patterns find, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs)).drop("text", "redacted")
    counts = [F.regexp_count("base_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
