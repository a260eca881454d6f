"""Fingerprints against a plain character-by-character version, on made-up texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from consigna.llm import fingerprints

MASK = 2 ** 64 - 1


def mix(x):
    x ^= x >> 31
    x = x * 0x9E3779B97F4A7C15 & MASK
    return x ^ x >> 29


def plain(text, chunks=64):
    bits = 0
    while len(text) > chunks * 2 ** bits:
        bits += 1
    found = []
    for b in (bits, bits + 1):
        letters, total, window, size = "", None, [0] * 7, 0
        for c in text:
            window = [*window[1:], ord(c) + 1]
            h = 0
            for w in window:
                h = (h * 0x100000001B3 + w) & MASK
            h = mix(h)
            total, size = ((total or 0) + mix(h)) & MASK, size + 1
            if h % 2 ** b == 2 ** b - 1 or size == 4 * 2 ** b:
                letters, total, size = letters + chr(fingerprints.LETTERS[mix(total) >> 58]), None, 0
        found.append(letters + (chr(fingerprints.LETTERS[mix(total) >> 58]) if total is not None else ""))
    return f"{bits}:{found[0]}:{found[1]}"


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgü你"), rng.integers(1, 9))) for _ in range(n))


def test_equals_the_plain_version():
    rng = np.random.default_rng(1)
    texts = ["", "a", "aaaaaaaa" * 50, None, "\0\n😀", *[words(rng, int(n)) for n in (1, 5, 12, 60, 700)], "", "x y " * 300]
    got = fingerprints.fingerprint_texts(pa.array(texts))
    assert got == [plain(t or "") for t in texts]
    assert got == [fingerprints.fingerprint_texts(pa.array([t]))[0] for t in texts]  # neighbours play no part


def test_likeness_of_edited_and_other_texts(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n in (40, 300, 4000):
        a, b = words(rng, n), words(rng, n)
        rows += [(a, a[:len(a) // 2] + "!" + a[len(a) // 2:], 0.85, 1.0), (a, a[:len(a) * 2 // 3] + b[:len(a) // 3], 0.5, 0.9), (a, b, 0.0, 0.2), (a, a, 1.0, 1.0)]
    rows += [("", None, 1.0, 1.0), ("", "text", 0.0, 0.0), ("a" * 100_000, "b", 0.0, 0.0)]
    docs = spark.createDataFrame(rows, "x string, y string, low double, high double").withColumn("p", F.lit("replaced"))
    got = fingerprints.fingerprint(docs, p="x", q="y").withColumn("near", fingerprints.likeness(F.col("p"), F.col("q"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.low <= r.near <= r.high, (r.p, r.q, r.near)


def test_no_rows(spark):
    none = spark.createDataFrame([], "text string")
    assert fingerprints.fingerprint(none, p="text").collect() == []


def test_missing_fingerprints_have_no_likeness(spark):
    assert spark.range(1).select(fingerprints.likeness(F.lit("0:a:a"), F.lit(None).cast("string"))).first()[0] is None
