"""Ranked search against a plain version, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from consigna.llm.lexical_search import search, term_counts


def terms(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+", plain)


def ranked(docs, items, k):
    """All results, by scoring every document for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def compare(spark, docs, items, **kw):
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(items, "item_id long, text string"), **kw)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, kw.get("k", 10))


def test_equals_the_plain_version(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcDEé9"), rng.integers(1, 5))) for _ in range(400)]
    often = 1 / np.arange(1, 401)
    docs = [(int(i), rng.choice([" ", "-", "\n", "_"]).join(rng.choice(words, int(n), p=often / often.sum())))
            for i, n in enumerate(rng.integers(0, 60, 500))]
    docs += [(600, None), (601, ""), (602, " .,\0"), (None, "a b a"), (603, "rare " * 5000), (604, " ".join(words) * 20), *[(700 + i, "same text here") for i in range(50)]]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(20)] + [(20, None), (21, ""), (22, "RARE same"), (23, "nowhere-found"), (24, "a a a")]
    compare(spark, docs, items)
    compare(spark, docs, items, k=3, block_items=7)


def test_slices_of_a_column_count_alike():
    texts = pa.array(["One, twö", "Three", None, "one ONE"] * 3)
    whole, part = term_counts(texts), term_counts(texts[4:8])
    assert [x.tolist() for x in part[1:]] == [x.tolist() for x in (whole[1][:4], whole[2][:4], whole[3][:4])]


def test_no_documents_and_no_items(spark):
    compare(spark, [], [(1, "a")])
    compare(spark, [(1, "a")], [])
