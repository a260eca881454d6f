"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the mean of the embeddings of its character n-grams, a passage the mean of its words, and a
softmax over that mean gives the passage's class. Embeddings and softmax are trained together, so unseen
misspellings score like the words whose n-grams they share. A document is as toxic as its worst passage:
a long text is not excused by its harmless parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consigna.llm.learning import held_out, labelled_sample
from consigna.llm.tokens import in_small_slices, with_columns
from consigna.sources.tables import read_table

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of all words in one array, and where each word's start, the end last.

    Each word is framed by < and >, so a very short word still has an n-gram.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    grams, owners = [], []
    for n in GRAMS:
        if len(codes) < n:
            continue
        key = np.full(len(codes) - n + 1, n, np.uint64)
        for k in range(n):
            key = (key ^ codes[k:len(codes) - n + 1 + k]) * np.uint64(0x100000001B3)
            key ^= key >> np.uint64(29)
        inside = word[:len(key)] == word[n - 1:]
        grams.append((key[inside] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[:len(key)][inside])
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    order = np.argsort(owner, kind="stable")
    all_grams = np.concatenate(grams)[order] if grams else np.zeros(0, np.int64)
    return all_grams, np.searchsorted(owner[order], np.arange(len(words) + 1))


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Lower-cased runs of letters, digits and apostrophes: the number of each word of all texts among the
    distinct words, the distinct words, and where each text's words start, the end last."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\p{L}\p{M}\p{N}']+", " ")
    words = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    starts = words.offsets.to_numpy() - words.offsets[0].as_py()
    numbered = words.flatten().dictionary_encode()
    return numbered.indices.to_numpy(zero_copy_only=False), numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), starts


@dataclass
class SubwordModel:
    """``embeddings`` of the n-gram buckets, ``softmax`` weights and ``bias`` of the two classes, and the
    number of words in a passage."""
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray
    passage: int

    def gram_logits(self) -> np.ndarray:
        """What each bucket adds to class 1 over class 0. Means and softmax are linear, so this is all
        that scoring needs of the embeddings."""
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])

    def worst(self, word_logits: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logit of each text's worst passage and the place of its first word."""
        sums = np.append(0.0, np.cumsum(word_logits[words]))
        lengths = np.diff(starts)
        span = np.minimum(lengths, self.passage)
        # Passage i of a text starts at its word i; texts without words keep the bias alone.
        counts = np.where(lengths > 0, lengths - span + 1, 0)
        first = np.repeat(starts[:-1], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        means = (sums[first + np.repeat(span, counts)] - sums[first]) / np.repeat(np.maximum(span, 1), counts)
        best, at = np.zeros(len(lengths)), np.zeros(len(lengths), np.int64)
        some = np.flatnonzero(counts)
        if len(some):
            cut = (np.cumsum(counts) - counts)[some]
            best[some] = np.maximum.reduceat(means, cut)
            hits = np.flatnonzero(means == np.repeat(best[some], counts[some]))
            at[some] = first[hits[np.searchsorted(hits, cut)]]
        return best + self.bias[1] - self.bias[0], at

    def score(self, texts: pa.Array, gram_logits: np.ndarray) -> np.ndarray:
        words, distinct, starts = split_words(texts)
        grams, cuts = subwords(distinct)
        sums = np.append(0.0, np.cumsum(gram_logits[grams]))
        word_logits = (sums[cuts[1:]] - sums[cuts[:-1]]) / np.maximum(np.diff(cuts), 1)
        return 1 / (1 + np.exp(-np.clip(self.worst(word_logits, words, starts)[0], -50, 50)))


def train(texts: list[str], toxic: np.ndarray, passage: int = 3, size: int = 12, rounds: int = 60, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together by Adam.

    The first quarter of the rounds learns from long stretches of each document; after that its worst
    passage stands for it, so a toxic document teaches the words that make it so. Clean documents weigh
    more, as they are far more common than the sample shows.
    """
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.1, (size, 2)), np.zeros(2), passage)
    if not len(texts) or toxic.min() == toxic.max():
        model.softmax[:] = 0
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        model.bias[1] = np.log(rate / (1 - rate))
        return model
    words, distinct, starts = split_words(pa.array(texts, pa.string()))
    parts = [subwords(distinct[i:i + 20_000]) for i in range(0, len(distinct), 20_000)]
    grams, per = np.concatenate([g.astype(np.int32) for g, _ in parts]), np.concatenate([np.diff(c) for _, c in parts]).astype(np.int32)
    del parts
    cuts, owner = np.append(0, np.cumsum(per)), np.repeat(np.arange(len(distinct), dtype=np.int32), per)
    lengths = np.diff(starts)
    weight = np.where(toxic == 1, 0.25 / (toxic == 1).sum(), 0.75 / (toxic == 0).sum())
    target = np.eye(2)[toxic]
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (model.embeddings, model.softmax, model.bias)]
    for step in range(1, rounds + 1):
        if step <= rounds // 4:
            count = np.minimum(lengths, 120)
            first = starts[:-1] + rng.integers(0, lengths - count + 1)
        else:
            logits = np.bincount(owner, model.gram_logits()[grams], len(distinct)) / np.maximum(per, 1)
            first = np.concatenate([s[0] + model.worst(logits, words[s[0]:s[-1]], s - s[0])[1]
                                    for s in (starts[i:i + 501] for i in range(0, len(texts), 500))])
            count = np.minimum(lengths, passage)
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), count)
        used = words[np.repeat(first, count) + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)]
        # Equal words share one vector and one gradient, so memory follows the distinct words in use.
        active, used = np.unique(used, return_inverse=True)
        n, some = per[active], np.maximum(count, 1)
        gram = grams[np.repeat((cuts[active] - np.cumsum(n) + n), n) + np.arange(n.sum())]
        word, n = np.repeat(np.arange(len(active), dtype=np.int32), n), np.maximum(n, 1)
        vectors = [np.bincount(word, model.embeddings[gram, k], len(active)) / n for k in range(size)]
        mean = np.stack([np.bincount(doc, v[used], len(texts)) / some for v in vectors], 1)
        out = mean @ model.softmax + model.bias
        chance = np.exp(out - out.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - target) * weight[:, None]
        back = error @ model.softmax.T / some[:, None]
        by_word = [np.bincount(used, back[doc, k], len(active)) / n for k in range(size)]
        gradients = (np.stack([np.bincount(gram, g[word], BUCKETS) for g in by_word], 1), mean.T @ error, error.sum(0))
        for (p, m, v), g in zip(state, gradients):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 2_000, longest: int = 6_000) -> SubwordModel:
    """Train on at most ``limit`` labelled documents of each class of up to ``longest`` characters; held-out
    documents are never among them."""
    rows = (labelled_sample(docs.select("doc_id", "text").filter(F.length("text").between(1, longest)), labels, "toxic", limit)
            .orderBy("doc_id").select("text", "toxic").collect())
    return train([r[0] for r in rows], np.array([r[1] for r in rows], np.int64))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs`` for every whole text; a column of that name is replaced.

    Empty and null texts get the score of the model's bias. All rows and other columns are kept.
    """
    logits = model.gram_logits().astype(np.float32)
    small = SubwordModel(np.zeros((0, 0)), np.zeros((0, 2)), model.bias, model.passage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text", 1_000_000):
            yield from with_columns(part, {"score": pa.array(small.score(part["text"], logits), pa.float64())})
        pa.default_memory_pool().release_unused()  # the worker stays alive beside the next stage

    kept = [f for f in docs.schema.fields if f.name != "score"]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
