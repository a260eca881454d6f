"""Choosing documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that models never see labels of."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` documents of each class that are not held out, chosen by a hash of doc_id.

    Returns the columns of ``docs`` and ``label`` (0 or 1). Rows without a label are skipped; of repeated
    labels the larger counts.
    """
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias(label)))
    chosen = [known.filter(F.col(label) == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for c in (0, 1)]
    both = chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "labelled_doc")
    # At most twice ``limit`` ids, so every document is read in place and none is shuffled.
    return docs.join(F.broadcast(both), docs["doc_id"] == both["labelled_doc"]).drop("labelled_doc")


def text_sample(docs: DataFrame, limit: int) -> DataFrame:
    """doc_id and ``text`` of at most ``limit`` documents, chosen by a hash of doc_id.

    Ids are chosen first, so no other text leaves its task. Of rows with one id the smallest text counts;
    documents without an id are never chosen.
    """
    chosen = (docs.select(F.col("doc_id").alias("chosen_doc")).filter("chosen_doc IS NOT NULL")
              .orderBy(F.xxhash64("chosen_doc"), "chosen_doc").limit(limit))
    return (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["chosen_doc"], "left_semi")
            .groupBy("doc_id").agg(F.min("text").alias("text")))
