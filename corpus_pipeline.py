"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: toxic documents go, lines seen in earlier documents go, one
document of each group of near copies stays, personal data is replaced by its kind, and the remaining texts
are packed.

``documents`` may hold nulls in any column, repeated rows and an empty table. A null text stays in until packing,
where it is an empty document. Rows equal in doc_id and text leave one row. Further columns are carried along
unchanged until packing, whatever their names; n_chars follows the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.llm import jaccard_join, line_dedup, packing, personal_data, toxicity
from consigna.llm.tokens import default_tokenizer
from consigna.session import fresh_folder
from consigna.sources.tables import read_table


def on_texts(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to doc_id and text, with the columns of ``docs``. The others are packed away
    meanwhile, so that columns which ``work`` adds cannot replace them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    done = work(docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("carried")))
    return done.select(*[done["carried"][c].alias(c) if c in others else done[c] for c in docs.columns])


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5; the model learns from the labelled documents of ``root``."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return on_texts(docs, lambda texts: toxicity.score_toxicity(texts, model).filter("score < 0.5"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that earlier documents hold."""
    return with_length(on_texts(docs, line_dedup.drop_repeated_lines))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The smallest document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    field = personal_data.fit_field(docs)
    return with_length(on_texts(docs, lambda texts: personal_data.find_personal_data(texts, field).withColumn("text", F.col("redacted"))))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of training sequences of 2048 ids."""
    return packing.pack_documents(docs, default_tokenizer())


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if it has that column, brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [("toxicity", remove_toxic), ("line_dedup", remove_repeated_lines), ("near_duplicates", remove_near_duplicates),
          ("personal_data", redact_personal_data), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each stage's result is stored and read again."""
    docs, folder = read_table(spark, root, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
