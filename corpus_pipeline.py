"""Prepare a training corpus: documents in, sampled subword segmentations out.

Every stage takes the documents that the one before kept and returns their columns; the last one
returns the segmentations. ``run`` writes each stage's result to the shared checkpoint folder, so
that a stage never repeats earlier ones.

Documents with nulls in any column, repeated rows and empty tables pass through all stages. Rows
without a ``doc_id`` are never dropped; rows that repeat one are the same document and stay or go
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard_join, language_id, personal_data, piece_sampling
from tessera.llm.scratch import Scratch
from tessera.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language the classifier is unsure of.

    When no document has a language to learn from, all stay.
    """
    model = language_id.train(docs, "doc_id", "text", "lang")
    if model is None:
        return docs
    return _without(docs, language_id.identify(docs, "doc_id", "text", model).where("not accepted"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, jaccard_join.near_copies(docs, "doc_id", "text").where("component != id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.contamination(docs, "doc_id", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return _without(docs, found.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Generalise personal data to its kind and remove the words that disclose it."""
    found = personal_data.with_personal_spans(docs, "text").select("doc.*", F.col("spans").alias("personal_spans"))
    size = F.when(F.size("personal_spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return (found.withColumn("text", personal_data.sanitised(F.col("text"), F.col("personal_spans")))
            .withColumn("n_chars", size).select(docs.columns))


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled subword segmentations of each document."""
    found = piece_sampling.sample_pieces(docs, "doc_id", "text", piece_sampling.default_model())
    return found.select(F.col("id").alias("doc_id"), "samples")


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("subword segmentation", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
