"""The text operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

from . import (collocations, exact_dedup, fingerprints, language_model, languages, mixing, near_dedup, nearest_vectors, packing,
               personal_data, substring_dedup, toxicity)


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources by weight takes."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens and their places in training sequences of 1024 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), _ranks_path())


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.compared_with_edits(read_table(spark, data_dir, "documents"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    grades = toxicity.severity_grades(read_table(spark, data_dir, "labels"))
    return toxicity.graded_documents(read_table(spark, data_dir, "documents"), grades)


def held_out(doc_id: str, folds: int) -> Column:
    """Documents kept out of training: those whose id's checksum leaves 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4).alias("held_out"))
    model = languages.train(docs.where("not held_out"))
    return languages.document_languages(docs.drop("lang"), model).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by near copies, over all texts."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learnt from six sevenths of them."""
    return language_model.scored_documents(read_table(spark, data_dir, "documents"), held_out("doc_id", 7))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return substring_dedup.without_repeats(read_table(spark, data_dir, "documents"), keep_text=False)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language, from all texts."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all of the ``embeddings``."""
    return nearest_vectors.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
