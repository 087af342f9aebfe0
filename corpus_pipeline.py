"""A corpus cleaned and encoded for training: one stage after the other.

``documents`` pass through language identification, quality rules, near-duplicate
removal, benchmark decontamination and SentencePiece encoding. Each stage works
on all that the one before it kept, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.decontamination import without_leaks
from candlelake.llm.inputs import as_one_column, corpus_table, stored
from candlelake.llm.language import UNDETERMINED, fit_language_model, label_languages
from candlelake.llm.near_duplicates import distinct_documents
from candlelake.llm.pieces import encode_documents
from candlelake.llm.quality import judge, measure


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages; null texts and those without a letter go.
    Where no document has a language label, none is learned, and all other texts stay."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    labelled = label_languages(as_one_column(docs, "document"), model, "document.text")
    return labelled.where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are more likely good than bad."""
    return judge(stored(measure(as_one_column(docs, "document"), "document.text"), "measured")).where("kept").select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return distinct_documents(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their whole texts."""
    return encode_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
