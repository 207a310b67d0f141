"""Turning a table of documents into training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the folder of tables.
All but the last return documents with the columns they got. Stages are written as Parquet in the
session's shared checkpoint folder, so a lost executor costs the present stage's tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legworks.llm import language, packing, quality, repeats, simhash
from legworks.llm.graph import stored
from legworks.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with words, most of which are of one language that the corpus names."""
    model = language.learn_languages(docs, F.lit(True))
    # The prediction's columns may have names that the documents use.
    found = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where("lang_pred <> 'und' and score >= 0.3").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not hold for bad."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    found = quality.score_quality(docs.select(F.struct("*").alias("doc"), "text"), model, good=0.5)
    return found.where("predicted = 1").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return simhash.one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    kept = repeats.remove_repeats(docs).where("n_removed < n_words")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeats", without_repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
