"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding)
and ``conversations`` (conv_id, turn, role, text) lie side by side in it. Classifiers learn from three
quarters of the documents, by the CRC-32 of their id, and mark the rest as held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legworks.llm import (
    bpe, copies, dialogues, divergence, filters, language, licenses, packing, quality, repeats, simhash, sketch, vectors,
)
from legworks.sources.tables import read_table


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 13 words that an earlier one has."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs, ~held_out())
    return language.identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return sketch.compare_with_edits(read_table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vectors.link_vectors(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.learn_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    return quality.score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return dialogues.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the same text but for white space, and the one of each group that stays."""
    return copies.mark_copies(read_table(spark, tables_dir, "documents"))


def filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, by language."""
    return filters.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from those of others in its language."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
