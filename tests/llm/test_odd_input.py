"""Missing and repeated ids, repeated texts and empty tables. All rows are made up for these tests."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from legworks.llm import language, quality, simhash, vectors

RANDOM = np.random.default_rng(4)
DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up(words, n):
    return " ".join(RANDOM.choice(words, n))


def test_languages_whose_few_texts_are_repeated(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    words = {k: ["".join(RANDOM.choice(list(v), 5)) for _ in range(60)] for k, v in alphabets.items()}
    texts = [(lang, made_up(w, 30)) for lang, w in words.items() for _ in range(8)]
    # One language is found in long texts only.
    rows = [(k, t, lang, "s", 0) for k, (lang, t) in enumerate(texts * 200)] + [(9, made_up(["zuvw", "vzzu", "wuv"], 9000), "zz", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    model = language.learn_languages(docs, F.lit(True))
    assert model.languages == ["aa", "bb", "cc", "dd", "zz"]
    found = language.identify_languages(docs.dropDuplicates(["text"]), model).collect()
    assert all(r.lang == r.lang_pred for r in found) and len(found) == 33


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 1), (None, None, "en", None, None)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = language.identify_languages(docs, language.learn_languages(docs, F.lit(True))).collect()
    assert {(r.lang_pred, r.score, r.mix) for r in found} == {("und", 0.0, None)}
    for known in (labels, labels.limit(1), labels.limit(0)):
        assert {r.score for r in quality.score_quality(docs, quality.learn_quality(docs, known, F.lit(True))).collect()} == {0.5}


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_near_duplicates_link_by_text_not_by_id(spark):
    a, b, c = (made_up([f"w{k}" for k in range(300)], 400) for _ in range(3))
    rows = [(5, a), (None, a), (2, b), (2, c), (None, c), (None, "alone"), (9, b)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(table).collect()), key=str)
    assert got == sorted([(5, 5), (None, 5), (2, 2), (2, 2), (None, 2), (None, None), (9, 2)], key=str)


def test_a_document_without_id_links_by_few_bits(spark, monkeypatch):
    nodes = spark.createDataFrame([(5, 0b111), (None, 0b100), (3, 0x5555555500000000)], "doc_id bigint, bits bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: nodes)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(nodes.withColumn("text", F.lit(""))).collect()}
    assert found == {5: 5, None: 5, 3: 3}


@pytest.mark.parametrize("ids", [[1, 1, 2, 3], [None, 7, 7, None], [None, None, None, None]])
def test_vectors_with_missing_or_repeated_ids(spark, ids):
    near = RANDOM.normal(size=32)
    rows = [near, near + 0.01 * RANDOM.normal(size=32), near + 0.01 * RANDOM.normal(size=32), RANDOM.normal(size=32)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, rows, strict=True)], "vec_id bigint, embedding array<double>")
    first = min((i for i in ids[:3] if i is not None), default=None)
    expected = [(i, 2, first, i is not None and i == first) for i in ids[:3]] + [(ids[3], 0, ids[3], ids[3] is not None)]
    assert sorted(map(str, map(tuple, vectors.link_vectors(table).collect()))) == sorted(map(str, expected))


def test_words_of_many_texts_are_scored_a_part_at_a_time():
    # Words made up for the test; every text repeats some of them.
    texts = [" ".join("abcdefghij"[k % 10] * (1 + k % 7) for k in range(i, i + 300)) for i in range(2000)]
    model = language.LanguageModel(["aa", "bb"], np.zeros((language.FEATURES, 2), np.float32), np.zeros((2, 2)))
    tracemalloc.start()
    shares = model.shares(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(shares, 0.5) and peak < 40e6
