"""Corpus operators against brute-force versions on small rows made up for these tests."""

import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from legworks.llm import bpe, crf, dialogues, language, licenses, packing, quality, repeats, simhash, sketch, vectors

SCHEMA = "doc_id bigint, text string, section string, score double, n_words string, lang_pred string, grp int"
RANDOM = np.random.default_rng(3)
COMMON = "the of and to in on at license general public mit apache thing other word".split()
PASSAGE = " ".join(f"shared{i}" for i in range(20))


def made_up_text(n: int) -> str:
    return " ".join(RANDOM.choice([*COMMON, *(f"w{i}" for i in range(200))], n))


@pytest.fixture(scope="module")
def texts():
    long = made_up_text(6000)
    return [
        "", None, "  \t\n ", "one", "MIT License, and the GNU General Public License.", "a " * 400, "a " * 390 + "b", long, long + " end", long,
        "x " + PASSAGE + " y", "z " + PASSAGE, made_up_text(12), made_up_text(13), "Éá ΑΣ <|endoftext|> can't 12\x1c漢字 😀", "x" * 3000,
        *(made_up_text(int(n)) for n in RANDOM.integers(1, 300, 40)), PASSAGE, PASSAGE.replace(" ", "\n"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts in a table whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 0.5, "n", "l", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_and_decoding_equal_the_library(texts, tokenizer):
    library, own = Tokenizer.from_file(tokenizer), bpe.PrefixEncoder(tokenizer)
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents_have_one_row_each(docs, empty, texts, tokenizer):
    assert bpe.encode_documents(docs, tokenizer).count() == len(texts)
    assert bpe.encode_documents(empty, tokenizer).count() == 0


def test_packing_places_every_token_once(docs, empty, texts, tokenizer):
    own = bpe.PrefixEncoder(tokenizer)
    ids = [own.encode(t) + (1).to_bytes(4, "little") for t in texts]
    rows = packing.pack_documents(docs, tokenizer, sequence_tokens=256, batch_tokens=5000).collect()
    for d, tokens in enumerate(ids):
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == d)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        assert 4 * sum(p[1] for p in pieces) == len(tokens)
        assert all(zlib.crc32(tokens[4 * s:4 * (s + n)]) == c for s, n, c in pieces)
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length, r.sequence_tokens) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        assert sum(p[1] for p in pieces) == pieces[0][2] <= 256 and math.log2(pieces[0][2]).is_integer()
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_packing_balances_cost():
    placed = list(packing.balanced([900, 900, 300, 300, 300, 300, 548, 548], 2048))
    costs = [sum(n * n for _, _, n, s, *_ in placed if s == k) for k in (0, 1)]
    assert costs[0] == costs[1]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_equal_brute_force(docs, empty, texts):
    first = {}
    for d, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), d)
    got = repeats.remove_repeats(docs)
    assert got.columns == [*(c for c in docs.columns if c != "n_words"), "n_words", "n_removed"]
    for r in got.collect():
        w = words(texts[r.doc_id])
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert words(r.text) == [x for k, x in enumerate(w) if k not in gone]
        assert (r.n_words, r.n_removed, r.section) == (len(w), len(gone), "s")
        assert gone or r.text == texts[r.doc_id]
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_across_sections(docs, monkeypatch):
    whole = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "SECTION_DOCS", 5)
    monkeypatch.setattr(repeats, "SLICE", 100)
    assert {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()} == whole


def reachable(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_simhash_equals_brute_force(docs, empty, texts):
    def bits(text):
        w = [x.encode().lower() for x in words(text)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = [bits(t) for t in texts]
    roots = reachable(len(texts), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 3)
    for r in simhash.near_duplicate_groups(docs).collect():
        assert (r.fingerprint, r.component_id) == (f"{expected[r.doc_id]:016x}", roots[r.doc_id])
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, empty):
    a, b, c, d, e = (made_up_text(200) for _ in range(5))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, d), (None, d), (3, e), (2, e), (2, e), (None, e)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, table, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (1, b), (None, c), (None, d), (2, e)], key=str)
    assert corpus_pipeline.one_of_each(spark, empty, "").count() == 0


def test_near_fingerprints_find_every_pair(spark):
    seeds = RANDOM.integers(0, 1 << 63, 60)
    flipped = [int(s) ^ sum(1 << int(b) for b in RANDOM.choice(63, k, replace=False)) for s in seeds for k in (0, 1, 2, 3, 4)]
    nodes = spark.createDataFrame([(i, x) for i, x in enumerate(flipped)], "node bigint, bits bigint")
    roots = reachable(len(flipped), lambda a, b: (flipped[a] ^ flipped[b]).bit_count() <= 3)
    found = {r.node: r.component for r in simhash.components(simhash.near_fingerprints(nodes)).collect()}
    assert [found.get(i, i) for i in range(len(flipped))] == roots


def test_forward_backward_equals_enumeration():
    scores, step = RANDOM.normal(size=(4, 2)), RANDOM.normal(size=(2, 2))
    paths = [(p >> 2 & 1, p >> 1 & 1, p & 1) for p in range(8)]
    weight = np.array([math.exp(sum(scores[i, y] for i, y in enumerate(p)) + step[p[0], p[1]] + step[p[1], p[2]]) for p in paths])
    expected = [sum(w for w, p in zip(weight, paths, strict=True) if p[i]) / weight.sum() for i in range(3)]
    assert np.allclose(crf.marginals(scores, np.array([3, 1]), step)[0][:3, 1], expected)


def test_languages_of_held_out_and_switched_text(spark, data_dir, docs, empty, texts):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(table, ~held_out)
    rows = language.identify_languages(table.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    switched = "the and of that with from und der die nicht eine verheit".split()
    assert [model.languages[k] for k in model.label(switched, np.array([12])).argmax(1)] == ["en"] * 6 + ["de"] * 6
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert len(found) == len(texts) and all(found[k].lang_pred == "und" and found[k].score == 0 for k in (0, 1, 2))
    assert language.identify_languages(empty, model).count() == 0


def test_quality_of_held_out_documents(spark, data_dir, docs, empty, texts):
    table, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.learn_quality(table, labels, ~held_out)
    rows = quality.score_quality(table.where(held_out).join(labels, "doc_id"), model).collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(empty, model).count() == 0


def test_license_names_and_notices(docs, empty, texts):
    for r in licenses.scan_licenses(docs).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(k, label) for name, label in licenses.NAMES.items() for k in range(len(w)) if w[k:k + len(name.split())] == name.split()]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert licenses.scan_licenses(empty).count() == 0


def test_changed_license_notice(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd").replace("binary", "compiled binary")
    got = licenses.scan_licenses(spark.createDataFrame([(1, "Intro. " + notice.upper())], "doc_id bigint, text string")).first()
    assert (got.labels, got.base_labels, got.n_base) == ("bsd", "", 0) and 0.7 <= got.score <= 1


def test_repeated_words_are_no_license_notice(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "mit")
    rows = [(1, "free of charge " * 6), (2, "free of charge " * 6 + notice), (3, "cc by nc by cc licensed under 4 0 nc 4")]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: ("", 0.0), 2: ("mit", 1.0), 3: ("", 0.0)}


def test_version_fingerprints(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(sketch, "GROUP_DOCS", 10)
    rows = {r.doc_id: r for r in sketch.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    whole = sketch.Passages([t or "" for t in texts])
    sets = [set(whole.digests[whole.owner == d].tolist()) for d in range(len(texts))]
    for d, text in enumerate(texts):
        following, text = texts[d - 1] or "", text or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert (rows[d].n_chars, rows[d].edited_sha256) == (len(text), sketch.hashlib.sha256(edited.encode()).hexdigest())
        both = len(sets[d]) + len(sets[d - 1])
        assert rows[d].near_next == pytest.approx(1 - len(sets[d] ^ sets[d - 1]) / both if both else 1)
    assert rows[7].fingerprint == rows[9].fingerprint != rows[8].fingerprint
    assert sketch.compare_with_edits(empty).count() == 0


def test_vector_links_equal_brute_force(spark):
    base = RANDOM.normal(size=(60, 64))
    rows = [*base, *(base[:30] + 0.15 * RANDOM.normal(size=(30, 64))), *base[:5], 3 * base[6]]
    odd = [None, [0.0] * 64, [1.0, None], [float("nan")] * 64, [float("inf")] * 64, [], [1.0, 2.0]]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])],
                                  "vec_id bigint, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    near = unit @ unit.T >= 0.9
    roots = reachable(len(rows), lambda a, b: near[a, b])
    got = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, roots[i], roots[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(len(rows), len(rows) + len(odd)))
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_many_near_vectors_are_compared_in_bounded_groups(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    monkeypatch.setattr(vectors, "GROUP_ROWS", 40)
    compared = type(spark.range(0).groupBy("id")).applyInArrow

    def watched(self, func, schema):
        def counting(table):
            sizes.add(int(table.num_rows > 300))
            return func(table)
        return compared(self, counting, schema)

    monkeypatch.setattr(type(spark.range(0).groupBy("id")), "applyInArrow", watched)
    centre = RANDOM.normal(size=64)
    rows = np.concatenate([centre + 0.1 * RANDOM.normal(size=(400, 64)), RANDOM.normal(size=(100, 64))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(table).collect()}
    assert got == {i: (399, 0) if i < 400 else (0, i) for i in range(500)}
    assert sizes.value == 0


@pytest.mark.parametrize("cosine", [0.7, 0.8, 0.9])
def test_vectors_meet_at_every_cosine(cosine):
    a, b = RANDOM.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    tables = vectors.tables_for(cosine)
    assert (vectors.table_keys(a, tables) == vectors.table_keys(b, tables)).any(1).mean() > 0.995


def test_every_speaker_is_the_assistant_once(spark):
    # Turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Yes"), (2, 0, "system", "Alone."), (None, 0, "ann", "Lost")]
    rows = dialogues.rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) == 3 * 4 and {r.perspective for r in first} == {"ann", "bob", "unknown"}
    for r in rows:
        learned = r.text[r.learn_start:r.learn_start + r.learn_length]
        assert r.text.count("<|im_end|>") == 1
        assert bool(learned) == (r.speaker == r.perspective) == (r.role == "assistant")
        assert not learned or r.text == f"<|im_start|>assistant\n{learned}\n"
    assert "<|im_start|>user name=bob\n<|im_end|>\n" in {r.text for r in first if r.perspective == "ann"}
    assert [r.perspective for r in rows if r.conv_id == 2] == [None] and sum(r.conv_id is None for r in rows) == 1
