"""Exact copies, filter overlap and source divergence against brute force on small rows made up for these tests."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from legworks.llm import copies, divergence, filters

SCHEMA = "doc_id bigint, text string, lang string, source string, row int, part string, n_words string"
RANDOM = np.random.default_rng(8)
WORDS = ["the", "Éa", "of", "AND", "x1y", "z-z", "$5", "漢字", *(f"w{chr(97 + k)}" for k in range(20))]


def made_up(n):
    return " ".join(RANDOM.choice(WORDS, n))


def made_up_rows():
    hot, long = made_up(30), made_up(20_000)
    texts = [None, "", " ", "  ", "\n", hot.replace(" ", "\t\t"), " " + hot, long, long + "x", long, "A B\x1cC", "A B C", "a" * 5000]
    texts += [hot] * 60 + [made_up(int(n)) for n in RANDOM.integers(1, 400, 60)]
    langs, sources = ["en", "de", None, ""], ["s1", "s2", None, "é", "S"]
    rows = [(k, t, langs[k % 7 % 4], sources[k * k % 5], 1, "p", "n") for k, t in enumerate(texts)]
    rows += [(None, hot, "en", "s1", 1, "p", "n"), (None, "alone", "en", "s1", 1, "p", "n"), (None, "alone", "de", "s1", 1, "p", "n"), rows[5], rows[80]]
    return [rows[k] for k in RANDOM.permutation(len(rows))]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def labels(spark):
    marks = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 100, 3)] + [(None, 1, 1), (3, None, None), (6, 0, 1), (6, 0, 1)]
    return spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")


def id_order(doc_id):
    return (doc_id is None, doc_id or 0)


def check_copies(found, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=id_order)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((d, ids[0], len(ids), k == 0, digest) for k, d in enumerate(ids))
    assert Counter(map(tuple, found.collect())) == expected


def test_copies_equal_brute_force(docs, rows):
    check_copies(copies.mark_copies(docs), rows)


def test_copies_with_tables_that_are_soon_full(docs, rows, monkeypatch):
    rounds = []
    stored = copies.stored
    monkeypatch.setattr(copies, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    check_copies(copies.mark_copies(docs, part_bytes=100_000, table_bytes=4000), rows)
    assert rounds.count("copies") > 1


def test_copies_of_nothing(docs):
    assert copies.mark_copies(docs.limit(0)).count() == 0


def expected_audit(rows, labels):
    """Every order applied to every document, one filter after the other."""
    good = {r.doc_id for r in labels if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels if r.toxic == 1 and r.doc_id is not None}
    smallest = {}
    for doc_id, text, *_ in rows:
        smallest[text or ""] = min(smallest.get(text or "", (True, 0)), id_order(doc_id))
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < id_order(doc_id),
        }
        parts[lang or ""].append((doc_id, {k for k, v in fails.items() if v}))
    out = {}
    for part, members in parts.items():
        shapley, steps = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                shapley[name] += len(gone)
                steps[part, order, step] = (
                    len(left), len(gone), sum(name in m[1] for m in members) - len(gone), sum(m[1] == {name} for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone))
        out |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in steps.items()}
    return out


def test_filter_audit_equals_brute_force(docs, labels, rows):
    found = [tuple(r) for r in filters.audit_filters(docs, labels).collect()]
    assert {r[:3]: r[3:] for r in found} == expected_audit(rows, labels.collect())
    assert len(found) == 600 * len({r[2] or "" for r in rows})
    assert filters.audit_filters(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5])
def test_exchanging_neighbours_reaches_every_order(n):
    order = list(range(n))
    seen = {tuple(order)}
    for k in filters.exchanges(n):
        order[k], order[k + 1] = order[k + 1], order[k]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert seen == set(permutations(range(n)))


def expected_divergence(rows, least, top):
    docs, uses, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.encode().lower().decode() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for (of, t), n in docs.items() if of == lang and n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(uses[lang, s]) for s in sources}
        common = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(common[t] - own[s][t], t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize(("held", "block"), [(1 << 20, 4096), (50, 3)])
def test_divergence_equals_brute_force(docs, rows, monkeypatch, held, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    found = [tuple(r) for r in divergence.source_divergence(docs, least_docs=12, top_terms=4, held_counts=held).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_divergence(rows, 12, 4)


def test_divergence_without_frequent_terms(spark, docs):
    table = spark.createDataFrame([(1, "a b", "en", "x"), (2, None, "en", "y"), (3, "c", None, None)], "doc_id bigint, text string, lang string, source string")
    found = sorted(map(tuple, divergence.source_divergence(table).collect()))
    assert found == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_very_many_uses():
    uses, total, terms = [0, 7, 4 * 10**15], 4 * 10**15 + 7, 3
    assert divergence.shares(np.array(uses), total, terms).tolist() == [1 + 10**9 * (u + 5) // (total + 5 * terms) for u in uses]
