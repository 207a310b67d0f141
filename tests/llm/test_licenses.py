"""Whole licences are found although words were changed, and told apart from similar ones."""

import pytest

from legworks.llm.license_texts import LICENSES
from legworks.llm.licenses import scan_licenses

TEXTS = dict(LICENSES)


def _labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: (r.labels, r.score) for r in scan_licenses(rows).collect()}


@pytest.fixture(scope="module")
def whole(spark):
    """Every licence between other words, with one word in 25 replaced, in a made-up document."""
    def changed(text):
        return " ".join("quux" if k % 25 == 12 else w for k, w in enumerate(text.split()))
    return dict(zip(TEXTS, _labels(spark, [f"Copyright 2021 Some One. {changed(t)} def main(): pass" for t in TEXTS.values()]).values(), strict=True))


def test_changed_licenses_are_found(whole):
    for label, (found, score) in whole.items():
        assert label in found.split(","), label
        assert score >= 0.6


def test_similar_licenses_are_told_apart(whole):
    own = {label: set(found.split(",")) for label, (found, _) in whole.items()}
    assert own["mit"] == {"mit"} and own["isc"] == {"isc"} and own["bsd"] == {"bsd"}
    assert not own["gpl"] & {"lgpl", "agpl"}
    # Their notices contain the name of the general public license, which counts on its own.
    assert own["lgpl"] <= {"gpl", "lgpl"} and own["agpl"] <= {"gpl", "agpl"}


def test_two_licenses_in_one_document_and_half_of_one(spark):
    half = TEXTS["isc"].split()
    got = _labels(spark, [f"{TEXTS['mit']} {'filler ' * 50} {TEXTS['zlib']}", " ".join(half[: len(half) // 2]), "in no event shall the author " * 60, None, ""])
    assert got[0][0] == "mit,zlib"
    assert [got[k] for k in (1, 2, 3, 4)] == [("", 0.0)] * 4
