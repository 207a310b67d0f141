"""Fingerprints of documents that tell how much of one version is still in another.

A text is cut into passages: paragraphs, and long ones further at spaces that its own letters
choose, so that an edit changes only the passages it touches. Every passage's digest is added to
three cells of a table that holds sums of digests, of their checks and of their number. Subtracting
the table of one version from that of another cancels what both contain. Cells left with a single
digest give it up, which frees others, until all differing passages are known. If too many differ
for the size of the table, a larger one is made and tried again.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legworks.llm.repeats import ODD, mixed, words

#: Cells of a fingerprint, and how much larger each further try is.
CELLS, GROWTH = 12, 4
#: Documents that are fingerprinted together, on average.
GROUP_DOCS = 1000
GAP = re.compile(rb"\n|(?<=[.!?|gkpvwz]) ")
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?|gkpvwz", np.uint8))
CELL = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("number", "<i4")])


def between_passages(part: np.ndarray) -> np.ndarray:
    return (part == 10) | (part == 32) & np.r_[False, ENDS[part[:-1]]]


class Passages:
    """The different passages of some texts: digests with the text each belongs to."""

    def __init__(self, texts: list[str]):
        data = [t.encode() for t in texts]
        offsets = np.cumsum([0] + [len(t) + 1 for t in data])
        digests, starts = words(b"\n".join(data), GAP, between_passages)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        order = np.lexsort((digests, owner))
        digests, owner = digests[order], owner[order]
        new = np.r_[True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])][: len(digests)]
        self.digests, self.owner = digests[new], owner[new]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def tables(self, cells: int, chosen: np.ndarray) -> np.ndarray:
        """A table of ``cells`` cells for each chosen text."""
        out = np.zeros((len(chosen), cells), CELL)
        place = np.full(len(self.counts), -1)
        place[chosen] = np.arange(len(chosen))
        row = place[self.owner]
        add(out, row[row >= 0], self.digests[row >= 0], 1)
        return out


def add(tables: np.ndarray, row: np.ndarray, digests: np.ndarray, sign: int | np.ndarray) -> None:
    """Add digests to (or with sign -1 take them from) their three cells of the tables in given rows."""
    third, sign = tables.shape[1] // 3, np.broadcast_to(np.int64(sign), len(row))
    flat, checks = tables.reshape(-1), mixed(digests).astype(np.uint32)
    for k in range(3):
        at = row * tables.shape[1] + k * third + (mixed(digests ^ ODD[3 + k]) % np.uint64(third)).astype(np.int64)
        np.add.at(flat["digests"], at, digests * sign.astype(np.uint64))
        np.add.at(flat["checks"], at, checks * sign.astype(np.uint32))
        np.add.at(flat["number"], at, sign.astype(np.int32))


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many passages only one of two versions has, per pair of tables; -1 where they can't be recovered."""
    left = np.empty_like(a)
    for field in CELL.names:
        left[field] = a[field] - b[field]
    found = np.zeros(len(a), np.int64)
    for _ in range(4 * a.shape[1]):
        sign = left["number"].astype(np.int64)
        digests = left["digests"] * sign.astype(np.uint64)
        single = (np.abs(sign) == 1) & (left["checks"] * sign.astype(np.uint32) == mixed(digests).astype(np.uint32))
        row, cell = np.nonzero(single)
        if not len(row):
            break
        pairs = np.stack([row.astype(np.uint64), digests[row, cell], sign[row, cell].astype(np.uint64)], 1)
        pairs = np.unique(pairs, axis=0)
        row = pairs[:, 0].astype(np.int64)
        found += np.bincount(row, minlength=len(a))
        add(left, row, pairs[:, 1], -pairs[:, 2].astype(np.int64))
    return np.where((left == np.zeros(1, CELL)).all(1), found, -1)


def likeness(a: Passages, b: Passages) -> np.ndarray:
    """Share of the passages of each two versions that both have, from 0 to 1; 1 for two empty ones."""
    missing, cells = np.full(len(a.counts), -1), CELLS
    while len(rest := np.flatnonzero(missing < 0)):
        for part in np.array_split(rest, max(1, len(rest) * cells // 200_000)):
            missing[part] = differing(a.tables(cells, part), b.tables(cells, part))
        cells *= GROWTH
    return 1 - missing / np.maximum(a.counts + b.counts, 1)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it that ends with the start of the next one.

    Documents follow each other by descending doc_id, the first after the last. The edited text has
    the last half of the characters, rounded down, replaced by as many (or all) of the next document's
    first ones. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the document to its edited text and to the next document. Null texts count as empty,
    a null doc_id as the smallest; rows that share a doc_id follow each other by text. Only the
    columns doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    parts = max(1, docs.count() // GROUP_DOCS)
    # Existing ids that end the groups: a group's last document needs the row that ends the group below.
    shares = [k / parts for k in range(1, parts + 1)]
    quantiles, largest = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts), F.max("doc_id")).first()
    ends = np.unique([x for x in [*(quantiles or []), largest] if x is not None]).astype(np.int64)
    lowest = np.iinfo(np.int64).min

    def deal(batches):
        for batch in batches:
            ids = batch["doc_id"].fill_null(lowest).to_numpy()
            group = np.searchsorted(ends, ids)
            again = np.flatnonzero(np.isin(ids, ends) if len(ends) else ids == lowest)
            at = pa.array(np.r_[np.arange(len(ids)), again])
            above = (group[again] + 1) % max(1, len(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[group, above].astype(np.int32)), pa.array(np.r_[np.zeros(len(ids)), np.ones(len(again))].astype(bool)),
                 batch["doc_id"].take(at), batch["text"].take(at)], ["grp", "beyond", "doc_id", "text"])

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(
            zip(table["beyond"].to_pylist(), table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True),
            key=lambda r: (r[0], -(lowest if r[1] is None else r[1]), r[2] or ""),
        )
        own = sum(not r[0] for r in rows)
        texts = [r[2] or "" for r in rows[:own + 1]]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts[:own], texts[1:], strict=True)]
        here, changed = Passages(texts), Passages(edited)
        following = Passages(texts[1:])
        here.counts, keep = here.counts[:own], here.owner < own
        here.digests, here.owner = here.digests[keep], here.owner[keep]
        hexes = [[t.tobytes().hex() for t in p.tables(CELLS, np.arange(own))] for p in (here, changed)]
        return pa.table({
            "doc_id": pa.array([r[1] for r in rows[:own]], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": hexes[0],
            "edited_fingerprint": hexes[1],
            "near_edited": likeness(here, changed),
            "near_next": likeness(here, following),
        })

    return docs.mapInArrow(deal, "grp int, beyond boolean, doc_id bigint, text string").groupBy("grp").applyInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
