"""Removing word passages that an earlier document already has.

Recompression finds them. A document starts as the names of its words. In every round, neighbours
whose names pair up are replaced by one symbol, named after the pair; runs of one name stay as they
are. Names are hashes, so all tasks give equal passages equal names without exchanging anything,
and whether two neighbours pair depends on them alone. Two rounds therefore cut a passage of
``MIN_WINDOW`` words or more into the same symbols wherever it stands, but for its ends, and one of
its first seven words starts such an interior symbol. The name of that symbol, together with the
words that follow it, marks the passage.

Spark groups these marks over the whole corpus. Only around shared ones are passages then named in
full, with 96 bits, and grouped again for the smallest document that has them.

Documents are dealt into small sections by a hash of their id. A section sends every mark or
passage once, however often it occurs there, so that frequent ones do not pile up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Documents in a section, on average, and sections whose marks are compared together.
SECTION_DOCS = 1024
SECTIONS_TOGETHER = 4
#: Words that a mark covers. Every window of MIN_WINDOW words holds a marked symbol and that many words from its start.
MARK_WORDS = 7
MIN_WINDOW = 13

SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
SLICE = 1 << 19
RANDOM = np.random.default_rng(11)
BYTE_NAMES = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
ODD = RANDOM.integers(1, 1 << 62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


INVERSE = np.uint64(pow(int(ODD[2]), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit names over all others."""
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def words(
    data: bytes, gap: re.Pattern = SPACE, between: Callable[[np.ndarray], np.ndarray] = IS_SPACE.__getitem__
) -> tuple[np.ndarray, np.ndarray]:
    """Names and start bytes of the words in a text, cut at ASCII white space.

    Other pieces come out for another ``gap`` with ``between``, which marks the same bytes in an array.
    """
    names, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        following = gap.search(data, at + SLICE)
        end = following.start() if following else len(data)
        part = np.frombuffer(data, np.uint8, end - at, at)
        blank = between(part)
        blank[0] |= at > 0
        edge = np.diff(np.r_[True, blank, True].astype(np.int8))
        first, last = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
        total = np.r_[np.uint64(0), np.cumsum(BYTE_NAMES[part] * powers(ODD[2], len(part)), dtype=np.uint64)]
        names.append(mixed((total[last] - total[first]) * powers(INVERSE, len(part))[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = end
    return np.concatenate(names), np.concatenate(starts)


def window_names(names: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """One name for each ``width`` neighbouring names."""
    out = np.zeros(max(0, len(names) - width + 1), np.uint64)
    for k in range(width):
        out = out * base + names[k:k + len(out)]
    return mixed(out)


def recompressed(names: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after some rounds of pairing: their names and first words."""
    first = np.arange(len(names))
    for k in range(rounds):
        right = (mixed(names + ODD[3 + k]) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:])
        names = names.copy()
        names[pair] = mixed(names[pair] * ODD[5] + names[pair + 1])
        names, first = np.delete(names, pair + 1), np.delete(first, pair + 1)
    return names, first


class Section:
    """The words of a section's documents in one array, with the document of each."""

    def __init__(self, table: pa.Table):
        self.texts = [(t.as_py() or "").encode() for t in table["text"]]
        offsets = np.cumsum([0] + [len(t) + 1 for t in self.texts])
        self.names, starts = words(b" ".join(self.texts))
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.row = np.repeat(np.arange(len(self.texts)), self.counts)
        self.starts = starts - offsets[self.row]
        ids = table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.doc = ids[self.row]

    def distinct(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key once, with the smallest document that has it and whether others have it too."""
        doc = self.doc[at]
        order = np.lexsort((doc, *keys.T[::-1]) if keys.ndim > 1 else (doc, keys))
        keys, doc = keys[order], doc[order]
        same = keys[1:] == keys[:-1]
        first = np.flatnonzero(np.r_[True, ~(same.all(1) if keys.ndim > 1 else same)][: len(keys)])
        last = np.r_[first[1:], len(keys)][: len(first)] - 1
        return keys[first], doc[first], doc[first] != doc[last]

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Marks and the words they start at; none reaches over the end of its document."""
        _, at = recompressed(self.names)
        at = self.inside(at, MARK_WORDS)
        return window_names(self.names, MARK_WORDS, ODD[6])[at], at

    def passages(self, window: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96-bit names, in two columns, and first words of the windows around shared marks."""
        marks, at = self.marks()
        at = at[np.isin(marks, shared)]
        change = np.zeros(len(self.names) + 1, np.int64)
        np.add.at(change, np.maximum(at + MARK_WORDS - window, 0), 1)
        np.add.at(change, at + 1, -1)
        at = self.inside(np.flatnonzero(np.cumsum(change)[:-1]), window)
        name, check = (window_names(self.names, window, base)[at] for base in ODD[6:8])
        return np.stack([name, check & np.uint64(0xFFFFFFFF)], 1), at

    def inside(self, at: np.ndarray, width: int) -> np.ndarray:
        """Those word positions from which ``width`` words lie in one document."""
        at = at[at + width <= len(self.names)]
        return at[self.row[at] == self.row[at + width - 1]]

    def covered(self, window: int, keys: np.ndarray, check: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
        """Marks the words in passages that an earlier document has: one ``elsewhere``, or else here."""
        change = np.zeros(len(self.names) + 1, np.int64)
        if len(keys):
            order = np.argsort(keys)
            names = window_names(self.names, window, ODD[6])
            at = self.inside(np.flatnonzero(np.isin(names, keys)), window)
            found = order[np.searchsorted(keys, names[at], sorter=order)]
            same = window_names(self.names, window, ODD[7])[at].astype(np.uint32) == check[found]
            at, found = at[same], found[same]
            first = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(first, found, self.doc[at])
            at = at[elsewhere[found] | (first[found] < self.doc[at])]
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
        return np.cumsum(change)[:-1] > 0


def dealt(section: int, groups: int, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row for each group of keys: the section, and the group's keys and other columns as bytes."""
    group = (keys >> np.uint64(20)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    rows = [k for k in range(groups) if ends[k] < ends[k + 1]]
    cut = lambda x: pa.array([x[order[ends[k]:ends[k + 1]]].tobytes() for k in rows], pa.binary())
    return pa.table({"grp": pa.array(rows, pa.int32()), "section": pa.array([section] * len(rows), pa.int32()),
                     "keys": cut(keys), **{f"c{i}": cut(c) for i, c in enumerate(columns)}})


def gathered(table: pa.Table, column: str, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of bytes as one array, and the section of each of its values."""
    parts = [np.frombuffer(x.as_py(), dtype) for x in table[column]]
    return np.concatenate(parts), np.repeat(table["section"].to_numpy(), [len(p) for p in parts])


def shared_marks(table: pa.Table) -> pa.Table:
    """Send back to each section the marks that another document, there or elsewhere, has too."""
    keys, section = gathered(table, "keys", "<u8")
    repeated, _ = gathered(table, "c0", "?")
    order = np.argsort(keys)
    keys, section, repeated = keys[order], section[order], repeated[order]
    same = np.r_[False, keys[1:] == keys[:-1], False]
    return by_section(section, (same[1:] | same[:-1] | repeated), keys)


def earliest(table: pa.Table) -> pa.Table:
    """Send back to each section the passages that an earlier document has, and whether it is in another section."""
    keys, section = gathered(table, "keys", "<u8")
    doc, check, repeated = (gathered(table, c, dtype)[0] for c, dtype in (("c0", "<i8"), ("c1", "<u4"), ("c2", "?")))
    order = np.lexsort((doc, check, keys))
    keys, check, doc, section, repeated = (x[order] for x in (keys, check, doc, section, repeated))
    new = np.r_[True, (keys[1:] != keys[:-1]) | (check[1:] != check[:-1])][: len(keys)]
    elsewhere = doc[new][np.cumsum(new) - 1] < doc
    return by_section(section, elsewhere | repeated, keys, check, elsewhere)


def by_section(section: np.ndarray, chosen: np.ndarray, *columns: np.ndarray) -> pa.Table:
    section, columns = section[chosen], [c[chosen] for c in columns]
    order = np.argsort(section, kind="stable")
    names, ends = np.unique(section[order], return_index=True)
    ends = np.r_[ends, len(section)]
    return pa.table({"section": pa.array(names, pa.int32()), **{
        f"r{i}": pa.array([c[order[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        for i, c in enumerate(columns)
    }})


def joined(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(np.frombuffer(x.as_py(), dtype) for x in table[column])])


def remove_repeats(docs: DataFrame, window: int = MIN_WINDOW) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id has as well.

    A word goes if ``window`` consecutive words around it also stand in such a document; all are
    judged on the input. Returns the columns of ``docs`` with the remaining ``text``, and n_words and
    n_removed. White space after a removed word goes with it, the rest of the text stays as it is.
    A null text stays null and has no words. Rows that share a doc_id keep each other's passages; a
    null doc_id counts as larger than any other. An input column named n_words or n_removed is replaced.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"passages of fewer than {MIN_WINDOW} words can lack an interior symbol")
    docs = docs.drop("n_words", "n_removed")
    sections = max(1, docs.count() // SECTION_DOCS)
    groups = max(1, sections // SECTIONS_TOGETHER)
    home = "section" + "_" * max(map(len, docs.columns))  # no column of the documents has this name

    def mark(table: pa.Table) -> pa.Table:
        section = Section(table)
        keys, _, repeated = section.distinct(*section.marks())
        return dealt(table[home][0].as_py(), groups, keys, repeated)

    def name_passages(table: pa.Table, shared: pa.Table) -> pa.Table:
        section = Section(table)
        keys, doc, repeated = section.distinct(*section.passages(window, joined(shared, "r0", "<u8")))
        own = table[home][0].as_py() if table.num_rows else 0
        return dealt(own, groups, keys[:, 0], doc, keys[:, 1].astype(np.uint32), repeated)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        section = Section(table)
        gone = section.covered(window, joined(found, "r0", "<u8"), joined(found, "r1", "<u4"), joined(found, "r2", "?"))
        texts, removed, end = table["text"].to_pylist(), [], 0
        for row, count in enumerate(section.counts.tolist()):
            start, end = end, end + count
            removed.append(int(gone[start:end].sum()))
            if removed[-1]:
                texts[row] = kept_text(section.texts[row], section.starts[start:end], gone[start:end])
        out = table.drop_columns([home])
        return (
            out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            .append_column("n_words", pa.array(section.counts, pa.int64()))
            .append_column("n_removed", pa.array(removed, pa.int64()))
        )

    by = docs.withColumn(home, F.pmod(F.xxhash64("doc_id"), F.lit(sections)).cast("int")).groupBy(home)
    blobs = "grp int, section int, keys binary, c0 binary"
    shared = by.applyInArrow(mark, blobs).groupBy("grp").applyInArrow(shared_marks, "section int, r0 binary")
    passages = by.cogroup(shared.groupBy("section")).applyInArrow(name_passages, blobs + ", c1 binary, c2 binary")
    first = passages.groupBy("grp").applyInArrow(earliest, "section int, r0 binary, r1 binary, r2 binary")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return by.cogroup(first.groupBy("section")).applyInArrow(cut, schema)


def kept_text(text: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """A text without the words marked as gone and the white space after them."""
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    bounds = np.r_[starts, len(text)][turns].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)], strict=True)).decode()
