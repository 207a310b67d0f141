"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A fingerprint has a bit set where more than half of the hashes of a document's word shingles have
it set. Documents link when their fingerprints differ in few bits.

Distances to reference fingerprints find the links without comparing all pairs. References come in
families: those of a family differ from a common base only inside one block of bits, so how much
farther than the base they are from a fingerprint depends on that block alone. With one block more
than bits may differ plus one, two linked fingerprints agree on at least two families, and Spark
brings together those that agree on two. Within such a group the distances to scattered references
discard pairs: by the triangle inequality no distance may differ by more than the linked ones do.
The rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from legworks.llm.graph import clusters, components, stored

#: Rows of fingerprints compared in one group of keys, on average.
GROUP_ROWS = 40_000
#: Shingles counted at a time.
SHINGLES_AT_ONCE = 1 << 16
RANDOM = np.random.default_rng(7)
BASE = RANDOM.integers(0, 1 << 63, dtype=np.uint64)
SCATTERED = RANDOM.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + RANDOM.integers(0, 2, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; zero for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        cuts = zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in cuts], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` with the fingerprint of their text, ``bits``, as a signed long in its place."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others.names), pa.array(found.view(np.int64))], [*others.names, "bits"])

    others = docs.drop("text").schema
    return docs.mapInArrow(hashed, StructType([*others.fields, StructField("bits", LongType())]))


def family_keys(bits: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """For every two families, one key per fingerprint made of its distances to their references."""
    to_base = np.bitwise_count(bits ^ BASE).astype(np.int64)
    families = []
    for block in np.array_split(np.arange(64, dtype=np.uint64), max_bits + 2):
        key = np.zeros(len(bits), np.uint64)
        for bit in block:
            farther = np.bitwise_count(bits ^ (BASE ^ (np.uint64(1) << bit))) > to_base
            key = key << np.uint64(1) | farther.astype(np.uint64)
        families.append((key, len(block)))
    for number, ((a, _), (b, width)) in enumerate(combinations(families, 2)):
        yield (a << np.uint64(width) | b) * np.uint64(1 << 10) + np.uint64(number)


def near_fingerprints(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has one row (node, bits) per different fingerprint. Each group of linked ones comes
    out as edges to one of its members, not as all its pairs.
    """
    groups = max(1, nodes.count() * (max_bits + 2) * (max_bits + 1) // 2 // GROUP_ROWS)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            for key in family_keys(bits, max_bits):
                group = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), pa.array(key.view(np.int64)), batch["node"], batch["bits"]],
                    ["grp", "key", "node", "bits"],
                )

    def linked(table: pa.Table) -> pa.Table:
        key, node, bits = (table[c].to_numpy() for c in ("key", "node", "bits"))
        order = np.lexsort((node, key))
        key, node, bits = key[order], node[order], bits[order].view(np.uint64)
        bounds = np.flatnonzero(np.diff(key, prepend=key[0] - 1, append=key[-1] - 1))
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start > 1:
                own = bits[start:end]
                table_ = np.bitwise_count(own[:, None] ^ SCATTERED).astype(np.int8)

                def near(i: int, others: np.ndarray, own=own, table_=table_) -> np.ndarray:
                    hit = np.abs(table_[others] - table_[i]).max(1) <= max_bits
                    hit[hit] = np.bitwise_count(own[others[hit]] ^ own[i]) <= max_bits
                    return hit

                labels = clusters(end - start, near)
                member = np.flatnonzero(labels != np.arange(end - start))
                a.append(node[start + member])
                b.append(node[start + labels[member]])
        return pa.table({"a": np.concatenate([*a, np.empty(0, np.int64)]), "b": np.concatenate([*b, np.empty(0, np.int64)])})

    return nodes.mapInArrow(keyed, "grp int, key bigint, node bigint, bits bigint").groupBy("grp").applyInArrow(linked, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Documents
    link when their fingerprints differ in at most ``max_bits`` bits; component_id is the smallest
    doc_id reachable over links, or null where no reachable document has an id. Null, empty and blank
    texts have fingerprint zero and link like any other. Links are between texts: rows that share a doc_id
    link only if their texts do. An empty table gives no rows. Columns other than doc_id and text are not read.
    """
    hashed = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    nodes = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), "nodes")
    found = components(near_fingerprints(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    grouped = nodes.join(found, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    roots = grouped.join(smallest, "component").select("bits", "component_id")
    return hashed.join(roots, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every group of near duplicates, with the columns of ``docs``.

    Documents link as in ``near_duplicate_groups``, whether or not they have a doc_id and however many
    rows share it. The row with the smallest doc_id stays; one without comes last.
    """
    # Ids may be null or repeated, so rows are told apart by a number that is written with them.
    rows = stored(
        fingerprints(docs.select(F.struct("*").alias("doc"), "text"), shingle_words)
        .withColumns({"row": F.monotonically_increasing_id(), "digest": F.xxhash64("doc.text")}), "fingerprints",
    )
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "digest", "row")
    nodes = stored(rows.groupBy("bits").agg(F.min(order).alias("first")), "nodes")
    found = components(near_fingerprints(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    chosen = (
        nodes.join(found, F.col("bits") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "bits").alias("component")).agg(F.min("first").alias("first"))
    )
    return rows.join(chosen.select("first.row"), "row", "left_semi").select("doc.*")
