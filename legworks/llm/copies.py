"""Documents with exactly the same words and punctuation, found by Grace hash deduplication.

Texts are compared whole, not by a digest. Copies within a batch of rows are joined first, so that a text
that fills much of the corpus is sent only once per batch. The rest is partitioned by a hash of the
text until each part's different texts fit in a hash table of limited size. Spark's shuffle files are the
partitions. Texts that find a part's table full are written out and partitioned anew by another hash, so
memory stays bounded however texts are distributed, and a lost executor costs only its own parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legworks.llm.graph import stored

SPACES = r"[\x20\x09-\x0D]+"


def joined_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the first row of its batch that has the same text; only that one keeps the text."""
    for batch in batches:
        codes = batch["content"].dictionary_encode().indices.to_numpy()
        order = first_to_last(batch["doc_id"], batch["row"])
        _, at, copies = np.unique(codes[order], return_index=True, return_counts=True)
        first = order[at]
        leads = np.zeros(len(codes), bool)
        leads[first] = True
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], batch["row"].take(pa.array(first[codes])), pa.array(copies[codes]),
             pc.if_else(pa.array(leads), batch["content"], pa.scalar(None, batch["content"].type))],
            ["row", "doc_id", "lead", "copies", "content"],
        )


def first_to_last(ids: pa.Array, rows: pa.Array) -> np.ndarray:
    """Positions by ascending id, nulls last, then by row number."""
    return np.lexsort((rows.to_numpy(), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))


def matched(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join equal texts of one part: each ``lead`` with its group's first row, or with its text if the table was full."""
    slots: dict[bytes, int] = {}  # an open-addressing table that compares whole keys
    held, digests, leads, found = 0, [], [], []
    for batch in batches:
        own = np.full(batch.num_rows, -1)
        for k, content in enumerate(batch["content"].cast(pa.binary())):
            text = content.as_py()
            slot = slots.get(text, -1)
            if slot < 0 and held < table_bytes:
                slot = slots[text] = len(slots)
                held += len(text)
                digests.append(hashlib.sha256(text).hexdigest())
            own[k] = slot
        leads.append(batch.select(["lead", "doc_id", "copies"]).filter(pa.array(own >= 0)))
        found.append(own[own >= 0])
        if (own < 0).any():
            rest = batch.filter(pa.array(own < 0))
            none = pa.nulls(rest.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rest["lead"], rest["doc_id"], rest["copies"], rest["content"], none, none, none.cast(pa.string())], RESULT)
    if not slots:
        return
    table, slot = pa.Table.from_batches(leads).combine_chunks().to_batches()[0], np.concatenate(found)
    order = first_to_last(table["doc_id"], table["lead"])
    _, at = np.unique(slot[order], return_index=True)
    first = pa.array(order[at][slot])
    size = np.zeros(len(slots), np.int64)
    np.add.at(size, slot, table["copies"].to_numpy())
    yield pa.RecordBatch.from_arrays(
        [table["lead"], table["doc_id"].take(first), pa.array(size[slot]), pa.nulls(len(slot), pa.string()), table["lead"].take(first),
         pa.array(size[slot]), pa.array(digests, pa.string()).take(pa.array(slot))], RESULT)


RESULT = ["lead", "doc_id", "copies", "content", "keep_row", "group_size", "text_sha256"]


def mark_copies(docs: DataFrame, part_bytes: int = 32 << 20, table_bytes: int = 128 << 20) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical with every run of ASCII white space replaced by one space;
    a null text counts as empty. Of equal texts the row with the smallest doc_id is ``kept``, and
    keep_id is its doc_id. Null ids come last; of rows that share the smallest id, exactly one is kept.
    group_size counts the rows with that text, text_sha256 is the digest of the text with single spaces.
    An empty table gives no rows. Columns other than doc_id and text are not read.

    A part has about ``part_bytes`` of text, its table holds ``table_bytes`` of different texts.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"))
        .mapInArrow(joined_in_batches, "row long, doc_id long, lead long, copies long, content string"), "texts",
    )
    groups, rest, level = None, rows.where("content is not null").select("lead", "doc_id", "copies", "content"), 0
    while groups is None or not rest.isEmpty():
        parts = 1 + (rest.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // part_bytes
        found = stored(
            rest.repartition(parts, F.xxhash64("content", F.lit(level)))
            .mapInArrow(lambda batches: matched(batches, table_bytes), "lead long, doc_id long, copies long, content string, keep_row long, group_size long, text_sha256 string"),
            "copies",
        )
        complete = found.where("content is null").select("lead", "keep_row", F.col("doc_id").alias("keep_id"), "group_size", "text_sha256")
        groups = complete if groups is None else groups.union(complete)
        rest, level = found.where("content is not null").select("lead", "doc_id", "copies", "content"), level + 1
    return rows.join(groups, "lead").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
