"""Packing documents into training sequences of balanced attention cost.

A sequence of n tokens costs a linear part for its feed-forward layers and, for every document
piece in it, a quadratic part for attention. Pieces are placed in order of descending length, each
into the cheapest sequence that still has room for it. A piece that fits nowhere is cut to fill the
largest gap, so sequences end up full: padding is left to none but the lengths of a power of two
that hold the last tokens of a batch.

Documents are packed where they are read, in batches of a bounded number of tokens. Nothing is
shuffled, and a lost task is repeated on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from legworks.llm.bpe import text_encoder

#: Tokens packed at a time; a batch leaves at most one sequence of each power of two.
BATCH_TOKENS = 4_000_000
SCHEMA = pa.schema([(n, pa.int64()) for n in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens",
)])


def balanced(lengths: list[int], size: int, linear: float = 1.0, quadratic: float = 1 / 4096) -> Iterator[tuple[int, ...]]:
    """Place documents of the given lengths into sequences of ``size`` tokens, a power of two.

    Yields (document, start, length, sequence, offset, sequence length) per piece.
    """
    total = sum(lengths)
    room = [size] * (total // size) + [1 << b for b in reversed(range(size.bit_length())) if (total % size) >> b & 1]
    full = list(room)
    gaps: list[list[int]] = [[] for _ in range(size + 1)]  # sequences without room for the present length, by room
    pieces: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by length
    for sequence, free in enumerate(room):
        gaps[free].append(sequence)
    for document, length in enumerate(lengths):
        pieces[size] += ((document, start) for start in range(0, length - size + 1, size))
        if rest := length % size:
            pieces[rest].append((document, length - rest))
    costs = [0.0] * len(room)
    open_: list[tuple[float, int]] = []  # sequences with room for the present length, the cheapest first
    for length in range(size, 0, -1):
        for sequence in gaps[length]:
            heappush(open_, (costs[sequence], sequence))
        gaps[length] = []
        for document, start in pieces[length]:
            if open_:
                _, sequence = heappop(open_)
                taken = length
            else:
                taken = next(free for free in range(length - 1, 0, -1) if gaps[free])
                sequence = gaps[taken].pop()
                pieces[length - taken].append((document, start + taken))
            yield document, start, taken, sequence, full[sequence] - room[sequence], full[sequence]
            room[sequence] -= taken
            costs[sequence] += linear * taken + quadratic * taken * taken
            if room[sequence] >= length:
                heappush(open_, (costs[sequence], sequence))
            elif room[sequence]:
                gaps[room[sequence]].append(sequence)


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = 2048, end_id: int = 1,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences; one row per piece.

    A row says which tokens of which document (``start``, ``length``, of ``doc_tokens``) stand where
    in which sequence (``sequence_id``, ``offset``, of ``sequence_tokens``), with the CRC-32 of their
    ids. A null text counts as empty and holds only ``end_id``. Repeated rows are packed as often as
    they occur. Only the columns doc_id and text are read; ``tokenizer_file`` defaults to
    word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = text_encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        names: list[int | None] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequences
            rows = [
                (names[d], start, n, zlib.crc32(memoryview(ids[d])[4 * start:4 * (start + n)]), len(ids[d]) // 4, sequences + s, offset, of)
                for d, start, n, s, offset, of in balanced([len(x) // 4 for x in ids], sequence_tokens)
            ]
            sequences = max(r[5] for r in rows) + 1
            ids.clear()
            names.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=SCHEMA)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(encoder.encode(text.as_py()) + end)
                names.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= batch_tokens:
                    yield packed()
                    held = 0
        if ids:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, ", ".join(f"{n} bigint" for n in SCHEMA.names))
