"""Document quality from lines that a linear-chain conditional random field labels good or bad.

A line is described by measures of its writing -- capitals, digits, symbols, word lengths, repeated
words -- and by those of the lines next to it. Learned transitions let a run of bad lines pull a
doubtful one along. Forward-backward gives each line the probability of being good, and their mean,
weighted by the lines' lengths, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from legworks.llm.crf import marginals, train

#: Byte classes that are counted in a line.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\v\f"]
#: Bytes of text measured at a time, and lines after which a chain ends.
BYTES_AT_ONCE, CHAIN_LINES = 1 << 21, 256
MEASURES = len(CLASSES) + 6


def measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all lines of some texts: their measures, their bytes, and the number of lines of each text."""
    data = b"\n".join(texts)
    lines = data.split(b"\n")
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes + 1) - sizes - 1
    chars = np.frombuffer(data + b"\n", np.uint8)
    out = np.empty((len(lines), MEASURES))
    for k, members in enumerate(CLASSES):
        table = np.isin(np.arange(256), np.frombuffer(members, np.uint8)).astype(np.int32)
        out[:, k] = np.add.reduceat(table[chars], starts) / np.maximum(sizes, 1)
    words = [x.split() for x in lines]
    count = np.array([len(w) for w in words])
    out[:, -6] = np.log1p(sizes)
    out[:, -5] = [len(set(w)) for w in words] / np.maximum(count, 1)
    out[:, -4] = np.log1p(count)
    out[:, -3] = np.minimum(sizes / np.maximum(count, 1), 40) / 10
    out[:, -2] = out[:, -5] * out[:, -4]
    out[:, -1] = sizes == 0
    return out, sizes, np.array([t.count(b"\n") + 1 for t in texts])


def with_neighbours(lines: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The measures of each line, of the one before and of the one after it in its text, and a constant."""
    before, after = np.roll(lines, 1, 0), np.roll(lines, -1, 0)
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = lines[ends - counts], lines[ends - 1]
    return np.hstack([lines, before, after, np.ones((len(lines), 1))])


def chains(counts: np.ndarray) -> np.ndarray:
    """Chain lengths for texts with these numbers of lines."""
    ends = np.cumsum(counts)
    return np.diff(np.unique(np.concatenate([[0], ends, *(np.arange(e - n, e, CHAIN_LINES) for e, n in zip(ends, counts, strict=True) if n > CHAIN_LINES)])))


@dataclass
class QualityModel:
    """Mean and spread of each measure, weights for bad and good lines, and transitions between them."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out, held, total = [], [], 0
        for row, text in enumerate(texts, 1):
            held.append((text or "").encode())
            total += len(held[-1])
            if total > BYTES_AT_ONCE or row == len(texts):
                lines, sizes, counts = measures(held)
                found = marginals((with_neighbours(lines, counts) - self.mean) / self.spread @ self.weights, chains(counts), self.transitions)[0]
                starts, weight = np.cumsum(counts) - counts, sizes + 1
                out.append(np.add.reduceat(found[:, 1] * weight, starts) / np.add.reduceat(weight, starts))
                held, total = [], 0
        return np.clip(np.concatenate(out), 0, 1) if out else np.empty(0)


def learn_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 2000, longest: int = 20_000, steps: int = 120
) -> QualityModel:
    """Fit a model on about ``sample`` of the ``usable`` documents that ``labels`` marks good (1) or bad (0).

    ``labels`` has doc_id and quality; rows with a null in either teach nothing. Which documents are
    taken depends on their id's hash; those over ``longest`` characters are left out of the sample.
    Unless documents of both kinds are found, the model is neutral and scores every text 0.5.
    """
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id"), F.col("quality")).where(usable)
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    width = 3 * MEASURES + 1
    neutral = QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 2)), np.zeros((2, 2)))
    if len(counts) < 2:
        return neutral
    share = int(min(1.0, sample / sum(counts.values())) * (1 << 30))
    taken = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).limit(2 * sample)
    rows = docs.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(taken), "doc_id").limit(4 * sample).collect()
    if len({r["quality"] for r in rows}) < 2:
        return neutral
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["text"]))
    lines, _, counts = measures([r["text"].encode() for r in rows])
    features = with_neighbours(lines, counts)
    mean, spread = features.mean(0), features.std(0) + 1e-3
    mean[-1], spread[-1] = 0, 1
    features = (features - mean) / spread
    gold = np.repeat([r["quality"] for r in rows], counts)
    weights = np.zeros((features.shape[1], 2))
    transitions = train([weights], lambda: features @ weights, lambda g: [features.T @ g], gold, chains(counts), 2, steps, 0.3)
    return QualityModel(mean, spread, weights, transitions)


def score_quality(docs: DataFrame, model: QualityModel, good: float = 0.7) -> DataFrame:
    """The columns of ``docs`` with score, from 0 to 1, and predicted: 1 where score reaches ``good``, else 0.

    Null and empty texts count as one empty line. Columns of ``docs`` with these names are replaced.
    Only the text decides.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["text"].to_pylist())
            found = [pa.array(scores), pa.array((scores >= good).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "score", "predicted"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return docs.mapInArrow(score, schema)
