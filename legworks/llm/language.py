"""Language identification, word by word, for texts that may switch language.

A linear-chain conditional random field labels every word. A word is scored by its spelling: the
word itself, its first and last letters and the letter triples in it. Learned transitions say how
readily one language follows another, and forward-backward gives each word the probability of each
language in its context. A document's language is the one with the largest share of its words.

The model learns from documents of known language, cut into pieces that are strung together at
random so that it sees languages change.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from legworks.llm.crf import marginals, train

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
FEATURES = 1 << 16
#: Words after which a chain ends, also inside a longer text.
CHAIN_WORDS = 256
#: Words scored at a time, which bounds a worker's memory, and words that it remembers the scores of.
WORDS_AT_ONCE, REMEMBERED = 100_000, 250_000
UNDETERMINED = "und"


def spelling(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words in one array, and where each word's features start."""
    found, starts = [], []
    for word in words:
        starts.append(len(found))
        edged = f"^{word}$".encode()
        found += [crc32(edged), crc32(edged[:3], 1), crc32(edged[:4], 1), crc32(edged[-3:], 2), crc32(edged[-4:], 2)]
        found += [crc32(edged[k:k + 3], 3) for k in range(len(edged) - 2)]
    return np.array(found, np.int64) % FEATURES, np.array(starts, np.int64)


@dataclass
class LanguageModel:
    """Learned languages, the weight of each feature for each, and transitions between them."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def label(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Probability of each language for each word of texts with the given numbers of words."""
        if len(self.known) > REMEMBERED:
            self.__post_init__()
        if new := list(set(words) - self.known.keys()):
            features, starts = spelling(new)
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[features], starts)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        ids = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        cuts = np.unique(np.concatenate([ends, *(np.arange(e - n, e, CHAIN_WORDS) for e, n in zip(ends, lengths, strict=True))]))
        return marginals(self.scores[ids], np.diff(cuts), self.transitions)[0]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Each language's share of the words of each text; zeros for a text without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return out
        held: list[list[str]] = []
        total = first = 0
        for row, text in enumerate(texts, 1):
            held.append(WORD.findall(text.lower()) if text else [])
            total += len(held[-1])
            if total and (row == len(texts) or total > WORDS_AT_ONCE):
                lengths = np.array([len(h) for h in held])
                full = np.flatnonzero(lengths)
                found = self.label([w for h in held for w in h], lengths[full])
                starts = np.cumsum(lengths[full]) - lengths[full]
                out[first + full] = np.add.reduceat(found, starts) / lengths[full, None]
                held, total, first = [], 0, row
        return out


def learn_languages(
    docs: DataFrame, usable: Column, per_language: int = 150, pieces_per_text: int = 10, piece_words: int = 20, steps: int = 25, seed: int = 5
) -> LanguageModel:
    """Fit a model on up to ``per_language`` different texts of each non-null ``lang`` of the ``usable`` documents.

    Which texts are taken depends on a hash of the text alone, however often each is repeated. Of every one,
    up to ``pieces_per_text`` pieces of ``piece_words`` words are learned from, spread over the whole text.
    Without any known language the model knows none, and every text is undetermined.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("digest"))
    # A share of the digests leaves a few hundred texts of each language to rank, however large it is.
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("digest").alias("texts")).collect()
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, 4 * per_language / max(1, r["texts"])))])
    few = labelled.select("lang", "digest").where(F.pmod("digest", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    chosen = few.withColumn("place", place).where(F.col("place") <= per_language).drop("place")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, digest, text in zip(*(batch[c].to_pylist() for c in ("lang", "digest", "text")), strict=True):
                words = WORD.findall(text.lower())
                starts = range(0, len(words), max(piece_words, -(-len(words) // pieces_per_text)))
                found.append({"lang": lang, "digest": digest, "pieces": [words[k:k + piece_words] for k in starts]})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"lang": pa.string(), "digest": pa.int64(), "pieces": pa.list_(pa.list_(pa.string()))}))

    # The sample has a bounded number of short pieces, whatever the corpus.
    texts = labelled.join(F.broadcast(chosen), ["lang", "digest"]).groupBy("lang", "digest").agg(F.first("text").alias("text"))
    sample = sorted(texts.mapInArrow(cut, "lang string, digest long, pieces array<array<string>>").collect())
    pieces = [(r["lang"], piece) for r in sample for piece in r["pieces"]]
    languages = sorted({lang for lang, _ in pieces})
    pieces = [pieces[k] for k in np.random.default_rng(seed).permutation(len(pieces))]
    words = [w for _, p in pieces for w in p]
    labels = np.repeat([languages.index(k) for k, _ in pieces], [len(p) for _, p in pieces])
    distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids = np.array([distinct[w] for w in words])
    features, starts = spelling(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(starts, append=len(features)))
    weights = np.zeros((FEATURES, len(languages)))

    def spread(gradient: np.ndarray) -> list[np.ndarray]:
        by_word = np.stack([np.bincount(ids, g, len(distinct)) for g in gradient.T], 1)
        return [np.stack([np.bincount(features, g, FEATURES) for g in by_word[owner].T], 1)]

    chains = np.diff(np.r_[np.arange(0, len(words), 60), len(words)])
    transitions = train([weights], lambda: np.add.reduceat(weights[features], starts)[ids], spread, labels, chains, len(languages), steps, 0.5)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``docs`` with lang_pred, score, and mix: each language's share of the words.

    score is the share of lang_pred. A text that is null or has no letter gets ``und``, score 0 and a
    null mix. Columns of ``docs`` with these names are replaced. Only the text decides.
    """
    docs = docs.drop("lang_pred", "score", "mix")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            shares = model.shares(batch["text"].to_pylist())
            known = shares.any(1)
            shares = shares if model.languages else np.zeros((len(known), 1))
            best = shares.argmax(1)
            mix = [dict(zip(model.languages, s, strict=True)) if k else None for s, k in zip(shares.round(4).tolist(), known, strict=True)]
            found = [
                pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string()),
                pa.array(np.clip(shares.max(1), 0, 1)),
                pa.array(mix, pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "lang_pred", "score", "mix"])

    found = [("lang_pred", StringType()), ("score", DoubleType()), ("mix", MapType(StringType(), DoubleType()))]
    schema = StructType([*docs.schema.fields, *(StructField(*f) for f in found)])
    return docs.mapInArrow(label, schema)
