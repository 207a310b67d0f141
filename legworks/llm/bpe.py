"""Exact byte-pair encoding of whole documents by dynamic programming over word prefixes.

Byte-pair encoding gives every prefix of a word exactly one last token. So a word can be encoded
from left to right: an automaton names the vocabulary tokens that end at each character, and the
one that may follow the last token of the prefix before it is the last token there. Two tokens may
follow each other if merging their joined characters gives back the same two. Following the last
tokens back from the end of the word yields its ids, the same ones that the merge rules give.

The tokenizer file is one of the ``tokenizers`` library: a BPE model over byte characters with an
end-of-word suffix. The library's own normaliser and splitter cut a text into words. Words repeat,
so every worker keeps the encodings of those it met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words and word parts a Python worker remembers, at about 200 bytes each.
REMEMBERED = 600_000
# Words longer than this many characters are encoded anew each time.
LONGEST_REMEMBERED = 64
# Stands for the end-of-word suffix inside the automaton; no byte character equals it.
END = "\x00"
# Texts of these characters are in normal form already; others go through the library's normaliser.
LOWER_LETTERS, PLAIN = "a-zß-öø-ÿ", re.compile("[ -~\\t\\n\\rÀ-ÖØ-öø-ÿ]*")


class Remembered(dict):
    """A dict that computes missing values and stores them until it is full."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str | int):
        value = self.compute(key)
        if len(self) < self.limit and (isinstance(key, int) or len(key) <= LONGEST_REMEMBERED):
            self[key] = value
        return value


class State(dict):
    """A state of the automaton: the longest end of what was read that begins a token; gives the next state by character."""

    __slots__ = ("encoder", "text", "tokens")

    def __init__(self, encoder: PrefixEncoder, text: str):
        super().__init__()
        self.encoder, self.text, vocabulary = encoder, text, encoder.vocabulary
        #: Id and length of the tokens that end here, the longest first.
        self.tokens = [(vocabulary[text[k:]], len(text) - k) for k in range(len(text)) if text[k:] in vocabulary]

    def __missing__(self, char: str) -> State:
        text = self.text + char
        while text not in self.encoder.prefixes:
            text = text[1:]
        states = self.encoder.states
        self[char] = states[text] = known if (known := states.get(text)) is not None else State(self.encoder, text)
        return self[char]


class PrefixEncoder:
    """Encodes words with one tokenizer file, whose normaliser lower-cases text and drops white space."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{tokenizer_file} does not lower-case text and drop its white space")
        model, library = spec["model"], Tokenizer.from_file(tokenizer_file)
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(m): k for k, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_plain = re.compile(pattern.replace(r"\p{L}", LOWER_LETTERS).replace(r"\p{N}", "0-9")).findall
        self.byte_chars = {ord(c): self.split(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if PLAIN.fullmatch(c)}
        self.vocabulary = {
            t.removesuffix(self.suffix) + END if t.endswith(self.suffix) else t: i for t, i in model["vocab"].items()
        }
        self.prefixes = {t[:k] for t in self.vocabulary for k in range(len(t) + 1)}
        self.states: dict[str, State] = {}
        self.start = State(self, "")
        self.follows = Remembered(self.compatible)
        self.part_ids = Remembered(lambda part: self.packed(self.encode_part(part.translate(self.byte_chars))))
        self.word_ids = Remembered(self.encode_word)

    def merged(self, symbols: list[str]) -> list[str]:
        """The merge rules applied to a short list of symbols, lowest rank first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get((symbols[k], symbols[k + 1]), len(self.ranks)), k) for k in range(len(symbols) - 1))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix):
            body = token.removesuffix(self.suffix)
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def compatible(self, pair: int) -> bool:
        """Whether the token in the low 32 bits can follow the one in the high bits in an encoding."""
        tokens = [self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF]]
        if tuple(tokens) in self.ranks:
            return False
        return self.merged([s for t in tokens for s in self.symbols(t)]) == tokens

    def encode_part(self, part: str) -> list[int]:
        """Ids of one word part, given in byte characters."""
        follows, state = self.follows, self.start
        last, starts = [], []  # per prefix: its last token, and where the prefix before that token ends
        for end, char in enumerate(part + END):
            state = state[char]
            for token, length in state.tokens:
                start = end - length
                if start < 0 or ((before := last[start]) >= 0 and follows[before << 32 | token]):
                    last.append(token)
                    starts.append(start)
                    break
            else:
                last.append(-1)
                starts.append(-1)
        ids, at = [], len(part)
        while at >= 0:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> bytes:
        """Id bytes of a piece of text between spaces, whatever its characters."""
        return b"".join(
            self.packed([self.special[piece]]) if piece in self.special
            else b"".join(self.packed(self.encode_part(part)) for part, _ in self.split(self.normalise(piece)))
            for piece in self.cut_special.split(word) if piece
        )

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text; a null text has none."""
        if not text:
            return b""
        if PLAIN.fullmatch(text) and not ("<" in text and self.cut_special.search(text)):
            return b"".join(map(self.part_ids.__getitem__, self.split_plain(text.lower())))
        return b"".join(map(self.word_ids.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """Tokens joined by single spaces, as a tokenizer without a decoder shows them."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> PrefixEncoder:
    """The encoder that this process keeps for a tokenizer file."""
    return PrefixEncoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and the SHA-256 of its ids and of the decoded text.

    ``tokenizer_file`` is a path that every executor can open. Null and empty texts have no tokens.
    Columns other than doc_id and text are not read. Rows are encoded where they are read.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            sizes, id_hashes, text_hashes = [], [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                sizes.append(len(ids) // 4)
                id_hashes.append(hashlib.sha256(ids).hexdigest())
                text_hashes.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
