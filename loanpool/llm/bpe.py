"""Byte-pair encoding and decoding of texts with a published byte-level vocabulary.

A text is split into words, each word is encoded on its own, and the ids are
joined. A short word is held as one array of part boundaries and one of the merge
ranks between neighbouring parts: the lowest rank is looked up, the boundary it
stands for is deleted, and the two neighbouring ranks are refreshed, until no
merge applies. Words repeat a lot, so each task keeps the ids of recent ones.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanpool.llm.batches import SLICE_ROWS, map_slices

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NO_MERGE = 1 << 62
SHORT_WORD_BYTES = 128
CACHED_WORDS = 300_000


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def letters_of_bytes() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes like the vocabulary's own library, special tokens included.

    ``encode("")`` is the empty list. Ids outside the vocabulary raise ``KeyError``.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte_of = {letter: b for b, letter in enumerate(letters_of_bytes())}
        as_bytes = lambda token: bytes(map(byte_of.__getitem__, token))
        self.id_of = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        self.ranks = {tuple(map(as_bytes, pair)): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.byte_ranks = [self.ranks.get((bytes([a]), bytes([b])), NO_MERGE) for a in range(256) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.tokens = pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.binary())
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.library_words = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.words = _KnownWords(self)

    def encode(self, text: str) -> list[int]:
        if self.special_pattern and self.special_pattern.search(text):
            return list(chain.from_iterable(
                [self.special[part]] if part in self.special else self._encode_plain(part)
                for part in self.special_pattern.split(text)))
        return self._encode_plain(text)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> pa.StringArray:
        """Each list of ids decoded, with one lookup for the tokens of all lists; a null list gives an empty text."""
        ends = lists.offsets.to_numpy()
        try:
            tokens = pa.ListArray.from_arrays(
                pa.array(ends - ends[0]), self.tokens.take(lists.values[ends[0]:ends[-1]]))
            texts = pc.if_else(lists.is_valid(), pc.binary_join(tokens, b""), b"")
            if not texts.null_count:
                return texts.cast(pa.string())
        except (pa.ArrowInvalid, pa.ArrowIndexError):
            pass
        # Some list ends within a character or holds an unknown id.
        return pa.array([self.decode(ids or []) for ids in lists.to_pylist()], pa.string())

    def _encode_plain(self, text: str) -> list[int]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        try:
            return list(chain.from_iterable(map(self.words.__getitem__, WORD.findall(text))))
        except UnsettledCharacter:
            words = (text[start:end] for _, (start, end) in self.library_words(text))
            return list(chain.from_iterable(self.encode_word(w.encode()) for w in words))

    def encode_word(self, word: bytes) -> list[int]:
        bounds = self._merge(word) if len(word) <= SHORT_WORD_BYTES else self._merge_long(word)
        return [self.id_of[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _rank(self, word: bytes, start: int, middle: int, end: int) -> int:
        return self.ranks.get((word[start:middle], word[middle:end]), NO_MERGE)

    def _merge(self, word: bytes) -> list[int]:
        """Boundaries of the final parts of a short word."""
        rank, of_bytes = self.ranks.get, self.byte_ranks
        bounds = list(range(len(word) + 1))
        ranks = [of_bytes[a << 8 | b] for a, b in zip(word, word[1:])]  # ranks[i]: removing bounds[i + 1]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            del bounds[i + 1], ranks[i]
            start, end = bounds[i], bounds[i + 1]
            merged = word[start:end]
            if i > 0:
                ranks[i - 1] = rank((word[bounds[i - 1]:start], merged), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((merged, word[end:bounds[i + 2]]), NO_MERGE)
        return bounds

    def _merge_long(self, word: bytes) -> list[int]:
        """The same boundaries for a long word, with a heap: a repeated scan would take quadratic time."""
        before, after = list(range(-1, len(word))), list(range(1, len(word) + 2))
        alive = [True] * (len(word) + 1)
        heap = [(self._rank(word, i - 1, i, i + 1), i, i - 1, i + 1) for i in range(1, len(word))]
        heap = [entry for entry in heap if entry[0] < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            _, at, start, end = heapq.heappop(heap)
            if not alive[at] or before[at] != start or after[at] != end:
                continue
            alive[at] = False
            after[start], before[end] = end, start
            for i in (start, end):
                if 0 < i < len(word) and (rank := self._rank(word, before[i], i, after[i])) < NO_MERGE:
                    heapq.heappush(heap, (rank, i, before[i], after[i]))
        return [i for i, kept in enumerate(alive) if kept]


class UnsettledCharacter(ValueError):
    """A word holds a character whose class depends on the Unicode version."""


class _KnownWords(dict):
    """Ids by word; a word not seen yet is encoded on first use."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> list[int]:
        # Characters newer than the interpreter's tables are unprintable to it, and
        # libraries may class them differently; the vocabulary's own splitter decides.
        if not word.isascii() and not word.strip().isprintable():
            raise UnsettledCharacter(word)
        ids = self.encoder.encode_word(word.encode())
        if len(word) <= SHORT_WORD_BYTES:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> BytePairEncoder:
    return BytePairEncoder(vocabulary)


def encode_texts(frame: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text. A null or empty text has no ids.

    ``vocabulary`` is the content of a byte-level vocabulary file. Repeated rows
    and null keys come back as they are; other columns are not carried.
    """
    shared = frame.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(rows: dict[str, list]) -> dict[str, list]:
        encoder = encoder_for(shared.value)
        return {"key": rows["key"], "ids": [np.array(encoder.encode(t or ""), dtype=np.int32) for t in rows["text"]]}

    key_type = frame.schema[key].dataType.simpleString()
    rows = frame.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_slices(rows, encode, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(frame: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``frame`` with the text of its ``ids`` as a column ``into``; null ids become an empty text."""
    shared = frame.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decoder = encoder_for(shared.value)
        return pa.concat_arrays([decoder.decode_all(column[i:i + SLICE_ROWS]) for i in range(0, len(column) or 1, SLICE_ROWS)])

    return frame.withColumn(into, decode(F.col(ids)))
