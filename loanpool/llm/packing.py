"""Pack a tokenised corpus into training sequences of several lengths, without padding.

Documents are routed by length to the tier of the shortest window that holds them.
Windows are then filled from the longest tier down: a window opens with a document
of its own tier, and the gap takes the longest documents of shorter tiers that fit,
the last one cut where none does. So most documents stay whole, short documents
aren't trained in long windows, and every window is full. The windows of a tier are
dealt to step groups of about equal attention cost, as a training step lasts as
long as its dearest sequence.

Each task packs the documents that it reads: nothing is shuffled, and what a task
holds is bounded by :data:`BUFFER_TOKENS` and its longest text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loanpool.llm.bpe import letters_of_bytes

VOCABULARY = "word_bpe_49k.json"

# Context sizes, longest first. What a task has left in the end goes to ever smaller powers of two.
WINDOWS = (2048, 1024, 512, 256)
# Tokens that one training step takes, whatever the length of its sequences.
STEP_TOKENS = 1 << 17
BUFFER_TOKENS = 1 << 21
CACHED_WORDS = 300_000
LONG_WORD = 64
ID_BYTES = 4

PACKED = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, window int, step_id long, ids binary"

# Document, ids before the piece, ids of the document, the piece's own ids.
Piece = tuple[int | None, int, int, bytes]


class WordIds(dict):
    """The packed ids of whole texts, as the tokenizers library gives them.

    For vocabularies that split texts at white space and drop it, the ids of a text
    are those of its words in turn. Others are asked for whole texts. Words in Latin
    letters are merged by tiktoken, a whole text at once: a blank stands for the
    vocabulary's mark of a word's end. The dict keeps the ids of other words.
    """

    # The only characters at which Python splits a text and the library doesn't.
    NOT_SPACE = "\x1c\x1d\x1e\x1f"
    # Up to here, letters have one normal form and are lower-cased one by one.
    LAST_LATIN = "\u024f"
    OTHER = re.compile(rf"[^\0-{LAST_LATIN}]")
    OTHER_WORD = re.compile(rf"(?<!\S)(\S*{OTHER.pattern}\S*)")

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(vocabulary)
        word_end = settings["model"].get("end_of_word_suffix")
        self.by_word = bool(word_end) and self._ask("a \n b") == self._ask("a") + self._ask("b")
        if self.by_word:
            self.whole = [*self.NOT_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
            byte = {letter: bytes([i]) for i, letter in enumerate(letters_of_bytes())}
            spelt = lambda token: b"".join(map(byte.__getitem__, token))
            ranks = {spelt(token.removesuffix(word_end)) + (b" " if token.endswith(word_end) else b""): i
                     for token, i in settings["model"]["vocab"].items()}
            # tiktoken looks for special tokens at every character unless there is one; no text that it gets holds this one.
            self.merges = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks,
                                            special_tokens={self.NOT_SPACE[0]: max(ranks.values()) + 1})

    def _ask(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _merge(self, text: str) -> bytes:
        """Ids of a text in Latin letters."""
        apart = MARK.sub(r" \g<0> ", text.lower()) + " "
        return self.merges.encode_to_numpy(apart, disallowed_special=()).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ask(word)
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.whole):
            return self._ask(text)
        if not self.OTHER.search(text):
            return self._merge(text)
        parts = self.OTHER_WORD.split(text)  # every second one is such a word
        return b"".join([self[part] if i % 2 else self._merge(part) for i, part in enumerate(parts) if part and part != " "])


def _mark_pattern(last_latin: str) -> re.Pattern:
    """What the vocabulary splits from the letters around it: a short form as in "it's", a digit, or a run of other marks.

    White space other than a blank is found too. Texts are lower-cased before.
    """
    letters = {c for i in range(ord(last_latin) + 1) for c in chr(i).lower() if unicodedata.category(c)[0] == "L"}
    digits = {c for c in map(chr, range(ord(last_latin) + 1)) if unicodedata.category(c)[0] == "N"}
    letter, digit = "".join(sorted(letters)), "".join(sorted(digits))
    return re.compile(rf"[^ {letter}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[^\s{digit}])[^\s{digit}{letter}]*)?")


MARK = _mark_pattern(WordIds.LAST_LATIN)


class Shelf:
    """Pieces by length, with a bit set of the lengths there are, so that the best fit is found in one step."""

    def __init__(self):
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = self.tokens = 0

    def put(self, piece: Piece) -> None:
        length = len(piece[3]) // ID_BYTES
        self.pieces[length].append(piece)
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def longest(self, at_most: int) -> int:
        """The greatest length up to ``at_most``, 0 if there is none."""
        return max((self.lengths & ((2 << at_most) - 1)).bit_length() - 1, 0)

    def shortest(self) -> int:
        return (self.lengths & -self.lengths).bit_length() - 1

    def fill(self, window: int) -> list[Piece]:
        """Take pieces of ``window`` tokens in all off the shelf, which must hold as many."""
        filled, gap = [], window
        while gap:
            length = self.longest(gap) or self.shortest()
            piece = self.take(length)
            if length > gap:
                doc_id, start, doc_tokens, ids = piece
                piece = (doc_id, start, doc_tokens, ids[:gap * ID_BYTES])
                self.put((doc_id, start + gap, doc_tokens, ids[gap * ID_BYTES:]))
                length = gap
            filled.append(piece)
            gap -= length
        return filled


def full_windows(shelf: Shelf, windows: Sequence[int], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Fill windows tier by tier; unless this is the ``last`` call, what fills none stays on the shelf."""
    for window, shorter in zip(windows, [*windows[1:], 0]):
        while shelf.tokens >= window and shelf.longest(window) > shorter:
            yield window, shelf.fill(window)
    while last and shelf.tokens:
        window = min(windows[0], 1 << shelf.tokens.bit_length() - 1)
        yield window, shelf.fill(window)


def step_groups(costs: Sequence[int], per_step: int) -> list[int]:
    """Deal sequences to groups of at most ``per_step`` and about equal total cost, the dearest first and back and forth."""
    groups = -(-len(costs) // per_step)
    out = [0] * len(costs)
    for place, i in enumerate(sorted(range(len(costs)), key=costs.__getitem__, reverse=True)):
        turn, at = divmod(place, groups)
        out[i] = groups - 1 - at if turn % 2 else at
    return out


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def packed_sequences(docs: DataFrame, vocabulary: str, end_id: int, windows: Sequence[int] = WINDOWS,
                     step_tokens: int = STEP_TOKENS) -> DataFrame:
    """The ids of every whole text and ``end_id``, cut into pieces that fill sequences of ``windows`` tokens.

    One row per piece: its place in the document (``start`` of ``doc_tokens``) and in
    its sequence (``offset`` of ``window``), and its ids as packed little-endian
    unsigned 32-bit integers. The sequences of a ``step_id`` have one length and make
    up a training step. Null texts count as empty, rows with a null or repeated id
    are documents of their own, and columns besides ``doc_id`` and ``text`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    windows, end = tuple(windows), np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shelf = _word_ids(shared.value).encode, Shelf()
        top = windows[0] * ID_BYTES
        sequences = steps = TaskContext.get().partitionId() << 40
        whole: list[tuple[int, list[Piece]]] = []  # windows filled by one document alone
        waiting = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps
            by_window = defaultdict(list)
            for window, pieces in [*whole, *full_windows(shelf, windows, last)]:
                by_window[window].append(pieces)
            whole.clear()
            for window, filled in by_window.items():
                costs = [sum(len(piece[3]) ** 2 for piece in pieces) for pieces in filled]
                groups = step_groups(costs, max(step_tokens // window, 1))
                rows = []
                for pieces, group in zip(filled, groups):
                    offset = 0
                    for doc_id, start, doc_tokens, ids in pieces:
                        rows.append((doc_id, start, doc_tokens, sequences, offset, window, steps + group, ids))
                        offset += len(ids) // ID_BYTES
                    sequences += 1
                steps += max(groups) + 1
                yield from _batches(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, ids = doc_id.as_py(), encode(text.as_py() or "") + end
                doc_tokens, rest = len(ids) // ID_BYTES, len(ids) // top * top
                whole += [(windows[0], [(doc_id, at // ID_BYTES, doc_tokens, ids[at:at + top])]) for at in range(0, rest, top)]
                if rest < len(ids):
                    shelf.put((doc_id, rest // ID_BYTES, doc_tokens, ids[rest:]))
                waiting += doc_tokens
                if waiting >= BUFFER_TOKENS:
                    yield from flush(last=False)
                    waiting = shelf.tokens
        yield from flush(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def _batches(rows: list[tuple], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in PACKED.split(", ")]
    for at in range(0, len(rows), size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + size]), types)], names=names)
