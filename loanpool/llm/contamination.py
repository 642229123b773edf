"""Find passages of benchmark questions and answers inside documents.

Every run of ten words of a benchmark item becomes a pattern of one Aho-Corasick
automaton, which reads each document's normalised words once and reports all
patterns it passes. Hits are mapped back to the words and characters of the
original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loanpool.session import shared_folder

WINDOW_WORDS = 10

# Letters and digits, and everything beyond ASCII, belong to words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Bytes of benchmark text in one automaton, which takes some hundred times as much
# memory in each task. A larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 400_000

FOUND = ("struct<n_words:long,n_hit:long,items:array<string>,"
         "spans:array<struct<first_word:int,end_word:int,start:int,end:int>>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; only A-Z are folded."""
    return (text or "").encode().translate(FOLD).split()


def _pattern(words: list[bytes]) -> str:
    # One character a byte: the automaton need not know that the bytes are UTF-8.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


@lru_cache(maxsize=1)
def automaton_for(items: tuple[tuple[str | None, str], ...], window_words: int) -> ahocorasick.Automaton:
    """Patterns of all windows; each carries its number of words and the items that hold it."""
    holders = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            holders[tuple(words[i:i + window_words])].add(item)
    automaton = ahocorasick.Automaton()
    for words, held in holders.items():
        automaton.add_word(_pattern(words), (len(words), frozenset(held)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton, known: dict | None = None) -> dict:
    """Words and characters of ``text`` inside any pattern, and the items; ``known`` is an earlier scan to add to."""
    words = words_of(text)
    found = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    hits = list(automaton.iter(_pattern(words))) if words and len(automaton) else []
    if not hits:
        return known or found
    ends = np.cumsum([len(w) + 1 for w in words])  # the blank after each word, counted from the first blank
    hit = np.zeros(len(words) + 2, dtype=bool)  # word i is at i + 1, so that every span has both edges
    items = set(known["items"]) if known else set()
    for span in known["spans"] if known else ():
        hit[span["first_word"] + 1:span["end_word"] + 1] = True
    for at, (n, held) in hits:
        last = int(np.searchsorted(ends, at))
        hit[last - n + 2:last + 2] = True
        items |= held - {None}
    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
    places = [m.span() for m in WORD.finditer(text)]
    found["spans"] = [{"first_word": a, "end_word": b, "start": places[a][0], "end": places[b - 1][1]}
                      for a, b in zip(edges[::2], edges[1::2])]
    found["n_hit"] = sum(s["end_word"] - s["first_word"] for s in found["spans"])
    found["items"] = sorted(items)
    return found


def with_contamination(docs: DataFrame, benchmark: DataFrame, into: str = "found",
                       window_words: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a struct ``into``: words, words hit, the benchmark items found and the spans hit.

    Spans count words from 0 and characters (code points) of the original text, and
    end before ``end_word`` and ``end``. A benchmark item of fewer words than a
    window is one pattern, one without words is never found, and items without an id
    hit words but are not listed. Null texts have no words; repeated rows are each
    scanned. The benchmark is read in parts of bounded size: one part is the rule,
    and each further part costs another pass over the documents.
    """
    for part, items in enumerate(_parts(benchmark, automaton_bytes)):
        if part:
            shared_folder(docs.sparkSession)
            docs = docs.checkpoint()  # the passes would otherwise run side by side, each with its automaton
        known = F.col(into) if part else F.lit(None).cast(FOUND)
        docs = docs.withColumn(into, _scanner(docs, items, window_words)(F.col("text"), known))
    return docs


def _parts(benchmark: DataFrame, part_bytes: int) -> list[tuple]:
    """Benchmark rows in parts of about ``part_bytes`` of text, read to the driver part by part."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // part_bytes) or 1
    part = lambda k: rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).distinct()
    return (tuple(sorted(map(tuple, part(k).collect()), key=str)) for k in range(n))


def _scanner(docs: DataFrame, items: tuple, window_words: int):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    arrow = to_arrow_type(T.DataType.fromDDL(FOUND))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, known: pa.Array) -> pa.Array:
        automaton = automaton_for(shared.value, window_words)
        return pa.array([scan(t.as_py(), automaton, k.as_py()) for t, k in zip(texts, known)], type=arrow)

    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    found = "found"
    while found in docs.columns:
        found += "_"
    return with_contamination(docs, benchmark, into=found).where(F.col(found)["n_hit"] == 0).select(docs.columns)
