import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanpool.llm import bpe, packing
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def words() -> str:
    return bpe.read_vocabulary(bpe.vocabulary_path(name=packing.VOCABULARY))


def check_sequences(rows):
    """Every sequence is full, without gaps, and every group of sequences has one length and at most a step's tokens."""
    sequences, steps = defaultdict(list), defaultdict(dict)
    for row in rows:
        sequences[row["sequence_id"]].append(row)
        steps[row["step_id"]][row["sequence_id"]] = row["window"]
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r["offset"]):
            assert row["offset"] == at and row["ids"]
            at += len(row["ids"]) // 4
        assert at == pieces[0]["window"] and at & at - 1 == 0
    assert all(len(set(step.values())) == 1 and sum(step.values()) <= packing.STEP_TOKENS for step in steps.values())
    return sequences


def test_pieces_make_up_the_librarys_ids(spark, odd_docs, words):
    library = Tokenizer.from_str(words)
    rows = packing.packed_sequences(odd_docs, words, 1).collect()
    check_sequences(rows)
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["start"]):
        found[row["doc_id"]].append(row)
    expected = {i: library.encode(text or "", add_special_tokens=False).ids + [1] for i, text in enumerate([*ODD_TEXTS])}
    expected[None] = library.encode("no id", add_special_tokens=False).ids + [1]
    assert set(found) == set(expected)
    for doc_id, pieces in found.items():
        copies = 2 if doc_id == 3 else 1  # a row that occurs twice is packed twice
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert sorted(ids) == sorted(expected[doc_id] * copies) and {p["doc_tokens"] for p in pieces} == {len(expected[doc_id])}
        if copies == 1:
            assert ids == expected[doc_id]
            assert [p["start"] for p in pieces] == [0, *np.cumsum([len(p["ids"]) // 4 for p in pieces])[:-1].tolist()]


def test_no_documents(no_docs, words):
    assert packing.packed_sequences(no_docs, words, 1).count() == 0


def test_every_character_between_words(words):
    encoder, library = packing.WordIds(words), Tokenizer.from_str(words)
    assert encoder.by_word
    marks = [c for c in map(chr, range(0x3100)) if c.isspace() or unicodedata.category(c)[0] in "CZM"]
    for text in [f"A{c}b {c}'s{c} {c}" for c in marks]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_of_whole_documents(spark, corpus_dir, words):
    encoder, library = packing.WordIds(words), Tokenizer.from_str(words)
    for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("text").collect():
        assert np.frombuffer(encoder.encode(row["text"]), "<u4").tolist() == library.encode(row["text"], add_special_tokens=False).ids
    every = [f"{chr(c)}{chr(c)}x x{chr(c)}" for c in range(33, 0x600)]
    for text in [*every, "A<|endoftext|>b", "\0 a\0b", "İstanbul ΣΑΣ ǅ"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_vocabulary_that_keeps_white_space(vocabulary):
    encoder, library = packing.WordIds(vocabulary), Tokenizer.from_str(vocabulary)
    assert not encoder.by_word
    assert np.frombuffer(encoder.encode("two  words\n"), "<u4").tolist() == library.encode("two  words\n").ids


def test_short_documents_stay_whole_and_out_of_long_windows(spark, words):
    """Half of the documents fit the shortest window, half need the longest one."""
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.when(F.col("id") % 2 == 0, 100 + F.col("id") % 90)
                                                                           .otherwise(1100 + F.col("id") % 900).cast("int")).alias("text"))
    rows = packing.packed_sequences(docs.coalesce(1), words, 1).collect()
    sequences = check_sequences(rows)
    tokens = sum(len(r["ids"]) // 4 for r in rows)
    cuts = len(rows) - 4_000
    assert cuts <= len(sequences) and len(sequences) <= tokens // 2048 * 2
    assert sum(s[0]["window"] for s in sequences.values()) == tokens


def test_steps_cost_about_the_same():
    costs = [i * i % 9_973 for i in range(640)]
    groups = packing.step_groups(costs, 64)
    totals = [sum(c for c, g in zip(costs, groups) if g == own) for own in range(10)]
    assert max(groups.count(g) for g in range(10)) == 64 and max(totals) < 1.02 * min(totals)
    assert packing.step_groups([5], 64) == [0] and packing.step_groups([], 64) == []


def test_words_in_latin_letters_are_merged_together(words, monkeypatch):
    """A text of words that never came before takes one call, not one for each word."""
    encoder, library, calls = packing.WordIds(words), Tokenizer.from_str(words), []
    merge = encoder.merges.encode_to_numpy
    monkeypatch.setattr(encoder.merges, "encode_to_numpy", lambda *a, **k: calls.append(1) or merge(*a, **k))
    text = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}Žured{'aeiou'[i % 5]}n't, it's" for i in range(2_000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(calls) == 1


def test_words_in_other_letters_among_latin_ones(words):
    encoder, library = packing.WordIds(words), Tokenizer.from_str(words)
    for text in ("“Don’t”, they said: it''s 12½ %…\n\tПривет, world! été 'sound", "漢字 漢字", " ж\n", "Ⱥb ȾA ''ll 'LL x'"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
