import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanpool.llm import bpe
from tests.llm.conftest import ODD_TEXTS


def test_ids_and_texts_equal_the_librarys(spark, odd_docs, vocabulary):
    library = Tokenizer.from_file(bpe.vocabulary_path(os.environ["TOKENIZER_DIR"]))
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = "no id" if row["doc_id"] is None else ODD_TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_long_words_merge_like_short_ones(vocabulary):
    encoder = bpe.encoder_for(vocabulary)
    for word in (b"a", b"abcabcabc", "êtreété".encode() * 3, b"the" * 20, b"ab" * 60):
        assert encoder._merge(word) == encoder._merge_long(word)


def test_many_lists_are_decoded_like_single_ones(vocabulary):
    encoder = bpe.encoder_for(vocabulary)
    whole = [encoder.encode(text or "") for text in ODD_TEXTS]
    cut = [ids[:-1] for ids in whole]  # some end within a character
    for lists in (whole, cut):
        column = pa.array([[1], None, *lists, None], pa.list_(pa.int32()))
        assert encoder.decode_all(column).to_pylist() == [encoder.decode([1]), "", *map(encoder.decode, lists), ""]
        assert encoder.decode_all(column[2:-1]).to_pylist() == list(map(encoder.decode, lists))
    for unknown in (-1, 1 << 20, None):
        with pytest.raises(KeyError):
            encoder.decode_all(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_no_documents(no_docs, vocabulary):
    assert bpe.decode_ids(bpe.encode_texts(no_docs, vocabulary), vocabulary).collect() == []
