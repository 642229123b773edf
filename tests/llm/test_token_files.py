import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanpool.llm import bpe, token_files
from loanpool.llm.range_coder import CorruptBlock, compress, decompress
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("ids", [[], [0], [65_535] * 9, list(range(4_097)), np.random.default_rng(3).zipf(1.3, 9_000) % 65_536])
def test_round_trip(ids):
    assert decompress(compress(np.array(ids, dtype=int))).tolist() == list(ids)


def test_stored_blocks_stay_readable():
    ids = [(i * i * 7 + i // 5) % 61 * 1_031 for i in range(9_000)]
    assert zlib.crc32(compress(np.array(ids))) == 4_151_304_275


def test_damage_is_noticed():
    data = bytearray(compress(np.arange(5_000)))
    data[2_000] ^= 1
    with pytest.raises(CorruptBlock):
        decompress(bytes(data))
    with pytest.raises(ValueError):
        compress(np.array([65_536]))


def test_files_hold_the_librarys_ids_in_order(spark, odd_docs, vocabulary, tmp_path):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    token_files.write_token_files(odd_docs, vocabulary, 2, str(tmp_path / "tokens"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda i: -1 if i is None else i)
    start = 0
    for row in rows:
        text = "no id" if row["doc_id"] is None else ODD_TEXTS[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [2] and row["start"] == start
        start += len(ids)


def test_no_documents(spark, no_docs, vocabulary, tmp_path):
    token_files.write_token_files(no_docs, vocabulary, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
