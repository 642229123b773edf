import os

import pytest

from loanpool.llm import bpe

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Ümlaut naïve café", "word " * 3000, "x" * 20_000, "a\u0085b c d",
    "<|endoftext|> in the text<|endoftext|>", "emoji 😀👩‍👩‍👧 and 漢字", "new letter \U000323b0 here", "tab\tand\x0bother\x0cspace",
    "It's 12,345.67 don't!", "same text", "same text",
]


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return bpe.read_vocabulary(bpe.vocabulary_path())


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a null id, a repeated row and columns that clash with names the operators use."""
    rows = [(i, text, "x", 1, "w") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", "x", 1, "w"), (3, ODD_TEXTS[3], "x", 1, "w")]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, count int, words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
