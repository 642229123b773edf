import re

import pytest

from loanpool.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, size=10):
    """Words hit and items found, by looking for every window at every place."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text))
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item"), (3, None), (4, "..."),
            (None, "an item that has no id"), (10, "short ITEM"), (1, "one two three four five six seven eight nine ten eleven twelve"),
            (5, "é è à ü ö ä ß ñ ç ê")]
    return spark.createDataFrame(rows, "item_id long, text string")


TEXTS = ["Before: ONE two-three four, five six seven eight nine ten eleven! after", "a short item, short item", "shorts items",
         "an item that has no id", "one two three four five six seven eight nine", "x é è à ü ö ä ß ñ ç ê é è", None, ""]


@pytest.mark.parametrize("part_bytes", [contamination.AUTOMATON_BYTES, 60])
def test_words_and_items_equal_a_direct_search(spark, benchmark, part_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    items = [(r["item_id"], r["text"]) for r in benchmark.collect()]
    for row in contamination.with_contamination(docs, benchmark, automaton_bytes=part_bytes).collect():
        n_words, n_hit, found = expected(TEXTS[row["doc_id"]], items)
        assert (row["found"]["n_words"], row["found"]["n_hit"]) == (n_words, n_hit)
        assert row["found"]["items"] == [i for i in found if i != "None"]


def test_spans_point_into_the_original(spark, benchmark):
    docs = spark.createDataFrame([(0, "Ünder: A  Short,\nitem! end")], "doc_id long, text string")
    [span] = contamination.with_contamination(docs, benchmark).first()["found"]["spans"]
    assert "Ünder: A  Short,\nitem! end"[span["start"]:span["end"]] == "Short,\nitem"


def test_odd_rows(odd_docs, no_docs, benchmark):
    assert contamination.drop_contaminated(odd_docs, benchmark).collect() == odd_docs.collect()
    assert contamination.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert contamination.drop_contaminated(no_docs, benchmark).count() == 0
