from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from loanpool.llm.spelling import WORD, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(texts, min_length=7, min_count=2, ratio=10):
    counts = Counter(w for t in texts if t for w in WORD.findall(t.encode().lower().decode()) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def rows(found):
    return {tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()}


@pytest.mark.parametrize("letters, n_words", [("ab", 700), ("abé", 3_000)])
def test_equals_comparing_all_words(spark, letters, n_words):
    """Words of few letters have many neighbours, runs of one letter and chains of forms."""
    random = Random(3)
    words = ["".join(random.choices(letters, k=random.randint(5, 10))) for _ in range(n_words)]
    texts = [" ".join(random.choices(words, weights=[3 ** (i % 9) for i in range(n_words)], k=4 * n_words)) for _ in range(4)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = by_comparing_all(texts, ratio=3)
    assert len(expected) > 100 and any(form and root != form for _, form, root, *_ in expected)
    assert rows(spelling_variants(docs, ratio=3)) == expected


def test_odd_texts(spark, odd_docs, no_docs):
    texts = [r["text"] for r in odd_docs.collect()]
    assert rows(spelling_variants(odd_docs.withColumn("n", F.lit(1)), min_length=4)) == by_comparing_all(texts, min_length=4)
    assert spelling_variants(no_docs).count() == 0


def test_long_words_capitals_and_ties(spark):
    long = "x" * 300 + "y" * 300
    texts = [f"{long} {long} " + f"{long[1:]} " * 20, "Ångström ångström " * 2, "letterx lettery letterz " * 30, "letter×s letterw letterw letterw"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert found[long]["form"] == long[1:] and found[long]["n_near"] == 1
    assert found["ångström"]["n_near"] == 1 and "Ångström" in found  # only A to Z are lower-cased
    assert found["letterw"]["form"] == "letterx" and found["letterw"]["n_near"] == 3
    assert rows(spelling_variants(docs)) == by_comparing_all(texts)
