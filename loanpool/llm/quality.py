"""Quality rules for documents, run as a cascade that stops at the first rule that rejects.

Rules differ in cost by far: counting symbols is cheap, finding repeated word
windows is not. Each rule is first timed on a sample, with the share of documents
it rejects there; the cascade runs the rules by rejections per second, most
first, so most junk never reaches the costly rules. The order changes the time a
run takes, never its result. Everything is a DataFrame expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents on which costs and rejection rates are estimated, and the longest text among them.
SAMPLE_ROWS = 1_000
SAMPLE_CHARS = 50_000

WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

Measures = dict[str, Column]


@dataclass(frozen=True)
class Rule:
    """A name and the test that tells whether a document with these measures is rejected."""
    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    Rule("few words", lambda m: m["n_words"] < 50),
    Rule("repeated passages", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)

# Words are short in prose; lists, markup remains, shouting and boilerplate show in the other measures.
FURTHER_RULES = (
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("exclamation marks", lambda m: 10 * m["n_exclamations"] > m["n_words"]),
    Rule("capital letters", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("repeated lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def measures(text: Column, words: Column) -> Measures:
    """What the rules look at; ``words`` is :func:`words_of` the text. All are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    count_of = lambda characters: F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_of(SYMBOLS),
        "n_exclamations": count_of("!"),
        "n_capitals": count_of(r"\p{Lu}"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
    }


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside any window of ``size`` words that occurs at least twice, the first occurrence included.

    Windows are compared by 64-bit hash.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _with(ordered, lambda o: F.aggregate(
            F.sort_array(F.transform(
                F.filter(o, lambda x, i: F.coalesce(x["h"] == F.get(o, i - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))), lambda x: x["at"])),
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda s, at: F.struct((s["total"] + at + size - F.greatest(at, s["end"])).alias("total"), (at + size).alias("end")),
            lambda s: s["total"]))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                         lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(size)]))
    repeats = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > size, repeats).otherwise(0).cast("long")


def cascade(rules: Sequence[Rule], values: Measures) -> Column:
    """True if any rule rejects; later rules are only evaluated where the earlier ones did not."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects(values), True)
    return chain.otherwise(False)


def by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by documents rejected per second, as measured on the first ``sample_rows`` documents that Spark reads.

    Only as many partitions are read as it takes to find them.
    """
    rows = docs.select("text").where(F.length("text") <= SAMPLE_CHARS).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string").withColumn("words", words_of(F.col("text"))).persist()
    sample.count()
    values = measures(F.col("text"), F.col("words"))
    yields = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(values))).first()[0]
        yields[rule.name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -yields[rule.name])


def quality_report(docs: DataFrame, base: Sequence[Rule] = BASE_RULES,
                   further: Sequence[Rule] = FURTHER_RULES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every document.

    ``kept`` is false where a base rule or any further rule rejects. Null and empty
    texts have no words and fail. Repeated rows are each reported.
    """
    order = by_rejections_per_cost(docs, further)
    worded = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    measured = worded.select("doc_id", *[c.alias(name) for name, c in measures(F.col("text"), F.col("words")).items()])
    values = {name: F.col(name) for name in measured.columns}
    return (measured.withColumn("base_failed", cascade(base, values))
            .withColumn("kept", ~F.col("base_failed") & ~cascade(order, values)))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The documents no rule rejects, with their columns unchanged."""
    order = by_rejections_per_cost(docs, rules)
    text = F.col("text")
    # The words are bound inside the test: as a column of their own they would be split anew at every use.
    return docs.where(~_with(words_of(text), lambda words: cascade(order, measures(text, words))))
