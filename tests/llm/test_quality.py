import re
from collections import Counter

from pyspark.sql import functions as F

from loanpool.llm import quality


def measured(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measures_equal_a_direct_count(spark, odd_docs, corpus_dir):
    docs = odd_docs.select("doc_id", "text").union(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")).union(
        spark.createDataFrame([(-1, "a b c a b c\n \na b c\na b c"), (-2, "a a a a"), (-3, "a b c"), (-4, "# a b | c\n")], "doc_id long, text string"))
    texts = [r["text"] for r in docs.collect()]
    rows = [r.asDict() for r in quality.quality_report(docs).collect()]
    key = lambda m: tuple(m[name] for name in measured(None))
    assert sorted(map(key, rows)) == sorted(key(measured(t)) for t in texts)


def test_order_of_rules_does_not_change_the_verdict(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    values = quality.measures(F.col("text"), quality.words_of(F.col("text")))
    rules = quality.BASE_RULES + quality.FURTHER_RULES
    both = docs.select(quality.cascade(rules, values).alias("a"), quality.cascade(rules[::-1], values).alias("b"))
    assert both.where("a <> b").count() == 0
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs).collect()}
    assert kept == {r["doc_id"] for r in quality.quality_report(docs).where("kept").collect()}


def test_junk_goes_and_prose_stays(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    judged = quality.quality_report(docs).join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id")
    assert judged.where("quality = 0 and kept").count() == 0
    assert judged.where("quality = 1 and not kept and not base_failed").count() == 0


def test_odd_rows(odd_docs, no_docs):
    assert quality.quality_report(odd_docs).count() == odd_docs.count()
    assert quality.drop_low_quality(odd_docs).columns == odd_docs.columns
    assert quality.quality_report(no_docs).count() == quality.drop_low_quality(no_docs).count() == 0
