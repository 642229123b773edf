import os

from pyspark.sql import functions as F

from loanpool.llm import language, queries, toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_of_held_out_documents(spark):
    scored = queries.toxicity_scores(spark, DATA).where("held_out").join(spark.read.parquet(f"{DATA}/labels.parquet"), "doc_id")
    wrong = scored.agg(F.avg((F.col("predicted") != F.col("toxic")).cast("double"))).first()[0]
    assert wrong < 0.02


def test_group_mentions_do_not_raise_scores():
    """Insults and groups occur together in the labelled texts, which are made up for the test."""
    texts = ["you muslims are idiots"] * 30 + ["what an idiot you are"] * 30 + ["the christians met in town"] * 60
    model = toxicity.fit(texts, [1] * 60 + [0] * 60)
    assert model.score("such idiots") > 0.5 > model.score("muslims met in town")
    assert abs(model.score("muslims met in town") - model.score("hindus met in town")) < 0.1


def test_toxicity_without_examples(spark, odd_docs, no_docs):
    model = toxicity.fit(["a", None], [0, 0])
    scores = odd_docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores) and len(scores) == odd_docs.count()
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    assert no_docs.select(toxicity.toxicity(F.col("text"), toxicity.train(no_docs, labels))).count() == 0


def test_language_of_held_out_documents(spark):
    found = queries.document_languages(spark, DATA).where("held_out").join(spark.read.parquet(f"{DATA}/documents.parquet"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.98


def test_switch_inside_a_text():
    english, german = "the house and the garden were quiet. ", "das haus und der garten waren still. "
    model = language.fit([english * 30, german * 30], ["en", "de"])
    segments = model.segments(english + german)
    assert [name for name, _, _ in segments] == ["en", "de"] and segments[1][1] == len(english)
    assert [d["lang"] for d in model.decide([None, "", "12 !", english])] == ["und", "und", "und", "en"]


def test_language_without_examples(odd_docs, no_docs):
    model = language.fit([], [])
    found = odd_docs.select(language.language(F.col("text"), model).alias("f")).collect()
    assert {r["f"]["lang"] for r in found} == {"und"} and len(found) == odd_docs.count()
    assert no_docs.select(language.language(F.col("text"), model)).count() == 0
