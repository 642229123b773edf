import corpus_pipeline
from loanpool.llm import bpe


def test_every_stage_keeps_the_columns_and_the_last_encodes(spark, corpus_dir, vocabulary):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus_dir).columns == docs.columns
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert 0 < len(rows) < docs.count() and all(r["n_tokens"] == len(r["ids"]) for r in rows)
    assert bpe.encoder_for(vocabulary).decode(rows[0]["ids"])


def test_stages_take_an_empty_table(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus_dir).count() == 0
