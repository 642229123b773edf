"""Each operator applied to its whole table with production settings, as ``job(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpool.llm import bpe, contamination, language, licenses, packing, pages, pseudonyms, quality, simhash, token_files, toxicity
from loanpool.session import run_folder

# The key that pseudonyms depend on; a deployment passes its own.
PSEUDONYM_KEY_SETTING = "spark.loanpool.pseudonym.key"
END_OF_TEXT = 2
END_OF_PACKED_TEXT = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its token count and digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(bpe.vocabulary_path())
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what the quality rules measured and whether it is kept."""
    return quality.quality_report(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licences its text states and the number of licence sentences."""
    found = licenses.with_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "found.licenses", F.size("found.sentences").cast("long").alias("n_sentences"),
                        F.col("found.sentences").alias("sentences"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its main text."""
    texts = pages.with_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its toxicity score, from a model that never saw the labels of the documents held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _share("doc_id", 5) == 0
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language, from a model that never saw the languages of the documents held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _share("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _share(key: str, shares: int):
    """Which of so many equal shares a row falls in, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % shares


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text with personal data replaced and the number of replacements."""
    changed = pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark))
    docs = _table(spark, data_dir, "documents").select("doc_id", changed.alias("changed"))
    return docs.select("doc_id", "changed.text", "changed.n_replaced")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_SETTING, "not secret")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside passages of benchmark items and a digest of the items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.with_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place and a checksum of its ids, as read back from the token files of the whole corpus."""
    path = run_folder(spark, "token_files")
    vocabulary = bpe.read_vocabulary(bpe.vocabulary_path())
    token_files.write_token_files(_table(spark, data_dir, "documents"), vocabulary, END_OF_TEXT, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in the document and in a training sequence, and a checksum of its ids."""
    vocabulary = bpe.read_vocabulary(bpe.vocabulary_path(name=packing.VOCABULARY))
    packed = packing.packed_sequences(_table(spark, data_dir, "documents"), vocabulary, END_OF_PACKED_TEXT)
    return packed.select("doc_id", "start", (F.octet_length("ids") / packing.ID_BYTES).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")
