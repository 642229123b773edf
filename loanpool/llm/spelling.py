"""Group the spelling variants of a corpus's words.

Each word, marked with a terminator, is rotated to start after each of its places.
Two words that differ by one replaced letter share the rotation that ends with that
letter, but for the letter itself; and where a word lacks a letter that another one
has, its own whole rotation is what the other's is without its last letter. So all
words one edit apart meet under the rotation that skips the edited letter. Spark
sorts the rotations, and a scan over each such group tells every word how many
others it met and which is the most frequent. A group holds at most one word for
each letter of the alphabet and one without it, and only one row leaves it for each
word, never a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpool.session import shared_folder

# Letters of the Western European languages; only A to Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
END = "$"
# Words that a task counts before it hands its counts on.
COUNTED_WORDS = 500_000
# Longer rotations are compared by a 256-bit digest, which keeps rows small.
LONG_ROTATION = 64


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """``word`` and ``n`` for every word of the whole texts with ``min_length`` or more letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text := text.as_py():
                    # As bytes, lower() leaves all but A to Z alone.
                    counts.update(w for w in WORD.findall(text.encode().lower().decode()) if len(w) >= min_length)
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (``word``, ``n``) with any at one edit: their number, and the most frequent one as ``best``.

    ``best`` holds ``n`` and ``word``; among equally frequent ones it is the first in code-point order.
    """
    at, word = F.col("at"), F.col("word")
    letter = F.substr(word, at, F.lit(1))
    skipping = F.concat(F.substr(word, at + 1), F.lit(END), F.substr(word, F.lit(1), at - 1))
    whole = F.concat(F.substr(word, at), F.lit(END), F.substr(word, F.lit(1), at - 1))
    key = lambda rotation: F.when(F.length(rotation) > LONG_ROTATION, F.sha2(rotation, 256)).otherwise(rotation)
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    # A letter that repeats the one before it could be left out at either place: such a pair counts at the first.
    counts_once = (at == 1) | (letter != F.substr(word, at - 1, F.lit(1)))
    rotations = places.select("word", "n", F.explode(F.array(
        F.struct(key(skipping).alias("gap"), F.lit(True).alias("skips"), counts_once.alias("first")),
        F.struct(key(whole).alias("gap"), F.lit(False).alias("skips"), F.lit(False).alias("first")))).alias("r"), "at") \
        .where(~(F.col("r.skips") & (at > F.length("word")))).select("word", "n", "r.*")
    group = Window.partitionBy("gap").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    item = F.struct("n", "word")
    met = rotations.select(
        "word", "skips", "first", F.first(item).over(group).alias("top"), F.nth_value(item, 2).over(group).alias("second"),
        F.count_if("skips").over(group).alias("n_skip"), F.count_if("first").over(group).alias("n_first"),
        F.count_if(~F.col("skips")).over(group).alias("n_whole")).where("second is not null")
    near = F.when(~F.col("skips"), F.col("n_first")).otherwise(F.col("n_skip") - 1 + F.when(F.col("first"), F.col("n_whole")).otherwise(0))
    best = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return met.select("word", near.alias("near"), best.alias("best")).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min_by("best", F.struct(-F.col("best.n"), "best.word")).alias("best"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the whole texts that has ``min_length`` letters and occurs ``min_count`` times, with the word it is a variant of.

    ``form`` is the most frequent word at one edit, if it occurs at least ``ratio``
    times as often. ``root`` is where the forms lead in the end. Null and empty texts
    have no words, repeated rows count each time, and columns besides ``text`` are
    left out, whatever their names. The time for a word grows with the square of its length.
    """
    shared_folder(docs.sparkSession)
    words = word_counts(docs, min_length).where(F.col("n") >= min_count).checkpoint()
    near = near_words(words).withColumnRenamed("word", "near_word")
    is_form = (F.col("best.n") >= ratio * F.col("n")) & (F.col("best.n") > F.col("n"))  # so forms never lead back
    found = words.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the words with a form.

    Each pass doubles the steps taken. A form is more frequent than its word, so there is no way
    back, and with a tenfold ratio a few passes reach the end.
    """
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
