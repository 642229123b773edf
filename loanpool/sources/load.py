"""Loading the raw extracts: schema-checked reads, a partitioned copy and a load report.

Every extract is read with its declared schema and checked against what the
files hold, so a renamed or retyped warehouse column stops the load. The copy
is written partitioned by entity where the extract has one, so that later jobs
reading one book prune the other's files. The report counts, per extract, the
rows read, rows with a missing key, rows beyond the first per key and exact
repeated rows; each extract is grouped once by all its columns and the key
counts are taken from that grouping, so the largest table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpool.sources.book import Book, check_schema
from loanpool.sources.schemas import BOOK_SCHEMAS, TABLE_KEYS


def read_checked(book: Book, name: str) -> DataFrame:
    """The extract read with its declared schema, after checking the files carry it."""
    path = book.path(name)
    if path is None:
        raise FileNotFoundError(f"extract {name!r} not found under {book.root}")
    check_schema(name, book.spark.read.format(book.fmt).load(path).schema, BOOK_SCHEMAS[name])
    return book.spark.read.format(book.fmt).schema(BOOK_SCHEMAS[name]).load(path)


def write_partitioned(book: Book, out_dir: str, mode: str = "errorifexists") -> Book:
    """Copy every extract to ``out_dir`` as Parquet, partitioned by entity where present.

    An existing output stops the copy unless ``mode`` says otherwise; nothing
    already there is removed by default.

    Returns a :class:`Book` over the copy.
    """
    for name in BOOK_SCHEMAS:
        df = read_checked(book, name)
        writer = df.write.mode(mode)
        if "entity" in df.columns:
            writer = writer.partitionBy("entity")
        writer.parquet(f"{out_dir.rstrip('/')}/{name}")
    return Book(book.spark, out_dir, fmt="parquet")


def table_load_counts(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows read, rows with a NULL key, rows beyond the first per key
    (NULL equal to NULL) and rows beyond the first per whole row."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = whole.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeats"),
                                       F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_key_rows"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).cast("long").alias("exact_duplicate_rows"),
    )


def load_report(book: Book) -> DataFrame:
    """Per extract: rows read, rows with missing keys, duplicate keys and exact repeats."""
    parts = [table_load_counts(name, book.table(name), TABLE_KEYS[name]) for name in BOOK_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_book(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Check and copy the extracts under ``source_dir`` to ``out_dir``, then report on the copy."""
    copied = write_partitioned(Book(spark, source_dir), out_dir)
    return load_report(copied)
