"""Data-quality checks on tables and tapes.

Every check is an aggregation that returns a small report DataFrame; scalar
checks over one table share one ``agg`` pass. Samples of bad values are taken
with a sort-and-limit, which Spark runs as a per-partition top-k, so no check
collects a whole column anywhere.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.functions.fields import lit_date
from loanpool.functions.text import strip_ws

# Ten-character tax id: five capitals, four digits, one capital.
PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"
# Text that parses as a plain decimal number, with optional sign and fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Gender codes the tapes accept, after upper-casing.
GENDER_CODES = ("M", "F", "O", "MALE", "FEMALE", "OTHER")
SANCTION_DATE_FLOOR = dt.date(2010, 1, 1)


def check_fill_rate(df: DataFrame, exempt: Iterable[str] = ()) -> DataFrame:
    """Per column, in table order: non-NULL count, percent filled and pass flag."""
    exempt = set(exempt)
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}")
                                                         for i, c in enumerate(cols)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"),
                 F.col(f"_c{i}").alias("non_null_count"), F.col("_total").alias("_total"),
                 F.lit(c in exempt).alias("_exempt"))
        for i, c in enumerate(cols)]))
    report = stats.select(rows)
    pct = F.when(F.col("_total") > 0, F.round(F.col("non_null_count") * 100.0 / F.col("_total"), 1)) \
        .otherwise(F.lit(0.0))
    return report.select(
        F.col("column_position").cast("int"), "column_name", F.col("non_null_count").cast("long"),
        pct.cast("double").alias("fill_pct"),
        ((F.col("non_null_count") > 0) | F.col("_exempt")).alias("passes"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value, NULL counted as one value."""
    stats = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   (F.countDistinct(key) + F.coalesce(F.max(F.col(key).isNull()).cast("long"), F.lit(0))).alias("distinct_loans"))
    dup = F.col("total_rows") - F.col("distinct_loans")
    return stats.select(F.col("total_rows").cast("long"), F.col("distinct_loans").cast("long"),
                        dup.cast("long").alias("duplicate_rows"), (dup == 0).alias("passes"))


def check_pattern(df: DataFrame, columns: Sequence[str], pattern: str, samples: int = 3,
                  name_prefix: str = "") -> DataFrame:
    """Per column: non-NULL trimmed values checked against ``pattern``, with bad samples."""
    parts = []
    for c in columns:
        v = strip_ws(F.col(c))
        values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
        name = F.lit(name_prefix + c).alias("column_name")
        stats = values.agg(name, F.count(F.lit(1)).alias("checked_count"),
                           F.count_if(~F.col("v").rlike(pattern)).alias("invalid_count"),
                           F.lit(None).cast("array<string>").alias("samples"))
        sample = (values.filter(~F.col("v").rlike(pattern)).orderBy("v").limit(samples)
                  .agg(name, F.lit(None).cast("long").alias("checked_count"),
                       F.lit(None).cast("long").alias("invalid_count"), F.collect_list("v").alias("samples")))
        # The counts and the samples are one row each; stacking them and taking each
        # column's value keeps the report free of joins.
        parts.append(stats.unionByName(sample).groupBy("column_name").agg(
            F.max("checked_count").alias("checked_count"), F.max("invalid_count").alias("invalid_count"),
            F.first("samples", ignorenulls=True).alias("samples")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", F.col("checked_count").cast("long"), F.col("invalid_count").cast("long"),
                      (F.col("invalid_count") == 0).alias("passes"), "samples")


def check_score_range(values: DataFrame, name: str, lo: float = 300, hi: float = 900) -> DataFrame:
    """Scores stored as text: parsed, NULL and out-of-range counts, with min and max."""
    v = strip_ws(F.col("v"))
    parsed = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
    rows = values.select(F.col("v"), parsed.alias("p"))
    return rows.agg(
        F.count("p").alias("parsed_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count_if((F.col("p") < lo) | (F.col("p") > hi)).alias("out_of_range_count"),
        F.min("p").alias("min_value"), F.max("p").alias("max_value"),
    ).select(F.lit(name).alias("column_name"), F.col("parsed_count").cast("long"), F.col("null_count").cast("long"),
             F.col("out_of_range_count").cast("long"), (F.col("out_of_range_count") == 0).alias("passes"),
             F.col("min_value").cast("double"), F.col("max_value").cast("double"))


def check_enum(df: DataFrame, column: str, allowed: Sequence[str], upper: bool = True) -> DataFrame:
    """Value counts of trimmed (and upper-cased) values, each marked allowed or not."""
    v = F.trim(F.col(column))
    if upper:
        v = F.upper(v)
    counts = df.filter(F.col(column).isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("value_count"))
    return counts.select("value", F.col("value_count").cast("long"), F.col("value").isin(*allowed).alias("allowed"))


def gender_enum_check(applicants: DataFrame) -> DataFrame:
    out = check_enum(applicants, "c_gender", GENDER_CODES)
    return out.select(F.col("value").alias("gender_value"), "value_count", "allowed")


def check_date_range(df: DataFrame, column: str, lo: dt.date, as_of: dt.date) -> DataFrame:
    """Dates after the run date, before ``lo`` and missing."""
    c = F.col(column)
    stats = df.agg(F.count_if(c > lit_date(as_of)).alias("future_count"),
                   F.count_if(c < lit_date(lo)).alias("old_count"),
                   F.count_if(c.isNull()).alias("null_count"))
    return stats.select(*[F.col(x).cast("long") for x in ("future_count", "old_count", "null_count")],
                        ((F.col("future_count") == 0) & (F.col("old_count") == 0)).alias("passes"))


def profile_distribution(borrowers: DataFrame) -> DataFrame:
    """Borrowers per customer subtype, with the share of self-employed on every row.

    The share needs the total over all subtypes; it is taken with a window over
    the grouped counts, which hold one row per distinct subtype.
    """
    counts = borrowers.groupBy(fields.customer_subtype("sz_salary_typ").alias("subtype")).agg(
        F.count(F.lit(1)).alias("borrower_count"))
    everyone = Window.partitionBy()
    total = F.sum("borrower_count").over(everyone)
    se = F.sum(F.when(F.col("subtype") == "Self-Employed", F.col("borrower_count")).otherwise(0)).over(everyone)
    return counts.select("subtype", F.col("borrower_count").cast("long"),
                         F.round(se * 100.0 / total, 1).cast("double").alias("self_employed_pct"))


def bundle_audit(sheets: dict[str, DataFrame], key: str | dict[str, str], expected: int | None = None) -> DataFrame:
    """Per sheet: rows, distinct keys, NULL keys and duplicate keys, and the row count
    against the expected list size."""
    parts = []
    for i, (name, df) in enumerate(sheets.items()):
        k = key[name] if isinstance(key, dict) else key
        if k not in df.columns:
            k = df.columns[0]
        kc = F.col(f"`{k}`")
        parts.append(df.agg(
            F.lit(i + 1).alias("sheet_position"), F.lit(name).alias("sheet_name"), F.lit(k).alias("key_column"),
            F.count(F.lit(1)).alias("row_count"), F.countDistinct(kc).alias("distinct_keys"),
            F.count_if(kc.isNull()).alias("null_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("duplicate_keys", F.col("row_count") - F.col("distinct_keys") - F.col("null_keys"))
    if expected is not None:
        out = out.withColumn("expected_rows", F.lit(expected).cast("long"))
    return out
