"""Sale lists: the loan numbers a buyer was offered, as supplied by hand.

A sale list arrives as a table typed or exported from a workbook: the loan
number sits in a column whose header names it ("Application Form No.",
"application_form_no" or "Loan No"), values carry stray blanks, numbers may have been stored as
floats ("1234567890.0"), and blank rows are common. :func:`loan_id_list`
turns such a table into distinct, clean loan numbers; every downstream job
takes that frame and applies it as a semi join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What the header of a supplied list's loan-number column contains, letters only.
ID_COLUMN_WORDS = ("applicationform", "loanno", "loannumber", "loanaccount")


def id_column(df: DataFrame, words: tuple[str, ...] = ID_COLUMN_WORDS) -> str:
    """The first column whose header contains one of ``words``, whatever its case, blanks and marks, else the first column."""
    return next((name for name in df.columns if any(w in re.sub("[^a-z]", "", name.lower()) for w in words)), df.columns[0])


def loan_id_list(df: DataFrame, min_length: int = 6, digits_only: bool = False) -> DataFrame:
    """Distinct clean loan numbers from a supplied list.

    The id column is cast to text and trimmed; a float rendering of a whole
    number loses its ``.0``; NULL, blank and values shorter than
    ``min_length`` are dropped; ``digits_only`` also drops anything that is
    not all digits.
    """
    raw = F.trim(F.col(f"`{id_column(df)}`").cast("string"))
    value = F.regexp_replace(raw, r"^([0-9]+)\.0*$", "$1")
    keep = value.isNotNull() & (value != "") & (F.length(value) >= min_length)
    if digits_only:
        keep = keep & value.rlike(r"^[0-9]+$")
    return df.select(value.alias("sz_loan_account_no")).filter(keep).distinct()


def read_sale_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a supplied sale list: delimited text with a header row (``.csv``/``.txt``), else Parquet.

    Every column is read as text, so loan numbers keep their leading zeros.
    """
    if path.rstrip("/").lower().endswith((".csv", ".txt")):
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.parquet(path)


def reconcile_sale_list(supplied: DataFrame, loans: DataFrame, applications: DataFrame, sellable: DataFrame,
                        entity: str) -> DataFrame:
    """Per distinct listed number: how often it is listed, whether the loan can be sold, and its principal.

    Numbers are trimmed and otherwise compared exactly; NULL and blank entries are
    one entry ''. ``entity`` is the book that sells, ``sellable`` its eligible loans.
    """
    listed = supplied.groupBy(listed_number(supplied).alias("listed_no")).agg(F.count("*").alias("times_listed"))
    own = F.col("entity") == entity
    known = loans.groupBy(F.col("sz_loan_account_no").alias("listed_no")).agg(
        F.max(own).alias("_own"), F.max(F.when(own, F.col("sz_application_no"))).alias("sz_application_no"),
        F.max(F.when(own, F.col("principal_outstanding"))).alias("principal_outstanding"))
    applied = applications.where(own & F.col("sz_application_no").isNotNull()).select(
        "sz_application_no", F.lit(True).alias("_applied")).distinct()
    eligible = sellable.where(own).select(F.col("sz_loan_account_no").alias("listed_no"), F.lit(True).alias("_eligible")).distinct()
    found = listed.join(known, "listed_no", "left").join(eligible, "listed_no", "left").join(applied, "sz_application_no", "left")
    status = (F.when(F.col("listed_no") == "", "BLANK").when(F.col("_own").isNull(), "UNKNOWN")
              .when(~F.col("_own"), "OTHER_BOOK").when(F.col("_applied").isNull(), "NO_APPLICATION")
              .when(F.col("_eligible").isNull(), "NOT_ELIGIBLE").otherwise("OK"))
    return found.select("listed_no", "times_listed", status.alias("status"), "principal_outstanding")


def listed_number(supplied: DataFrame) -> Column:
    return F.coalesce(F.trim(F.col(f"`{id_column(supplied)}`").cast("string")), F.lit(""))


def unsellable_entries(supplied: DataFrame, reconciled: DataFrame) -> DataFrame:
    """The supplied rows, remarks included, whose loan can't be sold, each with its ``status``."""
    number = listed_number(supplied)
    blank = supplied.where(number == "").withColumn("status", F.lit("BLANK"))
    refused = reconciled.where(~F.col("status").isin("OK", "BLANK")).select(F.col("listed_no").alias("_no"), "status")
    return supplied.where(number != "").withColumn("_no", number).join(refused, "_no").drop("_no").unionByName(blank)
