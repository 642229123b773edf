"""Customer-level measures over the whole book.

A customer can hold a large share of the book (one group customer holds about a
tenth of the history rows), and NULL customer numbers form one group. No step
therefore brings all rows of a customer together: a customer's rows are spread
over a fixed number of shares by their loan, each share is aggregated on its own,
the shares' results are totalled, and the totals go back to the rows share by
share. The plan is the same for every book.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.text import spread_missing
from loanpool.operators.history import customer_npa_loans
from loanpool.operators.universe import applicants_by_role, approved_and_disbursed

# Shares that the rows of one key are spread over.
KEY_SHARES = 64


def share_of(*by: str) -> Column:
    """Which share of its key a row belongs to."""
    return F.pmod(F.xxhash64(*by), F.lit(KEY_SHARES)).cast("int")


def join_totals(rows: DataFrame, source: DataFrame, keys: Sequence[str], per_share: Sequence[Column],
                totals: Mapping[str, Column]) -> DataFrame:
    """``rows`` with totals over all rows of ``source`` that have the same ``keys``, NULL being a value like any other.

    Both frames carry ``_share``, and ``source`` holds the keys and shares of all
    ``rows``. ``per_share`` aggregates a share of a key, and each of ``totals``
    aggregates the key's shares, of which there are at most :data:`KEY_SHARES`.
    """
    of_key = Window.partitionBy(*keys)
    shares = source.groupBy(*keys, "_share").agg(*per_share).select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_share").alias("_s_share"),
        *[total.over(of_key).alias(name) for name, total in totals.items()])
    on_share = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys], F.col("_share") == F.col("_s_share"))
    return rows.join(shares, on_share, "left").drop("_s_share", *[f"_s_{k}" for k in keys])


def active_loan_count(loans: DataFrame) -> DataFrame:
    """Distinct approved, fully disbursed loans per entity and customer."""
    return loans.where(approved_and_disbursed()).groupBy("entity", "sz_customer_no").agg(
        F.countDistinct("sz_loan_account_no").alias("number_of_active_loans"))


def join_active_loans(rows: DataFrame, loans: DataFrame, holders: DataFrame) -> DataFrame:
    """``rows`` with ``number_of_active_loans`` of their ``customer`` in the whole book, NULL where there is none.

    All three frames carry entity and loan number, and ``holders`` has every customer
    of ``rows``. A customer's loans are counted share by share, so a large one meets in no task.
    """
    known = F.col("customer").isNotNull()
    live = loans.where(approved_and_disbursed()).select(
        "entity", F.col("sz_customer_no").alias("customer"), "sz_loan_account_no", F.col("sz_loan_account_no").alias("_live")).where(known)
    source = live.unionByName(holders.select("entity", "customer", "sz_loan_account_no", F.lit(None).cast("string").alias("_live")))
    share = share_of("sz_loan_account_no")
    counted = join_totals(rows.withColumn("_share", share), source.withColumn("_share", share), ["entity", "customer"],
                          [F.countDistinct("_live").alias("_loans")], {"_active": F.sum("_loans")})
    return counted.withColumn("number_of_active_loans", F.nullif(F.col("_active"), F.lit(0))).drop("_share", "_active")


def customer_exposure(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Per loan and borrower: the customer's POS and how many loan rows share its keys.

    Counts are over loan-borrower rows of the same entity sharing the
    borrower's customer number, tax id (id2, else PAN) and unique customer id.
    Each row becomes one row per key, so that a single aggregation serves them all.
    """
    borrowers = applicants_by_role(applicants).select(
        "entity", "sz_application_no", "i_applicant_id", F.col("sz_customer_no").alias("app_customer_no"),
        F.coalesce("sz_id2", "sz_panno").alias("pan_key"), "sz_ucic")
    pairs = loans.select("entity", "sz_loan_account_no", "sz_application_no", "sz_customer_no", "principal_outstanding").join(
        borrowers, ["entity", "sz_application_no"])
    names = ("customer_level_pos", "cust_no_lanscount", "pan_lanscount", "ucic_lanscount")
    keys = dict(zip(names, ("sz_customer_no", "app_customer_no", "pan_key", "sz_ucic")))
    by_key = pairs.select(
        "entity", "sz_loan_account_no", "i_applicant_id", "principal_outstanding",
        F.xxhash64("sz_application_no", "principal_outstanding", *keys.values()).alias("_pair"),
        share_of("sz_loan_account_no", "i_applicant_id").alias("_share"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(key).alias("key")) for name, key in keys.items()])).alias("_k")
    ).select("*", "_k.*").drop("_k")
    totalled = join_totals(by_key, by_key, ["entity", "measure", "key"],
                           [F.sum("principal_outstanding").alias("_pos"), F.count(F.lit(1)).alias("_rows")],
                           {"pos": F.sum("_pos"), "rows": F.sum("_rows")})
    of = lambda name, column: F.max(F.when(F.col("measure") == name, F.col(column)))
    out = totalled.groupBy("entity", "sz_loan_account_no", "i_applicant_id", "_pair").agg(
        of(names[0], "pos").cast("decimal(18,2)").alias(names[0]), *[of(name, "rows").alias(name) for name in names[1:]],
        F.count_if(F.col("measure") == names[0]).cast("int").alias("_copies"))
    # A pair that the tables hold more than once comes out as often.
    return out.select("*", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(
        "entity", "sz_loan_account_no", "i_applicant_id", *names)


def customer_npa_count(status: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Per loan and customer number: how many of the customer's loans were ever NPA.

    NULL when none of the customer's rows is flagged exactly 'Y' or 'N'. ``seen``
    limits the result to its rows, each with a loan and customer number of ``status``.
    """
    flagged = customer_npa_loans(status).withColumn("_share", share_of("sz_loan_account_no"))
    seen = flagged.drop("_share", "_npa", "_yn") if seen is None else seen
    out = join_totals(seen.withColumn("_share", share_of("sz_loan_account_no")), flagged, ["entity", "sz_customer_no"],
                      [F.count_if("_npa").alias("_count"), F.max("_yn").alias("_any")],
                      {"_npa_loans": F.sum("_count"), "_flagged": F.max("_any")})
    return out.select(*seen.columns, F.when(F.col("_flagged"), F.col("_npa_loans")).cast("long").alias("cust_npa_count"))


def parent_loan(applicants: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers naming an existing application, with the loan on that application."""
    borrowers = applicants_by_role(applicants).select("entity", "sz_application_no", "i_applicant_id",
                                                      "sz_exist_apln_no")
    parents = loans.select("entity", F.col("sz_application_no").alias("_parent_app"),
                           F.col("sz_loan_account_no").alias("parent_loan_account_no"),
                           F.col("sz_product_code").alias("parent_product_code"))
    joined = borrowers.join(parents, (borrowers["entity"] == parents["entity"])
                            & (spread_missing("sz_exist_apln_no", "sz_application_no") == parents["_parent_app"]), "left")
    return joined.select(borrowers["entity"], "sz_application_no", "i_applicant_id", "sz_exist_apln_no",
                         "parent_loan_account_no", "parent_product_code")
