"""Loan universes and row filters.

A universe is the set of loans a job considers. Status is compared exactly
('Approved' and 'APPROVED ' do not qualify), the final-disbursal flag
case-insensitively, and product or portfolio texts by substring, where NULL
never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions.text import contains_any, is_true

UNIVERSE_COLUMNS = ["entity", "sz_loan_account_no", "sz_application_no", "sz_customer_no", "sz_product_desc"]

# Substrings that mark a home-equity product or portfolio.
HE_PRODUCT_WORDS = ("LAP", "HOME EQUITY")
HE_PORTFOLIO_WORDS = ("HE", "HOME EQUITY", "HOUSING LOAN EQUITY")


def approved_and_disbursed() -> Column:
    return (F.col("loan_status") == "APPROVED") & (F.upper(F.col("c_final_disb_yn")) == "Y")


def is_home_equity() -> Column:
    return (contains_any(F.upper(F.col("sz_product_desc")), HE_PRODUCT_WORDS)
            | contains_any(F.upper(F.col("sz_portfolio_desc")), HE_PORTFOLIO_WORDS))


def is_msme() -> Column:
    return (F.upper(F.col("sz_product_desc")).contains("MSME")
            | F.upper(F.col("sz_portfolio_desc")).contains("MSME"))


def he_universe_filter() -> Column:
    return is_true(approved_and_disbursed() & is_home_equity())


def msme_universe_filter() -> Column:
    return is_true(approved_and_disbursed() & is_msme())


def he_universe(loans: DataFrame, columns: list[str] | None = UNIVERSE_COLUMNS) -> DataFrame:
    """Approved, fully disbursed loans with a home-equity product or portfolio."""
    out = loans.filter(he_universe_filter())
    return out.select(*columns) if columns else out


def msme_universe(loans: DataFrame, columns: list[str] | None = UNIVERSE_COLUMNS) -> DataFrame:
    """Approved, fully disbursed loans with an MSME product or portfolio."""
    out = loans.filter(msme_universe_filter())
    return out.select(*columns) if columns else out


def applicants_by_role(applicants: DataFrame, role: str = "BORROWER") -> DataFrame:
    """Parties with exactly this role code ('Borrower' is not a borrower)."""
    return applicants.filter(F.col("sz_appl_type_code") == role)


def asset_rows(assets: DataFrame) -> DataFrame:
    """Collateral rows that belong to an application."""
    return assets.filter(F.col("sz_application_no").isNotNull())


def exclude_accounts(borrowers: DataFrame, ids: DataFrame, key: str = "sz_loan_account_no") -> DataFrame:
    """Drop borrowers whose trimmed loan number is listed, and those without one."""
    listed = ids.select(F.trim(F.col(ids.columns[0])).alias("_excluded")).distinct()
    return (borrowers.filter(F.col(key).isNotNull())
            .join(listed, F.trim(F.col(key)) == F.col("_excluded"), "left_anti"))


def select_pool(scored: DataFrame, mode: str = "675") -> DataFrame:
    """Loans of a scored pool at a score tier: '675', '700' or 'all'."""
    if mode == "all":
        return scored
    flag = "bajaj_overall_eligibility_at_675" if mode == "675" else "bajaj_overall_eligibility_at_700"
    return scored.filter(F.coalesce(F.col(flag), F.lit(0)) == 1)
