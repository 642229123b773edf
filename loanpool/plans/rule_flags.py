"""Per-loan pass flags of individual buyer rules, over the whole loan table.

These reports expose single rules of the screening policies so that a pool
reviewer can see which rule a loan meets, independent of the universe. Each
takes every loans row, joins the summaries it needs on (entity, key) and
evaluates the rule in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.functions.dates import ReportingDates
from loanpool.functions.text import contains_any, is_true, lower_text, starts_with_any, upper_text
from loanpool.operators.collateral import collateral_summary
from loanpool.operators.history import bounce_counts, dpd_summary
from loanpool.operators.membership import restructured_loans
from loanpool.operators.parties import loan_borrowers
from loanpool.operators.rules import (BLACKLISTED_OCCUPATIONS, OLDEST_AT_MATURITY, longest_tenure,
                                      ltv_cap)

LOAN_KEY = ["entity", "sz_loan_account_no"]


def _flag(c: Column, name: str) -> Column:
    return is_true(c).alias(name)


def _n(c: str, default: float = 0) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(float(default)))


def funding_rule_flags(loans: DataFrame) -> DataFrame:
    """Free of funder, assignment and refinance tags under each buyer's rule."""
    none_of = (F.col("direct_assignment").isNull() & F.col("refinance_scheme").isNull()
               & F.col("sz_nabard_name").isNull() & F.col("sz_funder_name").isNull())
    no_nhb = ~upper_text("nhb").contains("NHB")
    abfl_status = upper_text("sz_funder_status") != "A"
    return loans.select(
        *LOAN_KEY,
        _flag(F.col("sz_funder_status").isNull() & none_of & no_nhb, "bajaj_unfunded"),
        _flag(abfl_status & none_of & F.col("nhb").isNull(), "abfl_unfunded_he"),
        _flag(abfl_status & none_of & no_nhb, "abfl_unfunded_msme"),
    )


def loan_term_rule_flags(loans: DataFrame) -> DataFrame:
    """Live status, amount, sanction range, tenure, balance tenure, NPA/DPD and restructure flags."""
    amount = _n("loan_amount_with_insurance")
    tenor = _n("i_tenor", 9999)
    sanction = _n("f_sanctioned_amt")
    return loans.select(
        *LOAN_KEY,
        _flag((upper_text("loan_status") == "APPROVED") & (upper_text("c_final_disb_yn") == "Y")
              & (_n("principal_outstanding") > 0), "live"),
        _flag(amount >= 300_000, "min_amount"),
        _flag(tenor <= longest_tenure(amount), "bajaj_tenure"),
        _flag((sanction >= 300_000) & (sanction <= 20_000_000), "sanction_range"),
        _flag(_n("balance_tenure", 9999) <= 174, "balance_tenure_ok"),
        _flag(tenor <= 180, "original_tenure_ok"),
        _flag((F.upper(F.coalesce(F.col("npa_flag"), F.lit("N"))) == "N") & (_n("i_cur_dpd") < 30),
              "current_status_ok"),
        _flag(F.upper(F.coalesce(F.col("c_cov_restructure"), F.lit("N"))) != "Y", "not_restructured_flag"),
    )


def conduct_rule_flags(loans: DataFrame, status: DataFrame, presentations: DataFrame,
                       restructures: DataFrame, dates: ReportingDates) -> DataFrame:
    """Repayment-conduct rules on delinquency and bounce history at the cutoff."""
    restructured = restructured_loans(restructures).select(
        F.col("loan_number").alias("sz_loan_account_no"), F.lit(1).alias("_r"))
    rows = (loans.select(*LOAN_KEY, "c_cov_morat")
            .join(dpd_summary(status, dates), LOAN_KEY, "left")
            .join(bounce_counts(presentations, dates), LOAN_KEY, "left")
            .join(restructured, "sz_loan_account_no", "left"))
    return rows.select(
        *LOAN_KEY,
        _flag(F.col("_r").isNull() & (F.upper(F.coalesce(F.col("c_cov_morat"), F.lit("N"))) != "Y")
              & (_n("ever_npa") == 0) & (_n("ever_bucket") == 0), "never_adverse"),
        _flag((_n("ever_30_dpd_6m") == 0) & (_n("max_dpd_18m") < 30) & (_n("overdue_principal_lm") <= 1000)
              & (_n("overdue_interest_lm") <= 1000), "bajaj_dpd_ok"),
        _flag((_n("overdue_principal_lm") == 0) & (_n("overdue_interest_lm") == 0), "overdue_zero"),
        _flag(_n("max_dpd_ever") < 90, "peak_ever_ok"),
        _flag(_n("max_dpd_18m") < 30, "dpd_18m_ok"),
        _flag(_n("bounce_count_l12m") == 0, "no_bounce_12m"),
    )


def loan_seasoning(loans: DataFrame, assets: DataFrame, as_of: dt.date) -> DataFrame:
    """Seasoning days and months on book, anchored on the registry date, else first disbursal."""
    cersai = collateral_summary(assets).select("entity", "sz_application_no", "dt_cersai")
    rows = loans.select(*LOAN_KEY, "sz_application_no", "first_disbursement_date").join(
        cersai, ["entity", "sz_application_no"], "left")
    anchor = F.coalesce(F.col("dt_cersai"), F.col("first_disbursement_date"))
    return rows.select(*LOAN_KEY, fields.seasoning_days(anchor, as_of).alias("seasoning_days"),
                       fields.months_on_book(anchor, as_of).alias("mob"))


def bajaj_bounce_rule(loans: DataFrame, assets: DataFrame, presentations: DataFrame,
                      dates: ReportingDates) -> DataFrame:
    """Bounce norms that tighten with months on book."""
    rows = loan_seasoning(loans, assets, dates.as_of).join(bounce_counts(presentations, dates), LOAN_KEY, "left")
    mob, b3, b6, b12 = F.col("mob"), _n("bounce_count_l3m"), _n("bounce_count_l6m"), _n("bounce_count_l12m")
    ok = (((mob <= 6) & (b6 == 0)) | ((mob > 6) & (mob <= 12) & (b3 == 0) & (b6 <= 1))
          | ((mob > 12) & (b3 == 0) & (b6 <= 1) & (b12 <= 2)))
    return rows.select(*LOAN_KEY, "mob", _flag(ok, "bounce_ok"))


def occupation_rule(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Whether each loan's borrower has a blacklisted occupation (no borrower passes)."""
    rows = loan_borrowers(loans, applicants, [], ["sz_primary_occupation"])
    return rows.select(*LOAN_KEY, "i_applicant_id",
                       _flag(~contains_any(upper_text("sz_primary_occupation"), BLACKLISTED_OCCUPATIONS),
                             "occupation_ok"))


def _loan_collateral(loans: DataFrame, assets: DataFrame) -> DataFrame:
    summary = collateral_summary(assets)
    return loans.join(summary, ["entity", "sz_application_no"], "left")


def collateral_rule_flags(loans: DataFrame, applications: DataFrame, assets: DataFrame) -> DataFrame:
    """Current LTV and the home-equity property, share and LTV rules of both buyers."""
    rows = _loan_collateral(loans.select(*LOAN_KEY, "sz_application_no", "principal_outstanding"), assets).join(
        applications.select("entity", "sz_application_no", "ltv_wo_insurance"), ["entity", "sz_application_no"],
        "left")
    t, s = lower_text("property_type"), lower_text("property_subtype")
    prefixes, blocked = ["residential", "commercial", "mix"], ["industrial", "plot", "vacant"]
    return rows.select(
        *LOAN_KEY,
        fields.current_ltv(F.coalesce(F.col("principal_outstanding"), F.lit(0)), "total_property_value")
        .alias("calculated_ltv"),
        _flag((_n("plot_count") == 0) & (_n("industrial_shed_count") == 0)
              & ~upper_text("property_type").contains("VACANT") & ~upper_text("property_subtype").contains("VACANT")
              & (_n("residential_pct") >= 80), "bajaj_property_ok"),
        _flag((_n("total_property_value") > 0) & (_n("ltv_wo_insurance", 999) <= 70), "abfl_ltv_ok"),
        _flag((starts_with_any(t, prefixes) | starts_with_any(s, prefixes))
              & ~contains_any(t, blocked) & ~contains_any(s, blocked), "abfl_property_ok"),
    )


def age_rule_flags(loans: DataFrame, applicants: DataFrame, as_of: dt.date) -> DataFrame:
    """Each buyer's age rule by current age, age at maturity and profile."""
    rows = loan_borrowers(loans, applicants, ["maturity_date"], ["dt_birth_date", "income_program"])
    age = fields.age_current("dt_birth_date", as_of)
    mat = fields.age_at_maturity("dt_birth_date", "maturity_date")
    profile = F.when(F.col("i_applicant_id").isNull(), F.lit("OTHER")).otherwise(fields.profile_type("income_program"))
    oldest = F.coalesce(*[F.when(profile == name, most) for name, most in OLDEST_AT_MATURITY.items()])
    abfl = (age >= 18) & (mat <= oldest)
    return rows.select(*LOAN_KEY, "i_applicant_id", _flag((age >= 21) & (mat <= 75), "bajaj_age_ok"),
                       _flag(abfl, "abfl_age_ok"))


def bajaj_ltv_rule(loans: DataFrame, applicants: DataFrame, assets: DataFrame) -> DataFrame:
    """Current LTV cap, relaxed for scores above 750 or self-occupied property."""
    rows = loan_borrowers(loans, applicants, ["principal_outstanding"], ["sz_cibil_score"])
    rows = _loan_collateral(rows, assets)
    ltv = F.coalesce(fields.current_ltv(F.coalesce(F.col("principal_outstanding"), F.lit(0)),
                                        "total_property_value"), F.lit(999.0))
    score = F.when(F.col("i_applicant_id").isNull(), F.lit(-10)).otherwise(fields.clean_score("sz_cibil_score"))
    return rows.select(*LOAN_KEY, "i_applicant_id", _flag(ltv < ltv_cap(score, F.col("property_occupation")), "ltv_ok"))


def msme_product_flag(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Small-business product flag and the pre-approved/RCF tag."""
    rows = loans.select(*LOAN_KEY, "sz_application_no", "sz_product_desc", "sz_portfolio_desc").join(
        applications.select("entity", "sz_application_no", "portfolio_description"),
        ["entity", "sz_application_no"], "left")
    return rows.select(*LOAN_KEY,
                       fields.msme_flag("sz_product_desc", "sz_portfolio_desc", "portfolio_description")
                       .alias("msme_flag"),
                       fields.product_tag("sz_product_desc").alias("product_tag"))
