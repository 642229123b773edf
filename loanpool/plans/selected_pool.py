"""What is done with the loans that passed a buyer's rules: the breakdown a buyer asks for, and a choice of limited size."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.dates import ReportingDates
from loanpool.operators.history import LOAN_KEY
from loanpool.operators.pool_limits import choose_within_limits
from loanpool.plans.party_tapes import APP_KEY, target_loans
from loanpool.sources.book import Book

# Largest parts of the selected principal that a sale takes: in all, per region, and per customer of a pool.
WHOLE_SHARE, REGION_SHARE, CUSTOMER_SHARE = 2, 8, 20
MILLION = 1_000_000


def selected_loans(book: Book, dates: ReportingDates, mode: str = "675") -> DataFrame:
    """The loans selected for the applicant tape, once per pool, with their loan row and the application's region."""
    loans = book.loans.select(*LOAN_KEY, "sz_application_no", "sz_customer_no", "sz_product_desc", "sz_repayment_mode", "loan_amount_with_insurance",
                              "f_curr_interestrate", "first_disbursement_date", "principal_outstanding")
    return (target_loans(book, dates, mode).select("pool_type", *LOAN_KEY).join(loans, LOAN_KEY)
            .join(book.applications.select(*APP_KEY, "region"), APP_KEY, "left"))


def pool_stratification(selected: DataFrame) -> DataFrame:
    """Per pool, dimension and band: loans, principal, its share of the pool and the average rate weighted by principal.

    Each loan becomes one row per dimension, so one aggregation serves them all.
    """
    whole = lambda c, unit=1: F.floor(F.col(c) / unit).cast("long").cast("string")
    bands = {"all": F.lit("all"), "region": F.col("region"), "product": F.col("sz_product_desc"),
             "repayment": F.upper(F.trim("sz_repayment_mode")), "ticket": whole("loan_amount_with_insurance", MILLION),
             "rate": whole("f_curr_interestrate"), "year": F.year("first_disbursement_date").cast("string")}
    rows = selected.select("pool_type", "principal_outstanding", "f_curr_interestrate", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), band.alias("band")) for name, band in bands.items()])))
    weight = F.when(F.col("f_curr_interestrate").isNotNull(), F.col("principal_outstanding").cast("double"))
    strata = rows.groupBy("pool_type", "dimension", "band").agg(
        F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("principal_outstanding"), F.lit(0)).cast("decimal(28,2)").alias("principal"),
        F.try_divide(F.sum(weight * F.col("f_curr_interestrate")), F.sum(weight)).alias("average_rate"))
    # A row per band: small, whatever the pool holds.
    in_pool = F.sum(F.when(F.col("dimension") == "all", F.col("principal"))).over(Window.partitionBy("pool_type"))
    share = F.try_divide(F.col("principal").cast("double"), in_pool.cast("double"))
    return strata.select("pool_type", "dimension", "band", "loans", "principal", share.alias("share"), "average_rate")


def pool_within_limits(selected: DataFrame) -> DataFrame:
    """The selected loans with principal outstanding, and which of them a sale of half that principal takes.

    A loan without a region counts to one more region, one without a customer number is a customer of its own.
    """
    loans = selected.where("principal_outstanding > 0").select("pool_type", "sz_loan_account_no", "sz_customer_no", "region", "principal_outstanding")
    total = loans.agg(F.sum("principal_outstanding")).first()[0] or Decimal(0)
    grouped = loans.withColumns({
        "_whole": F.lit(0), "_region": F.coalesce(F.concat(F.lit("="), "region"), F.lit("")),
        "_customer": F.concat_ws("\t", "pool_type", F.coalesce(F.concat(F.lit("="), "sz_customer_no"), "sz_loan_account_no"))})
    limits = {"_whole": total / WHOLE_SHARE, "_region": total / REGION_SHARE, "_customer": total / CUSTOMER_SHARE}
    return choose_within_limits(grouped, "principal_outstanding", limits, ["pool_type", "sz_loan_account_no"]).select(*loans.columns, "in_pool")
