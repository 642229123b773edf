"""What a pool's buyer is due month by month, from the stored repayment schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.fields import lit_date
from loanpool.operators.history import LOAN_KEY


def pool_cash_flows(pool: DataFrame, installments: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per month after the cutoff: loans with an instalment due, amounts due and the balance left.

    A loan with several instalments in a month counts with the closing balance of
    the last one. Nothing is projected beyond the stored schedules.
    """
    money = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(18,2)")
    total = lambda name: money(F.sum(name)).alias(name)
    due = installments.where(F.col("dt_installmentdue") > lit_date(cutoff)).join(pool.select(*LOAN_KEY), LOAN_KEY, "left_semi")
    by_loan = due.groupBy(*LOAN_KEY, F.trunc("dt_installmentdue", "month").alias("due_month")).agg(
        F.sum("principal_amt").alias("principal_due"), F.sum("interest_amt").alias("interest_due"),
        F.max(F.struct("i_installment_no", "f_closing_bal"))["f_closing_bal"].alias("closing_balance"))
    by_month = by_loan.groupBy("due_month").agg(
        F.count("*").alias("loans"), total("principal_due"), total("interest_due"), total("closing_balance"))
    so_far: Column = F.sum("principal_due").over(Window.orderBy("due_month"))  # a row for each month, however large the pool
    return by_month.select("due_month", "loans", "principal_due", "interest_due",
                           money(F.col("principal_due") + F.col("interest_due")).alias("total_due"), "closing_balance",
                           money(so_far).alias("cumulative_principal"))
