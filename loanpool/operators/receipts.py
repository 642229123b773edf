"""Which receipt paid which instalment when the oldest dues are served first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.fields import lit_date
from loanpool.operators.history import LOAN_KEY

# Presentation results are known for due dates from here on.
FIRST_PRESENTED = dt.date(2020, 4, 1)


def receipts_on_due_dates(installments: DataFrame, presentations: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """The dues up to the cutoff, and a receipt of a date's whole dues wherever a presentation of that date cleared within the month.

    The book holds no amounts received, so cleared presentations stand in for them.
    """
    money = lambda c: F.coalesce(F.col(c), F.lit(0))
    dues = installments.where(F.col("dt_installmentdue").between(lit_date(FIRST_PRESENTED), lit_date(cutoff))).select(
        *LOAN_KEY, "i_installment_no", F.col("dt_installmentdue").alias("due_date"),
        (money("principal_amt") + money("interest_amt")).cast("decimal(18,2)").alias("due_amount")).where("due_amount > 0")
    cleared = presentations.where(F.col("bounce_status_same_month") == "CLEAR").select(*LOAN_KEY, F.col("dt_installmentdue").alias("due_date"))
    # Files of presentations are small for their many rows, so Spark would take them for a table to send everywhere.
    receipts = dues.join(cleared.hint("merge"), [*LOAN_KEY, "due_date"], "left_semi").groupBy(*LOAN_KEY, F.col("due_date").alias("receipt_date")).agg(
        F.sum("due_amount").alias("received"))
    return dues, receipts


def allocate_receipts(dues: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per due and receipt that paid a part of it; a due that got nothing has one row without a receipt.

    Laid end to end, a loan's dues and its receipts are two ways to cut up one line of
    money. Each piece between neighbouring cuts belongs to the due and to the receipt
    that end next, which a window finds without comparing dues with receipts. What
    receipts hold beyond all dues is left over.
    """
    due = F.struct("i_installment_no", "due_date", "due_amount")
    in_order = Window.partitionBy(*LOAN_KEY)
    due_ends = dues.select(*LOAN_KEY, F.sum("due_amount").over(in_order.orderBy("due_date", "i_installment_no").rowsBetween(
        Window.unboundedPreceding, 0)).alias("end"), due.alias("due"), F.lit(None).cast("date").alias("receipt_date"))
    receipt_ends = receipts.select(*LOAN_KEY, F.sum("received").over(in_order.orderBy("receipt_date").rowsBetween(
        Window.unboundedPreceding, 0)).alias("end"), F.lit(None).cast(due_ends.schema["due"].dataType).alias("due"), "receipt_date")
    along = in_order.orderBy("end", F.col("due").isNull(), "receipt_date")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    money = lambda c: c.cast("decimal(18,2)")
    pieces = due_ends.unionByName(receipt_ends).select(
        *LOAN_KEY, (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("piece"),
        F.first("due", ignorenulls=True).over(onward).alias("due"), F.first("receipt_date", ignorenulls=True).over(onward).alias("receipt_date"))
    paid = F.when(F.col("receipt_date").isNotNull(), F.col("piece")).otherwise(0)
    of_due = Window.partitionBy(*LOAN_KEY, "due")
    parts = pieces.where("piece > 0 and due is not null").select("*", paid.alias("paid"), F.sum(paid).over(of_due).alias("paid_in_all"))
    return parts.where("receipt_date is not null or paid_in_all = 0").select(
        *LOAN_KEY, "due.*", "receipt_date", money(F.col("paid")).alias("paid"), money(F.col("due.due_amount") - F.col("paid_in_all")).alias("unpaid"))
