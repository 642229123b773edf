"""Choose loans for a sale under limits on the whole amount and on groups of loans.

Loans are taken in ascending order of their amount. A loan is in as soon as it fits
together with all loans before it that may still come in, in each of its groups;
it is out as soon as it doesn't fit beside those already in. Both follow from
running totals, so every pass decides many loans at once, the smallest open one
always among them, and passes are repeated until none is open. The result breaks no
limit, and no loan left out could be added.

A group can hold a large part of the book. Running totals are therefore taken
within ranges of the order, and the ranges' sums, a small table, are added up.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpool.operators.serial import bucket_bounds, bucket_of
from loanpool.session import shared_folder

EXACT = "decimal(38,2)"


def _with_totals(loans: DataFrame, group: str) -> DataFrame:
    """Add, per group of the loan: ``_in``, the amount already in, and ``_before``, the open amount up to and with the loan."""
    amount_in = F.sum(F.when(F.col("_state") == 1, F.col("amount")).otherwise(0))
    amount_open = F.sum(F.when(F.col("_state") == 0, F.col("amount")).otherwise(0))
    # One row per group and range of the order.
    of_group = Window.partitionBy("_group")
    earlier = of_group.orderBy("_range_no").rowsBetween(Window.unboundedPreceding, -1)
    sums = loans.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_range_no")).agg(amount_in.alias("_i"), amount_open.alias("_o")).select(
        "_group", "_range_no", F.sum("_i").over(of_group).alias("_in"), F.coalesce(F.sum("_o").over(earlier), F.lit(0)).alias("_earlier"))
    in_range = Window.partitionBy(group, "_range").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    return (loans.where("_state = 0").withColumn("_so_far", F.sum("amount").over(in_range))
            .join(sums, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_range_no")))
            .withColumn("_before", F.col("_earlier") + F.col("_so_far")).drop("_group", "_range_no", "_earlier", "_so_far"))


def choose_within_limits(loans: DataFrame, amount: str, limits: Mapping[str, Decimal], keys: list[str]) -> DataFrame:
    """``loans`` with ``in_pool``: a choice in which the amounts of no group exceed its limit and to which no loan can be added.

    ``limits`` gives, for each column that names a loan's group, the limit of every
    such group; a column with one value limits the whole. Group columns hold no NULL,
    amounts are above zero, and ``keys`` tell loans apart.
    """
    shared_folder(loans.sparkSession)
    # Equal amounts are told apart by a fraction of a hundredth.
    tie = F.pmod(F.xxhash64(*keys), F.lit(10**12)).cast("decimal(38,18)") / F.lit(Decimal(10**15))
    order = (F.col(amount) + tie).cast("decimal(38,18)")
    base = loans.select(*keys, *limits, F.col(amount).cast(EXACT).alias("amount"), order.alias("_order")).checkpoint()
    decided = base.withColumn("_range", bucket_of(F.col("_order"), bucket_bounds(base, "_order"))).withColumn("_state", F.lit(0))
    while not decided.where("_state = 0").isEmpty():
        judged = reduce(DataFrame.unionByName, [_with_totals(decided, group).select(
            *keys, (F.col("_in") + F.col("_before") <= limit).alias("_fits"), (F.col("_in") + F.col("amount") > limit).alias("_full"))
            for group, limit in limits.items()])
        verdict = judged.groupBy(*keys).agg(F.when(F.max("_full"), -1).when(F.min("_fits"), 1).otherwise(0).alias("_verdict"))
        decided = decided.join(verdict, keys, "left").withColumn("_state", F.coalesce("_verdict", "_state")).drop("_verdict").checkpoint()
    return loans.join(decided.select(*keys, (F.col("_state") == 1).alias("in_pool")), keys)
