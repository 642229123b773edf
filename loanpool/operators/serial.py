"""Gap-free serial numbers in key order, without a single-task window.

A window with no partition clause sorts and numbers every row in one task.
Instead the key range is cut into ordered buckets at boundaries taken from a
bounded sample, each bucket is numbered with its own window, and each bucket's
start offset (a cumulative count, one value per bucket) is added. The bucket is
a deterministic function of the key, so every recomputation agrees with the
counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The same for every number of rows, so neither the plan nor what reaches the driver grows.
BUCKETS = 64
SAMPLE_PER_BUCKET = 64


def bucket_bounds(df: DataFrame, order_by: str, buckets: int = BUCKETS) -> list:
    """Values that cut ``df`` into about ``buckets`` parts of equal size, from a bounded sample of ``order_by``."""
    keys = df.select(order_by).where(F.col(order_by).isNotNull())
    sample = sorted(r[0] for r in keys.orderBy(F.xxhash64(order_by), order_by).limit(buckets * SAMPLE_PER_BUCKET).collect())
    return sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []


def bucket_of(key: Column, bounds: list) -> Column:
    """Index of the bucket holding ``key``: a balanced tree of comparisons.

    A NULL key sorts first, as in an ascending window, so it goes to bucket 0.
    """
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))
    return F.when(key.isNull(), F.lit(0)).otherwise(build(0, len(bounds)))


def serial_number(df: DataFrame, order_by: str, out: str = "sl_no", buckets: int = BUCKETS) -> DataFrame:
    """Number ``df`` 1..N by ``order_by`` (ascending, unique keys) across many tasks."""
    bounds = bucket_bounds(df, order_by, buckets)
    keyed = df.withColumn("_bucket", bucket_of(F.col(order_by), bounds))
    counts = dict(keyed.groupBy("_bucket").count().collect())
    offsets = [0, *accumulate(counts.get(b, 0) for b in range(len(bounds)))]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    w = Window.partitionBy("_bucket").orderBy(order_by)
    return keyed.withColumn(out, (F.row_number().over(w) + offset).cast("long")).drop("_bucket")
