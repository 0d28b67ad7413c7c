"""Running aggregates along a log's order without one task per partition.

A window over (topic, partition) alone has only as much parallelism as the
topic has partitions, and one hot partition becomes one huge task. Here the
order is cut into ranges ("buckets", e.g. offset ranges): each bucket is
totalled, the totals get a prefix aggregate (a small table), and rows get
the prefix of earlier buckets plus a window inside their own bucket. The
bucket table is small, so Spark's adaptive execution broadcasts it after
measuring its actual size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import new_work_dir
from ..sources.tables import write_and_read

# Default bucket width in offsets; data-independent, so the number of
# buckets (and the parallelism) grows with the log.
OFFSET_BUCKET = 1 << 20
# Default bucket width for time-ordered numbering: one second in
# microseconds, so even a burst of traffic spreads over many buckets.
TIME_BUCKET_US = 1_000_000


def offset_bucket(col: str = "offset", width: int = OFFSET_BUCKET) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def time_bucket(col: str = "timestamp", width_us: int = TIME_BUCKET_US) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_us)).cast("long")


def _fn(how: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[how](c)


def _combine(how: str, prefix: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(within, F.lit(0))
    if how == "max":
        return F.greatest(prefix, within)
    return F.least(prefix, within)


def running(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column,
            how: str, out: str, descending: bool = False, inclusive: bool = True) -> DataFrame:
    """Add `out` = `how` (sum/max/min) of `value` over rows of the same `keys`
    that come before (and, if inclusive, at) each row in `order`.

    `bucket` must be non-decreasing along `order` (ascending, or reversed
    when `descending`).
    """
    b, v = "_run_bucket", "_run_value"
    df1 = df.withColumn(b, bucket).withColumn(v, value)
    totals = df1.groupBy(*keys, b).agg(_fn(how, F.col(v)).alias("_run_total"))
    border = F.col(b).desc() if descending else F.col(b).asc()
    wb = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(border) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, b, _fn(how, F.col("_run_total")).over(wb).alias("_run_prefix"))
    ocols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*ocols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    joined = df1.join(prefix, on=[*keys, b], how="left")
    res = joined.withColumn(out, _combine(how, F.col("_run_prefix"), _fn(how, F.col(v)).over(w)))
    return res.drop(b, v, "_run_prefix")


def row_numbers(df: DataFrame, keys: list[str], bucket: Column, order: list[str], out: str) -> DataFrame:
    """1-based row number within `keys` along `order`, computed by bucket."""
    return running(df, keys, bucket, order, F.lit(1).cast("long"), "sum", out)


def running_by_range(df: DataFrame, keys: list[str], order: list[str], value: Column, how: str, out: str,
                     inclusive: bool = True, per_range: int = 1_000_000) -> DataFrame:
    """`running` for rows whose order has no ranges of even size, such as times with bursts.

    The rows are cut into ranges of about `per_range` along keys and order, so
    neither a hot key nor a burst ends up in one task. `df` should be a
    written table, as it is read three times.
    """
    ranges = math.ceil(df.count() / per_range) or 1
    cut = df.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id())
    cut = write_and_read(cut, new_work_dir(df.sparkSession, "ranges"))
    return running(cut, keys, F.col("_range"), order, value, how, out, inclusive=inclusive).drop("_range")


def row_numbers_by_range(df: DataFrame, keys: list[str], order: list[str], out: str, per_range: int = 1_000_000) -> DataFrame:
    """1-based row number within `keys` along `order`, for a written table in any order."""
    return running_by_range(df, keys, order, F.lit(1).cast("long"), "sum", out, per_range=per_range)
