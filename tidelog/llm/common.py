"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidelog.operators.joins import broadcast_if_small
from tidelog.session import new_work_dir, ship_package
from tidelog.sources.tables import load, write_and_read

BATCH_BYTES = str(4 << 20)
# Rows of a narrow table that one task sorts or walks through.
RANGE_ROWS = 50_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage with files that outlive lost executors, gives the
    next join measured sizes, and keeps expensive columns from being computed
    twice.
    """
    return write_and_read(df, new_work_dir(df.sparkSession, name))


def python_tasks(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and hand them texts in small batches.

    Workers keep the memory of their largest batch, so batches are bounded by
    bytes: 10,000 long texts at once would fill an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(spark)


def groups_for(rows: int, per_group: int) -> int:
    """How many groups of about `per_group` rows hold `rows` rows."""
    return max(1, math.ceil(rows / per_group))


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in `gone`, with their columns unchanged.

    Few documents go as a rule, so their ids are sent to the texts, not the
    texts through a shuffle; very many ids fall back to a shuffled join.
    """
    gone = materialise(gone.select("doc_id"), "dropped-ids")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*docs.columns)


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, per_range: int = RANGE_ROWS) -> DataFrame:
    """Number the rows of each key along `order`: `place` from 0, `of` rows in all.

    All rows are cut into ranges of one global order, so the rows of a large
    key lie in several ranges (`range`), and a row's place is the number of its
    key's rows in earlier ranges plus its place in its own. Nulls come first;
    a null key is a key like any other. `df` should be narrow and already
    written, as finding the ranges reads it twice.
    """
    by = [*keys, *order]
    cut = materialise(df.repartitionByRange(groups_for(df.count(), per_range), *by)
                      .withColumn("range", F.spark_partition_id()), name)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(*keys, "range").count().select(
        *[F.col(c).alias(f"_{c}") for c in [*keys, "range"]], F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy(*keys)).alias("of"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*keys, "range"]]
    within = Window.partitionBy(*keys, "range").orderBy(*order)
    return cut.join(counts, same).withColumn("place", F.col("_before") + F.row_number().over(within) - 1) \
        .select(*df.columns, "range", "place", "of")
