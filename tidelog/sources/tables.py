"""Loading archived tables and turning archive rows into records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession



def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir \
        else f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; scans stay lazy so filters and
    column pruning reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def records(archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record of a topic archive.

    An archive may hold a record several times as exact copies: rows equal
    in (topic, partition, offset) are equal in every column. So a distinct
    over all columns collapses them with a hash aggregate (map-side partial
    dedupe, then a shuffle on the whole row's hash, balanced even when one
    partition or key is hot). Deduplicating on the three key columns alone
    would need first() buffers for binary and array columns, which forces a
    sort-based aggregate.

    `columns` limits the result to the record id and those columns before
    the distinct (copies are equal in every column, so this still gives one
    row per record) and lets the Parquet scan skip the rest, such as values
    and headers.
    """
    if columns:
        keep = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
        archive = archive.select(*keep)
    return archive.distinct()


def load_records(spark: SparkSession, base_dir: str, *names: str, columns: list[str] | None = None) -> DataFrame:
    """Records of one or more topic archives, unioned by column name
    (optionally only the record id and `columns`)."""
    frames = [load(spark, base_dir, n) for n in names]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return records(df, columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a DataFrame as a Parquet table (optionally partitioned)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return it read back; this also cuts the lineage.

    Columns that become folder names keep their type: topic "0042" stays text.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def union_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
