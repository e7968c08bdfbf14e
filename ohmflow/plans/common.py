"""Shared steps of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ohmflow.operators.landings import current_rows, eis_rows
from ohmflow.operators.summary import replicate_stats
from ohmflow.session import new_work_dir
from ohmflow.sources import tables


def current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the landed sweep points."""
    return current_rows(tables.sweep_points(spark, data_dir))


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate statistics of the current impedance sweep rows."""
    return replicate_stats(eis_rows(current_points(spark, data_dir)))


def join_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a missing temperature is a group)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    for k in keys:
        joined = joined.drop(right[k])
    return joined


def cluster_for_write(df: DataFrame, partition_by) -> DataFrame:
    """Lay rows out so a partitioned write makes few files and no straggler.

    Uses Spark's rebalance: rows are hashed on the partition columns, then
    adaptive execution splits any partition larger than the advisory size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) and merges small
    ones. A partition value holding a third of all rows is therefore written
    by as many tasks as its size needs, each value still gets few files, and
    no sampling pass re-runs the upstream plan.
    """
    return df.hint("rebalance", *partition_by)


def write_and_read(df: DataFrame, spark: SparkSession, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back.

    The read-back keeps the written schema (partition columns included) and the
    column order of ``df``.
    """
    location = new_work_dir(spark, name)
    out = cluster_for_write(df, partition_by) if partition_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)
