"""Jobs over trial averages (replicate statistics of current sweep rows)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ohmflow.functions import MAX_EXPORT_HZ
from ohmflow.operators import summary as S
from ohmflow.plans.common import summary_of, write_and_read
from ohmflow.session import new_work_dir
from ohmflow.sinks import write_group_csv


def replicate_stats(spark: SparkSession, data_dir: str):
    """Write the summary table partitioned by ``temp_c``; return it."""
    stats = summary_of(spark, data_dir).select(*S.SUMMARY_COLUMNS)
    return write_and_read(stats, spark, "summary", partition_by=["temp_c"])


def export_rectangular(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    """One CSV per sample and temperature, descending frequency; return the rows."""
    rect = S.export_rectangular(summary_of(spark, data_dir), max_hz)
    rect = write_and_read(rect, spark, "rect_averages")
    write_group_csv(rect, new_work_dir(spark, "rect_csv"), ["sample_id", "temp_c"],
                    [F.col("freq_hz").desc()])
    return rect


def frequency_extent(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    return S.frequency_extent(summary_of(spark, data_dir), max_hz)


def bode_first_temperature(spark, data_dir):
    return S.bode_first_temperature(summary_of(spark, data_dir))


def bode_all_temperatures(spark, data_dir):
    return S.bode_series(summary_of(spark, data_dir))


def replicate_spread(spark, data_dir):
    return S.replicate_spread(summary_of(spark, data_dir))


def summary_blocks(spark, data_dir):
    return S.summary_blocks(summary_of(spark, data_dir))


__all__ = ["replicate_stats", "export_rectangular", "frequency_extent",
           "bode_first_temperature", "bode_all_temperatures", "replicate_spread",
           "summary_blocks"]
