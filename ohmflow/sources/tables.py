"""Readers for the stored lab tables.

Each table is one Parquet dataset under a data folder: ``samples``,
``sweep_points``, ``instrument_files``, ``workbook_cells``, ``rect_spectra``
and ``circuit_models``. Reading goes through ``spark.read.parquet`` so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("samples", "sweep_points", "instrument_files", "workbook_cells",
          "rect_spectra", "circuit_models")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data folder."""
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def samples(spark, data_dir):
    return read_table(spark, data_dir, "samples")


def sweep_points(spark, data_dir):
    return read_table(spark, data_dir, "sweep_points")


def instrument_files(spark, data_dir):
    return read_table(spark, data_dir, "instrument_files")


def workbook_cells(spark, data_dir):
    return read_table(spark, data_dir, "workbook_cells")


def rect_spectra(spark, data_dir):
    return read_table(spark, data_dir, "rect_spectra")


def circuit_models(spark, data_dir):
    return read_table(spark, data_dir, "circuit_models")


def series_points(spark, data_dir):
    return read_table(spark, data_dir, "series_points")


def instruments(spark, data_dir):
    return read_table(spark, data_dir, "instruments")
