"""Jobs over raw instrument files (``instrument_files``, as a binary-file listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohmflow.functions import MAX_EXPORT_HZ
from ohmflow.operators import kk as KK
from ohmflow.operators.summary import SUMMARY_COLUMNS, export_rectangular, replicate_stats
from ohmflow.plans.common import join_keys, write_and_read
from ohmflow.session import new_work_dir
from ohmflow.sinks import write_group_csv
from ohmflow.sources import instrument as I
from ohmflow.sources import tables

NESTED_POINT_COLUMNS = ["path", "sample_id", "folder", "file_name", "temp_c", "file_temp_c",
                        "trial", "point_idx", "freq_hz", "z_mod", "z_phz"]
STATUS_COLUMNS = ["path", "sample_id", "status", "n_points"]
UNION_COLUMNS = ["source", "sample_id", "path", "folder", "file_name", "temp_c", "trial",
                 "point_idx", "freq_hz", "z_mod", "z_phz"]


def parse_nested(files: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, per-file status) of nested ingestion over a binary-file listing, batch or stream."""
    parsed = I.parse_files(files)
    points, _ = _nested_results(I.parsed_once(parsed), samples)
    _, report = _nested_results(parsed, samples)   # needs no numbers, so that they are never parsed for it
    return points, report


def parse_nested_once(files: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for jobs that use both results: a stored table of parsed files serves them."""
    return _nested_results(write_and_read(I.parse_files(files), files.sparkSession, "parsed_files"), samples)


def _nested_results(parsed: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    status = I.nested_status(parsed, samples)
    points = I.nested_points(status)
    report = status.select("path", F.col("sample_dir").alias("sample_id"), "status", "n_points")
    return points, report


def ingest_nested_files(spark: SparkSession, files: DataFrame, samples: DataFrame):
    """Write the points table (partitioned by ``temp_c``) and the status table.

    Returns both tables as read back from storage.
    """
    points, report = parse_nested_once(files, samples)
    report = write_and_read(report, spark, "file_status")
    points = write_and_read(points, spark, "points", partition_by=["temp_c"])
    return points, report


def ingest_nested_sweeps(spark, data_dir):
    files = tables.instrument_files(spark, data_dir)
    points, _ = ingest_nested_files(spark, files, tables.samples(spark, data_dir))
    return points.select(*NESTED_POINT_COLUMNS)


def file_status(spark, data_dir):
    _, report = parse_nested(tables.instrument_files(spark, data_dir),
                             tables.samples(spark, data_dir))
    return report


def ingest_flat_folders(spark, data_dir):
    return I.flat_points(I.locate_sections(tables.instrument_files(spark, data_dir)))


def load_samples_strictly(spark: SparkSession, files: DataFrame, samples: DataFrame) -> dict:
    """Load each sample's sweep files all or nothing.

    A sweep file without a marker or a measured column fails its sample; a file
    without data rows does not. Returns the stored tables ``samples`` (one row
    for each sample with a sweep file), ``points`` of the samples that loaded and
    ``bad_files`` with their reasons. Nothing is written of a sample before all
    its files are known to be good.
    """
    points, report = parse_nested_once(files, samples)
    bad = F.col("status").isin("no_marker", "missing_column")
    counting = report.where(bad | F.col("status").isin("no_rows", "parsed"))
    bad_files = write_and_read(counting.where(bad).select("sample_id", "path", F.col("status").alias("reason")), spark, "bad_files")
    loaded = F.col("n_bad") == 0
    per_sample = counting.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(bad).alias("n_bad"),
        F.min(F.when(bad, F.col("path"))).alias("first_bad_path"), F.sum("n_points").alias("_points"))
    per_sample = write_and_read(per_sample.select(
        "sample_id", F.when(loaded, "loaded").otherwise("failed").alias("status"), "n_files", "n_bad",
        "first_bad_path", F.when(loaded, F.col("_points")).otherwise(0).alias("n_points")), spark, "sample_loads")
    failed = per_sample.where("status = 'failed'").select("sample_id")
    points = write_and_read(points.join(failed, "sample_id", "left_anti").select(*NESTED_POINT_COLUMNS), spark, "loaded_points", ["temp_c"])
    return {"samples": per_sample, "points": points, "bad_files": bad_files}


def strict_ingest_samples(spark, data_dir):
    """Which samples loaded whole, with their files and points, and the first bad file of the others."""
    return load_samples_strictly(spark, tables.instrument_files(spark, data_dir), tables.samples(spark, data_dir))["samples"]


def validate_archive(spark: SparkSession, files: DataFrame, samples: DataFrame, max_hz: float = MAX_EXPORT_HZ) -> dict:
    """From raw instrument files to one Kramers-Kronig verdict per sample and temperature.

    Returns the stored tables ``points``, ``status`` of every file, ``averages``
    over trials, ``spectra`` (averages up to ``max_hz``, also written as one CSV
    per sample and temperature under ``csv``) and ``verdicts``. A group whose
    spectrum can't be tested has an error in place of a verdict.
    """
    keys = ["sample_id", "temp_c"]
    points, status = ingest_nested_files(spark, files, samples)
    averages = write_and_read(replicate_stats(points).select(*SUMMARY_COLUMNS), spark, "archive_averages", ["temp_c"])
    spectra = write_and_read(export_rectangular(averages, max_hz), spark, "archive_spectra")
    csv = write_group_csv(spectra, new_work_dir(spark, "archive_csv"), keys, [F.col("freq_hz").desc()])
    groups = points.groupBy(*keys).agg(F.count_distinct("path").alias("n_files"))
    kept = spectra.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kept"))
    tested = KK.kk_summary(KK.kk_test(spectra, keys, "fixed", keep_equal=True), keys)
    verdicts = join_keys(join_keys(groups, kept, keys, "left"), tested.withColumn("_tested", F.lit(True)), keys, "left").select(
        *keys, "n_files", F.coalesce("_kept", F.lit(0)).cast("long").alias("n_kept"), "mu", "verdict", "kk_score",
        F.when(F.col("_tested").isNull(), "no_points").otherwise(F.col("error")).alias("error"))
    return {"points": points, "status": status, "averages": averages, "spectra": spectra, "csv": csv,
            "verdicts": write_and_read(verdicts, spark, "archive_verdicts")}


def validate_instrument_archive(spark, data_dir):
    """The Kramers-Kronig verdict of every sample and temperature in the archive."""
    return validate_archive(spark, tables.instrument_files(spark, data_dir), tables.samples(spark, data_dir))["verdicts"]


def run_counts(report: DataFrame) -> DataFrame:
    """Per sample folder: files seen, files parsed and the points they gave."""
    parsed = F.col("status") == "parsed"
    return report.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("files_seen"),
        F.count_if(parsed).alias("files_parsed"),
        F.sum(F.when(parsed, F.col("n_points")).otherwise(0)).cast("long").alias("points"))


def ingest_run_counts(spark, data_dir):
    return run_counts(file_status(spark, data_dir))


def temperature_mismatch_files(spark, data_dir):
    return I.temperature_mismatches(tables.instrument_files(spark, data_dir))


def union_point_sources(spark, data_dir):
    """Points parsed from files stacked with landed points, duplicates kept."""
    points, _ = parse_nested(tables.instrument_files(spark, data_dir),
                             tables.samples(spark, data_dir))
    parsed = points.withColumn("source", F.lit("files")).select(*UNION_COLUMNS)
    landed = tables.sweep_points(spark, data_dir).withColumn("source", F.lit("landed"))
    return parsed.unionByName(landed.select(*UNION_COLUMNS))


def open_circuit_settling(spark, data_dir):
    return I.open_circuit_runs(tables.instrument_files(spark, data_dir))


__all__ = ["open_circuit_settling", "parse_nested", "parse_nested_once", "ingest_nested_files", "ingest_nested_sweeps", "file_status",
           "load_samples_strictly", "strict_ingest_samples",
           "validate_archive", "validate_instrument_archive", "ingest_flat_folders", "run_counts", "ingest_run_counts",
           "temperature_mismatch_files", "union_point_sources"]
