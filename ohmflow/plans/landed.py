"""Jobs over the landed sweep points (``sweep_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohmflow.functions import MAX_EXPORT_HZ, polar_to_rect
from ohmflow.operators import landings as L
from ohmflow.operators import layout
from ohmflow.operators.summary import rank_points
from ohmflow.plans.common import current_points, write_and_read
from ohmflow.session import new_work_dir
from ohmflow.sinks import write_group_csv
from ohmflow.sinks.point_store import PointStore
from ohmflow.sources import tables

# The sample that is measured every shift to watch the instrument.
REFERENCE_CELL = "YSZ_ref-cell_A"
# Temperature at which single trials are prepared for validation.
TRIAL_TEMPERATURE_C = 500


def current_sweep_points(spark: SparkSession, data_dir: str, n_buckets: int | None = None) -> DataFrame:
    """Merge all landings into a points table keyed by path; return its rows."""
    points = tables.sweep_points(spark, data_dir)
    store = PointStore(spark, new_work_dir(spark, "current_points"), points.schema, n_buckets)
    store.merge(points)
    return store.points().select(*L.POINT_COLUMNS)


def landing_lateness(spark, data_dir):
    return L.landing_lateness(tables.sweep_points(spark, data_dir))


def landing_duplicates(spark, data_dir):
    return L.landing_duplicates(tables.sweep_points(spark, data_dir))


def quarantine_bad_points(spark, data_dir):
    """Write the clean and quarantine tables; return the quarantined rows."""
    clean, bad = L.split_quarantine(tables.sweep_points(spark, data_dir))
    write_and_read(clean, spark, "clean_points", partition_by=["temp_c"])
    return write_and_read(bad, spark, "quarantine")


def rectangular_points(spark, data_dir):
    return L.rectangular_points(current_points(spark, data_dir))


def trial_counts(spark, data_dir):
    return L.trial_counts(current_points(spark, data_dir))


def sample_measurement_coverage(spark, data_dir):
    return L.sample_coverage(tables.samples(spark, data_dir), current_points(spark, data_dir))


def reference_cell_monthly(spark, data_dir, sample_id: str = REFERENCE_CELL):
    return L.monthly_cell_averages(current_points(spark, data_dir), sample_id)


def sweep_labels(spark, data_dir):
    return layout.sweep_labels(layout.sweep_files(tables.sweep_points(spark, data_dir)))


def sweep_order(spark, data_dir):
    return layout.sweep_order(layout.sweep_files(tables.sweep_points(spark, data_dir)))


def duplicate_trial_labels(spark, data_dir):
    return layout.duplicate_trial_labels(tables.sweep_points(spark, data_dir))


def compile_trials(spark, data_dir):
    """Write the compiled trials partitioned by sample; return them."""
    files = layout.current_sweep_files(tables.sweep_points(spark, data_dir))
    compiled = layout.compile_trials(current_points(spark, data_dir), files)
    return write_and_read(compiled, spark, "compiled_trials", partition_by=["sample_id"])


def clean_trials(current: DataFrame, temp_c: int | None = TRIAL_TEMPERATURE_C,
                 max_hz: float | None = None) -> DataFrame:
    """Complete rows of each sweep, renumbered from 0 as ``pos``, in rectangular form."""
    rows = current.filter(L.complete_point())
    if temp_c is not None:
        rows = rows.filter(F.col("temp_c") == temp_c)
    if max_hz is not None:
        rows = rows.filter(F.col("freq_hz") <= max_hz)
    re, im = polar_to_rect("z_mod", "z_phz")
    ranked = rank_points(rows, ["path"], L.sweep_order_columns(), "pos")
    return ranked.select("path", "sample_id", "temp_c", "point_idx", "pos", "freq_hz",
                         re.alias("z_re"), im.alias("z_im"))


def clean_trial_spectra(spark, data_dir):
    cleaned = clean_trials(current_points(spark, data_dir))
    return cleaned.select("path", "sample_id", "temp_c", "pos", "freq_hz", "z_re", "z_im")


def export_trial_rectangular(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    """One CSV per sweep file up to ``max_hz``; return the exported rows."""
    rows = clean_trials(current_points(spark, data_dir), temp_c=None, max_hz=max_hz)
    rows = write_and_read(rows.select("path", "pos", "freq_hz", "z_re", "z_im"), spark, "trial_rect")
    write_group_csv(rows, new_work_dir(spark, "trial_csv"), ["path"], ["pos"])
    return rows


__all__ = ["current_sweep_points", "landing_lateness", "landing_duplicates",
           "quarantine_bad_points", "rectangular_points", "trial_counts",
           "sample_measurement_coverage", "reference_cell_monthly", "sweep_labels",
           "sweep_order", "duplicate_trial_labels", "compile_trials", "clean_trials",
           "clean_trial_spectra", "export_trial_rectangular"]
