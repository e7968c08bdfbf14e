"""Landed sweep points: resolving repeated deliveries and checking them.

A *landing* is the set of rows of one sweep file (``path``) that arrived
together (same ``ingested_at``). Files are re-delivered: some as exact copies,
some again weeks later, some re-measured and overwritten. The *current* rows of
a path are those of its newest landing, with exact duplicate rows kept once.

All operators here shuffle on ``path`` only. A path is one sweep file, at most
a few hundred rows over all its landings, so no partition is dominated by one
key even when one sample owns a large share of all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ohmflow.functions import (is_eis_name, is_present, nan_to_null, polar_to_rect)

POINT_COLUMNS = ["sample_id", "path", "folder", "file_name", "temp_c", "trial",
                 "point_idx", "freq_hz", "z_mod", "z_phz", "measured_at", "ingested_at"]
CONTENT_COLUMNS = ["point_idx", "freq_hz", "z_mod", "z_phz", "measured_at"]


TIE_BREAK_COLUMNS = CONTENT_COLUMNS + ["sample_id", "folder", "file_name", "temp_c", "trial",
                                       "ingested_at"]


def sweep_order_columns():
    """Total order of a sweep's rows: position, then every value (NULL first) to break ties."""
    return [F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS]


#: Rows that one task resolves; more rows take more tasks, so that none needs more memory as a table grows.
TASK_ROWS = 250_000


def spread_by(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` hashed on ``keys`` over enough tasks for ``n_rows``, if the session's shuffle width is too small."""
    tasks = -(-n_rows // TASK_ROWS)
    narrow = tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if narrow else rows


def spread_by_path(points: DataFrame, n_rows: int) -> DataFrame:
    """``points`` spread by sweep file."""
    return spread_by(points, n_rows, "path")


def current_rows(points: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Rows of each path's newest landing, exact duplicates once.

    One shuffle on ``path``: the window takes the newest ``ingested_at`` per
    path, and the de-duplication that follows reuses the same partitioning
    (its grouping keys include ``path``), so it adds no exchange. ``n_rows`` is
    about the number of ``points``, for callers that know it; they are counted otherwise.
    """
    points = spread_by_path(points, points.count() if n_rows is None else n_rows)
    w = Window.partitionBy("path")
    newest = F.max("ingested_at").over(w)
    return (points.withColumn("_newest", newest)
            .filter(F.col("ingested_at") == F.col("_newest"))
            .drop("_newest")
            .dropDuplicates())


def eis_rows(points: DataFrame) -> DataFrame:
    """Rows of impedance sweep files: name has ``_EIS`` and not ``_OCP``."""
    return points.filter(is_eis_name("file_name"))


def landing_lateness(points: DataFrame) -> DataFrame:
    """One row per landing with its delay after the measurement started."""
    landings = (points.groupBy("path", "ingested_at")
                .agg(F.min("sample_id").alias("sample_id"),
                     F.min("measured_at").alias("measured_start"),
                     F.count(F.lit(1)).alias("n_rows")))
    micros = F.expr("timestampdiff(MICROSECOND, measured_start, ingested_at)")
    lag = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    newest = F.max("ingested_at").over(Window.partitionBy("path"))
    return landings.select(
        "path", "ingested_at", "sample_id", "measured_start",
        lag.cast("long").alias("lag_seconds"), "n_rows",
        (F.col("ingested_at") == newest).alias("is_latest"))


def landing_duplicates(points: DataFrame) -> DataFrame:
    """Per path: landings, rows, exact duplicate rows and whether content changed.

    ``content_changed`` compares the multisets of measured rows of the
    landings exactly: a row value that is missing from some landing, or that
    occurs a different number of times in two landings, marks a change.
    Grouping treats NULL as equal to NULL and NaN as equal to NaN.

    Every grouping below has ``path`` among its keys, so a hash exchange on
    ``path`` serves them all and no grouping adds an exchange of its own.
    Branches that read the same columns share that exchange. A path is one
    sweep file, so no partition grows beyond a file's landings.
    """
    points = points.repartition("path")
    per_path = points.groupBy("path").agg(
        F.countDistinct("ingested_at").alias("n_landings"),
        F.count(F.lit(1)).alias("n_rows"))
    distinct_rows = points.dropDuplicates().groupBy("path").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    per_landing = points.groupBy("path", "ingested_at", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("times"))
    per_value = per_landing.groupBy("path", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_with"),
        F.min("times").alias("lo"), F.max("times").alias("hi"))
    changed = (per_value.join(per_path.select("path", "n_landings"), "path")
               .groupBy("path")
               .agg(F.max((F.col("n_with") < F.col("n_landings"))
                          | (F.col("lo") != F.col("hi"))).alias("content_changed")))
    return (per_path.join(distinct_rows, "path").join(changed, "path")
            .select("path", "n_landings", "n_rows",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_duplicates"),
                    (F.col("content_changed") & (F.col("n_landings") > 1)).alias("content_changed")))


def quarantine_reason() -> Column:
    """First failed check of a landed point, or NULL for a valid row."""
    f, m, p = F.col("freq_hz"), F.col("z_mod"), F.col("z_phz")
    return (F.when(~is_present(f), "no_frequency")
            .when(f <= 0, "bad_frequency")
            .when(~is_present(m), "no_magnitude")
            .when(m < 0, "bad_magnitude")
            .when(~is_present(p), "no_phase")
            .when((p < -180) | (p > 180), "bad_phase")
            .when(F.col("temp_c").isNull(), "no_temperature"))


def split_quarantine(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with their reason)."""
    tagged = points.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "path", "point_idx", "ingested_at", "reason")
    return clean, bad


def rectangular_points(current: DataFrame) -> DataFrame:
    """Every point in real and imaginary form, phase sign as stored."""
    re, im = polar_to_rect("z_mod", "z_phz")
    return current.select("path", "ingested_at", "point_idx", "freq_hz",
                          re.alias("z_re"), im.alias("z_im"))


def complete_point() -> Column:
    """Frequency, magnitude and phase all present (neither NULL nor NaN)."""
    return is_present("freq_hz") & is_present("z_mod") & is_present("z_phz")


def trial_counts(current: DataFrame) -> DataFrame:
    """Per sample and temperature: sweep files, points, complete points."""
    return current.groupBy("sample_id", "temp_c").agg(
        F.countDistinct("path").alias("n_trials"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(complete_point()).alias("n_complete"))


def sample_coverage(samples: DataFrame, current: DataFrame) -> DataFrame:
    """Per registered sample: sweeps, temperatures and measurement span."""
    per_sample = current.groupBy("sample_id").agg(
        F.countDistinct("path").alias("n_sweeps"),
        F.countDistinct("temp_c").alias("n_temperatures"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"))
    return (samples.select("sample_id", "host", "dopant")
            .join(per_sample, "sample_id", "left")
            .select("sample_id", "host", "dopant",
                    F.coalesce("n_sweeps", F.lit(0)).cast("long").alias("n_sweeps"),
                    F.coalesce("n_temperatures", F.lit(0)).cast("long").alias("n_temperatures"),
                    "first_measured_at", "last_measured_at"))


def utc_month(ts, wall_clock: bool) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone.

    ``wall_clock`` timestamps (without zone) are UTC wall-clock readings, so
    their date is the UTC date; zoned timestamps go through epoch days.
    """
    ts = ts if isinstance(ts, Column) else F.col(ts)
    if wall_clock:
        return F.trunc(F.to_date(ts), "month")
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def monthly_cell_averages(current: DataFrame, sample_id: str) -> DataFrame:
    """Monthly means of one sample per temperature and exact frequency.

    A sweep's month is that of its first measured point, with or without a frequency.
    """
    rows = current.filter(F.col("sample_id") == sample_id)
    start = F.min("measured_at").over(Window.partitionBy("path"))
    wall_clock = isinstance(current.schema["measured_at"].dataType, TimestampNTZType)
    rows = rows.withColumn("month", utc_month(start, wall_clock))
    return rows.filter(is_present("freq_hz")).groupBy("temp_c", "month", "freq_hz").agg(
        F.countDistinct("path").alias("n_sweeps"),
        F.avg(nan_to_null("z_mod")).alias("z_mod_avg"),
        F.avg(nan_to_null("z_phz")).alias("z_phz_avg"))


__all__ = ["current_rows", "spread_by", "spread_by_path", "eis_rows", "landing_lateness", "landing_duplicates",
           "split_quarantine", "rectangular_points", "trial_counts", "sample_coverage",
           "monthly_cell_averages", "utc_month", "complete_point", "POINT_COLUMNS",
           "sweep_order_columns"]
