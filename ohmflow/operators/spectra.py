"""Operators over complex spectra (``spectrum_id, point_idx, freq_hz, z_re, z_im``).

Each spectrum is tens of points, so windows partitioned by spectrum are small
and evenly spread; scale comes from the number of spectra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohmflow.functions import log_grid, rect_to_polar
from ohmflow.operators.circuits import KNOWN_CIRCUITS, param_kinds, with_prediction

#: Models up to this number (a few MB) are sent to all tasks.
SENT_MODELS = 10_000


def complete_rect() -> Column:
    """A point with frequency, real and imaginary parts all present."""
    return F.col("freq_hz").isNotNull() & F.col("z_re").isNotNull() & F.col("z_im").isNotNull()


def usable_point() -> Column:
    """A complete point with a positive frequency, as the solvers need."""
    return complete_rect() & (F.col("freq_hz") > 0)


def trim_ends(df: DataFrame, keys, percent: float = 10.0, order="point_idx",
              flag_only: bool = False) -> DataFrame:
    """Drop k = floor(n * percent / 100) rows from each end of every spectrum.

    ``k`` is computed in double precision, so 9, 10 and 25 rows at 10 % keep
    9, 8 and 21. ``pos`` renumbers the kept rows from 0. With ``flag_only``
    every row stays and ``kept`` marks the survivors.
    """
    keys = list(keys)
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(order)
    i = F.row_number().over(ordered) - 1
    n = F.count(F.lit(1)).over(by_key)
    k = F.floor(n.cast("double") * F.lit(percent / 100.0))
    out = (df.withColumn("_i", i).withColumn("_k", k).withColumn("_n", n)
           .withColumn("kept", (F.col("_k") <= F.col("_i")) & (F.col("_i") < F.col("_n") - F.col("_k")))
           .withColumn("pos", F.when(F.col("kept"), (F.col("_i") - F.col("_k")).cast("int"))))
    out = out.drop("_i", "_k", "_n")
    return out if flag_only else out.filter(F.col("kept")).drop("kept")


def trim_spectra(spectra: DataFrame, percent: float = 10.0) -> DataFrame:
    rows = spectra.filter(complete_rect())
    trimmed = trim_ends(rows, ["spectrum_id"], percent)
    return trimmed.select("spectrum_id", "point_idx", "pos", "freq_hz", "z_re", "z_im")


def polar_spectra(spectra: DataFrame) -> DataFrame:
    mod, phz = rect_to_polar("z_re", "z_im")
    return spectra.select("spectrum_id", "point_idx", "freq_hz",
                          mod.alias("z_mod"), phz.alias("z_phz"))


def nyquist_points(spectra: DataFrame) -> DataFrame:
    rows = spectra.filter(F.col("z_re").isNotNull() & F.col("z_im").isNotNull())
    return rows.select("spectrum_id", "point_idx", "freq_hz",
                       F.col("z_re").alias("x"), (-F.col("z_im")).alias("y"))


def spectrum_profile(spectra: DataFrame) -> DataFrame:
    ok = complete_rect()
    return spectra.groupBy("spectrum_id").agg(
        F.max("sample_id").alias("sample_id"), F.max("temp_c").alias("temp_c"),
        F.count(F.lit(1)).alias("n_points"), F.count_if(ok).alias("n_complete"),
        F.min(F.when(ok, F.col("freq_hz"))).alias("min_freq_hz"),
        F.max(F.when(ok, F.col("freq_hz"))).alias("max_freq_hz"))


def spectrum_rejects(spectra: DataFrame, min_points: int = 3) -> DataFrame:
    """Spectra the solvers cannot use, with the first reason that applies."""
    ok = complete_rect()
    per = spectra.groupBy("spectrum_id").agg(
        F.max("sample_id").alias("sample_id"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(ok & (F.col("freq_hz") <= 0)).alias("n_bad_f"),
        F.count_if(ok & ((F.col("z_re") != 0) | (F.col("z_im") != 0))).alias("n_nonzero"))
    reason = (F.when(F.col("n_ok") == 0, "no_points")
              .when(F.col("n_bad_f") > 0, "bad_frequency")
              .when(F.col("n_nonzero") == 0, "all_zero")
              .when(F.col("n_ok") < min_points, "too_few_points"))
    return (per.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("spectrum_id", "sample_id", "reason"))


def with_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Every row of ``df`` paired with every row of ``models``.

    A table of up to ``SENT_MODELS`` models is sent to the tasks. A larger one is
    joined by a shuffle in which the rows of ``df`` are spread over all tasks.
    """
    small = models.count() <= SENT_MODELS
    parts = 1 if small else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    models = models.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    spread = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return spread.join(F.broadcast(models) if small else models, "_part").drop("_part")


def predict_models(df: DataFrame, freq_col: str = "freq_hz", out=("fit_re", "fit_im")) -> DataFrame:
    """Add predicted real and imaginary parts for rows carrying ``topology`` and ``params``.

    Each known topology is evaluated stage by stage into helper columns, then the
    row's own topology picks its prediction; the helpers are dropped. Rows with
    an unknown topology have no prediction.
    """
    re, im, helpers = F.lit(None).cast("double"), F.lit(None).cast("double"), []
    for k, (topology, circuit) in enumerate(KNOWN_CIRCUITS.items()):
        hit = F.col("topology") == topology
        # Rows of another topology get NULL parameters, so their stages stay NULL.
        params = [F.when(hit, F.get(F.col("params"), F.lit(i))) for i in range(len(param_kinds(circuit)))]
        df, z_re, z_im, names = with_prediction(df, circuit, params, freq_col, f"_c{k}_")
        helpers += names
        re, im = F.when(hit, z_re).otherwise(re), F.when(hit, z_im).otherwise(im)
    return df.withColumn(out[0], re).withColumn(out[1], im).drop(*helpers)


def _initial(models: DataFrame) -> DataFrame:
    """Models with a known circuit, at their start values."""
    return (models.where(F.col("topology").isin(*KNOWN_CIRCUITS))
            .select("model_name", "topology", F.col("initial").alias("params")))


def circuit_initial_curves(spectra: DataFrame, models: DataFrame) -> DataFrame:
    rows = spectra.filter(F.col("freq_hz") > 0).select("spectrum_id", "point_idx", "freq_hz")
    rows = predict_models(with_models(rows, _initial(models)))
    return rows.select("model_name", "spectrum_id", "point_idx", "freq_hz", "fit_re", "fit_im")


def frequency_range(spectra: DataFrame, keys=("spectrum_id",)) -> DataFrame:
    """Lowest and highest usable frequency per spectrum; spectra without any are absent."""
    return (spectra.filter(usable_point()).groupBy(*keys)
            .agg(F.min("freq_hz").alias("lo"), F.max("freq_hz").alias("hi")))


def smooth_grid(ranges: DataFrame, keys, n: int = 200) -> DataFrame:
    """``n`` log-spaced frequencies per spectrum over its range, both ends included."""
    keys = list(keys)
    grid = ranges.select(*keys, F.posexplode(log_grid("lo", "hi", n)).alias("grid_idx", "freq_hz"))
    return grid.withColumn("grid_idx", F.col("grid_idx").cast("int"))


def circuit_smooth_grid(spectra: DataFrame, models: DataFrame, n: int = 200) -> DataFrame:
    grid = with_models(smooth_grid(frequency_range(spectra), ["spectrum_id"], n), _initial(models))
    grid = predict_models(grid, out=("_re", "_im"))
    mod, phz = rect_to_polar("_re", "_im")
    return grid.select("model_name", "spectrum_id", "grid_idx", "freq_hz",
                       mod.alias("fit_mod"), phz.alias("fit_phz"))


__all__ = ["complete_rect", "usable_point", "trim_ends", "trim_spectra", "polar_spectra",
           "nyquist_points", "spectrum_profile", "spectrum_rejects",
           "with_models", "predict_models", "circuit_initial_curves", "frequency_range",
           "smooth_grid", "circuit_smooth_grid"]
