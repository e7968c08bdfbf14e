"""Circuit-fit jobs and the end-to-end analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohmflow.functions import polar_to_rect, rect_to_polar
from ohmflow.operators import fitting as FT
from ohmflow.operators import kk as KK
from ohmflow.operators.landings import complete_point, sweep_order_columns
from ohmflow.operators.spectra import (complete_rect, predict_models, smooth_grid, spectrum_rejects, trim_ends,
                                       usable_point)
from ohmflow.operators.summary import complete_means, rank_points
from ohmflow.plans.common import current_points, join_keys, summary_of, write_and_read
from ohmflow.sources import tables

SPECTRUM = ["spectrum_id"]
SPECTRUM_EXTRA = ["sample_id", "temp_c"]
AVERAGE = ["sample_id", "temp_c"]
# Presets of the fitting job: which stored model each analysis uses.
INTERFACE_BOUNDED, INTERFACE_DEFAULT, RANDLES_BOUNDED = (
    "interface_bounded", "interface_default", "randles_bounded")


def models_named(spark, data_dir, names=None) -> DataFrame:
    """The stored circuit models, or those with the given names, all of which must exist."""
    models = tables.circuit_models(spark, data_dir)
    if names is None:
        return models
    chosen = models.where(F.col("model_name").isin(*names))
    missing = set(names) - {r["model_name"] for r in chosen.select("model_name").distinct().collect()}
    if missing:
        raise ValueError(f"circuit models not found: {sorted(missing)}")
    return chosen


def fit_spectra(spark, data_dir, names) -> DataFrame:
    """Fit the named models to every stored spectrum; written once, read back."""
    fits = FT.fit_circuits(tables.rect_spectra(spark, data_dir), SPECTRUM,
                           models_named(spark, data_dir, names), extra=SPECTRUM_EXTRA)
    return write_and_read(fits, spark, "fits")


def fit_interface_bounded(spark, data_dir):
    return fit_spectra(spark, data_dir, [INTERFACE_BOUNDED])


def fit_interface_default(spark, data_dir):
    return fit_spectra(spark, data_dir, [INTERFACE_DEFAULT])


def fit_randles_bounded(spark, data_dir):
    return fit_spectra(spark, data_dir, [RANDLES_BOUNDED])


def fit_parameter_report(spark, data_dir):
    return FT.parameter_table(fit_spectra(spark, data_dir, None), SPECTRUM)


def fit_rejects(spark, data_dir):
    fits = fit_spectra(spark, data_dir, None)
    rejects = FT.fit_rejects(fits, SPECTRUM + ["sample_id"])
    return write_and_read(rejects, spark, "fit_rejects")


def fit_quality_summary(spark, data_dir):
    """Per sample and circuit model: spectra fitted, converged, median and 90th-percentile error."""
    fits = fit_spectra(spark, data_dir, None)
    return FT.fit_quality(fits, tables.rect_spectra(spark, data_dir), SPECTRUM, ["sample_id"])


def arrhenius_conductivity(spark, data_dir, param: str = "R1"):
    """Activation energy per sample from the Randles-type fits' arc resistance over temperature.

    Sample host, dopant and content ride along so materials can be compared.
    """
    fits = fit_spectra(spark, data_dir, [RANDLES_BOUNDED])
    energies = FT.arrhenius(fits, param, ["sample_id"])
    samples = tables.samples(spark, data_dir).select("sample_id", "host", "dopant", "mol_pct")
    return energies.join(samples, "sample_id", "left").select(
        "sample_id", "host", "dopant", "mol_pct", "n_fits", "n_temps", "temp_min_c",
        "temp_max_c", "ea_ev", "ln_prefactor", "r2")


def bode_fit_table(points: DataFrame, fits: DataFrame, keys, with_params: bool = False) -> DataFrame:
    """Measured and fitted magnitude and phase at every point.

    ``points`` has ``keys``, ``point_idx``, ``freq_hz``, ``z_re``, ``z_im`` and
    ``kept``; points that are not kept, and points of failed fits, stay with a
    NULL prediction.
    """
    fits = fits.select(*keys, "model_name", "topology", "params")
    rows = predict_models(join_keys(points, fits, keys), out=("_re", "_im"))
    ok = F.col("kept") & F.col("params").isNotNull()
    rows = rows.withColumn("fit_re", F.when(ok, F.col("_re"))).withColumn(
        "fit_im", F.when(ok, F.col("_im")))
    mod, phz = rect_to_polar("z_re", "z_im")
    fmod, fphz = rect_to_polar("fit_re", "fit_im")
    values = [F.col("params")] if with_params else []
    return rows.select(*keys, "model_name", "point_idx", "freq_hz", "kept",
                       mod.alias("z_mod"), phz.alias("z_phz"),
                       fmod.alias("fit_mod"), fphz.alias("fit_phz"), *values)


def fit_bode_comparison(spark, data_dir, percent: float = 10.0):
    """Fit each model to the trimmed spectra; compare at every measured point.

    Points that cannot be used stay without a fit; a frequency of 0 or less
    rejects its spectrum, as in the other fits.
    """
    models = models_named(spark, data_dir)
    columns = [*SPECTRUM, "point_idx", "freq_hz", "z_re", "z_im"]
    points = tables.rect_spectra(spark, data_dir).select(*columns)
    usable = F.coalesce(usable_point(), F.lit(False))
    flagged = trim_ends(points.filter(usable), SPECTRUM, percent, flag_only=True).select(*columns, "kept")
    flagged = flagged.union(points.filter(~usable).withColumn("kept", F.lit(False)))
    to_fit = flagged.withColumn("freq_hz", F.when(F.col("kept") | (F.col("freq_hz") <= 0), F.col("freq_hz")))
    fits = FT.fit_circuits(to_fit, SPECTRUM, models)
    fits = write_and_read(fits, spark, "trimmed_fits")
    return bode_fit_table(flagged.select(*SPECTRUM, "point_idx", "freq_hz", "z_re", "z_im", "kept"),
                          fits, SPECTRUM)


def average_spectra(summary: DataFrame) -> DataFrame:
    """Averages without gaps, numbered by descending frequency, in rectangular form."""
    rows = rank_points(complete_means(summary), AVERAGE, [F.col("freq_hz").desc()])
    re, im = polar_to_rect("z_mod_avg", "z_phz_avg")
    return rows.select(*AVERAGE, "point_idx", "freq_hz", re.alias("z_re"), im.alias("z_im"))


def analyze_average_tables(spark, data_dir) -> dict:
    """Bounded interface fit of every averaged spectrum: fits, parameters, Bode data."""
    models = models_named(spark, data_dir, [INTERFACE_BOUNDED])
    spectra = write_and_read(average_spectra(summary_of(spark, data_dir)), spark, "avg_spectra")
    fits = write_and_read(FT.fit_circuits(spectra, AVERAGE, models), spark, "avg_fits")
    params = FT.parameter_table(fits, AVERAGE)
    bode = bode_fit_table(spectra.withColumn("kept", F.lit(True)), fits, AVERAGE)
    return {"fits": fits, "parameters": params,
            "bode": write_and_read(bode, spark, "avg_bode")}


def analyze_average(spark, data_dir):
    """Parameter report of the bounded interface fit of every averaged spectrum."""
    return analyze_average_tables(spark, data_dir)["parameters"]


def analyze_trimmed_tables(spark, data_dir, percent: float = 10.0) -> dict:
    """Trim, score (automatic KK) and fit (default interface) every averaged spectrum."""
    models = models_named(spark, data_dir, [INTERFACE_DEFAULT])
    summary = summary_of(spark, data_dir)
    full = average_spectra(summary)
    full = write_and_read(trim_ends(full, AVERAGE, percent, flag_only=True), spark, "flagged_averages")
    trimmed = full.filter("kept").drop("kept", "pos")
    kk = write_and_read(KK.kk_test(trimmed, AVERAGE, "auto", reject_nonpositive=True),
                        spark, "trimmed_kk")
    fits = write_and_read(FT.fit_circuits(trimmed, AVERAGE, models), spark, "trimmed_fits")
    residuals = write_and_read(KK.kk_points(kk, AVERAGE, percent=True), spark, "trimmed_residuals")
    bode = write_and_read(bode_fit_table(full, fits, AVERAGE, with_params=True), spark, "trimmed_bode")
    report = join_keys(
        KK.kk_summary(kk, AVERAGE, with_verdict=False).withColumnRenamed("error", "kk_error"),
        fits.select(*AVERAGE, "model_name", "params", "sse", "converged",
                    F.col("error").alias("fit_error")), AVERAGE, "left")
    return {"report": report, "kk": kk, "fits": fits, "residuals": residuals, "bode": bode}


def analyze_trimmed(spark, data_dir):
    """Per averaged spectrum: KK order, mu and score of the trimmed spectrum and its fit."""
    return analyze_trimmed_tables(spark, data_dir)["report"]


def trimmed_average_fits(spark, data_dir):
    """Measured and fitted magnitude of every trimmed average; excluded points stay without a fit."""
    bode = analyze_trimmed_tables(spark, data_dir)["bode"]
    return bode.select(*AVERAGE, "point_idx", "freq_hz", "z_mod", (~F.col("kept")).alias("excluded"), "fit_mod", "params")


def trial_points(current: DataFrame) -> DataFrame:
    """Every trial cleaned of incomplete rows, renumbered and in rectangular form."""
    rows = current.filter(complete_point() & (F.col("freq_hz") > 0))
    rows = rank_points(rows, ["path"], sweep_order_columns(), "pos")
    re, im = polar_to_rect("z_mod", "z_phz")
    return rows.select("path", "sample_id", "temp_c", F.col("pos").alias("point_idx"),
                       "freq_hz", re.alias("z_re"), im.alias("z_im"))


def trial_fit_tables(trials: DataFrame, models: DataFrame, n_grid: int = 200) -> dict:
    """Fits of every trial, the smooth curve of each over its range, and the trials without a fit."""
    spark, keys = trials.sparkSession, ["path"]
    fits = write_and_read(FT.fit_circuits(trials, keys, models), spark, "trial_fits")
    ranges = trials.filter(usable_point()).groupBy("path").agg(
        F.min("freq_hz").alias("lo"), F.max("freq_hz").alias("hi"))
    fitted = join_keys(ranges, fits.filter(F.col("params").isNotNull()).select(
        "path", "model_name", "topology", "params"), keys)
    # A small row becomes a whole curve, so rows are dealt to many tasks first; an explicit width isn't merged again.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fitted = fitted.repartition(width, F.xxhash64("path"))
    grid = predict_models(smooth_grid(fitted, ["path", "model_name", "topology", "params"], n_grid), out=("_re", "_im"))
    fmod, fphz = rect_to_polar("_re", "_im")
    smooth = grid.select("path", "model_name", "grid_idx", "freq_hz",
                         fmod.alias("fit_mod"), fphz.alias("fit_phz"), "params")
    return {"fits": fits, "smooth": write_and_read(smooth, spark, "trial_curves")}


def analyze_trials_tables(spark, data_dir) -> dict:
    """Clean, score and fit every single trial; smooth fitted curve over its range."""
    models = models_named(spark, data_dir, [RANDLES_BOUNDED])
    trials = write_and_read(trial_points(current_points(spark, data_dir)), spark, "trials")
    keys = ["path"]
    kk = KK.kk_test(trials, keys, "auto", extra=["sample_id", "temp_c"])
    kk = write_and_read(kk, spark, "trial_kk")
    made = trial_fit_tables(trials, models)
    residuals = write_and_read(KK.kk_points(kk, keys, percent=True), spark, "trial_residuals")
    report = join_keys(
        KK.kk_summary(kk, keys, ["sample_id", "temp_c"], with_verdict=False)
        .withColumnRenamed("error", "kk_error"),
        made["fits"].select("path", "model_name", "params", "sse", "converged",
                            F.col("error").alias("fit_error")), keys, "left")
    return {"report": report, "kk": kk, "residuals": residuals, **made}


def analyze_trials(spark, data_dir):
    """Per trial: automatic KK order, mu and score, and the Randles-type fit."""
    return analyze_trials_tables(spark, data_dir)["report"]


def trial_fit_curve_tables(spark, data_dir) -> dict:
    """Curves and fits of every trial, and ``unfitted``: those without a fit and the reason.

    A trial of which no row is usable has no points to fit and is listed too.
    """
    current = current_points(spark, data_dir)
    trials = write_and_read(trial_points(current), spark, "trials")
    made = trial_fit_tables(trials, models_named(spark, data_dir, [RANDLES_BOUNDED]))
    failed = made["fits"].where("params is null").select("path", F.col("error").alias("reason"))
    empty = current.select("path").distinct().join(made["fits"], "path", "left_anti").select("path", F.lit("no_points").alias("reason"))
    return {**made, "unfitted": write_and_read(failed.union(empty), spark, "trials_without_fit")}


def trial_fit_curves(spark, data_dir):
    """The 200-point curve of the Randles-type circuit fitted to every single trial."""
    curves = trial_fit_curve_tables(spark, data_dir)["smooth"]
    return curves.select("path", "grid_idx", "freq_hz", "fit_mod", "params")


def winning_circuit(spark, data_dir):
    """For every usable spectrum the stored circuit that describes it best without needless parameters.

    All fits are written with their criterion, then the winners. A spectrum
    that no circuit fits keeps a row without one.
    """
    spectra = tables.rect_spectra(spark, data_dir)
    fits = FT.fit_circuits(spectra, SPECTRUM, models_named(spark, data_dir))
    fits = write_and_read(FT.best_models(fits, SPECTRUM), spark, "fits_by_aic")
    usable = (spectra.groupBy(*SPECTRUM).agg(F.count_if(complete_rect()).alias("n"))
              .join(spectrum_rejects(spectra), SPECTRUM, "left_anti"))
    winners = usable.join(fits.where("best").select(*SPECTRUM, "model_name", "params", "aic"), SPECTRUM, "left")
    return write_and_read(winners, spark, "winning_circuits")


__all__ = ["winning_circuit", "trimmed_average_fits", "trial_fit_curves", "models_named", "fit_spectra", "fit_interface_bounded",
           "fit_interface_default", "fit_randles_bounded", "fit_parameter_report", "fit_rejects",
           "fit_quality_summary", "arrhenius_conductivity",
           "bode_fit_table", "fit_bode_comparison", "average_spectra", "analyze_average_tables",
           "analyze_average", "analyze_trimmed_tables", "analyze_trimmed", "trial_points",
           "analyze_trials_tables", "analyze_trials"]
