"""Kramers-Kronig validation jobs over spectra, trials and trial averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohmflow.functions import MAX_EXPORT_HZ, polar_to_rect
from ohmflow.operators import kk as KK
from ohmflow.operators.landings import complete_point, eis_rows
from ohmflow.operators.spectra import trim_ends
from ohmflow.operators.summary import complete_means, export_rectangular, replicate_stats
from ohmflow.plans.common import current_points, summary_of, write_and_read
from ohmflow.plans.landed import TRIAL_TEMPERATURE_C
from ohmflow.sources import tables

SPECTRUM = ["spectrum_id"]
SPECTRUM_EXTRA = ["sample_id", "temp_c"]


def fixed_results(spark, data_dir) -> DataFrame:
    """Stored results of the 25-element test of every spectrum (written once)."""
    results = KK.kk_test(tables.rect_spectra(spark, data_dir), SPECTRUM, "fixed",
                         extra=SPECTRUM_EXTRA)
    return write_and_read(results, spark, "kk_results")


def kk_fixed_order(spark, data_dir):
    return KK.kk_summary(fixed_results(spark, data_dir), SPECTRUM, SPECTRUM_EXTRA)


def kk_fixed_points(spark, data_dir):
    pts = KK.kk_points(fixed_results(spark, data_dir), SPECTRUM, percent=True)
    return pts.select("spectrum_id", "point_idx", "freq_hz", "fit_re", "fit_im",
                      F.col("res_re").alias("res_re_pct"), F.col("res_im").alias("res_im_pct"),
                      (-F.col("fit_im")).alias("nyq_fit_y"))


def auto_results(spark, data_dir) -> DataFrame:
    results = KK.kk_test(tables.rect_spectra(spark, data_dir), SPECTRUM, "auto",
                         extra=SPECTRUM_EXTRA)
    return write_and_read(results, spark, "kk_auto_results")


def kk_auto_order(spark, data_dir):
    return KK.kk_summary(auto_results(spark, data_dir), SPECTRUM, SPECTRUM_EXTRA,
                         with_verdict=False)


def kk_auto_points(spark, data_dir):
    pts = KK.kk_points(auto_results(spark, data_dir), SPECTRUM)
    return pts.select("spectrum_id", "point_idx", "freq_hz", "fit_re", "fit_im",
                      "res_re", "res_im")


def trial_spectra(current: DataFrame, temp_c: int | None = TRIAL_TEMPERATURE_C,
                  max_hz: float | None = None) -> DataFrame:
    """Single trials in rectangular form.

    Incomplete rows, and with ``max_hz`` rows above it, give no usable point
    but keep their sweep, so a sweep left without points is still reported.
    """
    rows = current if temp_c is None else current.filter(F.col("temp_c") == temp_c)
    usable = complete_point()
    if max_hz is not None:
        usable = usable & (F.col("freq_hz") <= max_hz)
    re, im = polar_to_rect("z_mod", "z_phz")
    return rows.select("path", "sample_id", "temp_c", "point_idx",
                       F.when(usable, F.col("freq_hz")).alias("freq_hz"),
                       re.alias("z_re"), im.alias("z_im"))


def kk_trial_scores(spark, data_dir):
    results = KK.kk_test(trial_spectra(current_points(spark, data_dir)), ["path"], "auto",
                         extra=["sample_id"], keep_equal=True)
    return KK.kk_summary(results, ["path"], ["sample_id"], with_verdict=False)


def trimmed_average_spectra(summary: DataFrame, percent: float = 10.0) -> DataFrame:
    """Averaged spectra without gaps, 10 % trimmed from each end by descending frequency."""
    rows = complete_means(summary)
    trimmed = trim_ends(rows, ["sample_id", "temp_c"], percent, order=F.col("freq_hz").desc())
    re, im = polar_to_rect("z_mod_avg", "z_phz_avg")
    return trimmed.select("sample_id", "temp_c", F.col("pos").alias("point_idx"), "freq_hz",
                          re.alias("z_re"), im.alias("z_im"))


def kk_trimmed_averages(spark, data_dir):
    """Automatic KK test of the trimmed averages; a group without a complete average keeps an error row."""
    averages = write_and_read(summary_of(spark, data_dir), spark, "averages")
    spectra = trimmed_average_spectra(averages)
    keys = ["sample_id", "temp_c"]
    kept = spectra.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_kept"))
    every = averages.select(*keys).distinct()
    counts = every.join(kept, [every.sample_id == kept.sample_id, every.temp_c.eqNullSafe(kept.temp_c)], "left").select(
        every.sample_id, every.temp_c, F.coalesce("n_kept", F.lit(0).cast("long")).alias("n_kept"))
    results = KK.kk_test(spectra, keys, "auto", reject_nonpositive=True)
    summary = KK.kk_summary(results, keys, with_verdict=False)
    joined = counts.join(summary, [summary.sample_id == counts.sample_id,
                                   summary.temp_c.eqNullSafe(counts.temp_c)], "left")
    error = F.when(F.col("n_kept") == 0, "no_points").otherwise(F.col("error"))
    return joined.select(counts.sample_id, counts.temp_c, "n_kept", "m", "mu",
                         "kk_score", error.alias("error"))


def trial_kk_residuals(spark, data_dir):
    """Percent residuals of the automatic KK test at every point of every single trial."""
    trials = trial_spectra(current_points(spark, data_dir), temp_c=None)
    trials = trials.filter((F.col("freq_hz") > 0) | F.col("freq_hz").isNull())
    results = write_and_read(KK.kk_test(trials, ["path"], "auto", keep_equal=True), spark, "trial_kk_results")
    write_and_read(results.filter(F.col("error").isNotNull()).select("path", "error"), spark, "untested_trials")
    residuals = KK.kk_points(results, ["path"], percent=True).withColumnsRenamed({"res_re": "res_re_pct", "res_im": "res_im_pct"})
    return write_and_read(residuals.drop("fit_re", "fit_im"), spark, "trial_kk_residuals")


def kk_verdict_summary(spark, data_dir):
    """Verdict counts per host, dopant and temperature; rejected spectra counted apart."""
    results = KK.kk_summary(fixed_results(spark, data_dir), SPECTRUM, SPECTRUM_EXTRA)
    verdict = F.when(F.col("error").isNotNull(), "REJECTED").otherwise(F.col("verdict"))
    samples = tables.samples(spark, data_dir).select("sample_id", "host", "dopant")
    rows = results.withColumn("verdict", verdict).join(samples, "sample_id")
    return rows.groupBy("host", "dopant", "temp_c").agg(
        F.count(F.lit(1)).alias("n_spectra"),
        F.count_if(F.col("verdict") == "PASS").alias("n_pass"),
        F.count_if(F.col("verdict") == "MARGINAL").alias("n_marginal"),
        F.count_if(F.col("verdict") == "FAIL").alias("n_fail"),
        F.count_if(F.col("verdict") == "REJECTED").alias("n_rejected"))


def average_verdicts(summary: DataFrame, max_hz: float = MAX_EXPORT_HZ) -> DataFrame:
    """Fixed 25-element verdict of every trial-averaged spectrum as exported (up to ``max_hz``)."""
    spectra = export_rectangular(summary, max_hz)
    keys = ["sample_id", "temp_c"]
    results = KK.kk_test(spectra, keys, "fixed")
    return results.select(*keys, F.size("freq_hz").cast("long").alias("n_points"), "mu",
                          F.when(F.col("error").isNull(), KK.classify_mu("mu")).alias("verdict"),
                          "kk_score", "error")


def kk_fixed_order_averages(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    return average_verdicts(summary_of(spark, data_dir), max_hz)


def trial_verdicts(current: DataFrame, max_hz: float = MAX_EXPORT_HZ) -> DataFrame:
    """Fixed 25-element verdict of every single impedance sweep beside its average's verdict.

    Each sweep is tested on its complete points up to ``max_hz``, the same
    range its trial average is exported and tested on, so a trial that fails
    while its average passes (or the reverse) shows where averaging hides or
    causes a problem. The average is matched on sample and folder temperature,
    a missing temperature matching a missing one; ``agrees`` is NULL when
    either side has no verdict.
    """
    sweeps = eis_rows(current)
    tested = KK.kk_test(trial_spectra(sweeps, None, max_hz), ["path"], "fixed",
                        extra=["sample_id", "temp_c"])
    trials = tested.select(
        "path", "sample_id", "temp_c", F.size("freq_hz").cast("long").alias("n_points"), "mu",
        F.when(F.col("error").isNull(), KK.classify_mu("mu")).alias("verdict"),
        "kk_score", "error")
    averages = average_verdicts(replicate_stats(sweeps), max_hz).select(
        F.col("sample_id").alias("_sample"), F.col("temp_c").alias("_temp"),
        F.col("mu").alias("average_mu"), F.col("verdict").alias("average_verdict"))
    joined = trials.join(averages, (trials["sample_id"] == averages["_sample"])
                         & trials["temp_c"].eqNullSafe(averages["_temp"]), "left")
    agrees = F.when(F.col("verdict").isNotNull() & F.col("average_verdict").isNotNull(),
                    F.col("verdict") == F.col("average_verdict"))
    return joined.select("path", "sample_id", "temp_c", "n_points", "mu", "verdict", "kk_score",
                         "error", "average_mu", "average_verdict", agrees.alias("agrees"))


def kk_fixed_order_trials(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    return trial_verdicts(current_points(spark, data_dir), max_hz)


__all__ = ["fixed_results", "kk_fixed_order", "kk_fixed_points", "auto_results",
           "kk_auto_order", "kk_auto_points", "trial_spectra", "kk_trial_scores",
           "trimmed_average_spectra", "kk_trimmed_averages", "kk_verdict_summary",
           "average_verdicts", "kk_fixed_order_averages", "trial_verdicts",
           "kk_fixed_order_trials"]
