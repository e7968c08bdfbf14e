"""Analyses of averages, trials and series on the stored tables."""

import math

from pyspark.sql import functions as F

from ohmflow.operators import kk, landings, spectra
from ohmflow.operators.summary import complete_means
from ohmflow.plans import fitting, series, validation
from ohmflow.plans.common import current_points, summary_of
from ohmflow.sources import instrument, tables


def test_trimmed_analysis_keeps_every_complete_average(spark, sf0001):
    made = fitting.analyze_trimmed_tables(spark, sf0001)
    n = complete_means(summary_of(spark, sf0001)).count()
    bode = made["bode"]
    assert bode.count() == n
    assert bode.where("not kept and fit_mod is not null").count() == 0
    assert bode.where("kept").count() == made["residuals"].count() + made["kk"].where("error is not null").join(
        bode.where("kept"), ["sample_id", "temp_c"]).count()


def test_trial_curves_span_the_measured_range(spark, sf0001):
    curves = fitting.trial_fit_curves(spark, sf0001)
    ends = curves.groupBy("path").agg(F.count("*").alias("n"), F.min("freq_hz").alias("low"), F.max("freq_hz").alias("high")).collect()
    points = fitting.trial_points(current_points(spark, sf0001)).groupBy("path").agg(F.min("freq_hz").alias("low"), F.max("freq_hz").alias("high"))
    measured = {r["path"]: r for r in points.collect()}
    assert ends and all(r["n"] == 200 for r in ends)
    assert all(math.isclose(r[c], measured[r["path"]][c], rel_tol=1e-9) for r in ends for c in ("low", "high"))


def test_curves_of_trials_are_made_by_many_tasks(spark, sf0001):
    points = [(f"trial{i}", n, 10.0 ** n, 5.0 + i, -1.0 - n) for i in range(24) for n in range(5)]
    trials = spark.createDataFrame(points, "path string, point_idx int, freq_hz double, z_re double, z_im double")
    made = fitting.trial_fit_tables(trials, fitting.models_named(spark, sf0001, [fitting.RANDLES_BOUNDED]))
    assert made["smooth"].count() == 24 * 200
    assert len(made["smooth"].inputFiles()) > 4


def test_trials_without_a_fit_are_listed(spark, sf0001):
    made = fitting.trial_fit_curve_tables(spark, sf0001)
    paths = current_points(spark, sf0001).select("path").distinct().count()
    assert made["smooth"].select("path").distinct().count() + made["unfitted"].count() == paths
    assert made["unfitted"].where("reason is null").count() == 0


def test_every_usable_spectrum_has_a_winning_circuit(spark, sf0001):
    rows = fitting.winning_circuit(spark, sf0001)
    assert rows.columns == ["spectrum_id", "n", "model_name", "params", "aic"]
    rejected = spectra.spectrum_rejects(tables.rect_spectra(spark, sf0001))
    assert rows.count() == tables.rect_spectra(spark, sf0001).select("spectrum_id").distinct().count() - rejected.count()
    assert rows.where("model_name is null").count() == 0


def test_equal_measurements_count_each_when_asked(spark):
    points = spark.createDataFrame([("a", 0, 10.0, 1.0, -1.0)] * 2 + [("a", 1, 5.0, 2.0, -1.0)], "path string, point_idx int, freq_hz double, z_re double, z_im double")
    sizes = [len(kk.gather_spectra(points, ["path"], keep_equal=keep).first()["freq_hz"]) for keep in (False, True)]
    assert sizes == [2, 3]


def test_average_without_complete_means_is_reported(spark, sf0001):
    rows = validation.kk_trimmed_averages(spark, sf0001)
    groups = summary_of(spark, sf0001).select("sample_id", "temp_c").distinct()
    assert rows.count() == groups.count()


def test_file_that_ends_on_its_marker_lacks_columns(spark):
    files = spark.createDataFrame([("/lab/s1/500C/a_500C_1_EIS.DTA", bytearray(b"TAG\tX\nZCURVE\tTABLE\t0"))], "path string, content binary")
    sections = instrument.locate_sections(files)
    samples = spark.createDataFrame([("s1",)], "sample_id string")
    assert instrument.nested_status(sections, samples).first()["status"] == "missing_column"


def test_series_have_one_phase_sign(spark, sf0001):
    rows = series.series_spectra(spark, sf0001)
    assert rows.count() == tables.series_points(spark, sf0001).count()
    assert rows.where("not sign_known and z_im is not null").count() == 0
    known = rows.where("sign_known and z_im is not null")
    assert known.where("z_im < 0").count() > 0.8 * known.count()


def test_outliers_compare_at_least_three_trials(spark, sf0001):
    rows = series.trial_outliers(spark, sf0001)
    assert rows.where("n_compared = 0 and (gain_dev is not null or max_dev is not null)").count() == 0
    assert rows.where("abs(gain_dev) > max_dev + 1e-12").count() == 0
    assert rows.where("n_compared > 0").count() > 0


def test_more_trials_are_compared_by_more_tasks(spark, sf0001, monkeypatch):
    expected = sorted(map(str, series.trial_outliers(spark, sf0001).collect()))
    monkeypatch.setattr(landings, "TASK_ROWS", 100)
    found = series.trial_outliers(spark, sf0001)
    assert found.rdd.getNumPartitions() == -(-tables.sweep_points(spark, sf0001).count() // 100)
    assert sorted(map(str, found.collect())) == expected


def test_missing_temperatures_are_expected_from_the_others(spark, tmp_path, sf001):
    """A made-up cell whose log magnitude is a parabola over 1/T, one measured at two temperatures, and stored series."""
    law = lambda t: math.exp(1 + 2 * 1000 / (t + 273.15) + 0.5 * (1000 / (t + 273.15)) ** 2)
    rows = [("A", t, 10.0, law(t) * k) for t in (400, 500, 600, 800) for k in (0.5, 2.0)] + [
        ("B", 400, 10.0, 5.0), ("B", 700, 10.0, 6.0), ("B", None, 10.0, 6.0), ("B", 900, 0.0, 6.0), ("B", 900, 10.0, math.nan)]
    spark.createDataFrame(rows, "sample_id string, temp_c int, freq_hz double, z_mod double").write.parquet(
        str(tmp_path / "series_points.parquet"))
    got = {(r["sample_id"], r["temp_c"]): r for r in series.fill_temperature_gaps(spark, str(tmp_path)).collect()}
    assert set(got) == {(s, t) for s in "AB" for t in (400, 500, 600, 700, 800)}
    assert all(math.isclose(got["A", t]["z_mod_pred"], law(t), rel_tol=1e-9) for t in (400, 500, 600, 800))
    assert got["A", 700]["z_mod"] is None and math.isclose(got["A", 700]["z_mod_pred"], law(700), rel_tol=1e-9)
    assert all(got["B", t]["z_mod_pred"] is None for t in (400, 500, 600, 700, 800)) and math.isclose(got["B", 400]["z_mod"], 5)
    errors = sorted(abs(math.log(r[0] / r[1])) for r in series.fill_temperature_gaps(spark, sf001)
                    .where("z_mod is not null and z_mod_pred is not null").select("z_mod_pred", "z_mod").collect())
    assert errors[len(errors) // 2] <= 0.01 and errors[len(errors) * 9 // 10] <= 0.06
