"""Hand-worked cases and planted-parameter recovery for the numeric operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohmflow.functions import classify_mu, log_grid, parameter_change, polar_to_rect
from ohmflow.operators import circuits as C
from ohmflow.operators import fitting as FT
from ohmflow.operators import kk as KK
from ohmflow.operators.spectra import predict_models, trim_ends, with_models
from ohmflow.operators.summary import replicate_stats

SPECTRUM_SCHEMA = "spectrum_id long, point_idx int, freq_hz double, z_re double, z_im double"

RANDLES = {"model_name": "randles_bounded", "topology": "L0-R0-p(R1,CPE1)",
           "param_names": ["L0", "R0", "R1", "Q1", "a1"],
           "initial": [1e-07, 2.0, 1000.0, 0.0001, 0.8],
           "lower": [1e-10, 0.1, 1.0, 1e-08, 0.5], "upper": [0.0001, 100.0, 1e6, 0.1, 1.0]}
INTERFACE = {"model_name": "interface_default", "topology": "p(L1,R2)-R3-CPE4-p(R5,C6)",
             "param_names": ["L1", "R2", "R3", "Yo4", "a4", "R5", "C6"],
             "initial": [4.46e-07, 5.96, 0.739, 1.4e-05, 0.9, 54.7, 1.4e-05],
             "lower": None, "upper": None}


def models(spark, *specs):
    return spark.createDataFrame([tuple(spec.values()) for spec in specs],
                                 "model_name string, topology string, param_names array<string>, initial array<double>, "
                                 "lower array<double>, upper array<double>")


def spectra_frame(spark, spectra):
    rows = [(sid, i, float(f), float(z.real), float(z.imag))
            for sid, (freq, zs) in spectra.items() for i, (f, z) in enumerate(zip(freq, zs))]
    return spark.createDataFrame(rows, SPECTRUM_SCHEMA)


def test_verdicts_changes_and_grid(spark):
    df = spark.createDataFrame([(0.99,), (0.98,), (0.88,), (float("nan"),), (None,)], "mu double")
    assert [r[0] for r in df.select(classify_mu("mu")).collect()] == \
        ["PASS", "MARGINAL", "FAIL", "FAIL", "FAIL"]
    ch = spark.createDataFrame([(2.0, 3.0), (0.0, 3.0)], "i double, f double")
    assert [r[0] for r in ch.select(parameter_change("i", "f")).collect()] == [50.0, 0.0]
    g = spark.createDataFrame([(1.0, 100.0)], "lo double, hi double").select(log_grid("lo", "hi", 3))
    assert np.allclose(g.first()[0], [1.0, 10.0, 100.0])


def test_average_first_then_convert(spark):
    pts = spark.createDataFrame(
        [("s", 500, "a_500C_1_EIS.DTA", 100.0, 1.0, 0.0), ("s", 500, "a_500C_2_EIS.DTA", 100.0, 1.0, -90.0),
         ("s", 500, "a_500C_3_EIS.DTA", 100.0, None, float("nan"))],
        "sample_id string, temp_c int, file_name string, freq_hz double, z_mod double, z_phz double")
    s = replicate_stats(pts).first()
    assert (s.z_mod_avg, s.z_mod_min, s.z_mod_max, s.n_rows) == (1.0, 1.0, 1.0, 3)
    re, im = polar_to_rect(F.lit(s.z_mod_avg), F.lit(s.z_phz_avg))
    got = spark.range(1).select(re, im).first()
    assert math.isclose(got[0], 0.707107, abs_tol=1e-6) and math.isclose(got[1], -0.707107, abs_tol=1e-6)


def test_trim_counts(spark):
    rows = [(n, i, 1.0, 1.0, 1.0) for n in (9, 10, 25) for i in range(n)]
    df = spark.createDataFrame(rows, SPECTRUM_SCHEMA)
    kept = trim_ends(df, ["spectrum_id"], 10.0).groupBy("spectrum_id").count().collect()
    assert {r[0]: r[1] for r in kept} == {9: 9, 10: 8, 25: 21}


def test_mu_and_score_hand_worked():
    assert KK.mu_of(np.array([3.0, -1.0, 1.0])) == 0.75
    z, z_fit = np.array([3 - 4j]), np.array([2.5 - 3j])
    assert math.isclose(KK.score(z, z_fit), 0.3)


def test_fixed_kk_recovers_planted_ladder(spark):
    freq = np.logspace(5, -1, 50)
    omega = 2 * math.pi * freq
    spectra, planted = {}, {}
    rng = np.random.default_rng(7)
    for sid in range(4):
        m = 5
        coefs = np.concatenate([[rng.uniform(1, 10)], rng.uniform(5, 50, m)])
        a = KK.design(omega, KK.time_constants(omega, m), inductor=False)
        fit = a @ coefs
        spectra[sid] = (freq, fit[:50] + 1j * fit[50:])
        planted[sid] = coefs
    res = KK.kk_test(spectra_frame(spark, spectra), ["spectrum_id"], "fixed", m=5).collect()
    for r in res:
        assert r["error"] is None and r["m"] == 5
        assert np.allclose(r["coefs"], planted[r["spectrum_id"]], rtol=1e-6)
        assert math.isclose(r["mu"], 1.0) and r["kk_score"] < 1e-9


def test_auto_kk_stops_at_threshold_and_failures_stay_apart(spark):
    freq = np.logspace(5, -1, 50)
    w = 2 * math.pi * freq
    arc = 100 / (1 + (1j * w * 1e-3) ** 0.85)
    noisy = arc + np.random.default_rng(3).normal(0, 0.5, 50) * (1 + 1j)
    spectra = {1: (freq, noisy), 2: (np.array([10.0]), np.array([1 + 1j])),
               3: (freq[:5], np.zeros(5, dtype=complex)), 6: (freq, arc)}
    df = spectra_frame(spark, spectra).union(spark.createDataFrame(
        [(4, 0, None, 1.0, 1.0), (5, 0, -1.0, 1.0, 1.0), (5, 1, 10.0, 1.0, -1.0)], SPECTRUM_SCHEMA))
    res = {r["spectrum_id"]: r for r in KK.kk_test(df, ["spectrum_id"], "auto").collect()}
    assert res[1]["error"] is None and res[1]["mu"] <= 0.5 and 0 < res[1]["kk_score"] < 1
    # A noise-free arc is reproduced far more closely than the noisy one.
    assert res[6]["error"] is None and res[6]["kk_score"] < res[1]["kk_score"] / 10
    # The chosen order is the first whose mu is at or below the threshold.
    f, z = spectra[1]
    for m in range(1, res[1]["m"]):
        assert not (KK.solve(f, z, m, True, True)[2] <= 0.5)
    assert res[2]["error"] == "too_few_points"
    assert res[3]["error"] == "all_zero"
    assert res[4]["error"] == "no_points"
    assert res[5]["error"] == "too_few_points"


def test_circuit_columns_match_numpy(spark):
    freq = np.logspace(6, -1, 30)
    rows = [(0, i, float(f), 0.0, 0.0) for i, f in enumerate(freq)]
    df = with_models(spark.createDataFrame(rows, SPECTRUM_SCHEMA), models(spark, RANDLES, INTERFACE)).withColumn("params", F.col("initial"))
    df = predict_models(df, out=("re", "im"))
    got = df.select("model_name", "freq_hz", "re", "im").collect()
    for spec in (RANDLES, INTERFACE):
        want = C.predict_numpy(C.circuit_for(spec["topology"]), spec["initial"], freq)
        mine = sorted((r["freq_hz"], complex(r["re"], r["im"])) for r in got
                      if r["model_name"] == spec["model_name"])
        assert np.allclose([z for _, z in mine], [z for _, z in sorted(zip(freq, want))],
                           rtol=1e-10)


def test_randles_fit_recovers_planted_spectra_within_bounds(spark):
    freq = np.logspace(6, -1, 60)
    circuit = C.circuit_for(RANDLES["topology"])
    rng = np.random.default_rng(11)
    spectra, truth = {}, {}
    for sid in range(40):
        p = np.array(RANDLES["initial"]) * np.exp(rng.normal(0, 0.2, 5))
        p[4] = min(p[4], 0.98)
        spectra[sid] = (freq, C.predict_numpy(circuit, list(p), freq))
        truth[sid] = p
    fits = FT.fit_circuits(spectra_frame(spark, spectra), ["spectrum_id"], models(spark, RANDLES)).collect()
    close = 0
    for r in fits:
        assert r["error"] is None
        p = np.array(r["params"])
        assert np.all(p >= np.array(RANDLES["lower"]) * (1 - 1e-12))
        assert np.all(p <= np.array(RANDLES["upper"]) * (1 + 1e-12))
        z = spectra[r["spectrum_id"]][1]
        if math.sqrt(r["sse"] / np.sum(np.abs(z) ** 2)) < 1e-6:
            close += 1
            assert np.allclose(p, truth[r["spectrum_id"]], rtol=1e-3)
    assert close == 40


def test_the_circuit_behind_a_spectrum_wins(spark):
    """Noise-free spectra of both circuits get their own circuit back, and its values."""
    freq, spectra, truth = np.logspace(6, -1, 60), {}, {}
    rng = np.random.default_rng(12)
    for sid in range(12):
        spec = (RANDLES, INTERFACE)[sid % 2]
        p = np.array(spec["initial"]) * np.exp(rng.normal(0, 0.1, len(spec["initial"])))
        p[4] = min(p[4], 0.98)
        spectra[sid], truth[sid] = (freq, C.predict_numpy(C.circuit_for(spec["topology"]), list(p), freq)), (spec["model_name"], p)
    fits = FT.best_models(FT.fit_circuits(spectra_frame(spark, spectra), ["spectrum_id"], models(spark, RANDLES, INTERFACE)), ["spectrum_id"])
    best = {r["spectrum_id"]: r for r in fits.where("best").collect()}
    assert {i: r["model_name"] for i, r in best.items()} == {i: name for i, (name, _) in truth.items()}
    for i, r in best.items():
        n, sse = len(freq), max(r["sse"], 1e-8 * np.sum(np.abs(spectra[i][1]) ** 2))
        assert math.isclose(r["aic"], 2 * n * math.log(sse / (2 * n)) + 2 * len(r["params"]), rel_tol=1e-9)


def test_any_number_of_models_and_unknown_circuits(spark, monkeypatch):
    """Too many models for sending them to all tasks, one of which has no known circuit."""
    from ohmflow.operators import spectra as SP
    monkeypatch.setattr(SP, "SENT_MODELS", 1000)
    freq = np.logspace(5, 0, 6)
    z = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], freq)
    many = [{**RANDLES, "model_name": f"m{i}", "topology": "X0-R1" if i == 7 else RANDLES["topology"]} for i in range(1001)]
    made = SP.circuit_initial_curves(spectra_frame(spark, {1: (freq, z)}), models(spark, *many))
    assert made.count() == 1000 * 6 and made.where("fit_re is null").count() == 0
    monkeypatch.setattr(SP, "SENT_MODELS", 2)
    fits = FT.fit_circuits(spectra_frame(spark, {1: (freq, z), 2: (freq, 2 * z)}), ["spectrum_id"], models(spark, *many[6:9])).collect()
    assert sorted((r["spectrum_id"], r["model_name"], r["error"]) for r in fits) == [
        (i, m, "unknown_circuit" if m == "m7" else None) for i in (1, 2) for m in ("m6", "m7", "m8")]


def test_failed_fits_do_not_stop_others(spark):
    freq = np.logspace(6, -1, 20)
    good = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], freq)
    df = spectra_frame(spark, {1: (freq, good), 2: (freq[:2], good[:2]),
                               3: (freq, np.zeros(20, dtype=complex))})
    res = {r["spectrum_id"]: r for r in FT.fit_circuits(df, ["spectrum_id"], models(spark, RANDLES)).collect()}
    assert res[1]["error"] is None and res[1]["converged"]
    assert res[2]["error"] == "too_few_points" and res[3]["error"] == "all_zero"
    rejects = FT.fit_rejects(spark.createDataFrame(list(res.values())), ["spectrum_id"]).collect()
    assert sorted(r["spectrum_id"] for r in rejects) == [2, 3]


@pytest.mark.parametrize("mode", ["fixed", "auto"])
def test_kk_on_stored_spectra_matches_plain_numpy(spark, sf0001, mode):
    from ohmflow.sources import tables
    raw = tables.rect_spectra(spark, sf0001)
    res = KK.kk_test(raw, ["spectrum_id"], mode).collect()
    pts = {}
    for r in raw.collect():
        if r["freq_hz"] is not None and r["z_re"] is not None and r["z_im"] is not None \
                and r["freq_hz"] > 0:
            pts.setdefault(r["spectrum_id"], []).append(
                (r["point_idx"], r["freq_hz"], complex(r["z_re"], r["z_im"])))
    m = KK.FIXED_ORDER if mode == "fixed" else KK.AUTO_MAX_ORDER
    for r in res:
        p = sorted(pts.get(r["spectrum_id"], []))
        f = np.array([x[1] for x in p])
        z = np.array([x[2] for x in p])
        want = KK.test_spectrum(f, z, mode, m)
        assert r["error"] == want["error"]
        if want["error"] is None:
            assert r["m"] == want["m"]
            assert math.isclose(r["kk_score"], want["kk_score"], rel_tol=1e-9)


def test_reconstruction_in_columns_matches_solver(spark, sf0001):
    from ohmflow.sources import tables
    res = KK.kk_test(tables.rect_spectra(spark, sf0001), ["spectrum_id"], "fixed")
    ok = res.filter(F.col("error").isNull()).withColumn("freq_lo", F.array_min("freq_hz")) \
        .withColumn("freq_hi", F.array_max("freq_hz"))
    pts = ok.select("spectrum_id", "m", "coefs", "freq_lo", "freq_hi",
                    F.inline(F.arrays_zip("freq_hz", "fit_re", "fit_im")))
    re, im = KK.reconstruct(pts)
    got = pts.select("fit_re", "fit_im", re.alias("re"), im.alias("im")).collect()
    assert got
    scale = max(abs(complex(r["fit_re"], r["fit_im"])) for r in got)
    for r in got:
        assert abs(complex(r["re"], r["im"]) - complex(r["fit_re"], r["fit_im"])) <= 1e-7 * scale


def test_window_operators(spark):
    from ohmflow.operators.windows import forward_fill, label_first_row
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 500, None, 520, None])],
                               "k int, i int, t int")
    filled = [r["t"] for r in forward_fill(df, ["k"], ["i"], "t").orderBy("i").collect()]
    assert filled == [None, 500, 500, 520, 520]
    shown = label_first_row(spark.createDataFrame([(1, 0, 7), (1, 1, 7)], "k int, i int, t int"),
                            ["k"], ["i"], "t").orderBy("i").collect()
    assert [r["t"] for r in shown] == [7, None]


def test_spectra_far_from_start_values_are_still_fitted(spark):
    """Planted spectra with resistances and time scales far from the stored starts."""
    freq = np.logspace(6, -1, 60)
    circuit = C.circuit_for(RANDLES["topology"])
    spectra = {}
    for sid, (s, t) in enumerate([(50.0, 0.02), (80.0, 0.05), (60.0, 0.03)]):
        p = np.array(RANDLES["initial"], dtype=float)
        p[[0, 1, 2]] *= s
        p[3] = p[3] / s * t ** p[4]
        spectra[sid] = (freq, C.predict_numpy(circuit, list(p), freq))
    fits = FT.fit_circuits(spectra_frame(spark, spectra), ["spectrum_id"], models(spark, RANDLES)).collect()
    for r in fits:
        z = spectra[r["spectrum_id"]][1]
        assert math.sqrt(r["sse"] / np.sum(np.abs(z) ** 2)) < 1e-3


def test_fit_quality_counts_and_errors(spark):
    freq = np.logspace(6, -1, 30)
    good = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], freq)
    spectra = spectra_frame(spark, {1: (freq, good), 2: (freq[:2], good[:2])})
    fits = FT.fit_circuits(spectra, ["spectrum_id"], models(spark, RANDLES))
    labelled = spectra.withColumn("sample_id", F.lit("s"))
    q = FT.fit_quality(fits.withColumn("sample_id", F.lit("s")), labelled, ["spectrum_id"],
                       ["sample_id"]).first()
    assert (q["n_spectra"], q["n_fitted"], q["n_converged"]) == (2, 1, 1)
    assert q["median_rel_error"] < 1e-6


FIT_ROWS_SCHEMA = ("sample_id string, temp_c int, param_names array<string>, params array<double>, "
                   "converged boolean, error string")


def test_arrhenius_recovers_planted_activation_energy(spark):
    ea, ln_a, k = 0.6, 10.0, FT.BOLTZMANN_EV_PER_K
    names = RANDLES["param_names"]

    def resistance(t_c):
        t = t_c + FT.KELVIN_OFFSET
        return t / math.exp(ln_a - ea / (k * t))

    def fit(sample, t_c, r, converged=True, error=None, param_names=names):
        return (sample, t_c, param_names, [1e-7, 2.0, r, 1e-4, 0.8], converged, error)

    rows = [fit("a", t, resistance(t)) for t in (500, 550, 600, 650)]
    rows.append(fit("a", 550, resistance(550) * 1.1))   # a repeated temperature, a little off
    # Rows the regression must skip: not converged, failed, no temperature,
    # non-positive resistance, and a model without the parameter.
    rows += [fit("a", 700, 1e9, converged=False), fit("a", 700, 1.0, error="too_few_points"),
             fit("a", None, 5.0), fit("a", 700, 0.0),
             fit("a", 700, 3.0, param_names=["L0", "R0", "Rx", "Q1", "a1"])]
    rows += [fit("b", 500, 100.0), fit("b", 500, 120.0)]  # one temperature only
    out = {r["sample_id"]: r for r in FT.arrhenius(
        spark.createDataFrame(rows, FIT_ROWS_SCHEMA), "R1").collect()}
    kept = [(t, resistance(t)) for t in (500, 550, 600, 650)] + [(550, resistance(550) * 1.1)]
    x = np.array([1.0 / (t + FT.KELVIN_OFFSET) for t, _ in kept])
    y = np.array([math.log((t + FT.KELVIN_OFFSET) / r) for t, r in kept])
    slope, intercept = np.polyfit(x, y, 1)
    a = out["a"]
    assert (a["n_fits"], a["n_temps"], a["temp_min_c"], a["temp_max_c"]) == (5, 4, 500, 650)
    assert math.isclose(a["ea_ev"], -slope * k, rel_tol=1e-9)
    assert math.isclose(a["ln_prefactor"], intercept, rel_tol=1e-9)
    assert abs(a["ea_ev"] - ea) < 0.02
    b = out["b"]
    assert (b["n_fits"], b["n_temps"], b["ea_ev"], b["r2"]) == (2, 1, None, None)


CURRENT_SCHEMA = ("path string, sample_id string, temp_c int, file_name string, point_idx int, "
                  "freq_hz double, z_mod double, z_phz double")


def test_trial_verdicts_beside_their_average(spark):
    from ohmflow.plans.validation import trial_verdicts
    freq = np.logspace(4, -1, 30)
    z = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], freq)
    high = np.logspace(6, 4.5, 10)

    def sweep(path, temp, name, f, zs, bad_at=None):
        out = []
        for i, (fi, zi) in enumerate(zip(f, zs)):
            mod, phz = float(abs(zi)), math.degrees(math.atan2(zi.imag, zi.real))
            if i == bad_at:
                mod = None
            out.append((path, "s", temp, name, i, float(fi), mod, phz))
        return out

    zh = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], high)
    rows = (sweep("r/s/500C/a_500C_1_EIS.DTA", 500, "a_500C_1_EIS.DTA", freq, z)
            + sweep("r/s/500C/a_500C_2_EIS.DTA", 500, "a_500C_2_EIS.DTA", freq, z, bad_at=3)
            + sweep("r/s/500C/a_500C_3_EIS.DTA", 500, "a_500C_3_EIS.DTA", high, zh)
            + sweep("r/s/misc/a_4_EIS.DTA", None, "a_4_EIS.DTA", freq, z)
            + sweep("r/s/500C/a_500C_1_OCP.DTA", 500, "a_500C_1_OCP.DTA", freq, z))
    got = {r["path"]: r for r in trial_verdicts(spark.createDataFrame(rows, CURRENT_SCHEMA))
           .collect()}
    assert sorted(got) == ["r/s/500C/a_500C_1_EIS.DTA", "r/s/500C/a_500C_2_EIS.DTA",
                           "r/s/500C/a_500C_3_EIS.DTA", "r/s/misc/a_4_EIS.DTA"]
    one = got["r/s/500C/a_500C_1_EIS.DTA"]
    want = KK.test_spectrum(freq, z, "fixed", KK.FIXED_ORDER)
    assert math.isclose(one["mu"], want["mu"], rel_tol=1e-6, abs_tol=1e-9)
    verdict = "PASS" if want["mu"] > 0.98 else "MARGINAL" if want["mu"] > 0.88 else "FAIL"
    assert (one["n_points"], one["verdict"], one["average_verdict"], one["agrees"]) == \
        (30, verdict, verdict, True)
    assert got["r/s/500C/a_500C_2_EIS.DTA"]["n_points"] == 29
    above = got["r/s/500C/a_500C_3_EIS.DTA"]
    assert above["n_points"] == 0 and above["error"] is not None and above["agrees"] is None
    unknown = got["r/s/misc/a_4_EIS.DTA"]
    assert unknown["temp_c"] is None and unknown["average_verdict"] == verdict


def test_fit_of_a_spectrum_does_not_depend_on_its_batch():
    circuit = C.circuit_for(RANDLES["topology"])
    rng = np.random.default_rng(7)
    freqs, zs = [], []
    for n, scale in [(30, 1.0), (12, 3.0), (45, 0.2), (5, 10.0)]:
        f = np.logspace(6, -1, n)
        params = [p * scale for p in RANDLES["initial"][:4]] + [0.85]
        z = C.predict_numpy(circuit, params, f)
        zs.append(z * (1 + 0.01 * rng.standard_normal(n)))
        freqs.append(f)
    # A spectrum of zeros gives singular systems, which must not steer the others.
    freqs.append(np.logspace(3, 1, 8))
    zs.append(np.zeros(8, dtype=complex))
    together = FT.fit_batch(RANDLES, freqs, zs)
    for f, z, got in zip(freqs, zs, together):
        alone = FT.fit_batch(RANDLES, [f], [z])[0]
        assert (got["n_iter"], got["converged"], got["error"]) == \
            (alone["n_iter"], alone["converged"], alone["error"])
        if alone["params"] is not None:
            assert np.allclose(got["params"], alone["params"], rtol=1e-6, atol=0)


def test_starts_of_many_spectra_are_scaled_together():
    circuit = C.circuit_for(RANDLES["topology"])
    freqs = [np.logspace(6, -1, n) for n in (30, 12, 45, 8)]
    zs = [C.predict_numpy(circuit, RANDLES["initial"], f * stretch) * size for f, stretch, size in zip(freqs, (1, 10, 0.1, 1), (1, 5, 0.2, 0))]
    together = FT.scaled_starts(RANDLES, freqs, FT.Spectra.padded(freqs, zs))
    for f, z, got in zip(freqs, zs, together):
        assert np.allclose(got, FT.scaled_starts(RANDLES, [f], FT.Spectra.padded([f], [z]))[0], rtol=1e-12, atol=0)
    assert np.allclose(together[0], RANDLES["initial"], rtol=0.3)


def test_relaxation_strengths_are_at_the_bounded_minimum(spark, sf0001):
    """No strength is negative; the error is flat at positive ones and rises from the others."""
    from ohmflow.operators import relaxation as RX
    from ohmflow.sources import tables
    raw = tables.rect_spectra(spark, sf0001)
    found = {r["spectrum_id"]: r for r in RX.relaxation_times(raw, ["spectrum_id"]).collect()}
    points = {}
    for r in raw.where("freq_hz > 0 and z_re is not null and z_im is not null and (z_re <> 0 or z_im <> 0)").collect():
        points.setdefault(r["spectrum_id"], []).append((r["freq_hz"], complex(r["z_re"], r["z_im"])))
    assert set(found) == {i for i, p in points.items() if len(p) >= 3}
    for i, r in found.items():
        omega, z = 2 * np.pi * np.array([f for f, _ in points[i]]), np.array([v for _, v in points[i]])
        tau, g, size = np.array(r["tau_s"]), np.array(r["g_ohm"]), np.abs(z).mean()
        assert len(tau) == 50 and math.isclose(tau[0], 1 / omega.max(), rel_tol=1e-9) and math.isclose(tau[-1], 1 / omega.min(), rel_tol=1e-9)
        curves = np.column_stack([1 / (1 + 1j * omega[:, None] * tau), np.ones(len(z)), 1j * omega])
        x = np.concatenate([g, [r["r0_ohm"], r["l_henry"]]])
        slope = (np.conj(curves) * ((curves @ x - z) / np.abs(z) ** 2)[:, None]).real.sum(0) + np.concatenate([1e-3 * g / size ** 2, [0, 0]])
        slope *= np.concatenate([np.full(51, size), [size / omega.max()]])
        assert (x >= 0).all() and (slope > -1e-7 * len(z)).all() and (np.abs(slope[x > 0]) < 1e-7 * len(z)).all()


@pytest.mark.parametrize("topology", list(C.KNOWN_CIRCUITS))
def test_slopes_of_a_circuit_match_differences(topology):
    circuit, omega = C.circuit_for(topology), 2 * np.pi * np.logspace(-1, 6, 30)[None, :]
    logs = np.log([0.8 if kind == "alpha" else 10.0 ** -i for i, kind in enumerate(C.param_kinds(circuit))])

    def at(logs):
        return C.predict_with_slopes(circuit, iter(np.exp(logs)[:, None, None]), omega, np.log(omega))

    z, slopes = at(logs)
    assert np.allclose(z, C.predict_numpy(circuit, list(np.exp(logs)), omega / (2 * np.pi)), rtol=1e-12)
    for i, slope in enumerate(slopes):
        step = 1e-5 * (np.arange(len(logs)) == i)
        assert np.allclose(np.broadcast_to(slope, z.shape), (at(logs + step)[0] - at(logs - step)[0]) / 2e-5, rtol=1e-6, atol=1e-8 * abs(z).max())


def test_searches_hold_a_bounded_number_of_spectra(monkeypatch):
    freq = np.logspace(0, 5, 8)
    z = C.predict_numpy(C.circuit_for(RANDLES["topology"]), RANDLES["initial"], freq)
    sizes = []
    monkeypatch.setattr(FT, "search", lambda spec, freqs, zs: sizes.append(len(freqs)) or [f.size for f in freqs])
    spectra = [(freq[: 3 + i % 6], z[: 3 + i % 6]) for i in range(2 * FT.SEARCHED + 1)]
    found = dict(FT.search_all(RANDLES, spectra))
    assert sizes == [FT.SEARCHED, FT.SEARCHED, 1]
    assert found == {i: f.size for i, (f, _) in enumerate(spectra)}


@pytest.mark.parametrize("spec", [RANDLES, INTERFACE])
def test_searches_need_few_evaluations(spec, monkeypatch):
    """A search costs a bounded number of curves for each spectrum, and ends at the planted one."""
    rng = np.random.default_rng(8)
    circuit, freq = C.circuit_for(spec["topology"]), np.logspace(0, 5, 40)
    spread = np.exp(rng.normal(0, 0.5, (60, len(spec["initial"]))))
    planted = [np.where(np.array(C.param_kinds(circuit)) == "alpha", 0.85, spec["initial"] * s) for s in spread]
    zs = [C.predict_numpy(circuit, list(p), freq) for p in planted]
    curves, equations = [], FT._equations
    monkeypatch.setattr(FT, "_equations", lambda tr, u, spectra: curves.append(len(u)) or equations(tr, u, spectra))
    fits = FT.search(spec, [freq] * len(zs), zs)
    assert sum(curves) < 120 * len(zs)
    assert np.mean([f["sse"] < 1e-6 * np.sum(np.abs(z) ** 2) for f, z in zip(fits, zs)]) >= 0.95


def test_circuits_without_a_known_shape_are_fitted(monkeypatch):
    """A resistor in series with two parallel ones: no branch has this shape, but the fit is exact."""
    monkeypatch.setitem(C.KNOWN_CIRCUITS, "R0-p(R1,R2,C3)", C.series(C.R(), C.parallel(C.R(), C.R(), C.C())))
    spec = {"model_name": "m", "topology": "R0-p(R1,R2,C3)", "initial": [1.0, 50.0, 80.0, 1e-5], "lower": None, "upper": None}
    freq = np.logspace(0, 5, 30)
    z = C.predict_numpy(C.circuit_for(spec["topology"]), [3.0, 20.0, 700.0, 4e-6], freq)
    assert FT.search(spec, [freq], [z])[0]["sse"] < 1e-10 * np.sum(np.abs(z) ** 2)


def test_automatic_order_is_found_with_few_exact_solutions(monkeypatch):
    freq = np.logspace(5, -1, 40)
    arc = 100 / (1 + (2j * math.pi * freq * 1e-3) ** 0.85)
    rng = np.random.default_rng(4)
    spectra = [(freq[:n], arc[:n] + rng.normal(0, 0.05, n) * (1 + 1j)) for n in (40, 31, 25, 40, 3)]
    # Equal frequencies make dependent columns, and the last two can't be tested at all.
    spectra += [(np.full(4, 10.0), arc[:4]), (freq[:2], arc[:2]), (freq[:5], np.zeros(5, dtype=complex))]
    solved, exact = [], KK.solve
    monkeypatch.setattr(KK, "solve", lambda *args, **kwargs: solved.append(1) or exact(*args, **kwargs))
    whole = [KK.test_spectrum(f, z, "auto", 50) for f, z in spectra[:4]]
    all_orders = len(solved)
    passed = KK.orders_above_limit(spectra, 50)
    solved.clear()
    assert [KK.test_spectrum(f, z, "auto", 50, int(n)) for (f, z), n in zip(spectra[:4], passed)] == whole
    assert len(solved) < all_orders / 3
    for (f, z), n in zip(spectra[4:], passed[4:]):
        assert KK.test_spectrum(f, z, "auto", 50, int(n)) == KK.test_spectrum(f, z, "auto", 50)
