"""Linear Kramers-Kronig tests of every spectrum, in parallel by key.

The test fits a chain of RC elements with fixed, log-spaced time constants to
a spectrum. A spectrum that the chain reproduces with few negative resistances
is consistent with causality, linearity and stability (Boukamp 1995);
``mu = 1 - sum|R_k < 0| / sum R_k >= 0`` measures over-fitting and chooses the
number of elements in the automatic test (Schoenleber et al. 2014).

Spark gathers each spectrum into one row of sorted arrays (a spectrum is at
most a few hundred points), and ``mapInPandas`` solves a batch of spectra per
Arrow batch with NumPy's SVD least squares. Nothing is collected to the
driver; a failing spectrum carries an ``error`` and never stops the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ohmflow.functions import classify_mu

# Number of RC elements of the fixed-order test.
FIXED_ORDER = 25
# Automatic test: mu threshold and largest order tried.
AUTO_MU_LIMIT = 0.5
AUTO_MAX_ORDER = 50
MIN_POINTS = 3
# Spectra whose orders are tried together, and the relative error below which such a trial is trusted.
SOLVED_TOGETHER, SURE = 128, 1e-3


def time_constants(omega: np.ndarray, m: int) -> np.ndarray:
    """``m`` time constants log-spaced from 1/omega_max to 1/omega_min (one: 1/omega_max)."""
    lo, hi = 1.0 / omega.max(), 1.0 / omega.min()
    if m == 1:
        return np.array([lo])
    return np.logspace(math.log10(lo), math.log10(hi), m)


def design(omega: np.ndarray, taus: np.ndarray, inductor: bool) -> np.ndarray:
    """Stacked real and imaginary rows of [R0, (L), R_1..R_m] for Z = R0 + jwL + sum R_k/(1+jw tau_k)."""
    wt = omega[:, None] * taus[None, :]
    d = 1.0 + wt * wt
    n = omega.size
    re_cols = [np.ones((n, 1))]
    im_cols = [np.zeros((n, 1))]
    if inductor:
        re_cols.append(np.zeros((n, 1)))
        im_cols.append(omega[:, None])
    re_cols.append(1.0 / d)
    im_cols.append(-wt / d)
    return np.vstack([np.hstack(re_cols), np.hstack(im_cols)])


def mu_of(rc: np.ndarray) -> float | None:
    """1 - sum of |negative R_k| / sum of non-negative R_k; None when that sum is 0."""
    pos = rc[rc >= 0].sum()
    if pos == 0:
        return None
    return float(1.0 - np.abs(rc[rc < 0]).sum() / pos)


def solve(freq, z, m: int, weighted: bool, inductor: bool):
    """Minimum-norm least squares of the RC chain; returns (coefs, fitted Z, mu)."""
    omega = 2.0 * math.pi * freq
    taus = time_constants(omega, m)
    a = design(omega, taus, inductor)
    b = np.concatenate([z.real, z.imag])
    if weighted:
        w = np.tile(1.0 / np.abs(z), 2)
        coefs = np.linalg.lstsq(a * w[:, None], b * w, rcond=None)[0]
    else:
        coefs = np.linalg.lstsq(a, b, rcond=None)[0]
    fit = a @ coefs
    n = freq.size
    z_fit = fit[:n] + 1j * fit[n:]
    rc = coefs[(2 if inductor else 1):]
    return coefs, z_fit, mu_of(rc)


def score(z, z_fit) -> float:
    """Mean of |real residual| + |imaginary residual|, each relative to |Z|."""
    mag = np.abs(z)
    return float(np.mean((np.abs(z.real - z_fit.real) + np.abs(z.imag - z_fit.imag)) / mag))


def reject_reason(freq, z) -> str | None:
    if freq.size == 0:
        return "no_points"
    if freq.size < MIN_POINTS:
        return "too_few_points"
    if np.all(z == 0):
        return "all_zero"
    return None


def _finite(x):
    return None if x is None or not np.isfinite(x) else float(x)


def orders_above_limit(spectra: list, m: int) -> np.ndarray:
    """How many orders from 1 on surely leave mu above the limit, for each (frequencies, impedances) pair.

    Many spectra are solved together through their normal equations. These are
    less exact than ``solve``, so an order counts only where their rounding, and
    the singular values that ``solve`` cuts off, can't bring mu down to the limit.
    """
    passed = np.zeros(len(spectra), dtype=int)
    todo = [i for i in np.argsort([f.size for f, _ in spectra], kind="stable") if reject_reason(*spectra[i]) is None]
    for at in range(0, len(todo), SOLVED_TOGETHER):
        rows = np.array(todo[at:at + SOLVED_TOGETHER])
        size = np.array([spectra[i][0].size for i in rows])
        omega, z = np.ones((len(rows), size.max())), np.full((len(rows), size.max()), np.inf + 0j)
        for j, i in enumerate(rows):
            omega[j, :size[j]], z[j, :size[j]] = 2.0 * math.pi * spectra[i][0], spectra[i][1]
        filled = np.arange(size.max()) < size[:, None]
        lo = np.log10(1.0 / np.where(filled, omega, 0).max(1))
        hi = np.log10(1.0 / np.where(filled, omega, np.inf).min(1))
        weight = np.where(filled, 1.0 / np.abs(z), 0.0)
        target = np.where(filled, z, 0.0) * weight
        for order in range(1, m + 1):
            taus = 10.0 ** np.linspace(lo, hi, order, axis=1)
            wt = omega[:, None] * taus[:, :, None]
            real = weight[:, None] / (1.0 + wt * wt)
            a = np.zeros((len(rows), order + 2, 2 * omega.shape[1]))
            a[:, 0, :omega.shape[1]], a[:, 1, omega.shape[1]:] = weight, weight * omega
            a[:, 2:, :omega.shape[1]], a[:, 2:, omega.shape[1]:] = real, -wt * real
            length = np.sqrt(np.einsum("bkn,bkn->bk", a, a))
            a /= length[:, :, None]
            # The small term keeps dependent columns from stopping the others' inversion.
            gram = np.matmul(a, a.transpose(0, 2, 1)) + 1e-15 * np.eye(order + 2)
            right = np.matmul(a, np.concatenate([target.real, target.imag], 1)[:, :, None])
            try:
                inverse = np.linalg.inv(gram)
            except np.linalg.LinAlgError:
                break
            x = np.matmul(inverse, right)[:, :, 0]
            spread = np.einsum("bkk->bk", inverse)
            rc = x[:, 2:] / length[:, 2:]
            above, below = np.where(rc > 0, rc, 0).sum(1), np.where(rc < 0, -rc, 0).sum(1)
            eps = np.finfo(float).eps * 2 * size
            rounding = eps * np.abs(spread).sum(1) * np.linalg.norm(x, axis=1) * (1 / length[:, 2:]).sum(1)
            cut = eps * np.sqrt((length ** 2).sum(1) * np.abs(spread / length ** 2).sum(1))
            sure = ((spread > 0).all(1) & (order + 2 <= 2 * size) & (cut < SURE) & (rounding < SURE * above)
                    & (below < (1 - AUTO_MU_LIMIT - 10 * SURE) * above))
            rows, size, omega, lo, hi, weight, target = (v[sure] for v in (rows, size, omega, lo, hi, weight, target))
            passed[rows] = order
            if not rows.size:
                break
    return passed


def test_spectrum(freq, z, mode: str, m: int, passed: int = 0):
    """One spectrum: dict of m, mu, kk_score, coefs, fit_re, fit_im, error.

    The automatic test leaves out the first ``passed`` orders, which are known not to reach the limit.
    """
    out = {"m": None, "mu": None, "kk_score": None, "coefs": None,
           "fit_re": None, "fit_im": None, "error": reject_reason(freq, z)}
    if out["error"]:
        return out
    try:
        with np.errstate(all="ignore"):
            if mode == "fixed":
                order = m
                coefs, z_fit, mu = solve(freq, z, m, weighted=False, inductor=False)
            else:
                for order in range(min(passed, m - 1) + 1, m + 1):
                    coefs, z_fit, mu = solve(freq, z, order, weighted=True, inductor=True)
                    if mu is not None and mu <= AUTO_MU_LIMIT:
                        break
            kk = score(z, z_fit)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError) as exc:
        out["error"] = f"solver_failed: {exc}"
        return out
    if not np.all(np.isfinite(z_fit)):
        out["error"] = "non_finite_fit"
        return out
    out.update(m=int(order), mu=_finite(mu), kk_score=_finite(kk), coefs=coefs.tolist(),
               fit_re=z_fit.real.tolist(), fit_im=z_fit.imag.tolist())
    return out


RESULT_FIELDS = [
    StructField("m", IntegerType()), StructField("mu", DoubleType()),
    StructField("kk_score", DoubleType()), StructField("coefs", ArrayType(DoubleType())),
    StructField("point_idx", ArrayType(IntegerType())), StructField("freq_hz", ArrayType(DoubleType())),
    StructField("z_re", ArrayType(DoubleType())), StructField("z_im", ArrayType(DoubleType())),
    StructField("fit_re", ArrayType(DoubleType())), StructField("fit_im", ArrayType(DoubleType())),
    StructField("error", StringType()),
]


def gather_spectra(points: DataFrame, keys, extra=(), keep_equal: bool = False) -> DataFrame:
    """One row per spectrum: sorted arrays of its usable points (freq > 0, parts present).

    Spectra with no usable point keep a row with empty arrays, so they are
    reported rather than lost. Equal points are
    kept once unless ``keep_equal``.
    ``n_nonpositive`` counts complete points whose frequency is not positive.
    """
    keys, extra = list(keys), list(extra)
    complete = (F.col("freq_hz").isNotNull() & F.col("z_re").isNotNull()
                & F.col("z_im").isNotNull())
    ok = complete & (F.col("freq_hz") > 0)
    pt = F.struct(F.col("point_idx").cast("int").alias("i"), F.col("freq_hz").alias("f"),
                  F.col("z_re").alias("re"), F.col("z_im").alias("im"))
    # The solvers that follow are CPU-bound Python: spread spectra over as many
    # tasks as the session's shuffle width. An explicit count keeps adaptive
    # execution from merging this small shuffle into a few tasks. The spread
    # is on a hash column of the keys, which no earlier step partitions by, so
    # the optimizer cannot drop it as redundant after a window that already
    # hashes on the keys (that window's shuffle could be merged). The grouping
    # includes the hash column and so reuses this partitioning: one exchange.
    width = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = points.withColumn("_spread", F.xxhash64(*[F.col(k) for k in keys]))
    collected = F.collect_list(F.when(ok, pt))
    grouped = spread.repartition(width, "_spread").groupBy("_spread", *keys).agg(
        *[F.max(c).alias(c) for c in extra],
        F.count_if(complete & (F.col("freq_hz") <= 0)).alias("n_nonpositive"),
        F.array_sort(collected if keep_equal else F.array_distinct(collected)).alias("_pts"))
    return grouped.select(
        *keys, *extra, "n_nonpositive",
        F.transform("_pts", lambda p: p["i"]).alias("point_idx"),
        F.transform("_pts", lambda p: p["f"]).alias("freq_hz"),
        F.transform("_pts", lambda p: p["re"]).alias("z_re"),
        F.transform("_pts", lambda p: p["im"]).alias("z_im"))


def kk_test(points: DataFrame, keys, mode: str = "fixed", m: int | None = None,
            extra=(), reject_nonpositive: bool = False, keep_equal: bool = False) -> DataFrame:
    """Kramers-Kronig results, one row per spectrum of ``points``.

    ``mode`` is ``fixed`` (``m`` RC elements, unweighted, default 25) or
    ``auto`` (orders 1..``m`` with a series inductor, rows weighted by 1/|Z|,
    first order whose mu <= 0.5, default up to 50). Output columns: ``keys``,
    ``extra``, m, mu, kk_score, coefs, the arrays of the usable points and
    their fitted values, and error. With ``reject_nonpositive`` a spectrum
    holding a point at frequency <= 0 is rejected instead of skipping the point.
    ``keep_equal`` counts measurements that agree in every value each.
    """
    keys, extra = list(keys), list(extra)
    m = m or (FIXED_ORDER if mode == "fixed" else AUTO_MAX_ORDER)
    gathered = gather_spectra(points, keys, extra, keep_equal)
    passthrough = [f for f in gathered.schema.fields if f.name in keys + extra]
    schema = StructType(passthrough + RESULT_FIELDS)
    names = [f.name for f in passthrough]

    def run(batches):
        for pdf in batches:
            rows = []
            spectra = [(np.asarray(f, dtype=float), np.asarray(re, dtype=float) + 1j * np.asarray(im, dtype=float))
                       for f, re, im in zip(pdf["freq_hz"], pdf["z_re"], pdf["z_im"])]
            with np.errstate(all="ignore"):
                passed = orders_above_limit(spectra, m) if mode == "auto" else np.zeros(len(spectra), dtype=int)
            for rec, (freq, z), known in zip(pdf.itertuples(index=False), spectra, passed):
                rec = rec._asdict()
                if reject_nonpositive and rec["n_nonpositive"] > 0:
                    res = {"m": None, "mu": None, "kk_score": None, "coefs": None,
                           "fit_re": None, "fit_im": None, "error": "bad_frequency"}
                else:
                    res = test_spectrum(freq, z, mode, m, int(known))
                row = {k: rec[k] for k in names}
                row.update(res)
                row.update(point_idx=[int(i) for i in rec["point_idx"]], freq_hz=freq.tolist(),
                           z_re=z.real.tolist(), z_im=z.imag.tolist())
                rows.append(row)
            yield typed_frame(rows, schema)

    return gathered.mapInPandas(run, schema)


def typed_frame(rows: list[dict], schema: StructType) -> pd.DataFrame:
    """A pandas frame whose integer columns stay integers when some values are missing."""
    pdf = pd.DataFrame(rows, columns=schema.fieldNames())
    for f in schema.fields:
        if isinstance(f.dataType, IntegerType):
            pdf[f.name] = pdf[f.name].astype("Int32")
        elif isinstance(f.dataType, LongType):
            pdf[f.name] = pdf[f.name].astype("Int64")
    return pdf


def reconstruct(results: DataFrame, freq_col: str = "freq_hz", inductor: bool = False):
    """Fitted RC chain of each result row evaluated at ``freq_col``, as Columns.

    ``results`` carries ``coefs`` (R0, optional L, then R_k) and ``m``; the
    time constants are rebuilt from the spectrum's own frequency range in
    ``freq_lo``/``freq_hi``. Returns (real, imaginary) Columns; the sum runs in
    array expressions, so it stays inside the JVM.
    """
    w = F.col(freq_col) * F.lit(2.0 * math.pi)
    lo = F.lit(1.0) / (F.col("freq_hi") * F.lit(2.0 * math.pi))
    hi = F.lit(1.0) / (F.col("freq_lo") * F.lit(2.0 * math.pi))
    m = F.col("m")
    step = F.when(m > 1, (F.log10(hi) - F.log10(lo)) / (m - 1)).otherwise(F.lit(0.0))
    taus = F.transform(F.sequence(F.lit(0), m - 1), lambda k: F.pow(F.lit(10.0), F.log10(lo) + k * step))
    first = 2 if inductor else 1
    rk = F.slice("coefs", first + 1, m)
    terms = F.zip_with(taus, rk, lambda t, r: F.struct(
        (r / (1 + (w * t) * (w * t))).alias("re"), (-r * w * t / (1 + (w * t) * (w * t))).alias("im")))
    zero = F.struct(F.lit(0.0).alias("re"), F.lit(0.0).alias("im"))
    total = F.aggregate(terms, zero, lambda acc, x: F.struct(
        (acc["re"] + x["re"]).alias("re"), (acc["im"] + x["im"]).alias("im")))
    r0 = F.col("coefs")[0]
    ind = F.col("coefs")[1] * w if inductor else F.lit(0.0)
    return r0 + total["re"], total["im"] + ind


def kk_summary(results: DataFrame, keys, extra=(), with_verdict: bool = True) -> DataFrame:
    """Scalar results per spectrum, with the verdict where asked."""
    cols = [*keys, *extra, "m", "mu"]
    if with_verdict:
        cols.append(F.when(F.col("error").isNull(), classify_mu("mu")).alias("verdict"))
    return results.select(*cols, "kk_score", "error")


def kk_points(results: DataFrame, keys, percent: bool = False) -> DataFrame:
    """Per-point fitted values and residuals relative to |Z| of accepted spectra."""
    keys = list(keys)
    ok = results.filter(F.col("error").isNull())
    zipped = ok.select(*keys, F.inline(F.arrays_zip("point_idx", "freq_hz", "z_re", "z_im",
                                                     "fit_re", "fit_im")))
    mag = F.sqrt(F.col("z_re") * F.col("z_re") + F.col("z_im") * F.col("z_im"))
    scale = 100.0 if percent else 1.0
    return zipped.select(
        *keys, "point_idx", "freq_hz", "z_re", "z_im", "fit_re", "fit_im",
        (F.try_divide(F.col("z_re") - F.col("fit_re"), mag) * scale).alias("res_re"),
        (F.try_divide(F.col("z_im") - F.col("fit_im"), mag) * scale).alias("res_im"))


__all__ = ["FIXED_ORDER", "AUTO_MU_LIMIT", "AUTO_MAX_ORDER", "time_constants", "design",
           "mu_of", "solve", "score", "orders_above_limit", "test_spectrum", "gather_spectra", "kk_test",
           "kk_summary", "kk_points", "reconstruct"]
