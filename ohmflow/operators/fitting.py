"""Equivalent-circuit fits of every spectrum, in parallel on executors.

Each spectrum is gathered into one row of arrays (see ``kk.gather_spectra``)
and paired with each row of a table of models. ``mapInPandas`` then fits a whole Arrow batch of
spectra at once with a vectorised Levenberg-Marquardt loop (Marquardt 1963):
spectra are padded to a common length with a mask, each keeps its own
damping factor, and the normal equations of the batch are solved together.

Parameters span many decades, so the solver works on their logarithms (a zero
lower bound becomes a tiny positive floor). Steps end at the bounds, and a value
that the error pushes against its bound is held there while the others move. The
objective is the unweighted sum of squared real and imaginary errors. Every
spectrum is fitted from the deepest valleys of its error (see ``starts``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from ohmflow.operators.circuits import KNOWN_CIRCUITS, circuit_for, param_kinds, predict_numpy, predict_with_slopes
from ohmflow.operators.kk import gather_spectra, typed_frame
from ohmflow.operators.spectra import with_models
from ohmflow.operators.starts import branches_of, timed_branches, valley_ends

MAX_ITER = 2000
# At most so many valleys of a spectrum are followed to the end: those whose error is less than NEAR_BEST times the
# best one's, and differs from it by more than SAME_END.
FOLLOWED, NEAR_BEST, SAME_END = 2, 2.0, 1e-4
# For circuits without a known shape: first steps from each start, and starts around the stored values on the
# spectrum's own scales, apart by factors of about e^SPREAD.
TRIAL_ITER, SPREAD_STARTS, SPREAD, SEED = 30, 10, 2.0, 5
# A fit that finds no better point is at its minimum if the error's slope is below this, as a cosine.
FLAT_SLOPE = 1e-4
# Relative decrease of the error below which an accepted step counts as converged.
REL_TOL = 1e-10
# The same where the slope is that of a minimum, and for the decrease relative to the spectrum's own sum of squares.
FLAT_TOL, ROUNDING = 1e-6, 1e-16
# A fit whose error falls by less than this, relative to it, in so many steps has come to the floor of a long valley;
# it counts as converged if the slope is small there.
CHECKED, SLOW_TOL, SLOW_SLOPE = 20, 1e-5, 1e-2
# Spectra that are searched together, and rows of their starts that are computed at once.
SEARCHED, BLOCK = 1000, 256
# A zero lower bound becomes this fraction of the upper bound.
ZERO_FLOOR = 1e-12
# Bounds used for a model stored without bounds: exponents up to 1, and positive values.
UNBOUNDED_ALPHA = (1e-3, 1.0)
UNBOUNDED = (1e-30, 1e30)

FIT_FIELDS = [
    StructField("model_name", StringType()),
    StructField("topology", StringType()),
    StructField("param_names", ArrayType(StringType())),
    StructField("initial", ArrayType(DoubleType())),
    StructField("params", ArrayType(DoubleType())),
    StructField("std_errors", ArrayType(DoubleType())),
    StructField("sse", DoubleType()),
    StructField("energy", DoubleType()),
    StructField("n_points", IntegerType()),
    StructField("n_iter", IntegerType()),
    StructField("converged", BooleanType()),
    StructField("error", StringType()),
]


class Transform:
    """Logarithms of the parameters and the box that they stay in."""

    def __init__(self, spec: dict):
        self.circuit = circuit_for(spec["topology"])
        kinds = param_kinds(self.circuit)
        k = len(spec["initial"])
        if len(kinds) != k:
            raise ValueError(f"model {spec['model_name']} has {k} values for {len(kinds)} parameters")
        if spec.get("lower") is not None and spec.get("upper") is not None:
            self.upper = np.asarray(spec["upper"], dtype=float)
            self.lower = np.maximum(np.asarray(spec["lower"], dtype=float), self.upper * ZERO_FLOOR)
        else:
            exponent = np.array([kind == "alpha" for kind in kinds])
            self.lower, self.upper = (np.where(exponent, a, v) for a, v in zip(UNBOUNDED_ALPHA, UNBOUNDED))
        self.low, self.high = np.log(self.lower), np.log(self.upper)

    def to_params(self, u):
        return np.clip(np.exp(u), self.lower, self.upper)

    def from_params(self, p):
        return np.log(np.clip(np.asarray(p, dtype=float), self.lower, self.upper))


class Spectra:
    """Spectra of different lengths as matrices: angular frequencies, impedances and a mask of the points they have."""

    def __init__(self, omega, log_omega, z, mask, size):
        self.omega, self.log_omega, self.z, self.mask, self.size = omega, log_omega, z, mask, size

    @classmethod
    def padded(cls, freqs: list, zs: list) -> Spectra:
        shape = len(freqs), max(len(f) for f in freqs)
        freq, z, mask = np.ones(shape), np.zeros(shape, dtype=complex), np.zeros(shape)
        for i, (f, zz) in enumerate(zip(freqs, zs)):
            freq[i, :len(f)] = f
            z[i, :len(f)] = zz
            mask[i, :len(f)] = 1.0
        omega = 2.0 * math.pi * freq
        return cls(omega, np.log(omega), z, mask, np.array([len(f) for f in freqs]))

    def __getitem__(self, rows) -> Spectra:
        return Spectra(self.omega[rows], self.log_omega[rows], self.z[rows], self.mask[rows], self.size[rows])

    def blocks(self):
        """Rows in blocks that fit a processor's cache, each without the columns that none of its rows fills."""
        for at in range(0, len(self.size), BLOCK):
            rows = slice(at, at + BLOCK)
            n = self.size[rows].max()
            yield rows, Spectra(*(x[rows, :n] for x in (self.omega, self.log_omega, self.z, self.mask)), self.size[rows])


def scaled_starts(spec: dict, freqs: list, spectra: Spectra) -> np.ndarray:
    """The stored start values moved onto each spectrum's own scales.

    A circuit's impedance stretches exactly when its parameters do: with time
    scale t, Z(t omega) comes from L, C times t and Q times t^alpha; with
    magnitude s, s Z comes from R, L times s and C, Q divided by s. ``t``
    aligns the model's capacitive peak with the spectrum's, ``s`` matches the
    median magnitude.
    """
    circuit = circuit_for(spec["topology"])
    kinds = param_kinds(circuit)
    initial = np.asarray(spec["initial"], dtype=float)
    rows, filled = np.arange(len(freqs)), spectra.mask > 0
    freq, p = np.ones(filled.shape), np.tile(initial, (len(freqs), 1))
    freq[filled] = np.concatenate(freqs)
    grid = np.logspace(-4, 8, 241)
    with np.errstate(all="ignore"):
        model_peak = grid[np.argmax(-predict_numpy(circuit, list(initial), grid).imag)]
        data_peak = freq[rows, np.argmax(np.where(filled, -spectra.z.imag, -np.inf), axis=1)]
        t = np.where((data_peak > 0) & (model_peak > 0), model_peak / data_peak, 1.0)
        for i, k in enumerate(kinds):
            if k in ("L", "C"):
                p[:, i] *= t
            elif k == "Q":
                p[:, i] *= [x ** initial[i + 1] for x in t]
        ratio = np.abs(spectra.z) / np.abs(predict_numpy(circuit, list(p.T[:, :, None]), freq))
        known = filled & np.isfinite(ratio) & (ratio > 0)
        ratio, n = np.sort(np.where(known, ratio, np.inf), axis=1), known.sum(1)
        s = np.where(n > 0, (ratio[rows, np.maximum(n - 1, 0) // 2] + ratio[rows, np.minimum(n // 2, ratio.shape[1] - 1)]) / 2, 1.0)
        for i, k in enumerate(kinds):
            if k in ("R", "L"):
                p[:, i] *= s
            elif k in ("C", "Q"):
                p[:, i] /= s
    return np.where(np.all(np.isfinite(p) & (p > 0), axis=1)[:, None], p, initial)


def _equations(tr: Transform, u, spectra: Spectra):
    """Error sum of squares at each row of ``u``, with its half gradient and the products of its slopes."""
    b, k = u.shape
    sse, gradient, products = np.empty(b), np.empty((b, k)), np.empty((b, k, k))
    p = tr.to_params(u)
    for rows, part in spectra.blocks():
        slopes = np.empty((len(part.size), k, part.z.shape[1]), dtype=complex)
        with np.errstate(all="ignore"):
            fit, by_param = predict_with_slopes(tr.circuit, iter(p[rows].T[:, :, None]), part.omega, part.log_omega)
            errors = fit - part.z
            for i, slope in enumerate(by_param):
                slopes[:, i] = slope
            if part.size.min() < part.z.shape[1]:
                errors *= part.mask
                slopes *= part.mask[:, None]
            # Real and imaginary parts count alike, so their order does not matter.
            errors, slopes = errors.view(float), slopes.view(float)
            sse[rows] = np.einsum("bn,bn->b", errors, errors)
            gradient[rows] = np.matmul(slopes, errors[:, :, None])[:, :, 0]
            products[rows] = np.matmul(slopes, slopes.transpose(0, 2, 1))
    return sse, gradient, products


def _damped_step(a: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Step of one damped system; least squares when it is singular."""
    try:
        return np.linalg.solve(a[None], -g[None, :, None])[0, :, 0]
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, -g, rcond=None)[0]


def _solve(a: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Steps of all damped systems.

    If one is singular all are solved one by one, so that only that one takes the
    least-squares step: a spectrum's fit must not depend on the batch it shares.
    """
    try:
        return np.linalg.solve(a, -g[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return np.stack([_damped_step(*system) for system in zip(a, g)])


def _descend(tr: Transform, u, spectra: Spectra, max_iter: int):
    """Levenberg-Marquardt steps for every row of ``u`` until it stops or ``max_iter`` is reached.

    Returns the last point, error sum of squares, slope products, steps and
    whether a minimum was reached.
    """
    b, k = u.shape
    energy = np.sum(np.abs(spectra.z * spectra.mask) ** 2, axis=1)
    sse, g, hess = _equations(tr, u, spectra)
    end = [u.copy(), sse.copy(), hess.copy(), np.zeros(b, dtype=int), np.zeros(b, dtype=bool)]
    # Finished rows leave the working arrays, so a batch costs the sum of its
    # spectra's iterations, not its slowest spectrum's count times the batch size.
    rows = np.flatnonzero(np.isfinite(sse))
    u, sse, g, hess, energy, spectra = (x[rows] for x in (u, sse, g, hess, energy, spectra))
    lam, past, eye = np.full(rows.size, 1e-3), np.full(rows.size, np.inf), np.eye(k)
    for step_no in range(1, max_iter + 1):
        if rows.size == 0:
            break
        with np.errstate(all="ignore"):
            diag = np.einsum("bkk->bk", hess) + 1e-12
            # A value on its bound stays there while the error falls beyond it.
            held = ((u <= tr.low) & (g > 0)) | ((u >= tr.high) & (g < 0))
            free_g = np.where(held, 0.0, g)
            a = np.where(held[:, :, None] | held[:, None, :], 0.0, hess) + (lam[:, None] * diag + 1e-15)[:, :, None] * eye
            a[~np.isfinite(a)] = 0.0
            free_g[~np.isfinite(free_g)] = 0.0
            step = _solve(a, free_g)
            u_new = np.clip(u + step, tr.low, tr.high)
            sse_new, g_new, hess_new = _equations(tr, u_new, spectra)
        better = np.isfinite(sse_new) & (sse_new < sse)
        rel = np.where(better, (sse - sse_new) / np.maximum(sse, 1e-300), 0.0)
        lam = np.where(better, np.maximum(lam / 3.0, 1e-12), lam * 4.0)
        slope = np.max(np.abs(free_g) / np.sqrt(diag * np.maximum(sse, 1e-300)[:, None]), axis=1)
        small = better & ((rel < np.where(slope < FLAT_SLOPE, FLAT_TOL, REL_TOL)) | (sse - sse_new < ROUNDING * energy) | (np.max(np.abs(step), axis=1) < 1e-10))
        flat = (slope < FLAT_SLOPE) | (sse < 1e-20 * energy)
        stuck = ~better & (lam > 1e12)
        u = np.where(better[:, None], u_new, u)
        sse = np.where(better, sse_new, sse)
        g = np.where(better[:, None], g_new, g)
        hess = np.where(better[:, None, None], hess_new, hess)
        slow = np.zeros(rows.size, dtype=bool)
        if step_no % CHECKED == 0:
            slow, past = past - sse < SLOW_TOL * sse, sse.copy()
        over = small | slow | stuck | (step_no == max_iter)
        if over.any():
            for kept, value in zip(end, (u, sse, hess, np.full(rows.size, step_no), small | (slow & (slope < SLOW_SLOPE)) | (stuck & flat))):
                kept[rows[over]] = value[over]
            rows, u, sse, g, hess, lam, energy, past, spectra = (x[~over] for x in (rows, u, sse, g, hess, lam, energy, past, spectra))
    return end


def _report(tr: Transform, freqs: list, state) -> list[dict]:
    """Parameters, standard errors and state of each spectrum's fit."""
    u, sse, hess, n_iter, converged = state
    k = u.shape[1]
    results = []
    p_all = tr.to_params(u)
    fine = np.isfinite(sse) & np.isfinite(p_all).all(1)
    spread = np.zeros_like(hess)
    spread[fine] = np.linalg.pinv(np.nan_to_num(hess[fine]))
    for i, f in enumerate(freqs):
        n = len(f)
        res = {"params": None, "std_errors": None, "sse": None, "n_points": n,
               "n_iter": int(n_iter[i]), "converged": bool(converged[i]), "error": None}
        if not fine[i]:
            res.update(converged=False, error="non_finite")
            results.append(res)
            continue
        dof = 2 * n - k
        stderr = [None] * k
        if dof > 0:
            with np.errstate(all="ignore"):
                cov = spread[i] * (sse[i] / dof)
                se = p_all[i] * np.sqrt(np.clip(np.diag(cov), 0, None))
            stderr = [float(x) if np.isfinite(x) else None for x in se]
        res.update(params=p_all[i].tolist(), std_errors=stderr, sse=float(sse[i]))
        results.append(res)
    return results


def fit_batch(spec: dict, freqs: list, zs: list, max_iter: int = MAX_ITER, starts=None):
    """Fit one model to a list of spectra from one start each; returns a list of result dicts.

    ``starts`` optionally gives one start vector per spectrum (default: the
    model's stored start values for all).
    """
    tr = Transform(spec)
    u = np.stack([tr.from_params(p) for p in (starts or [spec["initial"]] * len(freqs))])
    return _report(tr, freqs, _descend(tr, u, Spectra.padded(freqs, zs), max_iter))


def search(spec: dict, freqs: list, zs: list) -> list[dict]:
    """The best fit of one model to each spectrum.

    The deepest valleys of a spectrum's error (see ``starts``) lead close to its
    minima, and the best of them are followed until they stop. With several time
    constants, the valleys of the stored values and of these on the spectrum's own
    scales count too. A circuit without a known shape starts from both, with
    others spread around them.
    """
    tr = Transform(spec)
    spectra = Spectra.padded(freqs, zs)
    kinds = branches_of(tr.circuit)
    several = timed_branches(tr.circuit) > 1
    scaled = tr.from_params(scaled_starts(spec, freqs, spectra)) if several or kinds is None else []
    if kinds is None:
        # The same for every spectrum, whatever batch it is in.
        spread = np.random.default_rng(SEED).normal(0.0, SPREAD, (SPREAD_STARTS, len(spec["initial"])))
        starts = np.concatenate([[tr.from_params(spec["initial"]), u, *np.clip(u + spread, tr.low, tr.high)] for u in scaled])
        owner = np.repeat(np.arange(len(freqs)), SPREAD_STARTS + 2)
        starts, sse = _descend(tr, starts, spectra[owner], TRIAL_ITER)[:2]
    else:
        initial = np.tile(tr.from_params(spec["initial"]), (len(freqs), 1))
        owner, sse, params = valley_ends(kinds, spectra.omega, spectra.z, spectra.mask, tr.lower, tr.upper, spec.get("upper") is not None,
                                         [tr.to_params(u) for u in (initial, scaled)] if several else ())
        starts = tr.from_params(params)
    return _report(tr, freqs, _follow(tr, owner, starts, sse, spectra))


def search_all(spec: dict, spectra: list):
    """Place and best fit of each (frequencies, impedances) pair, however many there are.

    Spectra of similar length share a search, which bounds its memory and leaves few gaps in its matrices.
    """
    order = sorted(range(len(spectra)), key=lambda i: spectra[i][0].size)
    for at in range(0, len(order), SEARCHED):
        some = order[at:at + SEARCHED]
        yield from zip(some, search(spec, *zip(*(spectra[i] for i in some))))


def _follow(tr: Transform, owner: np.ndarray, starts: np.ndarray, sse: np.ndarray, spectra: Spectra) -> tuple:
    """The best end among each owner's starts, of which only the most promising go all the way."""
    order = np.lexsort((np.nan_to_num(sse, nan=np.inf), owner))
    order = order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < FOLLOWED]
    # Valleys much worse than the best one can't win, and equal ends are one valley.
    best = np.minimum.reduceat(sse[order], np.searchsorted(owner[order], owner[order]))
    first = np.r_[True, np.diff(owner[order]) > 0]
    order = order[first | ((sse[order] < NEAR_BEST * best) & (sse[order] > (1 + SAME_END) * best))]
    owner = owner[order]
    u, sse, hess, steps, converged = _descend(tr, starts[order], spectra[owner], MAX_ITER)
    best = np.lexsort((np.nan_to_num(sse, nan=np.inf), owner))
    best = best[np.unique(owner[best], return_index=True)[1]]
    return tuple(x[best] for x in (u, sse, hess, steps, converged))


def fit_reject_reason(freq, z, n_nonpositive: int, k: int) -> str | None:
    if freq.size == 0:
        return "no_points"
    if n_nonpositive > 0:
        return "bad_frequency"
    if np.all(z == 0):
        return "all_zero"
    if 2 * freq.size < k:
        return "too_few_points"
    return None


MODEL_COLUMNS = ["model_name", "topology", "param_names", "initial", "lower", "upper"]


def fit_circuits(points: DataFrame, keys, models: DataFrame, extra=()) -> DataFrame:
    """Fit every row of ``models`` to every spectrum of ``points``.

    ``points`` has ``keys``, ``point_idx``, ``freq_hz``, ``z_re`` and ``z_im``.
    One output row per spectrum and model with the fitted parameters, their
    standard errors, the error sum of squares, the spectrum's own sum of squares
    as ``energy``, ``converged`` and, for pairs that cannot be fitted, an
    ``error`` reason (``unknown_circuit`` for a topology that no circuit has).
    A failure never stops others.
    """
    keys, extra = list(keys), list(extra)
    paired = with_models(gather_spectra(points, keys, extra), models.select(*MODEL_COLUMNS))
    passthrough = [f for f in paired.schema.fields if f.name in keys + extra]
    schema = StructType(passthrough + FIT_FIELDS)
    key_names = [f.name for f in passthrough]

    def run(batches):
        for pdf in batches:
            rows = []
            for name, group in pdf.groupby("model_name", sort=False, dropna=False):
                first = group.iloc[0]
                spec = {c: first[c] for c in MODEL_COLUMNS}
                k = len(spec["initial"])
                todo, todo_rows = [], []
                for rec in group.itertuples(index=False):
                    rec = rec._asdict()
                    freq = np.asarray(rec["freq_hz"], dtype=float)
                    z = np.asarray(rec["z_re"], dtype=float) + 1j * np.asarray(rec["z_im"], dtype=float)
                    row = {c: rec[c] for c in key_names}
                    row.update(model_name=name, topology=spec["topology"], param_names=list(spec["param_names"]),
                               initial=[float(v) for v in spec["initial"]], energy=float(np.sum(np.abs(z) ** 2)))
                    reason = fit_reject_reason(freq, z, rec["n_nonpositive"], k)
                    if spec["topology"] not in KNOWN_CIRCUITS:
                        reason = "unknown_circuit"
                    if reason:
                        row.update(params=None, std_errors=None, sse=None, n_points=int(freq.size),
                                   n_iter=0, converged=False, error=reason)
                        rows.append(row)
                    else:
                        todo.append((freq, z))
                        todo_rows.append(row)
                for i, res in search_all(spec, todo):
                    todo_rows[i].update(res)
                rows += todo_rows
            yield typed_frame(rows, schema)

    return paired.mapInPandas(run, schema)


def best_models(fits: DataFrame, keys, floor: float = 1e-8) -> DataFrame:
    """The fits with ``aic``, Akaike's criterion, and whether each is its spectrum's ``best``.

    An error sum of squares below ``floor`` of the spectrum's own counts as that
    much, so that noise-free spectra choose the circuit with fewer parameters.
    Ties go to the first name. Failed fits have no ``aic`` and are never the best.
    """
    n = 2.0 * F.col("n_points")
    aic = n * F.log(F.greatest("sse", floor * F.col("energy")) / n) + 2.0 * F.size("params")
    scored = fits.withColumn("aic", F.when(F.col("params").isNotNull(), aic))
    order = Window.partitionBy(*keys).orderBy(F.col("aic").asc_nulls_last(), "model_name")
    return scored.withColumn("best", F.col("aic").isNotNull() & (F.row_number().over(order) == 1))


def parameter_table(fits: DataFrame, keys) -> DataFrame:
    """One row per fitted parameter: name, start value, fitted value, percent change."""
    keys = list(keys)
    ok = fits.filter(F.col("params").isNotNull())
    rows = ok.select(*keys, "model_name", "converged", F.posexplode(F.arrays_zip(
        "param_names", "initial", "params", "std_errors")).alias("param_idx", "p"))
    i, f = F.col("p.initial"), F.col("p.params")
    return rows.select(*keys, "model_name", F.col("param_idx").cast("int"),
                       F.col("p.param_names").alias("param_name"),
                       i.alias("initial"), f.alias("fitted"),
                       F.when(i != 0, 100.0 * (f - i) / i).otherwise(F.lit(0.0)).alias("pct_change"),
                       F.col("p.std_errors").alias("std_error"), "converged")


def fit_quality(fits: DataFrame, spectra: DataFrame, keys, by) -> DataFrame:
    """Per ``by`` group and model: spectra fitted, converged, and the relative fit error.

    The relative error of a fit is sqrt(sse / sum |Z|^2) over the spectrum's
    usable points; its median and 90th percentile come from Spark's
    approximate percentile, a mergeable sketch, so a large group never has to
    be collected in one place.
    """
    keys, by = list(keys), list(by)
    usable = (F.col("freq_hz") > 0) & F.col("z_re").isNotNull() & F.col("z_im").isNotNull()
    energy = spectra.filter(usable).groupBy(*keys).agg(
        F.sum(F.col("z_re") * F.col("z_re") + F.col("z_im") * F.col("z_im")).alias("_e"))
    rows = fits.join(energy, keys, "left").withColumn(
        "rel_error", F.sqrt(F.try_divide(F.col("sse"), F.col("_e"))))
    return rows.groupBy(*by, "model_name").agg(
        F.count(F.lit(1)).alias("n_spectra"),
        F.count_if(F.col("params").isNotNull()).alias("n_fitted"),
        F.count_if(F.col("converged")).alias("n_converged"),
        F.percentile_approx("rel_error", 0.5).alias("median_rel_error"),
        F.percentile_approx("rel_error", 0.9).alias("p90_rel_error"))


def fit_rejects(fits: DataFrame, keys) -> DataFrame:
    """Fits that failed or did not converge, with the reason."""
    reason = F.coalesce(F.col("error"), F.when(~F.col("converged"), F.lit("not_converged")))
    return (fits.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*keys, "model_name", "reason", "n_points", "n_iter"))


# Boltzmann constant in eV per kelvin, and the offset from Celsius to kelvin.
BOLTZMANN_EV_PER_K = 8.617333262e-5
KELVIN_OFFSET = 273.15


def arrhenius(fits: DataFrame, param: str, by=("sample_id",)) -> DataFrame:
    """Activation energy per ``by`` group from one fitted resistance over temperature.

    For a fixed sample geometry the conductivity is proportional to 1/R, and
    the Arrhenius law for ionic conduction reads sigma * T = A * exp(-Ea / (k T)).
    A least-squares line of ln(T / R) against 1/T (T in kelvin) over every
    converged fit with a positive ``param`` and a known temperature has slope
    -Ea / k. The line comes from Spark's regression aggregates, which combine
    partial sums, so a group with a large share of all fits is reduced on the
    map side before the shuffle. ``ea_ev`` is NULL for a group measured at
    fewer than two temperatures.
    """
    by = list(by)
    r = F.get(F.col("params"), F.array_position("param_names", param).cast("int") - 1)
    kelvin = F.col("temp_c").cast("double") + F.lit(KELVIN_OFFSET)
    ok = (F.col("error").isNull() & F.col("converged").eqNullSafe(True)
          & F.col("temp_c").isNotNull() & (r > 0))
    rows = fits.filter(ok).select(*by, "temp_c", (F.lit(1.0) / kelvin).alias("_x"),
                                  F.log(kelvin / r).alias("_y"))
    out = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_fits"),
        F.countDistinct("temp_c").alias("n_temps"),
        F.min("temp_c").alias("temp_min_c"), F.max("temp_c").alias("temp_max_c"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.regr_intercept("_y", "_x").alias("ln_prefactor"),
        F.regr_r2("_y", "_x").alias("r2"))
    two = F.col("n_temps") >= 2
    return out.select(*by, "n_fits", "n_temps", "temp_min_c", "temp_max_c",
                      F.when(two, -F.col("_slope") * F.lit(BOLTZMANN_EV_PER_K)).alias("ea_ev"),
                      F.when(two, F.col("ln_prefactor")).alias("ln_prefactor"),
                      F.when(two, F.col("r2")).alias("r2"))


__all__ = ["MAX_ITER", "Transform", "fit_batch", "fit_circuits", "scaled_starts",
           "search", "search_all", "best_models", "fit_quality", "parameter_table",
           "fit_rejects", "arrhenius", "FIT_FIELDS"]
