"""Equivalent circuits as Python values, evaluated as Spark Columns or NumPy arrays.

A circuit is built from elements (``R``, ``C``, ``L``, ``CPE``) joined in
series or in parallel. Parameters are taken in element order, which is the
order of the model's ``param_names``. Impedances, with omega = 2 pi f:

- R: R
- C: 1 / (j omega C)
- L: j omega L
- CPE with Q and alpha: 1 / (Q (j omega)^alpha), principal power
- series adds impedances; parallel adds their reciprocals.

The Column evaluator keeps prediction inside Spark's generated code (no
UDF); the NumPy evaluator serves the fitting solver on executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ohmflow.functions.complex import CCol, j_omega_pow


@dataclass(frozen=True)
class Element:
    kind: str  # "R", "C", "L" or "CPE"

    @property
    def param_kinds(self) -> tuple[str, ...]:
        return ("Q", "alpha") if self.kind == "CPE" else (self.kind,)


@dataclass(frozen=True)
class Series:
    parts: tuple


@dataclass(frozen=True)
class Parallel:
    parts: tuple


def R():
    return Element("R")


def C():
    return Element("C")


def L():
    return Element("L")


def CPE():
    return Element("CPE")


def series(*parts):
    return Series(tuple(parts))


def parallel(*parts):
    return Parallel(tuple(parts))


# The circuit models in use, by their topology string ('-' series, p(a,b) parallel).
KNOWN_CIRCUITS = {
    "p(L1,R2)-R3-CPE4-p(R5,C6)": series(parallel(L(), R()), R(), CPE(), parallel(R(), C())),
    "L0-R0-p(R1,CPE1)": series(L(), R(), parallel(R(), CPE())),
}


def circuit_for(topology: str):
    try:
        return KNOWN_CIRCUITS[topology]
    except KeyError:
        raise ValueError(f"unknown circuit topology {topology!r}") from None


def param_kinds(circuit) -> list[str]:
    """Kind of each parameter in order: R, C, L, Q or alpha."""
    if isinstance(circuit, Element):
        return list(circuit.param_kinds)
    out = []
    for part in circuit.parts:
        out.extend(param_kinds(part))
    return out


def _eval(circuit, params, omega, ops):
    """Generic evaluation; ``params`` is an iterator consumed in element order."""
    if isinstance(circuit, Element):
        if circuit.kind == "R":
            return ops.real(next(params))
        if circuit.kind == "C":
            return ops.inv(ops.jw_times(omega, next(params)))
        if circuit.kind == "L":
            return ops.jw_times(omega, next(params))
        q, alpha = next(params), next(params)
        return ops.inv(ops.scale(ops.jw_pow(omega, alpha), q))
    values = [_eval(p, params, omega, ops) for p in circuit.parts]
    if isinstance(circuit, Series):
        total = values[0]
        for v in values[1:]:
            total = ops.add(total, v)
        return total
    total = ops.inv(values[0])
    for v in values[1:]:
        total = ops.add(total, ops.inv(v))
    return ops.inv(total)


class _ColumnOps:
    real = staticmethod(CCol.real)

    @staticmethod
    def inv(z: CCol) -> CCol:
        return z.reciprocal()

    @staticmethod
    def jw_times(omega, x) -> CCol:
        return CCol(F.lit(0.0), omega * x)

    @staticmethod
    def jw_pow(omega, alpha) -> CCol:
        return j_omega_pow(omega, alpha)

    @staticmethod
    def scale(z: CCol, x) -> CCol:
        return CCol(z.re * x, z.im * x)

    @staticmethod
    def add(a: CCol, b: CCol) -> CCol:
        return a + b


class _NumpyOps:
    @staticmethod
    def real(x):
        return np.asarray(x, dtype=float) + 0j

    @staticmethod
    def inv(z):
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1.0 / z

    @staticmethod
    def jw_times(omega, x):
        return 1j * omega * x

    @staticmethod
    def jw_pow(omega, alpha):
        return np.power(omega, alpha) * np.exp(1j * alpha * math.pi / 2.0)

    @staticmethod
    def scale(z, x):
        return z * x

    @staticmethod
    def add(a, b):
        return a + b


def predict_columns(circuit, params: list[Column], freq_hz: Column) -> CCol:
    """Impedance of ``circuit`` as a pair of Columns at frequency ``freq_hz``."""
    omega = freq_hz * F.lit(2.0 * math.pi)
    return _eval(circuit, iter(params), omega, _ColumnOps)


class _Staged:
    """Builds a circuit's impedance as a chain of named columns.

    Each node of the circuit is computed once into its own pair of columns
    and later nodes refer to those columns by name, so the expression trees
    stay small (a nested expression would repeat every sub-circuit in the
    real and imaginary parts of each reciprocal).
    """

    def __init__(self, df, prefix: str):
        self.df = df
        self.prefix = prefix
        self.n = 0
        self.names: list[str] = []

    def put(self, z: CCol) -> CCol:
        re_name, im_name = f"{self.prefix}{self.n}_re", f"{self.prefix}{self.n}_im"
        self.n += 1
        self.df = self.df.withColumn(re_name, z.re).withColumn(im_name, z.im)
        self.names += [re_name, im_name]
        return CCol(F.col(re_name), F.col(im_name))

    def eval(self, circuit, params, omega):
        if isinstance(circuit, Element):
            return self.put(_eval(circuit, params, omega, _ColumnOps))
        values = [self.eval(p, params, omega) for p in circuit.parts]
        if isinstance(circuit, Series):
            total = values[0]
            for v in values[1:]:
                total = total + v
            return self.put(total)
        inv = [self.put(v.reciprocal()) for v in values]
        total = inv[0]
        for v in inv[1:]:
            total = total + v
        return self.put(self.put(total).reciprocal())


def with_prediction(df, circuit, params: list[Column], freq_col: str, prefix: str):
    """``df`` with the circuit's impedance at ``freq_col`` staged into columns.

    Returns (frame, real Column, imaginary Column, helper column names).
    """
    staged = _Staged(df.withColumn(f"{prefix}w", F.col(freq_col) * F.lit(2.0 * math.pi)), prefix)
    z = staged.eval(circuit, iter(params), F.col(f"{prefix}w"))
    return staged.df, z.re, z.im, staged.names + [f"{prefix}w"]


def predict_numpy(circuit, params, freq_hz):
    """Impedance of ``circuit`` as complex NumPy values.

    ``params`` may hold scalars or arrays that broadcast against ``freq_hz``
    (for example shape ``(batch, 1)`` against ``(batch, points)``).
    """
    omega = 2.0 * math.pi * np.asarray(freq_hz, dtype=float)
    return _eval(circuit, iter(params), omega, _NumpyOps)


def predict_with_slopes(circuit, params, omega, log_omega, inverse: bool = False):
    """Impedance and its derivatives by the logarithm of each parameter, in element order.

    ``params`` is an iterator of ``(batch, 1)`` arrays for ``(batch, points)``
    frequencies. With ``inverse`` both are of the admittance, in which parallel
    parts add up.
    """
    if isinstance(circuit, Element):
        x, sign = next(params), -1.0 if inverse else 1.0
        if circuit.kind == "R":
            z = x ** sign + 0j
            return z, [sign * z]
        if circuit.kind in ("L", "C"):
            up = (circuit.kind == "L") != inverse   # rises with the frequency
            z = 1j * (omega * x) if up else -1j / (omega * x)
            return z, [z if up else -z]
        alpha = next(params)
        z = np.exp(-sign * alpha * log_omega) * (x ** -sign * np.exp(-0.5j * math.pi * sign * alpha))
        return z, [-sign * z, (-sign * alpha) * (log_omega + 0.5j * math.pi) * z]
    adds_admittances = isinstance(circuit, Parallel)
    parts = [predict_with_slopes(part, params, omega, log_omega, adds_admittances) for part in circuit.parts]
    total, slopes = sum(z for z, _ in parts), [slope for _, own in parts for slope in own]
    if adds_admittances == inverse:
        return total, slopes
    turned = 1.0 / total
    square = -turned * turned
    return turned, [square * slope for slope in slopes]


__all__ = ["Element", "Series", "Parallel", "R", "C", "L", "CPE", "series", "parallel",
           "KNOWN_CIRCUITS", "circuit_for", "param_kinds", "predict_columns", "predict_numpy",
           "predict_with_slopes", "with_prediction"]
