"""Distributions of relaxation times: which processes a spectrum holds, without assuming a circuit.

A spectrum is described by a resistance, an inductance and a chain of relaxations
whose time constants are spread evenly (in logs) over the measured range. None of
their strengths may be negative, and a small penalty on the strengths makes the
answer unique. The bounded least-squares problem is solved exactly: strengths
join or leave the set of positive ones until no change lowers the error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ohmflow.operators.kk import MIN_POINTS, gather_spectra, time_constants

TIME_CONSTANTS, PENALTY = 50, 1e-3


def nonnegative_minimum(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least x'Gx/2 - r'x, for a positive definite ``gram``.

    Ends when the slope is zero at every positive value and not negative at
    every other, up to rounding.
    """
    x, positive, refused = np.zeros(len(right)), np.zeros(len(right), bool), np.zeros(len(right), bool)
    rounding = 1e-13 * max(np.abs(right).max(), 1e-300) * len(right)
    while True:
        gain = np.where(positive | refused, -np.inf, right - gram @ x)
        newest = np.argmax(gain)
        if gain[newest] <= rounding:
            return x
        positive[newest] = True
        while True:
            wanted = np.zeros(len(right))
            wanted[positive] = np.linalg.solve(gram[np.ix_(positive, positive)], right[positive])
            below = positive & (wanted <= 0)
            if not below.any():
                break
            # Go towards the free solution until the first value reaches zero; that one leaves.
            share = x[below] / (x[below] - wanted[below])
            x += share.min() * (wanted - x)
            leaving = np.flatnonzero(below)[share <= share.min()]
            x[leaving], positive[leaving] = 0.0, False
        x = wanted
        # A value that only rounding lets in would come and go for ever.
        refused = np.where(positive[newest], False, refused)
        refused[newest] = not positive[newest]


def relaxation_system(omega: np.ndarray, z: np.ndarray, taus: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Matrix and right side for the strengths, then the resistance and inductance, in units of the two last values."""
    size, fastest = float(np.abs(z).mean()), float(omega.max())
    columns = np.column_stack([1 / (1 + 1j * omega[:, None] * taus), np.ones(len(z)), 1j * omega / fastest]) * (size / np.abs(z))[:, None]
    rows, data = np.concatenate([columns.real, columns.imag]), z / np.abs(z)
    gram = rows.T @ rows + np.diag([PENALTY] * len(taus) + [0.0, 0.0])
    return gram, rows.T @ np.concatenate([data.real, data.imag]), size, size / fastest


def relaxation_times(points: DataFrame, keys) -> DataFrame:
    """One row per spectrum with at least three usable points: ``keys``, ``tau_s``, ``g_ohm``, ``r0_ohm`` and ``l_henry``.

    Points count with a positive frequency and an impedance that is not zero.
    """
    keys = list(keys)
    usable = points.where((F.col("freq_hz") > 0) & ((F.col("z_re") != 0) | (F.col("z_im") != 0)))
    gathered = gather_spectra(usable, keys, keep_equal=True).where(F.size("freq_hz") >= MIN_POINTS)
    fields = [f for f in gathered.schema.fields if f.name in keys]
    schema = StructType(fields + [StructField("tau_s", ArrayType(DoubleType())), StructField("g_ohm", ArrayType(DoubleType())),
                                  StructField("r0_ohm", DoubleType()), StructField("l_henry", DoubleType())])

    def run(batches):
        for pdf in batches:
            rows = []
            for spectrum in pdf.to_dict("records"):
                omega = 2 * np.pi * np.asarray(spectrum["freq_hz"], float)
                z = np.asarray(spectrum["z_re"], float) + 1j * np.asarray(spectrum["z_im"], float)
                taus = time_constants(omega, TIME_CONSTANTS)
                gram, right, size, henry = relaxation_system(omega, z, taus)
                x = nonnegative_minimum(gram, right)
                rows.append([*(spectrum[f.name] for f in fields), taus.tolist(), (x[:-2] * size).tolist(), x[-2] * size, x[-1] * henry])
            yield pd.DataFrame(rows, columns=schema.names)

    return gathered.mapInPandas(run, schema)
