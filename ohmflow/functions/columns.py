"""Column functions used across the library.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is a number only when, trimmed, it is a plain decimal or an
# exponent number: "12", "-1.5", ".5", "1.00000E+004". "NaN", "inf", "1d"
# and "2f" are not numbers here (a bare cast would accept the last two).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Marker line that opens the impedance table of an instrument file.
SWEEP_MARKER = "ZCURVE"
# Header names of the three measured columns of a sweep.
FREQ_HEADER, MOD_HEADER, PHASE_HEADER = "Freq", "Zmod", "Zphz"
# Name tokens that select impedance sweeps and exclude open-circuit runs.
EIS_TOKEN, OCP_TOKEN = "_EIS", "_OCP"
# Export cap in Hz, inclusive.
MAX_EXPORT_HZ = 10000.0
# Verdict thresholds on the Kramers-Kronig mu (strict comparisons).
MU_PASS, MU_MARGINAL = 0.98, 0.88


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, CR, spaces)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_number(c) -> Column:
    """Text to double; anything that is not a plain number becomes NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that aggregates skip it and comparisons behave."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_present(c) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def digits_or_null(c, pattern: str) -> Column:
    """First group of ``pattern`` as an int; NULL when there is no match."""
    return F.nullif(F.regexp_extract(col_(c), pattern, 1), F.lit("")).try_cast("int")


def folder_temperature(folder) -> Column:
    """First run of ASCII digits in a folder name; signs and decimals ignored."""
    return digits_or_null(folder, r"([0-9]+)")


def file_temperature(file_name) -> Column:
    """Digits of the first ``_<n>C_`` in a file name, case-sensitive."""
    return digits_or_null(file_name, r"_([0-9]+)C_")


def file_trial(file_name) -> Column:
    """Digits of the first ``_<n>_EIS`` in a file name, any letter case."""
    return digits_or_null(file_name, r"(?i)_([0-9]+)_EIS")


def leading_temperature(text) -> Column:
    """Leading digits of a workbook temperature cell such as ``500`` or ``500C``."""
    return digits_or_null(text, r"^\s*([0-9]+)")


def is_dta_name(file_name) -> Column:
    return F.lower(col_(file_name)).endswith(".dta")


def is_eis_name(file_name) -> Column:
    """Upper-cased name contains ``_EIS`` and not ``_OCP``."""
    up = F.upper(col_(file_name))
    return up.contains(EIS_TOKEN) & ~up.contains(OCP_TOKEN)


def trial_label(file_temp_c, trial) -> Column:
    """Block label ``Temp_<t>C_T<n>``; ``Unknown`` and ``X`` fill gaps."""
    return F.concat(
        F.lit("Temp_"), F.coalesce(col_(file_temp_c).cast("string"), F.lit("Unknown")),
        F.lit("C_T"), F.coalesce(col_(trial).cast("string"), F.lit("X")))


def summary_label(temp_c, unknown: str | None = None) -> Column:
    """Block label ``Temp_<t>C``; NULL (or ``Temp_<unknown>C``) without a temperature."""
    t = col_(temp_c).cast("string")
    if unknown is not None:
        t = F.coalesce(t, F.lit(unknown))
    return F.concat(F.lit("Temp_"), t, F.lit("C"))


def path_part(path, from_end: int) -> Column:
    """Segment of a ``/``-separated path counted from the end (1 = file name)."""
    return F.try_element_at(F.split(col_(path), "/"), F.lit(-from_end))


def parent_path(path) -> Column:
    """Path without its last segment."""
    return F.regexp_extract(col_(path), r"^(.*)/[^/]*$", 1)


def polar_to_rect(z_mod, z_phz, phase_sign: float = 1.0) -> tuple[Column, Column]:
    """Magnitude and phase in degrees to real and imaginary parts.

    NULL or NaN inputs give NULL parts.
    """
    m, p = nan_to_null(z_mod), nan_to_null(z_phz)
    rad = F.radians(p * F.lit(phase_sign))
    return m * F.cos(rad), m * F.sin(rad)


def rect_to_polar(z_re, z_im) -> tuple[Column, Column]:
    """Real and imaginary parts to magnitude and phase in degrees, (-180, 180]."""
    re, im = col_(z_re), col_(z_im)
    mod = F.sqrt(re * re + im * im)
    deg = F.degrees(F.atan2(im, re))
    # atan2 gives -180 for a negative zero imaginary part; the range is (-180, 180].
    deg = F.when(deg == -180.0, F.lit(180.0)).otherwise(deg)
    phz = F.when(re.isNotNull() & im.isNotNull(),
                 F.when((re == 0) & (im == 0), F.lit(0.0)).otherwise(deg))
    return mod, phz


def relative_residual(measured, fitted, magnitude, percent: bool = False) -> Column:
    """(measured - fitted) / |Z|, as a fraction or a percentage."""
    r = F.try_divide(col_(measured) - col_(fitted), col_(magnitude))
    return r * 100.0 if percent else r


def classify_mu(mu, good: float = MU_PASS, marginal: float = MU_MARGINAL) -> Column:
    """PASS above ``good``, MARGINAL above ``marginal``, else FAIL; NULL/NaN fail."""
    m = col_(mu)
    ok = m.isNotNull() & ~F.isnan(m)
    return (F.when(ok & (m > good), "PASS")
            .when(ok & (m > marginal), "MARGINAL")
            .otherwise("FAIL"))


def parameter_change(initial, fitted) -> Column:
    """Percent change from the start value; 0 when the start value is 0."""
    i, f = col_(initial), col_(fitted)
    return F.when(i != 0, 100.0 * (f - i) / i).otherwise(F.lit(0.0))


def log_grid(lo, hi, n: int) -> Column:
    """Array of ``n`` log-spaced values from ``lo`` to ``hi``, both included."""
    if n < 1:
        raise ValueError("a log grid needs at least one point")
    lo_l, hi_l = F.log10(col_(lo)), F.log10(col_(hi))
    if n == 1:
        return F.array(col_(lo))
    step = (hi_l - lo_l) / float(n - 1)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.pow(F.lit(10.0), lo_l + i * step))


TWO_PI = 2.0 * math.pi
