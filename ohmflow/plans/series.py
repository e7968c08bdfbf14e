"""Jobs on temperature series and on how single trials compare with their replicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ohmflow.operators.landings import current_rows, eis_rows, spread_by, utc_month
from ohmflow.plans.common import write_and_read
from ohmflow.plans.landed import REFERENCE_CELL
from ohmflow.sources import tables


def series_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series sweeps as complex spectra with one phase sign, whatever sign the instrument exports.

    Without a known sign the imaginary part is NULL. Sweeps concerned are also
    listed in a table of their own.
    """
    exports = tables.instruments(spark, data_dir).select("instrument_id", "phase_export")
    rows = tables.series_points(spark, data_dir).join(exports, "instrument_id", "left")
    sign = F.when(F.col("phase_export") == "positive", -1.0).when(F.col("phase_export") == "negative", 1.0)
    complete = F.col("z_mod").isNotNull() & ~F.isnan("z_mod") & F.col("z_phz").isNotNull() & ~F.isnan("z_phz")
    angle = F.radians("z_phz")
    spectra = rows.select(
        "sweep_id", "point_idx", "sample_id", "temp_c", "freq_hz",
        F.when(complete, F.col("z_mod") * F.cos(angle)).alias("z_re"),
        F.when(complete, F.col("z_mod") * F.sin(angle) * sign).alias("z_im"),
        sign.isNotNull().alias("sign_known"))
    spectra = write_and_read(spectra, spark, "series_spectra")
    write_and_read(spectra.filter(~F.col("sign_known")).select("sweep_id", "sample_id").distinct(), spark, "unknown_phase_sign")
    return spectra


def trial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trial's magnitudes lie from the median of its replicates, as logarithms.

    Replicates meet in one shuffle and trials in another, each over more tasks as the table grows.
    """
    points = tables.sweep_points(spark, data_dir)
    n_rows = points.count()
    rows = measured(eis_rows(current_rows(points, n_rows)))
    group = ["sample_id", "temp_c", "freq_hz"]
    means = spread_by(rows.groupBy(*group, "path").agg(F.avg("z_mod").alias("m")), n_rows, *group)
    replicates = Window.partitionBy(*group)
    centre = F.when(F.count(F.lit(1)).over(replicates) >= 3, F.median("m").over(replicates))
    deviations = means.select("sample_id", "temp_c", "path", F.log(F.col("m") / centre).alias("deviation"))
    return (spread_by(deviations, n_rows, "path")
            .groupBy("sample_id", "temp_c", "path").agg(
                F.count("deviation").alias("n_compared"), F.median("deviation").alias("gain_dev"),
                F.max(F.abs("deviation")).alias("max_dev")))


def measured(rows: DataFrame) -> DataFrame:
    """Rows whose frequency and magnitude are positive numbers."""
    return rows.filter((F.col("freq_hz") > 0) & (F.col("z_mod") > 0) & ~F.isnan("freq_hz") & ~F.isnan("z_mod"))


def instrument_drift(spark: SparkSession, data_dir: str, cell: str = REFERENCE_CELL) -> DataFrame:
    """Monthly gain of every instrument on the reference cell against the others that measured it that month.

    The cell's own ageing shows on all instruments alike and cancels out. The
    mean of the others comes from the group's sum and count.
    """
    points = tables.series_points(spark, data_dir)
    wall_clock = isinstance(points.schema["measured_at"].dataType, TimestampNTZType)
    rows = measured(points.filter((F.col("sample_id") == cell) & F.col("instrument_id").isNotNull()))
    means = rows.groupBy("instrument_id", utc_month("measured_at", wall_clock).alias("month"), "temp_c", "freq_hz").agg(F.avg("z_mod").alias("m"))
    same = Window.partitionBy("month", "temp_c", "freq_hz")
    others = F.try_divide(F.sum("m").over(same) - F.col("m"), F.count("m").over(same) - 1)
    gains = (means.withColumn("ratio", F.col("m") / others).groupBy("instrument_id", "month")
             .agg(F.count("ratio").alias("n_ratios"), F.avg("ratio").alias("gain")))
    first = F.first("gain", ignorenulls=True).over(
        Window.partitionBy("instrument_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return gains.withColumn("drift_pct", 100 * (F.col("gain") / first - 1))


def doping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impedance of every doped material against undoped samples of the same host, by temperature and frequency.

    Means are geometric, and every sample weighs the same however often it was measured.
    """
    rows = measured(tables.series_points(spark, data_dir).filter(F.col("temp_c").isNotNull()))
    per_sample = rows.groupBy("sample_id", "temp_c", "freq_hz").agg(F.avg(F.log("z_mod")).alias("m"))
    known = per_sample.join(tables.samples(spark, data_dir).select("sample_id", "host", "dopant", "mol_pct"), "sample_id")
    same = ["host", "temp_c", "freq_hz"]
    groups = known.groupBy(*same, "dopant", "mol_pct").agg(F.count("m").alias("n_samples"), F.sum("m").alias("total"))
    undoped = groups.filter(F.col("dopant").isNull()).groupBy(*same).agg(F.sum("n_samples").alias("n_undoped"), F.sum("total").alias("_total"))
    doped = groups.filter(F.col("dopant").isNotNull()).join(undoped, same, "left")
    mean = F.col("total") / F.col("n_samples")
    return doped.select("host", "dopant", "mol_pct", "temp_c", "freq_hz", "n_samples", F.exp(mean).alias("z_mod"),
                        F.coalesce("n_undoped", F.lit(0)).alias("n_undoped"), F.exp(mean - F.col("_total") / F.col("n_undoped")).alias("ratio"))


def through_three(points: Column, x: Column) -> Column:
    """Value at ``x`` of the parabola through the first three of ``points`` (structs with ``x`` and ``m``)."""
    near = [points[i] for i in range(3)]
    total = F.lit(0.0)
    for i, p in enumerate(near):
        a, b = [q for j, q in enumerate(near) if j != i]
        total = total + p["m"] * (x - a["x"]) * (x - b["x"]) / ((p["x"] - a["x"]) * (p["x"] - b["x"]))
    return total


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude expected of every sample at every temperature, learned from its other temperatures.

    Logarithms of thermally activated resistances are lines over the inverse
    absolute temperature, and those of a whole cell bend slowly. So a parabola
    through the three nearest other temperatures gives the value, for gaps and for
    measured temperatures alike. A group holds one value for each temperature.
    """
    rows = measured(tables.series_points(spark, data_dir).filter(F.col("temp_c").isNotNull()))
    means = write_and_read(rows.groupBy("sample_id", "freq_hz", "temp_c").agg(F.avg(F.log("z_mod")).alias("m")),
                           spark, "series_means")
    temperatures = means.agg(F.collect_set("temp_c").alias("temps"))  # a single row
    inverse = lambda t: 1000 / (t + 273.15)
    series = means.groupBy("sample_id", "freq_hz").agg(F.collect_list(F.struct("temp_c", "m")).alias("series"))
    cells = series.crossJoin(F.broadcast(temperatures)).select(
        "sample_id", "freq_hz", "series", F.explode("temps").alias("temp_c"))
    x = inverse(F.col("temp_c"))
    others = F.transform(F.filter("series", lambda p: p["temp_c"] != F.col("temp_c")), lambda p: F.struct(
        F.abs(inverse(p["temp_c"]) - x).alias("distance"), inverse(p["temp_c"]).alias("x"), p["m"].alias("m")))
    own = F.try_element_at(F.filter("series", lambda p: p["temp_c"] == F.col("temp_c")), F.lit(1))["m"]
    cells = cells.select("sample_id", "temp_c", "freq_hz", F.exp(own).alias("z_mod"), F.array_sort(others).alias("near"))
    expected = F.when(F.size("near") >= 3, F.exp(through_three(F.col("near"), x)))
    return cells.select("sample_id", "temp_c", "freq_hz", "z_mod", expected.alias("z_mod_pred"))
