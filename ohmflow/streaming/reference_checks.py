"""Sweeps of a reference cell compared with the instrument's previous one as they arrive.

A reference cell barely changes from one sweep to the next, so a step in its
impedance points to a fault of the instrument. Three append-only tables are
kept: the cell's points, one row per sweep with its start, and the comparisons.
A batch only recomputes sweeps that it adds to, that follow such a sweep, or
that follow another one than before. Late sweeps and points thus correct the
rows that they affect, and the result depends on no order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from ohmflow.plans.landed import REFERENCE_CELL
from ohmflow.plans.series import measured
from ohmflow.sinks.versioned import CommitLog, VersionedTable, child_path, rows_with_keys

SWEEP = ["sweep_id", "instrument_id", "temp_c"]
SERIES = ["instrument_id", "temp_c"]


def sweep_steps(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Percent change of the magnitudes of each sweep against ``prev_sweep_id``, over the frequencies of both."""
    means = points.groupBy(*SWEEP, "freq_hz").agg(F.avg("z_mod").alias("m"))
    before = means.select(F.col("sweep_id").alias("prev_sweep_id"), *SERIES, "freq_hz", F.col("m").alias("m_prev"))
    return (pairs.join(means, SWEEP).join(before, ["prev_sweep_id", *SERIES, "freq_hz"], "left")
            .groupBy(*SWEEP, "started_at", "prev_sweep_id")
            .agg(F.count("m_prev").alias("n_compared"),
                 (100 * F.expm1(F.avg(F.log(F.col("m") / F.col("m_prev"))))).alias("step_pct")))


class ReferenceCheckStore:
    """The points of one reference cell and the comparison of each sweep with the one before."""

    def __init__(self, spark: SparkSession, location: str, point_schema: StructType,
                 cell: str = REFERENCE_CELL, n_buckets: int | None = None):
        self.cell = cell
        self.log = CommitLog(spark, location, n_buckets)
        points = StructType([point_schema[c] for c in [*SWEEP, "point_idx", "freq_hz", "z_mod", "measured_at"]])
        sweeps = StructType([point_schema[c] for c in SWEEP]).add("started_at", point_schema["measured_at"].dataType)
        checks = (StructType(list(sweeps.fields)).add("prev_sweep_id", point_schema["sweep_id"].dataType)
                  .add("n_compared", LongType()).add("step_pct", DoubleType()))
        self.points = VersionedTable(self.log, child_path(location, "points"), points, ["sweep_id"])
        self.sweeps = VersionedTable(self.log, child_path(location, "sweeps"), sweeps, SERIES, SWEEP)
        self.checks = VersionedTable(self.log, child_path(location, "checks"), checks, SERIES, SWEEP)

    def read(self) -> DataFrame:
        return self.checks.read()

    def compact(self) -> None:
        """Gather all versions into one, for faster reads after many merges."""
        self.log.compact([self.points, self.sweeps, self.checks])

    def merge(self, batch: DataFrame) -> None:
        batch = measured(batch.filter((F.col("sample_id") == self.cell) & F.col("instrument_id").isNotNull()
                                      & F.col("temp_c").isNotNull()))
        batch = batch.select(*self.points.schema.fieldNames()).dropDuplicates()
        buckets = self.points.buckets_of(batch)
        if not buckets:
            return
        earlier = self.log.commits()
        commit = self.log.following(earlier)
        self.points.append(commit, batch)
        added = self.points.read([commit]).select(*SWEEP)
        starts = (rows_with_keys(self.points.read([*earlier, commit], buckets), added)
                  .groupBy(*SWEEP).agg(F.min("measured_at").alias("started_at")))
        self.sweeps.append(commit, starts)
        pairs = self._changed_pairs(earlier, commit)
        both = pairs.select(*SWEEP).union(pairs.select("prev_sweep_id", *SERIES))
        self.checks.append(commit, sweep_steps(pairs, rows_with_keys(self.points.read([*earlier, commit]), both)))
        self.log.finish(commit)

    def _changed_pairs(self, earlier: list[str], commit: str) -> DataFrame:
        """Sweeps to compare again, each with the one before it on the same instrument at that temperature."""
        added = self.sweeps.read([commit])
        buckets = self.sweeps.buckets_of(added)
        sweeps = rows_with_keys(self.sweeps.read([*earlier, commit], buckets), added.select(*SERIES))
        fresh = added.select(*SWEEP, F.lit(True).alias("_fresh"))
        known = self.checks.read(earlier, buckets).select(*SWEEP, F.col("prev_sweep_id").alias("_known_prev"))
        in_order = Window.partitionBy(*SERIES).orderBy("started_at", "sweep_id")
        rows = (sweeps.join(fresh, SWEEP, "left").join(known, SWEEP, "left")
                .withColumn("prev_sweep_id", F.lag("sweep_id").over(in_order))
                .withColumn("_prev_fresh", F.lag("_fresh").over(in_order)))
        changed = (F.col("_fresh").isNotNull() | F.col("_prev_fresh").isNotNull()
                   | ~F.col("prev_sweep_id").eqNullSafe(F.col("_known_prev")))
        return rows.filter(changed).select(*SWEEP, "started_at", "prev_sweep_id")


__all__ = ["ReferenceCheckStore", "sweep_steps"]
