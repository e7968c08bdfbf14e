"""Replicate statistics and the tables derived from them.

``replicate_stats`` averages repeated trials per sample, temperature and
exact frequency. It is a plain hash aggregate: partial aggregation on the map
side collapses a heavily measured sample (such as a reference cell) to one
row per frequency before the shuffle, so the hot sample never lands whole in
one task. The window steps that follow run on the much smaller summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohmflow.functions import (MAX_EXPORT_HZ, is_present, nan_to_null, polar_to_rect,
                               summary_label)

SUMMARY_KEYS = ["sample_id", "temp_c", "freq_hz"]
SUMMARY_COLUMNS = ["sample_id", "temp_c", "freq_hz", "z_mod_avg", "z_mod_min", "z_mod_max",
                   "z_phz_avg", "z_phz_min", "z_phz_max", "n_rows"]


def replicate_stats(points: DataFrame, keys=("sample_id", "temp_c")) -> DataFrame:
    """Mean, min and max of magnitude and phase per ``keys`` and exact frequency.

    Rows without a frequency are dropped; NULL and NaN values are skipped by
    the statistics; ``n_rows`` counts all rows of the group. Phase is averaged
    in degrees without unwrapping.
    """
    keys = list(keys)
    m, p = nan_to_null("z_mod"), nan_to_null("z_phz")
    return (points.filter(is_present("freq_hz"))
            .groupBy(*keys, "freq_hz")
            .agg(F.avg(m).alias("z_mod_avg"), F.min(m).alias("z_mod_min"),
                 F.max(m).alias("z_mod_max"), F.avg(p).alias("z_phz_avg"),
                 F.min(p).alias("z_phz_min"), F.max(p).alias("z_phz_max"),
                 F.count(F.lit(1)).alias("n_rows")))


def complete_means(summary: DataFrame) -> DataFrame:
    """Summary rows whose frequency, mean magnitude and mean phase are present."""
    return summary.filter(is_present("freq_hz") & F.col("z_mod_avg").isNotNull()
                          & F.col("z_phz_avg").isNotNull())


def rank_within(df: DataFrame, group: str, order, name: str) -> DataFrame:
    """1-based position of each row within ``group`` by ``order`` (a total order).

    No task ever holds a whole group: rows are range-partitioned and sorted
    on (group, order), so a group holding a large share of the rows spans
    many tasks. Each row's position inside its task comes from the ordered
    row id; a small table of (task, group) counts gives the rows of the same
    group in earlier tasks. The sorted layout is checkpointed so both uses
    see the same partitioning.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group)] + list(order)
    staged = (df.repartitionByRange(width, *keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_task", group).agg(F.min("_row").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = staged.join(counts.select("_task", group, "_first", "_before"),
                         [staged["_task"] == counts["_task"],
                          staged[group].eqNullSafe(counts[group])])
    joined = joined.drop(counts["_task"]).drop(counts[group])
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return joined.withColumn(name, position.cast("int")).drop("_task", "_row", "_first",
                                                              "_before")


def rank_points(df: DataFrame, keys, order, name: str = "point_idx") -> DataFrame:
    """0-based position within ``keys`` by ``order`` (NULL keys form their own group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def export_rectangular(summary: DataFrame, max_hz: float = MAX_EXPORT_HZ,
                       keys=("sample_id", "temp_c")) -> DataFrame:
    """Averages converted to real and imaginary parts, capped at ``max_hz``.

    Average first, convert second: the mean magnitude and mean phase give the
    complex value. ``point_idx`` ranks the kept frequencies descending.
    """
    keys = list(keys)
    kept = complete_means(summary).filter(F.col("freq_hz") <= max_hz)
    re, im = polar_to_rect("z_mod_avg", "z_phz_avg")
    kept = kept.select(*keys, "freq_hz", re.alias("z_re"), im.alias("z_im"))
    ranked = rank_points(kept, keys, [F.col("freq_hz").desc()])
    return ranked.select(*keys, "point_idx", "freq_hz", "z_re", "z_im")


def frequency_extent(summary: DataFrame, max_hz: float = MAX_EXPORT_HZ) -> DataFrame:
    """Frequency span per averaged spectrum, before and after the export filter."""
    kept = (F.col("z_mod_avg").isNotNull() & F.col("z_phz_avg").isNotNull()
            & (F.col("freq_hz") <= max_hz))
    return summary.groupBy("sample_id", "temp_c").agg(
        F.min("freq_hz").alias("min_freq_hz"), F.max("freq_hz").alias("max_freq_hz"),
        F.min(F.when(kept, F.col("freq_hz"))).alias("kept_min_hz"),
        F.max(F.when(kept, F.col("freq_hz"))).alias("kept_max_hz"),
        F.count_if(kept).alias("n_kept"))


def bode_series(summary: DataFrame) -> DataFrame:
    """Frequency, mean magnitude and mean phase ascending, per sample and temperature."""
    rows = complete_means(summary).select("sample_id", "temp_c", "freq_hz",
                                          "z_mod_avg", "z_phz_avg")
    ranked = rank_points(rows, ["sample_id", "temp_c"], [F.col("freq_hz").asc()])
    return ranked.select("sample_id", "temp_c", "point_idx", "freq_hz",
                         "z_mod_avg", "z_phz_avg")


def first_temperature_block(summary: DataFrame) -> DataFrame:
    """Rows of each sample's first temperature block: lowest temperature, NULL last.

    The lowest temperature per sample is an aggregate joined back, so no task
    holds all of one sample's rows.
    """
    first = summary.groupBy("sample_id").agg(F.min("temp_c").alias("_first"))
    rows = summary.join(first, "sample_id")
    return (rows.filter(F.when(F.col("_first").isNotNull(), F.col("temp_c") == F.col("_first"))
                        .otherwise(F.col("temp_c").isNull()))
            .drop("_first"))


def bode_first_temperature(summary: DataFrame) -> DataFrame:
    """Bode series of each sample's first temperature block."""
    rows = complete_means(first_temperature_block(summary))
    rows = rows.select("sample_id", "temp_c", "freq_hz", "z_mod_avg", "z_phz_avg")
    ranked = rank_points(rows, ["sample_id"], [F.col("freq_hz").asc()])
    return ranked.select("sample_id", "temp_c", "point_idx", "freq_hz",
                         "z_mod_avg", "z_phz_avg")


def replicate_spread(summary: DataFrame) -> DataFrame:
    """Largest relative magnitude spread and phase spread between trials."""
    rel = F.when(F.col("z_mod_avg") > 0,
                 (F.col("z_mod_max") - F.col("z_mod_min")) / F.col("z_mod_avg"))
    return summary.groupBy("sample_id", "temp_c").agg(
        F.count(F.lit(1)).alias("n_freq"),
        F.max(rel).alias("max_rel_spread"),
        F.max(F.col("z_phz_max") - F.col("z_phz_min")).alias("max_phz_spread"))


def summary_blocks(summary: DataFrame) -> DataFrame:
    """Temperature blocks per sample, aligned by rank of descending frequency.

    ``block_idx`` numbers a sample's temperatures from 1 ascending, NULL last,
    computed on the small table of distinct (sample, temperature) pairs and
    joined back; ``temp_shown`` carries the temperature on each block's first
    row only.
    """
    temps = summary.groupBy("sample_id", "temp_c").agg(F.count(F.lit(1)).alias("_n"))
    by_temp = Window.partitionBy("sample_id").orderBy(F.col("temp_c").asc_nulls_last())
    temps = temps.select("sample_id", F.col("temp_c").alias("_t"),
                         F.row_number().over(by_temp).cast("int").alias("block_idx"))
    blocks = summary.join(temps, (summary["sample_id"] == temps["sample_id"])
                          & summary["temp_c"].eqNullSafe(temps["_t"])).drop(temps["sample_id"])
    ranked = rank_points(blocks, ["sample_id", "temp_c"], [F.col("freq_hz").desc()], "row_pos")
    return ranked.select(
        "sample_id", "block_idx", summary_label("temp_c", "Unknown").alias("label"), "row_pos",
        F.when(F.col("row_pos") == 0, F.col("temp_c")).alias("temp_shown"),
        "freq_hz", "z_mod_avg", "z_mod_min", "z_mod_max", "z_phz_avg", "z_phz_min", "z_phz_max")


__all__ = ["replicate_stats", "complete_means", "rank_points", "rank_within", "export_rectangular",
           "frequency_extent", "bode_series", "first_temperature_block",
           "bode_first_temperature", "replicate_spread", "summary_blocks",
           "SUMMARY_KEYS", "SUMMARY_COLUMNS"]
