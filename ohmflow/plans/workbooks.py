"""Jobs over legacy workbook cells (``workbook_cells``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from ohmflow.functions import MAX_EXPORT_HZ, parse_number, polar_to_rect
from ohmflow.operators.summary import rank_points
from ohmflow.plans.common import summary_of, write_and_read
from ohmflow.session import new_work_dir
from ohmflow.sinks import write_group_csv
from ohmflow.sources import tables
from ohmflow.sources import workbooks as W
from ohmflow.sources.xlsx import CELL_COLUMNS, parse_workbooks


def unpivot_workbooks(spark, data_dir):
    return W.unpivot_workbooks(tables.workbook_cells(spark, data_dir))


def workbook_summary_rows(spark, data_dir):
    return W.workbook_summary_rows(tables.workbook_cells(spark, data_dir))


def workbook_trial_rows(spark, data_dir):
    return W.trial_rows(tables.workbook_cells(spark, data_dir))


def averages_to_rect(cells, max_hz: float = MAX_EXPORT_HZ):
    """Averaged blocks of Averages sheets as rectangular spectra capped at ``max_hz``."""
    rows = W.complete_data_rows(cells, ["Averages"])
    rows = rows.select("path", "block_idx", "label", "row_idx",
                       parse_number("v1").alias("freq_hz"), parse_number("v2").alias("mod"),
                       parse_number("v5").alias("phz"))
    rows = rows.dropna(subset=["freq_hz", "mod", "phz"]).filter(F.col("freq_hz") <= max_hz)
    re, im = polar_to_rect("mod", "phz")
    rows = rows.select("path", "block_idx", "label", "row_idx", "freq_hz",
                       re.alias("z_re"), im.alias("z_im"))
    ranked = rank_points(rows, ["path", "block_idx"], ["row_idx"])
    return ranked.select("path", "block_idx", "label", "point_idx", "freq_hz", "z_re", "z_im")


def workbook_rectangular_export(spark, data_dir, max_hz: float = MAX_EXPORT_HZ):
    """One CSV per block in sheet order; return the exported rows."""
    rect = write_and_read(averages_to_rect(tables.workbook_cells(spark, data_dir), max_hz),
                          spark, "workbook_rect")
    write_group_csv(rect, new_work_dir(spark, "workbook_csv"), ["path", "block_idx"],
                    ["point_idx"])
    return rect


def reconcile_workbook_averages(spark, data_dir):
    """Every average of the legacy workbooks beside the one recomputed from landed sweeps.

    The recomputed averages hold a sample, temperature and frequency once, so
    workbook rows neither vanish nor multiply; those without a temperature match none.
    """
    new = summary_of(spark, data_dir).select("sample_id", "temp_c", "freq_hz", F.col("z_mod_avg").alias("z_mod_new"),
                                             F.col("z_phz_avg").alias("z_phz_new"), F.lit(True).alias("found"))
    rows = workbook_summary_rows(spark, data_dir).join(new, ["sample_id", "temp_c", "freq_hz"], "left")
    mod, phz = F.col("z_mod_avg"), F.col("z_phz_avg")
    return rows.select(
        "path", "block_idx", "row_idx", "sample_id", "temp_c", "freq_hz", F.coalesce("found", F.lit(False)).alias("found"),
        mod.alias("z_mod_book"), "z_mod_new", F.try_divide(100 * (mod - F.col("z_mod_new")), F.col("z_mod_new")).alias("z_mod_diff_pct"),
        phz.alias("z_phz_book"), "z_phz_new", (phz - F.col("z_phz_new")).alias("z_phz_diff"))


def load_workbook_archive(files):
    """Load workbook files into a table of cells and a table of data rows; return one row per file.

    ``files`` has the columns ``path`` and ``content`` of a binary-file listing.
    Each file is opened once. Files that can't be read are also listed in a
    table of their own, with the reason.
    """
    spark = files.sparkSession
    parsed = write_and_read(parse_workbooks(files), spark, "workbook_archive")
    cells = parsed.filter("sheet is not null").select(*CELL_COLUMNS)
    listed = parsed.filter("sheet is null").select("path", "problem")
    write_and_read(listed.filter("problem is not null"), spark, "unreadable_workbooks")
    rows = write_and_read(W.unpivot_workbooks(cells), spark, "workbook_rows")
    complete = F.col("freq_hz").isNotNull() & F.col("z_mod").isNotNull() & F.col("z_phz").isNotNull()
    freq = F.when(complete, F.col("freq_hz"))
    per_file = rows.groupBy("path").agg(
        F.countDistinct("sheet", "block_idx").alias("n_blocks"), F.count_if(complete).alias("n_points"),
        F.min(freq).alias("min_freq_hz"), F.max(freq).alias("max_freq_hz"))
    count = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_cells", "n_blocks", "n_points")]
    return (listed.join(cells.groupBy("path").agg(F.count(F.lit(1)).alias("n_cells")), "path", "left")
            .join(per_file, "path", "left")
            .select("path", F.when(F.col("problem").isNull(), "loaded").otherwise("unreadable").alias("status"),
                    *count, "min_freq_hz", "max_freq_hz"))


__all__ = ["load_workbook_archive", "unpivot_workbooks", "workbook_summary_rows", "workbook_trial_rows", "averages_to_rect",
           "workbook_rectangular_export", "reconcile_workbook_averages"]
