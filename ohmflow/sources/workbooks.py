"""Legacy wide workbooks, stored as one row per non-empty cell.

Blocks sit side by side from column 0, one per temperature or trial; each
sheet layout has a fixed block width. A wide sheet is cut back into long
blocks here: cells are hashed once on ``(path, sheet, block_idx)``, grouped to
one row per sheet row and block, and the window steps (header checks, label,
temperature carried down) reuse that partitioning, so the whole cut costs a
single shuffle. A block is a few hundred cells at most, so no task holds more
than a handful of blocks' worth of any one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohmflow.functions import leading_temperature, parse_number, path_part

# Block width of each sheet layout (the spaced layout has a blank spacer column).
BLOCK_WIDTH = {"Averages": 8, "EIS_Data": 5, "Data": 5, "Sheet1": 6}
# Header offsets that a complete block must have.
REQUIRED_OFFSETS = {"Averages": 8, "EIS_Data": 5, "Data": 5, "Sheet1": 5}
# Offset of the (mean) phase column; frequency is at 1 and magnitude at 2.
PHASE_OFFSET = {"Averages": 5, "EIS_Data": 4, "Data": 4, "Sheet1": 4}
MAX_WIDTH = max(BLOCK_WIDTH.values())


def _by_sheet(mapping: dict, default=None):
    expr = None
    for sheet, value in mapping.items():
        expr = (F.when(F.col("sheet") == sheet, F.lit(value)) if expr is None
                else expr.when(F.col("sheet") == sheet, F.lit(value)))
    return expr.otherwise(F.lit(default))


def block_rows(cells: DataFrame, sheets=None) -> DataFrame:
    """One row per (path, sheet, block_idx, row_idx) with the raw cell texts.

    Adds ``v0``..``v7`` (cell text at each block offset, NULL when absent),
    ``label`` (header text at offset 0), ``complete`` (header has every
    required offset) and ``temp_c`` (leading digits of offset 0, carried down
    the block). Header rows (``row_idx`` 0) and rows of partial blocks are
    kept here; callers filter them.
    """
    sheets = list(sheets or BLOCK_WIDTH)
    widths = {s: BLOCK_WIDTH[s] for s in sheets}
    c = cells.filter(F.col("sheet").isin(sheets))
    width = _by_sheet(widths)
    c = (c.withColumn("block_idx", F.floor(F.col("col_idx") / width).cast("int"))
         .withColumn("_offset", F.pmod(F.col("col_idx"), width)))
    c = c.repartition("path", "sheet", "block_idx")
    values = [F.max(F.when(F.col("_offset") == k, F.col("value"))).alias(f"v{k}")
              for k in range(MAX_WIDTH)]
    rows = c.groupBy("path", "sheet", "block_idx", "row_idx").agg(*values)
    required = _by_sheet({s: REQUIRED_OFFSETS[s] for s in sheets})
    present = F.lit(True)
    for k in range(MAX_WIDTH):
        present = present & ((F.lit(k) >= required) | F.col(f"v{k}").isNotNull())
    block = Window.partitionBy("path", "sheet", "block_idx")
    down = block.orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_header = F.col("row_idx") == 0
    return (rows
            .withColumn("complete", F.max(F.when(is_header, present)).over(block))
            .withColumn("label", F.max(F.when(is_header, F.col("v0"))).over(block))
            .withColumn("temp_c", F.last(F.when(~is_header, leading_temperature("v0")),
                                         ignorenulls=True).over(down)))


def complete_data_rows(cells: DataFrame, sheets=None) -> DataFrame:
    """Data rows (``row_idx`` >= 1) of complete blocks."""
    rows = block_rows(cells, sheets)
    return rows.filter((F.col("row_idx") >= 1) & F.col("complete").eqNullSafe(True))


def unpivot_workbooks(cells: DataFrame) -> DataFrame:
    """Long blocks of frequency, magnitude and phase with the temperature filled down."""
    rows = complete_data_rows(cells)
    phase = F.when(F.col("sheet") == "Averages", F.col("v5")).otherwise(F.col("v4"))
    return rows.select("path", "sheet", "block_idx", "label", "row_idx", "temp_c",
                       parse_number("v1").alias("freq_hz"), parse_number("v2").alias("z_mod"),
                       parse_number(phase).alias("z_phz"))


SUMMARY_FIELDS = ["freq_hz", "z_mod_avg", "z_mod_min", "z_mod_max",
                  "z_phz_avg", "z_phz_min", "z_phz_max"]


def workbook_summary_rows(cells: DataFrame) -> DataFrame:
    """Averages sheets read back as summary rows; rows without a frequency dropped."""
    rows = complete_data_rows(cells, ["Averages"])
    values = [parse_number(f"v{k + 1}").alias(name) for k, name in enumerate(SUMMARY_FIELDS)]
    temp = F.nullif(F.regexp_extract("label", r"Temp_([0-9]+)C", 1), F.lit("")).try_cast("int")
    out = rows.select("path", path_part("path", 2).alias("sample_id"), "block_idx", "row_idx",
                      temp.alias("temp_c"), *values)
    return out.filter(F.col("freq_hz").isNotNull())


# Sheets whose blocks are single trials (one sweep file each).
TRIAL_SHEETS = ["EIS_Data", "Data", "Sheet1"]


def trial_rows(cells: DataFrame) -> DataFrame:
    """Trial sheets read back into one row per point of each trial block.

    ``label_temp_c`` and ``trial`` are parsed from labels such as
    ``Temp_500C_T1``; labels without them (``Temp``, ``temp.``) give NULL.
    ``temp_c`` is the temperature written on the block's first data row and
    carried down. Rows without a frequency are dropped.
    """
    rows = complete_data_rows(cells, TRIAL_SHEETS)
    label_temp = F.nullif(F.regexp_extract("label", r"_([0-9]+)C", 1), F.lit("")).try_cast("int")
    trial = F.nullif(F.regexp_extract("label", r"_T([0-9]+)", 1), F.lit("")).try_cast("int")
    out = rows.select("path", path_part("path", 2).alias("sample_id"), "sheet", "block_idx",
                      "label", label_temp.alias("label_temp_c"), trial.alias("trial"),
                      "row_idx", "temp_c", parse_number("v1").alias("freq_hz"),
                      parse_number("v2").alias("z_mod"), parse_number("v4").alias("z_phz"))
    return out.filter(F.col("freq_hz").isNotNull())


__all__ = ["BLOCK_WIDTH", "block_rows", "complete_data_rows", "unpivot_workbooks",
           "workbook_summary_rows", "SUMMARY_FIELDS", "TRIAL_SHEETS", "trial_rows"]
