"""Order-dependent steps as window operators, partitioned by the caller's keys.

Every window here is partitioned by the spectrum or sweep keys, so a window
holds one sweep (tens of rows) and the work spreads evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohmflow.operators.spectra import trim_ends
from ohmflow.operators.summary import rank_points


def number_points(df: DataFrame, keys, order_by, name: str = "point_idx") -> DataFrame:
    """Renumber rows from 0 within ``keys`` after a sort or a drop."""
    return rank_points(df, keys, order_by, name)


def label_first_row(df: DataFrame, keys, order_by, col: str, name: str | None = None) -> DataFrame:
    """Keep ``col`` on the first row of each group only (as a block label is shown)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name or col, F.when(F.row_number().over(w) == 1, F.col(col)))


def forward_fill(df: DataFrame, keys, order_by, col: str, name: str | None = None) -> DataFrame:
    """Carry the last present value of ``col`` down each group."""
    w = (Window.partitionBy(*keys).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name or col, F.last(F.col(col), ignorenulls=True).over(w))


__all__ = ["number_points", "label_first_row", "forward_fill", "trim_ends"]
