"""ohmflow: impedance-spectroscopy analytics on Apache Spark.

The library turns instrument exports, landed sweep points, legacy workbook
cells and complex spectra into long DataFrames, then summarises repeated
trials, reshapes and exports spectra, checks Kramers-Kronig consistency and
fits equivalent circuits to every spectrum in parallel.

Subpackages:

- ``functions``: Column-level helpers (number parsing, labels, polar and
  rectangular conversion, verdicts, log grids, complex arithmetic).
- ``sources``: readers for the stored tables, raw instrument files and
  workbook cells.
- ``operators``: DataFrame-to-DataFrame operators (landing resolution,
  replicate statistics, windows, layouts, Kramers-Kronig tests, circuit fits).
- ``sinks``: partitioned Parquet tables, per-group CSV exports and append-only
  tables that support merges.
- ``streaming``: Structured Streaming jobs that keep the same results up to
  date as data arrives.
- ``plans``: end-to-end jobs, one per named query, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
