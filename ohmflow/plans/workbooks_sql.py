"""Independent SQL statement (DuckDB dialect) that sets workbook averages beside recomputed ones."""

from ohmflow.plans.averages_sql import REPLICATE_STATS_SQL
from ohmflow.plans.spectra_sql import WORKBOOK_SUMMARY_ROWS_SQL

RECONCILE_WORKBOOK_AVERAGES_SQL = f"""
SELECT b.path, b.block_idx, b.row_idx, b.sample_id, b.temp_c, b.freq_hz, n.n_rows IS NOT NULL AS found,
       b.z_mod_avg AS z_mod_book, n.z_mod_avg AS z_mod_new,
       100 * (b.z_mod_avg - n.z_mod_avg) / nullif(n.z_mod_avg, 0) AS z_mod_diff_pct,
       b.z_phz_avg AS z_phz_book, n.z_phz_avg AS z_phz_new, b.z_phz_avg - n.z_phz_avg AS z_phz_diff
FROM ({WORKBOOK_SUMMARY_ROWS_SQL}) b
LEFT JOIN ({REPLICATE_STATS_SQL}) n ON b.sample_id = n.sample_id AND b.temp_c = n.temp_c AND b.freq_hz = n.freq_hz"""
