"""Independent SQL statements (DuckDB dialect) for the trial-average jobs."""

from ohmflow.plans.landed_sql import CURRENT_ROWS_CTE, EIS_FILE, not_nan, present

# Replicate statistics of current impedance sweep rows per sample, temperature, frequency.
SUMMARY_CTE = f"""{CURRENT_ROWS_CTE}, s AS (
  SELECT sample_id, temp_c, freq_hz,
         avg({not_nan('z_mod')}) AS z_mod_avg, min({not_nan('z_mod')}) AS z_mod_min,
         max({not_nan('z_mod')}) AS z_mod_max, avg({not_nan('z_phz')}) AS z_phz_avg,
         min({not_nan('z_phz')}) AS z_phz_min, max({not_nan('z_phz')}) AS z_phz_max,
         count(*) AS n_rows
  FROM cur WHERE {EIS_FILE} AND {present('freq_hz')}
  GROUP BY sample_id, temp_c, freq_hz
)"""

REPLICATE_STATS_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM s"

COMPLETE_MEANS = "z_mod_avg IS NOT NULL AND z_phz_avg IS NOT NULL"

EXPORT_RECTANGULAR_SQL = f"""
WITH {SUMMARY_CTE}, k AS (SELECT * FROM s WHERE {COMPLETE_MEANS} AND freq_hz <= 10000)
SELECT sample_id, temp_c,
       CAST(row_number() OVER (PARTITION BY sample_id, temp_c ORDER BY freq_hz DESC) - 1
            AS INTEGER) AS point_idx,
       freq_hz, z_mod_avg * cos(radians(z_phz_avg)) AS z_re,
       z_mod_avg * sin(radians(z_phz_avg)) AS z_im
FROM k"""

FREQUENCY_EXTENT_SQL = f"""
WITH {SUMMARY_CTE}
SELECT sample_id, temp_c, min(freq_hz) AS min_freq_hz, max(freq_hz) AS max_freq_hz,
       min(freq_hz) FILTER (WHERE {COMPLETE_MEANS} AND freq_hz <= 10000) AS kept_min_hz,
       max(freq_hz) FILTER (WHERE {COMPLETE_MEANS} AND freq_hz <= 10000) AS kept_max_hz,
       count(*) FILTER (WHERE {COMPLETE_MEANS} AND freq_hz <= 10000) AS n_kept
FROM s GROUP BY sample_id, temp_c"""

BODE_ALL_TEMPERATURES_SQL = f"""
WITH {SUMMARY_CTE}
SELECT sample_id, temp_c,
       CAST(row_number() OVER (PARTITION BY sample_id, temp_c ORDER BY freq_hz) - 1 AS INTEGER)
         AS point_idx, freq_hz, z_mod_avg, z_phz_avg
FROM s WHERE {COMPLETE_MEANS}"""

BODE_FIRST_TEMPERATURE_SQL = f"""
WITH {SUMMARY_CTE}, f AS (SELECT *, min(temp_c) OVER (PARTITION BY sample_id) AS first_t FROM s),
b AS (SELECT * FROM f WHERE (first_t IS NOT NULL AND temp_c = first_t)
                         OR (first_t IS NULL AND temp_c IS NULL))
SELECT sample_id, temp_c,
       CAST(row_number() OVER (PARTITION BY sample_id ORDER BY freq_hz) - 1 AS INTEGER)
         AS point_idx, freq_hz, z_mod_avg, z_phz_avg
FROM b WHERE {COMPLETE_MEANS}"""

REPLICATE_SPREAD_SQL = f"""
WITH {SUMMARY_CTE}
SELECT sample_id, temp_c, count(*) AS n_freq,
       max(CASE WHEN z_mod_avg > 0 THEN (z_mod_max - z_mod_min) / z_mod_avg END) AS max_rel_spread,
       max(z_phz_max - z_phz_min) AS max_phz_spread
FROM s GROUP BY sample_id, temp_c"""

SUMMARY_BLOCKS_SQL = f"""
WITH {SUMMARY_CTE}, b AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY sample_id ORDER BY temp_c ASC NULLS LAST)
                 AS INTEGER) AS block_idx,
         CAST(row_number() OVER (PARTITION BY sample_id, temp_c ORDER BY freq_hz DESC) - 1
              AS INTEGER) AS row_pos
  FROM s
)
SELECT sample_id, block_idx, 'Temp_' || coalesce(CAST(temp_c AS VARCHAR), 'Unknown') || 'C' AS label,
       row_pos, CASE WHEN row_pos = 0 THEN temp_c END AS temp_shown, freq_hz, z_mod_avg,
       z_mod_min, z_mod_max, z_phz_avg, z_phz_min, z_phz_max
FROM b"""
