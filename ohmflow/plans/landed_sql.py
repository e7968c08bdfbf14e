"""Independent SQL statements (DuckDB dialect) for the landed-point jobs, over tables named as stored.

Each constant states what one job returns, independently of the Spark plan;
the test suite runs it in DuckDB and compares the rows.
"""


def not_nan(col: str) -> str:
    """SQL expression: the double ``col`` with NaN turned into NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


EIS_FILE = "(contains(upper(file_name), '_EIS') AND NOT contains(upper(file_name), '_OCP'))"
COMPLETE = f"({present('freq_hz')} AND {present('z_mod')} AND {present('z_phz')})"
FOLDER_TEMP = "TRY_CAST(NULLIF(regexp_extract(folder, '([0-9]+)', 1), '') AS INTEGER)"
FILE_TEMP = "TRY_CAST(NULLIF(regexp_extract(file_name, '_([0-9]+)C_', 1), '') AS INTEGER)"
FILE_TRIAL = "TRY_CAST(NULLIF(regexp_extract(file_name, '(?i)_([0-9]+)_EIS', 1), '') AS INTEGER)"
TRIAL_LABEL = (f"('Temp_' || coalesce(CAST({FILE_TEMP} AS VARCHAR), 'Unknown') || 'C_T' || "
               f"coalesce(CAST({FILE_TRIAL} AS VARCHAR), 'X'))")

# Total order of a sweep's rows: position, then values, NULL first.
SWEEP_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "point_idx", "freq_hz", "z_mod", "z_phz", "measured_at", "sample_id", "folder", "file_name",
    "temp_c", "trial", "ingested_at"])

# Current rows: each path's newest landing, exact duplicate rows once.
CURRENT_ROWS_CTE = """cur AS (
  SELECT DISTINCT sample_id, path, folder, file_name, temp_c, trial, point_idx, freq_hz,
         z_mod, z_phz, measured_at, ingested_at
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY path) AS newest FROM sweep_points)
  WHERE ingested_at = newest
)"""

CURRENT_SWEEP_POINTS_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT * FROM cur"

LANDING_LATENESS_SQL = """
WITH l AS (
  SELECT path, ingested_at, min(sample_id) AS sample_id, min(measured_at) AS measured_start,
         count(*) AS n_rows
  FROM sweep_points GROUP BY path, ingested_at
)
SELECT path, ingested_at, sample_id, measured_start,
       CAST(floor(date_diff('microsecond', measured_start, ingested_at) / 1000000.0) AS BIGINT)
         AS lag_seconds,
       n_rows, ingested_at = max(ingested_at) OVER (PARTITION BY path) AS is_latest
FROM l"""

LANDING_DUPLICATES_SQL = """
WITH per_path AS (
  SELECT path, count(DISTINCT ingested_at) AS n_landings, count(*) AS n_rows
  FROM sweep_points GROUP BY path
), d AS (
  SELECT path, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM sweep_points) GROUP BY path
), pl AS (
  SELECT path, ingested_at, point_idx, freq_hz, z_mod, z_phz, measured_at, count(*) AS times
  FROM sweep_points GROUP BY ALL
), pv AS (
  SELECT path, point_idx, freq_hz, z_mod, z_phz, measured_at, count(*) AS n_with,
         min(times) AS lo, max(times) AS hi
  FROM pl GROUP BY ALL
), ch AS (
  SELECT pv.path, bool_or(n_with < n_landings OR lo <> hi) AS changed
  FROM pv JOIN per_path USING (path) GROUP BY pv.path
)
SELECT path, n_landings, n_rows, n_rows - n_distinct AS n_exact_duplicates,
       changed AND n_landings > 1 AS content_changed
FROM per_path JOIN d USING (path) JOIN ch USING (path)"""

QUARANTINE_BAD_POINTS_SQL = f"""
SELECT path, point_idx, ingested_at, reason FROM (
  SELECT *, CASE
    WHEN NOT {present('freq_hz')} THEN 'no_frequency'
    WHEN freq_hz <= 0 THEN 'bad_frequency'
    WHEN NOT {present('z_mod')} THEN 'no_magnitude'
    WHEN z_mod < 0 THEN 'bad_magnitude'
    WHEN NOT {present('z_phz')} THEN 'no_phase'
    WHEN z_phz < -180 OR z_phz > 180 THEN 'bad_phase'
    WHEN temp_c IS NULL THEN 'no_temperature' END AS reason
  FROM sweep_points)
WHERE reason IS NOT NULL"""

RECTANGULAR_POINTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT path, ingested_at, point_idx, freq_hz,
       {not_nan('z_mod')} * cos(radians({not_nan('z_phz')})) AS z_re,
       {not_nan('z_mod')} * sin(radians({not_nan('z_phz')})) AS z_im
FROM cur"""

TRIAL_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT sample_id, temp_c, count(DISTINCT path) AS n_trials, count(*) AS n_points,
       count(*) FILTER (WHERE {COMPLETE}) AS n_complete
FROM cur GROUP BY sample_id, temp_c"""

SAMPLE_MEASUREMENT_COVERAGE_SQL = f"""
WITH {CURRENT_ROWS_CTE}, per AS (
  SELECT sample_id, count(DISTINCT path) AS n_sweeps, count(DISTINCT temp_c) AS n_temperatures,
         min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at
  FROM cur GROUP BY sample_id
)
SELECT s.sample_id, s.host, s.dopant, coalesce(per.n_sweeps, 0) AS n_sweeps,
       coalesce(per.n_temperatures, 0) AS n_temperatures, first_measured_at, last_measured_at
FROM samples s LEFT JOIN per USING (sample_id)"""

REFERENCE_CELL_MONTHLY_SQL = f"""
WITH {CURRENT_ROWS_CTE}, r AS (
  SELECT *, CAST(date_trunc('month', min(measured_at) OVER (PARTITION BY path)) AS DATE) AS month
  FROM cur WHERE sample_id = 'YSZ_ref-cell_A'
)
SELECT temp_c, month, freq_hz, count(DISTINCT path) AS n_sweeps,
       avg({not_nan('z_mod')}) AS z_mod_avg, avg({not_nan('z_phz')}) AS z_phz_avg
FROM r WHERE {present('freq_hz')} GROUP BY temp_c, month, freq_hz"""

FILES_CTE = """files AS (
  SELECT path, min(sample_id) AS sample_id, min(folder) AS folder, min(file_name) AS file_name
  FROM sweep_points GROUP BY path
)"""

SWEEP_LABELS_SQL = f"""
WITH {FILES_CTE}
SELECT path, folder, file_name, {FOLDER_TEMP} AS folder_temp_c, {FILE_TEMP} AS file_temp_c,
       {FILE_TRIAL} AS trial, {TRIAL_LABEL} AS trial_label,
       'Temp_' || CAST({FOLDER_TEMP} AS VARCHAR) || 'C' AS summary_label
FROM files"""

SWEEP_ORDER_SQL = f"""
WITH {FILES_CTE}
SELECT sample_id, path,
       CAST(row_number() OVER (PARTITION BY sample_id
            ORDER BY coalesce({FOLDER_TEMP}, 999), folder, file_name, path) AS INTEGER) AS block_idx
FROM files"""

DUPLICATE_TRIAL_LABELS_SQL = f"""
WITH f AS (SELECT DISTINCT sample_id, path, file_name FROM sweep_points WHERE {EIS_FILE})
SELECT sample_id, {TRIAL_LABEL} AS label, count(DISTINCT path) AS n_files,
       min(path) AS first_path, max(path) AS last_path
FROM f GROUP BY ALL HAVING count(DISTINCT path) > 1"""

COMPILE_TRIALS_SQL = f"""
WITH {CURRENT_ROWS_CTE}, rows AS (SELECT * FROM cur WHERE {EIS_FILE}), files AS (
  SELECT path, min(sample_id) AS sample_id, min(folder) AS folder, min(file_name) AS file_name
  FROM rows GROUP BY path
), blocks AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY sample_id
         ORDER BY coalesce({FOLDER_TEMP}, 999), folder, file_name, path) AS INTEGER) AS block_idx
  FROM files
), pos AS (
  SELECT r.*, b.block_idx,
         CAST(row_number() OVER (PARTITION BY r.path ORDER BY {SWEEP_ORDER}) - 1 AS INTEGER)
           AS row_pos
  FROM rows r JOIN blocks b USING (path)
)
SELECT sample_id, block_idx, {TRIAL_LABEL} AS label, row_pos,
       CASE WHEN row_pos = 0 THEN {FILE_TEMP} END AS temp_shown, freq_hz, z_mod, z_phz
FROM pos"""


def clean_trials_sql(where: str) -> str:
    return f"""
WITH {CURRENT_ROWS_CTE}, k AS (SELECT * FROM cur WHERE {COMPLETE} AND {where})
SELECT path, sample_id, temp_c,
       CAST(row_number() OVER (PARTITION BY path ORDER BY {SWEEP_ORDER}) - 1 AS INTEGER) AS pos,
       freq_hz, z_mod * cos(radians(z_phz)) AS z_re, z_mod * sin(radians(z_phz)) AS z_im
FROM k"""


CLEAN_TRIAL_SPECTRA_SQL = clean_trials_sql("temp_c = 500")
EXPORT_TRIAL_RECTANGULAR_SQL = (
    f"SELECT path, pos, freq_hz, z_re, z_im FROM ({clean_trials_sql('freq_hz <= 10000')})")
