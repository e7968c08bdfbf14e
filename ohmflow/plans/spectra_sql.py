"""Independent SQL statements (DuckDB dialect) for the spectrum, workbook and file-name jobs."""

COMPLETE_RECT = "(freq_hz IS NOT NULL AND z_re IS NOT NULL AND z_im IS NOT NULL)"

TRIM_SPECTRA_SQL = f"""
WITH r AS (SELECT * FROM rect_spectra WHERE {COMPLETE_RECT}), n AS (
  SELECT *, row_number() OVER (PARTITION BY spectrum_id ORDER BY point_idx) - 1 AS i,
         count(*) OVER (PARTITION BY spectrum_id) AS n
  FROM r
), k AS (SELECT *, floor(CAST(n AS DOUBLE) * CAST(0.1 AS DOUBLE)) AS k FROM n)
SELECT spectrum_id, point_idx, CAST(i - k AS INTEGER) AS pos, freq_hz, z_re, z_im
FROM k WHERE k <= i AND i < n - k"""

POLAR_SPECTRA_SQL = """
SELECT spectrum_id, point_idx, freq_hz, sqrt(z_re * z_re + z_im * z_im) AS z_mod,
       CASE WHEN z_re IS NULL OR z_im IS NULL THEN NULL
            WHEN z_re = 0 AND z_im = 0 THEN 0.0
            WHEN degrees(atan2(z_im, z_re)) = -180.0 THEN 180.0
            ELSE degrees(atan2(z_im, z_re)) END AS z_phz
FROM rect_spectra"""

NYQUIST_POINTS_SQL = """
SELECT spectrum_id, point_idx, freq_hz, z_re AS x, -z_im AS y
FROM rect_spectra WHERE z_re IS NOT NULL AND z_im IS NOT NULL"""

SPECTRUM_PROFILE_SQL = f"""
SELECT spectrum_id, max(sample_id) AS sample_id, max(temp_c) AS temp_c, count(*) AS n_points,
       count(*) FILTER (WHERE {COMPLETE_RECT}) AS n_complete,
       min(freq_hz) FILTER (WHERE {COMPLETE_RECT}) AS min_freq_hz,
       max(freq_hz) FILTER (WHERE {COMPLETE_RECT}) AS max_freq_hz
FROM rect_spectra GROUP BY spectrum_id"""

SPECTRUM_REJECTS_SQL = f"""
WITH p AS (
  SELECT spectrum_id, max(sample_id) AS sample_id,
         count(*) FILTER (WHERE {COMPLETE_RECT}) AS n_ok,
         count(*) FILTER (WHERE {COMPLETE_RECT} AND freq_hz <= 0) AS n_bad_f,
         count(*) FILTER (WHERE {COMPLETE_RECT} AND (z_re <> 0 OR z_im <> 0)) AS n_nonzero
  FROM rect_spectra GROUP BY spectrum_id
), r AS (
  SELECT spectrum_id, sample_id, CASE WHEN n_ok = 0 THEN 'no_points'
    WHEN n_bad_f > 0 THEN 'bad_frequency' WHEN n_nonzero = 0 THEN 'all_zero'
    WHEN n_ok < 3 THEN 'too_few_points' END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL"""

TEMPERATURE_MISMATCH_FILES_SQL = """
WITH f AS (
  SELECT path, string_split(path, '/')[-1] AS file_name, string_split(path, '/')[-2] AS folder
  FROM instrument_files
), t AS (
  SELECT path, folder,
         TRY_CAST(NULLIF(regexp_extract(folder, '([0-9]+)', 1), '') AS INTEGER) AS folder_temp_c,
         TRY_CAST(NULLIF(regexp_extract(file_name, '_([0-9]+)C_', 1), '') AS INTEGER) AS file_temp_c
  FROM f
  WHERE ends_with(lower(file_name), '.dta') AND contains(upper(file_name), '_EIS')
    AND NOT contains(upper(file_name), '_OCP')
)
SELECT path, folder, folder_temp_c, file_temp_c,
       CASE WHEN folder_temp_c IS NULL AND file_temp_c IS NULL THEN 'neither'
            WHEN folder_temp_c IS NULL THEN 'no_folder_temp'
            WHEN file_temp_c IS NULL THEN 'no_file_temp' ELSE 'mismatch' END AS issue
FROM t
WHERE folder_temp_c IS NULL OR file_temp_c IS NULL OR folder_temp_c <> file_temp_c"""


def _number(v: str) -> str:
    t = f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
            f" THEN TRY_CAST({t} AS DOUBLE) END)")


def _offsets(n: int) -> str:
    return ", ".join(f"max(value) FILTER (WHERE off = {k}) AS v{k}" for k in range(n))


# Workbook blocks: 8-wide Averages, 5-wide EIS_Data and Data, 6-wide Sheet1 (spacer column).
WORKBOOK_BLOCKS_CTE = f"""c AS (
  SELECT DISTINCT path, sheet, row_idx, col_idx, value,
         CASE sheet WHEN 'Averages' THEN 8 WHEN 'EIS_Data' THEN 5 WHEN 'Data' THEN 5
                    WHEN 'Sheet1' THEN 6 END AS w,
         CASE sheet WHEN 'Averages' THEN 8 ELSE 5 END AS req
  FROM workbook_cells WHERE sheet IN ('Averages', 'EIS_Data', 'Data', 'Sheet1')
), b AS (
  SELECT path, sheet, CAST(col_idx // w AS INTEGER) AS block_idx, row_idx, col_idx % w AS off,
         req, value FROM c
), r AS (
  SELECT path, sheet, block_idx, row_idx, max(req) AS req, {_offsets(8)} FROM b GROUP BY ALL
), h AS (
  SELECT *,
    max(CASE WHEN row_idx = 0 THEN (v0 IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL
        AND v3 IS NOT NULL AND v4 IS NOT NULL
        AND (req < 8 OR (v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL))) END)
      OVER (PARTITION BY path, sheet, block_idx) AS complete,
    max(CASE WHEN row_idx = 0 THEN v0 END) OVER (PARTITION BY path, sheet, block_idx) AS label,
    last_value(CASE WHEN row_idx > 0 THEN
        TRY_CAST(NULLIF(regexp_extract(v0, '^\\s*([0-9]+)', 1), '') AS INTEGER) END IGNORE NULLS)
      OVER (PARTITION BY path, sheet, block_idx ORDER BY row_idx
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_c
  FROM r
), d AS (SELECT * FROM h WHERE row_idx >= 1 AND complete)"""

UNPIVOT_WORKBOOKS_SQL = f"""
WITH {WORKBOOK_BLOCKS_CTE}
SELECT path, sheet, block_idx, label, row_idx, temp_c, {_number('v1')} AS freq_hz,
       {_number('v2')} AS z_mod,
       CASE WHEN sheet = 'Averages' THEN {_number('v5')} ELSE {_number('v4')} END AS z_phz
FROM d"""

WORKBOOK_SUMMARY_ROWS_SQL = f"""
WITH {WORKBOOK_BLOCKS_CTE}, s AS (
  SELECT path, string_split(path, '/')[-2] AS sample_id, block_idx, row_idx,
         TRY_CAST(NULLIF(regexp_extract(label, '([0-9]+)', 1), '') AS INTEGER) AS temp_c,
         {_number('v1')} AS freq_hz, {_number('v2')} AS z_mod_avg, {_number('v3')} AS z_mod_min,
         {_number('v4')} AS z_mod_max, {_number('v5')} AS z_phz_avg, {_number('v6')} AS z_phz_min,
         {_number('v7')} AS z_phz_max
  FROM d WHERE sheet = 'Averages'
)
SELECT * FROM s WHERE freq_hz IS NOT NULL"""

WORKBOOK_TRIAL_ROWS_SQL = f"""
WITH {WORKBOOK_BLOCKS_CTE}, t AS (
  SELECT path, string_split(path, '/')[-2] AS sample_id, sheet, block_idx, label,
         TRY_CAST(NULLIF(regexp_extract(label, '_([0-9]+)C', 1), '') AS INTEGER) AS label_temp_c,
         TRY_CAST(NULLIF(regexp_extract(label, '_T([0-9]+)', 1), '') AS INTEGER) AS trial,
         row_idx, temp_c, {_number('v1')} AS freq_hz, {_number('v2')} AS z_mod,
         {_number('v4')} AS z_phz
  FROM d WHERE sheet IN ('EIS_Data', 'Data', 'Sheet1')
)
SELECT * FROM t WHERE freq_hz IS NOT NULL"""

WORKBOOK_RECTANGULAR_EXPORT_SQL = f"""
WITH {WORKBOOK_BLOCKS_CTE}, v AS (
  SELECT path, block_idx, label, row_idx, {_number('v1')} AS freq_hz, {_number('v2')} AS m,
         {_number('v5')} AS p
  FROM d WHERE sheet = 'Averages'
), k AS (
  SELECT * FROM v WHERE freq_hz IS NOT NULL AND m IS NOT NULL AND p IS NOT NULL
    AND freq_hz <= 10000
)
SELECT path, block_idx, label,
       CAST(row_number() OVER (PARTITION BY path, block_idx ORDER BY row_idx) - 1 AS INTEGER)
         AS point_idx,
       freq_hz, m * cos(radians(p)) AS z_re, m * sin(radians(p)) AS z_im
FROM k"""
