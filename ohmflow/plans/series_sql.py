"""Independent SQL statements (DuckDB dialect) for the jobs on temperature series."""

MEASURED = "freq_hz > 0 AND z_mod > 0 AND NOT isnan(freq_hz) AND NOT isnan(z_mod)"

INSTRUMENT_DRIFT_SQL = f"""
WITH m AS (
  SELECT instrument_id, CAST(date_trunc('month', measured_at) AS DATE) AS month, temp_c, freq_hz, avg(z_mod) AS m
  FROM series_points
  WHERE sample_id = 'YSZ_ref-cell_A' AND instrument_id IS NOT NULL AND {MEASURED}
  GROUP BY ALL
), r AS (
  SELECT a.instrument_id, a.month, a.m / (
    SELECT avg(b.m) FROM m b
    WHERE b.month = a.month AND b.temp_c IS NOT DISTINCT FROM a.temp_c AND b.freq_hz = a.freq_hz
      AND b.instrument_id <> a.instrument_id) AS ratio
  FROM m a
), g AS (SELECT instrument_id, month, count(ratio) AS n_ratios, avg(ratio) AS gain FROM r GROUP BY ALL),
f AS (SELECT instrument_id, arg_min(gain, month) AS g FROM g WHERE gain IS NOT NULL GROUP BY ALL)
SELECT g.*, 100 * (g.gain / f.g - 1) AS drift_pct FROM g LEFT JOIN f USING (instrument_id)"""

DOPING_EFFECT_SQL = f"""
WITH m AS (
  SELECT host, dopant, mol_pct, temp_c, freq_hz, sample_id, avg(ln(z_mod)) AS m
  FROM series_points JOIN samples USING (sample_id)
  WHERE temp_c IS NOT NULL AND {MEASURED} GROUP BY ALL
), d AS (
  SELECT host, dopant, mol_pct, temp_c, freq_hz, count(*) AS n_samples, exp(avg(m)) AS z_mod
  FROM m WHERE dopant IS NOT NULL GROUP BY ALL
), u AS (
  SELECT host, temp_c, freq_hz, count(*) AS n_undoped, exp(avg(m)) AS z FROM m WHERE dopant IS NULL GROUP BY ALL
)
SELECT d.*, coalesce(n_undoped, 0) AS n_undoped, z_mod / z AS ratio FROM d LEFT JOIN u USING (host, temp_c, freq_hz)"""
