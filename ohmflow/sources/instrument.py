"""Raw instrument files: listing, section parsing and per-file status.

Instrument exports are Latin-1, tab-separated text: a preamble, a marker line
containing ``ZCURVE``, a header line, a units line and the data rows. The
parser works on any DataFrame with the columns of Spark's ``binaryFile``
source (``path``, ``modification_time``, ``length``, ``content``), batch or
streaming, and runs entirely in built-in array expressions: one row per file
in, one row per data point out, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohmflow.functions import (FREQ_HEADER, MOD_HEADER, PHASE_HEADER, SWEEP_MARKER,
                               file_temperature, file_trial, folder_temperature, is_dta_name,
                               is_eis_name, parent_path, parse_number, path_part)

DTA_GLOB = "*.[dD][tT][aA]"


def scan_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``.dta`` files (any letter case) directly in one folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", DTA_GLOB).load(folder)


def scan_nested_folders(spark: SparkSession, roots) -> DataFrame:
    """List ``.dta`` files exactly one folder below each ``<root>/<sample>``.

    ``roots`` hold sample folders; the glob ``root/*/*/*.dta`` keeps files in
    temperature folders only, so files at other depths are never opened.
    """
    roots = [roots] if isinstance(roots, str) else list(roots)
    globs = [f"{r.rstrip('/')}/*/*/{DTA_GLOB}" for r in roots]
    return spark.read.format("binaryFile").load(globs)


def stream_nested_folders(spark: SparkSession, root: str, max_files_per_trigger: int = 1000):
    """The same listing as a stream of arriving files."""
    return (spark.readStream.format("binaryFile")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(f"{root.rstrip('/')}/*/*/{DTA_GLOB}"))


def _lines(content: Column) -> Column:
    """Latin-1 text split at LF, a trailing CR dropped from each line."""
    text = F.decode(content, "ISO-8859-1")
    return F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))


def _header_position(tokens: Column, name: str) -> Column:
    return F.array_position(tokens, F.lit(name)).cast("int")


def locate_sections(files: DataFrame, marker: str = SWEEP_MARKER) -> DataFrame:
    """Add the parsed layout of each file's impedance section.

    Columns added: ``file_name``, ``folder``, ``sample_dir`` (two levels above
    the file), ``marker_line`` (1-based, 0 when absent), ``header`` (names cut
    to their first whitespace-separated token), the 1-based positions of the
    three measured columns (0 when absent), ``data_lines``, the non-blank lines
    after the units line, and their number as ``n_lines``.
    """
    lines = _lines(F.col("content"))
    df = (files.select("path", lines.alias("_lines"))
          .withColumn("_marker", F.array_position(
              F.transform("_lines", lambda s: s.contains(marker)), F.lit(True)).cast("int")))
    header_line = F.when(F.col("_marker") > 0,
                         F.try_element_at("_lines", F.col("_marker") + 1))
    tokens = F.transform(F.split(header_line, "\t"),
                         lambda h: F.regexp_extract(h, r"(\S+)", 1))
    start = F.col("_marker") + 3
    n = F.size("_lines")
    body = F.when((F.col("_marker") > 0) & (start <= n),
                  F.slice("_lines", start, F.greatest(n - start + 1, F.lit(1))))
    data = F.filter(F.coalesce(body, F.array().cast("array<string>")), lambda s: s.rlike(r"\S"))
    return (df.withColumn("header", tokens)
            .withColumn("data_lines", data)
            .select("path",
                    path_part("path", 1).alias("file_name"),
                    path_part("path", 2).alias("folder"),
                    path_part("path", 3).alias("sample_dir"),
                    F.col("_marker").alias("marker_line"), "header",
                    _header_position(F.col("header"), FREQ_HEADER).alias("freq_pos"),
                    _header_position(F.col("header"), MOD_HEADER).alias("mod_pos"),
                    _header_position(F.col("header"), PHASE_HEADER).alias("phz_pos"),
                    "data_lines", F.size("data_lines").alias("n_lines")))


def _cell(cells: Column, pos: Column) -> Column:
    return parse_number(F.when(pos > 0, F.try_element_at(cells, pos)))


def explode_rows(sections: DataFrame, keep=()) -> DataFrame:
    """One row per data line with ``point_idx`` from 0 and the three measurements."""
    keep = list(keep)
    rows = sections.select(*keep, "freq_pos", "mod_pos", "phz_pos",
                           F.posexplode("data_lines").alias("point_idx", "_line"))
    cells = F.split(F.col("_line"), "\t")
    return rows.select(*keep, F.col("point_idx").cast("int"),
                       _cell(cells, F.col("freq_pos")).alias("freq_hz"),
                       _cell(cells, F.col("mod_pos")).alias("z_mod"),
                       _cell(cells, F.col("phz_pos")).alias("z_phz"))


def parse_files(files: DataFrame) -> DataFrame:
    """Each file's layout with its measurements as an array of numbers, ``points``.

    This is the form to store when several results come from one archive: each
    file is decoded once, and text of files never reaches a shuffle. Only files
    named like impedance sweeps are decoded; the others have no points.
    """
    sweep = is_dta_name(path_part("path", 1)) & is_eis_name(path_part("path", 1))
    sections = locate_sections(files.select("path", F.when(sweep, F.col("content")).alias("content")))
    cells = F.transform("data_lines", lambda line: F.split(line, "\t"))
    points = F.transform(cells, lambda row: F.struct(
        _cell(row, F.col("freq_pos")).alias("freq_hz"), _cell(row, F.col("mod_pos")).alias("z_mod"),
        _cell(row, F.col("phz_pos")).alias("z_phz")))
    return sections.withColumn("points", points).drop("data_lines", "header")


def parsed_once(parsed: DataFrame) -> DataFrame:
    """The same rows, with every column of a file made before later steps use any of them.

    Without this the optimizer copies the parsing into each condition and column
    that refers to its result, and every file is decoded again for each copy.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def nested_status(sections: DataFrame, samples: DataFrame) -> DataFrame:
    """What nested ingestion does with each file, and its number of data lines.

    ``samples`` is joined on the sample folder; Spark's adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    known = samples.select(F.col("sample_id").alias("sample_dir"),
                           F.lit(True).alias("_known")).distinct()
    s = sections.join(known, "sample_dir", "left")
    # A file that ends at its marker has no header, so no positions either.
    has_cols = F.least(*(F.coalesce(c, F.lit(0)) for c in ("freq_pos", "mod_pos", "phz_pos"))) > 0
    status = (F.when(~is_dta_name("file_name"), "not_dta")
              .when(F.col("_known").isNull(), "wrong_depth")
              .when(~is_eis_name("file_name"), "excluded_name")
              .when(F.col("marker_line") == 0, "no_marker")
              .when(~has_cols, "missing_column")
              .when(F.col("n_lines") == 0, "no_rows")
              .otherwise("parsed"))
    return s.withColumn("status", status).withColumn(
        "n_points", F.when(F.col("status") == "parsed", F.col("n_lines")).otherwise(0)
        .cast("long"))


def nested_points(status: DataFrame) -> DataFrame:
    """Points of the files that nested ingestion parses, with labels from the path."""
    parsed = status.filter(F.col("status") == "parsed").withColumn(
        "sample_id", F.col("sample_dir"))
    keep = ["path", "sample_id", "folder", "file_name"]
    if "points" in status.columns:  # numbers already
        rows = parsed.select(*keep, F.posexplode("points").alias("point_idx", "_p")).select(*keep, "point_idx", "_p.*")
    else:
        rows = explode_rows(parsed, keep=keep)
    return rows.select(
        "path", "sample_id", "folder", "file_name",
        folder_temperature("folder").alias("temp_c"),
        file_temperature("file_name").alias("file_temp_c"),
        file_trial("file_name").alias("trial"),
        "point_idx", "freq_hz", "z_mod", "z_phz")


def flat_points(sections: DataFrame) -> DataFrame:
    """Flat-folder parsing: every ``.dta`` file with a marker, no name filter.

    A missing measured column gives NULL values instead of skipping the file.
    """
    kept = sections.filter(is_dta_name("file_name") & (F.col("marker_line") > 0))
    kept = kept.withColumn("folder_path", parent_path("path"))
    rows = explode_rows(kept, keep=["folder_path", "file_name"])
    return rows.select("folder_path", "file_name",
                       file_temperature("file_name").alias("file_temp_c"),
                       "point_idx", "freq_hz", "z_mod", "z_phz")


def temperature_mismatches(files: DataFrame) -> DataFrame:
    """Sweep files whose folder and file-name temperatures differ or are missing."""
    named = files.select("path", path_part("path", 1).alias("file_name"),
                         path_part("path", 2).alias("folder"))
    named = named.filter(is_dta_name("file_name") & is_eis_name("file_name"))
    fo, ft = folder_temperature("folder"), file_temperature("file_name")
    named = named.select("path", "folder", fo.alias("folder_temp_c"), ft.alias("file_temp_c"))
    a, b = F.col("folder_temp_c"), F.col("file_temp_c")
    issue = (F.when(a.isNull() & b.isNull(), "neither")
             .when(a.isNull(), "no_folder_temp")
             .when(b.isNull(), "no_file_temp")
             .when(a != b, "mismatch"))
    return named.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def open_circuit_runs(files: DataFrame) -> DataFrame:
    """Drift of the cell voltage in every open-circuit file, and the sweep file that belongs to it.

    The drift is the slope of the least-squares line of voltage over time, in
    mV/s. The sweep's name is that of the file with its last ``_OCP`` turned into
    ``_EIS``, in any letter case. Content of files never reaches the join.
    """
    name = F.lower(path_part("path", 1))
    runs = (files.filter(name.endswith(".dta") & name.contains("_ocp"))
            .select("path", _lines(F.col("content")).alias("_lines"))
            .withColumn("_marker", F.array_position(F.transform(
                "_lines", lambda line: F.element_at(F.split(line, "\t"), 1) == "CURVE"), F.lit(True)).cast("int")))
    header = F.transform(F.split(F.try_element_at("_lines", F.col("_marker") + 1), "\t"),
                         lambda h: F.regexp_extract(h, r"(\S+)", 1))
    runs = (runs.withColumn("_t", _header_position(header, "T")).withColumn("_v", _header_position(header, "Vf"))
            .withColumn("_data", F.when(F.col("_marker") > 0, F.slice("_lines", F.col("_marker") + 3, F.size("_lines")))))
    readings = F.transform(F.transform("_data", lambda line: F.split(line, "\t")), lambda cells: F.struct(
        _cell(cells, F.col("_t")).alias("t"), _cell(cells, F.col("_v")).alias("v")))
    known = F.filter(readings, lambda r: r["t"].isNotNull() & r["v"].isNotNull())
    runs = runs.select("path", F.coalesce(known, F.array().cast("array<struct<t:double,v:double>>")).alias("_points"))

    def total(value) -> Column:
        return F.aggregate("_points", F.lit(0.0), lambda acc, r: acc + value(r))

    n = F.size("_points")
    runs = (runs.withColumn("_mean_t", F.try_divide(total(lambda r: r["t"]), n))
            .withColumn("mean_v", F.try_divide(total(lambda r: r["v"]), n)))
    apart = F.array_min("_points.t") < F.array_max("_points.t")
    off = lambda r: r["t"] - F.col("_mean_t")
    slope = total(lambda r: off(r) * (r["v"] - F.col("mean_v"))) / total(lambda r: off(r) * off(r))
    runs = runs.select("path", n.cast("long").alias("n_points"), "mean_v", F.when(apart, 1000 * slope).alias("drift_mv_s"),
                       parent_path("path").alias("_folder"), F.regexp_replace(name, "(?s)_ocp(?!.*_ocp)", "_eis").alias("_name"))
    sweeps = files.groupBy(parent_path("path").alias("_folder"), name.alias("_name")).agg(F.min("path").alias("sweep_path"))
    return runs.join(sweeps, ["_folder", "_name"], "left").drop("_folder", "_name")


__all__ = ["open_circuit_runs", "scan_flat_folder", "scan_nested_folders", "stream_nested_folders",
           "locate_sections", "explode_rows", "parse_files", "parsed_once", "nested_status", "nested_points",
           "flat_points", "temperature_mismatches"]
