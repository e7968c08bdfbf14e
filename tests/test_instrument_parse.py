"""Instrument-file parsing against a plain-Python parser, on stored and made-up files."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pytest

from conftest import assert_same_rows
from ohmflow.operators import kk as KK
from ohmflow.plans import instruments
from ohmflow.sources import instrument as I
from ohmflow.sources import tables

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def number(cell):
    if cell is None:
        return None
    t = cell.strip()
    return float(t) if NUMBER.match(t) else None


def first_int(pattern, text, flags=0):
    m = re.search(pattern, text or "", flags)
    try:
        v = int(m.group(1)) if m else None
    except ValueError:
        v = None
    return v if v is None or v < 2 ** 31 else None


def parse(content: bytes):
    """Brute-force reading of one file: (marker found, header tokens, data lines)."""
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.decode("latin-1").split("\n")]
    marker = next((i for i, ln in enumerate(lines) if "ZCURVE" in ln), None)
    if marker is None:
        return False, [], []
    header = lines[marker + 1] if marker + 1 < len(lines) else None
    tokens = [] if header is None else [(h.split() or [""])[0] for h in header.split("\t")]
    data = [ln for ln in lines[marker + 3:] if ln.strip()]
    return True, tokens, data


def expected_nested(files, samples):
    """Rows and statuses that nested ingestion must give, computed row by row."""
    points, status = [], []
    for path, content in files:
        parts = path.split("/")
        name, folder = parts[-1], parts[-2] if len(parts) > 1 else None
        sample = parts[-3] if len(parts) > 2 else None
        found, tokens, data = parse(content)
        have = all(c in tokens for c in ("Freq", "Zmod", "Zphz"))
        up = name.upper()
        if not name.lower().endswith(".dta"):
            st = "not_dta"
        elif sample not in samples:
            st = "wrong_depth"
        elif "_EIS" not in up or "_OCP" in up:
            st = "excluded_name"
        elif not found:
            st = "no_marker"
        elif not have:
            st = "missing_column"
        elif not data:
            st = "no_rows"
        else:
            st = "parsed"
        status.append((path, sample, st, len(data) if st == "parsed" else 0))
        if st != "parsed":
            continue
        pos = {c: tokens.index(c) for c in ("Freq", "Zmod", "Zphz")}
        for i, line in enumerate(data):
            cells = line.split("\t")

            def cell(c):
                return number(cells[pos[c]]) if pos[c] < len(cells) else None
            points.append((path, sample, folder, name, first_int(r"([0-9]+)", folder),
                           first_int(r"_([0-9]+)C_", name), first_int(r"_([0-9]+)_EIS", name, re.I),
                           i, cell("Freq"), cell("Zmod"), cell("Zphz")))
    return points, status


def stored_files(spark, data_dir):
    rows = tables.instrument_files(spark, data_dir).select("path", "content").collect()
    return [(r["path"], bytes(r["content"])) for r in rows]


def stored_samples(spark, data_dir):
    return {r[0] for r in tables.samples(spark, data_dir).select("sample_id").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nested_ingest_matches_plain_parser(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want_points, want_status = expected_nested(stored_files(spark, data_dir),
                                               stored_samples(spark, data_dir))
    got = instruments.ingest_nested_sweeps(spark, data_dir)
    cols = instruments.NESTED_POINT_COLUMNS
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], want_points, cols)
    status = instruments.file_status(spark, data_dir)
    assert_same_rows([tuple(r) for r in status.collect()], want_status, instruments.STATUS_COLUMNS)


def test_flat_folders_match_plain_parser(spark, sf001):
    want = []
    for path, content in stored_files(spark, sf001):
        folder_path, name = path.rsplit("/", 1)
        found, tokens, data = parse(content)
        if not name.lower().endswith(".dta") or not found:
            continue
        for i, line in enumerate(data):
            cells = line.split("\t")
            vals = []
            for c in ("Freq", "Zmod", "Zphz"):
                k = tokens.index(c) if c in tokens else None
                vals.append(number(cells[k]) if k is not None and k < len(cells) else None)
            want.append((folder_path, name, first_int(r"_([0-9]+)C_", name), i, *vals))
    got = instruments.ingest_flat_folders(spark, sf001)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


# Made-up instrument exports covering the layouts the parser must handle.
HEADER = "\tPt\tTime\tFreq\tZreal\tZimag\tZsig\tZmod\tZphz\tIdc\tVdc\tIERange"
UNITS = "\t#\ts\tHz\tohm\tohm\tV\tohm\t°\tA\tV\t#"


def sweep(rows, eol="\n", header=HEADER, marker="ZCURVE\tTABLE", preamble=("TAG\tEISPOT",)):
    lines = list(preamble) + [marker, header, UNITS] + rows
    return eol.join(lines).encode("latin-1")


def row(i, f, m, p):
    return f"\t{i}\t1\t{f}\t0\t0\t1\t{m}\t{p}\t0\t0\t7"


MADE_UP = {
    "S1/500C/a_500C_1_EIS.DTA": sweep([row(0, "1.00000E+004", "4.0E+000", "-75.0"),
                                      row(1, "1.00000E+003", "3.0E+001", "-78.0")]),
    "S1/500C/a_500C_2_eis.dta": sweep([row(0, "bad", "1d", "NaN"), "", "   ",
                                      row(1, " 100 ", "", "-1.5")], eol="\r\n"),
    "S1/500C/a_500C_10_EIS.DTA": sweep(["\t0\t1\t5.0"]),
    "S1/500C/a_500C_1_OCP.DTA": sweep([row(0, "1", "2", "3")]),
    "S1/500C/a_500C_1_EIS_OCP.DTA": sweep([row(0, "1", "2", "3")]),
    "S1/500C/a_520C_3_EIS.DTA": sweep([row(0, "1", "2", "3")],
                                     header="\tPt\tFreq (Hz)\tZmod\tZphz"),
    "S1/1000 C/a_1000c_EIS.DTA": sweep([row(0, "1", "2", "3")], marker="XYZ ZCURVE"),
    "S1/misc/a_600C_1_EIS.DTA": sweep([], preamble=()),
    "S1/misc/b_600C_1_EIS.DTA": b"TAG\tEISPOT\nno table here\n",
    "S1/misc/c_600C_1_EIS.DTA": sweep([row(0, "1", "2", "3")], header="\tPt\tFreq\tZmod"),
    "S1/misc/d_600C_1_EIS.txt": sweep([row(0, "1", "2", "3")]),
    "S1/a_500C_1_EIS.DTA": sweep([row(0, "1", "2", "3")]),
    "S1/500C/old/a_500C_1_EIS.DTA": sweep([row(0, "1", "2", "3")]),
}


def made_up_frame(spark, root):
    rows = [(f"{root}/{p}", dt.datetime(2024, 1, 1), len(c), bytearray(c))
            for p, c in MADE_UP.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                       "length long, content binary")


def test_made_up_files_parse_like_plain_parser(spark):
    files = made_up_frame(spark, "/lab/in")
    samples = spark.createDataFrame([("S1",)], "sample_id string")
    points, report = instruments.parse_nested(files, samples)
    want_points, want_status = expected_nested(
        [(f"/lab/in/{p}", c) for p, c in MADE_UP.items()], {"S1"})
    assert_same_rows([tuple(r) for r in points.collect()], want_points,
                     instruments.NESTED_POINT_COLUMNS)
    assert_same_rows([tuple(r) for r in report.collect()], want_status,
                     instruments.STATUS_COLUMNS)
    by_path = {r["path"].split("/lab/in/")[1]: r["status"] for r in report.collect()}
    assert by_path["S1/500C/a_500C_1_OCP.DTA"] == "excluded_name"
    assert by_path["S1/500C/a_520C_3_EIS.DTA"] == "parsed"
    assert by_path["S1/misc/b_600C_1_EIS.DTA"] == "no_marker"
    assert by_path["S1/misc/c_600C_1_EIS.DTA"] == "missing_column"
    assert by_path["S1/misc/a_600C_1_EIS.DTA"] == "no_rows"
    assert by_path["S1/misc/d_600C_1_EIS.txt"] == "not_dta"
    two = [r for r in points.collect() if r["file_name"] == "a_500C_2_eis.dta"]
    assert [(r["point_idx"], r["freq_hz"], r["z_mod"], r["z_phz"]) for r in two] == \
        [(0, None, None, None), (1, 100.0, None, -1.5)]


def test_binary_folder_round_trip(spark, tmp_path):
    """Files written to disk and listed with the binary-file source parse the same."""
    for rel, content in MADE_UP.items():
        target = tmp_path / "root" / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    listed = I.scan_nested_folders(spark, str(tmp_path / "root"))
    names = sorted(r["path"].rsplit("/", 1)[1] for r in listed.select("path").collect())
    # Only .dta files exactly one folder below a sample folder are listed.
    assert "a_500C_1_EIS.DTA" in names and "d_600C_1_EIS.txt" not in names
    assert all("/old/" not in r["path"] for r in listed.select("path").collect())
    samples = spark.createDataFrame([("S1",)], "sample_id string")
    points, _ = instruments.parse_nested(listed, samples)
    expect, _ = instruments.parse_nested(made_up_frame(spark, "/x"), samples)
    got = sorted((r["file_name"], r["point_idx"], r["freq_hz"]) for r in points.collect())
    want = sorted((r["file_name"], r["point_idx"], r["freq_hz"]) for r in expect.collect()
                  if r["path"].count("/") == 4)
    assert got == want
    assert os.path.isdir(tmp_path / "root")


def test_one_bad_file_fails_its_whole_sample(spark):
    good, lacking = sweep([row(0, "100", "2", "-3"), row(1, "10", "4", "-5")]), b"TAG\tEISPOT\nno table here\n"
    files = {"S1/500C/a_1_EIS.DTA": good, "S1/500C/b_2_EIS.DTA": lacking, "S1/misc/a_3_EIS.DTA": sweep([row(0, "1", "2", "3")], header="\tPt\tFreq"),
             "S2/500C/a_1_EIS.DTA": good, "S2/500C/a_2_EIS.DTA": sweep([]), "S2/500C/bad_OCP.DTA": lacking, "S3/500C/a_1_EIS.txt": good, "S4/500C/a_1_EIS.DTA": good}
    df = spark.createDataFrame([(f"/in/{p}", bytearray(c)) for p, c in files.items()], "path string, content binary")
    made = instruments.load_samples_strictly(spark, df, spark.createDataFrame([("S1",), ("S2",), ("S3",)], "sample_id string"))
    assert sorted(map(tuple, made["samples"].collect())) == [
        ("S1", "failed", 3, 2, "/in/S1/500C/b_2_EIS.DTA", 0), ("S2", "loaded", 2, 0, None, 2)]
    assert {(r["sample_id"], r["file_name"]) for r in made["points"].collect()} == {("S2", "a_1_EIS.DTA")}
    assert sorted((r["path"], r["reason"]) for r in made["bad_files"].collect()) == [
        ("/in/S1/500C/b_2_EIS.DTA", "no_marker"), ("/in/S1/misc/a_3_EIS.DTA", "missing_column")]


def test_archive_gives_averages_csv_files_and_verdicts(spark, tmp_path):
    """Two trials of one arc, a sweep above the cap and one without a temperature; values are made up."""
    def arc(factor):
        rows = []
        for i in range(12):
            f = 10 ** (4.5 - i / 4)
            z = factor * (5 + 100 / (1 + 1j * f / 50))
            rows.append(row(i, repr(f), repr(abs(z)), repr(math.degrees(math.atan2(z.imag, z.real)))))
        return sweep(rows)

    files = {"S1/500C/a_1_EIS.DTA": arc(1.0), "S1/500C/a_2_EIS.DTA": arc(3.0), "S1/600C/a_1_EIS.DTA": sweep([row(0, "20000", "2", "-3")]),
             "S1/misc/a_1_EIS.DTA": sweep([row(0, "0", "2", "-3"), row(1, "10", "2", "-3")])}
    df = spark.createDataFrame([(f"/in/{p}", bytearray(c)) for p, c in files.items()], "path string, content binary")
    made = instruments.validate_archive(spark, df, spark.createDataFrame([("S1",)], "sample_id string"))
    got = {r["temp_c"]: r for r in made["verdicts"].collect()}
    assert {t: (r["n_files"], r["n_kept"], r["error"]) for t, r in got.items()} == {
        500: (2, 10, None), 600: (1, 0, "no_points"), None: (1, 2, "too_few_points")}
    freq = np.array([10 ** (4.5 - i / 4) for i in range(2, 12)])
    want = KK.test_spectrum(freq, 2 * (5 + 100 / (1 + 1j * freq / 50)), "fixed", KK.FIXED_ORDER)
    assert math.isclose(got[500]["kk_score"], want["kk_score"], abs_tol=1e-9) and got[500]["verdict"] in ("PASS", "MARGINAL", "FAIL")
    folder = os.path.join(made["csv"], "sample_id=S1", "temp_c=500")
    exported = [open(os.path.join(folder, f)).read().splitlines() for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(exported) == 1 and exported[0][0] == "Frequency (Hz),Z' (Ohm),Z'' (Ohm)" and len(exported[0]) == 11
    first = [float(v) for v in exported[0][1].split(",")]
    z = 2 * (5 + 100 / (1 + 1j * freq[0] / 50))
    assert np.allclose(first, [freq[0], z.real, z.imag])


def test_text_of_files_stays_out_of_shuffles(spark):
    parsed = I.parse_files(made_up_frame(spark, "/lab"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and not {"content", "data_lines", "_lines"} & set(parsed.columns)


def test_open_circuit_drift_and_its_sweep(spark):
    """Made-up runs: a line of 2 mV/s with bad lines between, one time only, no section, and a name with two marks."""
    head = "NOTES\tCURVE\r\nCURVE\tTABLE\r\n\tPt\tT x\tVf\r\n\t#\ts\tV\r\n"
    drift = head + "".join(f"\t{i}\t {i}.0E0\t{0.5 + 0.002 * i!r}\r\n" for i in range(5)) + "\t9\tnan\t1\r\n\t9\t7\r\n\r\n"
    files = {"/a/x_1_OCP.DTA": drift, "/a/X_1_eis.dta": "", "/a/x_1_EIS.DTA": "", "/b/x_1_EIS.DTA": "",
             "/a/OCP_ocp_2_ocp.dta": head + "\t0\t1\t3\n\t1\t1\t5", "/a/OCP_OCP_2_EIS.dta": "", "/b/c_OCP.Dta": "ZCURVE\n",
             "/b/c_OCP.txt": drift}
    df = spark.createDataFrame([(p, bytearray(c, "latin-1")) for p, c in files.items()], "path string, content binary")
    got = {r["path"]: r for r in I.open_circuit_runs(df).collect()}
    assert {p: (r["n_points"], r["sweep_path"]) for p, r in got.items()} == {
        "/a/x_1_OCP.DTA": (5, "/a/X_1_eis.dta"), "/a/OCP_ocp_2_ocp.dta": (2, "/a/OCP_OCP_2_EIS.dta"),
        "/a/OCP_OCP_2_EIS.dta": (0, None), "/b/c_OCP.Dta": (0, None)}
    line, still = got["/a/x_1_OCP.DTA"], got["/a/OCP_ocp_2_ocp.dta"]
    assert math.isclose(line["drift_mv_s"], 2, rel_tol=1e-9) and math.isclose(line["mean_v"], 0.504)
    assert still["drift_mv_s"] is None and still["mean_v"] == 4 and got["/b/c_OCP.Dta"]["mean_v"] is None
