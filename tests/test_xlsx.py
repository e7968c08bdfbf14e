"""Workbooks written as real .xlsx archives read back into cells and blocks."""

from __future__ import annotations

import zipfile

from ohmflow.plans.workbooks import load_workbook_archive
from ohmflow.sources import workbooks as W
from ohmflow.sources.xlsx import column_index, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def letters(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheet, grid):
    """A minimal workbook: strings go to shared strings, numbers stay inline values."""
    shared, rows = [], []
    for r, row in enumerate(grid):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{letters(c)}{r + 1}"
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        rows.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' +
                   "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]
    assert all(column_index(letters(i)) == i for i in range(200))


def test_averages_sheet_round_trip(spark, tmp_path):
    header = ["Temp_500C", "Freq", "Zmod_Avg", "Zmod_Min", "Zmod_Max", "Zphz_Avg", "Zphz_Min",
              "Zphz_Max", "Temp_520C", "Freq", "Zmod_Avg", "Zmod_Min", "Zmod_Max", "Zphz_Avg",
              "Zphz_Min", "Zphz_Max", "Temp_540C", "Freq"]
    grid = [header,
            ["500", 1000.0, 10.0, 9.0, 11.0, -45.0, -46.0, -44.0, "520C", 1000.0, 8.0, 7.0, 9.0,
             -40.0, -41.0, -39.0, None, 5.0],
            [None, 100.0, 20.0, 19.0, 21.0, -60.0, -61.0, -59.0, None, 100.0, 16.0, 15.0, 17.0,
             "#N/A", -56.0, -54.0]]
    folder = tmp_path / "books" / "S1"
    folder.mkdir(parents=True)
    write_xlsx(folder / "w_Averages.xlsx", "Averages", grid)
    cells = scan_workbooks(spark, str(tmp_path / "books"))
    got = {(r["row_idx"], r["col_idx"]): r["value"] for r in cells.collect()}
    assert got[(0, 0)] == "Temp_500C" and got[(1, 1)] == "1000.0" and (2, 0) not in got
    rows = W.workbook_summary_rows(cells).orderBy("block_idx", "row_idx").collect()
    # The third block lacks most header cells and is dropped.
    assert [(r["block_idx"], r["row_idx"], r["temp_c"], r["freq_hz"]) for r in rows] == \
        [(0, 1, 500, 1000.0), (0, 2, 500, 100.0), (1, 1, 520, 1000.0), (1, 2, 520, 100.0)]
    assert rows[3]["z_phz_avg"] is None and rows[3]["sample_id"] == "S1"
    long = W.unpivot_workbooks(cells).orderBy("block_idx", "row_idx").collect()
    assert [r["temp_c"] for r in long] == [500, 500, 520, 520]


def test_a_damaged_workbook_costs_only_itself(spark, tmp_path):
    """One whole file, one made-up damaged copy of it, and one without data."""
    grid = [["Temp_500C_T1", "Pt", "Freq", "Zmod", "Zphz"], ["500", 100.0, 20.0, "", -60.0], [None, 10.0, 30.0, 1.0, -50.0]]
    write_xlsx(tmp_path / "a.xlsx", "Data", grid)
    whole = (tmp_path / "a.xlsx").read_bytes()
    (tmp_path / "cut.xlsx").write_bytes(whole[:len(whole) // 2])
    write_xlsx(tmp_path / "empty.xlsx", "Data", [])
    files = spark.read.format("binaryFile").load(str(tmp_path / "*.xlsx"))
    got = {r["path"].rsplit("/", 1)[1]: tuple(r)[1:] for r in load_workbook_archive(files).collect()}
    assert got == {"a.xlsx": ("loaded", 14, 1, 2, 10.0, 100.0), "cut.xlsx": ("unreadable", 0, 0, 0, None, None),
                   "empty.xlsx": ("loaded", 0, 0, 0, None, None)}
    assert scan_workbooks(spark, str(tmp_path)).filter("value = ''").count() == 1
