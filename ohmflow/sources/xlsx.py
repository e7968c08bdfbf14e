"""Legacy ``.xlsx`` workbooks into cell rows, on executors.

A workbook is a zip of XML parts. Spark's binary-file source lists the
files; ``mapInPandas`` opens each one on an executor and emits one row per
cell with a value: ``path, sheet, row_idx (0 = first row), col_idx, value``, the
same layout as the stored ``workbook_cells`` table, so every workbook job
runs on freshly read archives too. Shared strings, inline strings, formula
results and sparse rows are handled; numbers keep the text stored in the file.
A damaged workbook gives the reason instead of cells and stops no other.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = ["path", "sheet", "row_idx", "col_idx", "value"]
CELL_SCHEMA = "path string, sheet string, row_idx int, col_idx int, value string"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based column number of spreadsheet column letters (A = 0, Z = 25, AA = 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def workbook_cells(path: str, content: bytes):
    """Yield (path, sheet, row_idx, col_idx, value) for every cell with a value, empty text included."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", NS):
            target = targets.get(sheet.get(f"{{{NS['r']}}}id"), "")
            part = target.lstrip("/") if target.startswith("/") else "xl/" + target
            if part not in names:
                continue
            data = ET.fromstring(z.read(part))
            for row in data.iter(f"{{{NS['m']}}}row"):
                row_no = int(row.get("r")) if row.get("r") else None
                for pos, c in enumerate(row.findall("m:c", NS)):
                    ref = _REF.match(c.get("r") or "")
                    r_idx = int(ref.group(2)) - 1 if ref else (row_no or 1) - 1
                    c_idx = column_index(ref.group(1)) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text(c)
                    else:
                        v = c.find("m:v", NS)
                        value = None if v is None else v.text
                        if value is None and v is not None and kind == "str":
                            value = ""
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    if value is None:
                        continue
                    yield path, sheet.get("name"), r_idx, c_idx, value


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Cell rows of every workbook in a binary-file listing, and one row per file.

    The file's own row has no sheet. Its ``problem`` is NULL, or says why the
    workbook can't be read; such a file has no cell rows. A task holds the cells
    of one workbook at a time.
    """
    columns = [*CELL_COLUMNS, "problem"]

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows, problem = [(*cell, None) for cell in workbook_cells(path, bytes(content))], None
                except Exception as error:  # whatever is wrong with one file, the others load
                    rows, problem = [], f"{type(error).__name__}: {error}"
                rows.append((path, None, None, None, None, problem))
                yield pd.DataFrame(rows, columns=columns).astype({"row_idx": "Int32", "col_idx": "Int32"})

    return files.select("path", "content").mapInPandas(parse, f"{CELL_SCHEMA}, problem string")


def cells_from_files(files: DataFrame) -> DataFrame:
    """Cell rows of every readable workbook in a binary-file listing (``path``, ``content``)."""
    return parse_workbooks(files).filter("sheet is not null").select(*CELL_COLUMNS)


def scan_workbooks(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """Cell rows of all workbooks under ``root`` (searched recursively)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root))
    return cells_from_files(files)


__all__ = ["CELL_COLUMNS", "CELL_SCHEMA", "column_index", "workbook_cells", "parse_workbooks",
           "cells_from_files", "scan_workbooks"]
