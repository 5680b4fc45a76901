"""File sources: extracts, daily transaction files, workbooks and the landing listing.

All rows, names, passports and files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest

HOLDERS = [
    ("0000000001", "NA", "Иван", None, dt.date(1980, 1, 2), "0001 000001", None, "+7 900 000-00-01", None, None),
    ("0000000002", "Петрова ", "Анна", "Ильинична", None, "00010002", dt.date(2021, 3, 1), None, None, None),
    ("0000000003", "Сидоров-Очень-Длинная-Фамилия", "Олӗг", "Ильич", None, None, None, "a,b \"q\"", None, None),
]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="cardwatch-src-")


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _workbook(cells: list[str], shared: list[str], date1904: bool = False) -> bytes:
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId3" Type="x" Target="worksheets/data.xml"/></Relationships>')
    wb = (f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          f'<workbookPr date1904="{int(date1904)}"/><sheets><sheet name="S" sheetId="1" r:id="rId3"/></sheets></workbook>')
    sst = f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>"
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(cells) + "</sheetData></worksheet>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/data.xml", sheet)
    return buf.getvalue()


def _listing(spark, names_lengths):
    t = dt.datetime(2021, 3, 2)
    return spark.createDataFrame([(f"file:/landing/{n}", ln, t) for n, ln in names_lengths],
                                 "path string, length bigint, modification_time timestamp_ntz")


def test_jdbc_slices_cover_every_key_once():
    from cardwatch.sources.jdbc import digit_predicates

    preds = digit_predicates("client_id")
    assert len(preds) == 11
    assert preds[0] == "SUBSTR(TRIM(client_id), LENGTH(TRIM(client_id)), 1) = '0'"
    assert "IS NULL" in preds[-1] and "NOT IN" in preds[-1]
