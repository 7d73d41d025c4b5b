import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql.types import LongType
from basketry.sources.retail_csv import read_retail_csv
from lines import day


SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>quantity</t></is></c>
<c r="D1" t="inlineStr"><is><t>invoice_date</t></is></c><c r="E1" t="inlineStr"><is><t>price</t></is></c>
<c r="F1" t="inlineStr"><is><t>customer_id</t></is></c><c r="G1" t="inlineStr"><is><t>description</t></is></c>
<c r="H1" t="inlineStr"><is><t>country</t></is></c></row>
{rows}
</sheetData></worksheet>"""


def _workbook(path, sheets):
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                    + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml" Type="ws"/>'
                              for i in range(1, len(names) + 1)) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml",
                    '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                    '<si><t>invoice</t></si><si><t>stock_code</t></si><si><t xml:space="preserve">Mug </t></si></sst>')
        for i, n in enumerate(names, 1):
            zf.writestr(f"xl/worksheets/s{i}.xml", SHEET.format(rows=sheets[n]))


def _headed(path, *sheets):
    """A made-up workbook; each sheet has these headers and one row of the numbers 0, 1, 2 and so on."""
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>'
    _workbook(path, {f"S{i}": "" for i in range(len(sheets))})
    with zipfile.ZipFile(path) as old:
        parts = {n: old.read(n) for n in old.namelist()}
    for i, headers in enumerate(sheets, 1):
        rows = f"<row>{''.join(map(cell, headers))}</row><row>{''.join(f'<c><v>{n}</v></c>' for n in range(len(headers)))}</row>"
        parts[f"xl/worksheets/s{i}.xml"] = (
            f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>'
        ).encode()
    with zipfile.ZipFile(path, "w") as new:
        for n, data in parts.items():
            new.writestr(n, data)


def test_retail_csv_reads_line_breaks_dates_and_missing_words(spark, scratch):
    schema = spark.createDataFrame([], "code string, n long, t timestamp_ntz, price double").schema

    def read(text, **options):
        folder = os.path.join(scratch, str(len(os.listdir(scratch))))
        os.makedirs(folder)
        with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        return [tuple(r) for r in read_retail_csv(spark, folder, "M/d/yyyy H:mm", ["NA"], schema).collect()]

    # Made-up lines with quotes, a backslash, outer spaces and near misses of the missing-value word.
    text = 'code,n,t,price\n"a ""b""\n\\, ",6,12/1/2009 7:45,2.5\n NA,NA,NA,""\n"NA",-1,1/31/2010 23:05,1e3\nna,,,\n'
    assert read(text) == [
        ('a "b"\n\\, ', 6, dt.datetime(2009, 12, 1, 7, 45), 2.5), (" NA", None, None, None),
        (None, -1, dt.datetime(2010, 1, 31, 23, 5), 1000.0), ("na", None, None, None),
    ]
    for bad in ("code,n,t,price\na,2.5,,\n", "code,n,t,price\na,1,2009-12-01,\n", "code,n,t,price\na,1,,cheap\n",
                "code,n,t\na,1,\n", "code,n,t,cost\na,1,,1\n", "code,n,t,price,more\na,1,,1,1\n"):
        with pytest.raises(Exception):
            read(bad)
