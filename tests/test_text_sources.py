"""CSV records from lines, code lists and file sources against brute force."""

import csv
import io
import os
import tempfile

from starloom.operators.codebook import code_labels
from starloom.operators.csvlines import parse_csv_lines
from starloom.sources.sinks import sink_partitioned
from pyspark.sql import types as T

from rows import as_bag

SCHEMA3 = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")])

# Made-up CSV text with the awkward cases: quoted commas, doubled quotes,
# a line break inside quotes, empty quoted and unquoted fields, blanks,
# non-ASCII text and a field that spans three lines.
CSV_FILES = {
    "x/one.csv": 'a,b,c\n1,"Oslo, NO",z\n2,"say ""hi""",\n3,"two\nlines",""\n4, padded ,Ålesund\n',
    "y/z/two.csv": 'a,b,c\n5,"three\nline\nfield",q\n6,,\n',
}


def _lines(spark):
    rows = []
    for path, text in CSV_FILES.items():
        for i, line in enumerate(text.rstrip("\n").split("\n")):
            rows.append((path, i, line))
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def _expected():
    out = []
    for path, text in CSV_FILES.items():
        records = list(csv.reader(io.StringIO(text)))[1:]
        out += [(path, *[v if v != "" else None for v in rec]) for rec in records]
    return out


def test_csv_lines_match_python_csv(spark):
    got = parse_csv_lines(_lines(spark), SCHEMA3).select("file_path", "a", "b", "c").collect()
    assert as_bag(got) == as_bag(_expected())


def test_csv_record_start_lines(spark):
    got = parse_csv_lines(_lines(spark), SCHEMA3)
    assert sorted((r.file_path, r.line_no) for r in got.collect()) == [
        ("x/one.csv", 1), ("x/one.csv", 2), ("x/one.csv", 3), ("x/one.csv", 5),
        ("y/z/two.csv", 1), ("y/z/two.csv", 4)]


# Made-up code-list text with the quirks of the real file: CRLF endings,
# tabs, quoted and bare codes, a padded code, a leading zero, '' inside a
# label, = and ; inside a label, a repeated code, a terminator on its own
# line, comments holding quotes and semicolons, and pairs inside a comment.
CODE_TEXT = [
    "libname x 'y' ;\r",
    "/* Countries; don't use the 'old' ones */\r",
    "  VALUE i94cntyl\r",
    "   100  =  'ALPHA'\r",
    "   015 = 'ZERO LEAD'\r",
    "   110 = 'O''BRIEN'\r",
    "   115 = 'A = B; C'\r",
    "   100 = 'ALPHA (NEW)'\r",
    "   999 = 'INVALID: X' ;\r",
    "/* modes, listed\r",
    "   1 = 'Not a pair'\r",
    "*/\r",
    "  value $i94prtl\r",
    "\t'AB1'\t=\t'TOWN, ST     '\r",
    "\t' XY ' =  'PADDED CODE'\r",
    ";\r",
    "value i94model\r",
    "\t9 = 'Unreported' ;\r",
    "run;\r",
]


def test_code_labels_quirks(spark):
    lines = spark.createDataFrame(list(enumerate(CODE_TEXT)), "line_no long, line string")
    got = {(r.format, r.code): r.label for r in code_labels(lines).collect()}
    assert got == {
        ("i94cntyl", "100"): "ALPHA (NEW)", ("i94cntyl", "015"): "ZERO LEAD", ("i94cntyl", "110"): "O'BRIEN",
        ("i94cntyl", "115"): "A = B; C", ("i94cntyl", "999"): "INVALID: X",
        ("$i94prtl", "AB1"): "TOWN, ST", ("$i94prtl", "XY"): "PADDED CODE", ("i94model", "9"): "Unreported",
    }


def test_code_labels_many_documents(spark):
    rows = [(d, i, line) for d in ("one", "two") for i, line in enumerate(CODE_TEXT)]
    lines = spark.createDataFrame(rows, "doc string, line_no long, line string")
    assert code_labels(lines, doc_cols=["doc"]).count() == 16


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    sink_partitioned(spark.range(64).selectExpr("id", "id % 32 AS part"), f"{tmp_path}/t", ["part"], many_folders=True)
    files = [x.name for x in (tmp_path / "t").rglob("*.parquet")]
    assert len(files) == 32 and len({x[:10] for x in files}) > 1
    assert spark.read.parquet(f"{tmp_path}/t").count() == 64
