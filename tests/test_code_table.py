"""The offence-code CSV scan, its keys and its quality checks."""

from __future__ import annotations

from blotter.operators.codes import code_dimension, code_table_quality
from blotter.sources.code_table import read_code_csv, scan_code_lines

# A small code file with the awkward shapes: unpadded, lettered, shared digits,
# trailing blanks, quoted commas, a doubled quote, a repeated key, a bad class.
CODE_LINES = [
    "CODE,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE",
    "110,ALPHA,PLAIN,I",
    "141,ALPHA,SAME DIGITS AS 141A,N",
    "486,BETA,PLAIN,N",
    "031A,GAMMA,LETTER SUFFIX,I",
    "141A,DELTA,LETTER SUFFIX,N",
    "500E,DELTA ,TRAILING BLANKS ,N",
    '915,EPSILON,"QUOTED, COMMA",I',
    '916,"SAID ""HI""",PLAIN,X',
    "0486,BETA AGAIN,PLAIN,N",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(CODE_LINES)], "line_no long, value string")


def test_scan_keeps_text_exactly(spark):
    rows = {r["code"]: r for r in scan_code_lines(_lines(spark)).collect()}
    assert len(rows) == 9
    assert rows["500E"]["primary_description"] == "DELTA "
    assert rows["500E"]["secondary_description"] == "TRAILING BLANKS "
    assert rows["915"]["secondary_description"] == "QUOTED, COMMA"
    assert rows["916"]["primary_description"] == 'SAID "HI"'
    assert rows["916"]["index_code"] == "X"


def test_scan_matches_csv_reader(spark, scratch_dir):
    path = f"{scratch_dir}/codes.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(CODE_LINES) + "\n")
    from_file = sorted(tuple(r) for r in read_code_csv(spark, path).collect())
    from_lines = sorted(tuple(r) for r in scan_code_lines(_lines(spark)).collect())
    assert from_file == from_lines


def test_dimension_keys(spark):
    scan = scan_code_lines(_lines(spark))
    default = sorted(r["code"] for r in code_dimension(scan).collect())
    assert default == ["0110", "0141", "031A", "0486", "0486", "0915", "0916", "141A", "500E"]
    compat = [r["code"] for r in code_dimension(scan, compat=True).collect()]
    assert sorted(c for c in compat if c) == ["110", "141", "486", "486", "915", "916"]
    assert compat.count(None) == 3


def test_quality_issues(spark):
    issues = {(r["code"], tuple(r["issues"])) for r in code_table_quality(scan_code_lines(_lines(spark))).collect()}
    assert issues == {
        ("031A", ("lettered",)),
        ("141A", ("lettered",)),
        ("500E", ("blanks", "lettered")),
        ("916", ("bad_index_code",)),
        ("486", ("duplicate_key",)),
        ("0486", ("duplicate_key",)),
    }
