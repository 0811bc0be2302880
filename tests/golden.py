"""A small incident stream in five files, built for the tests.

Window length D = 2, threshold P = 40, one-hour watermark. File 1 holds an
out-of-order row for a still-open day, file 2 a batch between an emission
and a late row, file 3 a row late for its day but on time for one sliding
window, and file 4 a far-future sentinel that closes the earlier windows.
"""

from __future__ import annotations

HEADER = "id,date,code,arrest,domestic,district"

FILES = [
    [HEADER,
     "1,2020-01-30T10:00:00Z,0110,True,False,1,ignored",
     "2,2020-01-30T11:00:00Z,0486,False,True,1",
     "3,2020-01-31T00:00:00Z,0110,True,True,1",
     "4,2020-01-31T23:59:59Z,031A,true,False,2",
     "not a record"],
    [HEADER,
     "5,2020-02-01T00:30:00Z,9999,False,False,2",
     "6,2020-01-31T12:00:00Z,141A,True,False,2"],
    [HEADER,
     "7,2020-02-01T00:45:00Z,0915,False,False,2"],
    [HEADER,
     "8,2020-01-30T09:00:00Z,0110,True,False,1"],
    [HEADER,
     "9,2020-03-01T00:00:00Z,0486,False,False,9"],
]

CODE_LINES = [
    "IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE",
    "110,ALPHA,PLAIN,I",
    "141,ALPHA,SAME DIGITS AS 141A,N",
    "486,BETA,PLAIN,N",
    "031A,GAMMA,LETTER SUFFIX,I",
    "141A,DELTA,LETTER SUFFIX,N",
    "500E,DELTA ,TRAILING BLANKS ,N",
    '915,EPSILON,"QUOTED, COMMA",I',
]

# Daily rows the stream emits: (day, district, category, total, domestic, arrested, fbi).
STREAM_DAILY = {
    ("2020-01-30", "1", "0110", 1, 0, 1, 1),
    ("2020-01-30", "1", "0486", 1, 1, 0, 0),
    ("2020-01-31", "1", "0110", 1, 1, 1, 1),
    ("2020-01-31", "2", "031A", 1, 0, 0, 1),
    ("2020-01-31", "2", "141A", 1, 0, 1, 0),
    ("2020-02-01", "2", "0915", 1, 0, 0, 1),
    ("2020-02-01", "2", "9999", 1, 0, 0, 0),
}

# Sliding windows (D = 2) the stream emits: (day_start, day_end, district, total, fbi).
STREAM_SLIDING = {
    ("2020-01-29", "2020-01-31", "1", 2, 1),
    ("2020-01-30", "2020-02-01", "1", 4, 3),
    ("2020-01-30", "2020-02-01", "2", 2, 1),
    ("2020-01-31", "2020-02-02", "1", 1, 1),
    ("2020-01-31", "2020-02-02", "2", 4, 2),
    ("2020-02-01", "2020-02-03", "2", 2, 1),
}


def code_lines(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(CODE_LINES)], "line_no long, value string")


def export_lines(spark):
    rows = [(f"exports/unit-000/report-{f:05d}.csv", n + 1, line)
            for f, lines in enumerate(FILES) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, value string")
