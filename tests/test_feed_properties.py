"""Random CSV files written by Python's csv module parse back field for field
(all file content here is generated for the test)."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.sources.feed import parse_csv_lines

COLUMNS = {"a": "string", "b": "string", "n": "long"}
NULLS = {"", "NA", "N/A", "NULL", "None", "nan"}
TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\tx')), max_size=8) | st.sampled_from(sorted(NULLS))
ROWS = st.lists(st.tuples(TEXT, TEXT, st.integers(-50, 50) | st.none()), min_size=1, max_size=8)


def _file(rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["n", "a", "b"])
    for a, b, n in rows:
        w.writerow(["" if n is None else n, a, b])
    return buf.getvalue().rstrip("\n").split("\n")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(ROWS, min_size=1, max_size=3))
def test_generated_files_parse_back(spark, files):
    lines, expected = [], []
    for i, rows in enumerate(files):
        name = f"f{i}.csv"
        physical = _file(rows)
        lines += [(name, j + 1, text) for j, text in enumerate(physical)]
        for a, b, n in rows:
            # csv.writer leaves text without special characters unquoted, so
            # a bare null token or an empty field reads as null
            expected.append((name, None if a in NULLS else a, None if b in NULLS else b, n))
    df = spark.createDataFrame(lines[::-1], "file_name string, line_no bigint, line string")
    good, bad = parse_csv_lines(df, COLUMNS)
    assert bad.count() == 0
    got = sorted(((r.file_name, r.a, r.b, r.n) for r in good.collect()), key=str)
    assert got == sorted(expected, key=str)
