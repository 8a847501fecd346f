"""The feed parser against Python's csv module on the whole feed tables."""

import csv
import io
import math
import os
import re
from datetime import date

import pandas as pd
import pytest

from tests.compare import data_dir
from touchline.operators import windows
from touchline.sources.feed import GAME_FEED_COLUMNS, parse_csv_lines

NULLS = {"", "NA", "N/A", "NULL", "None", "nan"}
ISO = re.compile(r"^\s*(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\s*$")


def _int(v):
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if math.isnan(f) or math.isinf(f):
        return None
    return int(f)


def _date(v):
    m = ISO.match(v or "")
    if not m:
        return None
    try:
        return date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _expected(lines: pd.DataFrame):
    out = []
    for name, part in lines.drop_duplicates(["file_name", "line_no"]).groupby("file_name"):
        part = part.sort_values("line_no")
        numbers = list(part.line_no)
        text = "\n".join(part.line)
        # map each record back to the line it starts on
        starts, pos = [], 0
        offsets = []
        for line in part.line:
            offsets.append(pos)
            pos += len(line) + 1
        reader = csv.reader(io.StringIO(text, newline=""))
        header = None
        while True:
            at = reader.line_num
            try:
                rec = next(reader)
            except StopIteration:
                break
            if not rec:
                continue
            if header is None:
                header = [h.strip() for h in rec]
                continue
            starts.append(at)
            if len(rec) != len(GAME_FEED_COLUMNS):
                continue
            row = dict(zip(header, rec))
            typed = {"file_name": name, "first_line": numbers[at]}
            for col, kind in GAME_FEED_COLUMNS.items():
                v = row.get(col)
                v = None if v in NULLS else v
                typed[col] = _int(v) if kind == "long" else _date(v) if kind == "date" else v
            out.append(typed)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_parse_matches_csv_module(spark, scale):
    path = os.path.join(data_dir(scale), "game_feed_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no feed table")
    lines = spark.read.parquet(path)
    pdf = lines.toPandas()
    # a quoted null token would need quoting information the csv module drops
    assert not pdf.line.str.contains('"(?:NA|N/A|NULL|None|nan)"', regex=True).any()
    good, _ = parse_csv_lines(lines)
    got = sorted((r.asDict() for r in good.collect()), key=lambda r: (r["file_name"], r["first_line"]))
    want = sorted(_expected(pdf), key=lambda r: (r["file_name"], r["first_line"]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_large_files_scanned_in_ranges_give_the_same_records(spark, monkeypatch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "game_feed_lines.parquet"))
    plain_good, plain_bad = parse_csv_lines(lines)
    monkeypatch.setattr(windows, "RANGE_LENGTH", 7)
    split_good, split_bad = parse_csv_lines(lines)
    for a, b in [(plain_good, split_good), (plain_bad, split_bad)]:
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
