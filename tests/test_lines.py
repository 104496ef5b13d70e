import csv
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from ridgeway.sources import csv_lines
from ridgeway.sources.csv_lines import (
    strip_header_copies,
)

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def _number(field):
    t = field.strip(" \t") if field is not None else ""
    return float(t) if DECIMAL.match(t) else None


def _real_time(field):
    if not TIME.match(field or ""):
        return None
    try:
        return datetime.strptime(field, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _card_expected(table):
    headers = {r["source_file"]: _strip_cr(r["line"]) for r in table if r["line_no"] == 0}
    valid, bad, head = {}, set(), set()
    for r in table:
        key = (r["source_file"], r["line_no"])
        text = _strip_cr(r["line"])
        if text == headers.get(r["source_file"]):
            head.add(key)
            continue
        fields = next(csv.reader([text]))
        values = [_number(f) for f in fields[1:]] if len(fields) == 31 else None
        if values is None or any(v is None for v in values) or values[-1] not in (0.0, 1.0):
            bad.add(key)
        else:
            valid[key] = (values[-1], values[:-1])
    return valid, bad, head


def test_header_copies_are_removed_with_and_without_cr(spark):
    # made-up export lines for the test
    rows = [
        ("f.csv", 0, "t,a,y\r"),
        ("f.csv", 1, '0,1.5,"1"'),
        ("f.csv", 2, "t,a,y"),
        ("f.csv", 3, '1,2.5,"0"'),
        ("g.csv", 0, "T,A,Y"),
        ("g.csv", 1, "t,a,y"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    kept = sorted((r["source_file"], r["line_no"]) for r in strip_header_copies(df).collect())
    assert kept == [("f.csv", 1), ("f.csv", 3), ("g.csv", 1)]


def test_one_trailing_carriage_return_goes(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c\rd",)], "line string")
    cut = lines.select(csv_lines.without_trailing_cr(F.col("line")).alias("line"))
    assert [r.line for r in cut.collect()] == ["a\r", "b", "c\rd"]
