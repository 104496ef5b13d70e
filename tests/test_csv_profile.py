import csv
import re
from collections import Counter, defaultdict
from datetime import datetime
from ridgeway.sources.csv_profile import KINDS, column_profile


def kind(value):
    value = value.strip(" ")
    if value == "":
        return "empties"
    if re.fullmatch(r"[+-]?[0-9]+", value):
        return "integers"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        return "decimals"
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value):
        try:
            datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            return "timestamps"
        except ValueError:
            pass
    return "texts"


def slow_profile(rows):
    """Read every file with the csv module and judge its columns one by one."""
    files = defaultdict(dict)
    for source, number, line in rows:
        # The csv module would drop a further carriage return, which is part of the last field.
        files[source][number] = line.removesuffix("\r").replace("\r", "\x01")
    out = []
    for source, lines in files.items():
        if 0 not in lines:
            continue
        header = next(csv.reader([lines[0]]))
        data = [next(csv.reader([line]), [""]) for line in lines.values() if line != lines[0]]
        fitting = [d for d in data if len(d) == len(header)]
        for i, name in enumerate(header):
            n = Counter(kind(d[i]) for d in fitting)
            values = {k for k in KINDS[1:] if n[k]}
            choices = {"integer": {"integers"}, "double": {"integers", "decimals"}, "timestamp": {"timestamps"}}
            chosen = next((t for t, allowed in choices.items() if values and values <= allowed), "string")
            out.append((source, i + 1, name, chosen, len(fitting), len(data) - len(fitting), *(n[k] for k in KINDS)))
    return sorted(out)


def test_odd_files(spark):
    rows = [
        ("a.csv", 0, '"id","when, where",n,"say ""hi"""\r'),
        ("a.csv", 1, "1,2020-02-29 00:00:00, 7 ,"),
        ("a.csv", 2, '"2",2020-02-28 23:59:59,1e3,""'),
        ("a.csv", 3, '"id","when, where",n,"say ""hi"""'),
        ("a.csv", 4, "3,,,"),
        ("a.csv", 5, "too,few"),
        ("a.csv", 6, ""),
        ("a.csv", 7, ",,,\r"),
        ("b.csv", 0, "x"),
        ("c.csv", 1, "no,header"),
        ("d.csv", 0, "x,y"),
        ("d.csv", 1, "2021-02-30 00:00:00,NaN"),
        ("d.csv", 2, "2021-02-03T00:00:00,5\r\r"),
        ("d.csv", 3, '"' + 'long ""' * 3000 + '",5'),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    assert sorted(map(tuple, column_profile(lines).collect())) == slow_profile(rows)
