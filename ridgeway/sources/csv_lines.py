"""Raw CSV text held as a table of lines: ``(source_file, line_no, line)``.

Each file's header is its line 0.  Export tools sometimes paste the header again
inside a file; such copies are recognised by comparing a line with its own file's
line 0, ignoring one trailing carriage return on both.

Records are split with a quote-aware CSV parser running in the JVM
(``from_csv``), then each field is checked against the layout.  A line that fails
a check is not an error: it goes to quarantine with the reason, so that one
damaged line never stops a job and no line is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.calendar import calendar_columns
from ridgeway.functions.geo import haversine_km
from ridgeway.session import join_small

LINE_KEYS = ["source_file", "line_no"]

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NA, NaN, empty text and inner spaces do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Timestamps are written as yyyy-MM-dd HH:mm:ss, nothing else.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_CORRUPT = "_extra"


def without_trailing_cr(c: Column) -> Column:
    """The text less one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's line 0: ``(source_file, line)``."""
    return lines.filter(F.col("line_no") == 0).select("source_file", "line")


def mark_header_copies(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``: the line equals its file's line 0 (line 0 itself included).

    ``headers`` holds ``(source_file, line)`` of each file's line 0; by default it
    is taken from ``lines`` itself.  The lookup side holds one row per file.  The
    join key is the file name *and* the line text, so data lines of one very
    large file spread over many tasks instead of meeting on one file key.
    """
    headers = (headers if headers is not None else file_headers(lines)).select(
        F.col("source_file").alias("_h_file"),
        without_trailing_cr(F.col("line")).alias("_h_text"),
        F.lit(True).alias("_h_match"),
    )
    keyed = lines.withColumn("_text", without_trailing_cr(F.col("line")))
    cond = (keyed["source_file"] == headers["_h_file"]) & (keyed["_text"] == headers["_h_text"])
    joined = join_small(keyed, headers, cond, "left")
    return joined.withColumn("is_header", F.coalesce(F.col("_h_match"), F.lit(False))).drop(
        "_h_file", "_h_text", "_h_match", "_text"
    )


def strip_header_copies(lines: DataFrame) -> DataFrame:
    """Every line that is not a header copy, text unchanged."""
    return mark_header_copies(lines).filter(~F.col("is_header")).select(*LINE_KEYS, "line")


def split_fields(line: Column, n_fields: int) -> Column:
    """Quote-aware split of a line into a struct ``f1 .. fn`` plus ``_extra``.

    ``_extra`` holds the line when its field count differs from ``n_fields``; empty
    fields come back as null.
    """
    schema = ", ".join(f"f{i} string" for i in range(1, n_fields + 1)) + f", {_CORRUPT} string"
    return F.from_csv(
        without_trailing_cr(line),
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "quote": '"'},
    )


def decimal_value(field: Column) -> Column:
    """The field as a double when it is a decimal number, spaces around allowed; else null."""
    t = F.trim(field)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def integer_value(field: Column) -> Column:
    """The field as an int when it is an integer that fits, spaces around allowed; else null."""
    t = F.trim(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def timestamp_value(field: Column) -> Column:
    """The field as a ``timestamp_ntz`` when it is a real yyyy-MM-dd HH:mm:ss time; else null."""
    return F.when(field.rlike(TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failed check, or null when all pass."""
    out = None
    for ok, message in checks:
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)) if out is None else out.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(message)
        )
    return out


def _field_count_check(parsed: Column, n_fields: int) -> tuple[Column, str]:
    return (parsed.isNotNull() & parsed[_CORRUPT].isNull(), f"field count is not {n_fields}")


def labeled_line_records(
    lines: DataFrame, n_fields: int, headers: DataFrame | None = None, first_feature: int = 2
) -> DataFrame:
    """Lines of a labelled numeric export checked as records.

    Layout: ``n_fields`` fields; the last is the 0/1 label, and those from ``first_feature`` up
    to it are features.  Earlier ones are not read.  Valid when features and label are
    decimal numbers and the label is 0 or 1.  Returns every line that is not a header copy with
    ``source_file, line_no, line, reason`` (null when valid), ``label`` and
    ``features`` (as doubles, in file order).
    """
    parsed = split_fields(F.col("line"), n_fields)
    read = range(first_feature, n_fields + 1)
    values = [decimal_value(parsed[f"f{i}"]) for i in read]
    label = values[-1]
    checks = [_field_count_check(parsed, n_fields)]
    checks += [(value.isNotNull(), f"field {i} is not a number") for i, value in zip(read, values)]
    checks.append((label.isin(0.0, 1.0), "label is not 0 or 1"))
    body = mark_header_copies(lines, headers).filter(~F.col("is_header"))
    return body.select(
        *LINE_KEYS,
        "line",
        _first_failure(checks).alias("reason"),
        label.alias("label"),
        F.array(*values[:-1]).alias("features"),
    )


def card_line_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Card export lines checked as records: 31 fields, Time, V1..V28, Amount and the
    quoted class; Time is not read, so ``features`` are V1..V28 and the raw Amount."""
    return labeled_line_records(lines, 31, headers)


def _trip_common(parsed: Column, ts_field: int, passengers_field: int, first_coord: int):
    ts = timestamp_value(parsed[f"f{ts_field}"])
    passengers = integer_value(parsed[f"f{passengers_field}"])
    coords = [decimal_value(parsed[f"f{first_coord + k}"]) for k in range(4)]
    checks = [
        (ts.isNotNull(), f"field {ts_field} is not a yyyy-MM-dd HH:mm:ss time"),
        (passengers.isNotNull(), f"field {passengers_field} is not an integer"),
    ]
    checks += [
        (coords[k].isNotNull(), f"field {first_coord + k} is not a number") for k in range(4)
    ]
    return ts, passengers, coords, checks


def _trip_output(parsed, ts, passengers, coords) -> list[Column]:
    cal = calendar_columns(ts, "monday0")
    return [
        parsed["f1"].alias("id"),
        ts.alias("pickup_datetime"),
        passengers.alias("passenger_count"),
        coords[0].alias("pickup_longitude"),
        coords[1].alias("pickup_latitude"),
        coords[2].alias("dropoff_longitude"),
        coords[3].alias("dropoff_latitude"),
    ], [
        cal["hour"].alias("hour"),
        cal["weekday"].alias("weekday"),
        cal["month"].alias("month"),
        cal["day_of_year"].alias("day_of_year"),
        haversine_km(*coords).alias("distance_km"),
    ]


def trip_line_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Training-layout trip lines checked as records (files named ``train-...``).

    Layout: id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, four
    coordinates, store_and_fwd_flag, trip_duration.  Valid when there are exactly
    11 fields, the pickup time is real, the passenger count is an integer and the
    coordinates and duration are numbers.  Valid rows carry calendar features and
    the haversine distance.
    """
    n = 11
    parsed = split_fields(F.col("line"), n)
    ts, passengers, coords, checks = _trip_common(parsed, 3, 5, 6)
    duration = decimal_value(parsed["f11"])
    checks = [_field_count_check(parsed, n), *checks, (duration.isNotNull(), "field 11 is not a number")]
    head, tail = _trip_output(parsed, ts, passengers, coords)
    body = mark_header_copies(lines, headers).filter(~F.col("is_header"))
    return body.select(
        *LINE_KEYS,
        "line",
        _first_failure(checks).alias("reason"),
        *head,
        duration.alias("trip_duration"),
        *tail,
    )


def trip_request_line_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Scoring-layout trip lines checked as records (files named ``test-...``).

    Layout: id, vendor_id, pickup_datetime, passenger_count, four coordinates,
    store_and_fwd_flag: exactly 9 fields, a real pickup time, an integer passenger
    count and numeric coordinates.
    """
    n = 9
    parsed = split_fields(F.col("line"), n)
    ts, passengers, coords, checks = _trip_common(parsed, 3, 4, 5)
    checks = [_field_count_check(parsed, n), *checks]
    head, tail = _trip_output(parsed, ts, passengers, coords)
    body = mark_header_copies(lines, headers).filter(~F.col("is_header"))
    return body.select(
        *LINE_KEYS,
        "line",
        _first_failure(checks).alias("reason"),
        *head,
        *tail,
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Rows of a ``*_line_records`` frame that passed every check, without text and reason."""
    return records.filter(F.col("reason").isNull()).drop("line", "reason")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Rows of a ``*_line_records`` frame that failed a check: keys, text and reason."""
    return records.filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "line", "reason")
