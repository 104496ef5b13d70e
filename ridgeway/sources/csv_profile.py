"""What the columns of raw CSV exports hold, whatever their layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.session import join_small
from ridgeway.sources.csv_lines import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    file_headers,
    mark_header_copies,
    timestamp_value,
    without_trailing_cr,
)

# A comma and the field after it: quoted, with quotes inside doubled, or plain.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'
KINDS = ["empties", "integers", "decimals", "timestamps", "texts"]


def all_fields(line: Column) -> Column:
    """The fields of a line as an array of texts without their quotes, however many there are."""

    def unquoted(field: Column) -> Column:
        whole = field.rlike(r'(?s)^".*"\z') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(whole, inner).otherwise(field)

    text = F.concat(F.lit(","), without_trailing_cr(line))
    return F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1)), unquoted)


def value_kind(field: Column) -> Column:
    """Which of ``KINDS`` a field is, surrounding spaces ignored, as a position in that list."""
    value = F.trim(field)
    return (
        F.when(value == "", 0)
        .when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .when(timestamp_value(value).isNotNull(), 3)
        .otherwise(4)
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """One row for each file and field of its header, with the type that its values allow.

    ``lines`` has ``source_file``, ``line_no`` and ``line``; line 0 is a file's header, and copies of
    it are left out.  ``lines`` and ``other_lines`` count the data lines with as many fields as the
    header and the rest.  The former's values are counted by kind; ``type`` is the narrowest of integer,
    double, timestamp and string that takes all of them but empty ones.

    Every field is sorted into a kind where it is read, and only counts leave a task, so files of any
    size and number of columns take one pass.  Files without line 0 give no row.
    """
    fields = all_fields(F.col("line"))
    data = mark_header_copies(lines).where("NOT is_header").select("source_file", fields.alias("fields"))
    kinds = data.select("source_file", F.size("fields").alias("width"), F.posexplode(F.transform("fields", value_kind)).alias("position", "kind"))
    counts = kinds.groupBy("source_file", "width", "position").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("kind") == i).alias(k) for i, k in enumerate(KINDS)]
    )
    headers = file_headers(lines).select("source_file", F.posexplode(fields).alias("position", "name"), F.size(fields).alias("width"))
    # Every line has a first field, so those at position 0 count the lines.
    totals = counts.where("position = 0").groupBy("source_file").agg(F.sum("lines").alias("all_lines"))
    found = join_small(headers, counts, ["source_file", "width", "position"], "left")
    found = join_small(found, totals, "source_file", "left").fillna(0)
    present = F.col("lines") - F.col("empties")
    kind = (
        F.when(present == 0, "string")
        .when(F.col("integers") == present, "integer")
        .when(F.col("integers") + F.col("decimals") == present, "double")
        .when(F.col("timestamps") == present, "timestamp")
        .otherwise("string")
    )
    return found.select(
        "source_file", (F.col("position") + 1).alias("position"), "name", kind.alias("type"),
        "lines", (F.col("all_lines") - F.col("lines")).alias("other_lines"), *KINDS,
    )
