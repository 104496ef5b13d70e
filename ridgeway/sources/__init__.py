"""Reading tables and raw CSV text, writing predictions."""
from ridgeway.sources.csv_lines import (
    card_line_records,
    labeled_line_records,
    mark_header_copies,
    quarantined_records,
    strip_header_copies,
    trip_line_records,
    trip_request_line_records,
    valid_records,
)
from ridgeway.sources.tables import (
    CARD_COLUMNS,
    CARD_FEATURES,
    TRIP_COORDINATES,
    read_table,
)

__all__ = [
    "CARD_COLUMNS",
    "CARD_FEATURES",
    "TRIP_COORDINATES",
    "card_line_records",
    "labeled_line_records",
    "mark_header_copies",
    "quarantined_records",
    "read_table",
    "strip_header_copies",
    "trip_line_records",
    "trip_request_line_records",
    "valid_records",
]
