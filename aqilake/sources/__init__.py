"""Sources and sinks: stored tables and landed feed payloads."""

from aqilake.sources.payloads import (
    current_records,
    distinct_payloads,
    historical_records,
    parse_current_payloads,
    parse_historical_payloads,
    unreadable_payloads,
)
from aqilake.sources.tables import Warehouse, empty_frame, read_parquet, read_table

__all__ = [
    "Warehouse", "empty_frame", "read_parquet", "read_table", "current_records",
    "distinct_payloads", "historical_records", "parse_current_payloads", "parse_historical_payloads",
    "unreadable_payloads",
]
