"""Scalar functions: index scales, date handling and JSON field access."""

from aqilake.functions.aqi import (
    CATEGORY_BANDS,
    LABEL_BANDS,
    PARAMETER_CODES,
    aqi_category,
    aqi_label,
    lerp,
    parameter_code,
    pollutant_name,
    round_aqi,
)
from aqilake.functions.jsonpath import (
    body_elements,
    body_records,
    get_int,
    get_string,
    get_truncated_int,
    is_json,
    list_field,
    parse_body,
    to_compact_json,
)
from aqilake.functions.timefmt import (
    at_utc_hour,
    compact_day,
    parse_day,
    parse_iso_day,
    strip_space,
    ts_literal,
    utc_date,
    utc_midnight,
)

__all__ = [
    "CATEGORY_BANDS", "LABEL_BANDS", "PARAMETER_CODES", "aqi_category", "aqi_label", "lerp",
    "parameter_code", "pollutant_name", "round_aqi", "body_elements", "body_records", "list_field", "get_int", "get_string",
    "get_truncated_int", "is_json", "parse_body", "to_compact_json", "at_utc_hour", "compact_day",
    "parse_day", "parse_iso_day", "strip_space", "ts_literal", "utc_date", "utc_midnight",
]
