"""Null-safe reads from JSON text held as a VARIANT."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifts the limit on the length of one string.
ANY_LENGTH = {"maxStringLen": "2147483647"}
# Shorter texts that can't be parsed are not JSON, rather than too large for a VARIANT.
LEAST_LARGE = 1 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """Parse JSON text to a VARIANT; malformed text gives SQL null."""
    return F.try_parse_json(_col(body))


def body_elements(v: Column | str) -> Column:
    """The records of a parsed body as an array of VARIANT.

    A JSON list gives its elements, any other JSON value except null gives
    itself, and the JSON null or an unparsable body give no element.
    """
    v = _col(v)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.array().cast("array<variant>"))
        .when(as_list.isNotNull(), as_list)
        .otherwise(F.array(v))
    )


def body_records(body: Column | str, fields: Sequence[str]) -> Column:
    """The records of a body as an array of VARIANT, as ``body_elements`` gives them.

    A body too large for one VARIANT is split into its records first.  A record
    that is itself too large keeps only ``fields``.
    """
    body = _col(body)
    parsed = parse_body(body)
    return F.when(parsed.isNotNull(), body_elements(parsed)).otherwise(_parsed_each(_large_texts(body), fields))


def list_field(body: Column | str, name: str, fields: Sequence[str]) -> Column:
    """The elements of the list in one field of a JSON object, however large, as in ``body_records``; none if there is no such list."""
    body = _col(body)
    parsed = parse_body(body)
    small = F.coalesce(F.try_variant_get(parsed, f"$.{name}", "array<variant>"), F.array().cast("array<variant>"))
    large = F.from_json(body, f"struct<`{name}`: array<string>>", ANY_LENGTH)[name]
    return F.when(parsed.isNotNull(), small).otherwise(_parsed_each(large, fields))


def is_json(body: Column | str) -> Column:
    """Whether the text is JSON, however large."""
    body = _col(body)
    large = (F.length(body) > LEAST_LARGE) & (_large_texts(body).isNotNull())
    return F.coalesce(parse_body(body).isNotNull() | large, F.lit(False))


def _large_texts(body: Column) -> Column:
    """The elements of a JSON list, or an object by itself, as texts; null if the body is neither."""
    whole = F.from_json(body, "map<string, string>", ANY_LENGTH)
    return F.coalesce(F.from_json(body, "array<string>", ANY_LENGTH), F.when(whole.isNotNull(), F.array(body)))


def _parsed_each(texts: Column, fields: Sequence[str]) -> Column:
    layout = "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"

    def parsed(text: Column) -> Column:
        text = F.coalesce(text, F.lit("null"))
        short = F.when(F.length(text) > LEAST_LARGE, F.try_parse_json(F.to_json(F.from_json(text, layout, ANY_LENGTH))))
        return F.coalesce(F.try_parse_json(text), short)

    return F.coalesce(F.filter(F.transform(texts, parsed), lambda v: v.isNotNull()), F.array().cast("array<variant>"))


def get_string(v: Column | str, path: str) -> Column:
    """A field as text (numbers are rendered, objects serialised)."""
    return F.try_variant_get(_col(v), path, "string")


def get_truncated_int(v: Column | str, path: str) -> Column:
    """A field read as a number (numeric strings included), truncated toward zero.

    Booleans, objects and lists are not numbers and give null.
    """
    field = F.try_variant_get(_col(v), path, "variant")
    number = F.try_variant_get(field, "$", "double")
    is_bool = F.schema_of_variant(field) == F.lit("BOOLEAN")
    return F.when(~is_bool, number.try_cast("int"))


def get_int(v: Column | str, path: str) -> Column:
    """A field as an integer; null when missing, null or not numeric."""
    return get_truncated_int(v, path)


def to_compact_json(v: Column | str) -> Column:
    """Re-serialise a VARIANT as compact JSON text."""
    return F.to_json(_col(v))
