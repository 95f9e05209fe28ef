"""Index scales, pollutant codes and rounding as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six-band category scale (inclusive bounds); anything outside, negative
# values included, is "Hazardous".
CATEGORY_BANDS = [
    (0, 50, "Good"),
    (51, 100, "Moderate"),
    (101, 150, "Unhealthy for Sensitive Groups"),
    (151, 200, "Unhealthy"),
    (201, 300, "Very Unhealthy"),
]
CATEGORY_OTHERWISE = "Hazardous"

# The five-band dashboard display scale (inclusive upper bounds); anything
# higher is "Very Unhealthy", and a negative value is "Good".
LABEL_BANDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
]
LABEL_OTHERWISE = "Very Unhealthy"

# Historical-feed parameter codes of the two pollutants with a short name.
PARAMETER_CODES = {"88101": "PM2.5", "44201": "O3"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_category(aqi: Column | str) -> Column:
    """Six-band category of an index value; null stays null."""
    aqi = _col(aqi)
    expr = F.when(aqi.isNull(), F.lit(None).cast("string"))
    for low, high, name in CATEGORY_BANDS:
        expr = expr.when(aqi.between(low, high), F.lit(name))
    return expr.otherwise(F.lit(CATEGORY_OTHERWISE))


def aqi_label(aqi: Column | str) -> Column:
    """Five-band display label of an index value; null stays null."""
    aqi = _col(aqi)
    expr = F.when(aqi.isNull(), F.lit(None).cast("string"))
    for high, name in LABEL_BANDS:
        expr = expr.when(aqi <= high, F.lit(name))
    return expr.otherwise(F.lit(LABEL_OTHERWISE))


def _code_map(mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def pollutant_name(code: Column | str, fallback: Column | str) -> Column:
    """Short pollutant name of a parameter code, else the record's own name."""
    return F.coalesce(F.try_element_at(_code_map(PARAMETER_CODES), _col(code)), _col(fallback))


def parameter_code(pollutant: Column | str) -> Column:
    """Historical-feed parameter code of a pollutant name; null when unmapped."""
    inverse = {name: code for code, name in PARAMETER_CODES.items()}
    pollutant = _col(pollutant)
    return F.when(pollutant.isNull(), F.lit(None).cast("string")).otherwise(
        F.try_element_at(_code_map(inverse), pollutant)
    )


def round_aqi(x: Column | str) -> Column:
    """Round half to even and return an integer index (null stays null)."""
    return F.bround(_col(x).cast("double"), 0).try_cast("int")


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear blend ``a + (b - a) * t`` in doubles; a null anchor gives null."""
    a = a.cast("double")
    return a + (b.cast("double") - a) * t
