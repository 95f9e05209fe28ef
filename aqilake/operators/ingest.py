"""Feed records to observation rows, deduplication and the insert rule.

The insert rule of the observation store is "first write wins" on the key
(location, hour, pollutant): a stored reading is never replaced, and among
new readings the earliest arrival wins.  A null pollutant never equals
anything, so such readings are always kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqilake.functions import (
    aqi_category,
    at_utc_hour,
    get_int,
    get_string,
    get_truncated_int,
    parse_day,
    parse_iso_day,
    pollutant_name,
    to_compact_json,
    utc_date,
    utc_midnight,
)

OBSERVATION_KEY = ["location_id", "timestamp_utc", "pollutant"]

# Pollutants the current feed is asked for when no list is given.
DEFAULT_POLLUTANTS = ["PM2.5", "O3"]


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    nullable: str | None = "pollutant",
    merge_nulls: bool = False,
) -> DataFrame:
    """Keep the first row of each key in ``order`` (ascending, unique per row).

    Rows whose ``nullable`` key column is null stand alone unless
    ``merge_nulls``.  Planned as one aggregation with map-side combining, so
    a key repeated many times (a hot location) is reduced before the
    shuffle instead of being sorted in one task.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    if nullable is not None and not merge_nulls:
        solo = F.when(F.col(nullable).isNull(), F.struct(*order))
    else:
        solo = F.lit(None)
    first = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*key, solo.alias("_solo")).agg(first)
    return out.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*df.columns)


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """The first arrival (smallest ``id``) per key; null-pollutant rows all stay."""
    return first_per_key(obs, OBSERVATION_KEY, ["id"])


def readings_for_rollup(obs: DataFrame) -> DataFrame:
    """Deduplicated ``(location_id, timestamp_utc, aqi)`` for daily aggregation.

    Only the fixed-width ``aqi`` rides along with the winning ``id``, so the
    aggregation runs as a hash aggregate with partial combining.
    """
    solo = F.when(F.col("pollutant").isNull(), F.col("id"))
    return obs.groupBy(*OBSERVATION_KEY, solo.alias("_solo")).agg(
        F.min_by("aqi", "id").alias("aqi")
    ).select("location_id", "timestamp_utc", "aqi")


def filter_pollutants(records: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Records whose ``ParameterName`` is in a case-insensitive allow-list.

    A missing or null name reads as ``''``; no trimming.  ``None`` or an
    empty list keeps every record.
    """
    if not names:
        return records
    wanted = [n.upper() for n in names]
    name = F.coalesce(get_string("record", "$.ParameterName"), F.lit(""))
    return records.filter(F.upper(name).isin(wanted))


def normalize_current(records: DataFrame, *more: Column | str) -> DataFrame:
    """Current-feed records to observation rows; unusable date or hour is skipped.

    The feed's local wall-clock hour is stored as if it were UTC.  ``more``
    columns of the records are added at the end.
    """
    r = F.col("record")
    day = parse_day(get_string(r, "$.DateObserved"))
    hour = get_truncated_int(r, "$.HourObserved")
    rows = records.select(
        "payload_id",
        "record_index",
        "location_id",
        at_utc_hour(day, hour).alias("timestamp_utc"),
        get_int(r, "$.AQI").alias("aqi"),
        get_string(r, "$.Category.Name").alias("category"),
        get_string(r, "$.ParameterName").alias("pollutant"),
        to_compact_json(r).alias("raw_json"),
        *more,
    )
    return rows.filter(F.col("timestamp_utc").isNotNull())


def filter_historical(records: DataFrame) -> DataFrame:
    """24-hour block averages (duration code exactly ``X``) that carry an index value."""
    return records.filter((F.col("sample_duration_code") == "X") & F.col("aqi").isNotNull())


def normalize_historical(records: DataFrame) -> DataFrame:
    """Kept historical records to observation rows at midnight UTC.

    Bad dates are skipped, codes map to short pollutant names, the category
    comes from the index, and the first record per key in (request,
    position) order wins, null pollutants counting as equal.
    """
    day = parse_iso_day("date_local")
    rows = filter_historical(records).select(
        "request_id",
        "record_index",
        "location_id",
        utc_midnight(day).alias("timestamp_utc"),
        F.col("aqi"),
        aqi_category("aqi").alias("category"),
        pollutant_name("parameter_code", "parameter").alias("pollutant"),
        F.col("raw_json"),
    ).filter(F.col("timestamp_utc").isNotNull())
    return first_per_key(rows, OBSERVATION_KEY, ["request_id", "record_index"], merge_nulls=True)


def reading_revisions(records: DataFrame) -> DataFrame:
    """Every value that the current feed has given for a reading, and when it was known.

    A reading is a location, reporting area, time and pollutant, nulls being equal.  In
    order of arrival, each record whose index differs from the one before opens a version.
    """
    area = get_string("record", "$.ReportingArea").alias("reporting_area")
    given = normalize_current(records, "fetched_at", area).filter(F.col("aqi").isNotNull())
    reading = ["location_id", "reporting_area", "timestamp_utc", "pollutant"]
    arrival = Window.partitionBy(*reading).orderBy("payload_id", "record_index")
    before = F.lag("aqi").over(arrival)
    opening = given.select(*reading, "payload_id", "record_index", "aqi", "fetched_at", before.alias("_before")).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("aqi")))
    return opening.select(
        *reading, F.row_number().over(arrival).alias("version"), "aqi", F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(arrival).alias("known_until"))


# Hours from UTC of the time zones that the current feed names.
ZONE_HOURS = {"PST": -8, "PDT": -7, "MST": -7, "MDT": -6, "CST": -6, "CDT": -5, "EST": -5, "EDT": -4, "AKST": -9,
              "AKDT": -8, "HST": -10}


def true_times(obs: DataFrame) -> DataFrame:
    """Readings at their true UTC time, with the day of the stored local time.

    Readings whose record names no known zone keep their time and are not ``corrected``.
    """
    zone = get_string(F.try_parse_json("raw_json"), "$.LocalTimeZone")
    hours = F.try_element_at(F.create_map(*(F.lit(x) for pair in ZONE_HOURS.items() for x in pair)), zone)
    true = F.timestamp_seconds(F.unix_seconds("timestamp_utc") - F.coalesce(hours, F.lit(0)) * 3600)
    return obs.select("id", "location_id", true.alias("timestamp_utc"), utc_date("timestamp_utc").alias("local_date"), "aqi",
                      "pollutant", hours.isNotNull().alias("corrected"))


def known_locations(df: DataFrame, locations: DataFrame, column: str = "location_id") -> DataFrame:
    """Rows whose location id is in the locations table."""
    ids = locations.select(F.col("id").alias(column)).filter(F.col(column).isNotNull())
    return df.join(ids, column, "left_semi")


def within_time_range(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored observations inside the time span of ``new``.

    The bounds are scalar subqueries, so the filter runs before the shuffle
    of the anti-join and row groups outside the span are skipped.
    """
    low = new.select(F.min("timestamp_utc")).scalar()
    high = new.select(F.max("timestamp_utc")).scalar()
    ts = F.col("timestamp_utc")
    return stored.filter((ts >= low) & (ts <= high))


def stored_keys(stored: DataFrame) -> DataFrame:
    """Distinct non-null keys of stored observations (duplicates combined map-side)."""
    return stored.select(*OBSERVATION_KEY).filter(F.col("pollutant").isNotNull()).distinct()


def insert_observations(
    existing: DataFrame,
    new: DataFrame,
    order: Sequence[str] = ("payload_id", "record_index"),
    bound_by_time: bool = True,
) -> DataFrame:
    """New readings to insert: non-null index, key not stored, first in ``order``."""
    accepted = new.filter(F.col("aqi").isNotNull())
    first = first_per_key(accepted, OBSERVATION_KEY, order)
    stored = within_time_range(existing, first) if bound_by_time else existing
    return first.join(stored_keys(stored), OBSERVATION_KEY, "left_anti")


def reject_reason(locations: DataFrame) -> tuple[DataFrame, Column]:
    ids = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("_known")).filter(
        F.col("location_id").isNotNull()
    ).distinct()
    rejected = F.col("aqi").isNull() | F.col("_known").isNull()
    return ids, rejected


def split_rejected(normalized: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows have a null index or an unknown location."""
    ids, rejected = reject_reason(locations)
    flagged = normalized.join(ids, "location_id", "left").withColumn("_rejected", rejected)
    accepted = flagged.filter(~F.col("_rejected")).drop("_known", "_rejected")
    dropped = flagged.filter(F.col("_rejected")).drop("_known", "_rejected")
    return accepted, dropped


def ingest_report(normalized: DataFrame, inserted: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location: records fetched, inserted, skipped as duplicates and rejected.

    Records are counted once per (payload, position), so a payload that
    landed twice is not counted twice; only the small key columns are
    shuffled for that.
    """
    ids, rejected = reject_reason(locations)
    flagged = normalized.join(ids, "location_id", "left").select(
        "location_id", "payload_id", "record_index", rejected.alias("_rejected")
    ).distinct()
    counts = flagged.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if("_rejected").alias("rejected"),
    )
    ins = inserted.groupBy("location_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = counts.join(ins, "location_id", "left").fillna(0, ["inserted"])
    return out.select(
        "location_id",
        "fetched",
        F.col("inserted").cast("long").alias("inserted"),
        (F.col("fetched") - F.col("rejected") - F.col("inserted")).alias("duplicates"),
        "rejected",
    )


def combine_observations(current: DataFrame, historical: DataFrame, *more: str) -> DataFrame:
    """One reading set from both feeds; the current feed wins on a shared key.

    ``current`` is normalised current-feed rows, ``historical`` normalised
    historical rows.  Null-pollutant rows are all kept.  ``more`` names further
    columns of both to carry along.
    """
    cols = ["location_id", "timestamp_utc", "aqi", "category", "pollutant", *more]
    cur = current.filter(F.col("aqi").isNotNull()).select(
        F.lit(0).alias("_rank"), F.lit("current").alias("source"),
        F.col("payload_id").alias("source_id"), "record_index", *cols,
    )
    hist = historical.select(
        F.lit(1).alias("_rank"), F.lit("historical").alias("source"),
        F.col("request_id").alias("source_id"), "record_index", *cols,
    )
    both = cur.unionByName(hist)
    first = first_per_key(both, OBSERVATION_KEY, ["_rank", "source_id", "record_index"])
    return first.select("source", "source_id", "record_index", *cols)


# Ids of readings follow from their place in the landed bodies, so that the smallest id
# of a key is its first arrival in whatever order the bodies are read.  Readings
# stored before have sequence numbers below the first of these.
FIRST_ID = {"current": 1 << 40, "historical": 1 << 62}
RECORDS_PER_BODY = 1 << 24


def reading_id(feed: str, source_id: str, record_index: str = "record_index") -> Column:
    """The id of a reading from its body's id and its position there."""
    return F.lit(FIRST_ID[feed]) + F.col(source_id) * RECORDS_PER_BODY + F.col(record_index)


def body_position(reading: str = "id", feed: str = "current") -> tuple[Column, Column]:
    """Body id and position of a reading with such an id."""
    at = F.col(reading) - FIRST_ID[feed]
    return F.shiftright(at, RECORDS_PER_BODY.bit_length() - 1), (at % RECORDS_PER_BODY).cast("int")


def _identity() -> Column:
    """A reading's pollutant, or its own id if it has none, as nothing equals that."""
    return F.when(F.col("pollutant").isNotNull(), F.concat(F.lit("p"), "pollutant")).otherwise(F.concat(F.lit("#"), F.col("id").cast("string")))


def readings_to_insert(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Readings of ``new`` (with ids by ``reading_id``) to add to the stored ones.

    The first of each key is added unless the key is stored.  A current-feed reading
    is added all the same if its body came before that of the stored one: it is the
    true first arrival, which every reader of the table then takes by its smaller id.
    A reading that is stored itself is never added again.
    """
    first = first_per_key(new.filter(F.col("aqi").isNotNull()), OBSERVATION_KEY, ["id"])
    key = ["location_id", "timestamp_utc", "_identity"]
    stored = within_time_range(existing, first).groupBy("location_id", "timestamp_utc", _identity().alias("_identity")).agg(
        F.min("id").alias("_held"))
    came_later = (F.col("_held") > F.col("id")) & F.col("_held").between(FIRST_ID["current"], FIRST_ID["historical"] - 1)
    return first.withColumn("_identity", _identity()).join(stored, key, "left").filter(
        F.col("_held").isNull() | came_later).select(*new.columns)
