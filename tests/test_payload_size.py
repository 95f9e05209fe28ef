"""Landed bodies keep all their records, whatever their size and repeated keys. All bodies are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqilake.operators import quality
from aqilake.sources.payloads import current_records, historical_records, unreadable_payloads


def _payloads(spark, body):
    return spark.range(1).select(
        F.col("id").alias("payload_id"), F.col("id").alias("request_id"), F.lit(1).cast("bigint").alias("location_id"),
        F.current_timestamp().alias("fetched_at"), body.alias("body"))


def _long(count):
    return F.concat_ws(",", F.transform(F.sequence(F.lit(1), F.lit(count)), lambda k: F.concat(F.lit('{"AQI":'), k.cast("string"), F.lit(',"Notes":"' + "x" * 1000 + '"}'))))


def test_large_list_and_envelope_keep_their_records(spark):
    count = 150_000
    assert current_records(_payloads(spark, F.concat(F.lit("["), _long(count), F.lit("]")))).count() == count
    envelope = F.concat(F.lit('{"Header":[],"Data":['), _long(count), F.lit("]}"))
    assert historical_records(_payloads(spark, envelope)).count() == count


def test_a_very_long_string_costs_no_record(spark):
    def record(tag, aqi, notes):
        return F.concat(F.lit(f'{{"{tag}":{aqi},"Category":{{"Name":"Good"}},"Notes":"'), F.repeat(F.lit("x"), notes), F.lit('"}'))

    def found(rows, tag):
        return sorted(r[0] for r in rows.select(F.try_variant_get("record", f"$.{tag}", "int")).collect())

    long = F.lit(25 << 20)
    both = F.concat(record("AQI", 1, F.lit(3)), F.lit(","), record("AQI", 2, long))
    rows = current_records(_payloads(spark, F.concat(F.lit("["), both, F.lit("]")))).checkpoint()
    assert found(rows, "AQI") == [1, 2]
    assert {r[0] for r in rows.select(F.try_variant_get("record", "$.Category.Name", "string")).collect()} == {"Good"}
    assert found(current_records(_payloads(spark, record("AQI", 2, long))), "AQI") == [2]
    data = F.concat(record("aqi", 1, F.lit(3)), F.lit(","), record("aqi", 2, long))
    assert found(historical_records(_payloads(spark, F.concat(F.lit('{"Data":['), data, F.lit("]}")))), "aqi") == [1, 2]


def test_only_text_that_is_not_json_is_set_aside(spark):
    bodies = ["", "null", "[]", "<html>", '[{"AQI":1},{"AQI":', '{"error":"x"}']
    for body in bodies:
        aside = unreadable_payloads(_payloads(spark, F.lit(body)), "payload_id", "current").count()
        assert aside == (body in ("", "<html>", bodies[4])), body
    large = F.concat(F.lit('{"Notes":"'), F.repeat(F.lit("x"), F.lit(25 << 20)))
    assert unreadable_payloads(_payloads(spark, F.concat(large, F.lit('"}'))), "payload_id", "current").count() == 0
    assert unreadable_payloads(_payloads(spark, large), "payload_id", "current").count() == 1


def test_repeated_key_loses_nothing_and_truncated_bodies_give_nothing(spark):
    assert current_records(_payloads(spark, F.lit('[{"AQI":1,"AQI":2},{"AQI":3}]'))).count() == 2
    assert current_records(_payloads(spark, F.lit('[{"AQI":1},{"AQI":'))).count() == 0
    assert historical_records(_payloads(spark, F.lit('{"Data":[{"aqi":1,"aqi":2}]}'))).count() == 1


def test_locations_that_share_a_name_are_counted_apart(spark):
    missing = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A")], "location_id bigint, name string")
    assert {(r.location_id, r.missing_days) for r in quality.missing_days_by_location(missing).collect()} == {(1, 2), (2, 1)}
