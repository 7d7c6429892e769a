"""Hourly responses and documents on made-up bodies with short lists, reordered and odd keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from smogflow.operators import hourly
from smogflow.sources.responses import scan_documents

# Made-up API bodies: reordered, missing, null, integer and extra keys, a
# repeated key, an empty list, a pretty-printed body and one that is not JSON.
BODIES = [
    (1, 10, "20250301", '{"coord":{"lon":4.75,"lat":45.5},"list":[{"main":{"aqi":1},"components":'
     '{"no2":4.5,"co":210.5,"no":0,"o3":60,"so2":1.5,"pm2_5":6.25,"pm10":8.5,"nh3":2},"dt":1704067200},'
     '{"main":{"aqi":2},"components":{"co":220,"no2":null,"pm1":3.0,"co":221},"dt":1704070800}]}'),
    (2, 10, "20250302", '{"coord":{"lon":4.75,"lat":45.5},"list":[]}'),
    (3, 11, "20250302", '{\n  "coord": {"lat": 1.5, "lon": 2.5},\n  "list": [\n    {"components": {"co": 1}, "dt": 5}\n  ]\n}'),
    (4, 11, "20250302", "not json"),
]


def _responses(spark):
    rows = [(rid, loc, day, f"2025-03-0{i + 1} 00:00:00", 200, body) for i, (rid, loc, day, body) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, location_id long, day string, fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def test_flatten_matches_names_not_positions(spark):
    out = {(r.response_id, r.pos): r for r in hourly.hourly_flatten(_responses(spark)).collect()}
    assert len(out) == 3  # one row per list element; empty list and bad body give none
    first = out[(1, 0)]
    assert (first.co, first.no, first.no2, first.nh3) == (210.5, 0.0, 4.5, 2.0)
    second = out[(1, 1)]
    assert second.co == 221.0 and second.no2 is None and second.o3 is None  # last repeated key wins
    assert (out[(3, 0)].lon, out[(3, 0)].lat) == (2.5, 1.5)


def test_long_form_keeps_unknown_and_null_keys(spark):
    rows = hourly.hourly_long_form(_responses(spark)).where("response_id = 1 AND pos = 1").collect()
    assert sorted((r.component, r.value) for r in rows) == [("co", 221.0), ("no2", None), ("pm1", 3.0)]


def test_component_discovery_orders_by_first_position(spark):
    got = {r.component: (r.first_position, r.elements) for r in hourly.component_discovery(_responses(spark)).collect()}
    assert got["co"] == (0, 3) and got["pm1"] == (2, 1) and got["no2"] == (0, 2)


def test_scan_keeps_empty_lists_and_reports_nothing_for_bad_bodies(spark):
    got = {r.response_id: r for r in scan_documents(_responses(spark)).collect()}
    assert set(got) == {1, 2, 3} and got[2].list == []
    assert got[1].list[1].components == {"co": 221.0, "no2": None, "pm1": 3.0}
