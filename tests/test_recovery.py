"""Interrupted, repeated and damaged runs leave neither gaps nor copies."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from smogflow.functions.text import decimal_value, plain_number
from smogflow.functions.time import epoch_utc_string
from smogflow.operators.comparison import nearest_points
from smogflow.operators.devices import event_micros
from smogflow.session import new_work_dir
from smogflow.sinks.serving import ServingTable, read_table, write_batch


def test_a_keyed_table_shows_one_row_per_key_after_a_replay_by_a_new_stream(spark):
    table = ServingTable("parquet", new_work_dir(spark, "keyed"), key=("k",), version=("v",))
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v long, x string")
    write_batch(table, rows(("a", 1, "old"), ("b", 1, "b")), 0, "first")
    write_batch(table, rows(("a", 3, "new")), 1, "first")
    write_batch(table, rows(("a", 2, "late"), ("c", 1, "c")), 0, "second")
    assert sorted(map(tuple, read_table(spark, table).collect())) == [("a", 3, "new"), ("b", 1, "b"), ("c", 1, "c")]


def test_extreme_values_become_null(spark):
    texts = spark.createDataFrame([("1e20",), ("12.5\n",), ("1740787200.25",)], "t string")
    assert [r[0] for r in texts.select(event_micros(F.col("t"))).collect()] == [None, None, 1740787200250000]
    assert [r[0] for r in texts.select(decimal_value("t")).collect()] == [1e20, None, 1740787200.25]
    hours = spark.createDataFrame([(1 << 62,), (0,)], "dt long")
    assert [r[0] for r in hours.select(epoch_utc_string("dt")).collect()] == [None, "1970-01-01 00:00:00"]
    numbers = spark.createDataFrame([(45.0,), (-0.0005,), (2.25,), (100.0,)], "x double")
    assert [r[0] for r in numbers.select(plain_number("x")).collect()] == ["45", "-0.0005", "2.25", "100"]


def test_nearest_points_anywhere_on_the_globe(spark):
    places = [(179.9, 10.0), (-179.9, 10.2), (0.0, 89.0), (100.0, -60.0), (2.3, 48.9), (2.4, 48.8)]
    points = [(1, 10.1, -179.95), (2, 48.85, 2.35), (3, 48.85, 2.35), (4, 70.0, 180.0), (5, -20.0, 20.0)]
    near = nearest_points(spark.createDataFrame(places, "lon double, lat double"),
                          spark.createDataFrame(points, "location_id long, lat double, lon double")).collect()
    from math import asin, cos, radians, sin, sqrt
    far = lambda lon, lat, p: 2 * 6371 * asin(sqrt(sin(radians(p[1] - lat) / 2) ** 2
                                                   + cos(radians(lat)) * cos(radians(p[1])) * sin(radians(p[2] - lon) / 2) ** 2))
    assert {(r.lon, r.lat): r.location_id for r in near} == {
        (lon, lat): min(points, key=lambda p: (round(far(lon, lat, p), 6), p[0]))[0] for lon, lat in places}
