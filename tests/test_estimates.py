"""Pollution estimates against a search over all stations."""

from __future__ import annotations

from pyspark.sql import functions as F

from smogflow.operators.comparison import haversine_km
from smogflow.operators.estimates import (LOCATION_POLLUTION_ESTIMATES_SQL, WIDTHS, central_block, first_widths, in_blocks, level_widths,
                                          pollution_estimates, run_location_pollution_estimates)
from tests.conftest import assert_same_rows


def test_estimates(spark, tables_dir, duck):
    assert_same_rows(run_location_pollution_estimates(spark, tables_dir), duck, LOCATION_POLLUTION_ESTIMATES_SQL)


def test_few_stations_on_the_other_side_of_the_globe_count_once(spark):
    means = spark.createDataFrame([("a", "NO2", "2025-03-01", 10.0, -179.9, 0.0), ("b", "NO2", "2025-03-01", 30.0, 2.0, 48.0)],
                                  "code_station string, nom_poll string, local_date string, mean_value double, lon double, lat double")
    points = spark.createDataFrame([(1, 179.9, 0.0), (2, 2.0, 48.0)], "location_id long, lon double, lat double")
    got = {r.location_id: r for r in pollution_estimates(means, points).collect()}
    assert [got[i].stations for i in (1, 2)] == [2, 2]
    assert 22 < got[1].nearest_km < 23 and got[1].estimate < 10.1
    assert got[2].nearest_km == 0 and got[2].estimate > 29.9


def test_no_station_values(spark):
    means = spark.createDataFrame([], "code_station string, nom_poll string, local_date string, mean_value double, lon double, lat double")
    points = spark.createDataFrame([(1, 2.0, 48.0)], "location_id long, lon double, lat double")
    assert pollution_estimates(means, points).count() == 0


def test_points_meet_few_stations_however_many_there_are(spark):
    places = lambda level, side: spark.range(side * side).selectExpr(
        f"'{level}' level", f"2 + id % {side} / {side} lon", f"48 + floor(id / {side}) / {side} lat")
    widths = dict(first_widths(places("dense", 100).union(places("sparse", 4)).union(places("single", 1))).collect())
    assert 0.01 < widths["dense"] < 0.05 and 0.2 < widths["sparse"] < 1 and widths["single"] == 180


def test_blocks_hold_every_station_closer_than_their_edge(spark):
    """Also across the date line and at the poles, for cells of every width."""
    row, column, edge_km = central_block()
    widths = spark.createDataFrame([(w,) for w in WIDTHS], "width double")
    places = spark.createDataFrame([(lat, lon) for lat in (-90.0, -33.3, 0.0, 45.0, 48.9, 90.0) for lon in (-180.0, -0.01, 2.35, 90.0, 179.99, 180.0)],
                                   "lat double, lon double").join(widths)
    points = places.selectExpr("lat", "lon", "width", f"{row} row", f"{column} column", f"{edge_km} edge_km")
    stations = in_blocks(places.selectExpr("lat station_lat", "lon station_lon", "lat", "lon", "width")).drop("lat", "lon")
    assert stations.groupBy("station_lat", "station_lon", "width").count().agg({"count": "max"}).first()[0] == 4
    far = points.join(places.selectExpr("lat station_lat", "lon station_lon", "width"), "width").where(
        haversine_km("lat", "lon", "station_lat", "station_lon") < F.expr("if(width = 180, 1e9, edge_km - 1e-6)"))
    assert far.count() > 0 and far.join(stations, ["width", "row", "column", "station_lat", "station_lon"], "left_anti").count() == 0


def test_points_and_stations_without_a_place(spark):
    means = spark.createDataFrame([("a", None, "2025-03-01", 10.0, 2.0, 48.0), ("b", None, "2025-03-01", 30.0, None, 48.0)],
                                  "code_station string, nom_poll string, local_date string, mean_value double, lon double, lat double")
    points = spark.createDataFrame([(1, 2.0, 48.0), (2, None, 48.0), (3, 2.0, None), (1, 2.0, 48.0)], "location_id long, lon double, lat double")
    got = sorted((r.location_id, r.estimate, r.stations) for r in pollution_estimates(means, points).collect())
    assert got == [(1, 10.0, 1), (1, 10.0, 1), (2, None, 0), (3, None, 0)]


def test_a_usual_day_decides_the_first_width(spark):
    """Many days don't make a pollutant's stations look crowded."""
    means = spark.range(16 * 50).selectExpr(
        "struct('NO2' nom_poll, string(id div 16) local_date) level", "2 + id % 4 / 4 lon", "48 + floor(id % 16 / 4) / 4 lat")
    widths = {r.width for r in level_widths(means).collect()}
    assert level_widths(means).count() == 50 and len(widths) == 1 and 0.2 < widths.pop() < 1
