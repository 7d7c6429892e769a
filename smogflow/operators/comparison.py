"""Station measurements against the API's modelled values at the nearest monitoring point."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions.text import DECIMAL_PATTERN, decimal_value, stripped
from smogflow.functions.time import utc_ntz_to_epoch
from smogflow.operators.hourly import latest_readings
from smogflow.operators.stations import counted_periods
from smogflow.session import new_work_dir
from smogflow.sources.tables import api_responses, monitoring_points, station_readings

EARTH_RADIUS_KM = 6371.0

# Station pollutant names and the API component that models them.
POLLUTANT_COMPONENTS = {"NO2": "no2", "O3": "o3", "PM10": "pm10", "PM2.5": "pm2_5", "SO2": "so2"}

# Widths in degrees of the grid cells searched in turn; the last covers the globe.
CELL_DEGREES = (1, 10, 60, 180)


def half_chord(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL for half the straight line between two points in degrees on a sphere of radius 1."""
    return f"""sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"""


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance on a 6371 km sphere between two columns' points in degrees; null if one is missing."""
    half = F.expr(half_chord(lat1, lon1, lat2, lon2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(half > 1, 1.0).otherwise(half))


def grid_cell(width: int | str) -> tuple[str, str]:
    """SQL for the row and column of the cell, ``width`` degrees wide (or as wide as that column says), that holds (lon, lat)."""
    return f"int(floor((lat + 90) / {width}))", f"int(pmod(floor((lon + 180) / {width}), 360 / {width}))"


def in_cells_around(places: DataFrame, width: int | str) -> DataFrame:
    """Each place once in its own and in every neighbouring grid cell."""
    row, column = grid_cell(width)
    return (places.withColumn("row", F.expr(f"explode(sequence({row} - 1, {row} + 1))"))
            .withColumn("column", F.expr(f"""explode(array_distinct(
                transform(array(-1, 0, 1), i -> int(pmod({column} + i, 360 / {width})))))""")))


def reach_km(width: int | str) -> Column:
    """No place outside the cells around (lon, lat) is closer than this: a cell's width along either axis."""
    return F.expr(f"""if({width} = {CELL_DEGREES[-1]}, double('infinity'),
        {EARTH_RADIUS_KM} * asin(sin(radians({width})) * cos(radians(lat))))""")


def nearest_points(locations: DataFrame, points: DataFrame) -> DataFrame:
    """For each distinct (lon, lat) in ``locations``, the nearest monitoring point.

    Locations meet the points of their own and the neighbouring grid cells. If
    the nearest of them is closer than any point outside these cells can be, it
    is final; the other locations go on to wider cells. Ties go to the smaller
    location_id. Without points there are no rows.
    """
    spark, work = locations.sparkSession, new_work_dir(locations.sparkSession, "nearest")
    locations.select("lon", "lat").distinct().write.parquet(f"{work}/start")
    left, found = spark.read.parquet(f"{work}/start"), []
    for width in CELL_DEGREES:
        row, column = grid_cell(width)
        cells = in_cells_around(points.select("location_id", "lat", "lon"), width).withColumnsRenamed(
            {"lat": "point_lat", "lon": "point_lon"})
        near = F.min(F.struct(haversine_km("lat", "lon", "point_lat", "point_lon").alias("distance_km"), "location_id"))
        (left.withColumn("row", F.expr(row)).withColumn("column", F.expr(column))
         .join(cells, ["row", "column"], "left").groupBy("lon", "lat").agg(near.alias("near"))
         .select("lon", "lat", "near.location_id", "near.distance_km")
         .withColumn("final", F.coalesce(F.col("distance_km") <= reach_km(width), F.lit(False))).write.parquet(f"{work}/{width}"))
        searched = spark.read.parquet(f"{work}/{width}")
        found.append(searched.where("final").drop("final"))
        left = searched.where("not final").select("lon", "lat")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def station_vs_model_comparison(readings: DataFrame, responses: DataFrame, points: DataFrame) -> DataFrame:
    """Validated hourly station values paired with the API value at the nearest point and hour.

    The station values are written once, since both the search for the nearest
    points and the pairing need them.
    """
    spark, work = readings.sparkSession, new_work_dir(readings.sparkSession, "comparison")
    parts = F.split(F.col("geo_point_2d"), ",", -1)
    station = (counted_periods(readings, ["geo_point_2d"])
               .where(F.col("nom_poll").isin(*POLLUTANT_COMPONENTS))
               .where((F.minute("period_start") == 0) & (F.second("period_start") == 0))
               .where((F.size(parts) == 2) & stripped(F.get(parts, 0)).rlike(DECIMAL_PATTERN)
                      & stripped(F.get(parts, 1)).rlike(DECIMAL_PATTERN))
               .select("code_station", "nom_poll", "period_start", F.col("value").alias("station_value"),
                       decimal_value(F.get(parts, 0)).alias("lon"), decimal_value(F.get(parts, 1)).alias("lat"),
                       utc_ntz_to_epoch("period_start").alias("dt")))
    station.write.parquet(f"{work}/station")
    station = spark.read.schema(station.schema).parquet(f"{work}/station")
    near = nearest_points(station, points)
    api = latest_readings(responses)
    model = F.lit(None).cast("double")
    for pollutant, component in POLLUTANT_COMPONENTS.items():
        model = F.when(F.col("nom_poll") == pollutant, F.col(component)).otherwise(model)
    return (station.join(near, ["lon", "lat"])
            .join(api.select("location_id", "dt", *POLLUTANT_COMPONENTS.values()), ["location_id", "dt"])
            .withColumn("model_value", model)
            .where(F.col("model_value").isNotNull())
            .select("code_station", "nom_poll", "period_start", "location_id", "distance_km",
                    "station_value", "model_value"))


def run_station_vs_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return station_vs_model_comparison(station_readings(spark, root), api_responses(spark, root),
                                       monitoring_points(spark, root))


# Reference SQL (DuckDB) for tests: the nearest point by brute force over all points.
STATION_VS_MODEL_COMPARISON_SQL = """
WITH p AS (
  SELECT *, upper(trim(nom_poll)) AS poll,
    try_strptime(substr(date_debut, 1, 19), '%Y-%m-%dT%H:%M:%S')
      - to_minutes(CAST((CASE WHEN substr(date_debut, 20, 1) = '-' THEN -1 ELSE 1 END)
          * (TRY_CAST(substr(date_debut, 21, 2) AS INTEGER) * 60 + TRY_CAST(substr(date_debut, 24, 2) AS INTEGER)) AS BIGINT))
      AS period_start
  FROM station_readings
  WHERE regexp_full_match(date_debut, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
), v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code_station, poll, period_start
                                 ORDER BY day DESC, source_file DESC, line_no DESC) AS rn
    FROM p WHERE period_start IS NOT NULL) WHERE rn = 1
), s AS (
  SELECT code_station, poll, period_start, TRY_CAST(trim(valeur) AS DOUBLE) AS station_value,
         TRY_CAST(trim(string_split(geo_point_2d, ',')[1]) AS DOUBLE) AS lon,
         TRY_CAST(trim(string_split(geo_point_2d, ',')[2]) AS DOUBLE) AS lat
  FROM v
  WHERE trim(statut_valid) = '1'
    AND regexp_full_match(trim(valeur), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND poll IN ('NO2', 'O3', 'PM10', 'PM2.5', 'SO2')
    AND minute(period_start) = 0 AND second(period_start) = 0
    AND len(string_split(geo_point_2d, ',')) = 2
    AND regexp_full_match(trim(string_split(geo_point_2d, ',')[1]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(string_split(geo_point_2d, ',')[2]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
), d AS (
  SELECT s.lon, s.lat, m.location_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(m.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - s.lon) / 2), 2)))) AS distance_km
  FROM (SELECT DISTINCT lon, lat FROM s) s, monitoring_points m
), n AS (
  SELECT lon, lat, arg_min(location_id, (distance_km, location_id)) AS location_id, min(distance_km) AS distance_km
  FROM d GROUP BY lon, lat
), api AS (
  SELECT * FROM (
    SELECT r.location_id, TRY_CAST(json_extract_string(el.value, '$.dt') AS BIGINT) AS dt, r.fetched_at, r.response_id,
           CAST(el.key AS INTEGER) AS pos,
           TRY_CAST(json_extract_string(el.value, '$.components.no2') AS DOUBLE) AS no2,
           TRY_CAST(json_extract_string(el.value, '$.components.o3') AS DOUBLE) AS o3,
           TRY_CAST(json_extract_string(el.value, '$.components.pm10') AS DOUBLE) AS pm10,
           TRY_CAST(json_extract_string(el.value, '$.components.pm2_5') AS DOUBLE) AS pm2_5,
           TRY_CAST(json_extract_string(el.value, '$.components.so2') AS DOUBLE) AS so2
    FROM api_responses r, json_each(json_extract(r.body, '$.list')) el
    WHERE r.http_status = 200 AND r.body IS NOT NULL AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
      AND json_type(r.body, '$.list') = 'ARRAY')
  WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT s.code_station, s.poll AS nom_poll, s.period_start, n.location_id, n.distance_km, s.station_value,
       CASE s.poll WHEN 'NO2' THEN api.no2 WHEN 'O3' THEN api.o3 WHEN 'PM10' THEN api.pm10
                   WHEN 'PM2.5' THEN api.pm2_5 WHEN 'SO2' THEN api.so2 END AS model_value
FROM s JOIN n ON s.lon = n.lon AND s.lat = n.lat
JOIN api ON api.location_id = n.location_id AND api.dt = epoch(s.period_start)
WHERE (CASE s.poll WHEN 'NO2' THEN api.no2 WHEN 'O3' THEN api.o3 WHEN 'PM10' THEN api.pm10
                   WHEN 'PM2.5' THEN api.pm2_5 WHEN 'SO2' THEN api.so2 END) IS NOT NULL
"""
