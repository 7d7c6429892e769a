"""Hourly API readings: flattening, key discovery, snapshot resolution and summaries.

Responses overlap: the same location and hour arrives in several snapshots,
sometimes with different values. ``latest_readings`` keeps one reading per
(location_id, dt) with a ``max(struct)`` hash aggregate, which combines
partially in every task before the shuffle, so a location holding a large
share of the responses does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.ids import natural_key_id
from smogflow.functions.time import epoch_to_utc_ntz, epoch_utc_string, utc_date_string
from smogflow.session import new_work_dir
from smogflow.sinks.lake import replace_days
from smogflow.sources.responses import (
    COMPONENTS, dedup_entries, parse_body, readings, successful_responses,
)
from smogflow.sources.tables import api_responses, monitoring_points


def hourly_flatten(responses: DataFrame) -> DataFrame:
    """One row per list element: coordinates as written, named components and dt."""
    r = readings(responses, keep=("response_id", "day"))
    return r.select("response_id", "pos", "day", "lon", "lat", *COMPONENTS, "dt")


def component_discovery(responses: DataFrame) -> DataFrame:
    """Distinct component keys with their first written position, rank and element count."""
    elements = successful_responses(responses).select(F.explode(F.col("doc.list")).alias("r"))
    keys = elements.select(F.map_keys(F.col("r.components")).alias("keys"))
    # One row per (element, distinct key) at the key's first position; no shuffle.
    per_element = (keys.select("keys", F.posexplode("keys").alias("position", "component"))
                   .where(F.array_position("keys", F.col("component")) == F.col("position") + 1))
    found = per_element.groupBy("component").agg(
        F.min("position").cast("int").alias("first_position"), F.count(F.lit(1)).alias("elements"))
    # The key table is as small as the set of distinct keys.
    rank = Window.orderBy("first_position", "component")
    return found.withColumn("ordinal", (F.row_number().over(rank) - 1).cast("int")) \
        .select("component", "first_position", "ordinal", "elements")


def timed_readings(responses: DataFrame) -> DataFrame:
    """Readings with a non-null dt, with location, fetch time and position."""
    return readings(responses).where(F.col("dt").isNotNull())


def latest_readings(responses: DataFrame) -> DataFrame:
    """One reading per (location_id, dt): latest fetched_at, then response_id, then pos."""
    r = timed_readings(responses)
    latest = F.max(F.struct("fetched_at", "response_id", "pos", "aqi", *COMPONENTS)).alias("v")
    return (r.groupBy("location_id", "dt").agg(latest, F.count(F.lit(1)).alias("snapshots"))
            .select("location_id", "dt", *[F.col(f"v.{c}").alias(c) for c in ["response_id", "fetched_at", "aqi", *COMPONENTS]],
                    "snapshots"))


def merge_latest_snapshot(responses: DataFrame, root: str, days: list[str] | None = None) -> DataFrame:
    """Merge run days into the table of daily winners at ``root``; returns the current readings.

    The table keeps, for each run day, the latest fetched reading per
    (location_id, dt) and how many there were; a rerun replaces its days.
    """
    order = ["fetched_at", "response_id", "pos"]
    daily = (timed_readings(responses).groupBy("location_id", "dt", "day")
             .agg(F.max(F.struct(*order, "aqi", *COMPONENTS)).alias("v"), F.count(F.lit(1)).alias("snapshots"))
             .select("location_id", "dt", "v.*", "snapshots", "day"))
    replace_days(daily, root, days)
    return (responses.sparkSession.read.schema(daily.schema).parquet(root).groupBy("location_id", "dt")
            .agg(F.max(F.struct(*order, "aqi", *COMPONENTS)).alias("v"), F.sum("snapshots").alias("snapshots"))
            .select("location_id", "dt", *[F.col(f"v.{c}").alias(c) for c in ["response_id", "fetched_at", "aqi", *COMPONENTS]],
                    "snapshots"))


def hourly_latest_snapshot(responses: DataFrame) -> DataFrame:
    return latest_readings(responses).select("location_id", "dt", "response_id", "fetched_at", "aqi",
                                             *COMPONENTS, "snapshots")


def hourly_snapshot_conflicts(responses: DataFrame) -> DataFrame:
    """Location hours whose snapshots disagree on any component."""
    r = timed_readings(responses)
    return (r.groupBy("location_id", "dt")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(F.struct(*COMPONENTS)).alias("versions"),
                 (F.max("no2") - F.min("no2")).alias("no2_range"))
            .where(F.col("versions") >= 2))


def hourly_long_form(responses: DataFrame) -> DataFrame:
    """One row per reading and component key, keys as written, the last repeated key winning."""
    elements = successful_responses(responses).select(
        "response_id", F.posexplode(F.col("doc.list")).alias("pos", "r"))
    return elements.select(
        "response_id", F.col("pos").cast("int").alias("pos"), F.col("r.dt").alias("dt"),
        F.explode(dedup_entries(F.col("r.components"))).alias("e")).select(
        "response_id", "pos", "dt", F.col("e.key").alias("component"), F.col("e.value").alias("value"))


def hourly_daily_means(responses: DataFrame) -> DataFrame:
    """Daily mean of each component per location over the resolved hourly readings."""
    latest = latest_readings(responses)
    return (latest.groupBy("location_id", utc_date_string(epoch_to_utc_ntz("dt")).alias("date"))
            .agg(F.count(F.lit(1)).alias("hours"), *[F.avg(c).alias(c) for c in COMPONENTS]))


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per run day and HTTP status: responses, locations, missing bodies, delivered readings."""
    n = F.coalesce(F.size(parse_body("body")["list"]), F.lit(0))
    # size() of a null array is -1 when legacy sizeOfNull is on; clamp to 0.
    n = F.greatest(n, F.lit(0))
    return (responses.groupBy("day", "http_status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("location_id").alias("locations"),
                 F.count(F.when(F.col("body").isNull(), True)).alias("null_bodies"),
                 F.sum(n).cast("long").alias("readings")))


def response_coord_mismatch(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Responses whose coordinates are missing, swapped or different from the requested point."""
    r = successful_responses(responses).select(
        "response_id", "location_id", F.col("doc.coord.lon").alias("body_lon"), F.col("doc.coord.lat").alias("body_lat"))
    p = points.select("location_id", F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"))
    j = r.join(p, "location_id")
    kind = (F.when(F.col("body_lon").isNull() | F.col("body_lat").isNull(), F.lit("missing"))
            .when((F.col("body_lon") == F.col("point_lat")) & (F.col("body_lat") == F.col("point_lon")), F.lit("swapped"))
            .when((F.col("body_lon") != F.col("point_lon")) | (F.col("body_lat") != F.col("point_lat")), F.lit("other")))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("response_id", "location_id", "point_lat", "point_lon", "body_lat", "body_lon", "kind"))


def epoch_utc_strings(responses: DataFrame) -> DataFrame:
    return timed_readings(responses).select("response_id", "pos", "dt", epoch_utc_string("dt").alias("date"))


def hourly_document_id(day="day", lon="lon", lat="lat", dt="dt"):
    """Stable document id from the natural key (day, lon, lat, dt)."""
    return natural_key_id(day, lon, lat, dt)


def search_document_ids(responses: DataFrame) -> DataFrame:
    return timed_readings(responses).select("response_id", "pos", "day", "lon", "lat", "dt",
                                            hourly_document_id().alias("doc_id"))


def hourly_aqi_distribution(responses: DataFrame) -> DataFrame:
    """Per location and UTC month: hours with an index and the share of hours in each class 1 to 5.

    Uses the resolved reading per location and hour, so overlapping snapshots
    count once. Classes are listed explicitly, so the pivot needs no extra job.
    """
    latest = latest_readings(responses).where(F.col("aqi").isNotNull())
    month = F.date_format(epoch_to_utc_ntz("dt"), "yyyy-MM")
    shares = [(F.count(F.when(F.col("aqi") == k, True)) / F.count(F.lit(1))).alias(f"share_aqi_{k}") for k in range(1, 6)]
    return latest.groupBy("location_id", month.alias("month")).agg(F.count(F.lit(1)).alias("hours"), *shares)


# --------------------------------------------------------------------------
# Query entry points


def run_hourly_flatten(spark: SparkSession, root: str) -> DataFrame:
    return hourly_flatten(api_responses(spark, root))


def run_component_discovery(spark: SparkSession, root: str) -> DataFrame:
    return component_discovery(api_responses(spark, root))


def run_hourly_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return merge_latest_snapshot(api_responses(spark, root), new_work_dir(spark, "snapshots"))


def run_hourly_snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_snapshot_conflicts(api_responses(spark, root))


def run_hourly_long_form(spark: SparkSession, root: str) -> DataFrame:
    return hourly_long_form(api_responses(spark, root))


def run_hourly_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return hourly_daily_means(api_responses(spark, root))


def run_fetch_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return fetch_outcome_summary(api_responses(spark, root))


def run_response_coord_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return response_coord_mismatch(api_responses(spark, root), monitoring_points(spark, root))


def run_epoch_utc_string(spark: SparkSession, root: str) -> DataFrame:
    return epoch_utc_strings(api_responses(spark, root))


def run_hourly_aqi_distribution(spark: SparkSession, root: str) -> DataFrame:
    return hourly_aqi_distribution(api_responses(spark, root))


def run_search_document_ids(spark: SparkSession, root: str) -> DataFrame:
    return search_document_ids(api_responses(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over api_responses, for tests

# One row per list element of successful JSON-object bodies, components by name.
HOURLY_READINGS_SQL = """
WITH r AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
  SELECT response_id, location_id, day, fetched_at,
         TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(body, '$.coord.lat') AS DOUBLE) AS lat,
         CAST(pos AS INTEGER) AS pos, json_extract(body, '$.list[' || pos || ']') AS el
  FROM r, unnest(range(CAST(CASE WHEN json_type(body, '$.list') = 'ARRAY' THEN json_array_length(body, '$.list') ELSE 0 END AS BIGINT))) AS t(pos)
), readings AS (
  SELECT response_id, location_id, day, fetched_at, lon, lat, pos,
         TRY_CAST(json_extract_string(el, '$.main.aqi') AS INTEGER) AS aqi,
         TRY_CAST(json_extract_string(el, '$.components.co') AS DOUBLE) AS co,
         TRY_CAST(json_extract_string(el, '$.components.no') AS DOUBLE) AS "no",
         TRY_CAST(json_extract_string(el, '$.components.no2') AS DOUBLE) AS no2,
         TRY_CAST(json_extract_string(el, '$.components.o3') AS DOUBLE) AS o3,
         TRY_CAST(json_extract_string(el, '$.components.so2') AS DOUBLE) AS so2,
         TRY_CAST(json_extract_string(el, '$.components.pm2_5') AS DOUBLE) AS pm2_5,
         TRY_CAST(json_extract_string(el, '$.components.pm10') AS DOUBLE) AS pm10,
         TRY_CAST(json_extract_string(el, '$.components.nh3') AS DOUBLE) AS nh3,
         TRY_CAST(json_extract_string(el, '$.dt') AS BIGINT) AS dt,
         json_extract(el, '$.components') AS components
  FROM e
)
"""

HOURLY_FLATTEN_SQL = HOURLY_READINGS_SQL + """
SELECT response_id, pos, day, lon, lat, co, "no", no2, o3, so2, pm2_5, pm10, nh3, dt FROM readings
"""

HOURLY_LATEST_SNAPSHOT_SQL = HOURLY_READINGS_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT location_id, dt, response_id, fetched_at, aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3,
         count(*) OVER k AS snapshots,
         row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM readings WHERE dt IS NOT NULL WINDOW k AS (PARTITION BY location_id, dt))
WHERE rn = 1
"""

HOURLY_DAILY_MEANS_SQL = HOURLY_READINGS_SQL + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
    FROM readings WHERE dt IS NOT NULL) WHERE rn = 1
)
SELECT location_id, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d') AS date, count(*) AS hours,
       avg(co) AS co, avg("no") AS "no", avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2,
       avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
FROM latest GROUP BY ALL
"""

HOURLY_SNAPSHOT_CONFLICTS_SQL = HOURLY_READINGS_SQL + """
SELECT location_id, dt, count(*) AS readings,
       count(DISTINCT (co, "no", no2, o3, so2, pm2_5, pm10, nh3)) AS versions,
       max(no2) - min(no2) AS no2_range
FROM readings WHERE dt IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (co, "no", no2, o3, so2, pm2_5, pm10, nh3)) >= 2
"""

EPOCH_UTC_STRING_SQL = HOURLY_READINGS_SQL + """
SELECT response_id, pos, dt, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS date
FROM readings WHERE dt IS NOT NULL
"""

FETCH_OUTCOME_SUMMARY_SQL = """
SELECT day, http_status, count(*) AS responses, count(DISTINCT location_id) AS locations,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies,
       CAST(coalesce(sum(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                               AND json_type(body, '$.list') = 'ARRAY' THEN json_array_length(body, '$.list') ELSE 0 END), 0) AS BIGINT)
         AS readings
FROM api_responses GROUP BY ALL
"""

RESPONSE_COORD_MISMATCH_SQL = """
WITH r AS (
  SELECT response_id, location_id,
         TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS body_lon,
         TRY_CAST(json_extract_string(body, '$.coord.lat') AS DOUBLE) AS body_lat
  FROM api_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), k AS (
  SELECT r.*, p.lat AS point_lat, p.lon AS point_lon,
    CASE WHEN body_lon IS NULL OR body_lat IS NULL THEN 'missing'
         WHEN body_lon = p.lat AND body_lat = p.lon THEN 'swapped'
         WHEN body_lon <> p.lon OR body_lat <> p.lat THEN 'other' END AS kind
  FROM r JOIN monitoring_points p USING (location_id)
)
SELECT response_id, location_id, point_lat, point_lon, body_lat, body_lon, kind FROM k WHERE kind IS NOT NULL
"""

COMPONENT_DISCOVERY_SQL = HOURLY_READINGS_SQL + """
, k AS (
  SELECT response_id, pos, key AS component, min(CAST(i AS INTEGER) - 1) AS position
  FROM readings, unnest(json_keys(components)) WITH ORDINALITY AS t(key, i)
  WHERE json_type(components) = 'OBJECT'
  GROUP BY ALL
), g AS (
  SELECT component, min(position) AS first_position, count(*) AS elements FROM k GROUP BY component
)
SELECT component, first_position,
       CAST(row_number() OVER (ORDER BY first_position, component) - 1 AS INTEGER) AS ordinal, elements
FROM g
"""

HOURLY_AQI_DISTRIBUTION_SQL = HOURLY_READINGS_SQL + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
    FROM readings WHERE dt IS NOT NULL) WHERE rn = 1 AND aqi IS NOT NULL
)
SELECT location_id, strftime(make_timestamp(dt * 1000000), '%Y-%m') AS month, count(*) AS hours,
       avg(CASE WHEN aqi = 1 THEN 1 ELSE 0 END) AS share_aqi_1, avg(CASE WHEN aqi = 2 THEN 1 ELSE 0 END) AS share_aqi_2,
       avg(CASE WHEN aqi = 3 THEN 1 ELSE 0 END) AS share_aqi_3, avg(CASE WHEN aqi = 4 THEN 1 ELSE 0 END) AS share_aqi_4,
       avg(CASE WHEN aqi = 5 THEN 1 ELSE 0 END) AS share_aqi_5
FROM latest GROUP BY ALL
"""
