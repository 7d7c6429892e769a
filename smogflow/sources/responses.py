"""Hourly pollutant API responses: parsing bodies into typed nested rows.

A response body is ``{"coord": {"lon", "lat"}, "list": [{"main": {"aqi"},
"components": {...}, "dt"}, ...]}``. Components are read as a map so that
keys are matched by name whatever their order, and unknown keys survive for
discovery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogflow.functions.text import col_of

# The pollutant components every hourly table carries, in the API's order.
COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

READING_TYPE = T.StructType([
    T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
    T.StructField("components", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("dt", T.LongType()),
])
BODY_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
    T.StructField("list", T.ArrayType(READING_TYPE)),
])

SCAN_READING_TYPE = T.StructType([
    T.StructField("aqi", T.IntegerType()),
    T.StructField("components", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("dt", T.LongType()),
])


def is_json_object(body: str | Column = "body") -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(col_of(body)).isNotNull()


def parse_body(body: str | Column = "body") -> Column:
    """The body as a typed struct (null when it is not a JSON object)."""
    b = col_of(body)
    return F.when(is_json_object(b), F.from_json(b, BODY_SCHEMA))


def component_value(components: Column, key: str) -> Column:
    """Value of ``key`` in a components map; the last occurrence wins, missing gives null.

    Maps without repeated keys (almost all) use a direct lookup; only a map
    with a repeated key scans its entries for the last occurrence.
    """
    matches = F.filter(F.map_entries(components), lambda e: e["key"] == F.lit(key))
    last = F.try_element_at(matches, F.lit(-1))["value"]
    unique = F.size(F.array_distinct(F.map_keys(components))) == F.size(components)
    return F.when(unique, F.try_element_at(components, F.lit(key))).otherwise(last)


def dedup_entries(components: Column) -> Column:
    """Map entries with repeated keys reduced to their last occurrence, in written order."""
    entries = F.map_entries(components)
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))),
        lambda x: x["key"] == e["key"]) | (i == F.size(entries) - 1))


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object, with ``doc`` parsed."""
    return (responses
            .where(F.col("http_status") == 200)
            .withColumn("doc", parse_body("body"))
            .where(F.col("doc").isNotNull()))


def readings(responses: DataFrame, keep=("response_id", "location_id", "day", "fetched_at")) -> DataFrame:
    """One row per list element of successful responses, with ``pos`` and named components.

    Columns: the ``keep`` columns, pos, lon, lat (as written in coord), aqi,
    the eight components as doubles, dt, and the raw ``components`` map.
    """
    ok = successful_responses(responses)
    exploded = ok.select(*keep, F.col("doc.coord.lon").alias("lon"), F.col("doc.coord.lat").alias("lat"),
                         F.posexplode(F.col("doc.list")).alias("pos", "r"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"), "lon", "lat",
        F.col("r.main.aqi").alias("aqi"),
        *[component_value(F.col("r.components"), c).alias(c) for c in COMPONENTS],
        F.col("r.dt").alias("dt"),
        F.col("r.components").alias("components"))


def scan_documents(responses: DataFrame) -> DataFrame:
    """Typed nested rows: response_id, day, lon, lat and the list of readings.

    Each element carries aqi, the components map with repeated keys resolved to
    their last occurrence, and dt. A missing list stays null and an empty list
    an empty array.
    """
    ok = responses.withColumn("doc", parse_body("body")).where(F.col("doc").isNotNull())
    return ok.select(
        "response_id", "day",
        F.col("doc.coord.lon").alias("lon"), F.col("doc.coord.lat").alias("lat"),
        F.transform(F.col("doc.list"), lambda r: F.struct(
            r["main"]["aqi"].alias("aqi"),
            F.map_from_entries(dedup_entries(r["components"])).alias("components"),
            r["dt"].alias("dt"))).cast(T.ArrayType(SCAN_READING_TYPE)).alias("list"))


def unparseable_bodies(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON object, with a reason."""
    return (responses.where(~F.coalesce(is_json_object("body"), F.lit(False)))
            .select("response_id", "day",
                    F.when(F.col("body").isNull(), F.lit("null_body")).otherwise(F.lit("not_json_object")).alias("reason")))
