"""Readers for the lake's input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogflow.session import ensure_session_defaults

STATION_CSV_COLUMNS = [
    "geo_point_2d", "nom_dept", "nom_com", "insee_com", "nom_station", "code_station",
    "typologie", "influence", "nom_poll", "id_poll_ue", "valeur", "unite",
    "date_debut", "date_fin", "statut_valid", "code_epci", "code_zone",
]
STATION_LINE_COLUMNS = ["source_file", "line_no", "day"] + STATION_CSV_COLUMNS

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def station_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_readings")


def station_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_messages")


def device_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_messages")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def monitoring_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monitoring_points")


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_requests")
