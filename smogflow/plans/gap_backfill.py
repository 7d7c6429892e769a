"""Requesting exactly the hours that the lake lacks.

The gaps of each monitoring point are what remains of the wanted span without
the hours already held. Each gap is one request. Its answer lands as a file of
its own as soon as it arrives, so a run that stops, or whose tasks are
repeated, leaves only the unanswered requests to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.text import plain_number
from smogflow.plans.hourly_jobs import DEFAULT_BASE_URL
from smogflow.session import new_work_dir
from smogflow.sinks.lake import path_exists
from smogflow.sources.downloads import PAUSES, download_files, file_contents
from smogflow.sources.responses import COMPONENTS, readings

RECEIVED_SCHEMA = "path string, location_id long, dt long, lon double, lat double, aqi int, " + ", ".join(f"{c} double" for c in COMPONENTS)
HOUR = 3600


def missing_hours(held: DataFrame, points: DataFrame, start: int, end: int) -> DataFrame:
    """(location_id, start_epoch, end_epoch): each point's unbroken runs of hours from ``start`` to ``end`` that ``held`` lacks.

    ``held`` has a row for each reading (location_id, dt); only readings on the hour count.
    """
    edges = points.select("location_id", F.explode(F.array(F.lit(start - HOUR), F.lit(end)).cast("array<long>")).alias("dt"))
    inside = held.where((F.col("dt") >= start) & (F.col("dt") < end) & (F.expr(f"pmod(dt, {HOUR})") == 0)).select("location_id", "dt").distinct()
    hours = inside.join(points.select("location_id"), "location_id", "left_semi").unionByName(edges)
    before = F.lag("dt").over(Window.partitionBy("location_id").orderBy("dt"))
    return hours.withColumn("before", before).where(F.col("dt") - F.col("before") > HOUR).select(
        "location_id", (F.col("before") + HOUR).alias("start_epoch"), F.col("dt").alias("end_epoch"))


def gap_requests(gaps: DataFrame, points: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The gaps with the address that asks for them and the name of the answer's file.

    The part of the address after '#' tells which point it is for; it is never sent.
    """
    text = lambda c: F.col(c).cast("string")
    return gaps.join(points.select("location_id", "lat", "lon"), "location_id").select(
        "location_id", "start_epoch", "end_epoch",
        F.concat(F.lit(f"{base_url}?lat="), plain_number("lat"), F.lit("&lon="), plain_number("lon"), F.lit("&start="), text("start_epoch"),
                 F.lit("&end="), text("end_epoch"), F.lit("#"), text("location_id")).alias("url"),
        F.concat(text("location_id"), F.lit("/"), text("start_epoch"), F.lit("-"), text("end_epoch"), F.lit(".json")).alias("path"))


def received_readings(spark: SparkSession, lake: str) -> DataFrame:
    """The readings that answers have brought, with the answer's file."""
    path = f"{lake}/formatted/gaps"
    return spark.read.schema(RECEIVED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RECEIVED_SCHEMA)


def fill_gaps(requests: DataFrame, lake: str, make_downloader, concurrency: int = 8, pauses: tuple[float, ...] = PAUSES) -> DataFrame:
    """Send the requests that have no answer yet and add the readings of new answers to the lake; returns each request's outcome.

    A busy service is asked again after each of ``pauses``, in seconds. Run it again with the same requests until none fails.
    """
    spark, landed = requests.sparkSession, f"{lake}/raw/gaps"
    asked = new_work_dir(spark, "gap_requests")
    download_files(requests, make_downloader, landed, concurrency, pauses=pauses).write.parquet(asked)
    report = spark.read.parquet(asked)
    answered = report.where("outcome != 'failed'").select("location_id", "path").join(
        received_readings(spark, lake).select("path").distinct(), "path", "left_anti")
    if path_exists(spark, landed):
        bodies = file_contents(answered, landed).withColumns({"body": F.col("content").cast("string"), "http_status": F.lit(200)})
        (readings(bodies, keep=("path", "location_id")).where("dt is not null").select(*[c.split()[0] for c in RECEIVED_SCHEMA.split(", ")])
         .write.mode("append").parquet(f"{lake}/formatted/gaps"))
    return report


def gap_report(requests: DataFrame, lake: str) -> DataFrame:
    """Each gap with the number of its hours that the lake has now."""
    hours = received_readings(requests.sparkSession, lake).where(F.expr(f"pmod(dt, {HOUR})") == 0).select("path", "dt").distinct()
    inside = (F.col("dt") >= F.col("start_epoch")) & (F.col("dt") < F.col("end_epoch"))
    return (requests.join(hours, "path", "left").groupBy("location_id", "start_epoch", "end_epoch")
            .agg(F.count_if(inside).alias("received")))
