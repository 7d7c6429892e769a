"""Regional pollution events: station alerts that overlap in time and lie near one another, joined into one."""

from __future__ import annotations

from math import asin, cos, degrees, radians, sin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions.time import utc_ntz_to_epoch
from smogflow.operators.alerts import exceedance_alerts
from smogflow.operators.comparison import CELL_DEGREES, EARTH_RADIUS_KM, grid_cell, haversine_km, in_cells_around
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table


def alert_places(alerts: DataFrame, register: DataFrame) -> DataFrame:
    """The alerts with the place that their station had when they began; null if the register has none."""
    entries = register.groupBy("code_station").agg(
        F.collect_list(F.struct(F.col("commissioned_at").cast("timestamp_ntz").alias("since"), "entry_id", "lon", "lat")).alias("entries"))
    entry = F.array_max(F.filter("entries", lambda e: e["since"] <= F.col("alert_start")))
    return alerts.join(entries, "code_station", "left").withColumn("entry", entry).select(*alerts.columns, "entry.lon", "entry.lat")


def cell_width(places: DataFrame, reach_km: float) -> int:
    """Degrees of the narrowest grid cells whose neighbours hold every place within ``reach_km``, also near the poles."""
    north = places.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    far = min(90.0, north + degrees(reach_km / EARTH_RADIUS_KM))
    return next((w for w in CELL_DEGREES[:-1] if w <= 90 and EARTH_RADIUS_KM * asin(sin(radians(w)) * cos(radians(far))) > reach_km), CELL_DEGREES[-1])


def near_alerts(alerts: DataFrame, reach_km: float) -> DataFrame:
    """(a, b), a < b: alerts of one pollutant that overlap and lie within ``reach_km``.

    Alerts meet by pollutant, calendar day and grid cell, never all with all.
    """
    width = cell_width(alerts, reach_km)
    row, column = grid_cell(width)
    day = F.explode(F.sequence(F.to_date("alert_start"), F.to_date("alert_end"))).alias("day")
    placed = alerts.where("lat is not null and lon is not null").select("id", "nom_poll", "alert_start", "alert_end", "lon", "lat", day)
    left = placed.withColumn("row", F.expr(row)).withColumn("column", F.expr(column))
    right = in_cells_around(placed, width).withColumnsRenamed(
        {"id": "b", "alert_start": "other_start", "alert_end": "other_end", "lon": "other_lon", "lat": "other_lat"})
    linked = (F.col("id") < F.col("b")) & (F.col("alert_start") < F.col("other_end")) & (F.col("other_start") < F.col("alert_end")) \
        & (haversine_km("lat", "lon", "other_lat", "other_lon") <= reach_km)
    return left.join(right, ["nom_poll", "day", "row", "column"]).where(linked).select(F.col("id").alias("a"), "b").distinct()


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, root) of every node, where linked nodes share a root.

    Each round hands the smallest root around a group on to all of it, and then
    every node skips to its root's own root, which halves the way left to go.
    Roots are written in each round; a lost executor costs one round at most.
    """
    spark, work = nodes.sparkSession, new_work_dir(nodes.sparkSession, "groups")
    links.unionByName(links.selectExpr("b a", "a b")).write.parquet(f"{work}/links")
    both, turn, moved = spark.read.parquet(f"{work}/links"), 0, 1
    nodes.selectExpr("id", "id root").write.parquet(f"{work}/0")
    while moved:
        roots = spark.read.parquet(f"{work}/{turn}")
        around = both.join(roots.selectExpr("id b", "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        # A root that meets a smaller one hands it on to all nodes below it.
        lower = roots.join(around.withColumnRenamed("a", "id"), "id").where("near < root").groupBy("root").agg(F.min("near").alias("next"))
        turn += 1
        roots.join(lower, "root", "left").selectExpr("id", "coalesce(next, root) root", "next is not null moved").write.parquet(f"{work}/{turn}-steps")
        steps = spark.read.parquet(f"{work}/{turn}-steps")
        steps.join(steps.selectExpr("id root", "root upper"), "root").selectExpr("id", "upper root", "moved").write.parquet(f"{work}/{turn}")
        moved = spark.read.parquet(f"{work}/{turn}").where("moved").limit(1).count()
    return spark.read.parquet(f"{work}/{turn}").select("id", "root")


def regional_events(hours: DataFrame, register: DataFrame, reach_km: float = 200.0) -> DataFrame:
    """One row for each largest set of alerts connected through links, over others too; a single alert is an event."""
    spark, path = hours.sparkSession, new_work_dir(hours.sparkSession, "placed_alerts")
    key = F.struct(utc_ntz_to_epoch("alert_start").alias("second"), "code_station", "nom_poll", "alert_start")
    alert_places(exceedance_alerts(hours), register).withColumn("id", key).write.parquet(path)
    alerts = spark.read.parquet(path)
    first = F.min(F.struct("alert_start", "code_station")).alias("first")
    return (alerts.join(grouped(alerts.select("id"), near_alerts(alerts, reach_km)), "id").groupBy("nom_poll", "root")
            .agg(first, F.max("alert_end").alias("event_end"), F.count("*").alias("alerts"), F.count_distinct("code_station").alias("stations"))
            .select("nom_poll", F.col("first.alert_start").alias("event_start"), F.col("first.code_station").alias("first_station"),
                    "event_end", "alerts", "stations"))


def run_regional_events(spark: SparkSession, root: str) -> DataFrame:
    return regional_events(read_table(spark, root, "station_hours"), read_table(spark, root, "station_register"))
