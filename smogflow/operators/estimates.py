"""Pollutant levels at places without a station, estimated from the nearest stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.operators.comparison import EARTH_RADIUS_KM, grid_cell, half_chord
from smogflow.operators.stations import STATION_DAILY_MEANS_SQL, station_daily_means
from smogflow.session import new_work_dir
from smogflow.sources.tables import monitoring_points, read_table, station_readings

# Widths in degrees of grid cells, each twice the one before; with the last, one block covers the globe.
WIDTHS = [180 / 2 ** k for k in range(13, -1, -1)]
WHOLE = f"width = {WIDTHS[-1]}"
CROWD = 4  # stations in a station's cell, on average, that make a cell wide enough to begin with


def placed_daily_means(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Daily station means with the place where the register has the station on that day.

    A day takes the latest entry commissioned by its UTC midnight; values of
    stations without one are left out.
    """
    entries = register.groupBy("code_station").agg(
        F.collect_list(F.struct("commissioned_at", "entry_id", "lon", "lat")).alias("entries"))
    in_force = F.array_max(F.filter("entries", lambda e: e["commissioned_at"].cast("timestamp_ntz")
                                    <= F.to_date("local_date").cast("timestamp_ntz")))
    return (station_daily_means(readings).join(entries, "code_station").withColumn("entry", in_force)
            .where("entry IS NOT NULL")
            .select("code_station", "nom_poll", "local_date", "mean_value", "entry.lon", "entry.lat"))


def first_widths(means: DataFrame) -> DataFrame:
    """For each level the narrowest cells that hold a few stations, so that a point meets few more than it needs.

    With a column ``n``, a row stands for so many stations.
    """
    row, column = grid_cell("width")
    n = F.col("n") if "n" in means.columns else F.lit(1)
    cells = (means.select("level", "lat", "lon", n.alias("n"), F.explode(F.array(*map(F.lit, WIDTHS))).alias("width"))
             .groupBy("level", "width", F.expr(row), F.expr(column)).agg(F.sum("n").alias("n")))
    crowds = cells.groupBy("level", "width").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd"))
    return crowds.groupBy("level").agg(F.coalesce(F.min(F.when(F.col("crowd") >= CROWD, F.col("width"))), F.lit(WIDTHS[-1])).alias("width"))


def level_widths(means: DataFrame) -> DataFrame:
    """Each level with the width of cells that suits its pollutant on an average day."""
    pollutant = F.struct("level.nom_poll").alias("pollutant")
    levels = means.select("level").distinct().select("level", pollutant)
    places = means.groupBy(pollutant, "lat", "lon").agg(F.count("*").alias("values"))
    usual = places.join(levels.groupBy("pollutant").agg(F.count("*").alias("days")), "pollutant").select(
        F.col("pollutant").alias("level"), "lat", "lon", F.expr("values / days").alias("n"))
    return levels.join(first_widths(usual).withColumnRenamed("level", "pollutant"), "pollutant").select("level", "width")


def central_block() -> tuple[str, str, str]:
    """SQL for the row and column of the block in which (lon, lat) is most central, and for its distance from the block's edge in km.

    A block is two by two cells: that of its own row and column and those before. Points without a place get none.
    """
    row, column = "round((lat + 90) / width)", "round((lon + 180) / width)"
    north, east = f"radians(width - abs(lat + 90 - {row} * width))", f"radians(width - abs(lon + 180 - {column} * width))"
    return (f"int(if({WHOLE}, 0 * lat, {row}))", f"int(if({WHOLE}, 0 * lon, pmod({column}, 360 / width)))",
            f"{EARTH_RADIUS_KM}D * least({north}, asin(sin({east}) * cos(radians(lat))))")


def in_blocks(places: DataFrame) -> DataFrame:
    """Each place once in every block that holds its cell."""
    row, column = grid_cell("width")
    return (places.where("lat IS NOT NULL AND lon IS NOT NULL")
            .withColumn("row", F.expr(f"explode(if({WHOLE}, array(0), array({row}, {row} + 1)))"))
            .withColumn("column", F.expr(f"explode(if({WHOLE}, array(0), array({column}, int(pmod({column} + 1, 360 / width)))))")))


def pollution_estimates(means: DataFrame, points: DataFrame, neighbours: int = 3) -> DataFrame:
    """Every point's level of each pollutant on each day with a station value.

    The estimate is the mean of the nearest stations' values weighted by the
    inverse square of their distance, which counts as 1 km at least. Points
    meet the stations in one block of grid cells, which are the narrower the
    more stations have a value. Blocks overlap, so that every point lies well
    inside one, and a station goes to four at most. Once enough stations are
    closer than the block's edge, the estimate is final; the other points go on
    to cells twice as wide. A point gets the stations of its block as one list,
    so that pairs of points and stations are never shuffled. The list of days
    that every point needs is bounded by pollutants and days, not by rows.
    """
    spark, work = points.sparkSession, new_work_dir(points.sparkSession, "estimates")
    # As one column, so that values without a pollutant's name match each other too.
    level = F.struct("nom_poll", "local_date").alias("level")
    # In the stations' order, since repeated places and names take little room in files and shuffles.
    (means.select("code_station", level, "mean_value", "lon", "lat").sortWithinPartitions("code_station", "level")
     .write.parquet(f"{work}/means"))
    means = spark.read.parquet(f"{work}/means")
    level_widths(means).write.parquet(f"{work}/widths")
    widths, found = spark.read.parquet(f"{work}/widths"), []
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = points.select("location_id", "lat", "lon").repartition(tasks).select(
        "*", F.inline(widths.agg(F.collect_list(F.struct("level", "width"))).scalar()))
    stations = means.join(widths, "level")
    row, column, edge_km = central_block()
    km = f"{2 * EARTH_RADIUS_KM}D * asin(least(1.0D, {half_chord('lat', 'lon', 's.lat', 's.lon')}))"
    weight = "pow(greatest(s.km, 1.0D), -2.0D)"
    total = lambda value: F.expr(f"aggregate(nearest, 0.0D, (sum, s) -> sum + {value})")
    while True:
        left = left.withColumn("row", F.expr(row)).withColumn("column", F.expr(column))
        # Dealt out before they are listed, since lists made earlier would hold hardly more than one station.
        around = in_blocks(stations).drop("width").repartition("level", "row", "column")
        if found:  # few blocks are left
            around = around.join(left.select("level", "row", "column").distinct(), ["level", "row", "column"], "left_semi")
        lists = around.groupBy("level", "row", "column").agg(
            F.collect_list(F.struct("code_station", "mean_value", "lat", "lon")).alias("stations"))
        near = left.join(lists, ["level", "row", "column"], "left").withColumn("nearest", F.slice(F.sort_array(F.expr(
            f"transform(stations, s -> struct({km} AS km, s.code_station, s.mean_value))")), 1, neighbours))
        enough = F.get("nearest", neighbours - 1)["km"] < F.expr(edge_km) - 1e-6  # a millimetre for rounding
        (near.select("location_id", "lat", "lon", "level", "width", F.try_divide(total(f"{weight} * s.mean_value"), total(weight)).alias("estimate"),
                     F.coalesce(F.array_size("nearest"), F.lit(0)).cast("long").alias("stations"), F.get("nearest", 0)["km"].alias("nearest_km"),
                     (F.expr(WHOLE) | F.coalesce(enough, F.lit(False))).alias("final"))
         .write.parquet(f"{work}/{len(found)}"))
        searched = spark.read.parquet(f"{work}/{len(found)}")
        found.append(searched.where("final").select("location_id", "level.*", "estimate", "stations", "nearest_km"))
        left = searched.where("not final").select("location_id", "lat", "lon", "level", F.expr("width * 2").alias("width"))
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        stations = stations.withColumn("width", F.least(F.col("width") * 2, F.lit(WIDTHS[-1])))


def run_location_pollution_estimates(spark: SparkSession, root: str) -> DataFrame:
    return pollution_estimates(placed_daily_means(station_readings(spark, root), read_table(spark, root, "station_register")),
                               monitoring_points(spark, root))


# Reference SQL (DuckDB) for tests: all stations against all points.
LOCATION_POLLUTION_ESTIMATES_SQL = f"""
WITH m AS ({STATION_DAILY_MEANS_SQL}), placed AS (
  SELECT m.code_station, nom_poll, local_date, mean_value, lon, lat
  FROM m JOIN station_register r ON m.code_station = r.code_station AND commissioned_at <= CAST(local_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY m.code_station, nom_poll, local_date ORDER BY commissioned_at DESC, entry_id DESC) = 1
), d AS (
  SELECT location_id, code_station, nom_poll, local_date, mean_value,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS km
  FROM monitoring_points p, placed s
  QUALIFY row_number() OVER (PARTITION BY location_id, nom_poll, local_date ORDER BY km, code_station) <= 3
)
SELECT location_id, nom_poll, local_date, sum(mean_value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS estimate,
       count(*) AS stations, min(km) AS nearest_km
FROM d GROUP BY ALL
"""
