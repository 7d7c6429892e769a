"""Alerts and reports for the public: exceedance alerts, municipal air index, registered coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.text import DECIMAL_PATTERN, decimal_value, is_validated, stripped
from smogflow.functions.time import epoch_to_utc_ntz, offset_timestamp_to_utc, utc_ntz_to_epoch
from smogflow.operators.comparison import haversine_km
from smogflow.operators.stations import DEFAULT_THRESHOLDS, counted_periods, periods
from smogflow.sources.tables import read_table, station_readings

# Upper limits of the air-quality classes 1 to 5 in µg/m3.
CLASS_LIMITS = {
    "NO2": [40, 90, 120, 230, 340],
    "O3": [50, 100, 130, 240, 380],
    "SO2": [100, 200, 350, 500, 750],
    "PM10": [20, 40, 50, 100, 150],
    "PM2.5": [10, 20, 25, 50, 75],
}
# Particles count by their daily mean, gases by their highest hour.
BY_MEAN = ["PM10", "PM2.5"]


def counted_hours(hours: DataFrame) -> DataFrame:
    """Each station's and pollutant's validated hours with a numeric ``value``; an hour sent again counts as last sent."""
    key = ["code_station", "nom_poll", "period_start"]
    latest = (periods(hours).dropna(subset=key).groupBy(*key)
              .agg(F.max(F.struct("line_id", "valeur", "statut_valid")).alias("v")))
    return (latest.where(is_validated("v.statut_valid")).select(*key, decimal_value("v.valeur").alias("value"))
            .where("value IS NOT NULL"))


def exceedance_alerts(hours: DataFrame, thresholds: dict[str, float] | None = None, least_hours: int = 3) -> DataFrame:
    """Runs of at least ``least_hours`` consecutive validated hours above the pollutant's threshold.

    An hour sent again counts as last sent. A missing or uncounted hour ends
    the run.
    """
    limits = F.create_map(*[F.lit(x) for item in (thresholds or DEFAULT_THRESHOLDS).items() for x in item])
    above = (counted_hours(hours).where(F.col("value") > F.try_element_at(limits, F.col("nom_poll")))
             .withColumn("second", utc_ntz_to_epoch("period_start")).withColumn("past_hour", F.expr("pmod(second, 3600)")))
    # Within a run the hour and the row number rise together, so their difference names the run.
    place = F.row_number().over(Window.partitionBy("code_station", "nom_poll", "past_hour").orderBy("second"))
    runs = above.withColumn("run", F.col("second") - 3600 * place).groupBy("code_station", "nom_poll", "past_hour", "run")
    return (runs.agg(F.min("period_start").alias("alert_start"), epoch_to_utc_ntz(F.max("second") + 3600).alias("alert_end"),
                     F.count(F.lit(1)).alias("hours"))
            .where(F.col("hours") >= least_hours).drop("past_hour", "run"))


def municipal_air_index(readings: DataFrame, limits: dict[str, list[float]] | None = None) -> DataFrame:
    """Daily air-quality class, 1 to 6, per municipality and the pollutant that causes it."""
    limits = limits or CLASS_LIMITS
    known = F.create_map(*[x for p, ls in limits.items() for x in (F.lit(p), F.array(*[F.lit(float(v)) for v in ls]))])
    level = F.when(F.col("nom_poll").isin(BY_MEAN), F.round(F.avg("value"), 6)).otherwise(F.max("value"))
    levels = (counted_periods(readings, ["insee_com"]).withColumn("insee_com", F.trim("insee_com"))
              .where(F.col("code_station").isNotNull() & (F.col("insee_com") != "") & F.col("nom_poll").isin(*limits))
              .groupBy("insee_com", "code_station", "nom_poll", F.substring("date_debut", 1, 10).alias("local_date"))
              .agg(level.alias("level")))
    exceeded = F.size(F.filter(known[F.col("nom_poll")], lambda limit: F.col("level") > limit))
    worst = F.min(F.struct((-1 - exceeded).alias("order"), "nom_poll")).alias("worst")
    return (levels.groupBy("insee_com", "local_date").agg(worst, F.count_distinct("code_station").alias("stations"))
            .select("insee_com", "local_date", (-F.col("worst.order")).alias("air_index"), "worst.nom_poll", "stations"))


def station_register_match(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Each station line with the register entry in force at its period, or why there is none.

    The register's few entries per station travel together, so that a line
    meets one row whatever the number of entries.
    """
    entries = register.groupBy("code_station").agg(F.collect_list(F.struct("commissioned_at", "entry_id", "lon", "lat")).alias("entries"))
    start, parts = offset_timestamp_to_utc("date_debut"), F.split("geo_point_2d", ",", -1)
    own = lambda i: F.when((F.size(parts) == 2) & stripped(F.get(parts, 0)).rlike(DECIMAL_PATTERN)
                           & stripped(F.get(parts, 1)).rlike(DECIMAL_PATTERN), decimal_value(F.get(parts, i)))
    found = (readings.select("source_file", "line_no", "code_station", start.alias("start"), own(0).alias("own_lon"), own(1).alias("own_lat"))
             .join(entries, "code_station", "left")
             .withColumn("entry", F.array_max(F.filter("entries", lambda e: e["commissioned_at"].cast("timestamp_ntz") <= F.col("start")))))
    status = (F.when(F.col("entries").isNull(), "unregistered").when(F.col("start").isNull(), "undated")
              .when(F.col("entry").isNull(), "early").otherwise("matched"))
    return (found.select("source_file", "line_no", status.alias("status"), "entry.entry_id", "entry.lon", "entry.lat", "own_lon", "own_lat")
            .withColumn("distance_km", F.round(haversine_km("lat", "lon", "own_lat", "own_lon"), 3)).drop("own_lon", "own_lat"))


def hour_series(hours: DataFrame, longest_gap: int = 2) -> DataFrame:
    """Every hour from a series' first to its last measurement, with gaps of at most ``longest_gap`` hours filled.

    A filled value lies on the straight line between the measurements around
    its gap; the hours of longer gaps have none. Periods that don't start on
    the hour are left out.
    """
    measured = counted_hours(hours).withColumn("second", utc_ntz_to_epoch("period_start")).where(
        (F.expr("pmod(second, 3600)") == 0) & (F.date_trunc("second", "period_start").cast("timestamp_ntz") == F.col("period_start")))
    series = Window.partitionBy("code_station", "nom_poll").orderBy("second")
    between = (measured.withColumn("next", F.lead("second").over(series)).withColumn("next_value", F.lead("value").over(series))
               .withColumn("steps", F.coalesce((F.col("next") - F.col("second")).cast("long"), F.lit(3600)) / 3600)
               .withColumn("step", F.explode(F.expr("sequence(0L, bigint(steps) - 1)"))))
    short = F.col("steps") - 1 <= longest_gap
    line = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / F.col("steps")
    return between.select(
        "code_station", "nom_poll", epoch_to_utc_ntz(F.col("second") + 3600 * F.col("step")).alias("period_start"),
        F.when(F.col("step") == 0, F.col("value")).when(short, line).alias("value"),
        F.when(F.col("step") == 0, "measured").when(short, "filled").otherwise("missing").alias("origin"))


def run_hour_series(spark: SparkSession, root: str) -> DataFrame:
    return hour_series(read_table(spark, root, "station_hours"))


def run_exceedance_alerts(spark: SparkSession, root: str) -> DataFrame:
    return exceedance_alerts(read_table(spark, root, "station_hours"))


def run_municipal_air_index(spark: SparkSession, root: str) -> DataFrame:
    return municipal_air_index(station_readings(spark, root))


def run_station_register_match(spark: SparkSession, root: str) -> DataFrame:
    return station_register_match(station_readings(spark, root), read_table(spark, root, "station_register"))
