"""Numbers for station measurements that hold whatever arrives later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.operators.stations import PERIOD_KEY, STATION_VERSIONS_SQL, periods
from smogflow.session import new_work_dir
from smogflow.sinks.numbering import number_new
from smogflow.sources.tables import station_readings


def number_measurements(readings: DataFrame, root: str, days: list[str]) -> DataFrame:
    """Number the new measurements of ``days``, taken in the given order; returns the whole table.

    Within a run day they are numbered by station, pollutant and period.
    """
    arrival = F.array_position(F.array(*map(F.lit, days)), F.col("day"))
    first = (periods(readings.where(F.col("day").isin(*days))).groupBy(*PERIOD_KEY)
             .agg(F.min(F.struct(arrival.alias("arrival"), "day")).alias("v")).select(*PERIOD_KEY, F.col("v.day").alias("first_day"), "v.arrival"))
    return number_new(first, root, PERIOD_KEY, ["arrival", *PERIOD_KEY])


def run_lasting_measurement_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number all measurements while run days arrive out of order: even days of the month first, then the others."""
    readings, table = station_readings(spark, root), new_work_dir(spark, "measurement_numbers")
    days = sorted(r[0] for r in readings.select("day").distinct().collect())
    found = None
    for run in filter(None, ([d for d in days if int(d) % 2 == 0], [d for d in days if int(d) % 2], days[-1:])):
        found = number_measurements(readings, table, run)
    return (found if found is not None else number_measurements(readings, table, [""])).select(*PERIOD_KEY, "number", "first_day")


# Reference SQL (DuckDB) over station_readings, for tests
LASTING_MEASUREMENT_IDS_SQL = STATION_VERSIONS_SQL.split("v AS (")[0].rstrip().rstrip(",") + """
, f AS (
  SELECT code_station, poll AS nom_poll, period_start, min((CAST(day AS INTEGER) % 2, day)) AS arrival
  FROM p WHERE period_start IS NOT NULL GROUP BY ALL
)
SELECT code_station, nom_poll, period_start, arrival[2] AS first_day,
       row_number() OVER (ORDER BY arrival[1], arrival[2], code_station NULLS FIRST, nom_poll NULLS FIRST, period_start) - 1 AS number
FROM f
"""
