"""Device figures for any period from one stored state per device and day.

A state holds a day's counts, sum, extremes and a quantile sketch of the
temperature. States add up in any order, so a month or a year is computed from
its days' states, without its messages. Merged KLL sketches of this size keep
the rank of a quantile within 1% of the readings, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions.time import epoch_micros_to_utc_ntz, utc_date_string
from smogflow.operators.devices import DEVICE_DAILY_STATS_SQL, event_micros, valid_readings
from smogflow.session import new_work_dir
from smogflow.sinks.lake import replace_days
from smogflow.sources.tables import device_messages

SKETCH_SIZE = 800
STATE_SCHEMA = ("device string, messages long, temps long, temp_sum double, temp_min double, temp_max double, "
                "temp_sketch binary, date string")


def daily_states(messages: DataFrame) -> DataFrame:
    """One state for each device and UTC event date."""
    readings = (valid_readings(messages).withColumn("_us", event_micros(F.col("_event_text"))).where("_us is not null")
                .withColumn("date", utc_date_string(epoch_micros_to_utc_ntz(F.col("_us")))))
    return readings.groupBy("device", "date").agg(
        F.count("*").alias("messages"), F.count("temp").alias("temps"), F.sum("temp").alias("temp_sum"), F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"), F.kll_sketch_agg_double("temp", SKETCH_SIZE).alias("temp_sketch"))


def store_states(messages: DataFrame, root: str, dates: list[str] | None = None) -> None:
    """Compute the states of ``dates`` (default: all in ``messages``) and replace only those in the table at ``root``."""
    states = daily_states(messages)
    replace_days(states if dates is None else states.where(F.col("date").isin(*dates)), root, dates, "date")


def period_stats(states: DataFrame) -> DataFrame:
    """Each device's figures by week (from Monday), by month and over all its days, from stored states."""
    date = F.to_date("date")
    starts = {"week": F.date_trunc("week", date), "month": F.date_trunc("month", date), "all": F.lit(None)}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.date_format(start, "yyyy-MM-dd").alias("start")) for name, start in starts.items()])
    merged = (states.withColumn("p", F.explode(periods)).groupBy("device", "p").agg(
        F.min("date").alias("first"), F.sum("messages").alias("messages"), (F.sum("temp_sum") / F.nullif(F.sum("temps"), F.lit(0))).alias("temp_mean"),
        F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"), F.sum("temps").alias("temps"),
        F.kll_merge_agg_double("temp_sketch", SKETCH_SIZE).alias("sketch")))
    quantile = lambda q: F.when(F.col("temps") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select("device", "p.period", F.coalesce("p.start", "first").alias("period_start"), "messages", "temp_mean", "temp_min",
                         "temp_max", quantile(0.5).alias("temp_median"), quantile(0.95).alias("temp_p95"))


def run_device_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Store the states of all days, then derive every period from them alone."""
    table = new_work_dir(spark, "device_states")
    store_states(device_messages(spark, root), table)
    return period_stats(spark.read.schema(STATE_SCHEMA).parquet(table))


# Reference SQL (DuckDB) over device_messages, for tests: every column but the approximate quantiles
DEVICE_PERIOD_EXACT_SQL = DEVICE_DAILY_STATS_SQL.split("SELECT device, strftime")[0] + """
, dated AS (SELECT device, temp, CAST(event_time AS DATE) AS date FROM t WHERE event_time IS NOT NULL)
, s AS (
  SELECT device, temp, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS start FROM dated
  UNION ALL SELECT device, temp, 'month', CAST(date_trunc('month', date) AS DATE) FROM dated
  UNION ALL SELECT device, temp, 'all', min(date) OVER (PARTITION BY device) FROM dated
)
SELECT device, period, strftime(start, '%Y-%m-%d') AS period_start, count(*) AS messages,
       avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max
FROM s GROUP BY ALL
"""
