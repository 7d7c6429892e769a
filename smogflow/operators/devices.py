"""Device telemetry: decoding and per-device statistics.

A telemetry message is ``event_epoch_seconds,device,temp,humd,pres``. Device
names are kept exactly as written, so case and spaces make different devices.
Per-device aggregates are hash aggregates with partial (map-side) combining,
so a device holding a large share of the messages is pre-reduced in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions.text import DECIMAL_PATTERN, MISSING_MARKERS, comma_fields, decimal_value, stripped, utf8_text
from smogflow.functions.time import FIRST_SECOND, LAST_SECOND, day_key, epoch_micros_to_utc_ntz, utc_date_string
from smogflow.sources.tables import device_messages

MEASURES = ["temp", "humd", "pres"]


def event_micros(text: Column) -> Column:
    """Epoch seconds with a fraction, as whole microseconds (decimal arithmetic, no float error).

    Null for texts that are no number and for times outside the years 1 to 9999.
    """
    s = stripped(text)
    seconds = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(38,6)"))
    return (F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds).cast("decimal(18,6)") * F.lit(1_000_000)).cast("long")


def decode_device_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """device, temp, humd, pres and an ``error`` column; failed messages have null fields.

    Also carries ``_event_text``, the raw first field, for callers that use
    event time. The text is split once and each measure typed once, each step
    behind a generator, so that filters on the result don't repeat them.
    """
    split = messages.select(*keep, F.inline(F.array(F.struct(
        F.col("value").isNull().alias("_null"), comma_fields(utf8_text("value")).alias("_f")))))
    typed = split.select(
        *keep, "_null", F.size("_f").alias("_n"), F.get(F.col("_f"), 0).alias("_event_text"),
        F.get(F.col("_f"), 1).alias("device"),
        *[decimal_value(F.get(F.col("_f"), i + 2)).alias(m) for i, m in enumerate(MEASURES)],
        *[(F.get(F.col("_f"), i + 2).isNull() | F.trim(F.get(F.col("_f"), i + 2)).isin(*MISSING_MARKERS)).alias(f"_m_{m}")
          for i, m in enumerate(MEASURES)])
    numbers_ok = F.lit(True)
    for m in MEASURES:
        numbers_ok = numbers_ok & (F.col(f"_m_{m}") | F.col(m).isNotNull())
    error = (F.when(F.col("_null"), F.lit("null_value"))
             .when(F.col("_n") != 5, F.lit("field_count"))
             .when(~numbers_ok, F.lit("bad_number")))
    flagged = typed.select(*keep, F.inline(F.array(F.struct("device", *MEASURES, "_event_text", error.alias("error")))))
    ok = F.col("error").isNull()
    return flagged.select(*keep, *[F.when(ok, F.col(c)).alias(c) for c in ["device", *MEASURES]],
                          "error", F.when(ok, F.col("_event_text")).alias("_event_text"))


def device_message_decode(messages: DataFrame) -> DataFrame:
    return decode_device_messages(messages).drop("_event_text")


def valid_readings(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    return decode_device_messages(messages, keep).where(F.col("error").isNull()).drop("error")


def device_averages(readings: DataFrame) -> DataFrame:
    """Mean of each measure per device over all valid messages, under the measure's own name."""
    return readings.groupBy("device").agg(*[F.avg(m).alias(m) for m in MEASURES])


def device_daily_stats(messages: DataFrame) -> DataFrame:
    """Per device and UTC event date: count, temperature spread, mean humidity and pressure."""
    r = (valid_readings(messages).withColumn("_us", event_micros(F.col("_event_text")))
         .where(F.col("_us").isNotNull())
         .withColumn("date", utc_date_string(epoch_micros_to_utc_ntz(F.col("_us")))))
    return r.groupBy("device", "date").agg(
        F.count(F.lit(1)).alias("messages"), F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"), F.stddev_samp("temp").alias("temp_stddev"),
        F.avg("humd").alias("humd_mean"), F.avg("pres").alias("pres_mean"))


def device_outlier_readings(messages: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings whose temperature is more than ``k`` sample standard deviations from the device mean.

    The per-device statistics table has one row per device; AQE broadcasts it
    when its measured size is under the broadcast threshold and keeps a
    shuffle join otherwise.
    """
    r = valid_readings(messages).where(F.col("temp").isNotNull()).select("partition", "offset", "device", "temp")
    stats = r.groupBy("device").agg(F.avg("temp").alias("_mu"), F.stddev_samp("temp").alias("_sigma"))
    joined = r.join(stats, "device")
    z = (F.col("temp") - F.col("_mu")) / F.col("_sigma")
    return (joined.where((F.col("_sigma") > 0) & (F.abs(F.col("temp") - F.col("_mu")) > k * F.col("_sigma")))
            .select("partition", "offset", "device", "temp", z.alias("z")))


def late_device_messages(messages: DataFrame, max_lag_seconds: float = 600.0) -> DataFrame:
    """Messages whose broker time is more than ``max_lag_seconds`` after their event time."""
    arr = comma_fields(utf8_text("value"))
    us = event_micros(F.get(arr, 0))
    staged = (messages.where(F.size(arr) >= 2)
              .select("partition", "offset", F.get(arr, 1).alias("device"), us.alias("_us"),
                      F.col("timestamp").alias("broker_time"))
              .where(F.col("_us").isNotNull()))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("broker_time"))
    return (staged.withColumn("event_time", epoch_micros_to_utc_ntz(F.col("_us")))
            .withColumn("lag_seconds", lag_us.cast("double") / F.lit(1_000_000.0))
            .where(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
            .select("partition", "offset", "device", "event_time", "broker_time", "lag_seconds"))


def approx_device_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    r = valid_readings(messages).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return (r.groupBy("device").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("device", "n", F.col("q")[0].alias("temp_p50"), F.col("q")[1].alias("temp_p95")))


def day_partition_keys(messages: DataFrame) -> DataFrame:
    """'yyyyMMdd' UTC day of each message's broker timestamp."""
    return messages.select("partition", "offset", day_key("timestamp").alias("day"))


# --------------------------------------------------------------------------
# Query entry points


def run_device_message_decode(spark: SparkSession, root: str) -> DataFrame:
    return device_message_decode(device_messages(spark, root))


def run_device_averages(spark: SparkSession, root: str) -> DataFrame:
    return device_averages(valid_readings(device_messages(spark, root)))


def run_device_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return device_daily_stats(device_messages(spark, root))


def run_device_outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    return device_outlier_readings(device_messages(spark, root))


def run_late_device_messages(spark: SparkSession, root: str) -> DataFrame:
    return late_device_messages(device_messages(spark, root))


def run_approx_device_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_device_quantiles(device_messages(spark, root))


def run_day_partition_key(spark: SparkSession, root: str) -> DataFrame:
    return day_partition_keys(device_messages(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over device_messages, for tests

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Decoded telemetry: one row per message with its fields and the typed measures.
DEVICE_FIELDS_SQL = f"""
WITH f AS (
  SELECT "partition", "offset", "timestamp", value, string_split(decode(value), ',') AS a
  FROM device_messages
), d AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN len(a) <> 5 THEN 'field_count'
         WHEN NOT ((a[3] IS NULL OR trim(a[3]) IN ('', 'nan', 'NaN') OR regexp_full_match(trim(a[3]), '{_DEC}'))
               AND (a[4] IS NULL OR trim(a[4]) IN ('', 'nan', 'NaN') OR regexp_full_match(trim(a[4]), '{_DEC}'))
               AND (a[5] IS NULL OR trim(a[5]) IN ('', 'nan', 'NaN') OR regexp_full_match(trim(a[5]), '{_DEC}')))
           THEN 'bad_number' END AS error
  FROM f
), v AS (
  SELECT "partition", "offset", "timestamp", error, a[1] AS event_text,
    CASE WHEN error IS NULL THEN a[2] END AS device,
    CASE WHEN error IS NULL AND regexp_full_match(trim(a[3]), '{_DEC}') THEN TRY_CAST(trim(a[3]) AS DOUBLE) END AS temp,
    CASE WHEN error IS NULL AND regexp_full_match(trim(a[4]), '{_DEC}') THEN TRY_CAST(trim(a[4]) AS DOUBLE) END AS humd,
    CASE WHEN error IS NULL AND regexp_full_match(trim(a[5]), '{_DEC}') THEN TRY_CAST(trim(a[5]) AS DOUBLE) END AS pres
  FROM d
)
"""

DEVICE_MESSAGE_DECODE_SQL = DEVICE_FIELDS_SQL + """
SELECT "partition", "offset", device, temp, humd, pres, error FROM v
"""

DEVICE_AVERAGES_SQL = DEVICE_FIELDS_SQL + """
SELECT device, avg(temp) AS temp, avg(humd) AS humd, avg(pres) AS pres FROM v WHERE error IS NULL GROUP BY device
"""

DEVICE_DAILY_STATS_SQL = DEVICE_FIELDS_SQL + f"""
, t AS (
  SELECT *, make_timestamp(CAST(round(TRY_CAST(trim(event_text) AS DECIMAL(38, 6)) * 1000000) AS BIGINT)) AS event_time
  FROM v WHERE error IS NULL AND regexp_full_match(trim(event_text), '{_DEC}')
)
SELECT device, strftime(event_time, '%Y-%m-%d') AS date, count(*) AS messages, min(temp) AS temp_min,
       max(temp) AS temp_max, avg(temp) AS temp_mean, stddev_samp(temp) AS temp_stddev,
       avg(humd) AS humd_mean, avg(pres) AS pres_mean
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""

DEVICE_OUTLIER_READINGS_SQL = DEVICE_FIELDS_SQL + """
, s AS (SELECT device, avg(temp) AS mu, stddev_samp(temp) AS sigma FROM v WHERE error IS NULL AND temp IS NOT NULL GROUP BY device)
SELECT "partition", "offset", v.device, temp, (temp - mu) / sigma AS z
FROM v JOIN s ON v.device = s.device
WHERE error IS NULL AND temp IS NOT NULL AND sigma > 0 AND abs(temp - mu) > 4 * sigma
"""

LATE_DEVICE_MESSAGES_SQL = f"""
WITH f AS (
  SELECT "partition", "offset", "timestamp", string_split(decode(value), ',') AS a FROM device_messages
), t AS (
  SELECT "partition", "offset", a[2] AS device, "timestamp" AS broker_time,
         make_timestamp(CAST(round(TRY_CAST(trim(a[1]) AS DECIMAL(38, 6)) * 1000000) AS BIGINT)) AS event_time
  FROM f WHERE len(a) >= 2 AND regexp_full_match(trim(a[1]), '{_DEC}')
)
SELECT "partition", "offset", device, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM t WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 600
"""

DAY_PARTITION_KEY_SQL = """
SELECT "partition", "offset", strftime("timestamp", '%Y%m%d') AS day FROM device_messages
"""
