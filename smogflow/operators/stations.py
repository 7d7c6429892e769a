"""Station measurements: typing, republished versions and daily analytics.

Exports are republished, so the same station, pollutant and period arrives
many times. ``latest_versions`` keeps, per (code_station, pollutant, UTC
period start), the row with the greatest (day, source_file, line_no). It is a
hash aggregate over ``max(struct(...))``: partial aggregation collapses
repeated lines before the shuffle, and a station holding a large share of the
rows spreads over its many periods. After this step a (station, pollutant)
series holds at most one row per period, so the per-series windows below are
bounded by the time span, not by how often files were republished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.ids import line_uuid
from smogflow.functions.text import (
    DECIMAL_PATTERN, MISSING_MARKERS, decimal_ok, decimal_value, digits_value, integer_ok,
    integer_value, is_validated, normalized_pollutant, stripped,
)
from smogflow.functions.time import (
    has_offset_timestamp, legacy_start_date_epoch, offset_timestamp_to_utc, start_date_epoch,
    utc_date_string, utc_ntz_to_epoch,
)
from smogflow.operators.ordinal import dense_ordinals
from smogflow.session import new_work_dir
from smogflow.sinks.lake import replace_days
from smogflow.sources.tables import STATION_LINE_COLUMNS, station_readings

# Default alert thresholds in µg/m3 for the pollutants that have one.
DEFAULT_THRESHOLDS = {"NO2": 200.0, "O3": 180.0, "SO2": 350.0}

VERSION_ORDER = ["day", "source_file", "line_no"]
PERIOD_KEY = ["code_station", "nom_poll", "period_start"]


# --------------------------------------------------------------------------
# Versions


def periods(readings: DataFrame) -> DataFrame:
    """Rows whose date_debut is an ISO local time with offset, keyed by UTC period start."""
    return (readings.where(has_offset_timestamp("date_debut"))
            .withColumn("nom_poll", normalized_pollutant("nom_poll"))
            .withColumn("period_start", offset_timestamp_to_utc("date_debut"))
            .where(F.col("period_start").isNotNull()))


def latest_versions(readings: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (code_station, nom_poll, period_start): the latest version.

    Returns the key, the version's day, source_file, line_no, the ``payload``
    columns of that version, and ``versions``, the key's row count.
    """
    payload = [c for c in payload if c not in VERSION_ORDER]
    latest = F.max(F.struct(*VERSION_ORDER, *payload)).alias("v")
    return (periods(readings).groupBy(*PERIOD_KEY)
            .agg(latest, F.count(F.lit(1)).alias("versions"))
            .select(*PERIOD_KEY, *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER + payload], "versions"))


def counted_periods(readings: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Latest versions that are validated and carry a decimal value, with ``value``."""
    cols = ["valeur", "statut_valid", "date_debut"] + [c for c in (payload or []) if c not in ("valeur", "statut_valid", "date_debut")]
    return (latest_versions(readings, cols)
            .where(is_validated("statut_valid") & F.coalesce(stripped("valeur").rlike(DECIMAL_PATTERN), F.lit(False)))
            .withColumn("value", decimal_value("valeur")))


def station_latest_revision(readings: DataFrame) -> DataFrame:
    """Current row per station, pollutant and period, keeping the most recent publication."""
    v = latest_versions(readings, ["valeur", "statut_valid"])
    return v.select(*PERIOD_KEY, decimal_value("valeur").alias("valeur"),
                    digits_value("statut_valid").alias("statut_valid"),
                    *VERSION_ORDER, "versions")


def merge_latest_revision(readings: DataFrame, root: str, days: list[str] | None = None) -> DataFrame:
    """Merge run days into the table of daily winners at ``root``; returns the current state.

    The table keeps, for each run day, that day's latest version per key and
    how many it had. A rerun replaces its days, so it changes nothing, and the
    current state is resolved from all days.
    """
    latest = F.max(F.struct("source_file", "line_no", decimal_value("valeur").alias("valeur"),
                            digits_value("statut_valid").alias("statut_valid"))).alias("v")
    daily = (periods(readings).groupBy(*PERIOD_KEY, "day").agg(latest, F.count(F.lit(1)).alias("versions"))
             .select(*PERIOD_KEY, "v.*", "versions", "day"))
    replace_days(daily, root, days)
    newest = F.max(F.struct(*VERSION_ORDER, "valeur", "statut_valid")).alias("v")
    return (readings.sparkSession.read.schema(daily.schema).parquet(root).groupBy(*PERIOD_KEY)
            .agg(newest, F.sum("versions").alias("versions"))
            .select(*PERIOD_KEY, "v.valeur", "v.statut_valid", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER], "versions"))


def station_revision_log(readings: DataFrame) -> DataFrame:
    """Republications that changed a measurement's value or validation status."""
    p = periods(readings).select(*PERIOD_KEY, *VERSION_ORDER,
                                 decimal_value("valeur").alias("valeur"),
                                 digits_value("statut_valid").alias("statut_valid"))
    # Repeated lines are copies of one version; collapse them before ordering.
    versions = p.groupBy(*PERIOD_KEY, *VERSION_ORDER).agg(
        F.first("valeur").alias("valeur"), F.first("statut_valid").alias("statut_valid"))
    w = Window.partitionBy(*PERIOD_KEY).orderBy(*VERSION_ORDER)
    with_prev = (versions.withColumn("old_valeur", F.lag("valeur").over(w))
                 .withColumn("old_statut", F.lag("statut_valid").over(w))
                 .withColumn("_n", F.row_number().over(w)))
    changed = (F.col("_n") > 1) & ~(F.col("valeur").eqNullSafe(F.col("old_valeur"))
                                    & F.col("statut_valid").eqNullSafe(F.col("old_statut")))
    return with_prev.where(changed).select(
        *PERIOD_KEY, *VERSION_ORDER, "old_valeur", F.col("valeur").alias("new_valeur"),
        "old_statut", F.col("statut_valid").alias("new_statut"))


# --------------------------------------------------------------------------
# Daily analytics


def station_daily_means(readings: DataFrame) -> DataFrame:
    """Daily mean of validated measurements per station, pollutant and local date."""
    c = counted_periods(readings)
    return (c.groupBy("code_station", "nom_poll", F.substring("date_debut", 1, 10).alias("local_date"))
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("periods")))


def _threshold_map(thresholds: dict[str, float]):
    return F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])


def station_threshold_exceedances(readings: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Validated periods and those above the pollutant's threshold, per station, pollutant and month."""
    t = thresholds or DEFAULT_THRESHOLDS
    c = (counted_periods(readings).where(F.col("nom_poll").isin(*t.keys()))
         .withColumn("threshold", _threshold_map(t)[F.col("nom_poll")]))
    return (c.groupBy("code_station", "nom_poll", F.substring("date_debut", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.count(F.when(F.col("value") > F.col("threshold"), True)).alias("exceedances")))


def pollution_episodes(readings: DataFrame, thresholds: dict[str, float] | None = None,
                       max_gap_seconds: int = 3600) -> DataFrame:
    """Runs of exceeding periods, each starting at most ``max_gap_seconds`` after the previous."""
    t = thresholds or DEFAULT_THRESHOLDS
    exceeding = (counted_periods(readings).where(F.col("nom_poll").isin(*t.keys()))
                 .where(F.col("value") > _threshold_map(t)[F.col("nom_poll")])
                 .select("code_station", "nom_poll", "period_start", "value",
                         utc_ntz_to_epoch("period_start").alias("_t")))
    w = Window.partitionBy("code_station", "nom_poll").orderBy("_t")
    gap = F.col("_t") - F.lag("_t").over(w)
    flagged = exceeding.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_seconds), 1).otherwise(0))
    numbered = flagged.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("code_station", "nom_poll", "_episode")
            .agg(F.min("period_start").alias("episode_start"), F.max("period_start").alias("last_start"),
                 F.count(F.lit(1)).alias("periods"), F.max("value").alias("peak"))
            .drop("_episode"))


def ozone_eight_hour_max(readings: DataFrame, min_periods: int = 6) -> DataFrame:
    """Daily maximum of the eight-hour running mean of validated ozone per station."""
    o3 = (counted_periods(readings.where(normalized_pollutant("nom_poll") == "O3"))
          .select("code_station", "period_start", "value", utc_ntz_to_epoch("period_start").alias("_t")))
    # Frame (t - 8 h, t] over epoch seconds.
    w = Window.partitionBy("code_station").orderBy("_t").rangeBetween(-8 * 3600 + 1, 0)
    windows = (o3.withColumn("_n", F.count("value").over(w)).withColumn("_mean", F.avg("value").over(w))
               .where(F.col("_n") >= min_periods))
    return (windows.groupBy("code_station", utc_date_string("period_start").alias("date"))
            .agg(F.max("_mean").alias("max_8h"), F.count(F.lit(1)).alias("windows")))


def station_hour_completeness(readings: DataFrame) -> DataFrame:
    """Share of a UTC day's 24 hours holding a validated value, per station and pollutant."""
    c = counted_periods(readings)
    return (c.groupBy("code_station", "nom_poll", utc_date_string("period_start").alias("date"))
            .agg(F.count_distinct(F.hour("period_start")).cast("int").alias("hours_present"))
            .withColumn("completeness", F.col("hours_present") / F.lit(24.0)))


# --------------------------------------------------------------------------
# Station attributes


ATTRIBUTES = ["nom_station", "nom_com", "nom_dept", "typologie", "influence"]


def _tuple_changed(cols, w) -> F.Column:
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    return F.when(F.lag(F.lit(1)).over(w).isNull() | ~same, 1).otherwise(0)


def station_attribute_history(readings: DataFrame, lines_per_block: int = 100_000) -> DataFrame:
    """Versioned history of each station's descriptive attributes (one row per unbroken version).

    Runs of equal attributes are found first inside blocks of at most
    ``lines_per_block`` consecutive line numbers of one (station, file), so no
    window group grows with a hot station or a large file; the much smaller
    run table is then ordered per station, merging equal neighbouring runs.
    """
    rows = readings.select("code_station", *VERSION_ORDER, *ATTRIBUTES,
                           F.floor(F.col("line_no") / lines_per_block).alias("_block"))
    w_file = Window.partitionBy("code_station", "day", "source_file", "_block").orderBy("line_no")
    runs = (rows.withColumn("_new", _tuple_changed(ATTRIBUTES, w_file))
            .withColumn("_run", F.sum("_new").over(w_file.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("code_station", "day", "source_file", "_block", "_run")
            .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("rows"),
                 *[F.first(c, ignorenulls=False).alias(c) for c in ATTRIBUTES]))
    w_station = Window.partitionBy("code_station").orderBy(*VERSION_ORDER)
    versions = (runs.withColumn("_new", _tuple_changed(ATTRIBUTES, w_station))
                .withColumn("version", F.sum("_new").over(w_station.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    per_version = (versions.groupBy("code_station", "version")
                   .agg(F.min(F.struct(*VERSION_ORDER, *ATTRIBUTES)).alias("first"), F.sum("rows").alias("rows")))
    w_next = Window.partitionBy("code_station").orderBy("version")
    return (per_version.select("code_station", "version", F.col("first.day").alias("valid_from"),
                               *[F.col(f"first.{c}").alias(c) for c in ATTRIBUTES], F.col("rows").cast("long").alias("rows"))
            .withColumn("valid_to", F.lead("valid_from").over(w_next))
            .select("code_station", "version", "valid_from", "valid_to", *ATTRIBUTES, "rows"))


def station_directory(readings: DataFrame) -> DataFrame:
    """Current directory: latest attributes, first and last run day and activity counts per station."""
    latest = F.max(F.struct(*VERSION_ORDER, *ATTRIBUTES, "geo_point_2d")).alias("v")
    return (readings.groupBy("code_station")
            .agg(latest, F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(normalized_pollutant("nom_poll")).alias("pollutants"))
            .select("code_station", *[F.col(f"v.{c}").alias(c) for c in ATTRIBUTES + ["geo_point_2d"]],
                    "first_day", "last_day", "lines", "pollutants"))


# --------------------------------------------------------------------------
# Typing lines and quarantine


def _point_ok(c="geo_point_2d") -> F.Column:
    parts = F.split(F.col(c), ",", -1)
    two_numbers = (F.size(parts) == 2) & stripped(F.get(parts, 0)).rlike(DECIMAL_PATTERN) \
        & stripped(F.get(parts, 1)).rlike(DECIMAL_PATTERN)
    return F.col(c).isNull() | F.coalesce(two_numbers, F.lit(False))


QUARANTINE_CHECKS = [
    ("geo_point_2d", lambda: _point_ok("geo_point_2d")),
    ("insee_com", lambda: integer_ok("insee_com")),
    ("id_poll_ue", lambda: integer_ok("id_poll_ue")),
    ("valeur", lambda: decimal_ok("valeur")),
    ("statut_valid", lambda: integer_ok("statut_valid")),
    ("code_epci", lambda: integer_ok("code_epci")),
]


def first_failing_field() -> F.Column:
    """Name of the first field that cannot be typed, or null when the line types cleanly."""
    expr = F.lit(None).cast("string")
    for name, check in reversed(QUARANTINE_CHECKS):
        expr = F.when(~check(), F.lit(name)).otherwise(expr)
    return expr


def quarantined_lines(readings: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with the first failing field as reason."""
    return readings.withColumn("reason", first_failing_field()).where(F.col("reason").isNotNull())


def station_quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined line counts per run day and reason."""
    return quarantined.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("lines"))


def typed_lines(readings: DataFrame) -> DataFrame:
    """Station lines typed as measurements; lines that do not type cleanly are dropped.

    lon and lat come from geo_point_2d split at its single comma; numbers
    ignore surrounding spaces and the missing markers give null.
    """
    parts = F.split(F.col("geo_point_2d"), ",", -1)
    point_ok = F.col("geo_point_2d").isNull() | F.coalesce(
        (F.size(parts) == 2) & decimal_ok(F.get(parts, 0)) & decimal_ok(F.get(parts, 1)), F.lit(False))
    ok = point_ok
    for c in ("valeur",):
        ok = ok & decimal_ok(c)
    for c in ("insee_com", "id_poll_ue", "statut_valid", "code_epci"):
        ok = ok & integer_ok(c)
    return (readings.where(ok).select(
        "source_file", "line_no", "day",
        decimal_value(F.get(parts, 0)).alias("lon"), decimal_value(F.get(parts, 1)).alias("lat"),
        "nom_dept", "nom_com", integer_value("insee_com").alias("insee_com"), "nom_station", "code_station",
        "typologie", "influence", "nom_poll", integer_value("id_poll_ue").alias("id_poll_ue"),
        decimal_value("valeur").alias("valeur"), "unite", "date_debut", "date_fin",
        integer_value("statut_valid").alias("statut_valid"), integer_value("code_epci").alias("code_epci")))


def numeric_cast(readings: DataFrame) -> DataFrame:
    """Value and municipality code as numbers, each with a flag for unreadable text."""
    return readings.select(
        "source_file", "line_no",
        decimal_value("valeur").alias("valeur"), decimal_ok("valeur", MISSING_MARKERS).alias("valeur_ok"),
        integer_value("insee_com").alias("insee_com"), integer_ok("insee_com", ("",)).alias("insee_ok"))


def measurement_enrich(readings: DataFrame) -> DataFrame:
    """Typed measurements with a stable UUID-form id and the epoch day of the period start."""
    statut = stripped("statut_valid")
    ok = decimal_ok("valeur") & (F.col("statut_valid").isNull() | F.coalesce(statut.rlike(r"^[0-9]+$") & statut.try_cast("int").isNotNull(), F.lit(False)))
    return readings.where(ok).select(
        "source_file", "line_no", "code_station", "nom_poll",
        decimal_value("valeur").alias("valeur"), digits_value("statut_valid").alias("statut_valid"),
        line_uuid().alias("uuid"), start_date_epoch("date_debut").alias("data_date"))


def start_dates(readings: DataFrame) -> DataFrame:
    return readings.select("source_file", "line_no", "date_debut",
                           start_date_epoch("date_debut").alias("data_date"))


def legacy_start_dates(readings: DataFrame) -> DataFrame:
    return readings.select("source_file", "line_no", "date_debut",
                           legacy_start_date_epoch("date_debut").alias("legacy_date"))


def document_ordinal_ids(readings: DataFrame) -> DataFrame:
    """Dense 0-based ids in (day, source_file, line_no) order."""
    return dense_ordinals(readings.select("source_file", "line_no", "day"), VERSION_ORDER).select("source_file", "line_no", "_id")


# --------------------------------------------------------------------------
# Approximate statistics


def approx_station_count_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per run day."""
    return readings.groupBy("day").agg(F.approx_count_distinct("code_station", rsd).cast("double").alias("approx_stations"))


def approx_pollutant_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of measured values per pollutant."""
    vals = readings.where(F.coalesce(stripped("valeur").rlike(DECIMAL_PATTERN), F.lit(False))).select(
        normalized_pollutant("nom_poll").alias("nom_poll"), decimal_value("valeur").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("nom_poll").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("nom_poll", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def station_network_daily_summary(readings: DataFrame) -> DataFrame:
    """Per run day: active stations, lines, pollutants, and the shares of validated and numeric lines.

    A daily health view of the exports: a drop in stations or in the
    validated share flags a problem with that day's files.
    """
    validated = F.when(is_validated("statut_valid"), 1).otherwise(0)
    numeric = F.when(F.coalesce(stripped("valeur").rlike(DECIMAL_PATTERN), F.lit(False)), 1).otherwise(0)
    return (readings.groupBy("day")
            .agg(F.count_distinct("code_station").alias("stations"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(normalized_pollutant("nom_poll")).alias("pollutants"),
                 (F.sum(validated) / F.count(F.lit(1))).alias("validated_share"),
                 (F.sum(numeric) / F.count(F.lit(1))).alias("numeric_share")))


# --------------------------------------------------------------------------
# Query entry points: (spark, tables root) -> DataFrame


def run_station_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_means(station_readings(spark, root))


def run_station_threshold_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return station_threshold_exceedances(station_readings(spark, root))


def run_pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    return pollution_episodes(station_readings(spark, root))


def run_ozone_eight_hour_max(spark: SparkSession, root: str) -> DataFrame:
    return ozone_eight_hour_max(station_readings(spark, root))


def run_station_hour_completeness(spark: SparkSession, root: str) -> DataFrame:
    return station_hour_completeness(station_readings(spark, root))


def run_station_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    return merge_latest_revision(station_readings(spark, root), new_work_dir(spark, "revisions"))


def run_station_revision_log(spark: SparkSession, root: str) -> DataFrame:
    return station_revision_log(station_readings(spark, root))


def run_station_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    return station_attribute_history(station_readings(spark, root))


def run_station_directory(spark: SparkSession, root: str) -> DataFrame:
    return station_directory(station_readings(spark, root))


def run_numeric_cast(spark: SparkSession, root: str) -> DataFrame:
    return numeric_cast(station_readings(spark, root))


def run_measurement_enrich(spark: SparkSession, root: str) -> DataFrame:
    return measurement_enrich(station_readings(spark, root))


def run_start_date_epoch(spark: SparkSession, root: str) -> DataFrame:
    return start_dates(station_readings(spark, root))


def run_start_date_legacy_epoch(spark: SparkSession, root: str) -> DataFrame:
    return legacy_start_dates(station_readings(spark, root))


def run_document_ordinal_id(spark: SparkSession, root: str) -> DataFrame:
    return document_ordinal_ids(station_readings(spark, root))


def run_approx_station_count_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_station_count_per_day(station_readings(spark, root))


def run_approx_pollutant_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_pollutant_quantiles(station_readings(spark, root))


def run_station_network_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return station_network_daily_summary(station_readings(spark, root))


def run_sql_view_query(spark: SparkSession, root: str, view: str = "station_readings",
                       predicate: str | None = None) -> DataFrame:
    """Expose station_readings as a view and run the optional predicate on it."""
    from smogflow.operators.views import view_query
    return view_query(station_readings(spark, root).select(*STATION_LINE_COLUMNS), view, predicate)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the station_readings table, for tests


DECIMAL_SQL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Latest version per (station, pollutant, UTC period start), with the key's version count.
STATION_VERSIONS_SQL = f"""
WITH p AS (
  SELECT *, upper(trim(nom_poll)) AS poll,
    try_strptime(substr(date_debut, 1, 19), '%Y-%m-%dT%H:%M:%S')
      - to_minutes(CAST((CASE WHEN substr(date_debut, 20, 1) = '-' THEN -1 ELSE 1 END)
          * (TRY_CAST(substr(date_debut, 21, 2) AS INTEGER) * 60 + TRY_CAST(substr(date_debut, 24, 2) AS INTEGER)) AS BIGINT))
      AS period_start
  FROM station_readings
  WHERE regexp_full_match(date_debut, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}')
),
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code_station, poll, period_start
                                 ORDER BY day DESC, source_file DESC, line_no DESC) AS rn,
              count(*) OVER (PARTITION BY code_station, poll, period_start) AS versions
    FROM p WHERE period_start IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT *, TRY_CAST(trim(valeur) AS DOUBLE) AS value FROM v
  WHERE trim(statut_valid) = '1' AND regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}')
)
"""

STATION_DAILY_MEANS_SQL = STATION_VERSIONS_SQL + """
SELECT code_station, poll AS nom_poll, substr(date_debut, 1, 10) AS local_date,
       avg(value) AS mean_value, count(*) AS periods
FROM c GROUP BY ALL
"""

STATION_THRESHOLD_EXCEEDANCES_SQL = STATION_VERSIONS_SQL + """
SELECT code_station, poll AS nom_poll, substr(date_debut, 1, 7) AS month, count(*) AS periods,
       count(*) FILTER (WHERE value > CASE poll WHEN 'NO2' THEN 200 WHEN 'O3' THEN 180 WHEN 'SO2' THEN 350 END) AS exceedances
FROM c WHERE poll IN ('NO2', 'O3', 'SO2') GROUP BY ALL
"""

STATION_HOUR_COMPLETENESS_SQL = STATION_VERSIONS_SQL + """
SELECT code_station, poll AS nom_poll, strftime(period_start, '%Y-%m-%d') AS date,
       CAST(count(DISTINCT hour(period_start)) AS INTEGER) AS hours_present,
       count(DISTINCT hour(period_start)) / 24.0 AS completeness
FROM c GROUP BY ALL
"""

POLLUTION_EPISODES_SQL = STATION_VERSIONS_SQL + """
, e AS (
  SELECT code_station, poll, period_start, value FROM c
  WHERE value > CASE poll WHEN 'NO2' THEN 200 WHEN 'O3' THEN 180 WHEN 'SO2' THEN 350 END
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR period_start - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY code_station, poll ORDER BY period_start) AS episode
  FROM (SELECT *, lag(period_start) OVER (PARTITION BY code_station, poll ORDER BY period_start) AS prev FROM e)
)
SELECT code_station, poll AS nom_poll, min(period_start) AS episode_start, max(period_start) AS last_start,
       count(*) AS periods, max(value) AS peak
FROM g GROUP BY code_station, poll, episode
"""

OZONE_EIGHT_HOUR_MAX_SQL = STATION_VERSIONS_SQL + """
, w AS (
  SELECT code_station, period_start,
         count(value) OVER r AS n, avg(value) OVER r AS m
  FROM c WHERE poll = 'O3'
  WINDOW r AS (PARTITION BY code_station ORDER BY period_start
               RANGE BETWEEN INTERVAL '7 hours 59 minutes 59 seconds' PRECEDING AND CURRENT ROW)
)
SELECT code_station, strftime(period_start, '%Y-%m-%d') AS date, max(m) AS max_8h, count(*) AS windows
FROM w WHERE n >= 6 GROUP BY ALL
"""

STATION_LATEST_REVISION_SQL = STATION_VERSIONS_SQL + f"""
SELECT code_station, poll AS nom_poll, period_start,
       CASE WHEN regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}') THEN TRY_CAST(trim(valeur) AS DOUBLE) END AS valeur,
       CASE WHEN regexp_full_match(trim(statut_valid), '[0-9]+') THEN TRY_CAST(trim(statut_valid) AS INTEGER) END AS statut_valid,
       day, source_file, line_no, versions
FROM v
"""

STATION_REVISION_LOG_SQL = STATION_VERSIONS_SQL.split("v AS (")[0].rstrip().rstrip(",") + f"""
, t AS (
  SELECT DISTINCT code_station, poll, period_start, day, source_file, line_no,
    CASE WHEN regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}') THEN TRY_CAST(trim(valeur) AS DOUBLE) END AS val,
    CASE WHEN regexp_full_match(trim(statut_valid), '[0-9]+') THEN TRY_CAST(trim(statut_valid) AS INTEGER) END AS st
  FROM p WHERE period_start IS NOT NULL
), l AS (
  SELECT *, lag(val) OVER o AS old_valeur, lag(st) OVER o AS old_statut, row_number() OVER o AS n
  FROM t WINDOW o AS (PARTITION BY code_station, poll, period_start ORDER BY day, source_file, line_no)
)
SELECT code_station, poll AS nom_poll, period_start, day, source_file, line_no,
       old_valeur, val AS new_valeur, old_statut, st AS new_statut
FROM l WHERE n > 1 AND (val IS DISTINCT FROM old_valeur OR st IS DISTINCT FROM old_statut)
"""

STATION_DIRECTORY_SQL = """
SELECT code_station,
       arg_max(nom_station, (day, source_file, line_no)) AS nom_station,
       arg_max(nom_com, (day, source_file, line_no)) AS nom_com,
       arg_max(nom_dept, (day, source_file, line_no)) AS nom_dept,
       arg_max(typologie, (day, source_file, line_no)) AS typologie,
       arg_max(influence, (day, source_file, line_no)) AS influence,
       arg_max(geo_point_2d, (day, source_file, line_no)) AS geo_point_2d,
       min(day) AS first_day, max(day) AS last_day, count(*) AS lines,
       count(DISTINCT upper(trim(nom_poll))) AS pollutants
FROM station_readings GROUP BY code_station
"""

STATION_ATTRIBUTE_HISTORY_SQL = """
WITH o AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR (nom_station, nom_com, nom_dept, typologie, influence) IS DISTINCT FROM
                      (lag(nom_station) OVER w, lag(nom_com) OVER w, lag(nom_dept) OVER w,
                       lag(typologie) OVER w, lag(influence) OVER w)
                 THEN 1 ELSE 0 END AS new_version
  FROM station_readings WINDOW w AS (PARTITION BY code_station ORDER BY day, source_file, line_no)
), n AS (
  SELECT *, sum(new_version) OVER (PARTITION BY code_station ORDER BY day, source_file, line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM o
), g AS (
  SELECT code_station, CAST(version AS INTEGER) AS version, min(day) AS valid_from,
         arg_min(nom_station, (day, source_file, line_no)) AS nom_station,
         arg_min(nom_com, (day, source_file, line_no)) AS nom_com,
         arg_min(nom_dept, (day, source_file, line_no)) AS nom_dept,
         arg_min(typologie, (day, source_file, line_no)) AS typologie,
         arg_min(influence, (day, source_file, line_no)) AS influence,
         count(*) AS rows
  FROM n GROUP BY code_station, version
)
SELECT code_station, version, valid_from, lead(valid_from) OVER (PARTITION BY code_station ORDER BY version) AS valid_to,
       nom_station, nom_com, nom_dept, typologie, influence, rows
FROM g
"""

NUMERIC_CAST_SQL = f"""
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}') THEN TRY_CAST(trim(valeur) AS DOUBLE) END AS valeur,
  valeur IS NULL OR trim(valeur) IN ('', 'nan', 'NaN') OR regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}') AS valeur_ok,
  CASE WHEN regexp_full_match(trim(insee_com), '[+-]?[0-9]+') THEN TRY_CAST(trim(insee_com) AS INTEGER) END AS insee_com,
  insee_com IS NULL OR trim(insee_com) = ''
    OR (regexp_full_match(trim(insee_com), '[+-]?[0-9]+') AND TRY_CAST(trim(insee_com) AS INTEGER) IS NOT NULL) AS insee_ok
FROM station_readings
"""

START_DATE_EPOCH_SQL = """
SELECT source_file, line_no, date_debut,
  CASE WHEN regexp_full_match(substr(date_debut, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(epoch(try_strptime(substr(date_debut, 1, 10), '%Y-%m-%d')) AS BIGINT) END AS data_date
FROM station_readings
"""

START_DATE_LEGACY_EPOCH_SQL = """
SELECT source_file, line_no, date_debut,
  CASE WHEN regexp_full_match(substr(date_debut, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND TRY_CAST(substr(date_debut, 6, 2) AS INTEGER) <= 59
         AND TRY_CAST(substr(date_debut, 9, 2) AS INTEGER) BETWEEN 1 AND 31
         AND TRY_CAST(substr(date_debut, 1, 4) AS INTEGER) >= 1
       THEN CAST(epoch(make_date(TRY_CAST(substr(date_debut, 1, 4) AS INTEGER), 1, 1)) AS BIGINT)
            + (TRY_CAST(substr(date_debut, 9, 2) AS BIGINT) - 1) * 86400 + TRY_CAST(substr(date_debut, 6, 2) AS BIGINT) * 60
  END AS legacy_date
FROM station_readings
"""

SQL_VIEW_QUERY_SQL = """
SELECT source_file, line_no, day, geo_point_2d, nom_dept, nom_com, insee_com, nom_station, code_station,
       typologie, influence, nom_poll, id_poll_ue, valeur, unite, date_debut, date_fin, statut_valid,
       code_epci, code_zone
FROM station_readings
"""

DOCUMENT_ORDINAL_ID_SQL = """
SELECT source_file, line_no, row_number() OVER (ORDER BY day, source_file, line_no) - 1 AS _id
FROM station_readings
"""

_INT_OK = "({c} IS NULL OR trim({c}) IN ('', 'nan', 'NaN') OR (regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL))"
_DEC_OK = "({c} IS NULL OR trim({c}) IN ('', 'nan', 'NaN') OR regexp_full_match(trim({c}), '" + DECIMAL_SQL_PATTERN + "'))"
_POINT_OK = ("(geo_point_2d IS NULL OR (len(string_split(geo_point_2d, ',')) = 2"
             " AND regexp_full_match(trim(string_split(geo_point_2d, ',')[1]), '" + DECIMAL_SQL_PATTERN + "')"
             " AND regexp_full_match(trim(string_split(geo_point_2d, ',')[2]), '" + DECIMAL_SQL_PATTERN + "')))")

STATION_QUARANTINE_REPORT_SQL = f"""
WITH r AS (
  SELECT day, CASE
    WHEN NOT {_POINT_OK} THEN 'geo_point_2d'
    WHEN NOT {_INT_OK.format(c='insee_com')} THEN 'insee_com'
    WHEN NOT {_INT_OK.format(c='id_poll_ue')} THEN 'id_poll_ue'
    WHEN NOT {_DEC_OK.format(c='valeur')} THEN 'valeur'
    WHEN NOT {_INT_OK.format(c='statut_valid')} THEN 'statut_valid'
    WHEN NOT {_INT_OK.format(c='code_epci')} THEN 'code_epci' END AS reason
  FROM station_readings
)
SELECT day, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

STATION_NETWORK_DAILY_SUMMARY_SQL = f"""
SELECT day, count(DISTINCT code_station) AS stations, count(*) AS lines,
       count(DISTINCT upper(trim(nom_poll))) AS pollutants,
       avg(CASE WHEN trim(statut_valid) = '1' THEN 1 ELSE 0 END) AS validated_share,
       avg(CASE WHEN regexp_full_match(trim(valeur), '{DECIMAL_SQL_PATTERN}') THEN 1 ELSE 0 END) AS numeric_share
FROM station_readings GROUP BY day
"""
