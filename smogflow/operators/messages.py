"""Station messages: encoding export lines, decoding message values, and ids.

A station message is 17 comma-joined fields: lon, lat, nom_dept, nom_com,
insee_com, nom_station, code_station, typologie, influence, nom_poll,
id_poll_ue, valeur, unite, date_debut, date_fin, statut_valid, code_epci.
The same expressions decode batch tables and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.functions.ids import message_uuid
from smogflow.functions.text import (
    MISSING_MARKERS, comma_fields, csv_field, decimal_ok, decimal_value, integer_ok, integer_value, utf8_text,
)
from smogflow.functions.time import start_date_epoch
from smogflow.sources.tables import device_messages, station_messages, station_readings

STATION_FIELDS = [
    "lon", "lat", "nom_dept", "nom_com", "insee_com", "nom_station", "code_station", "typologie",
    "influence", "nom_poll", "id_poll_ue", "valeur", "unite", "date_debut_string", "date_fin_string",
    "statut_valid", "code_epci",
]
DOUBLE_FIELDS = {"lon", "lat", "valeur"}
INT_FIELDS = {"insee_com", "id_poll_ue", "statut_valid", "code_epci"}

# Fields of a message in the order of the export's columns after the point.
LINE_FIELDS_AFTER_POINT = [
    "nom_dept", "nom_com", "insee_com", "nom_station", "code_station", "typologie", "influence",
    "nom_poll", "id_poll_ue", "valeur", "unite", "date_debut", "date_fin", "statut_valid", "code_epci",
]


# --------------------------------------------------------------------------
# Encoding

# A message whose fields need no quotes: 17 fields without comma, quote or line break, none with a space at either end.
PLAIN_MESSAGE = r'\A(?:(?! )[^,"\r\n]*+(?<! ),){16}(?! )[^,"\r\n]*+(?<! )\z'


def encode_line(geo_point: str | Column = "geo_point_2d") -> Column:
    """The 17-field message text for an export line.

    lon and lat come from the point split at its first comma, trimmed; a point
    without a comma gives the whole text as lon and an empty lat.
    """
    return F.concat_ws(",", *map(csv_field, [*point_fields(geo_point), *LINE_FIELDS_AFTER_POINT]))


def point_fields(geo_point: str | Column = "geo_point_2d") -> tuple[Column, Column]:
    """lon and lat of a message, as text."""
    g = F.col(geo_point) if isinstance(geo_point, str) else geo_point
    comma = F.instr(g, ",")
    lon = F.trim(F.when(comma > 0, F.substring(g, F.lit(1), comma - 1)).otherwise(g))
    lat = F.when(comma > 0, F.trim(F.substring(g, comma + 1, F.lit(1 << 30)))).otherwise(F.when(g.isNotNull(), F.lit("")))
    return lon, lat


def encode_lines(lines: DataFrame, *keep: str, point: str | Column = "geo_point_2d") -> DataFrame:
    """The UTF-8 message of each export line (``encode_line``) as ``value``, beside the kept columns.

    Point, lon and lat, and the joined text are columns of their own, so that
    each is computed once per line. Most lines need no quotes; only the others
    are looked at field by field.
    """
    names = ["_lon", "_lat", *LINE_FIELDS_AFTER_POINT]
    lon, lat = point_fields("_point")
    fields = (lines.withColumn("_point", F.col(point) if isinstance(point, str) else point).withColumns({"_lon": lon, "_lat": lat})
              .withColumn("_plain", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in names])))
    text = F.when(F.col("_plain").rlike(PLAIN_MESSAGE), F.col("_plain")).otherwise(F.concat_ws(",", *map(csv_field, names)))
    return fields.select(*keep, F.encode(text, "UTF-8").alias("value"))


def station_message_encode(readings: DataFrame) -> DataFrame:
    """One UTF-8 message per export line."""
    return encode_lines(readings, "source_file", "line_no")


# --------------------------------------------------------------------------
# Decoding


def message_value_decode(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", utf8_text("value").alias("text"))


def delimited_split(messages: DataFrame) -> DataFrame:
    fields = comma_fields(utf8_text("value"))
    return messages.select("partition", "offset",
                           F.when(F.col("value").isNotNull(), F.size(fields)).cast("int").alias("n_fields"),
                           fields.alias("fields"), F.get(fields, 6).alias("code_station"))


def _typed_field(arr: Column, i: int, name: str) -> Column:
    raw = F.get(arr, i)
    if name in DOUBLE_FIELDS:
        return decimal_value(raw)
    if name in INT_FIELDS:
        return integer_value(raw)
    return raw


def _field_ok(arr: Column, i: int, name: str) -> Column:
    raw = F.get(arr, i)
    if name in DOUBLE_FIELDS:
        return decimal_ok(raw)
    if name in INT_FIELDS:
        return integer_ok(raw)
    return F.lit(True)


QUOTED_SCHEMA = ", ".join(f"f{i} string" for i in range(len(STATION_FIELDS)))
QUOTED_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def quoted_fields(text: Column) -> Column:
    """Fields of a message written with CSV quoting (quotes around commas, doubled inner quotes).

    Text without a double quote is split directly; only quoted messages go
    through the CSV parser, once for all fields.
    """
    # An empty field is an empty string, as in the plain split.
    fields = lambda parsed: F.array(*[F.coalesce(parsed[f"f{i}"], F.lit("")) for i in range(len(STATION_FIELDS))])
    via_csv = F.transform(F.array(F.from_csv(text, QUOTED_SCHEMA, QUOTED_OPTIONS)), fields)[0]
    return F.when(F.instr(text, '"') == 0, comma_fields(text)).otherwise(via_csv)


def station_decode_error(value: str | Column = "value", quoted: bool = False) -> tuple[Column, Column]:
    """(fields array, error) for a station message; error is null for a clean message.

    By default the text is split on every comma, as the topic's producers
    write it. With ``quoted`` the text is read with CSV quoting, for messages
    this library published (which always have 17 fields).
    """
    v = F.col(value) if isinstance(value, str) else value
    arr = quoted_fields(utf8_text(v)) if quoted else comma_fields(utf8_text(v))
    numbers_ok = F.lit(True)
    for i, name in enumerate(STATION_FIELDS):
        if name in DOUBLE_FIELDS or name in INT_FIELDS:
            numbers_ok = numbers_ok & _field_ok(arr, i, name)
    error = (F.when(v.isNull(), F.lit("null_value"))
             .when(F.size(arr) != len(STATION_FIELDS), F.lit("field_count"))
             .when(~numbers_ok, F.lit("bad_number")))
    return arr, error


def decode_station_messages(messages: DataFrame, keep=("partition", "offset"), quoted: bool = False) -> DataFrame:
    """Typed 17-field measurements with an ``error`` column; failed messages have null fields.

    The text is split once per message and each numeric field typed once, each
    step behind a generator: a filter on the result (such as ``error IS NULL``)
    cannot be pushed below it, so neither is repeated inside a pushed-down
    predicate. The error is derived from the typed fields.
    """
    v = F.col("value")
    arr = quoted_fields(utf8_text(v)) if quoted else comma_fields(utf8_text(v))
    split = messages.select(*keep, F.inline(F.array(F.struct(v.isNull().alias("_null"), arr.alias("_f")))))
    typed_cols, checks = [], []
    for i, name in enumerate(STATION_FIELDS):
        raw = F.get(F.col("_f"), i)
        typed_cols.append(_typed_field(F.col("_f"), i, name).alias(name))
        if name in DOUBLE_FIELDS or name in INT_FIELDS:
            checks.append((raw.isNull() | F.trim(raw).isin(*MISSING_MARKERS)).alias(f"_m_{name}"))
    typed = split.select(*keep, "_null", F.size("_f").alias("_n"), *typed_cols, *checks)
    numbers_ok = F.lit(True)
    for name in STATION_FIELDS:
        if name in DOUBLE_FIELDS or name in INT_FIELDS:
            numbers_ok = numbers_ok & (F.col(f"_m_{name}") | F.col(name).isNotNull())
    error = (F.when(F.col("_null"), F.lit("null_value"))
             .when(F.col("_n") != len(STATION_FIELDS), F.lit("field_count"))
             .when(~numbers_ok, F.lit("bad_number")))
    flagged = typed.select(*keep, F.inline(F.array(F.struct(*STATION_FIELDS, error.alias("error")))))
    ok = F.col("error").isNull()
    return flagged.select(*keep, *[F.when(ok, F.col(n)).alias(n) for n in STATION_FIELDS], "error")


def valid_station_measurements(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Cleanly decoded messages only, without the error column."""
    return decode_station_messages(messages, keep).where(F.col("error").isNull()).drop("error")


def station_message_decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode every message, flagging failures; ``strict`` raises on the first bad message."""
    decoded = decode_station_messages(messages)
    if strict:
        bad = decoded.where(F.col("error").isNotNull()).select("partition", "offset", "error").take(1)
        if bad:
            b = bad[0]
            raise ValueError(f"undecodable station message at partition {b.partition} offset {b.offset}: {b.error}")
    return decoded


def enrich_measurements(decoded: DataFrame) -> DataFrame:
    """Add the stable uuid and the period-start epoch day; drop both date texts."""
    return (decoded.withColumn("uuid", message_uuid())
            .withColumn("data_date", start_date_epoch("date_debut_string"))
            .drop("date_debut_string", "date_fin_string"))


def row_uuid(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", message_uuid().alias("uuid"))


def message_retry_duplicates(*topics: DataFrame) -> DataFrame:
    """Payloads delivered more than once on a topic, with copy count and time span."""
    union = None
    for t in topics:
        part = t.select("topic", "value", "timestamp").where(F.col("value").isNotNull())
        union = part if union is None else union.unionByName(part)
    return (union.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2))


# --------------------------------------------------------------------------
# Query entry points


def run_station_message_encode(spark: SparkSession, root: str) -> DataFrame:
    return station_message_encode(station_readings(spark, root))


def run_message_value_decode(spark: SparkSession, root: str) -> DataFrame:
    return message_value_decode(station_messages(spark, root))


def run_delimited_split(spark: SparkSession, root: str) -> DataFrame:
    return delimited_split(station_messages(spark, root))


def run_station_message_decode(spark: SparkSession, root: str) -> DataFrame:
    return station_message_decode(station_messages(spark, root))


def run_row_uuid(spark: SparkSession, root: str) -> DataFrame:
    return row_uuid(station_messages(spark, root))


def run_message_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return message_retry_duplicates(station_messages(spark, root), device_messages(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the message tables, for tests

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"


def _dec_ok(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) IN ('', 'nan', 'NaN') OR regexp_full_match(trim({x}), '{_DEC}'))"


def _int_ok(x: str) -> str:
    return (f"({x} IS NULL OR trim({x}) IN ('', 'nan', 'NaN') OR (regexp_full_match(trim({x}), '{_INT}')"
            f" AND TRY_CAST(trim({x}) AS INTEGER) IS NOT NULL))")


def _typed(i: int, name: str) -> str:
    x = f"a[{i + 1}]"
    if name in DOUBLE_FIELDS:
        return f"CASE WHEN error IS NULL AND regexp_full_match(trim({x}), '{_DEC}') THEN TRY_CAST(trim({x}) AS DOUBLE) END AS {name}"
    if name in INT_FIELDS:
        return f"CASE WHEN error IS NULL AND regexp_full_match(trim({x}), '{_INT}') THEN TRY_CAST(trim({x}) AS INTEGER) END AS {name}"
    return f"CASE WHEN error IS NULL THEN {x} END AS {name}"


_NUMBERS_OK = " AND ".join(
    (_dec_ok if n in DOUBLE_FIELDS else _int_ok)(f"a[{i + 1}]")
    for i, n in enumerate(STATION_FIELDS) if n in DOUBLE_FIELDS or n in INT_FIELDS)

STATION_MESSAGE_DECODE_SQL = f"""
WITH f AS (SELECT *, string_split(decode(value), ',') AS a FROM station_messages),
d AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN len(a) <> 17 THEN 'field_count'
                 WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number' END AS error
  FROM f
)
SELECT "partition", "offset", {", ".join(_typed(i, n) for i, n in enumerate(STATION_FIELDS))}, error FROM d
"""

MESSAGE_VALUE_DECODE_SQL = """
SELECT "partition", "offset", decode(value) AS text FROM station_messages
"""

DELIMITED_SPLIT_SQL = """
SELECT "partition", "offset", CAST(len(string_split(decode(value), ',')) AS INTEGER) AS n_fields,
       string_split(decode(value), ',') AS fields, string_split(decode(value), ',')[7] AS code_station
FROM station_messages
"""

MESSAGE_RETRY_DUPLICATES_SQL = """
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT topic, value, "timestamp" FROM station_messages UNION ALL SELECT topic, value, "timestamp" FROM device_messages)
WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""


def _quote_sql(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({x}, '[,\"\\r\\n]') OR starts_with({x}, ' ') OR ends_with({x}, ' ')"
            f" THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END, '')")


STATION_MESSAGE_ENCODE_SQL = f"""
WITH s AS (
  SELECT *, strpos(geo_point_2d, ',') AS c FROM station_readings
), p AS (
  SELECT *, trim(CASE WHEN c > 0 THEN substr(geo_point_2d, 1, c - 1) ELSE geo_point_2d END) AS lon,
            CASE WHEN c > 0 THEN trim(substr(geo_point_2d, c + 1)) WHEN geo_point_2d IS NOT NULL THEN '' END AS lat
  FROM s
)
SELECT source_file, line_no, encode({" || ',' || ".join(_quote_sql(x) for x in ["lon", "lat"] + LINE_FIELDS_AFTER_POINT)}) AS value
FROM p
"""
