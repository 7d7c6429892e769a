"""Hand-written edge cases for the typing, date and id expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from smogflow.functions import text, time
from smogflow.operators.messages import LINE_FIELDS_AFTER_POINT, decode_station_messages, encode_line, encode_lines, quoted_fields


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_decimal_and_missing_markers(spark):
    cases = {" 12.5 ": (12.5, True), "": (None, True), "nan": (None, True), "NaN": (None, True),
             None: (None, True), "12,5": (None, False), "Infinity": (None, False), "-3e2": (-300.0, True),
             "NAN": (None, False)}
    for raw, (value, ok) in cases.items():
        assert _one(spark, text.decimal_value(F.col("x")), raw) == value, raw
        assert _one(spark, text.decimal_ok(F.col("x")), raw) is ok, raw


def test_integer_typing(spark):
    assert _one(spark, text.integer_value(F.col("x")), "01053") == 1053
    assert _one(spark, text.integer_value(F.col("x")), "12.0") is None
    assert _one(spark, text.integer_ok(F.col("x")), "12.0") is False
    assert _one(spark, text.integer_ok(F.col("x")), "2A004") is False
    assert _one(spark, text.integer_ok(F.col("x")), "99999999999") is False  # beyond 32 bits
    assert _one(spark, text.integer_value(F.col("x")), " -7 ") == -7


def test_start_date_epoch_ignores_time_offset_and_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert _one(spark, time.start_date_epoch(F.col("x")), "2025-04-06T00:30:00+02:00") == 1743897600
        assert _one(spark, time.start_date_epoch(F.col("x")), "2022-05-14") == 1652486400
        assert _one(spark, time.start_date_epoch(F.col("x")), "2022/05/14 10:00") is None
        assert _one(spark, time.start_date_epoch(F.col("x")), "2025-02-30T00:00:00+01:00") is None
        assert _one(spark, time.start_date_epoch(F.col("x")), "2040-01-01") == 2208988800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_legacy_start_date_reads_month_as_minutes(spark):
    assert _one(spark, time.legacy_start_date_epoch(F.col("x")), "2022-05-14T13:00:00+02:00") == 1642118700
    assert _one(spark, time.legacy_start_date_epoch(F.col("x")), "2022-05-00") is None


def test_offset_timestamp_to_utc(spark):
    got = _one(spark, time.offset_timestamp_to_utc(F.col("x")), "2025-03-30T03:00:00+02:00")
    assert str(got) == "2025-03-30 01:00:00"
    assert _one(spark, time.offset_timestamp_to_utc(F.col("x")), "2025-03-30 03:00:00") is None


def test_epoch_utc_string_under_other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, time.epoch_utc_string(F.col("x")), 1743300000, "x long") == "2025-03-30 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encode_then_decode_keeps_texts(spark):
    # Made-up export lines whose names hold commas, quotes and edge spaces.
    cols = ["geo_point_2d", "nom_dept", "nom_com", "insee_com", "nom_station", "code_station", "typologie",
            "influence", "nom_poll", "id_poll_ue", "valeur", "unite", "date_debut", "date_fin", "statut_valid", "code_epci"]
    row = ("4.75, 45.5", "Dept, 1", 'Orée "A"', "45001", " Station 1 ", "FR00001", "Urbaine", "Fond", "NO2",
           "8", "12.5", "µg/m3", "2022-05-14T13:00:00+02:00", "2022-05-14T14:00:00+02:00", "1", "200000001")
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))
    fields = df.select(quoted_fields(encode_line()).alias("f")).first()["f"]
    assert fields == ["4.75", "45.5"] + list(row[1:])
    plain = spark.createDataFrame([("4.75,45.5,D,C,45001,S,FR1,U,F,NO2,8,nan,u,2022-05-14,2022-05-14,1.0,2",)], "t string")
    decoded = decode_station_messages(plain.select(F.encode("t", "UTF-8").alias("value"), F.lit(0).alias("partition"),
                                                   F.lit(0).alias("offset"))).first()
    assert decoded["error"] == "bad_number" and decoded["lon"] is None


def test_plain_number(spark):
    assert _one(spark, text.plain_number(F.col("x")), 0.0005, "x double") == "0.0005"
    assert _one(spark, text.plain_number(F.col("x")), 49.1399, "x double") == "49.1399"
    assert _one(spark, text.plain_number(F.col("x")), -4.4207, "x double") == "-4.4207"


def test_lines_are_encoded_in_steps_like_field_by_field(spark):
    # Made-up export lines: plain, with texts that need quotes, and with missing or odd points.
    cols = ["geo_point_2d", *LINE_FIELDS_AFTER_POINT]
    rest = ["D", "C", "45001", "S", "FR1", "U", "F", "NO2", "8", "12.5", "µg/m3", "2022-05-14", "2022-05-14", "1", "2"]
    rows = [["4.75, 45.5", *rest]] + [[p, *rest] for p in (None, "", " ", "4.75", "1,2,3", '"1",2')]
    rows += [["4.75,45.5", *rest[:i], odd, *rest[i + 1:]] for i in (0, 7, 14) for odd in (None, "", " ", " a", "a ", "a b", "a,b", 'a"b', "a\nb", "a\rb")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ", ".join(["line long", *(f"{c} string" for c in cols)]))
    want = {r[0]: r[1].encode() for r in df.select("line", encode_line()).collect()}
    assert {r[0]: bytes(r[1]) for r in encode_lines(df, "line").collect()} == want
    checked = encode_lines(df, "line", point=F.initcap("geo_point_2d"))
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("initcap(") == 1


def test_quoted_message_is_parsed_once(spark):
    df = spark.createDataFrame([('a,"b, c",,"d""e"' + "," * 13,), ("," * 16,)], "t string").select(quoted_fields(F.col("t")).alias("f"))
    assert [r["f"] for r in df.collect()] == [["a", "b, c", "", 'd"e'] + [""] * 13, [""] * 17]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
