"""A hot station holding a third of the rows, and a line repeated many times, on made-up data."""

from __future__ import annotations

from pyspark.sql import functions as F

from smogflow.operators import stations
from smogflow.sources.tables import STATION_LINE_COLUMNS


def _made_up_readings(spark, n=30_000):
    # Made-up export lines: station FRHOT gets every third line; hourly periods repeat
    # across republished files, and one line is copied many times in one file.
    ids = spark.range(n).withColumn("station", F.when(F.col("id") % 3 == 0, F.lit("FRHOT"))
                                    .otherwise(F.concat(F.lit("FR"), (F.col("id") % 50).cast("string"))))
    df = ids.select(
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string"), F.lit(".csv")).alias("source_file"),
        (F.col("id") / 7).cast("long").alias("line_no"),
        F.concat(F.lit("202503"), F.lpad(((F.col("id") % 7) + 1).cast("string"), 2, "0")).alias("day"),
        F.lit("1.0, 2.0").alias("geo_point_2d"), F.lit("D").alias("nom_dept"), F.lit("C").alias("nom_com"),
        F.lit("1").alias("insee_com"), F.lit("S").alias("nom_station"), F.col("station").alias("code_station"),
        F.lit("U").alias("typologie"), F.lit("F").alias("influence"),
        F.when(F.col("id") % 2 == 0, F.lit("NO2")).otherwise(F.lit("o3 ")).alias("nom_poll"),
        F.lit("8").alias("id_poll_ue"), (F.col("id") % 97).cast("string").alias("valeur"), F.lit("u").alias("unite"),
        F.format_string("2025-03-%02dT%02d:00:00+01:00", ((F.col("id") / 24 % 5) + 1).cast("int"),
                        (F.col("id") % 24).cast("int")).alias("date_debut"),
        F.lit(None).cast("string").alias("date_fin"),
        F.when(F.col("id") % 11 == 0, F.lit("0")).otherwise(F.lit("1")).alias("statut_valid"),
        F.lit("2").alias("code_epci"), F.lit("Z").alias("code_zone"))
    # One line copied 2,000 times (same file and line number), as repeated exports do.
    copy = df.where(F.col("code_station") == "FRHOT").limit(1)
    repeated = copy.select(F.explode(F.array_repeat(F.struct(*df.columns), 2000)).alias("r")).select("r.*")
    return df.unionByName(repeated).select(*STATION_LINE_COLUMNS)


def test_hot_station_versions_match_brute_force(spark):
    readings = _made_up_readings(spark)
    got = stations.station_latest_revision(readings).toPandas()
    pdf = readings.toPandas()
    pdf["nom_poll"] = pdf["nom_poll"].str.strip().str.upper()
    pdf = pdf.sort_values(["day", "source_file", "line_no"])
    last = pdf.groupby(["code_station", "nom_poll", "date_debut"]).tail(1)
    counts = pdf.groupby(["code_station", "nom_poll", "date_debut"]).size().rename("n").reset_index()
    want = last.merge(counts, on=["code_station", "nom_poll", "date_debut"])
    assert len(got) == len(want)
    assert got["versions"].sum() == len(pdf)
    hot = got[got.code_station == "FRHOT"]
    assert len(hot) == len(want[want.code_station == "FRHOT"])
    merged = got.merge(want[["code_station", "nom_poll", "source_file", "line_no", "day"]],
                       on=["code_station", "nom_poll", "source_file", "line_no", "day"])
    assert len(merged) == len(got)


def test_version_resolution_aggregates_before_the_shuffle(spark):
    plan = stations.station_latest_revision(_made_up_readings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_count" in plan
