"""Day replacement in the lake, dense ids and approximate statistics against exact answers."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smogflow.operators import stations
from smogflow.operators.ordinal import dense_ordinals
from smogflow.session import checkpoint_dir
from smogflow.sinks import lake
from smogflow.sources.tables import station_readings


def _root(spark, name):
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_replace_days_rewrites_only_listed_days(spark):
    root = _root(spark, "lake")
    df = spark.createDataFrame([(1, "20250301"), (2, "20250301"), (3, "20250302")], "v int, day string")
    lake.replace_days(df, root)
    lake.replace_days(spark.createDataFrame([(9, "20250301")], "v int, day string"), root)
    lake.replace_days(spark.createDataFrame([], "v int, day string"), root, ["20250303"])
    got = sorted(tuple(r) for r in lake.read_dataset(spark, root, None).select("v", "day").collect())
    assert got == [(3, "20250302"), (9, "20250301")]
    lake.replace_days(spark.createDataFrame([], "v int, day string"), root, ["20250302"])
    got = sorted(tuple(r) for r in lake.read_dataset(spark, root, None).select("v", "day").collect())
    assert got == [(9, "20250301")]


def test_rows_of_other_days_replace_nothing(spark):
    root = _root(spark, "outside")
    df = spark.createDataFrame([(1, "20250301"), (3, "20250302")], "v int, day string")
    lake.replace_days(df, root)
    with pytest.raises(ValueError):
        lake.replace_days(df.withColumn("v", F.lit(7)), root, ["20250301"])
    assert sorted(tuple(r) for r in lake.read_dataset(spark, root).select("v", "day").collect()) == [(1, "20250301"), (3, "20250302")]


def test_day_scan_prunes_partitions(spark):
    root = _root(spark, "pruned")
    df = spark.createDataFrame([(1, "20250301"), (2, "20250302")], "v int, day string")
    lake.replace_days(df, root)
    scan = lake.read_day(spark, root, "20250302", df.schema)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and [r.v for r in scan.collect()] == [2]
    assert lake.read_day(spark, root, "20991231", df.schema).count() == 0


def test_dense_ordinals_equal_row_number(spark, tables_dir):
    readings = station_readings(spark, tables_dir)
    got = dense_ordinals(readings.select("day", "source_file", "line_no"), ["day", "source_file", "line_no"],
                         partitions=7)
    want = readings.select("day", "source_file", "line_no", (F.row_number().over(
        Window.orderBy("day", "source_file", "line_no")) - 1).alias("_id"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approx_distinct_within_five_percent(spark, tables_dir):
    readings = station_readings(spark, tables_dir)
    exact = {r[0]: r[1] for r in readings.groupBy("day").agg(F.count_distinct("code_station")).collect()}
    for r in stations.approx_station_count_per_day(readings).collect():
        assert abs(r.approx_stations - exact[r.day]) <= 0.05 * exact[r.day]


def test_approx_quantiles_rank_error(spark, tables_dir):
    readings = station_readings(spark, tables_dir)
    got = stations.approx_pollutant_quantiles(readings).collect()
    values = readings.where(stations.stripped("valeur").rlike(stations.DECIMAL_PATTERN)).select(
        stations.normalized_pollutant("nom_poll").alias("p"), stations.decimal_value("valeur").alias("v")).toPandas()
    for r in got:
        vs = values[values.p == r.nom_poll].v if r.nom_poll is not None else values[values.p.isna()].v
        n = len(vs)
        assert n == r.n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (vs <= est).sum() >= (q - 0.01) * n
            assert (vs < est).sum() <= (q + 0.01) * n


def test_day_by_day_merges_equal_all_at_once(spark, tables_dir):
    from smogflow.operators import hourly
    from smogflow.session import new_work_dir
    from smogflow.sources.tables import api_responses
    readings = station_readings(spark, tables_dir)
    days = sorted(r[0] for r in readings.select("day").distinct().collect())[:6]
    some = readings.where(F.col("day").isin(*days))
    root = new_work_dir(spark, "merge")
    for d in [*days, days[2]]:  # a repeated day changes nothing
        current = stations.merge_latest_revision(some.where(F.col("day") == d), f"{root}/stations", [d])
    want = stations.station_latest_revision(some)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
    responses = api_responses(spark, tables_dir)
    rdays = sorted(r[0] for r in responses.select("day").distinct().collect())[:8]
    for d in [*rdays, rdays[2]]:
        current = hourly.merge_latest_snapshot(responses.where(F.col("day") == d), f"{root}/hourly", [d])
    want = hourly.hourly_latest_snapshot(responses.where(F.col("day").isin(*rdays)))
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
