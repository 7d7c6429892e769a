"""Day-ahead forecasts: better than yesterday's value, and blind to the last day."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from smogflow.operators.forecast import day_ahead_forecast, past_levels
from smogflow.sources.tables import read_table


def test_forecast_beats_the_value_a_day_before(spark, tables_dir, tmp_path):
    hours = read_table(spark, tables_dir, "station_hours")
    rows = day_ahead_forecast(hours, f"{tmp_path}/model").collect()
    wanted = past_levels(hours).where("period_start >= '2025-05-01'").count()
    assert len(rows) == wanted and all(abs(r.predicted) < float("inf") for r in rows)
    known = [r for r in rows if r.naive is not None]
    error = lambda column: sum(abs(r[column] - r.value) for r in known)
    assert known and error("predicted") <= 0.8 * error("naive")
    span = json.loads(spark.read.text(f"{tmp_path}/model.meta").first()[0])
    assert span["train_from"] < span["train_to"] < "2025-04-30"


def test_forecast_ignores_the_last_day_and_knows_new_stations(spark, tmp_path):
    def hours(last_value, until=40):
        rows = [(h, "a", "NO2", str(20 + h % 24 + h % 7), h) for h in range(24 * until)]
        rows += [(10_000, "new", "SO3", "5", 24 * until - 1), (10_001, "b", "NO2", "1e999", 24 * until - 1)]
        rows = [(i, c, p, last_value if h > 24 * until - 25 else v, h) for i, c, p, v, h in rows]
        return spark.createDataFrame(rows, "line_id long, code_station string, nom_poll string, valeur string, h long").select(
            "line_id", "code_station", "nom_poll", "valeur", F.lit("1").alias("statut_valid"),
            F.expr("date_format(timestamp'2025-04-01 00:00:00Z' + make_interval(0, 0, 0, 0, h), \"yyyy-MM-dd'T'HH:mm:ss\")").alias("t")
        ).select("*", F.concat("t", F.lit("+00:00")).alias("date_debut"))

    runs = [{(r.code_station, r.period_start): r.predicted for r in day_ahead_forecast(hours(v), f"{tmp_path}/{v}").collect()
             if str(r.period_start) >= "2025-05-10"} for v in ("1", "900")]
    assert runs[0] == runs[1] and {c for c, _ in runs[0]} == {"a", "b", "new"}
    assert all(abs(p) < float("inf") for p in runs[0].values())
