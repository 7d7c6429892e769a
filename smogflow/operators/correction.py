"""Correcting the API's modelled values by what stations measured nearby.

A linear model, with a level and a slope for each pollutant and the hour of
the day, learns from pairs of modelled and measured values. It rests on
nothing that a place without a station lacks, so it corrects values anywhere.
Both sides are on the scale of the inverse hyperbolic sine, on which rare
peaks weigh little.
"""

from __future__ import annotations

from math import pi

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.operators.comparison import POLLUTANT_COMPONENTS, run_station_vs_model_comparison
from smogflow.operators.ml import save_model
from smogflow.session import new_work_dir

LARGEST = 700.0  # on the model's scale; values beyond it aren't finite numbers
NAMES = [name.replace(".", "_") for name in POLLUTANT_COMPONENTS]
FEATURES = [*[f"level_{n}" for n in NAMES], *[f"slope_{n}" for n in NAMES], "day_wave", "day_shift"]


def with_features(pairs: DataFrame) -> DataFrame:
    """What the correction rests on: the pollutant, its modelled value and the hour."""
    modelled = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.asinh("model_value")))
    own = {n: (F.col("nom_poll") == p).cast("double") for n, p in zip(NAMES, POLLUTANT_COMPONENTS)}
    hour = F.hour("period_start") * (2 * pi / 24)
    return pairs.select("*", *[own[n].alias(f"level_{n}") for n in NAMES], *[(own[n] * modelled).alias(f"slope_{n}") for n in NAMES],
                        F.sin(hour).alias("day_wave"), F.cos(hour).alias("day_shift"))


def correct_model_values(pairs: DataFrame, model_path: str, split: str = "2025-05-01") -> DataFrame:
    """Learn from the pairs before ``split``, save the model with their span, and correct the pairs from then on.

    Without a pair to learn from, values stay as they are.
    """
    rows, at = with_features(pairs), F.lit(split).cast("timestamp_ntz")
    finite = F.abs("station_value") < float("inf")
    train = rows.where((F.col("period_start") < at) & finite).withColumn("measured", F.asinh("station_value"))
    later = rows.where(F.col("period_start") >= at)
    columns = ["code_station", "nom_poll", "period_start", "station_value", "model_value"]
    first, last = train.agg(F.min("period_start").cast("string"), F.max("period_start").cast("string")).first()
    if first is None:
        return later.select(*columns, F.col("model_value").alias("corrected"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(labelCol="measured", featuresCol="features", solver="normal", regParam=1e-3)]).fit(train)
    save_model(model, model_path, first, last, FEATURES)
    return model.transform(later).select(*columns, F.sinh(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), "prediction"))).alias("corrected"))


def run_model_value_correction(spark: SparkSession, root: str) -> DataFrame:
    pairs = new_work_dir(spark, "model_pairs")
    run_station_vs_model_comparison(spark, root).write.parquet(pairs)
    return correct_model_values(spark.read.parquet(pairs), new_work_dir(spark, "correction") + "/model")
