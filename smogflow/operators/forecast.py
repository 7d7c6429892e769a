"""Day-ahead forecasts of hourly station values, learned from past measurements.

Each forecast rests on what was measured at least a day before its hour: the
value of the same hour on earlier days and the station's recent and long-run
level. A linear model weighs them. It works on the inverse hyperbolic sine of
the values, on which rare peaks weigh little.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.functions.time import utc_ntz_to_epoch
from smogflow.operators.alerts import counted_hours
from smogflow.operators.ml import save_model
from smogflow.session import new_work_dir
from smogflow.sources.tables import read_table

DAY = 86400
LARGEST = 700.0  # on the model's scale; forecasts beyond it aren't finite numbers
FEATURES = ["day_before", "same_hour", "last_day", "last_week", "long_run"]


def past_levels(hours: DataFrame, days: int = 7) -> DataFrame:
    """Each counted hour with ``naive``, the value a day earlier, and what was known by then."""
    series = Window.partitionBy("code_station", "nom_poll").orderBy("second")
    a_day_before = lambda n: F.max("scaled").over(series.rangeBetween(-n * DAY, -n * DAY))
    mean = lambda start: F.avg("scaled").over(series.rangeBetween(start, -DAY))
    same_hour = F.array_compact(F.array(*[a_day_before(n) for n in range(1, days + 1)]))
    return (counted_hours(hours).withColumn("second", utc_ntz_to_epoch("period_start"))
            .withColumn("scaled", F.when(F.abs("value") < float("inf"), F.asinh("value")))
            .select("code_station", "nom_poll", "period_start", "value", "scaled",
                    F.max("value").over(series.rangeBetween(-DAY, -DAY)).alias("naive"), a_day_before(1).alias("day_before"), same_hour.alias("earlier"),
                    mean(-2 * DAY).alias("last_day"), mean(-(days + 1) * DAY).alias("last_week"),
                    mean(Window.unboundedPreceding).alias("long_run"))
            .withColumn("same_hour", F.expr("aggregate(earlier, 0D, (a, x) -> a + x) / nullif(size(earlier), 0)")).drop("earlier"))


def with_features(levels: DataFrame, usual: DataFrame) -> DataFrame:
    """Fill each missing level with the next broader one, at last with what is usual for the pollutant or for all."""
    filled = levels.join(usual.where("nom_poll IS NOT NULL"), "nom_poll", "left")
    everywhere = usual.where("nom_poll IS NULL").select("usual").scalar()
    known = F.coalesce("usual", everywhere, F.lit(0.0))
    for feature in reversed(FEATURES):
        known = F.coalesce(feature, known)
        filled = filled.withColumn(feature, known)
        known = F.col(feature)
    return filled


def day_ahead_forecast(hours: DataFrame, model_path: str, train_until: str = "2025-04-30",
                       predict_from: str = "2025-05-01") -> DataFrame:
    """Train on the hours before ``train_until``, save the model, and forecast those from ``predict_from`` on.

    A station or pollutant without a past gets the training hours' usual
    level, which is saved beside the model. Having no hours to train on is an
    error.
    """
    spark, work = hours.sparkSession, new_work_dir(hours.sparkSession, "forecast")
    past_levels(hours).write.parquet(f"{work}/levels")
    levels = spark.read.parquet(f"{work}/levels")
    train = levels.where(F.col("period_start") < F.lit(train_until).cast("timestamp_ntz"))
    train.rollup("nom_poll").agg(F.avg("scaled").alias("usual")).write.parquet(f"{model_path}.usual")
    usual = spark.read.parquet(f"{model_path}.usual")
    regression = LinearRegression(labelCol="scaled", featuresCol="features", solver="normal", regParam=1e-3)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(
        with_features(train.where("scaled IS NOT NULL AND naive IS NOT NULL"), usual))
    span = train.agg(F.min("period_start").cast("string"), F.max("period_start").cast("string")).first()
    save_model(model, model_path, *span, FEATURES)
    wanted = with_features(levels.where(F.col("period_start") >= F.lit(predict_from).cast("timestamp_ntz")), usual)
    return PipelineModel.load(model_path).transform(wanted).select(
        "code_station", "nom_poll", "period_start", "value", "naive", F.sinh(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), "prediction"))).alias("predicted"))


def run_station_day_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    return day_ahead_forecast(read_table(spark, root, "station_hours"), new_work_dir(spark, "forecast_model") + "/model")
