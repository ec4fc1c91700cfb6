"""Predictive jobs: the risk that a leg arrives late, and next month's mean delay per route.

Both train on Spark: the risk model is a Spark ML pipeline (one-hot features,
logistic regression fitted with distributed L-BFGS); the forecast fits a
straight line per route from five aggregate sums, so it is one grouped
aggregate with no per-route Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.legs import LATE_MINUTES, clock_hour, completed, flight_code
from punctuality.sources.tables import read_flight_legs

# --- late-arrival risk -------------------------------------------------------------

CATEGORICAL = ["carrier", "route", "hour", "month", "weekday"]
# One leg in so many is kept from the fit.
HELD_OUT_ONE_IN = 5
SPLIT_SEED = 20250101


def risk_features(legs: DataFrame) -> DataFrame:
    """Completed legs with their categorical features and the ``late`` label."""
    return legs.where(completed() & F.col("AirlineCode").isNotNull() & F.col("Date").isNotNull()).select(
        flight_code().alias("flight_code"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        F.col("Date").alias("flight_date"),
        F.col("AirlineCode").alias("carrier"),
        F.concat_ws("-", F.coalesce("Origin", F.lit("?")), F.coalesce("Dest", F.lit("?"))).alias("route"),
        F.coalesce(clock_hour("CRSDepTime"), F.lit(-1)).cast("string").alias("hour"),
        F.month("Date").cast("string").alias("month"),
        (F.weekday("Date") + F.lit(1)).cast("string").alias("weekday"),
        (F.col("ArrDelay") >= F.lit(LATE_MINUTES)).cast("double").alias("late"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="late", weightCol="legs", regParam=reg_param, maxIter=max_iter),
        ]
    )


def train_delay_risk(legs: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on four fifths of the completed legs and measure on the rest.

    Legs with the same features and outcome count as one row with a weight, so
    the optimizer's passes read the distinct combinations, not the legs.
    Returns the model, all legs with ``held_out``, and the area under the ROC
    curve over the held-out ones.
    """
    data = risk_features(legs)
    data = data.withColumn("held_out", F.pmod(F.xxhash64(*data.columns, F.lit(SPLIT_SEED)), F.lit(HELD_OUT_ONE_IN)) == 0)
    counts = data.groupBy(*CATEGORICAL, "late", "held_out").agg(F.count(F.lit(1)).cast("double").alias("legs")).persist()
    try:
        model = risk_pipeline().fit(counts.where(~F.col("held_out")))
        scored = model.transform(counts.where("held_out"))
        auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction", weightCol="legs").evaluate(scored)
    finally:
        counts.unpersist()
    return model, data, auc


def delay_risk_model(legs: DataFrame) -> DataFrame:
    """Completed legs with their predicted chance of arriving 15 or more minutes late.

    Columns: flight_code, origin, dest, flight_date, late (observed, 0/1),
    late_probability, held_out (the model did not see the leg), and
    held_out_auc (the model's ranking quality on those).
    """
    model, data, auc = train_delay_risk(legs)
    prob = vector_to_array(F.col("probability"))[1]
    return model.transform(data).select(
        "flight_code", "origin", "dest", "flight_date", "late",
        prob.alias("late_probability"), "held_out", F.lit(auc).alias("held_out_auc"),
    )


# --- next month's mean delay per route ---------------------------------------------

def monthly_route_delays(legs: DataFrame) -> DataFrame:
    """Mean arrival delay of completed legs per route and calendar month."""
    return (
        legs.where(
            completed() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Date").isNotNull()
        )
        .groupBy(
            F.col("Origin").alias("origin"),
            F.col("Dest").alias("dest"),
            (F.year("Date") * F.lit(12) + F.month("Date") - F.lit(1)).alias("month_index"),
        )
        .agg(F.avg("ArrDelay").alias("avg_arr_delay"), F.count(F.lit(1)).alias("legs"))
    )


def arrival_delay_forecast(legs: DataFrame) -> DataFrame:
    """Mean arrival delay to expect per route in the month after the table's last.

    Fits the least-squares line of monthly mean delay against month over all
    months in which the route has completed legs. A route with a single month
    forecasts that month's mean.
    """
    last = legs.agg(F.max(F.year("Date") * F.lit(12) + F.month("Date") - F.lit(1))).first()[0]
    target = F.lit((last or 0) + 1)
    # Months counted back from the forecast month keep the sums small and the fit exact.
    x = (F.col("month_index") - target).cast("double")
    y = F.col("avg_arr_delay")
    sums = monthly_route_delays(legs).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max_by(y, x).alias("last_avg_delay"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != F.lit(0.0), (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(
        F.lit(0.0)
    )
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return sums.select(
        "origin",
        "dest",
        (F.floor(target / F.lit(12))).cast("int").alias("forecast_year"),
        (target % F.lit(12) + F.lit(1)).cast("int").alias("forecast_month"),
        intercept.alias("forecast_avg_delay"),
        slope.alias("monthly_trend"),
        F.col("n").cast("int").alias("months_used"),
        "last_avg_delay",
    )


def delay_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_risk_model(read_flight_legs(spark, tables_dir))


def arrival_delay_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delay_forecast(read_flight_legs(spark, tables_dir))
