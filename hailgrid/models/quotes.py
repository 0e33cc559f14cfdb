"""Fare prediction from a trip's pickup location, dropoff location and pickup time.

The model is linear: a base fare plus a rate per kilometre, both varying smoothly over the day.
Trips are weighted by recency so that the fit tracks the latest pricing, and outliers are heavily
downweighted so that bad records do not bias it.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
)

from hailgrid.functions.conditions import picked_up_before
from hailgrid.functions.measures import trip_km
from hailgrid.models.evaluation import Evaluation, report
from hailgrid.operators.cleaning import filter_fare_range
from hailgrid.operators.features import with_time_parts
from hailgrid.operators.selection import city_trips
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import TRIP_COLUMNS
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import materialize, scratch_path

HALF_LIFE_DAYS = 180
# A trip with this log ratio of actual to predicted fare keeps a quarter of its weight.
RESIDUAL_SCALE = 0.3
REWEIGHTINGS = 3

_DAILY_WAVES = {
    f"{func}_{n}": f"{func}({n} * hour * pi() / 12)"
    for n in (1, 2, 3)
    for func in ("sin", "cos")
}
_FEATURES = {
    **_DAILY_WAVES,
    **{f"km_{name}": f"km * {expr}" for name, expr in _DAILY_WAVES.items()},
    "km": "km",
}
_CENT = 0.01


def aggregate_training_fares(train_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate training trips by hour, fare rounded to cents and distance rounded to 50 m."""
    half_lives = date_diff(lit(as_of), "pickup_datetime") / HALF_LIFE_DAYS
    return train_df.groupBy(
        "hour",
        (floor(trip_km() * 20 + 0.5) / 20).alias("km"),
        F.expr(
            f"greatest(floor(fare_amount * 100 + 0.5D) / 100, {_CENT}D) AS fare_amount"
        ),
    ).agg(
        count("*").alias("trips"),
        F.sum(F.pow(0.5, least(half_lives, lit(50)))).alias("recency"),
    )


def fit_fare_model(aggregated_df: DataFrame) -> PipelineModel:
    """Fit the model to :func:`aggregate_training_fares` by iteratively reweighted least squares."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LinearRegression(
                labelCol="fare_amount", weightCol="weight", regParam=0.001
            ),
        ]
    )
    features_df = _with_features(aggregated_df)
    # The geometric mean is robust to outliers, which makes it a safe initial estimate.
    initial_rate = features_df.selectExpr(
        "exp(sum(recency * ln(fare_amount / (1 + km))) / sum(recency))"
    ).first()
    fitted_df = features_df.withColumn("prediction", (col("km") + 1) * initial_rate[0])
    prediction_sql = f"greatest(prediction, {_CENT}D)"
    robust_weight_sql = (
        f"pow(1 + pow(ln(fare_amount / {prediction_sql}) / {RESIDUAL_SCALE}D, 2), -2)"
    )
    # Residuals scale with the fare, so longer trips are downweighted.
    weight = F.expr(f"recency * {robust_weight_sql} / pow(1 + km, 2)").alias("weight")
    for _ in range(REWEIGHTINGS):
        model = pipeline.fit(fitted_df.select(*features_df.columns, weight))
        fitted_df = model.transform(features_df)
    return model


def quote_fares(
    model: PipelineModel, trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a valid ``predicted_fare``, rounded to cents, from trip coordinates and pickup time."""
    features_df = _with_features(with_time_parts(trips).withColumn("km", trip_km()))
    predicted_fare = _clamp(
        F.round("prediction", 2), rules.min_fare + _CENT, rules.max_fare
    )
    return model.transform(features_df).select(
        *trips.columns, predicted_fare.alias("predicted_fare")
    )


def predict_fares(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> Evaluation:
    """Train on trips through ``rules.year``, save the model, and use it to predict later fares.

    Writes ``model`` and ``predictions`` under ``output``. The baseline always predicts the median
    training fare.
    """
    cutoff = date(rules.year + 1, 1, 1)
    valid_df = filter_fare_range(city_trips(trips, rules), rules)
    test_df = valid_df.filter(~picked_up_before(cutoff)).select(*TRIP_COLUMNS)
    aggregated_df = materialize(
        aggregate_training_fares(valid_df.filter(picked_up_before(cutoff)), cutoff)
    )
    median_fare = aggregated_df.selectExpr(
        "percentile(fare_amount, 0.5, trips)"
    ).first()[0]
    if median_fare is None:
        predictions_df = test_df.limit(0).withColumn(
            "predicted_fare", lit(None).cast("double")
        )
    else:
        fit_fare_model(aggregated_df).write().overwrite().save(f"{output}/model")
        predictions_df = quote_fares(
            PipelineModel.load(f"{output}/model"), test_df, rules
        )
    predictions_df = write_table(predictions_df, f"{output}/predictions")
    error_exprs = (
        percentile_approx(F.abs(col("fare_amount") - prediction), 0.5)
        for prediction in (col("predicted_fare"), lit(median_fare))
    )
    return report(
        predictions_df, "median absolute error", predictions_df.select(*error_exprs)
    )


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted fare for each trip after the training period."""
    return predict_fares(
        read_trips(spark, data_dir), scratch_path(spark, "fare-model")
    ).predictions


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
