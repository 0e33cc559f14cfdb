"""Trip anomaly scoring, to detect bad records that pass the fixed cleaning rules.

Each trip is scored on several aspects. An aspect is a value conditioned on a context, such as fare
given distance or hour given pickup area. The model is one histogram per aspect and context.
A value has a surprisal of n bits if one in 2**n trips in its context has a value at least as rare,
which puts all aspects on the same scale. A trip's score is a soft maximum of its surprisals, so
one extreme outlier outweighs several mildly uncommon values.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log2

from hailgrid.functions.grid import cell_id
from hailgrid.functions.measures import trip_km
from hailgrid.operators.cleaning import filter_fare_range
from hailgrid.operators.columns import compute_once, explode_rows
from hailgrid.operators.features import with_city_route
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.selection import city_trips
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import DESTINATION, ORIGIN, TRIP_COLUMNS
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import scratch_path

# Maps each aspect to its (context, value) columns from build_anomaly_features(). Both are coarsely
# bucketed, so the model size depends on the grid and the fare range rather than the trip count.
ASPECTS = {
    "fare_for_distance": ("km_band", "fare_band"),
    "distance": ("everywhere", "km_band"),
    "pickup_place": ("everywhere", "pickup_area"),
    "dropoff_place": ("everywhere", "dropoff_area"),
    "hour_for_place": ("pickup_area", "day_part"),
    "passengers": ("everywhere", "party"),
}
# Treat unseen values as rarer than any value in the training data: one in a trillion.
UNSEEN_SURPRISAL = 40.0

_OBSERVATION_COLUMNS = ("aspect", "context", "value")


def build_anomaly_features(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to trips that pass all fixed rules, then add ``km`` and the aspect feature columns."""
    valid_df = with_city_route(
        filter_fare_range(city_trips(trips, rules), rules), AREA_DECIMALS
    )
    return compute_once(
        valid_df.withColumn("km", trip_km()),
        everywhere=expr("0L"),
        km_band=expr("floor(3 * log2(1 + km))"),
        fare_band=expr("floor(3 * log2(1 + greatest(fare_amount, 0)))"),
        pickup_area=cell_id(*ORIGIN),
        dropoff_area=cell_id(*DESTINATION),
        day_part=expr("hour div 3"),
        party=expr("IF(passenger_count BETWEEN 0 AND 9, passenger_count, -1L)"),
    )


def fit_anomaly_model(features_df: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) per observed ``aspect, context, value`` in one pass."""
    observations_df = features_df.select(
        explode_rows(*map(_observation_columns, ASPECTS))
    )
    counts_df = observations_df.groupBy(*_OBSERVATION_COLUMNS).count()
    context_window = Window.partitionBy("aspect", "context")
    cumulative_count = F.sum("count").over(context_window.orderBy("count"))
    return counts_df.withColumn(
        "surprise", log2(F.sum("count").over(context_window) / cumulative_count)
    )


def score_anomalies(model_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return trips with an ``anomaly_score`` in bits and the top aspect as ``main_reason``."""
    scored_df = features_df.select(
        *TRIP_COLUMNS, "km", *sorted(set(chain(*ASPECTS.values())))
    )
    for aspect, join_keys in ASPECTS.items():
        surprisal_df = model_df.filter(col("aspect") == aspect).select(
            "context", "value", "surprise"
        )
        scored_df = LookupTable(surprisal_df.toDF(*join_keys, aspect), join_keys).join(
            scored_df, "left", like=features_df
        )
    mean_rarity_sql = (
        f"({' + '.join(f'pow(2, {aspect})' for aspect in ASPECTS)}) / {len(ASPECTS)}"
    )
    when_clauses = " ".join(f"WHEN {aspect} THEN '{aspect}'" for aspect in ASPECTS)
    filled_df = scored_df.fillna(UNSEEN_SURPRISAL, list(ASPECTS))
    return filled_df.withColumn("strongest", greatest(*ASPECTS)).selectExpr(
        *TRIP_COLUMNS,
        "km",
        f"log2({mean_rarity_sql}) AS anomaly_score",
        f"CASE strongest {when_clauses} END AS main_reason",
    )


def find_anomalies(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit and save the anomaly model, then score the trips with the saved model."""
    features_df = build_anomaly_features(trips, rules)
    return score_anomalies(
        write_table(fit_anomaly_model(features_df), f"{output}/model"), features_df
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every trip that passes the fixed rules."""
    return find_anomalies(
        read_trips(spark, data_dir), scratch_path(spark, "anomaly-model")
    )


def _observation_columns(aspect: str) -> list[Column]:
    context, value = (col(name).cast("bigint") for name in ASPECTS[aspect])
    return [lit(aspect).alias("aspect"), context.alias("context"), value.alias("value")]
