"""Prediction of the three most likely destination areas for a pickup location and time.

A destination's probability is its share of trips from the same area in the same period of the day.
It is smoothed towards the area's all-day share, which is in turn smoothed towards the citywide
share. If trips from an exact pickup location (``door``) repeatedly end in the same area, the modal
destination (``habit``) is ranked first. The model is a lookup table of these predictions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, avg, coalesce, col, count, expr

from hailgrid.functions.conditions import holds, picked_up_before
from hailgrid.functions.grid import cell_id, grid_text
from hailgrid.models.evaluation import Evaluation, report
from hailgrid.operators.features import with_city_cell, with_city_route
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.ranking import top_k
from hailgrid.operators.selection import city_trips
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, DESTINATION, ORIGIN, PICKUP, ROUTE
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import materialize, scratch_path

TOP_K = 3
HOURS_PER_PERIOD = 4
# Smoothing pseudo-counts: the weight of the next coarser estimate, in trips.
AREA_PRIOR_TRIPS = 30
CITY_PRIOR_TRIPS = 3

MIN_MODE_TRIPS = 2

_PERIODS = 24 // HOURS_PER_PERIOD
_FLOW_KEYS = ["pickup_cell", "dropoff_cell"]
_AREA_CONTEXT_KEYS = ["pickup_cell", "period"]


def with_areas(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return city trips with ``pickup_cell``, ``dropoff_cell``, ``door`` and ``period`` of day."""
    locations_df = with_city_cell(
        city_trips(trips, rules), PICKUP, rules.location_decimals
    )
    return with_city_route(locations_df, AREA_DECIMALS).select(
        "*",
        *_cell_columns(),
        cell_id(*CELL).alias("door"),
        expr(f"CAST(hour div {HOURS_PER_PERIOD} AS INT) AS period"),
    )


def fit_destination_model(train_df: DataFrame) -> DataFrame:
    """Build the model table: one ``habit`` per ``door``, and ``guesses`` per area and period.

    The ``guesses`` row with a null area is the fallback for areas without their own predictions.
    """
    period_counts_sql = ", ".join(
        f"count_if(period = {period})" for period in range(_PERIODS)
    )
    flows_df = train_df.groupBy(*ROUTE).agg(
        *_cell_columns(),
        count("*").alias("trips"),
        expr(f"array({period_counts_sql}) AS per_period"),
    )
    flows_df = materialize(flows_df.drop(*ROUTE))
    dropoff_counts_df = flows_df.groupBy("dropoff_cell").agg(
        F.sum("trips").alias("trips")
    )
    city_share = col("trips") / flows_df.agg(F.sum("trips")).scalar()
    city_prior_df = materialize(
        dropoff_counts_df.select("dropoff_cell", city_share.alias("city_share"))
    )
    return (
        _top_k_destinations(
            _area_probabilities(flows_df, city_prior_df), "chance", _AREA_CONTEXT_KEYS
        )
        .unionByName(
            _top_k_destinations(city_prior_df, "city_share", within=()),
            allowMissingColumns=True,
        )
        .unionByName(_modal_destinations(train_df), allowMissingColumns=True)
    )


def guess_destinations(model_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add predictions ``guess_1`` to ``guess_3`` to trips with ``pickup_cell, period, door``."""
    area_lookup = LookupTable(
        model_df.select(*_AREA_CONTEXT_KEYS, "guesses").dropna(), _AREA_CONTEXT_KEYS
    )
    location_lookup = LookupTable(model_df.select("door", "habit").dropna(), ["door"])
    joined_df = area_lookup.join(
        location_lookup.join(trips, "left"), "left", like=trips
    )
    predictions_df = joined_df.withColumn(
        "usual", coalesce("guesses", _citywide_top_destinations(model_df))
    ).withColumn(
        "guesses", expr("nvl2(habit, array_union(array(habit), usual), usual)")
    )
    prediction_exprs = (
        f"get(guesses, {index}) AS guess_{index + 1}" for index in range(TOP_K)
    )
    return predictions_df.selectExpr(*trips.columns, *prediction_exprs)


def predict_destinations(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> Evaluation:
    """Train on trips through ``rules.year``, save the model, and use it to predict later trips.

    Writes ``model`` and ``predictions`` under ``output``. The baseline always predicts the three
    most frequent destinations citywide.
    """
    features_df = with_areas(trips, rules)
    is_training = picked_up_before(date(rules.year + 1, 1, 1))
    model_df = write_table(
        fit_destination_model(features_df.filter(is_training)), f"{output}/model"
    )
    test_df = features_df.filter(~is_training).select(
        "trip_key", "pickup_datetime", *_FLOW_KEYS, "period", "door"
    )
    predictions_df = guess_destinations(model_df, test_df).drop("period", "door")
    predictions_df = write_table(predictions_df, f"{output}/predictions")
    model_predictions = array(*(f"guess_{index + 1}" for index in range(TOP_K)))
    hit_rates = (
        avg(holds(array_contains(predicted_cells, col("dropoff_cell"))).cast("int"))
        for predicted_cells in (model_predictions, _citywide_top_destinations(model_df))
    )
    return report(predictions_df, "hit rate", predictions_df.select(*hit_rates))


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three predicted destination areas for each trip after the training period."""
    output = scratch_path(spark, "destination-model")
    return predict_destinations(read_trips(spark, data_dir), output).predictions


def _cell_columns() -> list[Column]:
    return [
        grid_text(ORIGIN, AREA_DECIMALS).alias("pickup_cell"),
        grid_text(DESTINATION, AREA_DECIMALS).alias("dropoff_cell"),
    ]


def _area_probabilities(flows_df: DataFrame, city_prior_df: DataFrame) -> DataFrame:
    """Compute smoothed destination probabilities (``chance``) per pickup area and period.

    Each window partition has one row per destination area, regardless of trip volume.
    """
    # A destination never observed from an area can only rank if it is in the citywide top k.
    fallback_df = (
        flows_df.select("pickup_cell")
        .distinct()
        .withColumn(
            "favourites",
            _top_k_destinations(city_prior_df, "city_share", within=()).scalar(),
        )
        .selectExpr("pickup_cell", "explode(favourites) AS dropoff_cell")
    )
    candidates_df = flows_df.join(fallback_df, _FLOW_KEYS, "full").fillna(0, "trips")
    by_area_df = candidates_df.join(city_prior_df, "dropoff_cell").withColumn(
        "area_share",
        _smoothed_probability("trips", ["pickup_cell"], "city_share", CITY_PRIOR_TRIPS),
    )
    by_period_df = by_area_df.selectExpr(
        "*",
        f"posexplode(nvl(per_period, array_repeat(0L, {_PERIODS}))) AS (period, period_trips)",
    )
    probability = _smoothed_probability(
        "period_trips", _AREA_CONTEXT_KEYS, "area_share", AREA_PRIOR_TRIPS
    )
    return by_period_df.select(*_FLOW_KEYS, "period", probability.alias("chance"))


def _modal_destinations(train_df: DataFrame) -> DataFrame:
    """Return each pickup location's most frequent destination, if it meets ``MIN_MODE_TRIPS``."""
    counts_df = train_df.groupBy("door", *DESTINATION).count()
    frequent_df = counts_df.filter(col("count") >= MIN_MODE_TRIPS)
    modes_df = top_k(frequent_df, 1, "count", DESTINATION, within=["door"])
    return modes_df.select("door", grid_text(DESTINATION, AREA_DECIMALS).alias("habit"))


def _smoothed_probability(
    count_col: str, partition_cols: Sequence[str], prior_col: str, prior_trips: int
) -> Column:
    total_count = F.sum(count_col).over(Window.partitionBy(*partition_cols))
    return expr(f"{count_col} + {prior_trips} * {prior_col}") / (
        total_count + prior_trips
    )


def _top_k_destinations(
    candidates_df: DataFrame, probability_col: str, within: Sequence[str]
) -> DataFrame:
    ranked_df = top_k(candidates_df, TOP_K, probability_col, ["dropoff_cell"], within)
    sorted_cells_sql = "sort_array(collect_list((rank, dropoff_cell))).dropoff_cell"
    return ranked_df.groupBy(*within).agg(expr(f"{sorted_cells_sql} AS guesses"))


def _citywide_top_destinations(model_df: DataFrame) -> Column:
    return (
        model_df.filter("pickup_cell IS NULL AND door IS NULL")
        .select("guesses")
        .scalar()
    )
