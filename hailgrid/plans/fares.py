"""Fare reports: summary statistics, maximum fares, outliers and fare by distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    regr_intercept,
    regr_slope,
    when,
)

from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import day_or_night, trip_count, trip_km
from hailgrid.operators.cleaning import filter_fare_range
from hailgrid.operators.columns import compute_once
from hailgrid.operators.features import with_city_route, with_route
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.medians import fare_statistics, has_low_fare_cardinality
from hailgrid.operators.ranking import top_k
from hailgrid.operators.selection import (
    city_trips,
    filter_city_trips_in_year,
    filter_trips_with_route_in_year,
)
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import ROUTE
from hailgrid.sources.tables import read_trips

OUTLIER_FACTOR = 4.0
MIN_CORRIDOR_TRIPS = 5

# Trips outside this range mostly have bad coordinates and would dominate the regression.
TARIFF_KM_RANGE = (0.1, 30.0)
# Minimum spread of distances needed to estimate the price per kilometre.
TARIFF_MIN_KM_SPREAD = 0.001


def list_record_route_trips(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all trips on the ``k`` most expensive routes, flagging each route's maximum fare."""
    valid_trips = _prepare_valid_fare_routes(trips, rules)
    routes = valid_trips.groupBy(*ROUTE).agg(
        grid_text(ROUTE, rules.route_decimals).alias("route"),
        F.max("fare_amount").alias("max_fare"),
        count("*").alias("route_trip_count"),
    )
    top_routes = LookupTable(top_k(routes, k, "max_fare", ["route"]), ROUTE)
    return top_routes.join(valid_trips).selectExpr(
        "rank",
        "route",
        "max_fare",
        "route_trip_count",
        "trip_key",
        "pickup_datetime",
        "fare_amount",
        "fare_amount = max_fare AS is_record",
    )


def summarise_route_fares(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute revenue and the mean, minimum, exact median and maximum fare per route."""
    return fare_statistics(
        _prepare_valid_fare_routes(trips, rules), ROUTE, has_low_fare_cardinality(trips)
    ).select(
        grid_text(ROUTE, rules.route_decimals).alias("route"),
        "trip_count",
        "total_fare",
        expr("total_fare / trip_count AS mean_fare"),
        "min_fare",
        expr("(lower_median + upper_median) / 2 AS median_fare"),
        "max_fare",
    )


def flag_unusual_fares(
    trips: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_trips: int = MIN_CORRIDOR_TRIPS,
    decimals: int = AREA_DECIMALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return trips with a fare more than ``factor`` times above or below the corridor median."""
    valid_trips = with_city_route(
        filter_fare_range(filter_city_trips_in_year(trips, rules), rules), decimals
    )
    corridors = fare_statistics(
        valid_trips, ROUTE, has_low_fare_cardinality(trips)
    ).withColumnsRenamed(
        {"lower_median": "median_fare", "trip_count": "corridor_trip_count"}
    )
    upper_bound = col("median_fare") * factor
    lower_bound = col("median_fare") / factor
    has_outliers = (col("max_fare") > upper_bound) | (col("min_fare") < lower_bound)
    outlier_corridors = corridors.filter(
        has_outliers & (col("corridor_trip_count") >= min_trips)
    )
    median_lookup = LookupTable(
        outlier_corridors.select(*ROUTE, "median_fare", "corridor_trip_count"), ROUTE
    )
    fare = col("fare_amount")
    return (
        median_lookup.join(valid_trips)
        .filter((fare > upper_bound) | (fare < lower_bound))
        .select(
            "trip_key",
            "pickup_datetime",
            grid_text(ROUTE, decimals).alias("corridor"),
            "fare_amount",
            "median_fare",
            "corridor_trip_count",
            when(fare > upper_bound, "high").otherwise("low").alias("kind"),
        )
    )


def band_fares_by_distance(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute mean fare and fare per kilometre by year, day or night, and 1 km distance band."""
    bands = _prepare_fare_distances(trips, rules).groupBy(
        "year",
        day_or_night(rules).alias("period"),
        floor("km").cast("int").alias("km_band"),
    )
    return bands.agg(
        trip_count(),
        avg("fare_amount").alias("mean_fare"),
        avg("km").alias("mean_km"),
        expr("try_divide(sum(fare_amount), sum(km)) AS fare_per_km"),
    )


def fit_tariffs(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit ``fare = base_fare + per_km * km`` by least squares per year, if distances vary enough."""
    valid_trips = _prepare_fare_distances(trips, rules).filter(
        col("km").between(*TARIFF_KM_RANGE)
    )
    has_km_spread = F.max("km") - F.min("km") >= TARIFF_MIN_KM_SPREAD
    return valid_trips.groupBy("year").agg(
        trip_count(),
        avg("fare_amount").alias("mean_fare"),
        when(has_km_spread, regr_intercept("fare_amount", "km")).alias("base_fare"),
        when(has_km_spread, regr_slope("fare_amount", "km")).alias("per_km"),
    )


def expensive_route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips on the five most expensive routes, to check if their maximum fares are outliers."""
    return list_record_route_trips(read_trips(spark, data_dir))


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and fare statistics for each route."""
    return summarise_route_fares(read_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid fares that are far from the median for the same pickup and dropoff areas."""
    return flag_unusual_fares(read_trips(spark, data_dir))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares by trip distance for each year."""
    return band_fares_by_distance(read_trips(spark, data_dir))


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's base fare and price per kilometre to show tariff changes."""
    return fit_tariffs(read_trips(spark, data_dir))


def _prepare_valid_fare_routes(trips: DataFrame, rules: Rules) -> DataFrame:
    valid_trips = filter_fare_range(
        filter_trips_with_route_in_year(trips, rules), rules
    )
    return with_route(valid_trips, rules.route_decimals)


def _prepare_fare_distances(trips: DataFrame, rules: Rules) -> DataFrame:
    return compute_once(
        filter_fare_range(city_trips(trips, rules), rules), km=trip_km()
    )
