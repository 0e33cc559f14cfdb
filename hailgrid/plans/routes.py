"""Route-level reports: demand concentration, retention and directional imbalance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    when,
)

from hailgrid.functions.conditions import same_place
from hailgrid.functions.grid import grid_text, mixed_grid_text
from hailgrid.functions.measures import trip_count
from hailgrid.operators.features import explode_precisions, with_city_route, with_route
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.numbering import with_global_row_number
from hailgrid.operators.ranking import cumulative_count_distribution
from hailgrid.operators.selection import (
    filter_city_trips_in_year,
    filter_trips_with_route,
    filter_trips_with_route_in_year,
)
from hailgrid.plans.analyses import POPULAR_ROUTES
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import COORDINATE_COLUMNS, DESTINATION, ORIGIN, ROUTE
from hailgrid.sources.tables import read_trips

SWEEP_PRECISIONS = (2, 3, 4, 5)


def compare_precisions(
    trips: DataFrame,
    precisions: Sequence[int] = SWEEP_PRECISIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize how trips group into routes at each grid precision, including the top route."""
    snapped = explode_precisions(
        filter_trips_with_route_in_year(trips, rules),
        COORDINATE_COLUMNS,
        ROUTE,
        precisions,
    )
    route_counts = snapped.groupBy("decimals", *ROUTE).agg(count("*").alias("trips"))
    summary = route_counts.groupBy("decimals").agg(
        F.sum("trips").alias("trip_count"),
        count("*").alias("route_count"),
        expr("count_if(trips = 1) AS single_trip_routes"),
        F.sum(when(same_place(), col("trips")).otherwise(0)).alias("same_place_trips"),
        F.max("trips").alias("trips"),
    )
    # Only the routes tied for the highest trip count are formatted as text.
    top_routes = route_counts.join(broadcast(summary), ["decimals", "trips"]).groupBy(
        *summary.columns
    )
    return top_routes.agg(
        F.min(mixed_grid_text(ROUTE, precisions)).alias("top_route"),
        col("trips").alias("top_trip_count"),
    ).drop("trips")


def rank_all_routes(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank all routes in the year, with their cumulative trip count and share.

    Routes with equal counts have consecutive ranks, so the cumulative count is derived from the
    rank and the distribution of counts. This avoids a running sum over all routes.
    """
    totals = POPULAR_ROUTES.totals(trips, rules)
    ranked = with_global_row_number(totals, "rank", [desc("trip_count"), "route"])
    count_distribution = LookupTable(
        cumulative_count_distribution(ranked), ["trip_count"]
    )
    cumulative_expr = "trips_above + (rank - rows_above) * trip_count"
    return count_distribution.join(ranked).selectExpr(
        "rank",
        "route",
        "trip_count",
        f"{cumulative_expr} AS cumulative_count",
        f"({cumulative_expr}) / all_trips AS cumulative_share",
    )


def compare_years(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each year's first-seen routes and those retained or lost from the previous year."""
    routes = with_route(filter_trips_with_route(trips), rules.route_decimals)
    route_counts = routes.groupBy(*ROUTE, "year").agg(trip_count())
    last_seen = lag("year").over(Window.partitionBy(*ROUTE).orderBy("year"))
    yearly_stats = (
        route_counts.withColumn("last_seen", last_seen)
        .groupBy("year")
        .agg(
            count("*").alias("route_count"),
            expr("count_if(last_seen = year - 1) AS kept_count"),
            expr("count_if(last_seen IS NULL) AS new_count"),
            expr(
                "sum(IF(last_seen = year - 1, trip_count, 0)) / sum(trip_count) AS kept_trip_share"
            ),
        )
    )
    prev_year_count = F.sum("route_count").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    lost_count = (coalesce(prev_year_count, lit(0)) - col("kept_count")).alias(
        "lost_count"
    )
    return yearly_stats.select(
        "year", "route_count", "kept_count", "new_count", lost_count, "kept_trip_share"
    )


def balance_directions(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count trips in each direction per location pair; ``location_a`` sorts first as a string.

    Endpoints are put in canonical order before grouping, which avoids a self-join.
    """
    decimals = rules.location_decimals
    moving_trips = with_city_route(
        filter_city_trips_in_year(trips, rules), decimals
    ).filter(~same_place())
    is_outbound = "(plon < dlon OR (plon = dlon AND plat < dlat))"
    normalized = moving_trips.selectExpr(
        f"{is_outbound} AS outbound",
        *(
            f"IF({is_outbound}, {a}, {b}) AS {a}"
            for a, b in zip(ROUTE, DESTINATION + ORIGIN)
        ),
    )
    pair_counts = normalized.groupBy(*ROUTE).agg(
        expr("count_if(outbound) AS there"),
        expr("count_if(NOT outbound) AS back"),
        grid_text(ORIGIN, decimals).alias("one"),
        grid_text(DESTINATION, decimals).alias("other"),
    )
    return pair_counts.selectExpr(
        "least(one, other) AS location_a",
        "greatest(one, other) AS location_b",
        "IF(one < other, there, back) AS a_to_b_count",
        "IF(one < other, back, there) AS b_to_a_count",
        "IF(one < other, there - back, back - there) / (there + back) AS imbalance",
    )


def precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routes at two to five decimal places, to help choose the grid precision."""
    return compare_precisions(read_trips(spark, data_dir))


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all routes with their cumulative share of trips, to show demand concentration."""
    return rank_all_routes(read_trips(spark, data_dir))


def route_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, new and lost routes for each year."""
    return compare_years(read_trips(spark, data_dir))


def route_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route with its reverse direction, to find where cabs return empty."""
    return balance_directions(read_trips(spark, data_dir))
