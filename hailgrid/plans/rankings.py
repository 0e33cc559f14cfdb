"""Extensions of the core rankings: by year, month, origin, hour of week and local time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    count_if,
    explode,
    expr,
    lead,
    lit,
    when,
    year,
)

from hailgrid.functions import conditions
from hailgrid.functions.grid import grid_text, snap_scaled
from hailgrid.functions.measures import valid_fare_or_null, trip_count
from hailgrid.operators.cleaning import cast_numeric_fields
from hailgrid.operators.columns import compute_once
from hailgrid.operators.features import with_city_cell, with_city_route, with_route
from hailgrid.operators.ranking import top_k, top_k_of_few_groups, top_k_distinct_values
from hailgrid.operators.selection import (
    filter_city_dropoffs,
    filter_city_trips_in_year,
    filter_trips_with_pickup_time,
    filter_trips_with_route_in_year,
)
from hailgrid.plans.analyses import parse_lines_for_year
from hailgrid.rules import DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import (
    COORDINATE_COLUMNS,
    CELL,
    DESTINATION,
    DROPOFF,
    ORIGIN,
    PICKUP,
    ROUTE,
)
from hailgrid.sinks.tables import write_table
from hailgrid.sources.lines import read_lines
from hailgrid.sources.tables import read_trips, table_path
from hailgrid.workspace import scratch_path

LOCAL_TIME_ZONE = "America/New_York"


def aggregate_ranking_measures(
    trips: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``ranking, place, measure`` rows for all analyses in one scan and one shuffle.

    The rankings are routes, fares, pickups, dropoffs and nightlife. Each applies its own cleaning
    rules. Fares use the same grouping keys as routes, and a location is keyed as a route without a
    destination. ``trips`` must have the time part columns and may be a streaming DataFrame.
    """
    in_city = conditions.in_city(COORDINATE_COLUMNS, rules)
    filters_by_kind = {
        "routes": conditions.has_route(),
        "pickups": in_city,
        "dropoffs": in_city,
        "nightlife": conditions.in_city(DROPOFF, rules) & conditions.is_night(rules),
    }
    kinds = explode(
        array(*(when(condition, kind) for kind, condition in filters_by_kind.items()))
    )
    exploded = trips.withColumn("kind", kinds).dropna(subset="kind")
    coord_exprs = [
        f"IF(kind IN ('routes', 'pickups'), {a}, {b})" for a, b in zip(PICKUP, DROPOFF)
    ]
    coord_exprs += [f"IF(kind = 'routes', {name}, 0)" for name in DROPOFF]
    scale = f"IF(kind = 'routes', {10**rules.route_decimals}, {10**rules.location_decimals})"
    projected = compute_once(
        exploded, scale=expr(scale), **dict(zip(ROUTE, map(expr, coord_exprs)))
    )
    grid_cols = (snap_scaled(name, "scale").alias(name) for name in ROUTE)
    totals = projected.groupBy(*by, "kind", *grid_cols).agg(
        trip_count(), F.max(valid_fare_or_null(rules)).alias("fare")
    )
    measures = totals.selectExpr(
        "*",
        """stack(2, kind, CAST(trip_count AS DOUBLE), 'fares', IF(kind = 'routes', fare, NULL))
           AS (ranking, measure)""",
    )
    place = when(
        col("kind") == "routes", grid_text(ROUTE, rules.route_decimals)
    ).otherwise(grid_text(ORIGIN, rules.location_decimals))
    return measures.dropna(subset="measure").select(
        *by, "ranking", place.alias("place"), "measure"
    )


def rank_every_year(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` rows of each ranking for each pickup year."""
    measures = aggregate_ranking_measures(
        filter_trips_with_pickup_time(trips), rules, by=["year"]
    )
    ranked = top_k_of_few_groups(
        measures, k, "measure", ["place"], within=["year", "ranking"]
    )
    return ranked.select("year", "ranking", "rank", "place", "measure")


def store_yearly_rankings(
    trips: DataFrame, output: str, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write all yearly rankings, partitioned by year, and return the written rows."""
    return write_table(rank_every_year(trips, k, rules), output, ["year"])


def rank_csv_in_one_pass(
    spark: SparkSession,
    source: str,
    k: int = DEFAULT_TOP_K,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the year's top ``k`` for all four analyses, with one raw CSV scan instead of four."""
    records = parse_lines_for_year(read_lines(spark, source, origin=False), rules.year)
    measures = aggregate_ranking_measures(
        cast_numeric_fields(records.dropna(subset="month")), rules
    )
    ranked = top_k_of_few_groups(measures, k, "measure", ["place"], within=["ranking"])
    return ranked.select("ranking", "rank", "place", "measure")


def measure_ties_at_cut(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report ties at the top-``k`` cutoff of each yearly ranking, where the tie-breaker decides.

    ``tied_places`` counts the places sharing ``cut_measure``, the value at the last rank, and
    ``tied_ranked`` counts those in the top ``k``. ``next_measure`` is the next lower value, or null
    if there is none.
    """
    group_cols = ["year", "ranking"]
    measures = aggregate_ranking_measures(
        filter_trips_with_pickup_time(trips), rules, by=["year"]
    )
    next_measure = lead("measure").over(Window.partitionBy(*group_cols).orderBy("rank"))
    top_values = top_k_distinct_values(
        measures, k + 1, "measure", group_cols
    ).withColumn("next_measure", next_measure)
    at_cutoff = f"rows_above < {k:d} AND (rows_above + level_rows >= {k:d} OR next_measure IS NULL)"
    return top_values.filter(at_cutoff).selectExpr(
        *group_cols,
        "measure AS cut_measure",
        "level_rows AS tied_places",
        f"CAST(least(level_rows, {k:d} - rows_above) AS INT) AS tied_ranked",
        "next_measure",
    )


def rank_routes_per_month(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each month's ``popular`` and ``expensive`` routes, with both measures on every row."""
    routes = with_route(
        filter_trips_with_route_in_year(trips, rules), rules.route_decimals
    )
    monthly = routes.groupBy("month", *ROUTE).agg(
        trip_count(),
        F.max(valid_fare_or_null(rules)).alias("max_fare"),
        grid_text(ROUTE, rules.route_decimals).alias("route"),
    )
    measures = (
        monthly.drop(*ROUTE)
        .selectExpr(
            "*",
            """stack(2, 'popular', CAST(trip_count AS DOUBLE), 'expensive', max_fare)
           AS (ranking, measure)""",
        )
        .dropna(subset="measure")
    )
    ranked = top_k_of_few_groups(
        measures, k, "measure", ["route"], within=["month", "ranking"]
    )
    return ranked.select("month", "ranking", "rank", "route", "trip_count", "max_fare")


def rank_moving_routes(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the busiest routes between distinct city locations, with their share of such trips."""
    decimals = rules.location_decimals
    routes = with_city_route(filter_city_trips_in_year(trips, rules), decimals)
    route_counts = (
        routes.filter(~conditions.same_place()).groupBy(*ROUTE).agg(trip_count())
    )
    labeled = route_counts.select(*_endpoint_location_columns(decimals), "trip_count")
    ranked = top_k(labeled, k, "trip_count", ["pickup_location", "dropoff_location"])
    share = col("trip_count") / route_counts.agg(F.sum("trip_count")).scalar()
    return ranked.select("rank", *labeled.columns, share.alias("share"))


def rank_destinations(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` dropoff locations per pickup location, with their share of its trips."""
    decimals = rules.location_decimals
    routes = with_city_route(filter_city_trips_in_year(trips, rules), decimals)
    route_counts = routes.groupBy(*ROUTE).agg(trip_count())
    pickup, dropoff = _endpoint_location_columns(decimals)
    ranked = top_k(
        route_counts.select("*", dropoff), k, "trip_count", ["dropoff_location"], ORIGIN
    )
    origin_totals = route_counts.groupBy(*ORIGIN).agg(
        F.sum("trip_count").alias("origin_trips"), pickup
    )
    return ranked.join(origin_totals, list(ORIGIN)).selectExpr(
        "pickup_location",
        "rank",
        "dropoff_location",
        "trip_count",
        "trip_count / origin_trips AS share",
    )


def rank_pickups_per_week_hour(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the busiest pickup locations for each hour of the week; weekday 1 is Monday."""
    pickups = with_city_cell(
        filter_city_trips_in_year(trips, rules), PICKUP, rules.location_decimals
    )
    # Make the join key non-nullable, or the join would add a null filter that forces a second scan.
    slot = expr("nvl(24 * weekday(pickup_datetime) + hour, 0) AS slot")
    counts = pickups.groupBy(slot, *CELL).agg(trip_count())
    labeled = counts.withColumn("location", grid_text(CELL, rules.location_decimals))
    ranked = top_k_of_few_groups(labeled, k, "trip_count", ["location"], ["slot"])
    slot_totals = counts.groupBy("slot").agg(
        F.sum("trip_count").alias("slot_trip_count")
    )
    return ranked.join(slot_totals, "slot").selectExpr(
        "CAST(slot div 24 + 1 AS INT) AS weekday",
        "slot % 24 AS hour",
        "rank",
        "location",
        "trip_count",
        "slot_trip_count",
    )


def rank_nightlife_by_local_clock(
    trips: DataFrame,
    k: int = DEFAULT_TOP_K,
    zone: str = LOCAL_TIME_ZONE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank nightlife spots using the year and hour in ``zone``, with UTC counts for comparison."""
    # UTC offsets are under a day, so this prefilter is safe and avoids most time zone conversions.
    in_padded_year = ~conditions.picked_up_before(date(rules.year - 1, 12, 31))
    in_padded_year &= conditions.picked_up_before(date(rules.year + 1, 1, 2))
    local_time = convert_timezone(lit("UTC"), lit(zone), "pickup_datetime")
    localized = compute_once(
        filter_city_dropoffs(trips.filter(in_padded_year), rules), local_time=local_time
    )

    def count_night_trips(time_col: str) -> Column:
        is_night = conditions.is_night(rules, f"hour({time_col})")
        return count_if((year(time_col) == rules.year) & is_night)

    counts = (
        with_city_cell(localized, DROPOFF, rules.location_decimals)
        .groupBy(*CELL)
        .agg(
            count_night_trips("local_time").alias("trip_count"),
            count_night_trips("pickup_datetime").alias("utc_trip_count"),
            grid_text(CELL, rules.location_decimals).alias("location"),
        )
    )
    ranked = top_k(counts.filter("trip_count > 0"), k, "trip_count", ["location"])
    return ranked.select("rank", "location", "trip_count", "utc_trip_count")


def all_rankings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five of all four analyses for every year, computed in one job."""
    return store_yearly_rankings(
        read_trips(spark, data_dir), scratch_path(spark, "rankings")
    )


def all_rankings_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five of all four analyses from a single pass over the raw CSV."""
    return rank_csv_in_one_pass(spark, table_path(data_dir, "trip_lines"))


def ranking_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ties at each top-five cutoff, to show which rankings depend on the tie-breaker."""
    return measure_ties_at_cut(read_trips(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular and five most expensive routes for each month."""
    return rank_routes_per_month(read_trips(spark, data_dir))


def top_moving_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular routes whose pickup and dropoff locations differ."""
    return rank_moving_routes(read_trips(spark, data_dir))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular destinations for each pickup location."""
    return rank_destinations(read_trips(spark, data_dir))


def top_pickups_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup locations for each hour of the week."""
    return rank_pickups_per_week_hour(read_trips(spark, data_dir))


def nightlife_spots_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest nightlife spots using New York local time."""
    return rank_nightlife_by_local_clock(read_trips(spark, data_dir))


def _endpoint_location_columns(decimals: int) -> tuple[Column, Column]:
    return (
        grid_text(ORIGIN, decimals).alias("pickup_location"),
        grid_text(DESTINATION, decimals).alias("dropoff_location"),
    )
