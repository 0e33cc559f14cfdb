"""Hotspot detection for noisy coordinates that are spread across many grid cells."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from hailgrid.functions.grid import cell_id, cell_id_text, grid_text
from hailgrid.functions.measures import trip_count
from hailgrid.operators.cleaning import filter_hour_window, filter_year
from hailgrid.operators.features import endpoint_visits, with_city_cell
from hailgrid.operators.graph import resolve_roots
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.neighbours import with_neighbourhood_aggregate, with_regions
from hailgrid.operators.ranking import top_k
from hailgrid.operators.selection import filter_city_dropoffs, filter_city_trips_in_year
from hailgrid.rules import DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import CELL, DROPOFF, PICKUP
from hailgrid.sources.tables import read_trips

MIN_BUSY_TRIPS = 2

# The adaptive grid works in millionths of a degree.
SQUARE_DECIMALS = 6
SMALLEST_SQUARE = 128
SQUARE_SHARE_DIVISOR = 200


def rank_smoothed_peaks(
    trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the local maxima of trip counts summed over each location and its neighbours."""
    visits = endpoint_visits(
        filter_city_trips_in_year(trips, rules), rules.location_decimals
    )
    cells = _count_locations(visits, rules, "endpoint")
    smoothed = with_neighbourhood_aggregate(
        cells, "area_count", F.sum("trip_count"), ["endpoint"]
    )
    local_max = expr("min(struct(-area_count, location))")
    peaks = with_neighbourhood_aggregate(
        smoothed, "best", local_max, ["endpoint"]
    ).filter("best.location = location")
    ranked = top_k(peaks, k, "area_count", ["location"], within=["endpoint"])
    return ranked.select("endpoint", "rank", "location", "trip_count", "area_count")


def join_nightlife_districts(
    trips: DataFrame, min_trips: int = MIN_BUSY_TRIPS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster adjacent busy night dropoff locations into districts labelled by min(location)."""
    night_trips = filter_hour_window(
        filter_city_dropoffs(filter_year(trips, rules.year), rules), rules
    )
    cells = _count_locations(
        with_city_cell(night_trips, DROPOFF, rules.location_decimals), rules
    )
    members = with_regions(cells.filter(col("trip_count") >= min_trips))
    districts = members.groupBy("region").agg(
        F.min("location").alias("district"),
        count("*").alias("district_size"),
        F.sum("trip_count").alias("district_trip_count"),
    )
    return LookupTable(districts, ["region"]).join(members).drop("region", *CELL)


def climb_to_peaks(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each pickup location to a local peak by hill climbing via the busiest neighbour."""
    decimals = rules.location_decimals
    pickups = with_city_cell(filter_city_trips_in_year(trips, rules), PICKUP, decimals)
    cells = _count_locations(pickups, rules).withColumn("node", cell_id(*CELL))
    best_neighbours = with_neighbourhood_aggregate(
        cells, "best", expr("min(struct(-trip_count, location, node))")
    )
    node_roots = resolve_roots(
        best_neighbours.selectExpr("node", "best.node AS target", "trip_count")
    )
    basins = node_roots.groupBy("root").agg(
        F.sum("trip_count").alias("basin_trip_count")
    )
    return (
        LookupTable(basins, ["root"])
        .join(node_roots)
        .select(
            cell_id_text("node", decimals).alias("location"),
            "trip_count",
            cell_id_text("root", decimals).alias("peak"),
            "hops",
            "basin_trip_count",
        )
    )


def split_into_squares(
    trips: DataFrame,
    share_divisor: int = SQUARE_SHARE_DIVISOR,
    smallest_side: int = SMALLEST_SQUARE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a pickup quadtree in millionths of a degree, anchored at the box's south-west corner.

    A square is split while it holds more than ``1 / share_divisor`` of all pickups and is larger
    than ``smallest_side``. Counts never increase with depth, so a square is a leaf if and only if
    its parent splits and it does not. All levels can therefore be evaluated without iteration.
    """
    box = rules.box
    west, south, east, north = (
        int(
            Decimal(str(bound)).scaleb(SQUARE_DECIMALS).to_integral_value("ROUND_FLOOR")
        )
        for bound in (box.west, box.south, box.east, box.north)
    )
    num_levels = (max(east - west, north - south) // smallest_side).bit_length() + 1
    sides = [smallest_side << level for level in range(num_levels)]

    def build_corner_exprs(x: str, y: str, side: str) -> list[str]:
        return [
            f"{x} - pmod({x} - {west}, {side}) AS x_min",
            f"{y} - pmod({y} - {south}, {side}) AS y_min",
        ]

    pickups = with_city_cell(
        filter_city_trips_in_year(trips, rules), PICKUP, SQUARE_DECIMALS
    )
    snapped = pickups.selectExpr(*build_corner_exprs(*CELL, str(smallest_side)))
    base_counts = snapped.groupBy("x_min", "y_min").count()
    squares = (
        base_counts.withColumn("side", explode(lit(sides).cast("array<bigint>")))
        .selectExpr(*build_corner_exprs("x_min", "y_min", "side"), "side", "count")
        .groupBy("x_min", "y_min", "side")
        .agg(F.sum("count").alias("trip_count"))
    )
    parent_keys = [
        f"(x_min - {west}) div (2 * side)",
        f"(y_min - {south}) div (2 * side)",
    ]
    parent_window = Window.partitionBy("side", *map(expr, parent_keys))
    with_totals = squares.withColumn(
        "parent_count", F.sum("trip_count").over(parent_window)
    ).withColumn("total", base_counts.agg(F.sum("count")).scalar())
    return with_totals.filter(
        f"""(side = {sides[-1]} OR parent_count * {share_divisor:d} > total)
        AND (side = {sides[0]} OR trip_count * {share_divisor:d} <= total)"""
    ).select(*squares.columns)


def smoothed_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup and dropoff hotspots, smoothed to avoid splits and duplicates."""
    return rank_smoothed_peaks(read_trips(spark, data_dir))


def nightlife_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each busy night dropoff location with its district."""
    return join_nightlife_districts(read_trips(spark, data_dir))


def pickup_hotspot_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup location with its hotspot peak, such as an entrance or taxi stand."""
    return climb_to_peaks(read_trips(spark, data_dir))


def adaptive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a grid that is fine where pickups are dense and coarse where they are sparse."""
    return split_into_squares(read_trips(spark, data_dir))


def _count_locations(visits: DataFrame, rules: Rules, *group_cols: str) -> DataFrame:
    location = grid_text(CELL, rules.location_decimals).alias("location")
    return visits.groupBy(*group_cols, *CELL).agg(location, trip_count())
