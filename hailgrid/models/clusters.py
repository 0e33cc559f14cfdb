"""K-means clustering of pickups into taxi stands, and of dropoff cells by hourly profile."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
)

from hailgrid.functions.grid import grid_text, snap_degrees
from hailgrid.functions.measures import trip_count
from hailgrid.operators.features import with_city_cell
from hailgrid.operators.kmeans import Clustering, FeatureSpace
from hailgrid.operators.selection import city_trips, filter_city_trips_in_year
from hailgrid.rules import AREA_DECIMALS, BLOCK_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, DROPOFF, PICKUP
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import materialize, create_small_dataframe

STANDS = 20
STAND_TOLERANCE_KM = 0.09
# Kilometres per degree of longitude and latitude around the city.
KM_PER_DEGREE = (84.0, 111.0)

PROFILE_CLUSTERS = 4
MIN_PROFILE_TRIPS = 10
# Convergence threshold: stop once at most this fraction of cells would be reassigned.
MAX_MISASSIGNED_SHARE = 0.02

_HOURLY_PROFILE_SPACE = FeatureSpace({f"share_{hour}": 1.0 for hour in range(24)})


def place_stands(
    trips: DataFrame,
    stands: int = STANDS,
    km_per_degree: tuple[float, float] = KM_PER_DEGREE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Place stands at the centroids of pickup clusters, numbered from west to east.

    K-means is initialized at the busiest areas and runs most iterations on one weighted point per
    block. Only the final iterations scan individual pickups. The final cost never exceeds the
    cost of the initial centres.
    """
    feature_space = FeatureSpace(dict(zip(PICKUP, km_per_degree, strict=True)))
    pickups_df = filter_city_trips_in_year(trips, rules).select(
        *PICKUP, lit(1).alias("weight")
    )
    blocks_df = materialize(
        with_city_cell(pickups_df, PICKUP, AREA_DECIMALS)
        .groupBy(*CELL, *(snap_degrees(name, BLOCK_DECIMALS) for name in PICKUP))
        .agg(count("*").alias("weight"), *(avg(name).alias(name) for name in PICKUP))
        .select(*CELL, *PICKUP, "weight")
    )
    areas_df = blocks_df.groupBy(*CELL).agg(F.sum("weight").alias("weight"))
    top_areas = areas_df.orderBy(desc("weight"), *CELL).take(stands)
    initial_centres = [
        (area.lon / 10**AREA_DECIMALS, area.lat / 10**AREA_DECIMALS)
        for area in top_areas
    ]

    coarse_clustering = feature_space.cluster(
        blocks_df, initial_centres, stands, STAND_TOLERANCE_KM / 2
    )
    clustering = feature_space.cluster(
        pickups_df, coarse_clustering.means, stands, STAND_TOLERANCE_KM
    )
    # On average, pickups lie within half a diagonal of their block's centroid. This gives a lower
    # bound on the initial cost, which usually avoids computing it over all pickups.
    error_bound = (
        feature_space.distance((0, 0), (0.5, 0.5))
        / 10**BLOCK_DECIMALS
        * math.sqrt(sum(clustering.weights))
    )
    is_provably_better = math.sqrt(clustering.cost) + error_bound <= math.sqrt(
        feature_space.measure(blocks_df, initial_centres).cost
    )
    if (
        not is_provably_better
        and clustering.cost > feature_space.measure(pickups_df, initial_centres).cost
    ):
        clustering = feature_space.cluster(
            pickups_df, initial_centres, stands, STAND_TOLERANCE_KM
        )
    numbered_stands = enumerate(zip(clustering.centres, clustering.weights), start=1)
    return create_small_dataframe(
        trips.sparkSession,
        [(stand_id, *centre, weight) for stand_id, (centre, weight) in numbered_stands],
        "stand INT, longitude DOUBLE, latitude DOUBLE, trip_count BIGINT",
    )


def cluster_daily_rhythms(
    trips: DataFrame,
    clusters: int = PROFILE_CLUSTERS,
    min_trips: int = MIN_PROFILE_TRIPS,
    decimals: int = BLOCK_DECIMALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster dropoff cells by their distribution of trips over pickup hours, across all years.

    K-means is initialized by grouping cells by their peak period of the day. Clusters are numbered
    in order of their smallest ``cell`` string.
    """
    # Make the columns non-nullable so the generated distance code stays small enough to JIT-compile.
    share_exprs = (
        f"nvl(count_if(hour = {hour}) / count(*), 0) AS share_{hour}"
        for hour in range(24)
    )
    cell_groups = with_city_cell(city_trips(trips, rules), DROPOFF, decimals).groupBy(
        *CELL
    )
    cell_label = grid_text(CELL, decimals).alias("cell")
    profiles_df = cell_groups.agg(cell_label, trip_count(), *map(expr, share_exprs))
    profiles_df = materialize(
        profiles_df.filter(col("trip_count") >= min_trips).withColumn("weight", lit(1))
    )

    tolerance = 0.01
    clustering = _HOURLY_PROFILE_SPACE.cluster(
        profiles_df, _period_means(profiles_df, clusters), clusters, tolerance
    )
    while _misassigned_share(profiles_df, clustering) > MAX_MISASSIGNED_SHARE:
        tolerance /= 2
        clustering = _HOURLY_PROFILE_SPACE.cluster(
            profiles_df, clustering.means, clusters, tolerance
        )

    assignments_df = _HOURLY_PROFILE_SPACE.assign(profiles_df, clustering.centres)
    cluster_ids_df = (
        assignments_df.groupBy("nearest")
        .agg(F.min("cell").alias("first_cell"))
        .select(
            "nearest", row_number().over(Window.orderBy("first_cell")).alias("cluster")
        )
    )
    return assignments_df.join(broadcast(cluster_ids_df), "nearest").select(
        "cell", "trip_count", "cluster"
    )


def stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 taxi stand locations close to passenger pickups."""
    return place_stands(read_trips(spark, data_dir))


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dropoff blocks into four hourly profiles, such as nightlife, office or residential."""
    return cluster_daily_rhythms(read_trips(spark, data_dir))


def _period_means(profiles_df: DataFrame, num_periods: int) -> list[tuple[float, ...]]:
    """Split the day into equal periods and return the mean profile of the cells peaking in each."""
    period_columns = [[] for _ in range(min(num_periods, 24))]
    for hour, name in enumerate(_HOURLY_PROFILE_SPACE.scales):
        period_columns[hour * len(period_columns) // 24].append(name)
    # Round back to whole trip counts so that ties are exact and resolve to the earliest period.
    counts_sql = ", ".join(
        f"rint(trip_count * ({' + '.join(names)}))" for names in period_columns
    )
    array_sql = f"array({counts_sql})"
    peak_period = expr(f"array_position({array_sql}, array_max({array_sql})) AS period")
    means_df = (
        profiles_df.groupBy(peak_period)
        .avg(*_HOURLY_PROFILE_SPACE.scales)
        .drop("period")
    )
    return [tuple(row) for row in means_df.collect()]


def _misassigned_share(profiles_df: DataFrame, clustering: Clustering) -> float:
    """Return the fraction of cells that are closer to another cluster's mean than to their own."""
    current_df = _HOURLY_PROFILE_SPACE.assign(
        profiles_df, clustering.centres
    ).withColumnRenamed("nearest", "current")
    reassigned_df = _HOURLY_PROFILE_SPACE.assign(current_df, clustering.means)
    return reassigned_df.selectExpr("nvl(avg(IF(nearest = current, 0, 1)), 0)").first()[
        0
    ]
