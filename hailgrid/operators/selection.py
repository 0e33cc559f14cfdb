"""Filters on typed trips shared by reports. All require a pickup time and add its time parts."""

from pyspark.sql import DataFrame

from hailgrid.functions.conditions import has_route, in_city
from hailgrid.operators.cleaning import filter_year
from hailgrid.operators.features import with_time_parts
from hailgrid.rules import Rules
from hailgrid.schema import COORDINATE_COLUMNS, DROPOFF


def filter_trips_with_pickup_time(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null pickup time."""
    return with_time_parts(trips.filter("pickup_datetime IS NOT NULL"))


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with pickup and dropoff coordinates, inside or outside the city."""
    return filter_trips_with_pickup_time(trips.filter(has_route()))


def city_trips(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return trips with both pickup and dropoff in the city."""
    return filter_trips_with_pickup_time(
        trips.filter(in_city(COORDINATE_COLUMNS, rules))
    )


def filter_city_dropoffs(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return trips with a dropoff in the city, regardless of pickup location."""
    return filter_trips_with_pickup_time(trips.filter(in_city(DROPOFF, rules)))


def filter_trips_with_route_in_year(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return trips in the configured year with pickup and dropoff coordinates."""
    return filter_trips_with_route(filter_year(trips, rules.year))


def filter_city_trips_in_year(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return trips in the configured year with both pickup and dropoff in the city."""
    return city_trips(filter_year(trips, rules.year), rules)
