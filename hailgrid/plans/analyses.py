"""The four core analyses of a year's trips.

Each applies different filters, so they cannot share a single cleaned dataset:

=========  ============================================  ==================  ============
Analysis   Trip filter                                   Grouped by          Measure
=========  ============================================  ==================  ============
routes     pickup and dropoff recorded                   route               trip count
fares      pickup and dropoff recorded, valid fare       route               maximum fare
locations  pickup and dropoff in the city                endpoint, location  visit count
nightlife  pickup at night, dropoff in the city          dropoff location    trip count
=========  ============================================  ==================  ============
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailgrid import layouts
from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import trip_count
from hailgrid.operators.cleaning import (
    NUMERIC_FIELDS,
    cast_trips,
    filter_bbox,
    filter_fare_range,
    filter_hour_window,
    filter_nonzero_coords,
    filter_year,
    extract_trip_records,
)
from hailgrid.operators.features import (
    endpoint_visits,
    with_city_cell,
    with_route,
    with_time_parts,
)
from hailgrid.operators.ranking import rank_totals
from hailgrid.rules import DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import COORDINATE_COLUMNS, CELL, DROPOFF, ROUTE
from hailgrid.sources.trip_csv import split_trip_lines


@dataclass(frozen=True)
class Analysis:
    """Defines how to filter, aggregate and rank a year's trips by place (route or location).

    Attributes:
        layout: The output layout.
        fields: The required numeric CSV fields; other fields are not validated.
        place_trips: Filters typed trips by the analysis's rules and adds their grid position.
    """

    layout: layouts.Layout
    fields: tuple[str, ...]
    place_trips: Callable[[DataFrame, Rules], DataFrame]

    def parse(self, lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Parse CSV lines into the year's typed trips, keeping those whose required fields parse."""
        return cast_trips(parse_lines_for_year(lines, rules.year), required=self.fields)

    def placed(self, trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return the year's qualifying trips with their month and grid position."""
        year_trips = with_time_parts(filter_year(trips, rules.year)).filter(
            "month IS NOT NULL"
        )
        return self.place_trips(year_trips, rules)

    def monthly(self, trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Aggregate the measure by month and place."""
        return self._measure(trips, rules, by=("month",))

    def totals(self, trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Aggregate the year's measure by place in one shuffle, skipping monthly aggregation."""
        return self._measure(trips, rules, by=())

    def ranking(
        self, trips: DataFrame, k: int = DEFAULT_TOP_K, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Return the year's top ``k`` places without writing intermediate results."""
        return rank_totals(self.totals(trips, rules), self.layout, k)

    def _measure(
        self, trips: DataFrame, rules: Rules, by: tuple[str, ...]
    ) -> DataFrame:
        layout = self.layout
        if layout.place == "route":
            grid_cols, decimals = ROUTE, rules.route_decimals
        else:
            grid_cols = CELL
            decimals = rules.location_decimals
        if layout.measure == "max_fare":
            measure = F.max("fare_amount").alias("max_fare")
        else:
            measure = trip_count()
        group_cols = (*by, *layout.ranked_within)
        aggregated = (
            self.placed(trips, rules).groupBy(*group_cols, *grid_cols).agg(measure)
        )
        place = grid_text(grid_cols, decimals).alias(layout.place)
        return aggregated.select(*group_cols, place, layout.measure)


def rank_trips(
    analysis: Analysis,
    trips: DataFrame,
    k: int = DEFAULT_TOP_K,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the year's top ``k`` results for one analysis directly from typed trips."""
    return analysis.ranking(trips, k, rules)


def parse_lines_for_year(lines: DataFrame, year: int) -> DataFrame:
    """Parse the given year's CSV trip lines into string fields and time parts.

    Matching lines contain the year after a comma, so a prefilter drops most others before splitting.
    """
    candidates = lines.filter(col("line").contains(f",{year:04d}"))
    return filter_year(extract_trip_records(split_trip_lines(candidates)), year)


def _prepare_routes(trips: DataFrame, rules: Rules) -> DataFrame:
    return with_route(filter_nonzero_coords(trips), rules.route_decimals)


def _prepare_valid_fare_routes(trips: DataFrame, rules: Rules) -> DataFrame:
    return _prepare_routes(filter_fare_range(trips, rules), rules)


def _prepare_endpoint_visits(trips: DataFrame, rules: Rules) -> DataFrame:
    city_trips = filter_bbox(
        filter_nonzero_coords(trips), COORDINATE_COLUMNS, rules.box
    )
    return endpoint_visits(city_trips, rules.location_decimals)


def _prepare_night_dropoffs(trips: DataFrame, rules: Rules) -> DataFrame:
    night_trips = filter_hour_window(trips, rules)
    city_dropoffs = filter_bbox(
        filter_nonzero_coords(night_trips, DROPOFF), DROPOFF, rules.box
    )
    return with_city_cell(city_dropoffs, DROPOFF, rules.location_decimals)


POPULAR_ROUTES = Analysis(layouts.ROUTES, COORDINATE_COLUMNS, _prepare_routes)
EXPENSIVE_ROUTES = Analysis(layouts.FARES, NUMERIC_FIELDS, _prepare_valid_fare_routes)
POPULAR_LOCATIONS = Analysis(
    layouts.LOCATIONS, COORDINATE_COLUMNS, _prepare_endpoint_visits
)
NIGHTLIFE_SPOTS = Analysis(layouts.NIGHTLIFE, DROPOFF, _prepare_night_dropoffs)

ANALYSES = {
    analysis.layout.name: analysis
    for analysis in (
        POPULAR_ROUTES,
        EXPENSIVE_ROUTES,
        POPULAR_LOCATIONS,
        NIGHTLIFE_SPOTS,
    )
}
