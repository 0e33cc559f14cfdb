"""Configuration for trip filtering and grid precision."""

from dataclasses import dataclass

# Coordinates are snapped to the grid only below this magnitude, so that grid indices
# fit in 64 bits at up to MAX_DECIMALS decimal places.
COORDINATE_LIMIT = 1e13
MAX_DECIMALS = 5

# Coarser grids: a block is about 100 m across and an area about 1 km.
BLOCK_DECIMALS = 3
AREA_DECIMALS = 2

DEFAULT_TOP_K = 5
DEFAULT_MONTHLY_FILES = 12


@dataclass(frozen=True)
class Box:
    """Bounding box of the city's service area, in degrees. Bounds are inclusive."""

    west: float = -75.0
    east: float = -72.0
    south: float = 39.0
    north: float = 42.0

    def __post_init__(self) -> None:
        if not (
            -180 <= self.west <= self.east <= 180
            and -90 <= self.south <= self.north <= 90
        ):
            raise ValueError(f"not an area on the globe: {self}")


@dataclass(frozen=True)
class Rules:
    """Cleaning and grid settings shared by all jobs.

    Attributes:
        year: The pickup year that single-year jobs process.
        box: Bounding box outside which positions are treated as invalid.
        min_fare: Lower bound for valid fares, exclusive.
        max_fare: Upper bound for valid fares, inclusive.
        night_start: The first pickup hour of the night window.
        night_end: The last pickup hour of the night window, inclusive: 2 covers up to 02:59:59.
        route_decimals: Grid precision of routes; 5 is about a metre.
        location_decimals: Grid precision of locations; 4 is about ten metres.
    """

    year: int = 2013
    box: Box = Box()
    min_fare: float = 0.0
    max_fare: float = 2000.0
    night_start: int = 20
    night_end: int = 2
    route_decimals: int = 5
    location_decimals: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.year < 9999:
            raise ValueError(f"year out of range: {self.year}")
        if not self.min_fare < self.max_fare:
            raise ValueError("min_fare must be below max_fare")
        if not all(0 <= hour <= 23 for hour in (self.night_start, self.night_end)):
            raise ValueError("night hours must be from 0 to 23")
        if not all(
            0 <= n <= MAX_DECIMALS
            for n in (self.route_decimals, self.location_decimals)
        ):
            raise ValueError(f"decimals must be from 0 to {MAX_DECIMALS}")


DEFAULT_RULES = Rules()
