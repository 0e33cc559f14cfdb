"""Output layouts of the four analyses, for both tables and text files.

Each text line is ``key<TAB>value``. Keys use the formats below, where a place is a route
``plon,plat,dlon,dlat`` or a location ``lon,lat``:

=========  =============  =======================
Stage      Most layouts   ``locations``
=========  =============  =======================
monthly    ``MM__place``  ``MM__ENDPOINT__place``
totals     ``place``      ``ENDPOINT__place``
ranking    ``place``      ``ENDPOINT: place``
=========  =============  =======================
"""

from dataclasses import dataclass

# Delimiters used in the text format.
KEY_SEPARATOR = "__"
LABEL_SEPARATOR = ": "
VALUE_SEPARATOR = "\t"


@dataclass(frozen=True)
class Layout:
    """The place and measure column names for one analysis's output."""

    name: str
    place: str
    measure: str
    ranked_within: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a yearly total."""
        return (*self.ranked_within, self.place)


ROUTES = Layout("routes", place="route", measure="trip_count")
FARES = Layout("fares", place="route", measure="max_fare")
LOCATIONS = Layout(
    "locations", place="location", measure="trip_count", ranked_within=("endpoint",)
)
NIGHTLIFE = Layout("nightlife", place="location", measure="trip_count")

LAYOUTS = {layout.name: layout for layout in (ROUTES, FARES, LOCATIONS, NIGHTLIFE)}
