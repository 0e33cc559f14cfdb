"""Taxi-trip analytics on Spark: routes, fares and hotspots on a coordinate grid."""

from hailgrid.rules import DEFAULT_RULES, Box, Rules

__all__ = ["DEFAULT_RULES", "Box", "Rules"]
