"""Adding costly columns, and turning one row into several."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def explode_rows(*rows: Iterable[Column]) -> Column:
    """A generator that emits each given list of named columns as a row, within a single scan."""
    return inline(array(*(struct(*row) for row in rows)))


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that later filters reuse their values.

    Catalyst moves a filter below a projection by copying the projected expression into it once
    per mention, which would split or parse each line many times. It does not do so across a
    generator, so the values are emitted by one that yields a single row.
    """
    if not columns:
        return frame
    added = explode_rows([value.alias(name) for name, value in columns.items()])
    if columns.keys().isdisjoint(frame.columns):
        return frame.select("*", added)
    return frame.select(*(name for name in frame.columns if name not in columns), added)
