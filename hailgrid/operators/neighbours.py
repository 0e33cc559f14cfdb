"""Operations on adjacent grid cells. Inputs have one row per cell, indexed by ``lon`` and ``lat``."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import LongType, StructField, StructType

from hailgrid.functions.grid import cell_id
from hailgrid.schema import CELL
from hailgrid.workspace import materialize

INITIAL_TILE_SIZE = 512
_TILE_GROWTH_FACTOR = 16


def with_neighbourhood_aggregate(
    cells: DataFrame, output_col: str, aggregate: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add an aggregate over each cell's 3x3 neighbourhood, including the cell itself.

    Each cell is replicated to its own grid row and the two adjacent ones, then aggregated with a
    sliding window per grid row. That shuffles three rows per cell instead of nine for a self-join.
    """
    row_window = (
        Window.partitionBy(*within, "grid_row").orderBy("lon").rangeBetween(-1, 1)
    )
    replicated = cells.selectExpr(
        "*", "explode(array(lat - 1, lat, lat + 1)) AS grid_row"
    )
    aggregated = replicated.withColumn(output_col, aggregate.over(row_window))
    return aggregated.filter("grid_row = lat").drop("grid_row")


def with_regions(
    cells: DataFrame, first_tile_side: int = INITIAL_TILE_SIZE
) -> DataFrame:
    """Add a ``region`` ID for each connected component of cells that share a side or corner.

    Components are first labelled within square tiles. Only boundary cells can touch another tile,
    so only they are passed to the next, larger tiles, until one tile covers the grid. The number
    of passes and the task size depend on the tile sizes, not on the shape of any region.
    """
    cells = materialize(cells)
    min_lon, min_lat, extent = cells.selectExpr(
        "nvl(min(lon), 0)",
        "nvl(min(lat), 0)",
        "nvl(greatest(max(lon) - min(lon), max(lat) - min(lat)), 0)",
    ).first()
    offsets = (f"(lon - {min_lon})", f"(lat - {min_lat})")

    tile_size = first_tile_side
    levels = [
        _merge_components_per_tile(
            cells.withColumn("patch", cell_id(*CELL)), offsets, tile_size
        )
    ]
    while tile_size <= extent:
        on_boundary = " OR ".join(
            f"{offset} % {tile_size} IN (0, {tile_size - 1})" for offset in offsets
        )
        boundary_cells = (
            levels[-1].filter(on_boundary).selectExpr(*CELL, "region AS patch")
        )
        tile_size *= _TILE_GROWTH_FACTOR
        levels.append(_merge_components_per_tile(boundary_cells, offsets, tile_size))

    labelled = levels.pop()
    for finer_level in reversed(levels):
        label_map = labelled.selectExpr(
            "patch AS region", "region AS joined"
        ).distinct()
        joined = finer_level.join(label_map, "region", "left")
        labelled = joined.withColumn("region", coalesce("joined", "region")).drop(
            "joined"
        )
    return labelled.drop("patch")


def _merge_components_per_tile(
    cells: DataFrame, offsets: Sequence[str], tile_size: int
) -> DataFrame:
    """Add ``region``, the smallest ``patch`` ID in each cell's connected component within its tile."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def label_components(tile: pd.DataFrame) -> pd.DataFrame:
        patch_ids, patch_index = np.unique(
            tile["patch"].to_numpy(), return_inverse=True
        )
        cell_keys = pd.Index(tile["lon"].to_numpy() * 2**32 + tile["lat"].to_numpy())
        neighbours = [
            cell_keys.get_indexer(cell_keys + delta)
            for delta in (1, 2**32 - 1, 2**32, 2**32 + 1)
        ]
        src = np.concatenate([patch_index[indexer >= 0] for indexer in neighbours])
        dst = np.concatenate(
            [patch_index[indexer[indexer >= 0]] for indexer in neighbours]
        )
        root = np.arange(len(patch_ids))
        while (root[src] != root[dst]).any():
            edge_roots = np.stack([root[src], root[dst]])
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        return tile.assign(region=patch_ids[root[patch_index]])

    tiles = cells.groupBy(*(expr(f"{offset} div {tile_size}") for offset in offsets))
    schema = StructType([*cells.schema.fields, StructField("region", LongType())])
    return materialize(tiles.applyInPandas(label_components, schema))
