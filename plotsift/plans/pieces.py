"""Shared definitions and transformations for the vacant land reports.

A *piece* is the intersection of a parcel and a residential zoning shape; a *project piece* is a piece clipped
to a project zone. A piece is *vacant* if it exceeds the minimum area and intersects no building, even at its
boundary. Footprints are not subtracted, and adjacent pieces are not merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plotsift.functions.geometry import ROUNDING_TOLERANCE
from plotsift.operators.grid import GridLayer, coarse, on_grid, grid_large_shapes
from plotsift.operators.joins import Layer, overlay, spatial_anti_join
from plotsift.operators.rows import join_lookup
from plotsift.rules import MIN_AREA
from plotsift.sources.inputs import Inputs
from plotsift.sources.schemas import TABLES
from plotsift.workspace import run_concurrently

PIECE_KEY = ("parcel_id", "zoning_id")
PROJECT_PIECE_KEY = ("project_id", *PIECE_KEY)


def _table_attributes(table: str, attributes: tuple[str, ...]) -> list[str]:
    return [name for name in attributes if name in TABLES[table].attributes]


def residential_pieces(
    inputs: Inputs, *attributes: str, above: float = MIN_AREA
) -> DataFrame:
    """Return pieces whose area exceeds ``above``, with the requested parcel and zoning attributes."""
    zoning = grid_large_shapes(
        inputs.residential_zoning(*_table_attributes("zoning", attributes))
    )
    return overlay(
        inputs.parcels(*_table_attributes("parcels", attributes)), zoning, above
    )


def filter_unbuilt(
    pieces: DataFrame, buildings: Layer, keys: Sequence[str]
) -> DataFrame:
    """Keep the pieces that intersect no building.

    The tolerance ensures that a building on a boundary still matches despite rounding errors from clipping.
    """
    return spatial_anti_join(pieces, buildings, keys, gap=ROUNDING_TOLERANCE)


def _find_vacant_pieces(
    inputs: Inputs, compute_pieces: Callable[[], DataFrame], keys: Sequence[str]
) -> DataFrame:
    return filter_unbuilt(
        *run_concurrently(
            inputs.spark, compute_pieces, lambda: on_grid(inputs.footprints()).stored()
        ),
        keys,
    )


def vacant_pieces(
    inputs: Inputs, *attributes: str, above: float = MIN_AREA
) -> DataFrame:
    """Return the vacant pieces. Zoning regulation text can be long, so it is added after the spatial joins."""
    overlay_attributes = (name for name in attributes if name != "voorschriften")
    vacant = _find_vacant_pieces(
        inputs,
        lambda: residential_pieces(inputs, *overlay_attributes, above=above),
        PIECE_KEY,
    )
    if "voorschriften" not in attributes:
        return vacant
    return join_lookup(
        vacant, inputs.rows("zoning", "zoning_id", "voorschriften"), "zoning_id"
    )


def project_zoning(
    inputs: Inputs, *attributes: str, above: float = MIN_AREA
) -> GridLayer:
    """Clip residential zoning to each zone. Joining these two small layers first saves a pass over the parcels."""
    zoning = inputs.residential_zoning(*_table_attributes("zoning", attributes))
    return grid_large_shapes(overlay(coarse(inputs.zones()), coarse(zoning), above))


def project_pieces(
    inputs: Inputs, *attributes: str, above: float = MIN_AREA
) -> DataFrame:
    return overlay(
        inputs.parcels(*_table_attributes("parcels", attributes)),
        project_zoning(inputs, *attributes, above=above),
        above,
    )


def vacant_project_pieces(
    inputs: Inputs, *attributes: str, above: float = MIN_AREA
) -> DataFrame:
    return _find_vacant_pieces(
        inputs,
        lambda: project_pieces(inputs, *attributes, above=above),
        PROJECT_PIECE_KEY,
    )
