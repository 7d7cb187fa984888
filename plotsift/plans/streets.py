"""Street access analysis for vacant land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.frontage import boundary_length_within_distance
from plotsift.operators.layers import flatten, with_geometry
from plotsift.operators.nearest import nearest_join
from plotsift.plans.pieces import PIECE_KEY, vacant_pieces
from plotsift.sources.inputs import Inputs
from plotsift.workspace import checkpoint, run_concurrently


def piece_street_frontage(
    spark: SparkSession, data_dir: str, max_distance: float = 8.0
) -> DataFrame:
    """Compute each vacant piece's street frontage to identify land that passes the screening but has no access.

    ``frontage`` is the length of the piece's boundary, including holes, within ``max_distance`` metres of a road
    centre line. ``street_distance`` is the distance to the nearest road at any range, or null if there are no roads.
    A piece is ``landlocked`` if that distance, rounded to the micrometre, exceeds ``max_distance`` or is null.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = list(PIECE_KEY)
    pieces, roads = run_concurrently(
        spark,
        lambda: checkpoint(
            with_geometry(vacant_pieces(inputs), geo.extract_polygons("geometry"))
        ),
        lambda: checkpoint(inputs.lines("roads")),
    )
    nearest_roads, frontage_lengths = run_concurrently(
        spark,
        lambda: nearest_join(pieces, roads, join_keys, "road_id", 1),
        lambda: boundary_length_within_distance(
            pieces, roads, join_keys, max_distance + geo.ROUNDING_TOLERANCE
        ),
    )
    # Cap at the perimeter, which the summed edge lengths can slightly exceed due to floating-point error.
    frontage = F.least(
        F.coalesce("length", F.lit(0.0)), geo.measure("geometry").perimeter
    ).alias("frontage")
    landlocked = F.coalesce(F.round("distance", 6) > max_distance, F.lit(True)).alias(
        "landlocked"
    )
    joined = pieces.join(nearest_roads, join_keys, "left").join(
        frontage_lengths, join_keys, "left"
    )
    return flatten(
        joined,
        *join_keys,
        "area",
        F.col("distance").alias("street_distance"),
        frontage,
        landlocked,
    )
