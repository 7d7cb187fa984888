from plotsift import workspace
from plotsift.operators.grid import on_grid, grid_large_shapes
from plotsift.operators.joins import overlay_keep_nulls
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, layer


def test_prunes_multi_cell_parcel_rows_to_join_candidates(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    corners = [(128 * x, 128 * y) for x in range(2, 7) for y in range(2, 7)]
    parcels_df = layer(
        spark, "parcel", [box(x - 5, y - 5, x + 5, y + 5) for x, y in corners]
    )
    # The second zone starts in the upper-right cell of the four that the last parcel spans.
    zones = grid_large_shapes(
        layer(spark, "zone", [box(1, 1, 1000, 1000), box(770, 770, 790, 790)])
    ).stored()
    assert on_grid(parcels_df).rows.count() == 4 * len(corners)
    assert on_grid(parcels_df).among(zones).rows.count() < 1.2 * len(corners)
    clips_df = overlay_keep_nulls(parcels_df, zones).select(
        "parcel", "zone", "geometry.area"
    )
    assert_rows_match(
        clips_df, [*((parcel_id, 0, 100.0) for parcel_id in range(25)), (24, 1, 9.0)]
    )
