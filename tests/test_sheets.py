from plotsift.sources.sheets import partition_by_sheet, build_spatial_filter
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, layer


def test_spatial_filter_merges_adjacent_zones_and_keeps_distant_zone_separate(spark):
    adjacent_zones = [
        box(500 * x, 500 * y, 500 * x + 450, 500 * y + 450)
        for x in range(12)
        for y in range(12)
    ]
    spatial_filter = build_spatial_filter(
        layer(spark, "zone", [*adjacent_zones, box(8000, 8000, 8010, 8010)])
    )
    assert str(spatial_filter).count("geometry.ymax") == 2

    intersecting = [
        box(-9, -9, 0, 0),
        box(5950, 5950, 5960, 5960),
        box(8010, 8010, 8020, 8020),
    ]
    parcels_df = partition_by_sheet(
        layer(spark, "parcel", [*intersecting, box(7000, 7000, 7010, 7010)])
    )
    assert_rows_match(
        parcels_df.filter(spatial_filter).select("parcel"),
        zip(range(len(intersecting))),
    )
