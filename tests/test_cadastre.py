from plotsift.plans import cadastre
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from tests.support.brute import group_equal_shapes, get_latest_records, find_neighbors
from tests.support.tables import assert_rows_match


def get_delivery_status(delivery):
    if delivery.capakey is None:
        return "no_key"
    if delivery.retired:
        return "retired"
    return {"null": "no_shape", "valid": "loaded"}.get(delivery.status, delivery.status)


def test_deliveries_are_loaded_or_quarantined(spark, data, world, tmp_path):
    expected = [
        (
            d.delivery_id,
            d.capakey,
            get_delivery_status(d),
            *(
                d.shape.measures[1:]
                if get_delivery_status(d) == "loaded"
                else [None] * 5
            ),
        )
        for d in world.deliveries
    ]
    assert_rows_match(cadastre.load_parcel_deliveries(spark, data, tmp_path), expected)
    rejected = [
        (d.delivery_id, d.geometry_text)
        for d in world.deliveries
        if get_delivery_status(d) not in ("loaded", "retired")
    ]
    assert_rows_match(
        TableStore(spark, tmp_path)
        .read("quarantine")
        .select("delivery_id", "geometry_text"),
        rejected,
    )


def test_merge_keeps_latest_delivery_per_key_regardless_of_order(
    spark, data, world, tmp_path
):
    accepted = [
        d for d in world.deliveries if get_delivery_status(d) in ("loaded", "retired")
    ]
    latest_by_key = get_latest_records(
        accepted, lambda d: d.capakey, lambda d: (d.delivered_at, d.delivery_id)
    )
    unchanged = [
        ("parcels", p) for p in world.rows("parcels") if p.capakey not in latest_by_key
    ]
    upserted = [
        ("parcel_deliveries", d) for d in latest_by_key.values() if not d.retired
    ]
    expected = [
        (
            origin,
            row.feature_id,
            row.capakey,
            row.municipality,
            row.shape.area if row.status == "valid" else None,
        )
        for origin, row in unchanged + upserted
    ]
    merged_df = cadastre.merge_parcel_deliveries(spark, data, tmp_path)
    assert_rows_match(merged_df, expected)

    store = TableStore(spark, tmp_path)
    deliveries_df = Inputs(spark, data).table("parcel_deliveries")
    cadastre.merge_deliveries(
        store,
        deliveries_df.filter("delivered_at < TIMESTAMP_NTZ '2023-01-05' OR retired"),
    )
    assert_rows_match(store.read("parcels").select(*merged_df.columns), expected)


def test_only_absent_parcels_are_inserted(spark, data, world, tmp_path):
    expected = []
    for duplicates in group_equal_shapes(
        [*world.parcels, *world.delivered_parcels], lambda row: row.capakey
    ):
        incoming = sorted(
            (row for row in duplicates if hasattr(row, "delivery_id")),
            key=lambda row: row.delivery_id,
        )
        for index, row in enumerate(incoming):
            outcome = (
                "present"
                if len(incoming) < len(duplicates)
                else "repeat" if index else "inserted"
            )
            expected.append((row.delivery_id, row.capakey, row.shape.area, outcome))
    assert_rows_match(cadastre.insert_absent_parcels(spark, data, tmp_path), expected)
    assert_rows_match(
        cadastre.insert_absent_parcels(spark, data, tmp_path),
        [(*row[:3], "present") for row in expected],
    )
    inserted_count = sum(row[3] == "inserted" for row in expected)
    assert (
        TableStore(spark, tmp_path).read("parcels").count()
        == len(world.rows("parcels")) + inserted_count
    )


def test_lineage_matches_brute_force(spark, data, world):
    def classify_relation(new, old):
        if new.shape.resembles(old.shape):
            return "same"
        if new.capakey is not None and new.capakey == old.capakey:
            return "corrected"
        return "split" if new.shape.area < old.shape.area else "merged"

    expected = []
    for new, intersecting_parcels in find_neighbors(
        world.delivered_parcels, world.parcels
    ):
        lineage_rows = [
            (
                new.delivery_id,
                old.parcel_id,
                new.capakey,
                old.capakey,
                overlap_area,
                classify_relation(new, old),
            )
            for old in intersecting_parcels
            if (overlap_area := (new.shape & old.shape).area)
            > min(new.shape.area, old.shape.area) / 2
        ]
        expected += lineage_rows or [
            (new.delivery_id, None, new.capakey, None, None, "new")
        ]
    assert_rows_match(cadastre.parcel_lineage(spark, data), expected)
