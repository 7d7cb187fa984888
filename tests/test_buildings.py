from collections import Counter

from plotsift.plans import buildings
from tests.support.brute import (
    find_connected_components,
    find_neighbors,
    union_polygons,
)
from tests.support.tables import assert_rows_match


def test_host_parcels_match_brute_force(spark, data, world):
    expected = []
    for building, parcels in find_neighbors(world.buildings, world.parcels):
        overlaps = [
            (p.parcel_id, p.capakey, area)
            for p in parcels
            if (area := (building.shape & p.shape).area) > 0.01
        ]
        max_area = max((area for _, _, area in overlaps), default=0)
        hosts = [
            (*parcel, area / building.shape.area)
            for *parcel, area in overlaps
            if area >= max_area - 1e-6
        ]
        expected.append(
            (building.building_id, len(overlaps), *min(hosts, default=[None] * 3))
        )
    assert_rows_match(buildings.building_host_parcel(spark, data), expected)


def test_houses_outside_residential_zoning_match_brute_force(spark, data, world):
    houses = [
        building for building in world.buildings if building.building_type == "main"
    ]
    expected = [
        (
            house.building_id,
            house.municipality,
            house.shape.area,
            outside_fraction,
            sorted(zone.id for zone in zones),
        )
        for (house, zoning), (_, zones) in zip(
            find_neighbors(houses, world.residential),
            find_neighbors(houses, world.zones),
        )
        if (
            outside_fraction := (house.shape - union_polygons(zoning)).area
            / house.shape.area
        )
        > 0.5
    ]
    assert_rows_match(buildings.buildings_outside_residential(spark, data), expected)


def test_clusters_match_brute_force(spark, data, world):
    neighbors_by_id = {
        b.building_id: [n for n in neighbors if n is not b]
        for b, neighbors in find_neighbors(world.buildings, world.buildings, 24)
    }
    core_buildings = [
        building
        for building in world.buildings
        if len(neighbors_by_id[building.building_id]) >= 4
    ]
    edges = [
        (core, n)
        for core in core_buildings
        for n in neighbors_by_id[core.building_id]
        if len(neighbors_by_id[n.building_id]) >= 4
    ]
    cluster_by_core_id = {}
    for component in find_connected_components(core_buildings, edges):
        core_ids = [core.building_id for core in component]
        cluster_by_core_id |= dict.fromkeys(core_ids, min(core_ids))
    cluster_by_building_id = {
        building_id: cluster_by_core_id.get(
            building_id,
            min(
                (
                    cluster_by_core_id[n.building_id]
                    for n in neighbors
                    if n.building_id in cluster_by_core_id
                ),
                default=None,
            ),
        )
        for building_id, neighbors in neighbors_by_id.items()
    }
    cluster_sizes = Counter(
        cluster_id
        for cluster_id in cluster_by_building_id.values()
        if cluster_id is not None
    )
    expected = [
        (
            building_id,
            len(neighbors_by_id[building_id]),
            (
                "core"
                if building_id in cluster_by_core_id
                else "scattered" if cluster_id is None else "border"
            ),
            cluster_id,
            cluster_sizes.get(cluster_id),
        )
        for building_id, cluster_id in cluster_by_building_id.items()
    ]
    assert_rows_match(buildings.building_clusters(spark, data), expected)
