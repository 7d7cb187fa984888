"""Brute-force reference model of the input tables in plain Python, using pairwise checks on unsplit geometries."""

import json
import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from plotsift.sources.schemas import TABLES
from tests.support.geometry import Shape

RESIDENTIAL_CODES = {"0100", "0101", "0102", "0103", "0104", "0105", "0110"}


def get_geometry_status(raw, shape):
    if shape is None:
        return "null" if raw is None else "unreadable"
    return (
        "empty"
        if shape.empty
        else "valid" if "Polygon" in shape.kind and shape.java.isValid() else "invalid"
    )


def feature(shape, *sources, **values):
    """Build a record from the fields of ``sources``, ``values`` and ``shape``. Later values take precedence."""
    return SimpleNamespace(
        **{
            **{k: v for source in sources for k, v in vars(source).items()},
            **values,
            "shape": shape,
        }
    )


def find_pairs_within_distance(left, right, max_distance=0):
    """Yield each (left, right) pair of records whose geometries are at most ``max_distance`` apart."""
    bboxes = np.array([b.shape.bounds for b in right]).reshape(-1, 4)
    for a in left:
        lower = np.array(a.shape.bounds[:2]) - max_distance
        upper = np.array(a.shape.bounds[2:]) + max_distance
        for index in np.flatnonzero(
            (bboxes[:, :2] <= upper).all(1) & (bboxes[:, 2:] >= lower).all(1)
        ):
            b = right[index]
            if (
                a.shape.distance(b.shape) <= max_distance + 1e-9
                if max_distance
                else a.shape.meets(b.shape)
            ):
                yield a, b


def cut(left, right):
    """Return the intersection of each intersecting pair, with the fields of both. Left fields take precedence."""
    return [
        feature(a.shape & b.shape, b, a)
        for a, b in find_pairs_within_distance(left, right)
    ]


def find_neighbors(left, right, max_distance=0):
    """Pair each left record with the list of right records within ``max_distance``."""
    pairs_by_left = group(
        find_pairs_within_distance(left, right, max_distance), lambda pair: id(pair[0])
    )
    return [(a, [b for _, b in pairs_by_left[id(a)]]) for a in left]


def vacant(pieces, buildings, above=300):
    return [
        piece
        for piece, matches in find_neighbors(
            [p for p in pieces if p.shape.area > above], buildings
        )
        if not matches
    ]


def group(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def group_equal_shapes(records, key):
    """Group records that have the same key and spatially equal geometries."""

    def get_bucket_key(record):
        return key(record), *(round(bound + 0.0137, 2) for bound in record.shape.bounds)

    groups = []
    for candidates in group(records, get_bucket_key).values():
        while candidates:
            equal_mask = [
                record is candidates[0] or record.shape.resembles(candidates[0].shape)
                for record in candidates
            ]
            groups.append(
                [record for record, is_equal in zip(candidates, equal_mask) if is_equal]
            )
            candidates = [
                record
                for record, is_equal in zip(candidates, equal_mask)
                if not is_equal
            ]
    return groups


def find_connected_components(records, edges):
    """Return the connected components defined by ``edges``, each as a list of records."""
    components = {id(record): [record] for record in records}
    for a, b in edges:
        larger, smaller = sorted(
            (components[id(a)], components[id(b)]), key=len, reverse=True
        )
        if larger is not smaller:
            larger += smaller
            components.update(dict.fromkeys(map(id, smaller), larger))
    return list({id(members): members for members in components.values()}.values())


def trace_downstream(node, successors):
    """Return ``node`` and its downstream nodes in flow order, visiting each at most once."""
    path = {}
    while node in successors and node not in path:
        path[node] = node = successors[node]
    return list(path)


def union_polygons(records):
    return Shape.union(
        polygon for record in records for polygon in record.shape.polygons
    )


def total_area(records):
    return float(sum(record.shape.area for record in records))


def get_latest_records(records, key, order_by):
    return {
        group_key: max(versions, key=order_by)
        for group_key, versions in group(records, key).items()
    }


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder
        self._tables = {}

    def rows(self, table):
        """Return all rows, including duplicates. Rows of spatial tables get ``raw``, ``shape`` and ``status``."""
        if table not in self._tables:
            self._tables[table] = [
                self._record(table, row)
                for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
            ]
        return self._tables[table]

    @staticmethod
    def _record(table, row):
        row["feature_id"] = row[TABLES[table].id]
        if table == "project_zones":
            row["project_id"] = row["id"]
        if table == "zoning":
            row["code"] = row["hoofdcode"] and row["hoofdcode"].rstrip(" ")
        if TABLES[table].shape:
            raw = row.pop(TABLES[table].shape)
            shape = Shape.read(raw)
            row.update(raw=raw, shape=shape, status=get_geometry_status(raw, shape))
        return SimpleNamespace(**row)

    def distinct(self, table):
        return list({row.feature_id: row for row in self.rows(table)}.values())

    def usable(self, table, repeats=False):
        return [
            row
            for row in (self.rows(table) if repeats else self.distinct(table))
            if row.status == "valid"
        ]

    @cached_property
    def zones(self):
        return self.usable("project_zones")

    @cached_property
    def parcels(self):
        return self.usable("parcels")

    @cached_property
    def buildings(self):
        return self.usable("buildings")

    @cached_property
    def zoning(self):
        return self.usable("zoning")

    @cached_property
    def residential(self):
        return [row for row in self.zoning if row.code in RESIDENTIAL_CODES]

    @cached_property
    def pieces(self):
        return [
            piece
            for piece in cut(self.parcels, self.residential)
            if piece.shape.area > 0
        ]

    @cached_property
    def large_pieces(self):
        return [piece for piece in self.pieces if piece.shape.area > 300]

    @cached_property
    def free_pieces(self):
        return vacant(self.pieces, self.buildings, above=0)

    @cached_property
    def vacant_pieces(self):
        return [piece for piece in self.free_pieces if piece.shape.area > 300]

    @cached_property
    def project_pieces(self):
        return [piece for piece in cut(self.pieces, self.zones) if piece.shape.area > 0]

    @cached_property
    def vacant_project_pieces(self):
        return vacant(self.project_pieces, self.buildings)

    def refused(self, zones):
        return {
            zone.project_id
            for zone, _ in find_pairs_within_distance(
                zones, [row for row in self.zoning if len(row.code or "") > 4]
            )
        }

    def stage(self, zones):
        rejected_ids = self.refused(zones)
        accepted_zones = [zone for zone in zones if zone.project_id not in rejected_ids]
        return {
            name: cut(self.usable(name, repeats=True), accepted_zones)
            for name in ("buildings", "zoning", "parcels")
        }

    @cached_property
    def staged(self):
        return self.stage(self.zones)

    @cached_property
    def staged_pieces(self):
        zoning = [
            feature(z.shape, z, zoning_project_id=z.project_id)
            for z in self.staged["zoning"]
            if z.code in RESIDENTIAL_CODES
        ]
        return cut(self.staged["parcels"], zoning)

    def grounds_among(self, buildings):
        vacant_pieces = vacant(self.staged_pieces, buildings)
        return [
            duplicates[0]
            for duplicates in group_equal_shapes(
                vacant_pieces, lambda piece: (piece.capakey, piece.voorschriften)
            )
        ]

    @cached_property
    def grounds(self):
        return self.grounds_among(self.buildings)

    @cached_property
    def residential_zones(self):
        clips = [
            clip for clip in self.staged["zoning"] if clip.code in RESIDENTIAL_CODES
        ]
        named_groups = group_equal_shapes(
            [clip for clip in clips if clip.naam is not None],
            lambda clip: (clip.naam, clip.code),
        )
        deduplicated = [
            min(
                duplicates,
                key=lambda clip: (
                    clip.voorschriften is not None,
                    clip.voorschriften or "",
                ),
            )
            for duplicates in named_groups
        ]
        return deduplicated + [clip for clip in clips if clip.naam is None]

    def standing(self, before=None):
        """Return the valid building footprints after applying all changes, or only those earlier than ``before``."""
        changes = [
            c
            for c in self.rows("building_changes")
            if before is None or c.changed_at < before
        ]
        latest_changes = get_latest_records(
            changes, lambda c: c.building_id, lambda c: (c.changed_at, c.change_id)
        )
        upserts = [
            c
            for c in latest_changes.values()
            if c.change_kind != "delete" and c.status == "valid"
        ]
        return upserts + [
            building
            for building in self.buildings
            if building.building_id not in latest_changes
        ]

    @cached_property
    def winning_edits(self):
        project_ids = {zone.id for zone in self.rows("project_zones")}
        accepted = [
            edit for edit in self.usable("zone_edits") if edit.project_id in project_ids
        ]
        return get_latest_records(
            accepted,
            lambda edit: edit.project_id,
            lambda edit: (edit.edited_at, edit.edit_id),
        )

    @cached_property
    def deliveries(self):
        trimmed_rows = [
            (row, (row.geometry_text or "").strip() or None)
            for row in self.distinct("parcel_deliveries")
        ]
        parsed_rows = [
            (row, text, text and _parse_geometry_text(text))
            for row, text in trimmed_rows
        ]
        return [
            feature(shape, row, status=get_geometry_status(text, shape))
            for row, text, shape in parsed_rows
        ]

    @cached_property
    def delivered_parcels(self):
        return [
            row for row in self.deliveries if not row.retired and row.status == "valid"
        ]


def _parse_geometry_text(text):
    def format_wkt_coords(coords):
        if not coords:
            return "EMPTY"
        return (
            f"({', '.join(map(format_wkt_coords, coords))})"
            if isinstance(coords[0], list)
            else f"{coords[0]} {coords[1]}"
        )

    try:
        if text.startswith("{"):
            geojson = json.loads(text)
            return Shape.read(
                f"{geojson['type']} {format_wkt_coords(geojson['coordinates'])}"
            )
        return Shape.read(
            bytes.fromhex(text)
            if re.fullmatch("[0-9a-fA-F]+", text)
            else text.split(";")[-1]
        )
    except (KeyError, ValueError):
        return None
