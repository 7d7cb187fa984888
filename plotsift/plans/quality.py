"""Data quality checks for input problems that would distort a screening or cause it to fail."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import to_fixed_width, is_residential, is_too_long
from plotsift.operators.grid import GridLayer, coarse, on_grid
from plotsift.operators.groups import (
    distinct_shapes,
    snapshot_with_shape_key,
    expand_to_feature_pairs,
    self_overlay,
    with_self_pairs,
)
from plotsift.operators.layers import flatten, with_shape_key
from plotsift.operators.rows import find_orphan_rows, union_all, with_group_totals
from plotsift.rules import RESIDENTIAL_CODES, SLIVER_AREA
from plotsift.sources.inputs import Inputs
from plotsift.sources.sinks import insert_if_absent
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint, map_concurrently, snapshot


def zoning_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoning code's stored form and classify it as missing, too long, residential or other."""
    status = (
        F.when(F.col("hoofdcode").isNull(), "missing")
        .when(is_too_long("hoofdcode"), "too_long")
        .when(is_residential("hoofdcode"), "residential")
        .otherwise("other")
    )
    stored_code = F.when(~is_too_long("hoofdcode"), to_fixed_width("hoofdcode"))
    codes = (
        Inputs(spark, data_dir)
        .table("zoning")
        .select("zoning_id", "hoofdcode")
        .distinct()
    )
    return codes.withColumns({"stored_code": stored_code, "status": status})


ZONING_CODE_STATUS_SQL = f"""
SELECT zoning_id, hoofdcode, CASE WHEN length(code) <= 4 THEN rpad(code, 4, ' ') END AS stored_code,
       CASE WHEN code IS NULL THEN 'missing' WHEN length(code) > 4 THEN 'too_long'
            WHEN code IN {RESIDENTIAL_CODES} THEN 'residential' ELSE 'other' END AS status
FROM (SELECT DISTINCT zoning_id, hoofdcode, rtrim(hoofdcode, ' ') AS code FROM zoning)
"""


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return zone edits that reference an unknown project or user. Edits are stored only if there are no violations."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "zone-edits")
    edits = inputs.table("zone_edits")
    orphans = union_all(
        find_orphan_rows(edits, column, inputs.table(parent_table), "id").select(
            "edit_id",
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
        )
        for column, parent_table in (
            ("project_id", "project_zones"),
            ("edited_by", "user_accounts"),
        )
    )
    violations = snapshot(orphans.distinct())
    if not violations.count:
        insert_if_absent(
            store, None, "zone_edits", edits, ["edit_id"], nulls_distinct=False
        )
    return with_group_totals(
        violations.rows,
        ["column_name", "bad_value"],
        "edit_id",
        edits_with_value=("sum", "1"),
    )


BROKEN_REFERENCES_SQL = """
SELECT *, count(*) OVER (PARTITION BY column_name, bad_value) AS edits_with_value
FROM (
    SELECT edit_id, 'project_id' AS column_name, project_id::VARCHAR AS bad_value
    FROM zone_edits WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM project_zones)
    UNION
    SELECT edit_id, 'edited_by', edited_by
    FROM zone_edits WHERE edited_by IS NOT NULL AND edited_by NOT IN (SELECT id FROM user_accounts)
)
"""


def distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parcels by ``capakey`` and spatial equality, counting copies and distinct geometries per key."""
    parcels = with_shape_key(Inputs(spark, data_dir).parcels("capakey"))
    deduplicated = parcels.groupBy("capakey", "shape_key").agg(
        F.min("parcel_id").alias("parcel_id"),
        F.count("*").alias("copies"),
        F.min(geo.area()).alias("area"),
    )
    shape_count_agg = ("sum", "if(capakey IS NULL, NULL, 1)")
    with_counts = with_group_totals(
        checkpoint(deduplicated.drop("shape_key")),
        ["capakey"],
        "parcel_id",
        shapes_for_key=shape_count_agg,
    )
    return with_counts.select(
        "parcel_id", "capakey", "copies", "shapes_for_key", "area"
    )


def overlapping_features(
    layer: DataFrame, build_grid: Callable[[DataFrame], GridLayer] = on_grid
) -> DataFrame:
    """Return the feature pairs in a layer that overlap by more than ``SLIVER_AREA``.

    ``layer`` must have the columns ``feature_id``, ``label`` and ``geometry``.
    """
    keyed = snapshot_with_shape_key(layer.filter(geo.area() > SLIVER_AREA))
    grid = build_grid(distinct_shapes(keyed)).stored()
    intersections = self_overlay(grid, SLIVER_AREA)
    shape_counts = keyed.groupBy("shape_key").agg(
        F.count("*").alias("copies"), F.min(geo.area()).alias("area")
    )
    shape_pairs = union_all(
        [
            flatten(intersections, "shape_key", "other_shape_key", "area"),
            with_self_pairs(shape_counts.filter("copies > 1")),
        ]
    )
    return expand_to_feature_pairs(shape_pairs, keyed, "feature_id").selectExpr(
        "feature.feature_id",
        "other.feature_id AS other_id",
        "area AS overlap_area",
        "copies IS NOT NULL AS same_shape",
        "feature.label <=> other.label AS same_label",
    )


def layer_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping features within each layer, which cause land to be counted or zoned twice."""
    inputs = Inputs(spark, data_dir)
    layers = {
        "parcels": inputs.parcels("capakey"),
        "zoning": inputs.zoning("hoofdcode").withColumn(
            "hoofdcode", F.rtrim("hoofdcode")
        ),
        "buildings": inputs.buildings("building_type"),
    }

    def find_overlaps(layer_name: str) -> DataFrame:
        features = layers[layer_name].toDF("feature_id", "label", "geometry")
        pairs = overlapping_features(
            features, coarse if layer_name == "zoning" else on_grid
        )
        return pairs.select(F.lit(layer_name).alias("layer"), "*")

    return union_all(map_concurrently(spark, find_overlaps, layers))
