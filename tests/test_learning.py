import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from plotsift.operators.models import classify, repartition_deterministically
from plotsift.plans import learning
from plotsift.sources.store import TableStore
from tests.support.brute import (
    RESIDENTIAL_CODES,
    find_neighbors,
    union_polygons,
    vacant,
)
from tests.support.tables import assert_rows_match


def roc_area(labelled_scores):
    positives, negatives = (
        np.round(
            [score for label, score in labelled_scores if label == target_label], 4
        )
        for target_label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)


def report(spark, root):
    return TableStore(spark, root).read("models").first()


def test_parcel_development_labels_and_roc_auc(spark, data, world, tmp_path):
    inserts = [
        change
        for change in world.usable("building_changes")
        if change.change_kind == "insert"
    ]
    expected = [
        (
            parcel.parcel_id,
            any(
                2 * (parcel.shape & building.shape).area > building.shape.area
                for building in new_buildings
            ),
            parcel.parcel_id % 5 == 0,
        )
        for parcel, new_buildings in find_neighbors(
            vacant(world.parcels, world.buildings, above=0), inserts
        )
    ]
    rows = learning.predict_parcel_development(spark, data, tmp_path).collect()
    assert_rows_match([row[:3] for row in rows], expected)
    auc = roc_area([(row.developed, row.score) for row in rows if row.held_out])
    assert auc > 0.6 and report(spark, tmp_path).roc_area == pytest.approx(auc)


def test_building_type_labels_and_accuracy(spark, data, world, tmp_path):
    building_types = {"main", "annex", "utility"}
    rows = learning.classify_building_type(spark, data, tmp_path).collect()
    expected = [
        (
            b.building_id,
            b.building_type if b.building_type in building_types else None,
            b.building_id % 5 == 0,
        )
        for b in world.buildings
    ]
    assert_rows_match([row[:3] for row in rows], expected)
    assert all(
        row.predicted in building_types and 1 / 3 <= row.confidence <= 1 for row in rows
    )
    accuracy = np.mean(
        [row.label == row.predicted for row in rows if row.held_out and row.label]
    )
    assert accuracy >= 0.85 and report(spark, tmp_path).accuracy == pytest.approx(
        accuracy
    )


def test_residential_zoning_labels_and_roc_auc(spark, data, world):
    def get_label(code):
        return (
            code in RESIDENTIAL_CODES
            if len(code or "") == 4 and code.isascii() and code.isdigit()
            else None
        )

    rows = learning.predict_residential_zoning(spark, data).collect()
    assert_rows_match(
        [row[:3] for row in rows],
        [(z.zoning_id, get_label(z.code), z.zoning_id % 5 == 0) for z in world.zoning],
    )
    assert roc_area([(row.label, row.score) for row in rows if row.held_out]) >= 0.7


def test_parcel_typology_produces_compact_clusters(spark, data, world, tmp_path):
    rows = learning.parcel_typology(spark, data, tmp_path).collect()
    expected = [
        (
            p.parcel_id,
            p.shape.area,
            4 * math.pi * p.shape.area / p.shape.length**2,
            (p.shape & union_polygons(buildings)).area / p.shape.area,
        )
        for p, buildings in find_neighbors(world.parcels, world.buildings)
    ]
    assert_rows_match([row[:4] for row in rows], expected)

    features = np.array(
        [(math.log(row.area), row.compactness, row.built_share) for row in rows]
    )
    features, cluster_ids = (features - features.mean(0)) / features.std(0), np.array(
        [row.type_no for row in rows]
    )
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(6)]
    )
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == cluster_ids
    ).mean() >= 0.9
    assert np.array(
        PipelineModel.load(report(spark, tmp_path).path).stages[-1].clusterCenters()
    ) == pytest.approx(centroids, abs=0.1)


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    original_df = spark.range(600).selectExpr(
        "id",
        "sin(id) AS x",
        "id % 5 = 0 AS held_out",
        "int(sin(id) + sin(id * 7) > 0) AS target",
    )
    flipped_df = original_df.withColumn(
        "target", F.expr("if(held_out, 1 - target, target)")
    ).repartition(3)
    original_scores_df, flipped_scores_df = (
        classify(df, ["x"], 2, TableStore(spark, tmp_path)).select(
            "id", "probabilities"
        )
        for df in (original_df, flipped_df)
    )
    assert_rows_match(original_scores_df, flipped_scores_df.collect())


def test_training_data_partitioning_is_independent_of_core_count(spark, monkeypatch):
    def get_row_positions(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        df = repartition_deterministically(spark.range(0, 20_000, 1, num_cores), 20_000)
        return df.select("id", F.monotonically_increasing_id()).toArrow()

    assert get_row_positions(2) == get_row_positions(4)


@pytest.mark.parametrize(
    ("target", "probabilities"), [(None, [0.5, 0.5]), (0, [1.0, 0.0])]
)
def test_classify_scores_all_rows_with_no_labels_or_single_class(
    spark, tmp_path, target, probabilities
):
    df = spark.range(3).select(
        F.col("id").alias("x"),
        F.lit(False).alias("held_out"),
        F.lit(target).cast("int").alias("target"),
    )
    assert_rows_match(
        classify(df, ["x"], 2, TableStore(spark, tmp_path)).select("probabilities"),
        [(probabilities,)] * 3,
    )
