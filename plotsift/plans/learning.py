"""Models that score vacant land, impute missing attributes and cluster parcels.

Rows whose id is divisible by five form the holdout set for model evaluation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import is_residential
from plotsift.operators.grid import on_grid, grid_large_shapes
from plotsift.operators.groups import distinct_shapes, snapshot_with_shape_key
from plotsift.operators.joins import (
    LEFT,
    RIGHT,
    distance_join,
    overlay_pairs,
    spatial_anti_join,
)
from plotsift.operators.layers import flatten, usable_shapes
from plotsift.operators.models import (
    classify,
    repartition_deterministically,
    save_model,
    with_features,
)
from plotsift.operators.rows import join_lookup, union_all
from plotsift.plans.parcels import with_building_cover
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import TableStore
from plotsift.workspace import checkpoint, map_concurrently

BUILDING_TYPES = ("main", "annex", "utility")


def _is_holdout(id_column: str) -> Column:
    return F.col(id_column) % 5 == 0


def _shape_features() -> dict[str, Column]:
    """Return the log area and compactness features. Compactness is 1 for a circle and near 0 for a thin strip."""
    perimeter = geo.measure("geometry").perimeter
    return {
        "log_area": F.log(geo.area()),
        "compactness": 4 * math.pi * geo.area() / F.pow(perimeter, 2),
    }


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def predict_parcel_development(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each unbuilt parcel's development probability from its shape, zoning and nearby buildings.

    A parcel is labelled ``developed`` if it contains more than half of a newly inserted building's footprint.
    """
    inputs = Inputs(spark, data_dir)
    unbuilt = checkpoint(
        spatial_anti_join(inputs.parcels(), inputs.footprints(), ["parcel_id"])
    )
    unbuilt_grid = on_grid(unbuilt).stored()

    inserts = inputs.table("building_changes").filter("change_kind = 'insert'")
    new_buildings = usable_shapes(inserts.select("shape").distinct(), "shape")
    building_matches = overlay_pairs(unbuilt_grid, new_buildings, above=0).filter(
        2 * geo.area() > geo.area(RIGHT)
    )
    developed = building_matches.select(
        "parcel_id", F.lit(True).alias("developed")
    ).distinct()

    share = geo.area() / geo.area(LEFT)
    zoning_aggs = {
        "residential_share": F.sum(F.when(is_residential(), share)),
        "zoned_share": F.sum(share),
    }
    zoning_stats = (
        overlay_pairs(
            unbuilt_grid, grid_large_shapes(inputs.zoning("hoofdcode")), above=0
        )
        .groupBy("parcel_id")
        .agg(*_alias_aggregates(zoning_aggs))
    )

    radius = 36.0
    neighbour_aggs = {
        "closeness": radius - F.min("distance"),
        "buildings_beside": F.count_if(F.col("distance") <= radius / 3),
        "buildings_around": F.count("*"),
    }
    neighbour_stats = (
        distance_join(unbuilt, inputs.footprints(), radius)
        .groupBy("parcel_id")
        .agg(*_alias_aggregates(neighbour_aggs))
    )

    dataset = unbuilt.withColumns(_shape_features()).drop("geometry")
    for parcel_stats in (developed, zoning_stats, neighbour_stats):
        dataset = dataset.join(parcel_stats, "parcel_id", "left")
    label_columns = {
        "target": F.col("developed").cast("int"),
        "held_out": _is_holdout("parcel_id"),
    }
    store = TableStore.at(spark, output_dir, "development-model")
    predictions = classify(
        dataset.fillna(False).withColumns(label_columns),
        [*_shape_features(), *zoning_aggs, *neighbour_aggs],
        2,
        store,
    )
    return predictions.selectExpr(
        "parcel_id", "developed", "held_out", "probabilities[1] AS score"
    )


def classify_building_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify buildings as main, annex or utility from their own and neighbouring footprints."""
    buildings = snapshot_with_shape_key(
        Inputs(spark, data_dir).buildings("building_type")
    )
    shapes = distinct_shapes(buildings)
    radius = 8.0
    neighbour_is_larger = geo.area(RIGHT) > geo.area(LEFT)
    neighbour_aggs = {
        "neighbours": F.count("*"),
        "largest_neighbour": F.max(geo.area(RIGHT) / geo.area(LEFT)),
        "closeness_to_larger": radius
        - F.min(F.when(neighbour_is_larger, F.col("distance"))),
    }
    pairs = distance_join(
        shapes, shapes.withColumnRenamed("shape_key", "other"), radius
    ).filter("shape_key != other")
    neighbour_stats = pairs.groupBy("shape_key").agg(*_alias_aggregates(neighbour_aggs))

    class_labels = F.lit(list(BUILDING_TYPES))
    target = (
        F.nullif(F.array_position(class_labels, F.col("building_type")), F.lit(0)) - 1
    )
    dataset = buildings.withColumns(
        {**_shape_features(), "target": target, "held_out": _is_holdout("building_id")}
    ).drop("geometry")
    dataset = join_lookup(dataset, neighbour_stats, "shape_key").drop("shape_key")
    store = TableStore.at(spark, output_dir, "type-model")
    predictions = classify(
        dataset, [*_shape_features(), *neighbour_aggs], len(BUILDING_TYPES), store
    )
    confidence = F.array_max("probabilities")
    return predictions.select(
        "building_id",
        F.when(F.col("target").isNotNull(), F.col("building_type")).alias("label"),
        "held_out",
        class_labels[F.array_position("probabilities", confidence) - 1].alias(
            "predicted"
        ),
        confidence.alias("confidence"),
    )


def predict_residential_zoning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether each zoning shape is residential from its parcels and buildings, to impute invalid codes."""
    inputs = Inputs(spark, data_dir)
    zoning = inputs.zoning("hoofdcode")
    shapes = union_all([inputs.parcels(), inputs.footprints()])
    is_parcel = F.col("parcel_id").isNotNull()
    log_area = F.log(geo.area(LEFT))
    shape_share = geo.area() / geo.area(LEFT)
    zoning_share = geo.area() / geo.area(RIGHT)
    parcel_count = F.sum(F.when(is_parcel, shape_share))
    building_count = F.sum(F.when(~is_parcel, shape_share))
    hectares = F.max(geo.area(RIGHT)) / 10_000
    land_use_aggs = {
        "parcel_density": parcel_count / hectares,
        "building_density": building_count / hectares,
        "buildings_per_parcel": F.try_divide(building_count, parcel_count),
        "built_share": F.sum(F.when(~is_parcel, zoning_share)),
        "parcel_size": F.try_divide(
            F.sum(F.when(is_parcel, shape_share * log_area)), parcel_count
        ),
        "building_size": F.try_divide(
            F.sum(F.when(~is_parcel, shape_share * log_area)), building_count
        ),
    }
    land_use_stats = (
        overlay_pairs(shapes, grid_large_shapes(zoning), above=0)
        .groupBy("zoning_id")
        .agg(*_alias_aggregates(land_use_aggs))
    )

    label = F.when(F.rtrim("hoofdcode").rlike(r"\A[0-9]{4}\z"), is_residential())
    label_columns = {
        "label": label,
        "target": label.cast("int"),
        "held_out": _is_holdout("zoning_id"),
    }
    dataset = (
        zoning.withColumns(_shape_features() | label_columns)
        .drop("geometry")
        .join(land_use_stats, "zoning_id", "left")
    )
    predictions = classify(
        dataset,
        [*_shape_features(), *land_use_aggs],
        2,
        TableStore.at(spark, output_dir, "zoning-model"),
    )
    return predictions.selectExpr(
        "zoning_id", "label", "held_out", "probabilities[1] AS score"
    )


def parcel_typology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 6,
    seeds: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Cluster parcels with k-means on their standardised log area, compactness and built share.

    Fits one model per seed and keeps the one with the lowest training cost. The saved pipeline includes the
    scaler and the cluster centres.
    """
    inputs = Inputs(spark, data_dir)
    parcel_metrics = with_building_cover(
        inputs.parcels(), inputs.footprints()
    ).withColumns(_shape_features())
    features = {
        "size": F.col("log_area"),
        "form": F.col("compactness"),
        "use": F.col("built_share"),
    }
    output_columns = ["parcel_id", "area", "compactness", "built_share"]
    parcels = with_features(
        flatten(parcel_metrics, *output_columns, *_alias_aggregates(features)),
        list(features),
    )
    if not parcels.count:
        return parcels.rows.select(*output_columns, F.lit(0).alias("type_no"))

    assembler = VectorAssembler(inputCols=list(features), outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaler_model = scaler.fit(assembler.transform(parcels.rows))
    scaled = scaler_model.transform(
        assembler.transform(
            repartition_deterministically(parcels.rows.select(*features), parcels.count)
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            weightCol="weight",
            predictionCol="type_no",
            maxIter=30,
            tol=0.02,
            seed=seed,
        ).fit(scaled)

    best_kmeans = min(
        map_concurrently(spark, fit_kmeans, seeds),
        key=lambda kmeans: kmeans.summary.trainingCost,
    )
    model = PipelineModel([assembler, scaler_model, best_kmeans])
    mean_squared_distance = F.lit(
        best_kmeans.summary.trainingCost / parcels.count
    ).alias("mean_squared_distance")
    save_model(
        TableStore.at(spark, output_dir, "typology"),
        model,
        spark.range(1).select(mean_squared_distance),
    )
    return model.transform(parcels.rows).select(*output_columns, "type_no")
