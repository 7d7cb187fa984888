"""Incremental updates to the parcel layer from the weekly cadastre deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.formats import text_to_wkb
from plotsift.functions.text import strip_whitespace
from plotsift.operators.bloom import apply_bloom_filter
from plotsift.operators.grid import on_grid
from plotsift.operators.joins import LEFT, RIGHT, overlay_pairs, same_point_set
from plotsift.operators.layers import flatten, read_shapes, usable_area, with_shape_key
from plotsift.operators.rows import (
    filter_new_keys,
    last_per_key,
    filter_newer_rows,
    union_all,
    with_group_totals,
)
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import Table, TableStore, TableWrite
from plotsift.workspace import checkpoint, snapshot

DELIVERY_ORDER = ("delivered_at", "delivery_id")
PARCEL_KEY = ("capakey", "shape_key")

_ACCEPTED_FILTER = "status IN ('loaded', 'retired')"


def read_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into a layer. ``status`` is ``retired``, ``no_shape`` or the parsed geometry's status."""
    trimmed = deliveries.withColumn(
        "_text",
        geo.evaluate_once(F.nullif(strip_whitespace("geometry_text"), F.lit(""))),
    )
    parsed = read_shapes(trimmed.withColumn("geometry", text_to_wkb(F.col("_text"))))
    status = (
        F.when(F.col("retired"), "retired")
        .when(F.col("_text").isNull(), "no_shape")
        .when(F.col("status") == "null", "unreadable")
        .otherwise(F.col("status"))
    )
    return parsed.select(*deliveries.columns, status.alias("status"), "geometry")


def delivered_parcels(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a valid geometry, including those with a null key."""
    valid = read_deliveries(deliveries).filter("status = 'valid'")
    return valid.select("delivery_id", "capakey", "municipality", "geometry")


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate deliveries as keyed change records. ``status`` is ``loaded``, ``retired`` or the rejection reason."""
    status = F.expr(
        "CASE WHEN capakey IS NULL THEN 'no_key' WHEN status = 'valid' THEN 'loaded' ELSE status END"
    )
    validated = read_deliveries(deliveries).withColumn("status", status)
    return validated.withColumns(
        {
            "geometry": F.expr("if(status = 'loaded', geometry, NULL)"),
            "geometry_text": F.expr(f"if({_ACCEPTED_FILTER}, NULL, geometry_text)"),
        }
    )


def load_parcel_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the deliveries, store accepted records, quarantine rejected ones, and return both."""
    store = TableStore.at(spark, output_dir, "deliveries")
    validated = validate_deliveries(Inputs(spark, data_dir).rows("parcel_deliveries"))
    store.commit(
        None,
        TableWrite(
            "deliveries",
            validated,
            overwrite=True,
            divert=("quarantine", ~F.expr(_ACCEPTED_FILTER)),
        ),
    )
    stored = union_all([store.read("deliveries"), store.read("quarantine")])
    return flatten(stored, "delivery_id", "capakey", "status", "area", *geo.BOUNDS)


def init_parcel_table(store: TableStore, inputs: Inputs) -> None:
    """Load the ``parcels`` table from the input layer, unless the initial load is already committed."""
    shape_key = F.when(
        F.col("status") == "valid", geo.point_set_hash("geometry")
    ).alias("shape_key")
    origin_cols = [
        F.lit("parcels").alias("origin"),
        F.col("parcel_id").alias("origin_id"),
    ]
    parcels = inputs.checked("parcels").select(
        *origin_cols,
        "capakey",
        "municipality",
        usable_area(),
        shape_key,
        F.col("original").alias("geometry"),
    )
    store.commit("initial", TableWrite("parcels", parcels))


def _to_parcel_rows(deliveries: DataFrame) -> DataFrame:
    origin_cols = [
        F.lit("parcel_deliveries").alias("origin"),
        F.col("delivery_id").alias("origin_id"),
    ]
    return flatten(
        with_shape_key(deliveries),
        *origin_cols,
        "capakey",
        "municipality",
        "area",
        "shape_key",
        "geometry",
    )


def merge_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Upsert or delete each key's parcels according to its latest accepted delivery, in one batch.

    ``applied_deliveries`` tracks that delivery, so out-of-order and duplicate deliveries have no effect.
    """
    applied_table = Table(
        {"capakey": "string", "delivered_at": "timestamp_ntz", "delivery_id": "bigint"}
    )
    store.ensure_tables({"applied_deliveries": applied_table})
    validated = checkpoint(validate_deliveries(deliveries.distinct()))
    latest = last_per_key(
        validated.filter(_ACCEPTED_FILTER), ["capakey"], DELIVERY_ORDER
    )
    updates = checkpoint(
        filter_newer_rows(
            latest, store.read("applied_deliveries"), "capakey", DELIVERY_ORDER
        )
    )
    store.commit(
        None,
        TableWrite(
            "parcels",
            _to_parcel_rows(updates.filter("status = 'loaded'")),
            replaces=updates.select("capakey"),
        ),
        TableWrite("applied_deliveries", updates, replaces=["capakey"]),
        TableWrite(
            "quarantine",
            validated.filter(f"NOT {_ACCEPTED_FILTER}").drop("geometry"),
            replaces=["delivery_id"],
        ),
    )


def merge_parcel_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections, splits, merges and retirements to the stored parcel layer, and return it."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "parcels")
    init_parcel_table(store, inputs)
    merge_deliveries(store, inputs.table("parcel_deliveries"))
    return store.read("parcels").select(
        "origin", "origin_id", "capakey", "municipality", "area"
    )


def append_new_parcels(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Append delivered parcels whose key and geometry are not yet stored, using null-safe key comparison.

    Returns each candidate's ``outcome``: ``present``, ``inserted``, or ``repeat`` (a duplicate of an inserted row).
    """
    batch = snapshot(_to_parcel_rows(delivered_parcels(deliveries.distinct())))
    candidates = batch.rows
    existing = apply_bloom_filter(store.read("parcels"), batch, PARCEL_KEY)
    new_parcels = checkpoint(
        filter_new_keys(candidates, existing, PARCEL_KEY, nulls_distinct=False)
    )
    ranked = with_group_totals(
        new_parcels, PARCEL_KEY, "origin_id", first_id=("min", "origin_id")
    )
    store.commit(None, TableWrite("parcels", ranked.filter("origin_id = first_id")))
    outcome = "CASE WHEN first_id IS NULL THEN 'present' WHEN origin_id = first_id THEN 'inserted' ELSE 'repeat' END"
    joined = candidates.join(
        ranked.select("origin_id", "first_id"), "origin_id", "left"
    )
    return joined.selectExpr(
        "origin_id AS delivery_id", "capakey", "area", f"{outcome} AS outcome"
    )


def insert_absent_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert delivered parcels that are missing from the stored layer, and return the outcome for each."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir, "parcels")
    init_parcel_table(store, inputs)
    return append_new_parcels(store, inputs.table("parcel_deliveries"))


def parcel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each delivered geometry to the parcels it replaces: those whose overlap exceeds half the smaller area."""
    inputs = Inputs(spark, data_dir)
    delivered = delivered_parcels(inputs.rows("parcel_deliveries"))
    new_parcels = checkpoint(
        delivered.selectExpr("delivery_id", "capakey AS new_key", "geometry")
    )
    old_parcels = inputs.parcels("capakey").withColumnRenamed("capakey", "old_key")
    relation = (
        F.when(same_point_set(), "same")
        .when(F.col("new_key") == F.col("old_key"), "corrected")
        .when(geo.area(LEFT) < geo.area(RIGHT), "split")
        .otherwise("merged")
    )
    pairs = overlay_pairs(on_grid(new_parcels).stored(), old_parcels, above=0)
    links = pairs.filter(
        geo.area() > F.least(geo.area(LEFT), geo.area(RIGHT)) / 2
    ).select(
        "delivery_id",
        "parcel_id",
        "old_key",
        geo.area().alias("shared_area"),
        relation.alias("relation"),
    )
    lineage = new_parcels.join(links, "delivery_id", "left").fillna("new", ["relation"])
    return lineage.select(
        "delivery_id", "parcel_id", "new_key", "old_key", "shared_area", "relation"
    )
