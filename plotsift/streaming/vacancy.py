"""Tracks which residential pieces are vacant as buildings are inserted, updated and deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions.geometry import ROUNDING_TOLERANCE
from plotsift.operators.grid import on_grid
from plotsift.operators.joins import spatial_join
from plotsift.operators.layers import flatten, usable_shapes
from plotsift.operators.rows import last_per_key, filter_newer_rows, union_all
from plotsift.plans.building_log import CHANGE_ORDER, changed_states
from plotsift.plans.pieces import PIECE_KEY, residential_pieces
from plotsift.rules import MIN_AREA
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import Table, TableWrite
from plotsift.streaming.feeds import FeedJob
from plotsift.streaming.static_layers import StaticLayers
from plotsift.workspace import Snapshot, checkpoint, snapshot

_PIECE_KEY_SCHEMA = dict.fromkeys(PIECE_KEY, "bigint")
_STATUS_SQL = """CASE WHEN buildings_before = 0 AND buildings_now = 0 THEN 'vacant' WHEN buildings_before = 0 THEN 'taken'
                  WHEN buildings_now = 0 THEN 'freed' ELSE 'built' END"""


class PieceVacancy(FeedJob):
    """Maintains a building count per piece and writes an alert when a piece becomes occupied or vacant.

    The ``contacts`` table stores which pieces each building intersects, so a batch only runs the spatial join for
    changed buildings and only upserts the pieces whose count changes.
    """

    feed, arrival = "building_changes", "received_at"
    tables = {
        "pieces": Table(
            _PIECE_KEY_SCHEMA
            | {
                "area": "double",
                "buildings_before": "bigint",
                "buildings_now": "bigint",
                "status": "string",
            },
            sorted_by="parcel_id",
        ),
        "contacts": Table(
            {"building_id": "bigint"} | _PIECE_KEY_SCHEMA, sorted_by="building_id"
        ),
        "applied_changes": Table(
            {
                "building_id": "bigint",
                "changed_at": "timestamp_ntz",
                "change_id": "bigint",
            },
            sorted_by="building_id",
        ),
        "alerts": Table(
            _PIECE_KEY_SCHEMA | {"event": "string", "changed_at": "timestamp_ntz"}
        ),
    }

    def __init__(
        self, inputs: Inputs, output_dir: str | None = None, min_area: float = MIN_AREA
    ):
        super().__init__(inputs, output_dir)
        pieces_df = residential_pieces(inputs, above=min_area)
        is_initialized = self.store.has_batch("initial")
        pieces_df = pieces_df if is_initialized else checkpoint(pieces_df)
        self.static = StaticLayers(self.store, pieces=on_grid(pieces_df))
        if not is_initialized:
            self._count_initial_buildings(pieces_df)

    def _count_initial_buildings(self, pieces_df: DataFrame) -> None:
        contacts_df = spatial_join(
            self.inputs.buildings(), pieces_df, ROUNDING_TOLERANCE
        )
        contacts_df = checkpoint(contacts_df.select("building_id", *PIECE_KEY))
        counts_df = contacts_df.groupBy(*PIECE_KEY).count()
        joined_df = (
            flatten(pieces_df, *PIECE_KEY, "area")
            .join(counts_df, list(PIECE_KEY), "left")
            .fillna(0, ["count"])
        )
        initial_df = joined_df.selectExpr(
            "*", "count AS buildings_before", "count AS buildings_now"
        )
        self.store.commit(
            "initial",
            TableWrite("pieces", _with_status(initial_df)),
            TableWrite("contacts", contacts_df),
        )

    def writes(self, batch: Snapshot) -> Sequence[TableWrite]:
        latest_df = last_per_key(
            changed_states(batch.rows), ["building_id"], CHANGE_ORDER
        )
        applied_df = self.stored_for("applied_changes", batch, ["building_id"])
        new_changes = snapshot(
            filter_newer_rows(latest_df, applied_df, "building_id", CHANGE_ORDER)
        )
        upserts_df = new_changes.rows.filter("NOT deleted").select(
            "building_id", "changed_at", "shape"
        )
        footprints = on_grid(
            usable_shapes(upserts_df, "shape"), reach=ROUNDING_TOLERANCE
        ).stored()
        matches_df = spatial_join(
            footprints, self.static.around(footprints)["pieces"], ROUNDING_TOLERANCE
        )
        added_df = checkpoint(
            matches_df.select("building_id", "changed_at", *PIECE_KEY)
        )
        existing_contacts_df = self.store.read("contacts", like=new_changes.rows)
        removed_df = existing_contacts_df.join(
            new_changes.lookup.select("building_id", "changed_at"), "building_id"
        )

        deltas_df = union_all(
            [
                added_df.withColumn("move", F.lit(1)),
                removed_df.withColumn("move", F.lit(-1)),
            ]
        )
        net_deltas = deltas_df.groupBy(*PIECE_KEY).agg(
            F.sum("move").alias("move"), F.max("changed_at").alias("changed_at")
        )
        net_deltas = snapshot(net_deltas.filter("move != 0"))
        affected_df = self.store.read("pieces", like=net_deltas.rows).join(
            net_deltas.lookup, list(PIECE_KEY)
        )
        updated_df = affected_df.withColumn(
            "buildings_now", F.expr("buildings_now + move")
        )
        event = F.expr(
            "CASE WHEN buildings_now = 0 THEN 'freed' WHEN buildings_now = move THEN 'taken' END"
        )
        return [
            TableWrite("pieces", _with_status(updated_df), replaces=PIECE_KEY),
            TableWrite(
                "alerts",
                updated_df.withColumn("event", event).filter("event IS NOT NULL"),
            ),
            TableWrite(
                "contacts", added_df, replaces=new_changes.rows.select("building_id")
            ),
            TableWrite("applied_changes", new_changes.rows, replaces=["building_id"]),
        ]


def _with_status(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.withColumn("status", F.expr(_STATUS_SQL))


def stream_piece_vacancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the building changes through :class:`PieceVacancy` and return every piece's status."""
    return PieceVacancy(Inputs(spark, data_dir), output_dir).replay().read("pieces")
