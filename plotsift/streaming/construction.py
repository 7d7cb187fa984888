"""Streaming jobs that process building changes within the project zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.functions.text import month_start
from plotsift.operators.grid import on_grid, grid_large_shapes
from plotsift.operators.joins import overlay
from plotsift.operators.layers import filter_valid, flatten, read_shapes, usable_shapes
from plotsift.sources.inputs import Inputs
from plotsift.sources.store import Table, TableWrite
from plotsift.streaming.feeds import FeedJob
from plotsift.workspace import Snapshot, snapshot

_PROCESSED_CHANGES_TABLE = Table({"change_id": "bigint"}, sorted_by="change_id")


class _ZoneChangeProcessor(FeedJob):
    feed, arrival = "building_changes", "received_at"

    def __init__(self, inputs: Inputs, output_dir: str | None = None):
        super().__init__(inputs, output_dir)
        self._zones = grid_large_shapes(inputs.zones()).stored()

    def clip(self, footprints_df: DataFrame) -> DataFrame:
        """Clip a batch to the zones. If the zones are too large to broadcast, the batch is the small join side."""
        return overlay(
            footprints_df if self._zones.is_small else on_grid(footprints_df).stored(),
            self._zones,
        )


class StageBuildings(_ZoneChangeProcessor):
    """Clips each reported footprint to the zones. Staging is append-only: delete events do not remove rows."""

    tables = {
        "seen": _PROCESSED_CHANGES_TABLE,
        "clips": Table(
            {
                "change_id": "bigint",
                "project_id": "bigint",
                "building_id": "bigint",
                "changed_at": "timestamp_ntz",
                "geometry": geo.SHAPE_TYPE,
            }
        ),
        "quarantine": Table(
            {
                "change_id": "bigint",
                "building_id": "bigint",
                "status": "string",
                "original": "binary",
            }
        ),
    }

    def writes(self, batch: Snapshot) -> Sequence[TableWrite]:
        changes_df = self.unseen(batch)
        parsed_df = read_shapes(changes_df.filter("change_kind != 'delete'"), "shape")
        footprints_df = parsed_df.filter("status = 'valid'").select(
            "change_id", "building_id", "changed_at", "geometry"
        )
        return [
            TableWrite("clips", filter_valid(self.clip(footprints_df))),
            TableWrite("quarantine", parsed_df.filter("status != 'valid'")),
            TableWrite("seen", changes_df),
        ]


class ConstructionByProject(_ZoneChangeProcessor):
    """Aggregates new buildings by zone and month. Late-arriving changes update the month of their event time."""

    key = ("project_id", "month_start")
    figures = {
        "new_buildings": "bigint",
        "new_area": "double",
        "late_reports": "bigint",
    }
    tables = {
        "seen": _PROCESSED_CHANGES_TABLE,
        "totals": Table(
            {"project_id": "bigint", "month_start": "date"} | figures,
            sorted_by="project_id",
        ),
    }

    def writes(self, batch: Snapshot) -> Sequence[TableWrite]:
        changes_df = self.unseen(batch)
        is_late = F.expr("received_at > changed_at + INTERVAL 24 HOURS AS late")
        month = month_start("changed_at").alias("month_start")
        inserts_df = changes_df.filter("change_kind = 'insert'").select(
            month, is_late, "shape"
        )
        batch_totals = snapshot(
            self.clip(usable_shapes(inserts_df, "shape"))
            .groupBy(*self.key)
            .agg(F.count("*"), F.sum(geo.area()), F.count_if("late"))
            .toDF(*self.key, *self.figures)
        )
        combined_df = batch_totals.rows.unionByName(
            self.stored_for("totals", batch_totals, self.key)
        )
        totals_df = combined_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.figures)
        )
        return [
            TableWrite("totals", totals_df, replaces=self.key),
            TableWrite("seen", changes_df),
        ]


def stream_stage_buildings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the building changes through :class:`StageBuildings` and return the stored clipped footprints."""
    clips_df = (
        StageBuildings(Inputs(spark, data_dir), output_dir).replay().read("clips")
    )
    return flatten(
        clips_df,
        "change_id",
        "project_id",
        "building_id",
        "changed_at",
        "dimension",
        "area",
        "geometry",
    )


def stream_construction_by_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the building changes through :class:`ConstructionByProject` and return the monthly totals."""
    return (
        ConstructionByProject(Inputs(spark, data_dir), output_dir)
        .replay()
        .read("totals")
    )
