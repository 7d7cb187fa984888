"""Vacant land supply by location, screening rule and month. See :mod:`plotsift.plans.pieces` for terminology."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.grid import grid_large_shapes
from plotsift.operators.joins import aggregate_matches, overlay
from plotsift.operators.layers import flatten, usable_shapes
from plotsift.operators.rows import last_per_key, union_all
from plotsift.operators.sampling import sample_one_in
from plotsift.operators.tiles import clip_to_tiles
from plotsift.plans.building_log import CHANGE_ORDER, all_states
from plotsift.plans.pieces import (
    PIECE_KEY,
    filter_unbuilt,
    residential_pieces,
    vacant_pieces,
)
from plotsift.rules import MIN_AREA, RESIDENTIAL_CODES
from plotsift.sources.inputs import Inputs
from plotsift.workspace import checkpoint

# A parcel key starts with six digits for the cadastral division and a letter for the section.
_SECTION_PATTERN = "^[0-9]{6}[A-Za-z]"

_TOTAL_COLUMNS = ("piece_count", "parcel_count", "area")
_MONTHS_PER_MASK = 60


def _piece_totals() -> list[Column]:
    totals = (
        F.count("parcel_id"),
        F.count_distinct("parcel_id"),
        F.coalesce(F.sum("area"), F.lit(0.0)),
    )
    return [total.alias(name) for name, total in zip(_TOTAL_COLUMNS, totals)]


def vacant_land_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vacant land by cadastral section (``depth`` 2), municipality (1) and grand total (0)."""
    section = F.upper(F.regexp_substr("capakey", F.lit(_SECTION_PATTERN))).alias(
        "section_key"
    )
    vacant = vacant_pieces(Inputs(spark, data_dir), "capakey", "municipality")
    pieces = flatten(vacant, "municipality", section, "parcel_id", "area")
    depth = (
        (2 - F.grouping("municipality") - F.grouping("section_key"))
        .cast("int")
        .alias("depth")
    )
    rollup = pieces.rollup("municipality", "section_key").agg(depth, *_piece_totals())
    # A rollup over empty input has no grand total row, so union in a row of zeros.
    zero_total = spark.range(1).selectExpr(
        "0 AS depth", "0L AS piece_count", "0L AS parcel_count", "0D AS area"
    )
    levels = union_all([rollup, zero_total]).groupBy(
        "depth", "municipality", "section_key"
    )
    return levels.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))


def min_area_sensitivity(
    spark: SparkSession,
    data_dir: str,
    min_areas: Sequence[int] = (0, 100, 200, 300, 500, 1000),
) -> DataFrame:
    """Aggregate vacant land at each minimum area threshold, per residential code and for ``all`` codes combined."""
    thresholds = F.explode(F.lit(list(min_areas))).alias("min_area")
    pieces = vacant_pieces(Inputs(spark, data_dir), "hoofdcode", above=min(min_areas))
    eligible = flatten(pieces, "hoofdcode", "parcel_id", "area", thresholds).filter(
        "area > min_area"
    )
    eligible = eligible.withColumn(
        "hoofdcode", F.explode(F.array(F.rtrim("hoofdcode"), F.lit("all")))
    )
    all_codes = F.explode(F.lit([*RESIDENTIAL_CODES, "all"]))
    all_combinations = (
        spark.range(1).select(thresholds).withColumn("hoofdcode", all_codes)
    )
    return (
        union_all([eligible, all_combinations])
        .groupBy("min_area", "hoofdcode")
        .agg(*_piece_totals())
    )


def vacant_land_grid(
    spark: SparkSession, data_dir: str, cell_size: float = 250.0
) -> DataFrame:
    """Compute the vacant area of each grid cell and its 3x3 neighbourhood for a heat map."""
    fragments = clip_to_tiles(vacant_pieces(Inputs(spark, data_dir)), cell_size)
    cells = fragments.groupBy("tile_x", "tile_y").agg(
        F.count("*").alias("pieces"), geo.area(geo.union_agg("geometry")).alias("area")
    )
    shifted = cells.selectExpr("*", "explode(array(-1, 0, 1)) AS dx").selectExpr(
        "*", "explode(array(-1, 0, 1)) AS dy"
    )
    neighbourhoods = shifted.groupBy(
        F.expr("tile_x + dx AS cell_x"), F.expr("tile_y + dy AS cell_y")
    ).agg(
        F.expr("sum(pieces) FILTER (WHERE dx = 0 AND dy = 0) AS piece_count"),
        F.expr("sum(area) FILTER (WHERE dx = 0 AND dy = 0) AS vacant_area"),
        F.sum("area").alias("nearby_area"),
    )
    return neighbourhoods.filter("piece_count > 0")


def _month_masks(months: int) -> dict[str, int]:
    """Map each bitmask column name to its first month. The masks hold one bit per month from 0 to ``months``."""
    return {
        f"months_from_{offset}": offset
        for offset in range(0, months + 1, _MONTHS_PER_MASK)
    }


def footprints_by_month(
    buildings: DataFrame, changes: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Return each footprint that existed at any month end, with those months encoded as bitmasks.

    Month 0 is the month before ``first_month``. Only the latest change per building and month is kept, which bounds
    the window partition size regardless of how often a building changes.
    """
    month_index = f"(year(changed_at) - {first_month.year}) * 12 + month(changed_at) - {first_month.month} + 1"
    states = all_states(buildings, changes).selectExpr(
        "building_id",
        *CHANGE_ORDER,
        "if(deleted, NULL, shape) AS shape",
        f"greatest(0, {month_index}) AS since",
    )
    month_end_states = last_per_key(
        states.filter(F.col("since") <= months), ["building_id", "since"], CHANGE_ORDER
    )
    valid_until = F.lead("since", default=months + 1).over(
        Window.partitionBy("building_id").orderBy("since")
    )

    def month_bit_sql(month_col: str, offset: int) -> str:
        return f"(1L << least(greatest({month_col} - {offset}, 0), {_MONTHS_PER_MASK}))"

    masks = (
        F.expr(
            f"bit_or({month_bit_sql('until', offset)} - {month_bit_sql('since', offset)}) AS {name}"
        )
        for name, offset in _month_masks(months).items()
    )
    return usable_shapes(
        month_end_states.withColumn("until", valid_until).groupBy("shape").agg(*masks),
        "shape",
    )


def vacant_supply_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    months: int = 24,
) -> DataFrame:
    """Compute month-end vacant land per municipality, with counts of newly built-on and newly vacant pieces.

    All months are computed from a single spatial join.
    """
    if months < 1:
        raise ValueError("A run covers at least one month.")
    inputs = Inputs(spark, data_dir)
    footprints = footprints_by_month(
        inputs.table("buildings"), inputs.table("building_changes"), first_month, months
    )
    masks = {
        name: F.coalesce(F.bit_or(name), F.lit(0)) for name in _month_masks(months)
    }
    pieces = aggregate_matches(
        residential_pieces(inputs, "municipality"),
        footprints,
        PIECE_KEY,
        geo.ROUNDING_TOLERANCE,
        **masks,
    )
    histories = pieces.groupBy("municipality", F.array(*masks).alias("built")).agg(
        F.count("*").alias("pieces"), F.sum(geo.area()).alias("area")
    )

    def is_vacant_in(month: str) -> Column:
        return F.expr(
            f"getbit(built[int(({month}) div {_MONTHS_PER_MASK})], ({month}) % {_MONTHS_PER_MASK}) = 0"
        )

    monthly = histories.selectExpr("*", f"explode(sequence(1, {months})) AS month")
    monthly = monthly.withColumns(
        {"vacant": is_vacant_in("month"), "was_vacant": is_vacant_in("month - 1")}
    )
    month_start = F.add_months(
        F.lit(first_month.replace(day=1).isoformat()), F.col("month") - 1
    ).alias("month_start")
    return monthly.groupBy(month_start, "municipality").agg(
        F.expr("sum(if(vacant, pieces, 0)) AS vacant_pieces"),
        F.expr("sum(if(vacant, area, 0)) AS vacant_area"),
        F.expr("sum(if(was_vacant AND NOT vacant, pieces, 0)) AS taken"),
        F.expr("sum(if(vacant AND NOT was_vacant, pieces, 0)) AS freed"),
    )


def approx_piece_area_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Approximate vacant piece area quantiles per municipality (0.1% rank error) to evaluate the minimum area."""
    pieces = vacant_pieces(Inputs(spark, data_dir), "municipality", above=0)
    quantiles = F.percentile_approx(
        geo.area(), [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return pieces.groupBy("municipality").agg(
        F.count("*").alias("piece_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_vacant_share(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the share of parcels with vacant land per municipality from a stratified random sample."""
    inputs = Inputs(spark, data_dir)
    sample = checkpoint(
        sample_one_in(
            inputs.parcels("municipality"), "municipality", "parcel_id", one_in, seed
        )
    )
    pieces = overlay(
        sample.drop("group_size"),
        grid_large_shapes(inputs.residential_zoning()),
        MIN_AREA,
    )
    vacant = filter_unbuilt(pieces, inputs.footprints(), PIECE_KEY).select(
        "municipality", "parcel_id"
    )
    sampled_parcels = sample.select("municipality", "group_size")
    return (
        union_all([sampled_parcels, vacant])
        .groupBy("municipality")
        .agg(
            F.max("group_size").alias("parcel_count"),
            F.count("group_size").alias("sample_size"),
            (F.count_distinct("parcel_id") / F.count("group_size")).alias(
                "share_estimate"
            ),
        )
    )
