"""Exact, distributed earliest-deadline-first (EDF) scheduling of blocks that take one slot each.

Slots are grouped into a hierarchy of ranges (based on Dekel and Sahni, IEEE Transactions on Computers 1983). Each
range is first scheduled with an empty backlog, after which its parent can treat it as one wide slot: ``taken`` is the
capacity used by blocks released and due within the range, ``early`` holds the other scheduled blocks, which compete
with the backlog for the remaining capacity, and ``late`` holds the blocks that carry over regardless of the backlog.
A top-down pass then assigns backlog blocks to each subrange, from the widest range down to single slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.workspace import checkpoint

# The fan-out is reduced when a range would exceed roughly this many blocks. Neither setting affects the result.
_BLOCKS_PER_RANGE = 250_000
_RANGE_PARTS = 128


def earliest_deadline_first(blocks: DataFrame, horizon: int, overlap: int) -> DataFrame:
    """Assign each block a ``slot``. Each slot takes the first released block, if any, sorting by all columns in order.

    ``blocks`` must have ``deadline`` as its first column and include a ``release`` column. All deadlines must be
    feasible and no later than ``horizon``. ``overlap`` is the maximum number of blocks released before a slot and due
    after it; a task holds a small multiple of that in memory.
    """
    blocks_by_release = blocks.groupBy(F.col("release").alias("part")).agg(
        F.collect_list(F.struct("*")).alias("early")
    )
    empty_array = f"CAST(array() AS array<{blocks.schema.simpleString()}>)"
    slots = blocks_by_release.selectExpr("*", "0L AS taken", f"{empty_array} AS late")
    return _schedule_slot_ranges(slots, 1, horizon, overlap).selectExpr(
        "inline(served)", "part AS slot"
    )


def _schedule_slot_ranges(
    parts: DataFrame, width: int, horizon: int, overlap: int
) -> DataFrame:
    """Return the blocks ``served`` in each ``part`` of ``width`` slots, excluding those counted in ``taken``."""
    fan_out = min(
        _RANGE_PARTS, max(4, _BLOCKS_PER_RANGE // max(1, min(width, overlap)))
    )
    range_width = fan_out * width
    array_type = parts.schema["early"].dataType.simpleString()
    empty_array = f"CAST(array() AS {array_type})"

    def build_schedule_sql(backlog: str) -> str:
        """Build SQL for the blocks ``served`` in each part of a range and those still ``waiting`` at its end."""
        ordered_parts = f"transform(sequence(0, {fan_out - 1}), n -> try_element_at(parts, range * {fan_out} + n))"
        queue = "sort_array(concat(state.waiting, next.early))"
        queue_size = "size(state.waiting) + size(next.early)"
        num_served = f"int(least(next.room, {queue_size}))"
        return f"""aggregate(
            transform({ordered_parts}, next -> named_struct(
                'early', coalesce(next.early, {empty_array}),
                'room', {width}L - coalesce(next.taken, 0L),
                'late', coalesce(next.late, {empty_array}))),
            named_struct('waiting', {backlog}, 'served', CAST(array() AS array<{array_type}>)),
            (state, next) -> named_struct(
                'waiting', concat(slice({queue}, {num_served} + 1, {queue_size}), next.late),
                'served', concat(state.served, array(slice({queue}, 1, {num_served})))))"""

    ranges = parts.groupBy(F.expr(f"part div {fan_out}").alias("range")).agg(
        F.expr(
            "map_from_entries(collect_list(struct(part, struct(early, taken, late)))) AS parts"
        )
    )
    backlog = empty_array
    if range_width < horizon:
        ranges = checkpoint(ranges)
        due_in_range = f"block.deadline <= (range + 1) * {range_width}"
        num_due_in_range = (
            f"bigint(size(filter(flatten(alone.served), block -> {due_in_range})))"
        )
        range_summaries = ranges.selectExpr(
            "*", f"{build_schedule_sql(empty_array)} AS alone"
        ).selectExpr(
            "range AS part",
            f"filter(flatten(alone.served), block -> NOT {due_in_range}) AS early",
            f"aggregate(map_values(parts), {num_due_in_range}, (total, next) -> total + next.taken) AS taken",
            "alone.waiting AS late",
        )
        carried_over = _schedule_slot_ranges(
            range_summaries, range_width, horizon, overlap
        ).selectExpr(
            "part AS range",
            f"filter(served, block -> block.release < part * {range_width}) AS older",
        )
        ranges, backlog = (
            ranges.join(carried_over, "range", "full"),
            f"coalesce(older, {empty_array})",
        )
    scheduled = ranges.selectExpr(
        "range", f"posexplode({build_schedule_sql(backlog)}.served) AS (n, served)"
    ).filter("size(served) > 0")
    return scheduled.selectExpr(f"range * {fan_out} + n AS part", "served")
