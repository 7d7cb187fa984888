"""SQL expressions for a hierarchical grid: cell ids, and the flags that deduplicate shape pairs across cells.

See :mod:`plotsift.operators.grid` for a description of the grid.
"""

from __future__ import annotations

from dataclasses import dataclass

GROWTH_BITS = 3
GROWTH_FACTOR = 1 << GROWTH_BITS
OVERSIZED_LEVEL = 3
# Rows without a shape are assigned to this level, where they never match.
SENTINEL_LEVEL = 31

# A cell emits a pair if each of these flags is set on at least one of the two shapes.
FIRST_COLUMN, FIRST_ROW, TOP_LEVEL = 1, 2, 4
ALL_FLAGS = FIRST_COLUMN | FIRST_ROW | TOP_LEVEL

_INDEX_BITS = 29
_INDEX_MASK = (1 << _INDEX_BITS) - 1

LEVEL_EXPR = f"int(shiftrightunsigned(_cell, {2 * _INDEX_BITS}))"
HAS_SHAPE = "_xmin IS NOT NULL"
IS_OVERSIZED = f"(_cell >= {OVERSIZED_LEVEL << 2 * _INDEX_BITS}L AND {HAS_SHAPE})"
# Cells 2^29 apart share an id. The collision is harmless: it only assigns them to the same task.
CELL_ID_EXPR = f"(bigint(_level) << {2 * _INDEX_BITS}) | ((_x & {_INDEX_MASK}) << {_INDEX_BITS}) | (_y & {_INDEX_MASK})"


def square(bits: int) -> str:
    """Return SQL for the id of the square tile, ``2 ** bits`` cells wide, that contains ``_cell``."""
    low_mask = (1 << bits) - 1
    return f"_cell & {~(low_mask << _INDEX_BITS | low_mask)}L"


@dataclass(frozen=True)
class Grid:
    """Grid parameters: the cell width at the finest level, and the buffer distance around each bounding box."""

    cell_size: float
    reach: float

    def bound(self, axis: str, side: str) -> str:
        """Return SQL for the ``min`` or ``max`` of a row's bounding box, expanded by ``reach``."""
        return f"(_{axis}{side} {'-' if side == 'min' else '+'} {float(self.reach)!r}D)"

    def index(self, axis: str, side: str, level: str = "_level") -> str:
        """Return SQL for the first or last cell index that a shape covers along ``axis``."""
        return f"floor({self.bound(axis, side)} / ({float(self.cell_size)!r}D * pow({GROWTH_FACTOR}, {level})))"

    @property
    def corner_flags(self) -> str:
        """SQL for the flags marking whether cell (``_level``, ``_x``, ``_y``) is in a shape's first column and row."""
        axis_flags = zip("xy", (FIRST_COLUMN, FIRST_ROW))
        return " + ".join(
            f"if(_{axis} = {self.index(axis, 'min')}, {flag}, 0)"
            for axis, flag in axis_flags
        )

    @property
    def position(self) -> list[str]:
        """SQL to decode ``_cell`` into ``_level``, ``_x`` and ``_y``, recovering lost bits from the bounding box."""
        starts = {axis: self.index(axis, "min", LEVEL_EXPR) for axis in "xy"}
        low_bits = {
            "x": f"((_cell >> {_INDEX_BITS}) & {_INDEX_MASK})",
            "y": f"(_cell & {_INDEX_MASK})",
        }
        exprs = (
            f"{start} + (({low_bits[axis]} - {start}) & {_INDEX_MASK}) AS _{axis}"
            for axis, start in starts.items()
        )
        return [f"{LEVEL_EXPR} AS _level", *exprs]
