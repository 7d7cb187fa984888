"""Column functions for user-entered names, zoning codes and timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotsift.rules import CODE_WIDTH, RESIDENTIAL_CODES, USER_PREFIX

WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return F.lower(strip_whitespace(text))


def user_name(
    first_name: Column | str, last_name: Column | str, prefix: str = USER_PREFIX
) -> Column:
    """Build a user's account name. Return null if either name is null."""
    return F.concat(F.lit(prefix), F.lower(first_name), F.lit("."), F.lower(last_name))


def format_timestamp(timestamp: Column) -> Column:
    """Format a local timestamp with microsecond precision.

    ``date_format`` would convert through the session time zone and shift times in the daylight saving gap.
    """
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month for a local timestamp."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def is_too_long(code: Column | str, width: int = CODE_WIDTH) -> Column:
    return F.length(F.rtrim(code)) > width


def to_fixed_width(code: Column | str, width: int = CODE_WIDTH) -> Column:
    """Right-pad with spaces to ``width``. Fail the job if any non-space characters would be truncated."""
    length_error = F.raise_error(
        F.concat(F.lit(f"Value longer than {width} characters: "), code)
    )
    return F.when(is_too_long(code, width), length_error).otherwise(
        F.rpad(code, width, " ")
    )


def is_residential(
    code: Column | str = "hoofdcode", codes: Sequence[str] = RESIDENTIAL_CODES
) -> Column:
    """Return whether a zoning code is in ``codes``, ignoring trailing spaces. Return null for a null code."""
    # The prefix check is logically redundant, but only that predicate can be pushed down to the Parquet scan.
    return F.startswith(code, F.lit(commonprefix(list(codes)))) & F.rtrim(code).isin(
        *codes
    )
