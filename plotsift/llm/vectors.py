"""Column functions for embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component. Never returns null."""
    # Spark orders NaN above infinity.
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)).eqNullSafe(
        True
    )


def quantize(vector: str | Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, computed in double precision, or null if the vector is not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )
