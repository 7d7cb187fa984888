"""A Bloom filter implemented with built-in functions, for pre-filtering a large table at scan time.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, WEA 2007), so the filter is built in a single
aggregation, and a membership test costs one hash and one array lookup.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotsift.functions.geometry import evaluate_once
from plotsift.workspace import Snapshot

# 8 MB. The false positive rate is about 0.5% for up to 4 million keys (16 bits each), and about 3.5% for twice as many.
MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 5


def apply_bloom_filter(
    rows: DataFrame, wanted: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` have a null-safe match in ``wanted``, plus a few false positives.

    ``rows`` is not shuffled. If ``wanted`` is too large for a filter of ``MAX_WORDS``, all rows are returned.
    """
    if _exceeds_capacity(wanted):
        return rows
    return (
        flag_bloom_matches(rows, wanted, keys, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def flag_bloom_matches(
    rows: DataFrame, wanted: Snapshot, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether :func:`apply_bloom_filter` would keep each row."""
    if _exceeds_capacity(wanted):
        return rows.withColumn(flag_col, F.lit(True))
    required_words = max(1, math.ceil(wanted.count / _KEYS_PER_WORD))
    n_words = min(required_words, MAX_WORDS)
    dtypes = dict(rows.dtypes)
    digest = evaluate_once(F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys)))
    word_idx = F.expr(f"int(pmod(_digest >> {6 * _BITS_SET_PER_KEY}, {n_words}))")
    mask = _bit_mask()

    key_bits = wanted.rows.select(digest.alias("_digest")).select(
        word_idx.alias("word"), mask.alias("bits")
    )
    zero_words = rows.sparkSession.range(n_words).selectExpr("int(id)", "0L")
    merged = (
        key_bits.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bloom = merged.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    might_contain = F.get(bloom, word_idx).bitwiseAND(mask) == mask
    return (
        rows.withColumn("_digest", digest)
        .withColumn(flag_col, might_contain)
        .drop("_digest")
    )


def _exceeds_capacity(wanted: Snapshot) -> bool:
    return wanted.count > 2 * MAX_WORDS * _KEYS_PER_WORD


def _bit_mask() -> Column:
    return F.expr(
        " | ".join(
            f"(1L << int((_digest >> {6 * i}) & 63))" for i in range(_BITS_SET_PER_KEY)
        )
    )
