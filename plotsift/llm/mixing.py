"""Interleaves sources so that every prefix of the mix deviates from the target weights by less than one block.

This is proportionate-fair scheduling (Baruah et al., Algorithmica 1996). Block j of a source with weight w is
released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot goes to the released block
with the earliest deadline, which meets all deadlines. Sources, weights and blocks stay in DataFrames, and rows are
assigned to slots with a join. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.llm.deadlines import earliest_deadline_first
from plotsift.llm.spread import lookup_join, with_running_totals
from plotsift.workspace import checkpoint, snapshot, get_parallelism

Weights = Mapping[str | None, float] | DataFrame
RESULT_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# Blocks are generated in runs of this size, so that a large source is distributed across many tasks.
_BLOCKS_PER_RUN = 4096


def tempered_weights(
    docs: DataFrame,
    source: str = "source",
    exponent: float = 0.5,
    max_boost: float = 1.5,
) -> DataFrame:
    """Return a temperature-scaled ``weight`` per ``source``, proportional to its row count raised to ``exponent``.

    Weights are capped at ``max_boost`` times the source's current share of rows. A mix ends as soon as any source is
    exhausted, so a source at the cap, however small, limits the mix to at most 1 / ``max_boost`` of all rows. Every
    source gets its own weight, and rows with a null source are treated as one additional source.
    """
    source_counts = checkpoint(
        docs.groupBy(F.col(source).cast("string").alias("source")).count()
    )
    tempered = F.pow("count", F.lit(exponent))
    # Sum over distinct sizes (fewer than sqrt(2n) for n rows), so that float rounding does not depend on partitioning.
    size_histogram = (
        source_counts.groupBy(F.col("count").alias("size")).count().collect()
    )
    total_rows = sum(size * num_sources for size, num_sources in size_histogram)
    normalizer = math.fsum(
        size**exponent * num_sources for size, num_sources in size_histogram
    )
    return source_counts.select(
        "source",
        F.least(tempered / normalizer, F.col("count") * max_boost / total_rows).alias(
            "weight"
        ),
    )


def proportional_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return each ``source`` with its row count as its ``weight``. Mixing with these weights selects every row."""
    return docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.count("*").alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: str | None = None,
    source: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the mix. ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``.

    Each source is ordered by a hash of the id and split into blocks of ``block_size`` rows, or of that many units
    of the ``size`` column, such as tokens; a row belongs to the block in which it starts. The result columns are the
    source's effective ``weight``, the row's ``block`` with its ``release``, ``deadline`` and ``slot``, the sort key
    ``position``, and ``selected``, which is true if the slot comes before any source is exhausted. Later blocks
    keep their release times and deadlines, so there are empty slots between them.

    The weight for ``None`` is shared by null sources and sources not listed in ``weights``. Rows without a positive
    weight are not selected and have null results. Weights of sources with no rows are ignored. Deadline ties are
    broken by source name. Duplicate rows each get a position, a size that is null or below 1 is treated as 1, and
    empty input gives empty output. Document text is not used. Other columns are preserved unless they share a name
    with a result column. Raises ``ValueError`` if the weights are so far apart that positions would overflow.
    """
    if block_size < 1:
        raise ValueError("The block size must be positive.")
    # The group is a non-null join key with the same sort order as the source name.
    shares = _compute_shares(docs.sparkSession, weights).withColumn(
        "group", F.expr("coalesce(concat('+', name), '')")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("name"),
        _draw(id_col, seed).alias("draw"),
        (F.greatest(size, F.lit(1)) if size else F.lit(1)).cast("long").alias("size"),
    )
    rows = (
        lookup_join(rows, shares.select("name", "group"), "name", "draw")
        .drop("name")
        .fillna({"group": ""})
    )
    block_counts = rows.groupBy("group").agg(
        F.expr(f"(sum(size) + {block_size - 1}) div {block_size} AS blocks")
    )
    schedule = _schedule_blocks(
        checkpoint(
            block_counts.join(shares.filter("share IS DISTINCT FROM 0"), "group")
        ),
        block_size,
    )
    end_slot = schedule.filter("missing").agg(F.min("slot")).first()[0] or 0

    rows_with_block = with_running_totals(rows).withColumn(
        "block", F.expr(f"before div {block_size}")
    )
    # Force a sort-merge join. Spark estimates the schedule's size from the few source rows and would broadcast it.
    scheduled = rows_with_block.join(
        schedule.hint("merge"), ["group", "block"], "left"
    ).withColumns(
        {
            "block": F.expr("if(slot IS NULL, NULL, block)"),
            "position": F.expr(f"slot * {block_size} + before % {block_size}"),
            "selected": F.expr(f"coalesce(slot < {end_slot}, false)"),
        }
    )
    return scheduled.select(
        F.col("row").dropFields(*RESULT_COLUMNS).alias("row"), *RESULT_COLUMNS
    ).select("row.*", *RESULT_COLUMNS)


def get_mixed_rows(
    docs: DataFrame, weights: Weights, source: str = "source", id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that :func:`mix_sources` selects, unchanged and sorted by their position in the mix."""
    wrapped = docs.select(
        F.struct("*").alias("whole"),
        F.col(source).alias("source"),
        F.col(id_col).alias("doc_id"),
    )
    return (
        mix_sources(wrapped, weights)
        .filter("selected")
        .orderBy("position")
        .select("whole.*")
    )


def filter_selected_rows(
    docs: DataFrame, weights: Weights, source: str = "source", id_col: str = "doc_id"
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`mix_sources` selects, without modifying or sorting them.

    Only ids and sources are scheduled. A source's rows are scheduled in order of their id hash (``draw``), so its
    largest selected hash serves as a filter cutoff, which avoids shuffling the text. Among rows tied at the cutoff,
    only as many are kept as were selected. To interleave the result, mix it with its :func:`proportional_weights`.
    """
    rows = docs.select(
        F.struct("*").alias("whole"),
        F.col(source).cast("string").alias("source"),
        F.col(id_col).alias("doc_id"),
        _draw(id_col).alias("draw"),
    ).withColumn("group", F.expr("coalesce(concat('+', source), '')"))
    grouped_by_hash = mix_sources(rows.drop("whole"), weights).groupBy("group", "draw")
    hash_counts = grouped_by_hash.agg(
        F.count_if("selected").alias("taken"), F.count("*").alias("tied")
    ).filter("taken > 0")
    cutoffs = hash_counts.groupBy("group").agg(
        F.max(F.struct("draw", "taken", "tied")).alias("last")
    )
    cutoffs_snapshot = snapshot(cutoffs, count_if="last.taken < last.tied")

    rows_with_cutoff = lookup_join(
        rows, cutoffs_snapshot.rows, "group", spread_by="draw"
    )
    selected = rows_with_cutoff.filter(
        "draw < last.draw OR draw = last.draw AND last.taken = last.tied"
    ).select("whole")
    if cutoffs_snapshot.count:
        tied_rows = checkpoint(
            rows_with_cutoff.filter(
                "draw = last.draw AND last.taken < last.tied"
            ).withColumn("size", F.lit(1))
        )
        selected = selected.union(
            with_running_totals(tied_rows).filter("before < last.taken").select("whole")
        )
    return selected.select("whole.*")


def _draw(id_col: str, seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), id_col)


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to the weights, parsing each weight from its string form."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def _compute_shares(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each source ``name`` with an integer ``share`` proportional to its weight, or null on decimal overflow."""
    error_message = (
        "Each source may have one weight, which must be finite and not negative."
    )
    if isinstance(weights, Mapping):
        if any(not 0 <= weight < math.inf for weight in weights.values()):
            raise ValueError(error_message)
        share_strings = map(str, to_integer_shares(list(weights.values())))
        weights_df = spark.createDataFrame(
            list(zip(weights, share_strings)), "name string, n string"
        )
        return checkpoint(
            weights_df.selectExpr(
                "name", f"try_cast(n AS {_INTEGER_DECIMAL_TYPE}) AS share"
            )
        )

    weights_df = checkpoint(
        weights.selectExpr("string(source) AS name", "double(weight) AS weight")
    )
    num_invalid, num_duplicates, min_weight = weights_df.selectExpr(
        "count_if((weight >= 0 AND weight < double('inf')) IS NOT TRUE)",
        "count(*) - count(DISTINCT struct(name))",
        "min(nullif(weight, 0))",
    ).first()
    if num_invalid or num_duplicates:
        raise ValueError(error_message)
    # Use enough decimal places to preserve all 17 significant digits of the smallest nonzero weight.
    decimal_places = max(0, 16 - math.floor(math.log10(min_weight or 1)))
    digits_expr = f"replace(format_string('%.{decimal_places}f', weight), '.', '')"
    return weights_df.selectExpr(
        "name", f"try_cast({digits_expr} AS {_INTEGER_DECIMAL_TYPE}) AS share"
    )


def _schedule_blocks(groups: DataFrame, block_size: int) -> DataFrame:
    """Assign slots to each group's ``blocks`` by ``share``. An extra ``missing`` block marks where it is exhausted."""
    num_groups, num_shares, period, max_periods, max_blocks = groups.selectExpr(
        "count(*)",
        "count(share)",
        "try_sum(share)",
        "max((blocks + 1) / double(share))",
        "max(blocks)",
    ).first()
    period = int(period or 0)
    # The margin covers floating-point error in max_periods.
    horizon = math.ceil((max_periods or 0) * period * (1 + 1e-9))
    if num_groups and (
        num_shares < num_groups
        or not 0 < (max_blocks + 2) * period < 10**38
        or horizon * block_size >= 2**62
    ):
        raise ValueError("The weights are too far apart: positions would overflow.")

    runs = groups.withColumn(
        "first", F.expr(f"explode(sequence(0L, blocks, {_BLOCKS_PER_RUN}L))")
    )
    blocks = runs.repartition(
        get_parallelism(groups.sparkSession), "group", "first"
    ).selectExpr(
        "*",
        f"CAST('{period}' AS {_INTEGER_DECIMAL_TYPE}) AS period",
        f"explode(sequence(first, least(first + {_BLOCKS_PER_RUN - 1}, blocks))) AS block",
    )
    blocks_with_deadlines = blocks.selectExpr(
        "((block + 1) * period + share - 1) div share AS deadline",
        "group",
        "block",
        "(block * period) div share AS release",
        "double(share) / double(period) AS weight",
        "block = blocks AS missing",
    )
    return checkpoint(
        earliest_deadline_first(blocks_with_deadlines, horizon, overlap=num_groups)
    )
