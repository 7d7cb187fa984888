"""Measures term distribution divergence between the sources of each language, and finds their distinctive terms.

The metric is Pearson's chi-squared divergence of smoothed term probabilities, in integer billionths, so that it does
not depend on summation order. A *group* is a (language, source) pair. If its language has a vocabulary of V terms that
occur N times in the group, a term with count c has probability ``p = 1 + floor(10⁹ (c + smoothing) / (N + smoothing V))``.
Against a reference probability q, that term contributes ``floor((p - q)² / q)`` to the divergence.

No dense group-by-term matrix is materialized. Each group is a sparse vector of sorted term ids and their counts. For
each unordered pair of groups, one task receives both vectors and computes both directions in a single merge
(:mod:`plotsift.llm.sparse_merge`). Each vocabulary is hash-partitioned into slices to bound the work per task.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotsift.llm.sparse_merge import SCALE, SparseCounts, compute_divergences
from plotsift.llm.terms import partial_term_counts
from plotsift.llm.text import sanitize_utf8
from plotsift.workspace import (
    Snapshot,
    checkpoint,
    snapshot,
    get_parallelism,
    run_concurrently,
)

TERMS_PER_SLICE = 1 << 18

_GROUP_KEYS = ["lang", "source"]
_TASK_KEYS = ["lang", "slice", "first", "second"]
_COSTS_SCHEMA = "lang string, source string, other string, cost long"


@dataclass(frozen=True)
class SourceProfiles:
    """Term statistics computed by :func:`profile_sources`.

    ``vocabulary`` has one row per retained ``term`` and ``lang``, with its ``term_id``, ``lang_uses`` and ``sources``.
    ``groups`` has each group's ``mass`` (N + smoothing V), and its language's ``terms`` and ``lang_mass``.
    """

    vocabulary: DataFrame
    groups: Snapshot
    smoothing: int

    def pair_divergences(self, terms_per_slice: int = TERMS_PER_SLICE) -> DataFrame:
        """Return each group's ``divergence`` from every ``other`` source of its language, with a descending ``rank``.

        The divergence is 0 if the vocabulary is empty. Ties are broken by source name in UTF-8 order.
        ``terms_per_slice`` is an approximate limit on vector size per task and does not affect the result.
        """
        num_slices_sql = f"greatest(1, ceil(terms / {terms_per_slice}))"
        slice_col = F.expr(f"pmod(xxhash64(term_id), {num_slices_sql}) AS slice")
        grouped_counts = (
            self._uses()
            .select(*_GROUP_KEYS, slice_col, "term_id", "uses")
            .groupBy(*_GROUP_KEYS, "slice")
        )
        serialized = grouped_counts.applyInArrow(
            _serialize_counts, "lang string, source string, slice long, counts binary"
        )
        unique_terms = self.vocabulary.selectExpr(
            "lang", "sources[0].source AS source", "term_id"
        )
        slice_sizes = (
            unique_terms.join(self.groups.lookup, _GROUP_KEYS)
            .groupBy("lang", slice_col)
            .count()
        )

        # Emit a row for every group and slice, including slices where the group has no terms.
        lang_window = Window.partitionBy("lang")
        group_slices = self.groups.rows.withColumns(
            {
                "place": F.row_number().over(lang_window.orderBy("source")),
                "sources": F.count("*").over(lang_window),
            }
        ).withColumn("slice", F.expr(f"explode(sequence(0, {num_slices_sql} - 1))"))
        group_slices = group_slices.join(
            slice_sizes.hint("merge"), ["lang", "slice"], "left"
        ).fillna(0, ["count"])
        vectors = checkpoint(
            group_slices.join(serialized.hint("merge"), [*_GROUP_KEYS, "slice"], "left")
        )

        def build_cogroup_side(own_col: str, other_col: str) -> DataFrame:
            paired = vectors.selectExpr(
                "*",
                f"place AS {own_col}",
                f"explode(sequence(1, int(sources))) AS {other_col}",
            )
            tasks = paired.filter("first < second").select(
                *_TASK_KEYS, "source", "mass", "count", "counts"
            )
            return tasks.repartition(
                get_parallelism(vectors.sparkSession), *_TASK_KEYS
            ).groupBy(*_TASK_KEYS)

        smoothing = self.smoothing
        pairs = build_cogroup_side("first", "second").cogroup(
            build_cogroup_side("second", "first")
        )
        partial_sums = pairs.applyInArrow(
            lambda left, right: _compute_pair_divergences(left, right, smoothing),
            _COSTS_SCHEMA,
        )
        totals = partial_sums.groupBy(*_GROUP_KEYS, "other").agg(
            F.sum("cost").alias("divergence")
        )
        return totals.withColumn("rank", _rank("divergence", "other"))

    def distinctive_terms(self, top_n: int = 200) -> DataFrame:
        """Return each group's ``top_n`` overrepresented terms relative to its language, with ``excess`` and ``rank``.

        ``excess`` is the term's contribution to the group's divergence from its language. Ties are broken by term
        in UTF-8 order.
        """
        probabilities = self._uses().selectExpr(
            *_GROUP_KEYS,
            "term",
            f"{self._share('uses', 'mass')} AS p",
            f"{self._share('lang_uses', 'lang_mass')} AS q",
        )
        scored_terms = probabilities.filter("p > q").selectExpr(
            *_GROUP_KEYS, "term", "(p - q) * (p - q) div q AS excess"
        )
        return scored_terms.withColumn("rank", _rank("excess", "term")).filter(
            F.col("rank") <= top_n
        )

    def _uses(self) -> DataFrame:
        term_counts = self.vocabulary.selectExpr(
            "lang", "term", "term_id", "lang_uses", "inline(sources)"
        )
        return term_counts.join(self.groups.lookup, _GROUP_KEYS)

    def _share(self, uses: str, mass_col: str) -> str:
        """Build the SQL for a smoothed probability. Decimals are slow, so use them only to avoid 64-bit overflow."""
        smoothed_sql = f"({uses} + {self.smoothing})"
        decimal_sql = f"CAST({smoothed_sql} AS decimal(20)) * {SCALE} div {mass_col}"
        return f"1 + if({smoothed_sql} < {2**63 // SCALE}, {smoothed_sql} * {SCALE} div {mass_col}, {decimal_sql})"


def profile_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_documents: int = 3,
    smoothing: int = 1,
) -> SourceProfiles:
    """Count terms (see :mod:`plotsift.llm.terms`) in each document's full text, in one pass and without shuffling text.

    A language's vocabulary contains the terms found in at least ``min_documents`` of its documents. A null text,
    language or source is treated as an empty string, and groups with no terms are retained. Duplicate rows count as
    separate documents, and there is no length limit on texts or terms. Empty input produces no groups, and other
    columns are ignored.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be a positive whole number.")
    input_cols = {"lang": lang_col, "source": source_col, "text": text_col}
    sanitized = docs.select(
        *(
            sanitize_utf8(F.col(column).cast("string")).alias(name)
            for name, column in input_cols.items()
        )
    )

    counts = (
        partial_term_counts(sanitized, _GROUP_KEYS)
        .repartition("lang", "term")
        .groupBy(*_GROUP_KEYS, "term")
    )
    by_term = counts.agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")
    ).groupBy("lang", "term")
    term_totals = by_term.agg(
        F.sum("documents").alias("documents"),
        F.sum("uses").alias("lang_uses"),
        F.collect_list(F.struct("source", "uses")).alias("sources"),
    )
    frequent_terms = term_totals.filter(F.col("documents") >= min_documents).withColumn(
        "term_id", F.monotonically_increasing_id()
    )
    vocabulary, distinct_groups = run_concurrently(
        docs.sparkSession,
        lambda: checkpoint(frequent_terms.drop("documents")),
        lambda: checkpoint(sanitized.drop("text").distinct()),
    )

    # Attribute each term to its first source so that it counts only once towards the vocabulary size.
    term_counts = vocabulary.selectExpr("lang", "posexplode(sources)").selectExpr(
        "lang", "col.*", "bigint(pos = 0) AS terms"
    )
    group_totals = (
        term_counts.union(distinct_groups.selectExpr("*", "0L", "0L"))
        .groupBy(*_GROUP_KEYS)
        .sum()
        .toDF(*_GROUP_KEYS, "uses", "terms")
    )
    with_lang_totals = group_totals.selectExpr(
        "*",
        *(
            f"sum({name}) OVER (PARTITION BY lang) AS all_{name}"
            for name in ("uses", "terms")
        ),
    )
    groups = with_lang_totals.selectExpr(
        *_GROUP_KEYS,
        "all_terms AS terms",
        f"uses + {smoothing} * all_terms AS mass",
        f"all_uses + {smoothing} * all_terms AS lang_mass",
    )
    return SourceProfiles(vocabulary, snapshot(groups), smoothing)


def _rank(score_col: str, tiebreak_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc(score_col), tiebreak_col)
    )


def _serialize_counts(uses: pa.Table) -> pa.Table:
    """Serialize one slice of a group's term counts into a single row.

    The row is shuffled once per other source, so term ids are delta-encoded and the payload is compressed.
    """
    uses = uses.sort_by("term_id")
    deltas_and_counts = np.array(
        [np.diff(uses["term_id"].to_numpy(), prepend=0), uses["uses"].to_numpy()], "<i8"
    )
    byte_planes = deltas_and_counts.view(np.uint8).reshape(-1, 8).T
    return uses.select([*_GROUP_KEYS, "slice"])[:1].append_column(
        "counts", [[zlib.compress(byte_planes.tobytes(), 1)]]
    )


def _deserialize_counts(row: dict, smoothing: int) -> SparseCounts:
    byte_planes = np.frombuffer(
        zlib.decompress(row["counts"]) if row["counts"] else b"", np.uint8
    )
    id_deltas, counts = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(2, -1)
    return SparseCounts(np.cumsum(id_deltas), counts, row["mass"], smoothing)


def _compute_pair_divergences(
    left: pa.Table, right: pa.Table, smoothing: int
) -> pa.Table:
    [a], [b] = left.to_pylist(), right.to_pylist()
    divergences = compute_divergences(
        _deserialize_counts(a, smoothing), _deserialize_counts(b, smoothing), a["count"]
    )
    sources = [a["source"], b["source"]]
    return pa.table(
        {
            "lang": [a["lang"]] * 2,
            "source": sources,
            "other": sources[::-1],
            "cost": list(divergences),
        }
    )
