"""Groups near-duplicate embeddings by cosine similarity.

1. Exact duplicates are collapsed into one weighted vector and binary-quantized (:mod:`plotsift.llm.binary_codes`).
2. Each of several bands partitions the codes into small buckets (:mod:`plotsift.llm.bands`). Oversized buckets are
   split into tiles. Codes and buckets are centred on a sample, as real embeddings tend to share a direction.
3. Within each tile, the codes give an upper confidence bound on every cosine, which prunes nearly all pairs.
4. Full vectors are fetched only for the remaining candidate pairs, which are verified in double precision.

A pair is counted in the first band where it collides. Pairs are never materialized as rows: a tile emits each
vector's link count and a spanning forest.

A large cluster of near duplicates would still have quadratic cost. To avoid this, dense cluster centres are estimated
from a sample, and the vectors within half the threshold angle of a centre form a *clique*. By the triangle inequality
they are all linked, so they are only compared with vectors outside the clique.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotsift.llm.arrays import to_list_array, to_matrix
from plotsift.llm.bands import Bands, centroid
from plotsift.llm.binary_codes import BinaryQuantizer
from plotsift.llm.components import find_duplicate_components
from plotsift.llm.directions import ScaledVectors
from plotsift.llm.spread import lookup_join
from plotsift.llm.vectors import is_finite
from plotsift.operators.graph_tasks import local_roots
from plotsift.workspace import checkpoint, snapshot

THRESHOLD = 0.95

_TILE_KEYS = ("band", "bucket", "low", "high")
_UNIT_VECTORS_SCHEMA = "node binary, unit array<double>"
# Vectors are never projected into fewer dimensions than this.
_MIN_WIDTH = 64
# Entries carry their buckets for this many leading bands, enough to detect an earlier collision for most close pairs.
_TRACKED_BANDS = 8
_FLOAT32_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the near-duplicate search.

    ``recall`` is the probability that a sampled vector shares a bucket with one at the threshold; it is higher for
    closer pairs. A pair is pruned if its estimate is more than ``confidence`` standard errors below the threshold.
    Buckets hold about ``bucket_rows`` vectors, and each side of a tile is capped at roughly ``tile_rows``. A dense
    cluster is detected if it has ``crowd_rows`` members among the ``sample_rows``; this is only an optimization. Codes
    have at least ``code_bits`` bits, and at least one per dimension. Shorter codes have wider bounds, which leaves more
    pairs to verify but does not reduce recall. Codes and buckets use the median vector dimension, up to ``max_width``.
    """

    recall: float = 0.999
    confidence: float = 5.0
    code_bits: int = 128
    bucket_rows: int = 512
    tile_rows: int = 1024
    sample_rows: int = 4096
    crowd_rows: int = 8
    max_width: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` (true for that id).

    Rows are linked if their cosine similarity is at least ``threshold`` (inclusive), with no false positives. Vectors
    that are null, empty or zero, or have a null or non-finite component, have no links. Shorter vectors are zero-padded.
    Duplicate rows are all returned and link to each other. Rows with a null id are linked normally but never kept.
    Empty input gives empty output, and other columns are ignored. Very long vectors are projected down for candidate
    search only, so they add no cost for other vectors, and their links are verified on all components.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    digest_sql = "unhex(lpad(hex(xxhash64(vector)), 16, '0') || lpad(hex(xxhash64(1, vector)), 16, '0'))"
    is_valid = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    members = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    members = members.withColumn("node", F.when(is_valid, F.expr(digest_sql)))
    by_digest = members.filter("node IS NOT NULL").groupBy("node")
    distinct_vectors = checkpoint(
        by_digest.agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first"),
            F.any_value("vector").alias("vector"),
        )
    )

    num_vectors, median_dim, max_dim = distinct_vectors.selectExpr(
        "count(*)", "median(size(vector))", "max(size(vector))"
    ).first()
    width = min(
        max_dim or 1, max(_MIN_WIDTH, min(int(median_dim or 1), search.max_width))
    )
    # Digests are effectively random, so sorting by them gives a sample. The prefilter keeps most rows out of the sort.
    prefiltered = distinct_vectors.filter(
        F.xxhash64("node") / 2.0**64 + 0.5
        <= 2 * search.sample_rows / max(num_vectors, 1)
    )
    sample = prefiltered.mapInArrow(
        lambda batches: (_to_unit_vectors(batch, width) for batch in batches),
        _UNIT_VECTORS_SCHEMA,
    )
    unit_vectors = to_matrix(
        sample.orderBy("node").limit(search.sample_rows).toArrow()["unit"], width
    )
    links = checkpoint(
        _find_links(
            distinct_vectors.drop("first"),
            EmbeddingIndex.draw(
                unit_vectors, num_vectors, max_dim != width, threshold, search
            ),
        )
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_duplicate_components(distinct_vectors, links).join(
        degrees, "node", "left"
    )
    return lookup_join(
        members.drop("vector"), components, "node", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        F.expr("coalesce(component_id, id) AS component_id"),
        F.expr("coalesce(id = coalesce(component_id, id), false) AS kept"),
    )


def _find_links(distinct_vectors: DataFrame, index: EmbeddingIndex) -> DataFrame:
    """Return rows with a linked ``node``, a ``root`` it is connected to, and a partial count of its ``links``."""
    schema = f"{distinct_vectors.schema.toNullable().toDDL()}, codes binary, buckets array<long>, clique int"
    encoded = distinct_vectors.mapInArrow(
        lambda batches: map(index.encode, batches), schema
    )
    # Entries are shuffled once per band, so key them by row number, which is much smaller than the digest.
    numbered = checkpoint(encoded.withColumn("number", F.monotonically_increasing_id()))
    entries = numbered.selectExpr(
        "number", "codes", "buckets", "clique", "posexplode(buckets) AS (band, bucket)"
    )
    earlier_buckets = F.expr(f"slice(buckets, 1, least(band, {_TRACKED_BANDS}))")
    tiles = _replicate_to_tiles(
        entries.withColumn("buckets", earlier_buckets), index.search.tile_rows
    )

    candidate_schema = tiles.select(*_TILE_KEYS, "salt", "number").schema.toNullable()
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: index.suspects(tile).select(candidate_schema.names),
        candidate_schema,
    )
    with_vectors = numbered.join(snapshot(candidates).lookup, "number").groupBy(
        *_TILE_KEYS
    )
    verified = with_vectors.applyInArrow(
        lambda tile: index.verify(tile), "node binary, root binary, links long"
    )

    members = numbered.filter("clique > 0")
    cliques = snapshot(
        members.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return verified.union(
        members.join(cliques.lookup, "clique").selectExpr(
            "node", "root", "rows - copies"
        )
    )


def _replicate_to_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each entry a ``salt`` within its bucket and replicate it to every (``low``, ``high``) tile that needs it.

    In an oversized bucket, each clique gets its own range of salts, which are not paired with each other.
    """
    bucket_window = Window.partitionBy("band", "bucket")
    groups = (
        entries.groupBy("band", "bucket", "clique")
        .count()
        .withColumn("salts", F.ceil(F.col("count") / tile_rows))
    )
    groups = groups.withColumns(
        {
            "start": F.sum("salts").over(bucket_window.orderBy("clique"))
            - F.col("salts"),
            "all_salts": F.sum("salts").over(bucket_window),
            "skipped": F.expr("if(clique > 0, salts, 0)"),
            "count": F.sum("count").over(bucket_window),
        }
    )
    oversized = snapshot(groups.filter(F.col("count") > tile_rows))
    salt_defaults = {"start": 0, "salts": 1, "all_salts": 1, "skipped": 0}
    salted = entries.join(
        oversized.lookup, ["band", "bucket", "clique"], "left"
    ).fillna(salt_defaults)
    replicated = salted.filter("all_salts > skipped").selectExpr(
        "*",
        "start + pmod(xxhash64(number), salts) AS salt",
        "explode(sequence(0, all_salts - skipped - 1)) AS turn",
    )
    salt_pair = "salt, if(turn < start, turn, turn + skipped)"
    return replicated.selectExpr(
        *entries.columns,
        "salt",
        f"least({salt_pair}) AS low",
        f"greatest({salt_pair}) AS high",
    )


def _to_unit_vectors(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": batch["node"],
            "unit": to_list_array(ScaledVectors.of(batch["vector"]).units(width)),
        }
    )


def _assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the 1-based index of each vector's nearest centre within half the threshold angle, or 0 if there is none."""
    min_cosine = np.full(len(unit_vectors), math.cos(math.acos(threshold) / 2) + 1e-9)
    return (
        np.column_stack([min_cosine, unit_vectors @ centres.T])
        .argmax(axis=1)
        .astype(np.int32)
    )


def _find_dense_centres(
    unit_vectors: np.ndarray, threshold: float, min_cluster_size: int
) -> np.ndarray:
    """Return the normalized centroids of the densest neighbourhoods among the unit vectors."""
    adjacency = (
        unit_vectors.astype(np.float32) @ unit_vectors.astype(np.float32).T >= threshold
    )
    centres = []
    neighbour_counts = adjacency.sum(axis=1)
    unassigned = np.ones(len(unit_vectors), bool)
    while neighbour_counts.max(initial=0) >= min_cluster_size:
        in_cluster = adjacency[neighbour_counts.argmax()] & unassigned
        centres.append(unit_vectors[in_cluster].sum(axis=0))
        neighbour_counts = neighbour_counts - adjacency[:, in_cluster].sum(axis=1)
        unassigned = unassigned & ~in_cluster
    centres = np.reshape(centres, (-1, unit_vectors.shape[1]))
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


@dataclass(frozen=True)
class EmbeddingIndex:
    """Task-local encoding, pruning and verification. ``distortion`` is the cosine standard error added by projection."""

    coder: BinaryQuantizer
    bands: Bands
    centres: np.ndarray
    distortion: float
    threshold: float
    search: SearchConfig

    @classmethod
    def draw(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        is_projected: bool,
        threshold: float,
        search: SearchConfig,
    ) -> EmbeddingIndex:
        """Build an index for ``num_vectors`` vectors from a representative sample of unit vectors."""
        rng = np.random.default_rng(search.seed)
        width = sample.shape[1]
        centres = _find_dense_centres(sample, threshold, search.crowd_rows)
        unclustered = sample[_assign_cliques(sample, centres, threshold) == 0]
        bands = Bands.plan(
            sample,
            unclustered,
            num_vectors,
            search.bucket_rows,
            threshold,
            search.recall,
            rng,
        )
        quantizer = BinaryQuantizer.draw(
            width, search.code_bits, rng, centroid(unclustered)
        )
        return cls(
            quantizer,
            bands,
            centres,
            is_projected * (1 - threshold**2) * math.sqrt(2 / width),
            threshold,
            search,
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add each vector's ``codes``, per-band ``buckets`` and ``clique``. Projected vectors never belong to a clique."""
        vectors = ScaledVectors.of(batch["vector"])
        unit_vectors = vectors.units(self.width)
        clique = _assign_cliques(unit_vectors, self.centres, self.threshold) * (
            np.diff(vectors.bounds) <= self.width
        )
        new_columns = {
            "codes": self.coder.encode(unit_vectors),
            "buckets": to_list_array(self.bands.buckets(unit_vectors)),
            "clique": clique,
        }
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        )

    def possible(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the (left, right) code pairs whose upper confidence bound reaches the threshold."""

        def compute_cutoff(errors: np.ndarray) -> np.ndarray:
            margin = (
                self.search.confidence * np.hypot(errors, self.distortion)
                + _FLOAT32_TOLERANCE
            )
            return (self.threshold - margin).astype(np.float32)

        # A per-row bound prunes nearly all pairs; the rest are checked against a per-pair bound.
        estimates = self.coder.estimates(left, right)
        is_candidate = (
            estimates
            >= compute_cutoff(self.coder.standard_errors(left, right, self.threshold))[
                :, None
            ]
        )
        a, b = np.nonzero(is_candidate)
        is_candidate[a, b] = estimates[a, b] >= compute_cutoff(
            self.coder.pair_errors(left, right, a, b, self.threshold)
        )
        return is_candidate

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's candidate pairs: those neither pruned by their codes nor known to collide in an earlier band."""
        band, _, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        left, right = (
            np.flatnonzero(tile["salt"].to_numpy() == salt) for salt in (low, high)
        )
        is_candidate = self.possible(
            tile["codes"].take(left), tile["codes"].take(right)
        )
        a, b = np.divmod(np.flatnonzero(is_candidate), max(len(right), 1))
        a = left[a]
        b = right[b]
        clique = tile["clique"].to_numpy()
        should_compare = ((a < b) | (low != high)) & (
            (clique[a] == 0) | (clique[a] != clique[b])
        )
        a, b = a[should_compare], b[should_compare]
        for earlier_buckets in to_matrix(tile["buckets"], len(tile["buckets"][0])).T[
            :band
        ]:
            no_collision = earlier_buckets[a] != earlier_buckets[b]
            a, b = a[no_collision], b[no_collision]
        return a, b

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that appear in a candidate pair and so need their full vectors."""
        tile = tile.sort_by("number")
        return tile.filter(
            np.bincount(np.concatenate(self._undecided(tile)), minlength=tile.num_rows)
            > 0
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs with exact cosines, and return each linked node's root and link count."""
        tile = tile.sort_by("number")
        a, b = self._undecided(tile)
        is_linked = (
            ScaledVectors.of(tile["vector"]).cosines(a, b, self.width) >= self.threshold
        )
        a = a[is_linked]
        b = b[is_linked]
        copies = tile["copies"].to_numpy()

        link_counts = np.bincount(a, copies[b], tile.num_rows) + np.bincount(
            b, copies[a], tile.num_rows
        )
        roots = np.arange(tile.num_rows)
        for forest in local_roots([pa.record_batch({"a": a, "b": b})], len(a) + 1):
            roots[np.asarray(forest["node"])] = np.asarray(forest["root"])
        result = pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(roots),
                "links": link_counts.astype(np.int64),
            }
        )
        return result.filter(link_counts > 0)
