"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002).

Two vectors at an angle t fall on the same side of a random hyperplane with probability
1 - t / pi. Each hash table buckets vectors by a few such sign bits. More bits keep buckets small
as the dataset grows, and more tables then keep the false negative rate constant.

Buckets are compared in two passes. The first shuffles only a 32-byte signature of additional sign
bits to find candidates. The second shuffles the full vectors of those candidates and verifies
them. Large buckets are split into tiles, and each tile returns a link count and a component label
per vector rather than pairs.

Vectors within half the threshold angle of a common centre form a *ball* and are all linked to each
other. Their links are counted without pairwise comparison, so a dense cluster has linear rather
than quadratic cost. Centres come from a sample of `CENTRE_SAMPLE_SIZE` vectors, which affects only
performance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterlake.llm.hashing import binomial_lower_bound
from meterlake.llm.spreading import replicate_to_tiles, join_skewed_groups
from meterlake.operators.components import find_connected_components
from meterlake.sources.scratch import Scratch, materialize

TARGET_BUCKET_SIZE = 256
BLOCK_VECTORS = 512
SCREEN_VECTORS = 2048
CENTRE_SAMPLE_SIZE = 1024

_NO_BALL = -1
_MIN_HASH_BITS = 4
_SIGNATURE_BITS = 256
_SIGNATURE_MISS_PROBABILITY = 1e-9
_VECTOR_SPACE_KEY = ["scope", "width"]
_BUCKET_KEY = [*_VECTOR_SPACE_KEY, "table", "bucket"]


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with `tables` hash tables of `bits` bits each, for cosine similarity >= `threshold`."""

    threshold: float
    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, miss: float, seed: int = 0):
        """Choose `bits` and `tables` for a false negative rate of `miss` at the threshold."""
        bits = max(
            _MIN_HASH_BITS, math.ceil(math.log2(max(n_vectors, 1) / TARGET_BUCKET_SIZE))
        )
        miss_per_table = 1 - _bit_collision_probability(threshold) ** bits
        return cls(
            threshold, bits, math.ceil(math.log(miss, max(miss_per_table, miss))), seed
        )

    def signs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bit-packed signature and its bucket in every hash table."""
        shape = (vectors.shape[1], _SIGNATURE_BITS + self.tables * self.bits)
        sign_bits = (
            vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        table_bits = sign_bits[:, _SIGNATURE_BITS:].reshape(
            len(vectors), self.tables, self.bits
        )
        signatures = np.packbits(sign_bits[:, :_SIGNATURE_BITS], axis=1)
        return signatures, table_bits @ (1 << np.arange(self.bits))


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    within: Column | str | None = None,
    miss: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision, and only between vectors with the same dimension
    and the same non-null `within` value. Returns one row per id with `n_links`, the number of
    directly linked vectors; `component_id`, the smallest id in its connected component; and
    `kept`. The false negative rate is `miss` at the threshold and far lower for more similar
    pairs. There are no false positives.

    A vector that is null, empty or zero, or has a null or non-finite element, is invalid and has
    no links. Rows with a null id are excluded. Rows that share an id are deduplicated to the valid
    vector with the smallest hash. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    scope = F.lit(0) if within is None else within
    rows = embeddings.select(F.col("vec_id").cast("long"), scope, "embedding")
    rows = rows.toDF("vec_id", "scope", "embedding").dropna(subset="vec_id")
    vectors = rows.dropna().withColumn("version", F.xxhash64("scope", "embedding"))
    max_scope_size = (
        rows.dropna(subset="scope")
        .groupBy("scope")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    lsh = HyperplaneLSH.sized_for(max_scope_size or 0, threshold, miss, seed)

    with Scratch(embeddings.sparkSession) as scratch:
        hashed = scratch.keep(
            _with_representative_id(scratch.keep(_hash_vectors(vectors, lsh)))
        )
        distinct = hashed.filter("vec_id = first_id")
        candidates = distinct.join(
            _find_candidate_ids(distinct, lsh), "vec_id", "left_semi"
        )
        candidate_vectors = candidates.join(
            vectors.drop("scope"), ["vec_id", "version"]
        )
        candidate_vectors = scratch.keep(candidate_vectors.dropDuplicates(["vec_id"]))
        with_ball = scratch.keep(
            candidate_vectors.select("*", _assign_ball(candidate_vectors, threshold))
        )
        verified = scratch.keep(
            _verify_candidates(with_ball, threshold).union(
                _link_within_balls(with_ball)
            )
        )

        roots = find_connected_components(
            verified.select("vec_id", "root").toDF("one", "other")
        )
        link_counts = (
            verified.groupBy(F.col("vec_id").alias("first_id"))
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        )
        valid_vectors = join_skewed_groups(
            hashed, link_counts, ["first_id"], "vec_id", "left"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        component_id = F.coalesce("root", "first_id", "vec_id")
        return materialize(
            rows.select("vec_id")
            .distinct()
            .join(valid_vectors, "vec_id", "left")
            .select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _bit_collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    flat = pc.list_flatten(embeddings).cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and scaled matrix of the vectors of each nonzero dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions[dimensions > 0]):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, _to_scaled_matrix(embeddings.take(indices))


def _hash_vectors(vectors: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Compute `width`, `digest`, `signature` and `buckets` for each id with a valid vector."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, matrix in _group_by_dimension(batch["embedding"]):
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                rows, matrix = batch.take(indices[is_valid]), matrix[is_valid]
                signatures, buckets = lsh.signs(matrix)
                yield pa.record_batch(
                    {
                        **{name: rows[name] for name in ("vec_id", "version", "scope")},
                        "width": np.full(len(matrix), matrix.shape[1], np.int32),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, matrix), pa.binary()
                        ),
                        "signature": pa.array(map(bytes, signatures), pa.binary()),
                        "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                    }
                )

    hashed = vectors.mapInArrow(
        hash_batches,
        f"vec_id long, version long, scope {vectors.schema['scope'].dataType.simpleString()}, "
        "width int, digest binary, signature binary, buckets array<long>",
    )
    min_version_row = F.min_by(F.struct(*hashed.columns), "version")
    return hashed.groupBy("vec_id").agg(min_version_row.alias("row")).select("row.*")


def _with_representative_id(hashed: DataFrame) -> DataFrame:
    """Add a representative `first_id` and `copies` count so identical vectors are compared once."""
    dedup_key = ["scope", "digest"]
    groups = hashed.groupBy(*dedup_key).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    return join_skewed_groups(hashed, groups, dedup_key, "vec_id")


def _explode_buckets(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    table_buckets = F.posexplode("buckets").alias("table", "bucket")
    return vectors.select("vec_id", *_VECTOR_SPACE_KEY, *extra_columns, table_buckets)


def _find_candidate_ids(vectors: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Return the ids that share a bucket with a vector whose signature is close enough to link.

    Buckets too large for one task skip the signature filter: all their vectors become candidates.
    """
    min_matching_bits = binomial_lower_bound(
        _SIGNATURE_BITS,
        _bit_collision_probability(lsh.threshold),
        _SIGNATURE_MISS_PROBABILITY,
    )

    def filter_by_signature(tile: pa.Table) -> pa.Table:
        if tile["large"][0].as_py():
            return tile.select(["vec_id"])
        packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(len(tile), -1).astype(np.float32) * 2 - 1
        is_similar = signs @ signs.T >= 2 * min_matching_bits - _SIGNATURE_BITS
        return tile.select(["vec_id"]).filter(is_similar.sum(axis=1) > 1)

    entries = _explode_buckets(vectors, "signature")
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    is_large = F.col("count") > SCREEN_VECTORS
    salt = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / SCREEN_VECTORS))
    return (
        join_skewed_groups(entries, bucket_sizes, _BUCKET_KEY, "vec_id")
        .withColumns({"large": is_large, "part": salt})
        .groupBy(*_BUCKET_KEY, "part")
        .applyInArrow(filter_by_signature, "vec_id long")
        .distinct()
    )


def _assign_ball(vectors: DataFrame, threshold: float) -> Column:
    """Return the id of the first ball that contains `embedding`, or `_NO_BALL` if none does."""
    # The margin prevents rounding error from linking two vectors just below the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .select("embedding")
        .limit(CENTRE_SAMPLE_SIZE)
    )
    sample_embeddings = sample.toArrow()["embedding"]
    centres_by_dim = {}
    for indices, matrix in _group_by_dimension(sample_embeddings):
        normalized = _l2_normalize(matrix)
        is_similar = normalized @ normalized.T >= min_cosine
        is_seed = (is_similar.sum(axis=1) > 2) & (
            is_similar.argmax(axis=1) == np.arange(len(normalized))
        )
        if is_seed.any():
            centres_by_dim[normalized.shape[1]] = indices[is_seed], _l2_normalize(
                is_similar[is_seed] @ normalized
            )

    @F.arrow_udf(LongType())
    def find_ball(embeddings: pa.Array) -> pa.Array:
        assignments = np.full(len(embeddings), _NO_BALL)
        for indices, matrix in _group_by_dimension(embeddings):
            if matrix.shape[1] in centres_by_dim:
                ball_ids, centres = centres_by_dim[matrix.shape[1]]
                in_ball = _l2_normalize(matrix) @ centres.T >= min_cosine
                assignments[indices] = np.where(
                    in_ball.any(axis=1), ball_ids[in_ball.argmax(axis=1)], _NO_BALL
                )
        return pa.array(assignments)

    return find_ball("embedding").alias("ball")


def _link_within_balls(vectors: DataFrame) -> DataFrame:
    """Return each ball member's `n_links` within the ball, and the ball's smallest id as `root`."""
    members = vectors.filter(F.col("ball") != _NO_BALL)
    totals = members.groupBy("scope", "ball").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("root")
    )
    with_totals = join_skewed_groups(members, totals, ["scope", "ball"], "vec_id")
    return with_totals.selectExpr("vec_id", "total - copies AS n_links", "root")


def _verify_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return `n_links` and the smallest reachable id (`root`) per tile and linked vector.

    A pair is counted only in the first hash table where it collides, so counts can be summed
    across tiles. Pairs within a ball are excluded, and those within a bucket's largest ball are
    skipped during tiling.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids, blocks, balls = (
            tile[name].to_numpy() for name in ("vec_id", "block", "ball")
        )
        matrix = _to_scaled_matrix(tile["embedding"])
        dot_products = matrix @ matrix.T
        sq_norms = dot_products.diagonal()
        linked = np.triu(
            dot_products / np.sqrt(np.outer(sq_norms, sq_norms)) >= threshold, 1
        )
        linked &= (balls[:, None] != balls) | (balls == _NO_BALL)
        if tile["low"][0] != tile["high"][0]:
            linked &= blocks[:, None] != blocks
        buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(ids), -1)
        for earlier_buckets in buckets.T[: tile["table"][0].as_py()]:
            linked &= earlier_buckets[:, None] != earlier_buckets
        linked |= linked.T
        n_links = linked @ tile["copies"].to_numpy()
        result = pa.table(
            {"vec_id": ids, "n_links": n_links, "root": ids[_label_components(linked)]}
        )
        return result.filter(n_links > 0)

    entries = _explode_buckets(vectors, "copies", "ball", "buckets", "embedding")
    largest_ball = F.max(F.when(F.col("ball") != _NO_BALL, F.struct("count", "ball")))
    largest_ball_size = F.coalesce(largest_ball["count"], F.lit(0))
    bucket_sizes = (
        entries.groupBy(*_BUCKET_KEY, "ball")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            largest_ball["ball"].alias("largest_ball"),
            F.ceil((F.sum("count") - largest_ball_size) / BLOCK_VECTORS).alias(
                "apart_blocks"
            ),
            F.ceil(largest_ball_size / BLOCK_VECTORS).alias("joined_blocks"),
            F.sum("count").alias("members"),
        )
        .filter("members > 1")
    )
    outside_largest_ball = ~F.col("ball").eqNullSafe(F.col("largest_ball"))
    return (
        replicate_to_tiles(
            join_skewed_groups(entries, bucket_sizes, _BUCKET_KEY, "vec_id"),
            "vec_id",
            outside_largest_ball,
        )
        .groupBy(*_BUCKET_KEY, "low", "high")
        .applyInArrow(verify_tile, "vec_id long, n_links long, root long")
    )


def _label_components(linked: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(linked))
    unvisited = linked.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = np.array([start] if unvisited[start] else [], int)
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    return labels
