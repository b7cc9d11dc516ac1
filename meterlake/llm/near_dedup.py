"""Near-duplicate detection using MinHash with bottom-k sketches (Broder, 1997).

1. Sketch every document and deduplicate identical shingle sets, keeping the smallest id.
2. Build an inverted index of sketch values with prefix filtering. Near duplicates must share one
   of their rarest values, so only those are indexed. A common passage therefore triggers no
   comparisons unless it makes up most of a document.
3. Merge posting lists with the same most typical member (the *leader*) into a *candidate group*.
4. Split candidate groups into blocks that each include the leader. One task estimates and
   verifies the overlaps in a block, and returns a label per document rather than pairs.
5. In multi-block groups, compare documents not connected to the leader against the other blocks.
6. Merge the labels into connected components.

Posting lists and candidate groups are never truncated. Pairs are skipped only if they are already
connected, provably below the similarity threshold, or rejected by the estimate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.hashing import iter_utf8_texts
from meterlake.llm.shingles import ShingleSimilarity
from meterlake.llm.spreading import (
    replicate_to_tiles,
    broadcast_if_small,
    join_skewed_groups,
)
from meterlake.operators.components import find_connected_components
from meterlake.sources.scratch import Scratch, materialize

# Approximate block sizes: shingles per block, then documents per block in steps 4 and 5.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 128
TILE_BLOCK_DOCUMENTS = 1024

_BLOCKS_PER_SHARD = 4
_MULTIPLE_OWNERS = 0


def find_near_duplicates(
    documents: DataFrame, rule: ShingleSimilarity | None = None
) -> DataFrame:
    """Transitively group documents (`doc_id`, `text`) that are near duplicates under `rule`.

    Returns one row per id with `n_shingles`, `component_id` (the group's smallest id) and `kept`.

    Null, empty and blank texts have no shingles and never match. Texts are not truncated. Rows
    with a null id are dropped. Rows that share an id are treated as one document, which can match
    on any of its texts and reports the largest shingle count. Other columns are ignored. Empty
    input produces empty output.
    """
    rule = rule or ShingleSimilarity()
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            texts.mapInArrow(
                partial(_compute_sketches, rule),
                "doc_id long, n_shingles long, digest binary, sketch array<long>",
            )
        )
        non_empty = sketches.filter("n_shingles > 0")
        duplicates = scratch.keep(_find_identical_shingle_sets(non_empty))
        deduplicated = non_empty.join(
            broadcast_if_small(duplicates.drop("root")),
            ["doc_id", "digest"],
            "left_anti",
        )
        postings = scratch.keep(_build_prefix_postings(deduplicated, rule))
        candidate_groups = scratch.keep(
            _with_block_count(scratch.keep(_build_candidate_groups(postings)))
        )
        block_labels = scratch.keep(_link_within_blocks(texts, candidate_groups, rule))
        edges = duplicates.select("doc_id", "root").union(
            block_labels.select("doc_id", "root")
        )
        multi_block_members = block_labels.filter(F.col("shingles").isNotNull())
        if not multi_block_members.filter(~F.col("with_leader")).isEmpty():
            candidates = scratch.keep(_prune_candidates(multi_block_members, rule))
            edges = edges.union(_link_across_blocks(candidates, rule))

        roots = find_connected_components(edges.toDF("one", "other")).withColumnRenamed(
            "node", "doc_id"
        )
        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return materialize(
            shingle_counts.join(roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, rule: ShingleSimilarity | None = None
) -> DataFrame:
    """Return the full input rows whose id is null or is kept by `find_near_duplicates`."""
    groups = find_near_duplicates(documents, rule)
    duplicate_ids = broadcast_if_small(groups.filter(~F.col("kept")).select("doc_id"))
    return documents.join(
        duplicate_ids, documents.doc_id == duplicate_ids.doc_id, "left_anti"
    )


def _compute_sketches(
    rule: ShingleSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_counts, digests, sketches = [], [], []
        for shingles in map(rule.shingles, iter_utf8_texts(batch["text"])):
            shingle_counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            sketches.append(shingles[: rule.sketch_size].copy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(shingle_counts, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return duplicates by 128-bit shingle set digest, with the smallest matching id as `root`."""
    roots = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("root"), F.max("doc_id").alias("last"))
        .filter("root < last")
        .drop("last")
    )
    members = join_skewed_groups(
        sketches.select("doc_id", "digest"), roots, ["digest"], "doc_id"
    )
    return members.filter("doc_id > root")


def _build_prefix_postings(sketches: DataFrame, rule: ShingleSimilarity) -> DataFrame:
    """Build an inverted index of each document's rarest sketch values (prefix filtering).

    A near duplicate shares at least `min_overlap` values, so the `min_overlap` - 1 most frequent
    can be omitted. Values that occur in only one sketch cannot match and are also omitted.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    frequencies = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    numerator, denominator = rule.threshold.as_integer_ratio()
    min_overlap = F.least(
        F.lit(rule.least_shared), F.ceil(F.min("n_shingles") * numerator / denominator)
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("length", "value")))["value"]
    shared_values = (
        join_skewed_groups(postings, frequencies, ["value"], "doc_id")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum(F.floor(F.log2("length"))).alias("typicality"),
            min_overlap.cast("int").alias("needed"),
            rarest_first.alias("values"),
        )
    )
    prefix = F.slice(
        "values", 1, F.greatest(F.size("values") - F.col("needed") + 1, F.lit(0))
    )
    return shared_values.select(
        "doc_id", "n_shingles", "typicality", F.explode(prefix).alias("value")
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Pair each document with the `leader` of every candidate group it belongs to."""
    most_typical = F.max_by(
        "doc_id", F.struct("typicality", -F.col("n_shingles"), "doc_id")
    )
    leaders = (
        postings.groupBy("value")
        .agg(most_typical.alias("leader"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    members = join_skewed_groups(postings, leaders, ["value"], "doc_id")
    return members.select("leader", "doc_id", "n_shingles").distinct()


def _with_block_count(members: DataFrame) -> DataFrame:
    """Add the number of `blocks` that each member's candidate group is split into."""
    n_blocks = _count_required_blocks(F.col("n_shingles"), BLOCK_DOCUMENTS).alias(
        "blocks"
    )
    with_counts = join_skewed_groups(
        members, members.groupBy("leader").agg(n_blocks), ["leader"], "doc_id"
    )
    return with_counts.drop("n_shingles")


def _count_required_blocks(n_shingles: Column, max_documents: int) -> Column:
    """Return the number of blocks needed for the documents with a non-null shingle count."""
    blocks_by_shingles = F.ceil(F.sum(n_shingles) / BLOCK_SHINGLES)
    return F.greatest(F.ceil(F.count(n_shingles) / max_documents), blocks_by_shingles)


def _link_within_blocks(
    texts: DataFrame, candidate_groups: DataFrame, rule: ShingleSimilarity
) -> DataFrame:
    """Find each member's `root` within its block, retaining `shingles` for multi-block groups."""

    def link_block(block: pa.Table) -> pa.Table:
        leader, block_id, n_blocks = (
            block[name][0].as_py() for name in ("leader", "block", "blocks")
        )
        ids = block["doc_id"].to_numpy()
        shingle_sets = [rule.shingles(text) for text in iter_utf8_texts(block["text"])]
        labels = rule.group(
            shingle_sets,
            np.array([len(s) for s in shingle_sets]),
            np.arange(len(shingle_sets)),
        )
        retain_mask = (n_blocks > 1) & ((ids != leader) | (block_id == 0))
        retained_sets = [
            s if retain else None
            for s, retain in zip(shingle_sets, retain_mask, strict=True)
        ]
        return pa.table(
            {
                "leader": block["leader"],
                "blocks": block["blocks"],
                "doc_id": ids,
                "root": _min_id_by_label(ids, labels),
                "with_leader": np.isin(labels, labels[ids == leader]),
                "shingles": pa.array(retained_sets, pa.list_(pa.int64())),
            }
        )

    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    block_ids = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        hashed_block
    )
    return (
        texts.join(broadcast_if_small(candidate_groups), "doc_id")
        .withColumn("block", F.explode(block_ids))
        .groupBy("leader", "block")
        .applyInArrow(
            link_block,
            "leader long, blocks long, doc_id long, root long, with_leader boolean, "
            "shingles array<long>",
        )
    )


def _prune_candidates(members: DataFrame, rule: ShingleSimilarity) -> DataFrame:
    """Count each member's `shareable` shingles and drop members that cannot reach the threshold.

    A shingle unique to one member cannot contribute to an overlap. To find these, each task
    pre-aggregates its own members' shingles, and the results are counted in shards that are each
    the size of a few blocks.
    """
    keyed_members = members.withColumn("text_key", F.xxhash64("doc_id", "shingles"))
    shard_schema = "leader long, shard long, shingles array<long>, holders array<long>"
    unshared_counts = (
        keyed_members.mapInArrow(_shard_shingles, shard_schema)
        .groupBy("leader", "shard")
        .applyInArrow(
            _count_unshared_shingles, "leader long, text_key long, private long"
        )
        .groupBy("leader", "text_key")
        .agg(F.sum("private").alias("private"))
    )
    max_overlap = F.size("shingles") - F.coalesce("private", F.lit(0))
    return (
        keyed_members.join(unshared_counts, ["leader", "text_key"], "left")
        .filter(rule.reached(max_overlap, F.size("shingles") + max_overlap))
        .select(
            "leader",
            "doc_id",
            "with_leader",
            "shingles",
            max_overlap.alias("shareable"),
        )
    )


def _shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for leader in batch["leader"].unique():
            members = batch.filter(pc.equal(batch["leader"], leader))
            owners = members["text_key"].take(
                pc.list_parent_indices(members["shingles"])
            )
            shingles, owners = _find_shingle_owners(
                pc.list_flatten(members["shingles"]), owners
            )
            shard_ids = shingles % (
                1 + members["blocks"][0].as_py() // _BLOCKS_PER_SHARD
            )
            order = np.argsort(shard_ids)
            shards, starts = np.unique(shard_ids[order], return_index=True)
            offsets = pa.array([*starts, len(order)], pa.int32())
            yield pa.record_batch(
                {
                    "leader": pa.repeat(leader, len(shards)),
                    "shard": shards,
                    "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
                    "holders": pa.ListArray.from_arrays(offsets, owners[order]),
                }
            )


def _count_unshared_shingles(shard: pa.Table) -> pa.Table:
    _, owners = _find_shingle_owners(
        *(pc.list_flatten(shard[name]) for name in ("shingles", "holders"))
    )
    keys, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    leader = pa.repeat(shard["leader"][0], len(keys))
    return pa.table({"leader": leader, "text_key": keys, "private": counts})


def _find_shingle_owners(
    shingles: pa.Array, owners: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and their owners, using `_MULTIPLE_OWNERS` for repeated ones."""
    distinct, first_indices, counts = np.unique(
        shingles.to_numpy(), return_index=True, return_counts=True
    )
    return distinct, np.where(
        counts == 1, owners.to_numpy()[first_indices], _MULTIPLE_OWNERS
    )


def _link_across_blocks(members: DataFrame, rule: ShingleSimilarity) -> DataFrame:
    """Compare members not connected to their leader against the whole group, tile by tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids = tile["doc_id"].to_numpy()
        block_ids = tile["block"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        candidate_counts = (
            np.arange(len(ids))
            if is_diagonal
            else np.searchsorted(block_ids, block_ids)
        )
        shingle_sets = list(tile["shingles"].to_numpy())
        roots = _min_id_by_label(
            ids,
            rule.group(shingle_sets, tile["shareable"].to_numpy(), candidate_counts),
        )
        return pa.table({"doc_id": ids, "root": roots}).filter(roots != ids)

    is_disconnected = ~F.col("with_leader")
    n_shingles = F.size("shingles")
    block_counts = members.groupBy("leader").agg(
        _count_required_blocks(
            F.when(is_disconnected, n_shingles), TILE_BLOCK_DOCUMENTS
        ).alias("apart_blocks"),
        _count_required_blocks(
            F.when(~is_disconnected, n_shingles), TILE_BLOCK_DOCUMENTS
        ).alias("joined_blocks"),
    )
    tiles = replicate_to_tiles(
        join_skewed_groups(members, block_counts, ["leader"], "doc_id"),
        "doc_id",
        is_disconnected,
    )
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        link_tile, "doc_id long, root long"
    )


def _min_id_by_label(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
