import numpy as np

from meterlake.llm import embedding_dedup
from meterlake.llm.embedding_dedup import HyperplaneLSH, find_similar_vectors
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, reference_components


def reference_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_matches_brute_force_on_clusters_duplicates_and_chain(
    spark_without_broadcast, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SCREEN_VECTORS", 100)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    noise_scales = np.repeat([0.25, 0.05, 0.12], [200, 150, 100])[:, None]
    centroids = rng.normal(size=16) + np.repeat([0, 0, 0.3], [200, 150, 100])[:, None]
    clustered = centroids + noise_scales * rng.normal(size=(450, 16))
    angles = np.arange(12) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    unclustered = rng.normal(size=(200, 16))
    vectors = np.vstack(
        [chain, clustered, clustered[[0] * 60 + [1, 2]], unclustered]
    ).astype(np.float32)
    labels = np.where(
        np.arange(len(vectors)) < 12, 0, rng.integers(2, size=len(vectors))
    )
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )

    result_df = find_similar_vectors(
        make_input_df(spark_without_broadcast, "embeddings", rows), 0.93, "label"
    )
    assert collect_sorted(result_df) == reference_dedup(vectors, labels)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    """With a block size of 1, pairwise comparison would require a billion tiles."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 1)
    vectors = 1 + np.random.default_rng(3).normal(scale=0.02, size=(15_000, 8))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_similar_vectors(
        make_input_df(spark, "embeddings", rows), 0.93, "label"
    )
    assert collect_sorted(result_df.groupBy("n_links", "component_id").count()) == [
        (14_999, 0, 15_000)
    ]


def test_invalid_vectors_and_mismatched_labels_or_dimensions_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0, 0.0], 1)
    ]
    singletons += [
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0], 2),
        ([-1.0, -1.0], 1),
    ]
    rows = [(-1, [1e30, 1e30], 1), (-2, [1e-30, 1.1e-30], 1), (-2, [1e-30, 1.1e-30], 1)]
    rows += [
        (None, [1.0, 1.0], 1),
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
    ]

    actual = collect_sorted(
        find_similar_vectors(make_input_df(spark, "embeddings", rows), 0.93, "label")
    )
    assert actual[:2] == [(-2, 1, -2, True), (-1, 1, -2, False)]
    assert actual[2:] == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(singletons))
    ]


def test_lsh_sized_for_a_billion_vectors_maintains_recall_at_threshold():
    lsh = HyperplaneLSH.sized_for(10**9, threshold=0.93, miss=1e-2)
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(2000, 64, 2)))[0]
    left = bases[..., 0]
    right = bases @ [0.93, np.sqrt(1 - 0.93**2)]
    recall = (lsh.signs(left)[1] == lsh.signs(right)[1]).any(axis=1).mean()
    assert lsh.bits == 22
    assert recall >= 0.98
