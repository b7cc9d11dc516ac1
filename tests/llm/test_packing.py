import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.packing import find_optimal_boundaries, pack_batches
from tests.feeds import collect_sorted
from tests.llm.corpus import with_clashing_columns


def make_lengths_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, n_tokens long")
    )


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count
        * (min(boundary for boundary in boundaries if boundary >= length) - length)
        for length, count in histogram.items()
    )


def min_padding(histogram: dict[int, int], n_buckets: int) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    candidates = itertools.combinations(
        shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
    )
    return min(
        padding(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert padding(histogram, boundaries) == min_padding(histogram, n_buckets)


def test_packs_each_token_once_and_fills_batches(spark_without_broadcast):
    rng = random.Random(1)
    rows = [(doc_id, rng.choice([7, rng.randint(1, 70)])) for doc_id in range(900)]
    lengths_df = make_lengths_df(spark_without_broadcast, rows)
    packed_df = pack_batches(lengths_df, max_length=20, n_buckets=3, batch_tokens=100)
    packed_pdf = packed_df.toPandas()

    assert packed_pdf.groupby("doc_id").n_tokens.sum().to_dict() == dict(rows)
    assert packed_pdf.padding.sum() == min_padding(Counter(packed_pdf.n_tokens), 3)
    assert sorted(set(packed_pdf.batch_id)) == list(
        range(packed_pdf.batch_id.max() + 1)
    )
    for length, bucket in packed_pdf.groupby("bucket_length"):
        *full_batches, last_batch = [
            sorted(batch.slot) for _, batch in bucket.groupby("batch_id")
        ]
        assert all(slots == list(range(100 // length)) for slots in full_batches)
        assert (
            last_batch == list(range(len(last_batch)))
            and len(last_batch) * length <= 100
        )
    assert packed_pdf.groupby("batch_id").bucket_length.nunique().max() == 1
    assert collect_sorted(
        pack_batches(lengths_df.repartition(5), 20, 3, 100)
    ) == collect_sorted(packed_df)


def test_preserves_duplicates_null_ids_and_empty_documents(spark):
    rows = [(1, 5), (1, 5), (None, 4), (2, 0), (3, None), (4, -1)]
    packed_df = pack_batches(
        make_lengths_df(spark, rows), max_length=4, n_buckets=2, batch_tokens=8
    )
    assert collect_sorted(
        packed_df, "doc_id", "copy", "token_start", "n_tokens", "bucket_length"
    ) == [
        (None, 0, 0, 4, 4),
        *(
            (1, copy, start, size, size)
            for copy in (0, 1)
            for start, size in ((0, 4), (4, 1))
        ),
        *((doc_id, 0, 0, 0, None) for doc_id in (2, 3, 4)),
    ]


def test_packs_all_tokens_of_heavily_repeated_and_very_long_documents(spark):
    lengths_df = spark.createDataFrame(
        [(1, 10, 9000), (2, 10**7, 1)], ["doc_id", "n_tokens", "times"]
    )
    packed_pdf = pack_batches(lengths_df, repeats="times").toPandas()
    assert packed_pdf.n_tokens.sum() == 90_000 + 10**7
    assert sorted(packed_pdf[packed_pdf.doc_id == 1]["copy"]) == list(range(9000))


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(make_lengths_df(spark, []), max_length=10, batch_tokens=9)
