import random

import pytest

from meterlake.llm import jobs
from meterlake.llm.mixing import Mixer, assign_cyclic_weights
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, write_corpus


def make_weights_df(spark, weights: list[tuple]):
    return spark.createDataFrame(weights, "source string, weight double")


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, tmp_path):
    """With a 1000-word budget, "B" is capped first and "a" only after receiving excess from "B"."""
    sizes = {"B": 10, "a": 70, "é": 320, None: 600}
    rows = [
        ("one\ttwo\n" * 5, name)
        for name, size in sizes.items()
        for _ in range(size // 10)
    ]
    source = write_corpus(tmp_path, documents=[(n, *row) for n, row in enumerate(rows)])
    mix_df = (
        jobs.source_mix(spark, source)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert collect_sorted(mix_df) == [
        (None, 600, pytest.approx(760 * 5 / 6), 630),
        ("B", 10, 30, 30),
        ("a", 70, 210, 210),
        ("é", 320, pytest.approx(760 / 6), 130),
    ]


def test_skewed_allocation_is_deterministic_and_within_half_a_document_of_target(
    spark_without_broadcast,
):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(0, 40), rng.choice("aaabcd")) for n in range(3000)]
    documents_df = make_input_df(spark_without_broadcast, "documents", rows)

    def allocate(df, seed):
        mixer = Mixer(df, seed)
        return mixer.allot(
            mixer.plan(assign_cyclic_weights(mixer.sources, [5, 2, 1]), max_epochs=2.2)
        )

    allocation_df = allocate(documents_df, seed=0)
    for _, group in allocation_df.toPandas().groupby("source"):
        assert abs((group["size"] * group.copies).sum() - group.target.iloc[0]) <= 20
        assert group.copies.max() - group.copies.min() == 1
    assert collect_sorted(
        allocate(documents_df.repartition(7), seed=0)
    ) == collect_sorted(allocation_df)
    assert collect_sorted(allocate(documents_df, seed=1)) != collect_sorted(
        allocation_df
    )


def test_weights_cycle_in_code_point_order_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [
        *sorted(f"{prefix}{n}" for prefix in "aBé\uff21\U0001f600" for n in range(100)),
        None,
    ]
    sources_df = session.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    weights = dict(collect_sorted(assign_cyclic_weights(sources_df, [5, 2, 1])))
    assert [weights[name] for name in names] == [5, 2, 1] * 167


def test_upsamples_full_rows_from_positively_weighted_sources_only(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "a\xa0b", None), (2, None, "x")]
    rows += [(3, "w " * 300_000, "unweighted"), (4, " ", "blank"), (5, "a", "negative")]
    documents_df = make_input_df(spark, "documents", rows)
    mixer = Mixer(documents_df)
    weights = [("x", 1.0), ("x", 1.0), (None, 1.0), ("blank", 1.0), ("negative", -1.0)]
    plan_df = mixer.plan(make_weights_df(spark, weights), max_epochs=3)

    assert dict(collect_sorted(plan_df.where("target > 0"), "source", "target")) == {
        None: 3,
        "x": 12,
    }
    sample_df = mixer.sample(plan_df)
    assert sample_df.columns == documents_df.columns
    assert collect_sorted(sample_df, "doc_id") == [None] * 3 + [1] * 6 + [2] * 3
