import numpy as np
import pyarrow as pa
import pytest

from meterlake.operators.quantiles import exact_quantiles, value_counts

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(3)
    return {
        "wide": rng.normal(size=3000) * 10.0 ** rng.integers(-200, 200, 3000),
        "narrow": 1 + rng.random(3000) * 1e-11,
        "mostly zero": np.where(rng.random(3000) < 0.6, 0, rng.normal(size=3000)),
        "pair": np.array([-1.0, 4.0]),
        None: np.array([2.5]),
    }


@pytest.fixture(scope="module")
def readings(spark, groups):
    rows = [
        {"series": name, "value": value}
        for name in groups
        for value in [*groups[name], None]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("max_values_per_group", [40, 100_000])
def test_grouped_quantiles_match_numpy_for_any_group_limit(
    readings, groups, max_values_per_group
):
    counts_df = value_counts(readings, ["series"])
    actual = dict(
        exact_quantiles(
            counts_df, ["series"], PROBABILITIES, max_values_per_group
        ).collect()
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-15
        )


def test_ungrouped_quantiles_match_numpy(readings, groups):
    actual = (
        exact_quantiles(value_counts(readings), (), PROBABILITIES, 5000)
        .first()
        .quantiles
    )
    expected = np.quantile(np.concatenate(list(groups.values())), PROBABILITIES)
    np.testing.assert_allclose(actual, expected, rtol=1e-15)
