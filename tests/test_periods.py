import pytest
from pyspark.sql import functions as F

from meterlake.functions.periods import Period
from meterlake.functions.times import to_utc_timestamp_ntz

CODES = [
    "s",
    "min",
    "h",
    "D",
    "W",
    "W-WED",
    "W-MON",
    "M",
    "Q",
    "Q-JAN",
    "Q-NOV",
    "Y",
    "Y-JUN",
]


@pytest.mark.parametrize("code", CODES)
def test_bucket_boundaries_match_pandas_periods(spark, code):
    timestamp = F.timestamp_micros(F.col("id") * 1_234_567_891_011)
    period = Period.named(code)
    start = period.start_of(timestamp)
    columns = [
        to_utc_timestamp_ntz(ts) for ts in (timestamp, start, period.end_of(start))
    ]
    buckets_df = spark.range(-500, 1500).select(*columns).toDF("at", "start", "end")
    actual = buckets_df.toArrow().to_pandas()

    expected = actual["at"].dt.to_period(code).dt
    assert actual["start"].tolist() == expected.start_time.tolist()
    assert actual["end"].tolist() == expected.end_time.dt.floor("us").tolist()


def test_names_and_codes_are_interchangeable():
    assert Period.named("week-wed") == Period.named("W-WED") == Period("week", "WED")


@pytest.mark.parametrize("name", ["2D", "fortnight", "day-MON", "W-JAN", ""])
def test_rejects_unknown_periods(name):
    with pytest.raises(ValueError):
        Period.named(name)
