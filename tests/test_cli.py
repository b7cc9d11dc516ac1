from datetime import UTC, date, datetime

import pytest

from meterlake import cli
from meterlake.catalog import JOBS
from tests.feeds import reading, collect_sorted, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize(
    "command, option, expected",
    [
        ("peak_on_day --today 2024-05-02", "today", date(2024, 5, 2)),
        (
            "dq_time_range --cutoff 2021-01-01",
            "cutoff",
            datetime(2021, 1, 1, tzinfo=UTC),
        ),
        ("approx_value_quantiles --percents 5 95", "percents", [5, 95]),
        ("land_monthly_drops --drop-date 2024-02-03", "drop_date", date(2024, 2, 3)),
        ("quality_gate --allowed-rise 0.5", "allowed_rise", 0.5),
        ("build_usage_fact", "access_level", "external"),
    ],
)
def test_options_are_parsed_as_job_parameter_types(command, option, expected):
    options = cli.build_parser().parse_args([*command.split(), "--source", "anywhere"])
    assert getattr(options, option) == expected


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_save_as_writes_result_to_parquet(spark, tmp_path):
    source = write_source(
        tmp_path / "in", utility1_intervals=[reading(at="2024-01-20T10:00:00Z")]
    )
    args = ["summary_hourly", "--source", source, "--bucket", "M"]
    assert cli.main([*args, "--save-as", f"{tmp_path}/result"]) == 0
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted(saved_df, "bucket_start") == [datetime(2024, 1, 1)]


def test_fail_unless_exits_nonzero_on_failed_check(tmp_path, capsys):
    source = write_source(tmp_path, utility1_intervals=[reading(meter="unlisted")])
    assert (
        cli.main(
            ["release_check_verdicts", "--source", source, "--fail-unless", "passed"]
        )
        == 1
    )
    assert "unknown_meter" in capsys.readouterr().out


def test_fail_unless_exits_nonzero_on_null_check_result():
    def null_check_job(spark, source):
        """Return a single null check result."""
        return spark.sql("SELECT CAST(NULL AS BOOLEAN) AS passed")

    args = ["undecided", "--source", "anywhere", "--fail-unless", "passed"]
    assert cli.main(args, {"undecided": null_check_job}) == 1


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["location_usage_lookup", "--source", "anywhere"])
    assert "required: --utility-id, --service-point-id" in capsys.readouterr().err
