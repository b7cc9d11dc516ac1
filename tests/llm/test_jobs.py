from functools import partial

import pytest

from meterlake.catalog import discover_jobs
from meterlake.check_sql import build_check_sql
from meterlake.cli import build_parser
from meterlake.llm import jobs
from meterlake.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import write_corpus

JOBS = discover_jobs(jobs)


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_tables_produce_empty_results(spark, tmp_path):
    def count_output_rows(job) -> int:
        return job(spark, source).toArrow().num_rows

    source = write_corpus(tmp_path)
    assert (
        run_concurrently(
            spark, [partial(count_output_rows, job) for job in JOBS.values()]
        )
        == [0] * 10
    )


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    expected = run_sql(build_check_sql("exact_duplicates"), source)
    assert_same_rows(jobs.exact_duplicates(spark, source), expected)


def test_job_parameters_are_exposed_as_cli_options():
    arguments = [
        "source_mix",
        "--source",
        "in",
        "--weights",
        "3",
        "1",
        "--max-epochs",
        "2",
    ]
    options = build_parser(JOBS).parse_args(arguments)
    assert (options.weights, options.max_epochs) == ([3.0, 1.0], 2.0)
