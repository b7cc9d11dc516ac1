import pytest

import corpus_pipeline
from meterlake.sources.scratch import materialize
from tests.feeds import collect_sorted
from tests.llm.corpus import (
    replace_words,
    make_input_df,
    random_text,
    random_words,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [(n, random_text(200, n), "abc"[n % 3]) for n in range(60)]
    low_quality = [
        (n, "!! ".join(random_words(200, n)).upper(), "a") for n in range(60, 90)
    ]
    duplicates = [high_quality[0], (100, high_quality[1][1].replace(" ", "  "), "a")]
    near_duplicates = [(101, replace_words(random_words(200, 2), 2, seed=1), "b")]
    rows_with_nulls = [
        (102, random_text(200, 102), None),
        (None, random_text(200, 103), "a"),
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    source = write_corpus(tmp_path, labels=labels)

    df = input_df = make_input_df(
        spark,
        "documents",
        high_quality + low_quality + duplicates + near_duplicates + rows_with_nulls,
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, source))
        ids_by_stage[name] = collect_sorted(df, "doc_id")

    assert ids_by_stage["quality"] == [None, 0, *range(60), 100, 101, 102]
    assert ids_by_stage["exact_dedup"] == [None, *range(60), 101, 102]
    assert ids_by_stage["near_dedup"] == [None, *range(60), 102]
    assert ids_by_stage["mixing"].count(102) == 3
    assert len(ids_by_stage["mixing"]) == pytest.approx(62, abs=2)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("texts", [[], [None, "", " ", random_text(100_000, seed=1)]])
def test_pipeline_handles_empty_tables_and_empty_or_very_long_texts(
    spark, tmp_path, texts
):
    batches_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted(batches_df.select("doc_id").distinct()) == (
        [0, 2, 3] if texts else []
    )
