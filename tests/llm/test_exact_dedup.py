import random
import re
from collections import defaultdict

from meterlake.llm import spreading
from meterlake.llm.exact_dedup import (
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, random_text


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_normalizes_only_ascii_whitespace_and_compares_long_texts_in_full(spark):
    long_text = random_text(200_000, seed=1)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\r\n\x0b\x0c b",
        "a\xa0b",
        " a b",
        "A b",
        "\0",
        "\0\0",
    ]
    rows = list(
        enumerate(
            [*texts, long_text, long_text.replace(" ", "\n "), long_text + "!"],
            start=-3,
        )
    )
    result_df = find_exact_duplicates(make_input_df(spark, "documents", rows[::-1]))
    assert collect_sorted(result_df.drop("n_rows")) == reference_dedup(rows)


def test_chunked_fingerprint_matches_full_text_hash(spark):
    texts = ["", "é", "1234567", "12345678", "\U0001f50c" * 9, random_text(300, seed=2)]
    documents_df = make_input_df(spark, "documents", list(enumerate(texts)) * 2)
    actual = collect_sorted(
        compute_fingerprints(documents_df, chunk_bytes=7), "doc_id", "fingerprint"
    )
    assert actual == [
        (n, int.from_bytes(text.encode()) % MODULUS) for n, text in enumerate(texts)
    ]


def test_handles_fingerprint_collisions_and_skewed_groups(
    spark_without_broadcast, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_BROADCAST_ROWS", 0)
    texts = [
        "same start, end a",
        "same start, end c",
        "same start, end e",
        "Same start, end a",
    ]
    rows = list(
        enumerate(random.Random(3).choices(texts, weights=[20, 3, 1, 1], k=400))
    )
    documents_df = make_input_df(spark_without_broadcast, "documents", rows)
    result_df = find_exact_duplicates(documents_df, chunk_bytes=5, modulus=2)
    assert collect_sorted(result_df.drop("n_rows")) == reference_dedup(rows)


def test_dedup_keeps_one_full_row_per_text_and_preserves_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (4, None),
        (5, ""),
    ]
    documents_df = make_input_df(spark, "documents", [*rows, (None, "a"), (None, "a")])
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted(deduped_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, None, 1, 3, 4)
    ]
