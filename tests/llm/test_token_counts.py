import base64
import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from meterlake.llm import jobs
from meterlake.llm.token_counts import count_tokens
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, random_text, write_corpus

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *(
        "the",
        "in",
        "ternation",
        "al",
        "'s",
        "12",
        "345",
        ".",
        ";",
        "é",
        "e\u0301",
        "漢字",
        "😀",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "▁",
        "\0",
        "<s>",
        "<|endoftext|>",
    ),
]


def reference_encoder(name: str):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, path.read_bytes().splitlines())
    return tiktoken.Encoding(
        name,
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens={},
    ).encode_ordinary


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    "name",
    [
        SENTENCEPIECE_MODEL,
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rng = random.Random(1)
    texts = [None, "", " ", " " * 100, "x" * 500, random_text(300, seed=1)]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    documents_df = make_input_df(spark, "documents", list(enumerate(texts)))
    encode = reference_encoder(name)
    assert collect_sorted(
        count_tokens(documents_df, name, piece_chars=2, batch_bytes=100)
    ) == [
        (doc_id, len((text or "").encode()), len(encode(text or "")), 1)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.usefixtures("tokenizer_dir")
def test_counts_duplicate_rows_and_allows_null_or_non_unique_ids(spark):
    long_text = random_text(150_000, seed=2)
    rows = [(1, long_text), (1, long_text), (1, "a b"), (None, "a"), (None, "a")]
    counts_df = count_tokens(
        make_input_df(spark, "documents", rows), SENTENCEPIECE_MODEL
    ).drop("n_bytes")
    assert collect_sorted(counts_df) == [
        (None, 1, 2),
        (1, 2, 1),
        (1, len(reference_encoder(SENTENCEPIECE_MODEL)(long_text)), 2),
    ]


@pytest.mark.usefixtures("tokenizer_dir")
def test_token_limit_is_inclusive(spark, tmp_path):
    source = write_corpus(
        tmp_path, documents=[(n, " ".join("a" * n)) for n in (4096, 4097)]
    )
    counts_df = jobs.document_token_counts(spark, source)
    assert collect_sorted(counts_df) == [
        (4096, 8191, 4096, False),
        (4097, 8193, 4097, True),
    ]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="known tokenizer files"):
        count_tokens(make_input_df(spark, "documents", []), "vocabulary.txt")
