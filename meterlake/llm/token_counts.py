"""Exact token counts. Tasks encode byte-balanced batches and return only the counts to Spark.

Short texts are counted in the task that reads them. Long texts are split at safe boundaries and
their pieces are repartitioned across the cluster, so neither task duration nor tokenizer memory
scales with the longest document.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.vocabularies import Vocabulary, read_vocabulary

PIECE_CHARS = 1 << 16
BATCH_BYTES = 1 << 20

_TEXT_KEY = ["doc_id", "version", "n_bytes"]
_PIECE_SCHEMA = (
    "doc_id long, version long, n_bytes long, place long, n_tokens long, text string"
)


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str,
    piece_chars: int = PIECE_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count the tokens in each document (`doc_id`, `text`) using the given tokenizer file.

    Returns `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_rows`. The counts match the tokenizer
    library's for the unsplit text, regardless of `piece_chars` and `batch_bytes`. The tokenizer
    file is only needed on the driver.

    Null and empty texts have 0 tokens. A span with no safe split point is encoded whole. Rows
    with the same id and text are deduplicated, with their count in `n_rows`. A null id is treated
    like any other id. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary_cls, content = read_vocabulary(tokenizer_path)
    broadcast_content = documents_df.sparkSession.sparkContext.broadcast(content)

    def count_or_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or vocabulary_cls(broadcast_content.value)
            is_long = pc.greater(pc.utf8_length(batch["text"]), piece_chars)
            yield _count_piece_tokens(
                batch.filter(pc.invert(is_long)), vocabulary, batch_bytes
            )
            for row in batch.filter(is_long).to_pylist():
                pieces = enumerate(_split_text(row["text"], vocabulary, piece_chars))
                rows = [
                    row | {"place": index, "text": piece} for index, piece in pieces
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def count_remaining_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            is_counted = pc.equal(batch["text"], "")
            yield batch.filter(is_counted)
            if len(pieces := batch.filter(pc.invert(is_counted))):
                vocabulary = vocabulary or vocabulary_cls(broadcast_content.value)
                yield _count_piece_tokens(pieces, vocabulary, batch_bytes)

    text = F.coalesce("text", F.lit(""))
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("version"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("place"),
        F.lit(0).cast("long").alias("n_tokens"),
        text.alias("text"),
    )
    return (
        texts_df.mapInArrow(count_or_split, _PIECE_SCHEMA)
        .repartition("doc_id", "version", "place")
        .mapInArrow(count_remaining_tokens, _PIECE_SCHEMA)
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sum("n_tokens").alias("total"),
            F.count_if(F.col("place") == 0).alias("n_rows"),
        )
        .select(
            "doc_id", "n_bytes", F.expr("total div n_rows").alias("n_tokens"), "n_rows"
        )
    )


def _split_text(text: str, vocabulary: Vocabulary, piece_chars: int) -> Iterator[str]:
    """Yield pieces that each end at the first safe split point after `piece_chars` characters.

    Each piece after the first overlaps the previous one by one character. Tokenizers treat the
    start of a text specially, so the overlap absorbs that effect; its tokens are subtracted later.
    """
    start = 0
    while start < len(text):
        positions = range(start + piece_chars, len(text))
        end = next(
            (i for i in positions if vocabulary.can_cut(text[i - 1], text[i])),
            len(text),
        )
        yield text[max(start - 1, 0) : end]
        start = end


def _count_piece_tokens(
    pieces: pa.RecordBatch, vocabulary: Vocabulary, batch_bytes: int
) -> pa.RecordBatch:
    """Return the pieces with `n_tokens` populated and `text` set to the empty string."""
    texts = pieces["text"]
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // batch_bytes
    )
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    counts = np.zeros(len(texts), np.int64)
    for start, end in itertools.pairwise([*batch_starts, len(texts)]):
        counts[start:end] = vocabulary.lengths(texts[start:end].to_pylist())
    if len(overlap_indices := np.flatnonzero(pieces["place"].to_numpy())):
        overlaps = pc.utf8_slice_codeunits(texts.take(overlap_indices), 0, 1)
        counts[overlap_indices] -= vocabulary.lengths(overlaps.to_pylist())
    key_columns = {name: pieces[name] for name in (*_TEXT_KEY, "place")}
    columns = key_columns | {"n_tokens": counts, "text": pa.repeat("", len(texts))}
    return pa.record_batch(columns, schema=pieces.schema)
