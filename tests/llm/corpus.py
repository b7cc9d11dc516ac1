"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "version start chunk keep_id kept n_rows root value digest leader block size draw copies "
    "target epochs weight row score label blob rules place n_bytes bucket count _salt odd.name"
).split()

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build the named input table in Arrow, filling omitted trailing columns with nulls."""
    records = [dict(zip(_SCHEMAS[name], row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build the named input DataFrame, with extra columns to expose column name collisions."""
    return with_clashing_columns(spark.createDataFrame(table(name, rows)).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("mine").alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a source directory. Tables without supplied rows are empty."""
    for name in _SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def random_words(count: int, seed: int) -> list[str]:
    """Generate a prose-like mix of a few frequent stop words and many rare words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé or il nd".split()
    return [
        (
            rng.choice(["the", "of", "and", "to,", "in."])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_words(words: list[str], n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones and return the joined text."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


def reference_components(node_ids, edges) -> dict:
    """Map each node to the smallest ID in its connected component, using naive relabelling."""
    components = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components
