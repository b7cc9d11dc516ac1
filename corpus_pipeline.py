"""Build training batches from raw documents: filter, deduplicate (exact and near), mix and pack.

Each stage takes the session, the previous stage's output, and the directory of input tables. All
but the last return documents with their columns unchanged. See the operators' docstrings for how
null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import jobs
from meterlake.llm.exact_dedup import drop_exact_duplicates
from meterlake.llm.mixing import Mixer, assign_cyclic_weights
from meterlake.llm.near_dedup import drop_near_duplicates
from meterlake.llm.packing import pack_batches
from meterlake.llm.quality import QualityClassifier
from meterlake.llm.shingles import ShingleSimilarity
from meterlake.llm.token_counts import count_tokens
from meterlake.sources.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If there are no labels, all rows are kept."""
    labels = jobs.read_table("labels", spark, sf_dir).filter(~jobs.held_out())
    return docs.filter(
        QualityClassifier.fit(docs, labels).score("text") >= jobs.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, ShingleSimilarity(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their id."""
    mixer = Mixer(docs)
    weights = assign_cyclic_weights(mixer.sources, jobs.SOURCE_WEIGHTS)
    return mixer.sample(mixer.plan(weights, jobs.MAX_EPOCHS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each copy's sequences to batches. A text with no tokens gets a row but no batch."""
    return pack_batches(count_tokens(docs, jobs.PACKING_TOKENIZER), repeats="n_rows")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the batches.

    Each stage's output is written to shared storage as Parquet and deleted once the next stage's
    output has been written.
    """
    docs = jobs.read_table("documents", spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
