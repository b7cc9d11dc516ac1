"""Jobs that apply each corpus operator to a full table with production settings.

`source` is a directory of Parquet tables: `documents`, `labels`, `pages` and `embeddings`.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.embedding_dedup import find_similar_vectors
from meterlake.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from meterlake.llm.html_text import main_text
from meterlake.llm.mixing import Mixer, assign_cyclic_weights
from meterlake.llm.near_dedup import find_near_duplicates
from meterlake.llm.packing import pack_batches
from meterlake.llm.quality import QualityClassifier
from meterlake.llm.secret_scan import BASE_RULES, scan_for_secrets
from meterlake.llm.shingles import ShingleSimilarity
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.warc.pages import archive_pages, index_pages
from meterlake.sources.warehouse import Warehouse

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"


def read_table(name: str, spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out to test the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that duplicate an earlier document after whitespace normalization."""
    documents = read_table("documents", spark, source)
    digests = documents.select(
        "doc_id", F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(documents).drop("n_rows").join(digests, "doc_id")


def length_bucketed_batches(
    spark: SparkSession,
    source: str,
    tokenizer: str = PACKING_TOKENIZER,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Pack all documents into training batches, bucketed by length to minimize padding."""
    token_counts = count_tokens(read_table("documents", spark, source), tokenizer)
    return pack_batches(
        token_counts, max_length, n_buckets, batch_tokens, repeats="n_rows"
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed a context length."""
    counts = count_tokens(read_table("documents", spark, source), tokenizer)
    return counts.drop("n_rows").withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(
    spark: SparkSession, source: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train the quality classifier on labels outside the holdout set and score every document."""
    documents = read_table("documents", spark, source)
    train_labels = read_table("labels", spark, source).filter(~held_out())
    score = QualityClassifier.fit(documents, train_labels).score("text")
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def archived_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive all pages as a new WARC crawl and return an index built by reading it back."""
    crawl_path = (
        f"{Warehouse(spark, output).location}/archives/crawl-{uuid.uuid4().hex}"
    )
    archive_pages(read_table("pages", spark, source), crawl_path, min_revisit_bytes)
    return index_pages(spark, crawl_path)


def source_mix(
    spark: SparkSession,
    source: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words sampled per document, cycling `weights` over the sources."""
    mixer = Mixer(read_table("documents", spark, source), seed)
    allocations = mixer.allot(
        mixer.plan(assign_cyclic_weights(mixer.sources, weights), max_epochs)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return find_similar_vectors(
        read_table("embeddings", spark, source), threshold, within="label"
    )


def secret_findings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Reruns with the same `output` only scan new texts.

    Spans are formatted as `kind:start:end`. The counts and the digest cover only the base rules.
    """
    scan_cache = Warehouse(spark, output).table("secrets/ledger")
    scanned = scan_for_secrets(
        read_table("documents", spark, source), ["doc_id"], scan_cache
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(_filter_findings([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_findings(kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article of every web page, without the furniture around it."""
    pages = read_table("pages", spark, source)
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Group documents by word shingle similarity and mark each group's smallest id as kept."""
    rule = ShingleSimilarity(shingle_words, threshold)
    return find_near_duplicates(read_table("documents", spark, source), rule)


def _filter_findings(kinds: list[str]) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(kinds))


def _format_spans(findings: Column) -> Column:
    def format_span(finding: Column) -> Column:
        return F.format_string(
            "%s:%d:%d", finding["kind"], finding["start"], finding["end"]
        )

    return F.array_join(F.transform(findings, format_span), ",")
