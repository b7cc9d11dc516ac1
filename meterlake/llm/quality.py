"""Quality classifier using pooled random-indexing word vectors and a small calibrated network.

The word vectors are learned from all documents. Only the network is fitted on a bounded sample.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from meterlake.llm.network import Network
from meterlake.llm.word_vectors import (
    POOLED_DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> Self:
        """Train on `documents_df` (`doc_id`, `text`) and `labels_df` (`doc_id`, `quality`).

        The network is trained on at most `max_examples` labelled documents, sampled by a seeded
        hash of the id, with about 0.5 kB of features each. Training is deterministic.

        Labels other than 0 and 1, labels with a null id or no matching document, and ids with
        conflicting labels are dropped. Rows that share an id count as one example. Unless both
        classes remain, every text gets the same score, which is 0.5 if no labels remain. Other
        columns are ignored.
        """
        sc = documents_df.sparkSession.sparkContext
        vectors = sc.broadcast(learn_word_vectors(documents_df, seed))

        @F.arrow_udf(ArrayType(FloatType()))
        def embed_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(pool_word_vectors(vectors.value, texts)), pa.list_(pa.float32())
            )

        sample_hash = F.xxhash64(F.lit(seed), "doc_id")
        sample_df = (
            labels_df.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
            .filter("label = highest")
            .join(documents_df.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_hash)
            .limit(max_examples)
        )
        examples = (
            documents_df.select("doc_id", "text")
            .join(F.broadcast(sample_df), "doc_id")
            .select(
                sample_hash.alias("draw"), "label", embed_texts("text").alias("inputs")
            )
            .groupBy("draw", "label")
            .agg(F.min("inputs").alias("inputs"))
            .toArrow()
            .sort_by("draw")
        )
        features = (
            examples["inputs"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        labels = examples["label"].to_numpy()
        return cls(
            vectors, Network.fit(features.reshape(-1, POOLED_DIMENSIONS), labels, seed)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null counts as empty."""
        vectors, network = self.vectors, self.network

        @F.arrow_udf(DoubleType())
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(vectors.value, texts)),
                pa.float64(),
            )

        return quality_score(text)
