"""Mixing sources to target weights by capped water-filling, with built-in functions only.

A source's target is its weight's share of the budget, but never more than a number of epochs of
what it has. What the capped sources cannot take is shared again among the others. A target of
2.4 epochs takes every document twice, and a third time in seeded order until 0.4 of the source's
words are reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.spreading import (
    join_unskewed_groups,
    join_skewed_groups,
    with_global_index,
    with_prefix_sum,
)
from meterlake.sources.scratch import Scratch, materialize


class Mixer:
    """The documents (`doc_id`, `source`, `text`) of a corpus, measured once for any mix.

    A document's `size` is its number of words, 0 for a null or blank text. A null source is a
    source like any other. Every row is a document, with or without an id; rows that repeat both
    id and text are taken equally often. Other columns play no part, and no rows give no rows.
    """

    def __init__(self, documents: DataFrame, seed: int = 0):
        self._documents = documents
        self._draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
        size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        self._sizes = materialize(
            documents.select(
                "doc_id", "source", size.cast("long").alias("size"), self._draw
            )
        )
        self.sources = materialize(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def plan(
        self, weights: DataFrame, max_epochs: float, budget_share: float = 1.0
    ) -> DataFrame:
        """Per source: `source_size`, `target`, whole `epochs`, and the `last_draw` taken again.

        The sources share `budget_share` of all words by their `weight` in `weights`. Repeated
        weights add up, and a source without a positive one gives nothing. If every source
        reaches `max_epochs`, the rest of the budget stays unused. The words taken are within half
        a document of the target, and no document is taken more than `max_epochs` rounded up.
        """
        summed = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = join_unskewed_groups(self.sources, summed, ["source"]).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
        with Scratch(weights.sparkSession) as scratch:
            weighted = scratch.keep(weighted)
            target = _allocate_word_budget(weighted, budget_share)
            epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
            targets = weighted.select(
                "source", "source_size", target.alias("target"), epochs.alias("epochs")
            )
            return materialize(
                join_unskewed_groups(targets, self._last_draws(targets), ["source"])
            )

    def allot(self, plan: DataFrame) -> DataFrame:
        """Per document: `source`, `size`, `source_size`, `target` and its number of `copies`."""
        return _join_by_source(self._sizes, plan).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def sample(self, plan: DataFrame) -> DataFrame:
        """The mixed corpus: each input row, with all its columns, as often as the plan takes it."""
        rows = self._documents.select(F.struct("*").alias("row"), "source", self._draw)
        repeats = F.explode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
        return _join_by_source(rows, plan).select("row", repeats).select("row.*")

    def _last_draws(self, targets: DataFrame) -> DataFrame:
        """Where each source's partial epoch ends: with the last document that fits by half."""
        ordered = with_prefix_sum(
            self._sizes.drop("doc_id"), "source", "draw", F.col("size")
        )
        remainder = F.col("target") - F.col("epochs") * F.col("source_size")
        return (
            _join_by_source(ordered, targets)
            .filter(F.col("total_before") + F.col("size") / 2 < remainder)
            .groupBy("source")
            .agg(F.max("draw").alias("last_draw"))
        )


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """The weights of `cycle`, over and over, for the sources in code point order, null last."""
    placed = with_global_index(sources.select("source"), F.asc_nulls_last("source"))
    return placed.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def _allocate_word_budget(sources: DataFrame, budget_share: float) -> Column:
    """A source's target. The words per unit of weight rise until no further source is capped."""
    level, n_capped = 0.0, -1
    while True:
        capped = F.col("weight") * level > F.col("cap")
        totals = sources.agg(
            F.count_if(capped).alias("n_capped"),
            (F.sum("source_size") * budget_share).alias("budget"),
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).alias("capped_words"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_capped == n_capped or not totals.open_weight:
            return F.least("cap", F.col("weight") * level)
        n_capped = totals.n_capped
        level = max(level, (totals.budget - totals.capped_words) / totals.open_weight)


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _join_by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    return join_skewed_groups(rows, per_source, ["source"], "draw", "left")
