"""Batch and streaming readers for the raw feeds.

A source location stores each feed in one of three formats, tried in this order:

- the table `landing/<feed>`, written by a landing job;
- the delivered file `<utility>/<feed>.csv` (batch only);
- the file or folder `<feed>.parquet`, which already includes the ingestion metadata columns.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.cells import null_if_missing
from meterlake.session import run_concurrently
from meterlake.sources.csv_files import read_feed_csv
from meterlake.sources.feeds import FEEDS, Feed
from meterlake.sources.folders import Folder, build_glob, file_stream
from meterlake.sources.splits import read_with_small_splits
from meterlake.sources.warehouse import Table, Warehouse


class RawFeeds:
    """Raw DataFrames for a set of feeds, each loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Sequence[Feed],
        load_feed: Callable[[Feed], DataFrame],
        source: str | None = None,
    ):
        self.spark = spark
        self.feeds = tuple(feeds)
        self._open = cache(load_feed)
        self._source = source

    @classmethod
    def of(cls, spark: SparkSession, feed_dfs: Mapping[Feed, DataFrame]) -> Self:
        """Create an instance from DataFrames that the caller has already loaded."""
        return cls(spark, list(feed_dfs), lambda feed: conform(feed_dfs[feed], feed))

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
    ) -> Self:
        return cls(spark, feeds, partial(_read_feed, spark, source), source)

    @classmethod
    def stream(
        cls,
        spark: SparkSession,
        source: str,
        entity: str,
        files_per_batch: int | None = None,
        feeds: Sequence[Feed] = FEEDS,
    ) -> Self:
        """Read the entity's feeds as Parquet file streams, and the others as static DataFrames."""

        def load_feed(feed: Feed) -> DataFrame:
            if feed.entity == entity:
                return _stream_feed(spark, source, feed, files_per_batch)
            return _read_feed(spark, source, feed)

        return cls(spark, feeds, load_feed, source)

    def of_utility(self, *utility_ids: str) -> Self:
        if unknown := set(utility_ids) - set(self.utility_ids):
            raise ValueError(
                f"Unknown utility {min(unknown)}; expected one of {self.utility_ids}"
            )
        feeds = [feed for feed in self.feeds if feed.utility_id in utility_ids]
        return type(self)(self.spark, feeds, self._open, self._source)

    def before(self, cutoff_date: date) -> Self:
        """Filter the feeds to rows with a drop date before `cutoff_date`."""
        is_earlier = F.col("drop_date") < cutoff_date
        return type(self)(
            self.spark, self.feeds, lambda feed: self[feed].filter(is_earlier)
        )

    @property
    def utility_ids(self) -> list[str]:
        return list(dict.fromkeys(feed.utility_id for feed in self.feeds))

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open(feed)

    def landed(self, feed: Feed) -> Table | None:
        """Return the feed's landing table, or None if the feed is not read from one."""
        table = self._source and Warehouse(self.spark, self._source).table(
            feed.landing_table
        )
        return table if table and table.exists() else None

    def items(self, entity: str) -> list[tuple[Feed, DataFrame]]:
        """Return each utility's (feed, DataFrame) pair for the entity."""
        feeds = [feed for feed in self.feeds if feed.entity == entity]
        dfs = run_concurrently(
            self.spark, [partial(self._open, feed) for feed in feeds]
        )
        return list(zip(feeds, dfs, strict=True))


def conform(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the metadata columns, plus the source columns as strings with missing values null."""
    names = feed.checked_header(df.columns, also_required=feed.receipt_types)
    source_columns = [
        (
            null_if_missing(name)
            if name in names
            else F.lit(None).cast("string").alias(name)
        )
        for name in feed.columns
    ]
    return df.toDF(*names).select(*feed.receipt_types, *source_columns)


def feed_files_fingerprint(spark: SparkSession, source: str) -> str | None:
    """Fingerprint the feed files at `source` to detect changes. Return None if there are none."""
    folder = Folder(spark, source)
    layouts = [(feed.landing_table, feed.csv_path, feed.parquet_path) for feed in FEEDS]
    paths = [
        f"{folder.path}/{name}"
        for names in layouts
        for name in names
        if folder.holds(name)
    ]
    if not paths:
        return None
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{} files with checksum {}".format(
        *files_df.agg(F.count("*"), checksum).first()
    )


def _read_feed(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    landing_table = Warehouse(spark, source).table(feed.landing_table)
    if landing_table.exists():
        return landing_table.read()
    if Folder(spark, source).holds(feed.csv_path):
        return conform(read_feed_csv(spark, source, feed), feed)
    schema = _declared_schema(spark, source, feed)
    path = f"{source}/{feed.parquet_path}"
    df = read_with_small_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )
    return conform(df, feed)


def _stream_feed(
    spark: SparkSession, source: str, feed: Feed, files_per_batch: int | None
) -> DataFrame:
    landing_table = Warehouse(spark, source).table(feed.landing_table)
    if landing_table.exists():
        return landing_table.stream(files_per_batch)
    schema = _declared_schema(spark, source, feed)
    path = build_glob(source, [feed.parquet_path])
    df = read_with_small_splits(
        spark,
        lambda session: file_stream(session, files_per_batch)
        .schema(schema)
        .parquet(path),
    )
    return conform(df, feed)


def _declared_schema(spark: SparkSession, source: str, feed: Feed) -> str:
    """Build the feed's DDL schema, using the column names as stored in its Parquet files.

    Spark fills declared columns that are missing from a file with nulls. That is only acceptable
    for optional columns, so the stored schema is validated for the required ones first.
    """
    stored_columns = spark.read.parquet(f"{source}/{feed.parquet_path}").columns
    names = feed.checked_header(stored_columns, also_required=feed.receipt_types)
    stored_names = dict(zip(names, stored_columns, strict=True))
    types = {**feed.receipt_types, **dict.fromkeys(feed.columns, "string")}
    return ", ".join(
        f"`{stored_names.get(name, name)}` {dtype}" for name, dtype in types.items()
    )
