"""Read delivered CSV files and assign each row an arrival sequence number.

Files of any size are read with Spark's text source, which splits them across tasks.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.model import ORIGINAL_DROP
from meterlake.operators.joins import SMALL_SALT_FACTOR, lookup
from meterlake.sources.csv_records import SPLIT_KEY, feed_records
from meterlake.sources.feeds import Feed
from meterlake.sources.folders import Folder, build_glob, file_stream
from meterlake.sources.scratch import Scratch

# Deliveries can also be provided as this table, with one row per line of each file.
INBOX_TABLE = "inbox_lines.parquet"
INBOX_SCHEMA = "line_seq bigint, file_path string, line_text string"

# Size of the `arrival_seq` range reserved per day, far above any feed's daily volume.
_ARRIVALS_PER_DAY = 10**14


def read_feed_csv(
    spark: SparkSession,
    root: str,
    feed: Feed,
    drop_date: date | None = None,
    drop_kind: str = ORIGINAL_DROP,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read `<root>/<utility>/<feed>.csv` into string columns as one drop, dated today by default.

    The path is a file, or a directory of files that share a header and arrived in name order.
    Lines may end in LF, CRLF or CR, and line breaks within fields are preserved. `arrival_seq`
    is ordered by drop date, then by position within the drop.
    """
    drop_date = drop_date or date.today()
    scratch = scratch or Scratch(spark)
    text = F.concat("value", F.lit("\n"))
    has_bare_cr = text.contains("\r") & text.rlike(r"\r[^\n]")
    line_array = F.when(has_bare_cr, F.split(text, r"(?<=\r)(?!\n)")).otherwise(
        F.array(text)
    )
    raw_lines = _with_file_metadata(
        spark.read.text(f"{root}/{feed.csv_path}", lineSep="\n")
    )
    start_seq = (drop_date - date(1970, 1, 1)).days * _ARRIVALS_PER_DAY
    lines = raw_lines.select(*SPLIT_KEY, F.explode(line_array).alias("line_text"))
    records = feed_records(number_lines(lines, scratch, start_seq), feed, scratch)
    return records.withColumns(
        {"drop_date": F.lit(drop_date), "drop_kind": F.lit(drop_kind)}
    )


def has_inbox_table(spark: SparkSession, source: str) -> bool:
    return Folder(spark, source).holds(INBOX_TABLE)


def read_inbox(spark: SparkSession, source: str) -> DataFrame:
    """Read lines from the inbox table at `source`, falling back to all files under that path.

    In the fallback, each file also gets one null line so that zero-byte files are not missed.
    """
    if has_inbox_table(spark, source):
        return spark.read.schema(INBOX_SCHEMA).parquet(f"{source}/{INBOX_TABLE}")
    lines = spark.read.text(str(source), recursiveFileLookup=True).toDF("line_text")
    file_paths = pa.table({"file_path": pa.array(lines.inputFiles(), pa.string())})
    numbered_lines = number_lines(_with_file_metadata(lines), Scratch(spark)).drop(
        "block_start"
    )
    return numbered_lines.unionByName(
        spark.createDataFrame(file_paths), allowMissingColumns=True
    )


def stream_inbox_table(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    reader = file_stream(spark, files_per_batch).schema(INBOX_SCHEMA)
    return reader.parquet(build_glob(source, [INBOX_TABLE]))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream lines from files arriving under `folder`, to be numbered per micro-batch."""
    lines = file_stream(spark, files_per_batch).text(
        str(folder), recursiveFileLookup=True
    )
    return _with_file_metadata(lines.toDF("line_text"))


def number_lines(lines: DataFrame, scratch: Scratch, start_seq: int = 0) -> DataFrame:
    """Assign lines from a file scan a consecutive `line_seq` from `start_seq`, in file order.

    Only the per-split counts are sorted, never the lines. The lines are materialized first,
    because a second scan could produce different splits if the cluster resizes.
    """
    staged = scratch.keep_packed(
        lines.withColumn("row", F.monotonically_increasing_id())
    )
    prior_line_count = F.sum("lines").over(Window.orderBy(*SPLIT_KEY)) - F.col("lines")
    split_offsets = scratch.keep(
        staged.groupBy(*SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.min("row").alias("first_row"))
        .select(
            *SPLIT_KEY,
            (prior_line_count - F.col("first_row") + start_seq).alias("shift"),
        )
    )
    joined = lookup(
        staged, split_offsets, SPLIT_KEY, spread=SMALL_SALT_FACTOR, spread_by=["row"]
    )
    return joined.select(
        (F.col("row") + F.col("shift")).alias("line_seq"), *SPLIT_KEY, "line_text"
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the input split's `file_path` and `block_start`. `df` must come directly from a scan."""
    return df.withColumns(
        {"file_path": F.input_file_name(), "block_start": F.input_file_block_start()}
    )
