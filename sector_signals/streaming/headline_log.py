"""Append-only log of raw streamed headlines, which can be reprocessed with any clock or configuration.

The log and the articles derived from it use the same partition key: the two-day bucket of ``seendate``, which all
duplicates of a headline share. The bucket is used only if ``seendate`` is within a day of ``seen_ts``, so partitions
can be pruned by ``seen_ts`` range without a scan. The few other rows go to one fallback partition that is never pruned.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from sector_signals.functions.dates import to_micros, parse_timestamp, to_utc_date
from sector_signals.operators.articles import (
    MALFORMED_TIMESTAMP_BUCKET,
    timestamp_bucket_name,
)
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.runner import process_available_batches

SEENDATE_TOLERANCE = timedelta(days=1)


def log_headlines(headlines: DataFrame, folder: str) -> StoredTable:
    """Append each new file in the stream to the log exactly once, and return the log."""
    log = StoredTable(
        headlines.sparkSession,
        folder,
        SCHEMAS["raw_articles"],
        day_partition(),
        compact=True,
    )
    process_available_batches(
        headlines, log, lambda batch, batch_id: log.append(batch, batch_id=batch_id)
    )
    return log


def day_partition() -> Column:
    """Return the partition expression for rows with ``seendate`` and ``seen_ts`` columns."""
    diff_micros = F.abs(
        unix_micros(parse_timestamp("seendate")) - unix_micros("seen_ts")
    )
    return when(
        diff_micros <= to_micros(SEENDATE_TOLERANCE), timestamp_bucket_name("seendate")
    ).otherwise(MALFORMED_TIMESTAMP_BUCKET)


def article_partition() -> Column:
    """Return ``day_partition`` for dated articles, without reparsing a ``seendate`` whose date matches ``seen_ts``."""
    is_same_day = ~col("date_imputed") & (col("date") == to_utc_date("seen_ts"))
    return when(is_same_day, col("stamp_days")).otherwise(day_partition())


def prune_partitions_by_time(
    partitions: Iterable[str], bound_a: datetime, bound_b: datetime
) -> set[str]:
    """Return the partitions that may contain a ``seen_ts`` between the two bounds, given in either order."""
    padded_bounds = (
        min(bound_a, bound_b) - SEENDATE_TOLERANCE,
        max(bound_a, bound_b) + SEENDATE_TOLERANCE,
    )
    first_bucket, last_bucket = (
        f"{ts.year:04d}{ts.month:02d}{ts.day // 2:02d}" for ts in padded_bounds
    )
    return {name for name in partitions if first_bucket <= name <= last_bucket} | {
        MALFORMED_TIMESTAMP_BUCKET
    }
