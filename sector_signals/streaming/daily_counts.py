"""Streaming headline counts per sector and day, updated as late rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    lit,
    nullif,
    unix_date,
)

from sector_signals.functions.dates import month_start, to_utc_date
from sector_signals.operators.matching import match_sectors
from sector_signals.settings import Sector
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.runner import process_available_batches

SEEN_HEADLINES_SCHEMA = "sector_id string, seq bigint, date date, domain string"
COUNTS_SCHEMA = (
    "sector_id string, date date, headlines bigint, headlines_7d bigint, outlets bigint"
)
TRAILING_DAYS = 7


def update_daily_counts(
    headlines: DataFrame, sectors: Sequence[Sector], out_dir: str
) -> DataFrame:
    """Recompute the counts for days with incoming headlines, and return the full daily counts table.

    Each headline is stored once per sector, without its text. This allows redelivered rows to be
    deduplicated at any time and keeps the distinct outlet counts exact.
    """
    spark = headlines.sparkSession
    seen_headlines = StoredTable(
        spark, f"{out_dir}/sector_sightings", SEEN_HEADLINES_SCHEMA, month_start("date")
    )
    counts = StoredTable(spark, f"{out_dir}/daily_counts", COUNTS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        months = seen_headlines.partitions_of(incoming)
        seen_headlines.append(
            incoming.join(
                seen_headlines.read(months), ["sector_id", "seq"], "left_anti"
            )
        )
        counts.replace(
            _recompute_counts(counts.read(), seen_headlines.read(months), incoming),
            batch_id=batch_id,
        )

    matched = match_sectors(headlines, sectors).withColumn(
        "date", to_utc_date("seen_ts")
    )
    process_available_batches(
        matched.select(*seen_headlines.schema.names), counts, process_batch
    )
    return counts.read()


def _recompute_counts(
    counts: DataFrame, seen_headlines: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return ``counts`` with each sector and day in ``incoming`` recomputed and the trailing sums updated."""
    key_columns = ["sector_id", "date"]
    # Safe to broadcast: at most one row per configured sector and calendar day.
    affected_keys = broadcast(incoming.select(*key_columns).distinct())
    recomputed = (
        seen_headlines.join(affected_keys, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("headlines"),
            count_distinct(nullif("domain", lit(""))).alias("outlets"),
        )
    )
    trailing_window = (
        Window.partitionBy("sector_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    unchanged = counts.drop("headlines_7d").join(
        affected_keys, key_columns, "left_anti"
    )
    return unchanged.unionByName(recomputed).withColumn(
        "headlines_7d", F.sum("headlines").over(trailing_window)
    )
