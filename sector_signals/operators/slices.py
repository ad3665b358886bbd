"""Weekly search slices of the horizon, with per-slice ingestion metrics."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit, sequence

from sector_signals.clock import Clock
from sector_signals.functions.dates import count_intervals_since
from sector_signals.functions.literals import build_sector_spine
from sector_signals.operators.articles import (
    FEED_ORDER,
    articles_from_hits,
    filter_to_horizon,
)
from sector_signals.operators.pages import select_hits, unpack_pages
from sector_signals.scaling.ordering import top_n_per_key
from sector_signals.sources.scratch import materialize

SLICE_DAYS = 7
HITS_PER_REQUEST = 250

_SLICE_KEY = ["sector_id", "slice"]


def slice_number(timestamp: Column | str, clock: Clock) -> Column:
    """Return the slice index of a timestamp, which is negative before the horizon starts."""
    return count_intervals_since(
        timestamp, timedelta(days=SLICE_DAYS), clock.horizon_start
    ).cast("int")


def assign_horizon_slices(headlines: DataFrame, clock: Clock) -> DataFrame:
    """Filter headlines to the horizon and add their zero-based ``slice`` index."""
    return filter_to_horizon(headlines, clock).withColumn(
        "slice", slice_number("seen_ts", clock)
    )


def cap_per_slice(
    sliced_headlines: DataFrame, limit: int = HITS_PER_REQUEST
) -> DataFrame:
    """Simulate the search service's limit: keep the earliest hits per sector and slice, and count those dropped."""
    hits = sliced_headlines.select(*_SLICE_KEY, "seq", "seen_ts").distinct()
    dropped_counts = hits.groupBy(*_SLICE_KEY).agg(
        greatest(count("*") - limit, lit(0)).alias("dropped")
    )
    earliest_hits = top_n_per_key(hits, _SLICE_KEY, FEED_ORDER, limit)
    return earliest_hits.join(dropped_counts, _SLICE_KEY).select(
        *_SLICE_KEY, "rank", "seq", "seen_ts", "dropped"
    )


def ingest_funnel(
    pages: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Count requested, failed and likely truncated pages, and received and retained hits, per sector and slice.

    In the report, a failed request is indistinguishable from a week without news. ``gap`` tells them apart.
    """
    unpacked = materialize(
        unpack_pages(pages)
        .drop("body")
        .withColumn("slice", slice_number("slice_start", clock))
    )
    page_stats = (
        unpacked.groupBy(*_SLICE_KEY, "page_id", "reason")
        .agg(count_if("is_hit").alias("hits"))
        .groupBy(*_SLICE_KEY)
        .agg(
            count("*").alias("pages"),
            count("reason").alias("failed_pages"),
            count_if(col("hits") >= HITS_PER_REQUEST).alias("full_pages"),
            F.sum("hits").alias("received"),
        )
    )
    articles = articles_from_hits(select_hits(unpacked, "slice"), clock, ["slice"])
    article_counts = articles.groupBy(*_SLICE_KEY).agg(count("*").alias("kept"))
    slices = sequence(lit(0), lit(ceil(clock.horizon_days / SLICE_DAYS) - 1))
    return (
        build_sector_spine(pages.sparkSession, sector_ids)
        .withColumn("slice", explode(slices))
        .join(page_stats, _SLICE_KEY, "left")
        .join(article_counts, _SLICE_KEY, "left")
        .fillna(0)
        .withColumn(
            "kept_total",
            F.sum("kept").over(Window.partitionBy("sector_id").orderBy("slice")),
        )
        .withColumn("gap", col("received") == 0)
    )
