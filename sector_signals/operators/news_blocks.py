"""Build the report's ``news`` and ``feed`` blocks, one row per sector."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    desc,
    map_from_entries,
    struct,
)

from sector_signals.clock import Clock
from sector_signals.functions.lists import collect_ordered_list
from sector_signals.operators.counts import (
    SERIES_MONTHS,
    daily_counts,
    event_mix,
    monthly_counts,
    monthly_series,
)
from sector_signals.operators.labels import filter_relevant
from sector_signals.operators.momentum import window_counts, with_momentum
from sector_signals.scaling.ordering import top_n_per_key
from sector_signals.sources.scratch import materialize

FEED_LENGTH = 8
FEED_FIELDS = ("dia", "source", "title", "tipo", "empresas", "valor")


def latest_feed(
    relevant: DataFrame, arrival_cols: Sequence[str], length: int = FEED_LENGTH
) -> DataFrame:
    """Return each sector's latest titled articles with their ``rank``, breaking date ties by earliest arrival."""
    latest = top_n_per_key(
        relevant.filter(col("title").isNotNull()),
        ["sector_id"],
        [desc("date"), *arrival_cols],
        length,
    )
    return latest.withColumn("dia", date_format("date", "dd/MM"))


def feed_days(daily: DataFrame, length: int = FEED_LENGTH) -> DataFrame:
    """Return each ``date`` that a sector's ``latest_feed`` needs, based on its relevant article counts ``n``."""
    newer_count = F.sum(F.sum("n")).over(
        Window.partitionBy("sector_id").orderBy(desc("date"))
    ) - F.sum("n")
    return (
        daily.groupBy("sector_id", "date")
        .agg(newer_count.alias("later"))
        .filter(col("later") < length)
        .drop("later")
    )


def build_feed_block(feed: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect each sector's ``latest_feed`` rows into the ``feed`` array, ordered by rank."""
    return feed.groupBy("sector_id").agg(
        collect_ordered_list("rank", struct(*FEED_FIELDS, *extra_fields)).alias("feed")
    )


def build_news_block(
    scores: DataFrame, series: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Nest momentum, the monthly series and the event mix into the ``news`` struct."""
    sector_series = series.groupBy("sector_id").agg(
        collect_ordered_list("month", struct("mes", "n")).alias("serie")
    )
    sector_events = event_counts.groupBy("sector_id").agg(
        collect_ordered_list("tipo", struct("tipo", "n")).alias("eventos")
    )
    news = struct(
        col("count30").alias("count"),
        "avg90",
        "momentum",
        "trend",
        "serie",
        map_from_entries(coalesce("eventos", array())).alias("eventos"),
    )
    return (
        scores.join(sector_series, "sector_id")
        .join(sector_events, "sector_id", "left")
        .select("sector_id", news.alias("news"))
    )


def sector_news(
    labelled: DataFrame,
    sector_ids: Sequence[str],
    clock: Clock,
    arrival_cols: Sequence[str],
    enrich_feed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build ``news`` and ``feed`` for every sector. ``labelled`` is scanned twice, so it should be materialized.

    Feed items include ``arrival_cols`` so they can be traced back to their articles. ``enrich_feed`` adds
    feed-only columns and receives only the feed rows.
    """
    relevant = filter_relevant(labelled)
    latest = latest_feed(relevant, arrival_cols)
    latest = enrich_feed(materialize(latest)) if enrich_feed else latest
    return build_news_and_feed(
        materialize(daily_counts(relevant, "tipo")),
        latest,
        sector_ids,
        clock,
        arrival_cols,
    )


def build_news_and_feed(
    daily: DataFrame,
    latest: DataFrame,
    sector_ids: Sequence[str],
    clock: Clock,
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Build the ``sector_news`` output from materialized counts by day and event type, plus ``latest_feed`` rows."""
    # One row per sector, day and type regardless of article volume, so use a single partition to avoid more shuffles.
    daily = daily.coalesce(1)
    news = build_news_block(
        with_momentum(window_counts(daily, sector_ids, clock)),
        monthly_series(
            monthly_counts(daily), sector_ids, clock.last_months(SERIES_MONTHS)
        ),
        event_mix(daily),
    )
    feed = build_feed_block(latest, *arrival_cols)
    return news.join(feed, "sector_id", "left").withColumn(
        "feed", coalesce("feed", array())
    )


def news_metric_columns() -> list[Column]:
    """Return the ``news`` momentum metrics and the ``seq`` values of the ``feed`` items as top-level columns."""
    momentum_cols = [
        col("news")[name].alias(name) for name in ("avg90", "momentum", "trend")
    ]
    return [
        col("news.count").alias("count30"),
        *momentum_cols,
        col("feed.seq").alias("feed_seqs"),
    ]
