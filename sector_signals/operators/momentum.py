"""News momentum: the last 30 days compared with the 30-day average of the preceding 90 days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    rint,
    sqrt,
    unix_date,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.numbers import round2, sum_if
from sector_signals.operators.counts import fill_missing_days

RECENT_DAYS = 30
BASE_DAYS = 90
LOOK_BACK_DAYS = RECENT_DAYS + BASE_DAYS
FLAT_BAND = 0.1


def is_recent(clock: Clock, day: str = "date") -> Column:
    """Return whether a date falls in the last 30 days. The run date is incomplete, so it is excluded."""
    return col(day).between(clock.days_ago(RECENT_DAYS), clock.days_ago(1))


def is_base(clock: Clock, day: str = "date") -> Column:
    """Return whether a date falls in the 90-day baseline window preceding the recent window."""
    return col(day).between(
        clock.days_ago(LOOK_BACK_DAYS), clock.days_ago(RECENT_DAYS + 1)
    )


def window_sums(clock: Clock, amount: Column | str = "n") -> list[Column]:
    """Build the sum aggregates for the recent (``count30``) and baseline (``prior90``) windows. Requires ``date``."""
    return [
        sum_if(is_recent(clock), amount).alias("count30"),
        sum_if(is_base(clock), amount).alias("prior90"),
    ]


def window_counts(
    daily: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Compute ``count30`` and ``prior90`` for every sector from the daily counts ``n``."""
    sums = daily.groupBy("sector_id").agg(*window_sums(clock))
    return (
        build_sector_spine(daily.sparkSession, sector_ids)
        .join(sums, "sector_id", "left")
        .fillna(0)
    )


def label_trend(momentum: Column, threshold: float = FLAT_BAND) -> Column:
    """Return 'up' or 'down' if the absolute momentum strictly exceeds ``threshold``, otherwise 'flat'."""
    return (
        when(momentum > threshold, "up")
        .when(momentum < -threshold, "down")
        .otherwise("flat")
    )


def with_momentum(counts: DataFrame, prefix: str = "") -> DataFrame:
    """Replace ``prior90`` with ``avg90``, ``momentum`` and ``trend``; ``prefix`` applies to all column names.

    The baseline is rounded to an integer of at least 1, so an entity with no news scores -1. The trend is derived
    from the rounded momentum to stay consistent with the displayed value.
    """
    count30, prior90, avg90, momentum, trend = (
        prefix + name for name in ("count30", "prior90", "avg90", "momentum", "trend")
    )
    baseline = greatest(
        rint(col(prior90) / (BASE_DAYS / RECENT_DAYS)).cast("bigint"), lit(1)
    )
    return (
        counts.withColumn(avg90, baseline)
        .withColumn(momentum, col(count30) / col(avg90) - 1.0)
        .withColumn(momentum, round2(col(momentum)))
        .withColumn(trend, label_trend(col(momentum)))
        .drop(prior90)
    )


def momentum_history(
    daily: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Compute each sector's momentum and trend duration for every day whose look-back window fits in the horizon."""
    sector_window = Window.partitionBy("sector_id").orderBy("date")
    counts = fill_missing_days(
        daily, sector_ids, clock.days_ago(clock.horizon_days), clock.today
    ).select(
        "sector_id",
        "date",
        F.sum("n").over(sector_window.rowsBetween(-RECENT_DAYS, -1)).alias("count30"),
        F.sum("n")
        .over(sector_window.rowsBetween(-LOOK_BACK_DAYS, -RECENT_DAYS - 1))
        .alias("prior90"),
    )
    scores = with_momentum(
        counts.filter(col("date") > clock.days_ago(clock.horizon_days - LOOK_BACK_DAYS))
    )
    trend_changed = ~col("trend").eqNullSafe(lag("trend").over(sector_window))
    trend_days = datediff("date", F.max("turned_on").over(sector_window)) + 1
    return scores.withColumn("turned_on", when(trend_changed, col("date"))).select(
        "sector_id",
        col("date").alias("as_of"),
        "count30",
        "avg90",
        "momentum",
        "trend",
        trend_days.alias("trend_days"),
    )


def detect_news_bursts(
    daily: DataFrame,
    clock: Clock,
    history_days: int = 28,
    num_stddevs: int = 3,
    min_articles: int = 5,
) -> DataFrame:
    """Find complete days when a sector's count is over ``num_stddevs`` standard deviations above its trailing mean.

    The comparison uses integer arithmetic: a count exactly at the threshold is not a burst, and
    rounding error in a square root could push it to either side.
    """
    trailing_window = (
        Window.partitionBy("sector_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    count = col("n").cast("decimal(16,0)")
    total = coalesce(F.sum(count).over(trailing_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(trailing_window), lit(0))
    stats = daily.select(
        "sector_id",
        "date",
        col("n").alias("articles"),
        total.alias("total"),
        (count * history_days - total).alias("excess"),
        (sum_of_squares * history_days - total * total).alias("spread"),
    )
    scaled_excess = col("excess")
    scaled_variance = col("spread")
    return stats.filter(
        col("date").between(
            clock.days_ago(clock.horizon_days - history_days - 1), clock.days_ago(1)
        )
        & (col("articles") >= min_articles)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * num_stddevs**2)
    ).select(
        "sector_id",
        "date",
        "articles",
        (col("total").cast("double") / history_days).alias("baseline"),
        (sqrt(scaled_variance) / history_days).alias("deviation"),
    )
