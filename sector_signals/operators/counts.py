"""Article counts by day, month and event type, all derived from a single pass over the articles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    date_format,
    explode,
    lit,
)

from sector_signals.functions.dates import (
    explode_date_range,
    explode_dates,
    month_label,
    month_start,
)
from sector_signals.functions.literals import build_sector_spine

SERIES_MONTHS = 6


def daily_counts(articles: DataFrame, *extra_keys: str) -> DataFrame:
    """Count articles per sector and ``date`` as ``n``. Days with no articles are omitted."""
    return articles.groupBy("sector_id", "date", *extra_keys).agg(count("*").alias("n"))


def fill_missing_days(
    daily: DataFrame, sector_ids: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return daily counts for exactly the given sectors and date range, filling gaps with zero."""
    spine = build_sector_spine(daily.sparkSession, sector_ids).withColumn(
        "date", explode_date_range(start, end)
    )
    return spine.join(daily, ["sector_id", "date"], "left").fillna(0)


def monthly_counts(daily: DataFrame) -> DataFrame:
    """Sum daily counts per sector and ``month``. Months with no counts are omitted."""
    return daily.groupBy("sector_id", month_start("date").alias("month")).agg(
        F.sum("n").alias("n")
    )


def monthly_series(
    monthly: DataFrame, sector_ids: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Return zero-filled counts for the given sectors and months, with the display label ``mes``."""
    spine = build_sector_spine(monthly.sparkSession, sector_ids).withColumn(
        "month", explode_dates(months)
    )
    filled = spine.join(monthly, ["sector_id", "month"], "left").fillna(0)
    return filled.select("sector_id", "month", month_label("month").alias("mes"), "n")


def event_mix(daily_by_type: DataFrame) -> DataFrame:
    """Sum article counts per sector and event type across all input days. Types with no articles are omitted."""
    return daily_by_type.groupBy("sector_id", "tipo").agg(F.sum("n").alias("n"))


def count_rollup(daily_by_type: DataFrame) -> DataFrame:
    """Roll up counts by day, by month and overall, per event type and for 'all' types, with each type's share."""
    periods = create_map(
        lit("day"),
        date_format("date", "yyyy-MM-dd"),
        lit("month"),
        date_format("date", "yyyy-MM"),
        lit("all"),
        lit("all"),
    )
    period_total = F.max("articles").over(Window.partitionBy("sector_id", "period"))
    return (
        daily_by_type.select(
            "sector_id", "tipo", "n", explode(periods).alias("grain", "period")
        )
        .withColumn("tipo", explode(array("tipo", lit("all"))))
        .groupBy("sector_id", "grain", "period", "tipo")
        .agg(F.sum("n").alias("articles"))
        .withColumn("share", col("articles") / period_total)
    )
