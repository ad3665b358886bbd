"""Forecast each sector's daily headline volume as a recent level multiplied by a day-of-week seasonal factor."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    lit,
    median,
    try_divide,
    when,
)

from sector_signals.functions.numbers import sum_if
from sector_signals.operators.counts import fill_missing_days
from sector_signals.sources.scratch import materialize

LEVEL_WINDOW_DAYS = 28
SEASONALITY_WINDOW_WEEKS = 26


def forecast_volume(
    daily_counts: DataFrame,
    sector_ids: Sequence[str],
    start_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return the ``forecast``, a flat ``baseline`` and the ``actual`` count for ``horizon_days`` from ``start_date``.

    The forecast uses only earlier dates. All sectors share the day-of-week seasonality, which reflects publishing
    schedules rather than topics. The level is a median, making it robust to spikes, and excludes the days before
    a sector's first headline.
    """
    daily_counts = materialize(daily_counts)
    history = daily_counts.filter(col("date") < start_date)
    weekday_shares = array(
        *[
            sum_if(F.weekday("date") == weekday, "n") / F.sum("n")
            for weekday in range(7)
        ]
    )
    seasonality = (
        history.filter(
            col("date") >= start_date - timedelta(weeks=SEASONALITY_WINDOW_WEEKS)
        )
        .select(weekday_shares)
        .scalar()
    )
    seasonal_factor = 7 * get(seasonality, F.weekday("date"))

    first_seen_dates = history.groupBy("sector_id").agg(F.min("date").alias("since"))
    levels = (
        fill_missing_days(
            history,
            sector_ids,
            start_date - timedelta(days=LEVEL_WINDOW_DAYS),
            start_date - timedelta(days=1),
        )
        .join(first_seen_dates, "sector_id", "left")
        .withColumn(
            "adjusted",
            when(col("date") >= col("since"), try_divide("n", seasonal_factor)),
        )
        .groupBy("sector_id")
        .agg(avg("n").alias("baseline"), median("adjusted").alias("level"))
    )
    forecast = coalesce(col("level") * seasonal_factor, lit(0.0))
    horizon_df = fill_missing_days(
        daily_counts,
        sector_ids,
        start_date,
        start_date + timedelta(days=horizon_days - 1),
    ).join(levels, "sector_id")
    return horizon_df.select(
        "sector_id",
        "date",
        col("n").alias("actual"),
        "baseline",
        forecast.alias("forecast"),
    )
