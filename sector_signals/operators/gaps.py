"""Momentum adjusted for gaps in news coverage, with a confidence interval.

A coverage gap looks like a period with no news, which biases naive momentum. This module imputes the missing article
counts from the rate on neighbouring days and from weekday and hourly seasonality. The interval width is calibrated
by backtesting the same estimator on observed weeks. Rates are never extrapolated across a change point, such as the
day on which a sector's coverage began.

A subject is a sector, or any other grouping key defined by the columns of ``subjects``. After the first aggregation
each subject has one row per hour of the horizon, regardless of article volume.
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta, timezone
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.window import WindowSpec

from sector_signals.clock import Clock
from sector_signals.functions.dates import (
    EPOCH,
    to_micros,
    add_duration,
    count_intervals_since,
)
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.numbers import round2
from sector_signals.operators.momentum import (
    BASE_DAYS,
    RECENT_DAYS,
    is_base,
    is_recent,
    window_sums,
    with_momentum,
)
from sector_signals.operators.slices import HITS_PER_REQUEST, SLICE_DAYS
from sector_signals.sources.scratch import materialize

# A day's rate is estimated from this many days on either side, of which at least MIN_DAYS should be observed.
NEIGHBOUR_WINDOW_DAYS = 10
MIN_DAYS = 3
# Minimum rate ratio and minimum log-likelihood gain for a change point. Both must be met.
CHANGE_POINT_FACTOR = 10
CHANGE_POINT_MIN_EVIDENCE = 50

_HOUR = timedelta(hours=1)
_DAYS_PER_WEEK = 7
_BASE_WINDOWS = BASE_DAYS / RECENT_DAYS


def find_coverage_gaps(
    unpacked_pages: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Return the ``[start, end)`` intervals of the horizon that none of a sector's searches covered.

    ``unpacked_pages`` is the output of ``unpack_pages``. A valid page covers its slice up to the request time, or
    only up to its last hit if it reached the hit limit.
    """
    truncated_at = when(count_if("is_hit") >= HITS_PER_REQUEST, F.max("seen_ts"))
    covered_until = least(
        add_duration("slice_start", timedelta(days=SLICE_DAYS)),
        "fetched_at",
        lit(clock.now),
        truncated_at,
    )
    coverage = (
        unpacked_pages.filter(
            col("reason").isNull() & col("sector_id").isin(list(sector_ids))
        )
        .groupBy("sector_id", "slice_start", "fetched_at", "page_id")
        .agg(covered_until.alias("until"))
        .filter("until > slice_start")
        .groupBy("sector_id", col("slice_start").alias("end"))
        .agg(F.max("until").alias("until"))
    )
    end_sentinels = build_sector_spine(unpacked_pages.sparkSession, sector_ids).select(
        "sector_id", lit(clock.now), lit(clock.now)
    )
    prev_coverage_end = F.max("until").over(
        _preceding_rows_window(["sector_id"], "end")
    )
    intervals = coverage.union(end_sentinels).withColumn(
        "start", greatest(prev_coverage_end, lit(clock.horizon_start))
    )
    return intervals.filter("start < end").select("sector_id", "start", "end")


def momentum_with_gaps(
    observed: DataFrame,
    gaps: DataFrame,
    subjects: DataFrame,
    clock: Clock,
    confidence: float = 0.9,
) -> DataFrame:
    """Return ``observed30``, ``observed90``, ``naive`` momentum, ``estimate``, ``low`` and ``high`` per subject.

    ``observed`` holds article counts ``n`` by ``seen_ts`` and ``date``. ``gaps`` lists the missing ``[start, end)``
    intervals of ``seen_ts``, which may overlap; ``lost_days`` is their duration within the momentum windows.
    Without gaps, all four momentum values are equal. Nothing is imputed for subjects with no observations.
    """
    keys = subjects.columns
    by_hour = observed.groupBy(
        *keys, "date", count_intervals_since("seen_ts", _HOUR).alias("hour")
    )
    hourly_counts = materialize(by_hour.agg(F.sum("n").alias("n")))
    window_totals = subjects.join(
        hourly_counts.groupBy(*keys).agg(*window_sums(clock)), keys, "left"
    ).fillna(0)
    naive = with_momentum(window_totals.withColumn("observed90", col("prior90")))
    # Articles dated on the run date, including those with a malformed timestamp, fall in neither window.
    daily = _daily_exposure(
        hourly_counts.filter(col("date") < clock.today), gaps, subjects, clock
    )
    stats = naive.join(
        _estimate_missing_articles(_split_at_change_point(daily, keys), keys, clock),
        keys,
    )
    ratios = _ratio_with_bounds(confidence)
    estimates = stats.withColumns(
        {name: greatest(ratio, lit(0)) - 1.0 for name, ratio in ratios.items()}
    )
    return estimates.select(
        *keys,
        col("count30").alias("observed30"),
        "observed90",
        "lost_days",
        col("momentum").alias("naive"),
        *[round2(col(name)).alias(name) for name in ratios],
    )


def _ratio_with_bounds(confidence: float) -> dict[str, Column]:
    """Return the ratio of recent to base article counts, with Fieller confidence bounds for the errors in both.

    The interval skews upward when the base is small, but is capped because the base is at least its observed value.
    """
    recent = col("count30") + col("lost30")
    prior = col("observed90") + col("lost90")
    base = greatest(rint(prior / _BASE_WINDOWS), lit(1))
    ratio = recent / base
    z_squared = NormalDist().inv_cdf((1 + confidence) / 2) ** 2
    scaled_recent_var = z_squared * col("variance30")
    scaled_cov = z_squared * col("covariance") / _BASE_WINDOWS
    scaled_base_var = z_squared * col("variance90") / _BASE_WINDOWS**2
    # Each bound's offset d from the ratio solves quadratic * d^2 = 2 * linear * d + constant.
    quadratic = base * base - scaled_base_var
    linear = ratio * scaled_base_var - scaled_cov
    constant = greatest(
        scaled_recent_var - 2 * ratio * scaled_cov + ratio * ratio * scaled_base_var,
        lit(0),
    )
    discriminant = linear * linear + quadratic * constant
    root_term = when(discriminant >= 0, linear + sqrt(discriminant))
    lower_margin = (
        when(root_term > 0, constant / root_term)
        .when(constant == 0, 0)
        .otherwise(ratio)
    )
    max_ratio = (recent + sqrt(scaled_recent_var)) / col("avg90")
    return {
        "estimate": ratio,
        "low": ratio - lower_margin,
        "high": least(when(quadratic > 0, ratio + root_term / quadratic), max_ratio),
    }


def _hourly_gap_shares(
    gaps: DataFrame, keys: Sequence[str], first_hour: int, last_hour: int
) -> DataFrame:
    """Compute the ``lost`` fraction of each hour. Overlapping gaps are trimmed to avoid double counting."""
    hour_micros, (start, end) = to_micros(_HOUR), (
        unix_micros(name) for name in ("start", "end")
    )
    trimmed_start = greatest(
        start,
        F.max(end).over(_preceding_rows_window(keys, "start")),
        lit(first_hour * hour_micros),
    )
    intervals = gaps.filter("start < end").select(
        *keys,
        trimmed_start.alias("start"),
        least(end, lit((last_hour + 1) * hour_micros)).alias("end"),
    )
    hours = sequence(
        *(
            call_function("div", micros, lit(hour_micros))
            for micros in (col("start"), col("end") - 1)
        )
    )
    overlap = least("end", (col("hour") + 1) * hour_micros) - greatest(
        "start", col("hour") * hour_micros
    )
    gap_hours = intervals.filter("start < end").withColumn("hour", explode(hours))
    return gap_hours.groupBy(*keys, "hour").agg(
        (F.sum(overlap) / hour_micros).alias("lost")
    )


def _daily_exposure(
    hourly_counts: DataFrame, gaps: DataFrame, subjects: DataFrame, clock: Clock
) -> DataFrame:
    """Compute each full day's article count ``n`` and ``seen`` and ``unseen`` exposure, in units of an average day."""
    keys = subjects.columns
    last_hour = (
        datetime.combine(clock.today, time(), timezone.utc) - EPOCH
    ) // _HOUR - 1
    first_hour = last_hour + 1 - 24 * (clock.horizon_days - 1)
    hourly_grid = (
        subjects.withColumn(
            "hour", explode(sequence(lit(first_hour).cast("bigint"), lit(last_hour)))
        )
        .join(
            hourly_counts.groupBy(*keys, "hour").agg(F.sum("n").alias("n")),
            [*keys, "hour"],
            "left",
        )
        .join(
            _hourly_gap_shares(gaps, keys, first_hour, last_hour),
            [*keys, "hour"],
            "left",
        )
        .fillna(0, ["n", "lost"])
        .withColumn("date", date_from_unix_date(floor(col("hour") / 24).cast("int")))
    )
    coverage = 1 - col("lost")
    subject_window = Window.partitionBy(*keys)

    def seasonal_factor(season: Column) -> Column:
        """Return the season's rate relative to the mean rate, with add-one smoothing for sparse subjects."""
        season_window = Window.partitionBy(*keys, season)
        expected = (
            F.sum(coverage).over(season_window)
            * F.sum("n").over(subject_window)
            / greatest(F.sum(coverage).over(subject_window), lit(1))
        )
        return (F.sum("n").over(season_window) + 1) / (expected + 1)

    weighted = hourly_grid.repartition(*keys).withColumn(
        "weight",
        seasonal_factor(col("hour") % 24) * seasonal_factor(weekday("date")) / 24,
    )
    return weighted.groupBy(*keys, "date").agg(
        F.sum("n").alias("n"),
        F.sum(coverage * col("weight")).alias("seen"),
        F.sum(col("lost") * col("weight")).alias("unseen"),
        avg("lost").alias("lost"),
    )


def _split_at_change_point(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``era``, which splits each subject's days at its most likely change point.

    A change point that could fall anywhere within a gap causes no split. Instead, ``doubtful`` counts the articles in
    that gap that depend on the exact date of the change.
    """
    subject_window = Window.partitionBy(*keys)
    preceding_window = _preceding_rows_window(keys, "date")
    (total_count, total_exposure), (count_before, exposure_before) = (
        [F.sum(name).over(window) for name in ("n", "seen")]
        for window in (subject_window, preceding_window)
    )
    segments = [
        (count_before, exposure_before),
        (total_count - count_before, total_exposure - exposure_before),
    ]

    def log_likelihood(article_count: Column, exposure: Column) -> Column:
        return coalesce(
            article_count * log(try_divide(article_count, exposure)), lit(0)
        )

    rates = [try_divide(*segment) for segment in segments]
    gain = sum(log_likelihood(*segment) for segment in segments) - log_likelihood(
        total_count, total_exposure
    )
    is_significant = (greatest(*rates) >= CHANGE_POINT_FACTOR * least(*rates)) & (
        gain >= CHANGE_POINT_MIN_EVIDENCE
    )
    has_min_exposure = (
        least(exposure_before, total_exposure - exposure_before)
        >= NEIGHBOUR_WINDOW_DAYS
    )
    is_observed = (
        greatest("lost", lag("lost").over(subject_window.orderBy("date"))) < 0.5
    )
    candidate = struct(
        gain,
        "date",
        "elapsed",
        is_observed.alias("was_seen"),
        F.abs(rates[1] - rates[0]).alias("step"),
    )
    scored = daily.withColumn("elapsed", exposure_before).withColumn(
        "change", when(is_significant & has_min_exposure, candidate)
    )
    change_point = col("change")
    is_change_in_gap = ~change_point["was_seen"] & (
        F.abs(col("elapsed") - change_point["elapsed"]) < 1
    )
    return scored.withColumn("change", F.max("change").over(subject_window)).select(
        *daily.columns,
        (change_point["was_seen"] & (col("date") >= change_point["date"])).alias("era"),
        when(is_change_in_gap, col("unseen") * change_point["step"])
        .otherwise(0)
        .alias("doubtful"),
    )


def _estimate_missing_articles(
    daily: DataFrame, keys: Sequence[str], clock: Clock
) -> DataFrame:
    """Estimate the missing article count in each momentum window, with the error variances and covariance.

    The error has two components: randomness in the gap's true count, and sampling noise in the days used to estimate
    its rate. Both are modelled as Poisson and scaled by the overdispersion measured on observed weeks. The share of
    ``doubtful`` articles is assumed to be uniformly distributed.
    """
    segment_window = Window.partitionBy(*keys, "era")

    def rolling_sum(value: Column | str, radius: int = NEIGHBOUR_WINDOW_DAYS) -> Column:
        return F.sum(value).over(
            segment_window.orderBy("date").rowsBetween(-radius, radius)
        )

    def smoothed_rate(article_count: Column, exposure: Column) -> Column:
        """Estimate the rate, padding exposure up to ``MIN_DAYS`` at the mean rate so long gaps can still be imputed."""
        mean_rate = F.sum("n").over(segment_window) / greatest(
            F.sum("seen").over(segment_window), lit(1)
        )
        return (
            article_count + (pad_exposure(exposure) - exposure) * mean_rate
        ) / pad_exposure(exposure)

    def pad_exposure(exposure: Column) -> Column:
        return greatest(exposure, lit(MIN_DAYS))

    week_count = rolling_sum("n", _DAYS_PER_WEEK // 2)
    week_exposure = rolling_sum("seen", _DAYS_PER_WEEK // 2)
    neighbour_count = rolling_sum("n") - week_count
    neighbour_exposure = rolling_sum("seen") - week_exposure
    daily_rates = daily.withColumns(
        {
            "level": smoothed_rate(rolling_sum("n"), rolling_sum("seen")),
            "pull": col("unseen") / pad_exposure(rolling_sum("seen")),
            "miss": (
                week_count
                - week_exposure * smoothed_rate(neighbour_count, neighbour_exposure)
            )
            ** 2,
            "chance": week_exposure
            * (1 + week_exposure / pad_exposure(neighbour_exposure)),
        }
    )
    window_flags = {
        "30": is_recent(clock).cast("int"),
        "90": is_base(clock).cast("int"),
    }
    weighted = daily_rates.withColumns(
        {
            f"pull{name}": rolling_sum(col("pull") * in_window)
            for name, in_window in window_flags.items()
        }
    )

    squared_residual = try_divide("miss", col("chance") * col("level"))
    residual_weight = when(squared_residual.isNotNull(), col("seen"))
    dispersion = greatest(
        try_divide(F.sum(squared_residual * residual_weight), F.sum(residual_weight)),
        lit(1),
    )
    missing_counts = {
        name: F.sum(col("unseen") * col("level") * in_window)
        for name, in_window in window_flags.items()
    }

    def covariance(window_a: str, window_b: str) -> Column:
        sampling_cov = F.sum(
            col(f"pull{window_a}") * col(f"pull{window_b}") * col("seen") * col("level")
        )
        change_point_cov = (
            F.sum(col("doubtful") * window_flags[window_a])
            * F.sum(col("doubtful") * window_flags[window_b])
            / 12
        )
        return (
            dispersion
            * (sampling_cov + (missing_counts[window_a] if window_a == window_b else 0))
            + change_point_cov
        )

    return weighted.groupBy(*keys).agg(
        F.sum(col("lost") * sum(window_flags.values())).alias("lost_days"),
        *[count.alias(f"lost{name}") for name, count in missing_counts.items()],
        *[covariance(name, name).alias(f"variance{name}") for name in window_flags],
        covariance(*window_flags).alias("covariance"),
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
