"""Signals that combine company and sector news with company registry data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lead,
    lit,
    posexplode,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import explode_dates, to_utc_date, week_start
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.operators import registry
from sector_signals.operators.mentions import unambiguous_mentions
from sector_signals.operators.momentum import is_base, is_recent
from sector_signals.operators.rules import first_matching_rule
from sector_signals.scaling.ordering import with_row_number
from sector_signals.settings import EventRule
from sector_signals.vocabulary import DEFAULT_EVENT_TYPE

FOLLOW_UP_DAYS = 90


def company_news(
    headlines: DataFrame,
    company_names: DataFrame,
    rules: Sequence[EventRule],
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per relevant headline and unambiguously mentioned company, optionally filtered by ``event_types``.

    The output has ``seq``, ``seen_ts``, its UTC date ``news_date``, ``tipo`` and ``cnpj_basico``. The cheap
    event rules run first to reduce the number of rows that go through company name matching.
    """
    rule = col("rule")
    events = (
        headlines.select(
            "seq",
            "seen_ts",
            "title",
            evaluate_once(first_matching_rule("title", rules)).alias("rule"),
        )
        .filter(rule.isNull() | rule["relevante"])
        .select(
            "seq",
            "seen_ts",
            "title",
            coalesce(rule["tipo"], lit(DEFAULT_EVENT_TYPE)).alias("tipo"),
        )
    )
    if event_types is not None:
        events = events.filter(col("tipo").isin(*event_types))
    return unambiguous_mentions(events, company_names).withColumn(
        "news_date", to_utc_date("seen_ts")
    )


def closures_around_news(
    news: DataFrame, establishments: DataFrame, window_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Count each company's closures in the ``window_days`` before and after each of its ``company_news`` dates.

    News and closures are unioned into a timeline with one row per company and day to avoid a range join.
    """
    closed = establishments.filter(registry.closure_date().isNotNull())
    closures = registry.dedup_establishments(
        closed, "cnpj_basico", col("status_since").alias("day")
    )
    timeline = (
        news.select("cnpj_basico", col("news_date").alias("day"), "seq")
        .unionByName(closures, allowMissingColumns=True)
        .groupBy("cnpj_basico", "day")
        .agg(
            count("seq").alias("headlines"), count("establishment_id").alias("closures")
        )
    )
    company_window = Window.partitionBy("cnpj_basico").orderBy("day_number")
    lookback = company_window.rangeBetween(-window_days, -1)
    lookahead = company_window.rangeBetween(1, window_days)
    return (
        timeline.withColumn("day_number", unix_date("day"))
        .select(
            "cnpj_basico",
            col("day").alias("news_date"),
            "headlines",
            coalesce(F.sum("closures").over(lookback), lit(0)).alias("closed_before"),
            coalesce(F.sum("closures").over(lookahead), lit(0)).alias("closed_after"),
            F.min(when(col("closures") > 0, col("day")))
            .over(lookahead)
            .alias("first_closure"),
        )
        .filter(col("headlines") > 0)
    )


def capital_around_news(news: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's capital in the nearest snapshots before and after each of its ``company_news`` dates."""
    capital_history = companies.groupBy("cnpj_basico", "data").agg(
        F.max("capital").alias("capital")
    )
    snapshot = struct("data", "capital")
    prev_snapshot = F.max(when(col("data") <= col("news_date"), snapshot))
    next_snapshot = F.min(when(col("data") > col("news_date"), snapshot))
    return (
        news.select("cnpj_basico", "news_date")
        .distinct()
        .join(capital_history.filter(col("capital").isNotNull()), "cnpj_basico", "left")
        .groupBy("cnpj_basico", "news_date")
        .agg(
            prev_snapshot["data"].alias("before_data"),
            prev_snapshot["capital"].alias("before_capital"),
            next_snapshot["data"].alias("after_data"),
            next_snapshot["capital"].alias("after_capital"),
        )
        .withColumn("raised", col("after_capital") > col("before_capital"))
    )


def full_weeks(clock: Clock, num_weeks: int) -> list[date]:
    """Return the Mondays of the first ``num_weeks`` full weeks of the horizon."""
    start = clock.horizon_start.date()
    first_monday = start + timedelta(days=7 - start.weekday())
    return [first_monday + timedelta(weeks=week) for week in range(num_weeks)]


def news_openings_correlation(
    relevant_articles: DataFrame,
    establishments: DataFrame,
    prefixes: PrefixLookup,
    sector_ids: Sequence[str],
    clock: Clock,
    num_weeks: int = 19,
    max_lag: int = 4,
) -> DataFrame:
    """Compute the Pearson correlation of weekly article counts with later openings, per sector and lag in weeks."""
    week_starts = full_weeks(clock, num_weeks + max_lag)
    join_keys = ["sector_id", "week"]
    weekly_news = relevant_articles.groupBy(
        "sector_id", week_start("date").alias("week")
    ).agg(count("*").alias("articles"))
    recently_opened = registry.filter_by_prefix(
        establishments.filter(col("opened") >= week_starts[0]), prefixes
    )
    openings = registry.explode_sectors(
        registry.dedup_establishments(
            recently_opened, "stem", week_start("opened").alias("week")
        ),
        prefixes,
    )
    sector_window = Window.partitionBy("sector_id").orderBy("week")
    lead_openings = array(
        *[lead("count", lag).over(sector_window) for lag in range(max_lag + 1)]
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    stddev_product = sqrt(var_pop("articles") * var_pop("openings"))
    correlation = when(
        has_variance("articles") & has_variance("openings"),
        covar_pop("articles", "openings") / stddev_product,
    )
    return (
        build_sector_spine(relevant_articles.sparkSession, sector_ids)
        .withColumn("week", explode_dates(week_starts))
        .join(weekly_news, join_keys, "left")
        .join(openings.groupBy(*join_keys).count(), join_keys, "left")
        .fillna(0)
        .withColumn("later", lead_openings)
        .filter(col("week") <= week_starts[num_weeks - 1])
        .select(
            "sector_id", "articles", posexplode("later").alias("lag_weeks", "openings")
        )
        .groupBy("sector_id", "lag_weeks")
        .agg(
            F.sum("articles").alias("articles"),
            F.sum("openings").alias("openings"),
            correlation.alias("correlation"),
        )
    )


def target_screen(
    news: DataFrame,
    establishments: DataFrame,
    companies: DataFrame,
    prefixes: PrefixLookup,
    clock: Clock,
) -> DataFrame:
    """Rank each sector's active companies that appear in ``company_news`` within the momentum windows."""
    mention_counts = (
        news.groupBy("cnpj_basico")
        .agg(
            count_if(is_recent(clock, "news_date")).alias("news30"),
            count_if(is_base(clock, "news_date")).alias("news_prior"),
        )
        .filter(col("news30") + col("news_prior") > 0)
    )
    active = registry.filter_by_prefix(
        establishments.filter(registry.is_active()), prefixes
    )
    branches = registry.explode_sectors(
        registry.dedup_establishments(active, "stem", "cnpj_basico"), prefixes
    )
    targets = (
        mention_counts.join(registry.dedup_companies(companies), "cnpj_basico", "left")
        .join(
            branches.groupBy("sector_id", "cnpj_basico").agg(
                count("*").alias("ativas")
            ),
            "cnpj_basico",
        )
        .select(
            "sector_id",
            "cnpj_basico",
            "ativas",
            "news30",
            "news_prior",
            "size",
            "capital",
        )
    )
    return with_row_number(
        targets, ["sector_id"], [desc("news30"), desc("ativas"), "cnpj_basico"], "rank"
    )
