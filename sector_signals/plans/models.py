"""Queries that train a model on historical data and return its predictions on held-out data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.functions.dates import to_utc_date
from sector_signals.jobs.news_ingest import (
    build_labelled_articles,
    parse_model_labels,
    parse_search_hits,
)
from sector_signals.learning import (
    closure_risk,
    forecast,
    headlines,
    name_tagger,
    trade_names,
)
from sector_signals.operators import topics
from sector_signals.operators.articles import articles_from_hits
from sector_signals.operators.counts import daily_counts
from sector_signals.operators.label_quality import filter_model_labelled
from sector_signals.operators.labels import filter_relevant
from sector_signals.operators.matching import match_sectors
from sector_signals.plans.inputs import (
    load_companies,
    load_establishments,
    load_latest_establishments,
    resolve_output_folder,
)
from sector_signals.sources.tables import Tables

HELD_OUT_DAYS = 35
HELD_OUT_REGISTRY_MONTHS = 3
FORECAST_DAYS = 14


def relevance_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Train a relevance classifier on the hosted model's labels and predict on the last five weeks."""
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/relevance"
    return headlines.fit_predict_relevance(
        parse_model_labels(Tables(spark, data_dir)),
        clock.days_ago(HELD_OUT_DAYS),
        model_dir,
    )


def event_type_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Train an event type classifier on the hosted model's labels and predict on the last five weeks."""
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/event_type"
    return headlines.fit_predict_event_types(
        parse_model_labels(Tables(spark, data_dir)),
        clock.days_ago(HELD_OUT_DAYS),
        model_dir,
    )


def company_name_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Train a tagger and extract company names, including unseen ones, from the last five weeks of headlines."""
    labels = parse_model_labels(Tables(spark, data_dir))
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/company_names"
    return name_tagger.fit_predict_company_names(
        labels, clock.days_ago(HELD_OUT_DAYS), model_dir
    )


def sector_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Train a sector classifier on earlier search results, not keywords, and predict on the last five weeks."""
    articles = articles_from_hits(
        parse_search_hits(Tables(spark, data_dir)), clock, ["date", "title"]
    )
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/sector"
    return headlines.fit_predict_sectors(
        articles, clock.days_ago(HELD_OUT_DAYS), model_dir
    )


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Predict each active establishment's closure risk and return it with the actual outcome.

    Predictions use only data from before the last three calendar months.
    """
    tables = Tables(spark, data_dir)
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/closure_risk"
    cutoff_date = clock.last_months(HELD_OUT_REGISTRY_MONTHS)[0] - timedelta(days=1)
    return closure_risk.fit_predict_closure_risk(
        load_establishments(tables), load_companies(tables), cutoff_date, model_dir
    )


def trade_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each establishment's sector from its trade name, flagging matches that its activity code misses."""
    tables = Tables(spark, data_dir)
    return trade_names.classify_trade_names(
        load_latest_establishments(tables), tables.prefixes
    )


def news_volume_forecast(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Backtest each sector's daily headline volume forecast against actuals for the last two weeks."""
    tables = Tables(spark, data_dir)
    matched = match_sectors(tables.read("raw_articles"), tables.sectors)
    daily = daily_counts(
        matched.select(
            "sector_id", "seq", to_utc_date("seen_ts").alias("date")
        ).distinct()
    )
    return forecast.forecast_volume(
        daily, tables.sector_ids, clock.days_ago(FORECAST_DAYS), FORECAST_DAYS
    )


def thesis_topics(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Rank the sub-segments in each sector's relevant headlines as candidate investment theses."""
    labelled = build_labelled_articles(
        Tables(spark, data_dir), clock, ["date", "tipo", "empresas"]
    )
    return topics.rank_thesis_topics(
        filter_relevant(filter_model_labelled(labelled)), clock
    )
