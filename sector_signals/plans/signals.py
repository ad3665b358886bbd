"""Queries that join news data with the company registry."""

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.jobs.news_ingest import parse_model_labels
from sector_signals.operators import linking, markets, registry, sector_mapping, signals
from sector_signals.operators.mentions import unambiguous_mentions
from sector_signals.operators.momentum import LOOK_BACK_DAYS
from sector_signals.plans.inputs import (
    load_companies,
    load_latest_companies,
    load_latest_establishments,
    load_relevant_feed_articles,
)
from sector_signals.sources.tables import Tables


def distress_then_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether companies closed establishments after distress headlines."""
    tables = Tables(spark, data_dir)
    return signals.closures_around_news(
        _load_company_news(tables, ["Distress"]), load_latest_establishments(tables)
    )


def funding_capital_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's share capital just before and just after fundraising headlines."""
    tables = Tables(spark, data_dir)
    return signals.capital_around_news(
        _load_company_news(tables, ["Captação"]), load_companies(tables)
    )


def news_openings_correlation(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure whether news volume is a leading indicator of company formation in each sector."""
    tables = Tables(spark, data_dir)
    return signals.news_openings_correlation(
        load_relevant_feed_articles(tables, clock),
        load_latest_establishments(tables),
        tables.prefixes,
        tables.sector_ids,
        clock,
    )


def target_screen(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the size, capital and footprint of companies active in a sector and named in recent business news."""
    tables = Tables(spark, data_dir)
    start, end = (
        datetime.combine(day, time(), timezone.utc)
        for day in (clock.days_ago(LOOK_BACK_DAYS), clock.today)
    )
    headlines = tables.read("raw_articles").filter(
        (col("seen_ts") >= start) & (col("seen_ts") < end)
    )
    news = signals.company_news(
        headlines, tables.read("company_names"), tables.event_rules
    )
    return signals.target_screen(
        news,
        load_latest_establishments(tables),
        load_latest_companies(tables),
        tables.prefixes,
        clock,
    )


def merger_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets shared by both companies in a merger headline and the deal's effect on concentration."""
    tables = Tables(spark, data_dir)
    return markets.merger_overlap(
        _load_company_news(tables, ["M&A"]),
        load_latest_establishments(tables),
        tables.prefixes,
    )


def activity_code_suggestions(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the activity codes of companies in each sector's news, flagging those its prefix rules do not match."""
    tables = Tables(spark, data_dir)
    headlines = load_relevant_feed_articles(tables, clock).select(
        "sector_id", "seq", "title"
    )
    snapshot = registry.latest_snapshot(tables.read_release("establishments"))
    valid_establishments = registry.normalize_establishments(
        snapshot.filter(col("cnae_fiscal_principal").rlike(r"\A[0-9]{1,7}\z"))
    )
    mentions = unambiguous_mentions(headlines, tables.read("company_names"))
    return sector_mapping.activity_code_suggestions(
        mentions, valid_establishments, tables.prefixes
    )


def company_name_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the company names extracted by the model to registry keys."""
    tables = Tables(spark, data_dir)
    return linking.link_company_names(
        parse_model_labels(tables), tables.read("company_names")
    )


def _load_company_news(
    tables: Tables, event_types: list[str] | None = None
) -> DataFrame:
    return signals.company_news(
        tables.read("raw_articles"),
        tables.read("company_names"),
        tables.event_rules,
        event_types,
    )
