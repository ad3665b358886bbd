"""Streaming queries that process the available input files and return the persisted result.

Rerunning a query with the same ``out_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.operators.news_blocks import news_metric_columns
from sector_signals.operators.structure import flatten_structure_metrics
from sector_signals.plans.inputs import resolve_output_folder
from sector_signals.sources.tables import Tables
from sector_signals.streaming import (
    articles,
    companies,
    daily_counts,
    label_join,
    news,
    report,
)

_ARTICLE_COLUMNS = ("sector_id", "fingerprint", "seq", "date", "title")


def stream_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Ingest and deduplicate articles, regardless of how late they arrive."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    stored_articles = articles.append_new_articles(
        tables.stream("raw_articles"), tables.sectors, folder, clock
    )
    return stored_articles.select(*_ARTICLE_COLUMNS)


def stream_fresh_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Deduplicate articles using Spark's state store, recovering late and future-dated records."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    stored_articles = articles.publish_fresh_articles(
        tables.stream("raw_articles"), tables.sectors, folder, clock
    )
    return stored_articles.select(*_ARTICLE_COLUMNS)


def stream_news_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Refresh each sector's stored momentum and feed to reflect new headlines and clock or configuration changes."""
    blocks = report.ingest_headlines(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), clock
    )
    return blocks.select("sector_id", "stored", *news_metric_columns())


def count_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return the additions and retractions that each news stream run made to the daily relevant article counts."""
    folder = resolve_output_folder(spark, out_dir)
    report.ingest_headlines(Tables(spark, data_dir), folder, clock)
    return news.NewsTables(spark, folder).relevant_changes()


def stream_structure_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    require_markers: bool = False,
) -> DataFrame:
    """Ingest new registry snapshots and return the structure metrics built from the complete ones."""
    blocks = report.ingest_snapshots(
        Tables(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        clock,
        require_markers,
    )
    return blocks.select(
        "sector_id",
        "data",
        "company_data",
        *flatten_structure_metrics(col("estrutura"))
    )


def stream_label_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each search hit to its label from a model call made within the following 24 hours."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    hits = label_join.join_labels(
        tables.stream("article_pages"), tables.stream("label_replies"), folder
    )
    return hits.drop("title", "fetched_at")


def stream_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the daily and trailing seven-day headline counts per sector."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return daily_counts.update_daily_counts(
        tables.stream("raw_articles"), tables.sectors, folder
    )


def stream_company_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's mentions into episodes of news coverage."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return companies.track_episodes(
        tables.stream("raw_articles"), tables.read("company_names"), folder
    )


def stream_deal_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when deal or distress news mentions a known company, suppressing repeats for two weeks."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    headlines = tables.stream("raw_articles")
    company_names = tables.read("company_names")
    return companies.raise_alerts(headlines, company_names, tables.event_rules, folder)
