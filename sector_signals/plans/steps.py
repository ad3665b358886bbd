"""Intermediate results of the two report jobs, for tracing a published metric back to its source rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, flatten, map_entries, transform

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.operators import (
    archive,
    articles,
    counts,
    momentum,
    news_blocks,
    registry,
    slices,
    structure,
)
from sector_signals.operators.rules import with_deal_details
from sector_signals.plans import inputs
from sector_signals.sources.scratch import materialize
from sector_signals.sources.tables import Tables


def slice_horizon(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Filter feed rows to the horizon and assign each to a weekly slice."""
    return slices.assign_horizon_slices(
        Tables(spark, data_dir).read("raw_articles"), clock
    ).select("seq", "seen_ts", "slice")


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed rows, dropping those without a title or ``seendate``."""
    cleaned = articles.clean_articles(Tables(spark, data_dir).read("raw_articles"))
    return cleaned.select("seq", "seendate", "title", "source", "url")


def date_articles(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Derive each cleaned article's date from its ``seendate``."""
    dated = articles.assign_article_dates(clean_articles(spark, data_dir), clock)
    return dated.select("seq", "seendate", "date", "date_imputed")


def fingerprint_articles(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the deduplication fingerprint of each cleaned article."""
    return articles.fingerprint_articles(clean_articles(spark, data_dir), clock).select(
        "seq", "fingerprint"
    )


def keep_relevant(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the feed articles classified as business news."""
    return inputs.load_relevant_feed_articles(Tables(spark, data_dir), clock).select(
        "sector_id", "seq", "date", "tipo"
    )


def daily_counts(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count relevant articles per sector and day."""
    return counts.daily_counts(keep_relevant(spark, data_dir, clock))


def monthly_counts(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count relevant articles per sector and month."""
    return counts.monthly_counts(daily_counts(spark, data_dir, clock))


def monthly_series(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Build the labelled, zero-filled six-month series for each sector's chart."""
    months = clock.last_months(counts.SERIES_MONTHS)
    return counts.monthly_series(
        monthly_counts(spark, data_dir, clock),
        Tables(spark, data_dir).sector_ids,
        months,
    )


def event_mix(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count relevant articles per sector and event type over the full horizon."""
    return counts.event_mix(
        counts.daily_counts(keep_relevant(spark, data_dir, clock), "tipo")
    )


def window_counts(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the unrounded recent and baseline window counts used to compute each sector's momentum."""
    return momentum.window_counts(
        daily_counts(spark, data_dir, clock), Tables(spark, data_dir).sector_ids, clock
    )


def sector_news(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Build each sector's full news block from the feed and rules, without a search service or hosted model."""
    tables = Tables(spark, data_dir)
    relevant = materialize(
        inputs.load_relevant_feed_articles(tables, clock, ["date", "title", "source"])
    )
    add_details = partial(with_deal_details, company_names=tables.read("company_names"))
    event_counts = transform(
        map_entries("news.eventos"),
        lambda entry: concat_ws(":", entry["key"], entry["value"]),
    )
    return news_blocks.sector_news(
        relevant, tables.sector_ids, clock, articles.FEED_ORDER, add_details
    ).select(
        "sector_id",
        col("news.count").alias("count30"),
        "news.avg90",
        "news.momentum",
        "news.trend",
        col("news.serie.n").alias("serie"),
        event_counts.alias("eventos"),
        col("feed.title").alias("feed_titles"),
        flatten("feed.empresas").alias("feed_companies"),
    )


def scan_gkg(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the GKG archive records within the horizon."""
    return archive.scan_gkg(Tables(spark, data_dir).read("gkg"), clock)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's normalised establishment rows, the input to the structure metrics."""
    latest = inputs.load_latest_establishments(Tables(spark, data_dir))
    return latest.select(
        "establishment_id",
        "cnpj_basico",
        "data",
        "activity",
        "status",
        "opened",
        "status_since",
    )


def map_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company row with its derived size class and parsed capital."""
    classified = registry.map_size_class(inputs.load_companies(Tables(spark, data_dir)))
    return classified.select("cnpj_basico", "data", "porte", "size", "capital")


def filter_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest establishment rows whose activity code matches any sector's prefix."""
    tables = Tables(spark, data_dir)
    matched = registry.filter_by_prefix(
        inputs.load_latest_establishments(tables), tables.prefixes
    )
    return matched.select("establishment_id", "activity")


def bucket_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the latest establishment rows to an activity bucket in each sector they match."""
    tables = Tables(spark, data_dir)
    matched = registry.filter_by_prefix(
        inputs.load_latest_establishments(tables), tables.prefixes
    )
    return registry.bucket_by_prefix(matched, tables.prefixes).select(
        "establishment_id", "sector_id", "code", "label"
    )


def join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's active companies with the branch counts that weight its size mix and mean capital."""
    tables = Tables(spark, data_dir)
    establishments = inputs.load_latest_establishments(tables)
    companies = inputs.load_latest_companies(tables)
    return structure.join_companies(establishments, companies, tables.prefixes)


def size_capital_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies by sector and ``porte`` spelling. The group means determine the sector's mean capital."""
    return structure.aggregate_size_capital_groups(join_companies(spark, data_dir))


def sector_totals(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate active establishments, openings, closures and net change per sector."""
    tables = Tables(spark, data_dir)
    buckets = structure.aggregate_bucket_demography(
        inputs.load_latest_establishments(tables), tables.prefixes, clock
    )
    return structure.aggregate_sector_totals(
        structure.rank_buckets(buckets), tables.prefixes.sector_ids
    ).drop("cnae")


def snapshot_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source label for the structure metrics."""
    return structure.snapshot_provenance(
        inputs.load_establishments(Tables(spark, data_dir))
    )


def sector_structure(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Build the full structure block for every sector with prefix rules, without updating the report."""
    tables = Tables(spark, data_dir)
    establishments = inputs.load_latest_establishments(tables)
    companies = inputs.load_latest_companies(tables)
    blocks = structure.build_sector_structure(
        establishments, companies, tables.prefixes, clock
    )
    metric_columns = structure.flatten_structure_metrics(col("estrutura"))
    return blocks.select(
        "sector_id",
        "estrutura.fonte",
        *metric_columns,
        col("estrutura.cnae.code").alias("cnae_codes")
    )
