"""Queries on the historical news archive."""

from pyspark.sql import DataFrame, SparkSession

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.jobs import news_ingest
from sector_signals.operators import archive, entities
from sector_signals.operators.labels import filter_relevant
from sector_signals.plans import inputs
from sector_signals.sources.stored_table import overwrite_table
from sector_signals.sources.tables import Tables


def archive_fallback_extract(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Extract each sector's archive records within the horizon, filtered by outlet allowlist and keyword."""
    return news_ingest.extract_archive_records(Tables(spark, data_dir), clock)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return monthly article counts, backfilling months without search results from the archive."""
    tables = Tables(spark, data_dir)
    history = news_ingest.store_history(
        tables, inputs.resolve_output_folder(spark, out_dir), clock
    )
    return archive.monthly_origins(history, tables.sector_ids, clock)


def archive_coverage(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure how many search result URLs are also in the archive."""
    tables = Tables(spark, data_dir)
    return archive.archive_coverage(
        news_ingest.parse_search_hits(tables),
        news_ingest.extract_archive_records(tables, clock),
        clock,
    )


def archive_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archive document and mentioned entity (theme, person or organisation)."""
    return entities.document_entities(
        inputs.archive(Tables(spark, data_dir)), list(archive.ENTITY_COLUMNS)
    )


def theme_momentum(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute momentum for all archive themes, including those that no sector covers yet."""
    tables = Tables(spark, data_dir)
    return entities.theme_momentum(inputs.archive(tables), tables.sectors, clock)


def theme_reach_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct organisation and person counts per theme from persisted monthly sketches."""
    summaries = entities.theme_summaries(inputs.archive(Tables(spark, data_dir)))
    return entities.theme_reach(
        overwrite_table(
            summaries, f"{inputs.resolve_output_folder(spark, out_dir)}/theme_summaries"
        ).read()
    )


def dominant_organizations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently mentioned organisations in each month."""
    return entities.dominant_organizations(inputs.archive(Tables(spark, data_dir)))


def organization_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of organisations that co-occur in archive documents."""
    return entities.organization_pairs(inputs.archive(Tables(spark, data_dir)))


def organization_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score organisations by their centrality in the co-mention graph."""
    return entities.organization_influence(organization_pairs(spark, data_dir))


def distress_exposure(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each organisation's distance in the co-mention graph to the nearest recently distressed company."""
    labelled_articles = news_ingest.build_labelled_articles(
        Tables(spark, data_dir), clock, ["date", "tipo", "empresas"]
    )
    return entities.distress_exposure(
        organization_pairs(spark, data_dir), filter_relevant(labelled_articles), clock
    )
