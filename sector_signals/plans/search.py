"""Queries on the landed search responses and the model's replies."""

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.functions.literals import build_sector_spine
from sector_signals.jobs import news_ingest
from sector_signals.operators import (
    articles,
    deals,
    gaps,
    label_quality,
    labels,
    noise,
    realignment,
    slices,
)
from sector_signals.operators.pages import select_hits, unpack_pages
from sector_signals.plans.inputs import resolve_output_folder
from sector_signals.sources.scratch import materialize
from sector_signals.sources.tables import Tables


def page_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per hit in the search responses; unusable pages are quarantined with a reason."""
    hits, _ = news_ingest.store_hits(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return hits


def quarantined_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the search requests with no usable response and their failure reasons, so they can be retried."""
    _, quarantined = news_ingest.store_hits(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return quarantined


def page_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Store and return the cleaned, dated, deduplicated articles from the search responses."""
    stored = news_ingest.store_articles(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), clock
    )
    return stored.select(
        *articles.ARTICLE_KEY, "page_id", "pos", "seen_ts", *articles.ARTICLE_FIELDS
    )


def reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated label for every headline sent to the model."""
    columns = (
        "batch_id",
        "pos",
        "sector_id",
        "title",
        *labels.LABEL_FIELDS,
        "defaulted",
    )
    return news_ingest.parse_model_labels(Tables(spark, data_dir)).select(*columns)


def realigned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated label per headline sent, realigning labels that shifted when the model skipped a title."""
    realigned = realignment.realign_labels(
        labels.parse_replies(Tables(spark, data_dir).read("label_replies"))
    )
    return realigned.select(
        "batch_id",
        "pos",
        "sector_id",
        "title",
        "element",
        *labels.LABEL_FIELDS,
        "defaulted"
    )


def labelled_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Store and return the articles with their latest model label. All counts derive from this table."""
    stored = news_ingest.store_labelled_articles(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), clock
    )
    label_columns = ("batch_id", *labels.LABEL_FIELDS, "defaulted")
    return stored.select(
        *articles.ARTICLE_KEY, "date", "source", "title", *label_columns
    )


def news_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return the article store after three upserts: a backfill, the previous two months, and the remaining pages."""
    pages = Tables(spark, data_dir).read("article_pages")
    folder = resolve_output_folder(spark, out_dir)
    cutoffs = [
        datetime.combine(clock.months_ago(months).replace(day=1), time(), timezone.utc)
        for months in (2, 0)
    ]
    for run, fetched_before in enumerate([*cutoffs, None], start=1):
        stored = news_ingest.load_new_pages(pages, folder, clock, run, fetched_before)
    return stored.select(
        *articles.ARTICLE_KEY,
        "page_id",
        "pos",
        "date",
        "title",
        "inserted_run",
        "written_run"
    )


def ingest_funnel(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count requested pages, failed pages, received hits and retained articles per sector and week."""
    tables = Tables(spark, data_dir)
    return slices.ingest_funnel(tables.read("article_pages"), tables.sector_ids, clock)


def search_gaps(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the time intervals for which a sector's searches failed, were truncated or never ran."""
    tables = Tables(spark, data_dir)
    return gaps.find_coverage_gaps(
        unpack_pages(tables.read("article_pages")), tables.sector_ids, clock
    )


def momentum_intervals(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each sector's published momentum and an estimate adjusted for coverage gaps, with its 90% interval."""
    tables = Tables(spark, data_dir)
    unpacked = materialize(unpack_pages(tables.read("article_pages")).drop("body"))
    relevant = labels.filter_relevant(
        news_ingest.build_labelled_articles(
            tables, clock, ["date"], select_hits(unpacked)
        )
    )
    coverage_gaps = gaps.find_coverage_gaps(unpacked, tables.sector_ids, clock)
    sectors = build_sector_spine(spark, tables.sector_ids)
    return gaps.momentum_with_gaps(
        relevant.withColumn("n", lit(1)), coverage_gaps, sectors, clock
    )


def company_momentum(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return news momentum per company, ranked within each sector by recent article count."""
    return deals.company_momentum(
        _load_relevant_articles(
            spark, data_dir, clock, "date", "source", "tipo", "empresas"
        ),
        clock,
    )


def deal_values(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Parse the deal values stated in articles into currency and amount."""
    return deals.deal_values(
        _load_relevant_articles(spark, data_dir, clock, "date", "tipo", "valor")
    )


def deal_flow(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the monthly count and volume of deduplicated deals per sector."""
    return deals.deal_flow(
        _load_relevant_articles(
            spark, data_dir, clock, "date", "tipo", "empresas", "valor"
        )
    )


def deal_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of companies linked by M&A news, with the hub company of each."""
    return deals.extract_deal_values(
        labels.filter_relevant(news_ingest.parse_model_labels(Tables(spark, data_dir)))
    )


def source_scorecard(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each outlet's volume, duplication and share of irrelevant articles."""
    tables = Tables(spark, data_dir)
    hits = materialize(
        articles.filter_to_horizon(news_ingest.parse_search_hits(tables), clock)
    )
    return noise.source_scorecard(
        hits, news_ingest.build_labelled_articles(tables, clock, ["source"], hits)
    )


def term_noise(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the number of articles matching each search term and the share that are irrelevant."""
    tables = Tables(spark, data_dir)
    model_labelled = label_quality.filter_model_labelled(
        news_ingest.build_labelled_articles(tables, clock, [])
    )
    return noise.term_noise(model_labelled, tables.sectors)


def term_suggestions(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Suggest new search terms from the words most characteristic of each sector's relevant headlines."""
    model_labelled = label_quality.filter_model_labelled(
        _load_relevant_articles(spark, data_dir, clock)
    )
    return noise.term_suggestions(model_labelled, Tables(spark, data_dir).sectors)


def label_failure_audit(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure how much failed model calls, whose articles default to relevant, distort each sector's momentum."""
    tables = Tables(spark, data_dir)
    labelled = news_ingest.build_labelled_articles(tables, clock, ["date"])
    return label_quality.label_failure_audit(labelled, tables.sector_ids, clock)


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's consistency on headlines that it labelled more than once."""
    return label_quality.label_stability(
        label_quality.filter_model_labelled(
            news_ingest.parse_model_labels(Tables(spark, data_dir))
        )
    )


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword rule with the model's labels to identify rules that can replace the model."""
    tables = Tables(spark, data_dir)
    model_labelled = label_quality.filter_model_labelled(
        news_ingest.parse_model_labels(tables)
    )
    return label_quality.rule_model_agreement(model_labelled, tables.event_rules)


def _load_relevant_articles(
    spark: SparkSession, data_dir: str, clock: Clock, *fields: str
) -> DataFrame:
    return labels.filter_relevant(
        news_ingest.build_labelled_articles(Tables(spark, data_dir), clock, fields)
    )
