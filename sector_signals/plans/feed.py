"""Queries on the raw headline feed, before any sector search is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.jobs import labelling
from sector_signals.labellers import make_keyword_labeller
from sector_signals.operators import (
    articles,
    batches,
    counts,
    matching,
    mentions,
    momentum,
    news_blocks,
    precedents,
    repair,
    rules,
    slices,
    stories,
)
from sector_signals.operators.labels import LABEL_FIELDS, filter_relevant
from sector_signals.plans.inputs import (
    feed_articles,
    resolve_output_folder,
    load_relevant_feed_articles,
)
from sector_signals.sources.scratch import materialize
from sector_signals.sources.tables import Tables


def sector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed headlines to sectors and return the matched terms."""
    tables = Tables(spark, data_dir)
    matched = matching.match_sectors(
        tables.read("raw_articles"), tables.sectors, with_terms=True
    )
    return matched.select("sector_id", "seq", "seen_ts", "matched_terms").distinct()


def sector_articles(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return cleaned, dated and deduplicated articles per sector, with the copy count for each."""
    tables = Tables(spark, data_dir)
    articles_df = articles.articles_with_copy_counts(
        tables.read("raw_articles"), tables.sectors, clock
    )
    return articles_df.select(
        *articles.ARTICLE_KEY, "seq", "seen_ts", *articles.ARTICLE_FIELDS, "copies"
    )


def rule_labels(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Label every article using rules instead of a hosted model."""
    tables = Tables(spark, data_dir)
    articles_df = materialize(feed_articles(tables, clock, ["date", "title"]))
    labelled = rules.classify_by_rules(
        articles_df, tables.event_rules, tables.read("company_names")
    )
    return labelled.select("sector_id", "seq", "date", "rule_order", *LABEL_FIELDS)


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered companies mentioned in each headline."""
    tables = Tables(spark, data_dir)
    headlines = tables.read("raw_articles").select("seq", "seen_ts", "title")
    mentions_df = mentions.all_mentions(headlines, tables.read("company_names"))
    return mentions_df.select("seq", "cnpj_basico", "name", "ambiguous", "seen_ts")


def sector_momentum(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute news momentum for each sector."""
    tables = Tables(spark, data_dir)
    return _compute_momentum(tables.read("raw_articles"), tables, clock)


def momentum_history(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the daily momentum history for each sector."""
    tables = Tables(spark, data_dir)
    daily = counts.daily_counts(load_relevant_feed_articles(tables, clock))
    return momentum.momentum_history(daily, tables.sector_ids, clock)


def news_bursts(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Detect days when a sector's article count spikes above its rolling baseline."""
    dated = feed_articles(
        Tables(spark, data_dir), clock, ["date", "date_imputed"]
    ).filter(~col("date_imputed"))
    return momentum.detect_news_bursts(counts.daily_counts(dated), clock)


def news_counts(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Roll up each sector's relevant article counts by day, by month and overall, per event type and in total."""
    return counts.count_rollup(
        counts.daily_counts(
            load_relevant_feed_articles(Tables(spark, data_dir), clock), "tipo"
        )
    )


def latest_feed(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the eight latest relevant articles per sector. Company name matching runs only on these rows."""
    tables = Tables(spark, data_dir)
    relevant = load_relevant_feed_articles(tables, clock, ["date", "title", "source"])
    latest = materialize(news_blocks.latest_feed(relevant, articles.FEED_ORDER))
    enriched = rules.with_deal_details(latest, tables.read("company_names"))
    return enriched.select("sector_id", "rank", "seq", *news_blocks.FEED_FIELDS)


def slice_cap(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Simulate the search service's limit per sector and week, returning the retained hits and dropped count."""
    tables = Tables(spark, data_dir)
    sliced = slices.assign_horizon_slices(tables.read("raw_articles"), clock)
    return slices.cap_per_slice(matching.match_sectors(sliced, tables.sectors))


def headline_batches(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Batch each sector's articles into numbered prompts for a labelling model."""
    batched = batches.batch_headlines(
        feed_articles(Tables(spark, data_dir), clock, ["title"]), articles.FEED_ORDER
    )
    prompt = batches.build_numbered_prompt("titles").alias("prompt")
    return batches.pack_batches(batched, "seq").select(
        "sector_id", "batch_no", col("keys").alias("seqs"), prompt
    )


def classify_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    labeller: batches.Labeller | None = None,
) -> DataFrame:
    """Label articles in batches with ``labeller``, which defaults to the offline keyword labeller."""
    return _label_batches(
        Tables(spark, data_dir), out_dir, clock, labeller, isolate=False
    ).drop("calls")


def label_isolation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    labeller: batches.Labeller | None = None,
) -> DataFrame:
    """Label articles in batches, bisecting rejected batches to isolate the failing titles."""
    return _label_batches(
        Tables(spark, data_dir), out_dir, clock, labeller, isolate=True
    )


def repaired_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing accented characters and return the changed headlines with their newly matched sectors."""
    tables = Tables(spark, data_dir)
    repaired = repair.with_repairs(
        tables.read("raw_articles").select("seq", "title", "domain", "sourcecountry")
    )
    rematched = matching.with_gained_sectors(
        repaired.filter("repaired != title"), tables.sectors, "title", "repaired"
    )
    return rematched.select(
        "seq", "domain", "title", "repaired", "sectors_gained"
    ).distinct()


def repaired_momentum(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each sector's momentum before and after restoring missing accented characters."""
    tables = Tables(spark, data_dir)
    headlines = tables.read("raw_articles")
    repaired = _compute_momentum(
        repair.with_repairs(headlines).withColumn("title", col("repaired")),
        tables,
        clock,
    )
    rename_map = {
        name: f"repaired_{name}" for name in repaired.columns if name != "sector_id"
    }
    return _compute_momentum(headlines, tables, clock).join(
        repaired.withColumnsRenamed(rename_map), "sector_id"
    )


def sector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headlines shared by each pair of sectors."""
    tables = Tables(spark, data_dir)
    return matching.sector_overlap(tables.read("raw_articles"), tables.sectors)


def rolling_dedup_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each sector's headlines using a rolling 48-hour window instead of calendar buckets."""
    tables = Tables(spark, data_dir)
    return stories.rolling_dedup(
        matching.match_sectors(tables.read("raw_articles"), tables.sectors)
    )


def story_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group syndicated copies of a headline into stories."""
    return stories.story_syndication(
        stories.story_outlets(Tables(spark, data_dir).read("raw_articles"))
    )


def source_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which outlets publish stories first, which follow, and the lag between them."""
    return stories.source_lead_lag(
        stories.story_outlets(Tables(spark, data_dir).read("raw_articles"))
    )


def near_duplicate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate headline pairs that exact fingerprint matching misses."""
    return stories.find_near_duplicates(Tables(spark, data_dir).read("raw_articles"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively linked near-duplicate headlines into stories."""
    return stories.story_clusters(Tables(spark, data_dir).read("raw_articles"))


def comparable_deals(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = DEFAULT_CLOCK,
    quality: float = 0.9,
) -> DataFrame:
    """Match each recent deal headline to earlier deals with the same sector and event type.

    Matches score at least ``quality`` times the highest similarity (90% by default).
    """
    return precedents.comparable_deals(
        load_relevant_feed_articles(Tables(spark, data_dir), clock),
        clock,
        quality=quality,
    )


def _label_batches(
    tables: Tables,
    out_dir: str | None,
    clock: Clock,
    labeller: batches.Labeller | None,
    isolate: bool,
) -> DataFrame:
    labelled = labelling.classify_headlines(
        feed_articles(tables, clock, ["title"]),
        articles.FEED_ORDER,
        labeller or make_keyword_labeller(tables.event_rules),
        resolve_output_folder(tables.spark, out_dir),
        isolate=isolate,
    )
    position = col("place").alias("pos")
    return labelled.select(
        "sector_id",
        "seq",
        "batch_no",
        position,
        "relevante",
        "tipo",
        "defaulted",
        "calls",
    )


def _compute_momentum(headlines: DataFrame, tables: Tables, clock: Clock) -> DataFrame:
    recent = articles.filter_from_date_bucket(
        headlines, clock.days_ago(momentum.LOOK_BACK_DAYS)
    )
    articles_df = articles.articles_from_feed(
        recent, tables.sectors, clock, ["date", "title"]
    )
    daily = counts.daily_counts(
        filter_relevant(rules.with_rule_events(articles_df, tables.event_rules))
    )
    return momentum.with_momentum(
        momentum.window_counts(daily, tables.sector_ids, clock)
    )
