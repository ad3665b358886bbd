"""Backfill from the historical news archive for months that search no longer covers. Its records have no title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    try_divide,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import explode_dates, month_start, to_utc_date
from sector_signals.functions.literals import build_sector_spine
from sector_signals.operators.labels import filter_relevant, with_default_labels
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import first_per_key
from sector_signals.settings import Sector

ENTITY_COLUMNS = {
    "theme": "v2_themes",
    "person": "v2_persons",
    "organization": "v2_organizations",
}


def normalize_archive_records(gkg: DataFrame) -> DataFrame:
    """Select the archive columns and rename them to match the article schema."""
    return gkg.select(
        col("partition_date").alias("date"),
        col("source_common_name").alias("source"),
        col("document_identifier").alias("url"),
        *ENTITY_COLUMNS.values(),
    )


def scan_gkg(gkg: DataFrame, clock: Clock) -> DataFrame:
    """Return the records within the horizon's date range, inclusive. Other partitions are pruned."""
    return _filter_horizon_days(normalize_archive_records(gkg), clock)


def filter_gkg(records: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
    """Return one row per record and sector that allows its source and matches its themes or organizations."""

    def contains_term(column: str, term: str | None) -> Column:
        return lit(False) if term is None else col(column).contains(term)

    def match_sector(sector: Sector) -> Column:
        on_topic = contains_term("_themes", sector.theme_term) | contains_term(
            "_organizations", sector.org_term
        )
        return when(
            col("source").isin(*sector.gkg_sources) & on_topic, sector.sector_id
        )

    allowed_sources = sorted(
        {source for sector in sectors for source in sector.gkg_sources}
    )
    sector_ids = array(*[match_sector(sector) for sector in sectors]).cast(
        "array<string>"
    )
    return (
        records.filter(col("source").isin(allowed_sources))
        .withColumns(
            {"_themes": lower("v2_themes"), "_organizations": lower("v2_organizations")}
        )
        .select(explode(sector_ids).alias("sector_id"), *records.columns)
        .filter(col("sector_id").isNotNull())
    )


def backfill_history(labelled: DataFrame, archive: DataFrame) -> DataFrame:
    """Return relevant search articles, backfilling empty sector-months from the archive, tagged by ``origin``.

    Archive rows are deduplicated by sector and URL, keeping the earliest. They get the default label and a null
    title, which excludes them from the feed. ``labelled`` is read twice, so it should be a materialized table.
    """
    search_df = filter_relevant(labelled).withColumns(
        {"month": month_start("date"), "origin": lit("search")}
    )
    with_url = archive.filter(col("url") != "").select(
        "sector_id", "url", "date", "source"
    )
    deduped = first_per_key(with_url, ["sector_id", "url"], ["date"])
    coverage = Lookup(search_df.select("sector_id", "month").distinct())
    backfill = coverage.join(
        deduped.withColumn("month", month_start("date")),
        ["sector_id", "month"],
        "left_anti",
    )
    combined = search_df.unionByName(
        backfill.withColumn("origin", lit("archive")), allowMissingColumns=True
    )
    return with_default_labels(combined)


def monthly_origins(
    history: DataFrame, sector_ids: Sequence[str], clock: Clock
) -> DataFrame:
    """Return article counts and their origin for every sector and month in the horizon."""
    counts = history.groupBy("sector_id", "month").agg(
        count_if(col("origin") == "search").alias("search_articles"),
        count_if(col("origin") == "archive").alias("archive_articles"),
        count("*").alias("articles"),
    )
    origin = (
        when(col("search_articles") > 0, "search")
        .when(col("articles") > 0, "archive")
        .otherwise("none")
    )
    return (
        build_sector_spine(history.sparkSession, sector_ids)
        .withColumn("month", explode_dates(clock.horizon_months()))
        .join(counts, ["sector_id", "month"], "left")
        .fillna(0)
        .withColumn("origin", origin)
    )


def archive_coverage(hits: DataFrame, archive: DataFrame, clock: Clock) -> DataFrame:
    """Count the URLs found in search only, the archive only or both, per sector and month."""
    search_df = _filter_horizon_days(
        hits.select("sector_id", "url", to_utc_date("seen_ts").alias("date")), clock
    )
    combined = search_df.withColumn("searched", lit(True)).unionByName(
        archive.select("sector_id", "url", "date", lit(False).alias("searched"))
    )
    in_search = col("in_search")
    in_archive = col("in_archive")
    return (
        combined.filter(col("url") != "")
        .groupBy("sector_id", "url")
        .agg(
            month_start(F.min("date")).alias("month"),
            bool_or("searched").alias("in_search"),
            bool_or(~col("searched")).alias("in_archive"),
        )
        .groupBy("sector_id", "month")
        .agg(
            count_if(in_search & in_archive).alias("in_both"),
            count_if(~in_archive).alias("search_only"),
            count_if(~in_search).alias("archive_only"),
        )
        .withColumn(
            "archive_recall", try_divide("in_both", col("in_both") + col("search_only"))
        )
    )


def _filter_horizon_days(df: DataFrame, clock: Clock) -> DataFrame:
    return df.filter(col("date").between(clock.horizon_start.date(), clock.today))
