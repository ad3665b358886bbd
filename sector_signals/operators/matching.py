"""Match headlines to sectors by search terms and source country. Matching requires no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from sector_signals.functions.literals import (
    typed_literal,
    build_sector_spine,
    string_array_literal,
)
from sector_signals.functions.numbers import sum_if
from sector_signals.functions.text import TermMatcher
from sector_signals.settings import Sector
from sector_signals.sources.scratch import materialize


def match_sectors(
    headlines: DataFrame,
    sectors: Sequence[Sector],
    text_column: str = "title",
    with_terms: bool = False,
) -> DataFrame:
    """Return one row per headline and matching sector, with ``sector_id`` and optionally ``matched_terms``."""
    matcher = _search(sectors)
    country = col("sourcecountry")
    matched = (
        headlines.filter(country.isin(sorted({sector.country for sector in sectors})))
        .withColumn("_findings", matcher.scan(text_column))
        .withColumn(
            "sector_id", explode(_matching_sector_ids(sectors, matcher, "_findings"))
        )
        .filter(col("sector_id").isNotNull())
    )
    if with_terms:
        matched = matched.withColumn(
            "matched_terms", _matched_sector_terms(sectors, matcher)
        )
    return matched.drop("_findings")


def with_gained_sectors(
    headlines: DataFrame,
    sectors: Sequence[Sector],
    before_column: str,
    after_column: str,
) -> DataFrame:
    """Add ``sectors_gained``: the sorted IDs of sectors that match ``after_column`` but not ``before_column``."""
    matcher = _search(sectors)
    is_changed = col(before_column) != col(after_column)
    scans = {
        f"_in_{column}": matcher.scan(when(is_changed, col(column)))
        for column in (after_column, before_column)
    }
    gained = array_except(
        *(_matching_sector_ids(sectors, matcher, scan_column) for scan_column in scans)
    )
    return (
        headlines.withColumns(scans)
        .withColumn("sectors_gained", sort_array(array_compact(gained)))
        .drop(*scans)
    )


def with_matched_terms(articles: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
    """Add ``matched_terms``: the terms of the article's sector found in its title, or null for an unknown sector."""
    matcher = _search(sectors)
    scanned = articles.withColumn("_findings", matcher.scan("title"))
    return scanned.withColumn(
        "matched_terms", _matched_sector_terms(sectors, matcher)
    ).drop("_findings")


def sector_overlap(headlines: DataFrame, sectors: Sequence[Sector]) -> DataFrame:
    """For each sector pair, count the headlines matching each sector, both sectors, and both via a common term."""
    pair_key = ["sector_a", "sector_b"]
    sector_ids = [sector.sector_id for sector in sectors]
    pair_counts = materialize(
        _count_shared_headlines(match_sectors(headlines, sectors, with_terms=True))
    )
    sector_totals = pair_counts.filter("sector_a = sector_b").select(
        "sector_a", "shared"
    )
    union_size = col("headlines_a") + col("headlines_b") - col("shared")
    return (
        build_sector_spine(headlines.sparkSession, sector_ids)
        .select(
            col("sector_id").alias("sector_a"),
            explode(string_array_literal(sector_ids)).alias("sector_b"),
        )
        .filter("sector_a < sector_b")
        .join(sector_totals.toDF("sector_a", "headlines_a"), "sector_a", "left")
        .join(sector_totals.toDF("sector_b", "headlines_b"), "sector_b", "left")
        .join(pair_counts, pair_key, "left")
        .fillna(0)
        .withColumn("jaccard", coalesce(try_divide("shared", union_size), lit(0.0)))
    )


def _count_shared_headlines(matched: DataFrame) -> DataFrame:
    """Count shared headlines for each sector pair with ``sector_a <= sector_b``, including self-pairs.

    Headlines are pre-aggregated by combination of sectors and terms, so only the aggregates are exploded into pairs.
    """
    match = struct(
        "sector_id", transform("matched_terms", lambda term: lower(term)).alias("terms")
    )
    return (
        matched.groupBy("seq")
        .agg(sort_array(collect_set(match)).alias("matches"))
        .groupBy("matches")
        .agg(count("*").alias("n"))
        .withColumn("a", explode("matches"))
        .withColumn("b", explode("matches"))
        .filter("a.sector_id <= b.sector_id")
        .groupBy(
            col("a.sector_id").alias("sector_a"), col("b.sector_id").alias("sector_b")
        )
        .agg(
            F.sum("n").alias("shared"),
            sum_if(arrays_overlap("a.terms", "b.terms"), "n").alias("shared_term"),
        )
    )


def _search(sectors: Sequence[Sector]) -> TermMatcher:
    return TermMatcher(term for sector in sectors for term in sector.terms)


def _matching_sector_ids(
    sectors: Sequence[Sector], matcher: TermMatcher, scan_column: str
) -> Column:
    """Return an array with one element per sector: its ID if the headline matches, otherwise null."""
    matched_ids = [
        when(
            (col("sourcecountry") == sector.country)
            & matcher.proves(scan_column, sector.terms),
            sector.sector_id,
        )
        for sector in sectors
    ]
    return array(*matched_ids).cast("array<string>")


def _matched_sector_terms(sectors: Sequence[Sector], matcher: TermMatcher) -> Column:
    terms_by_sector = {
        sector.sector_id: [
            {"term": term, "evidence": matcher.evidence([term])}
            for term in sector.terms
        ]
        for sector in sectors
    }
    terms_map = typed_literal(
        terms_by_sector, "map<string,array<struct<term:string,evidence:array<string>>>>"
    )
    sector_terms = try_element_at(terms_map, col("sector_id"))
    return F.filter(
        sector_terms, lambda term: arrays_overlap("_findings", term["evidence"])
    )["term"]
