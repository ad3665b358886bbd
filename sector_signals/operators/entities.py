"""Analytics on the themes, persons and organisations mentioned in archive documents. Documents are keyed by URL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    date_format,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    split,
    substring,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import month_start
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.literals import string_array_literal
from sector_signals.functions.text import normalize_names, strip
from sector_signals.operators.archive import ENTITY_COLUMNS
from sector_signals.operators.momentum import is_recent, window_sums, with_momentum
from sector_signals.scaling.cooccurrence import find_recurring_pairs
from sector_signals.scaling.graphs import nearest_sources, page_rank
from sector_signals.scaling.joins import Lookup
from sector_signals.settings import Sector
from sector_signals.sources.scratch import materialize

# 2**14 registers give distinct counts a standard error below 1%.
SKETCH_PRECISION = 14
# With this many counters, the error in a name's estimated count is below 0.03% of all mentions.
MAX_TRACKED_NAMES = 10_000
# Halfway between the 0.5% share that must be reported and the 0.4% share that must not.
DOMINANT_SHARE = 0.0045

_OFFSET_PATTERN = r",([0-9]{1,9})\z"
_SKETCHED_ENTITY_KINDS = {"organizations": "organization", "persons": "person"}


def document_entities(records: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return one row per ``url``, ``kind`` and ``name``, with the URL's earliest ``date`` and the ``first_offset``.

    The entity columns hold semicolon-delimited ``name,offset`` entries.
    """
    records_with_url = records.filter(col("url") != "")
    document_dates = Lookup(
        records_with_url.groupBy("url").agg(F.min("date").alias("date"))
    )
    raw_entities = records_with_url.select(
        "url", *[ENTITY_COLUMNS[kind] for kind in kinds]
    )
    entries_by_kind = create_map(
        *[part for kind in kinds for part in (lit(kind), ENTITY_COLUMNS[kind])]
    )
    return (
        document_dates.join(raw_entities, ["url"], stored=True)
        .select("*", explode(entries_by_kind).alias("kind", "entries"))
        .withColumn("entry", explode(split("entries", ";")))
        .withColumn(
            "name",
            evaluate_once(lower(strip(regexp_replace("entry", _OFFSET_PATTERN, "")))),
        )
        .filter(col("name") != "")
        .groupBy("url", "kind", "name", "date")
        .agg(
            F.min(
                substring(regexp_substr("entry", lit(_OFFSET_PATTERN)), 2, 9).cast(
                    "int"
                )
            ).alias("first_offset")
        )
    )


def theme_momentum(
    records: DataFrame, sectors: Sequence[Sector], clock: Clock
) -> DataFrame:
    """Compute momentum per archive theme, flagging themes that contain a sector keyword as ``covered``."""
    keywords = string_array_literal(
        sector.theme_term for sector in sectors if sector.theme_term is not None
    )
    theme_counts = (
        document_entities(records, ["theme"])
        .groupBy(col("name").alias("theme"))
        .agg(count("*").alias("documents"), *window_sums(clock, lit(1)))
    )
    return with_momentum(theme_counts).withColumn(
        "covered", exists(keywords, lambda term: col("theme").contains(term))
    )


def theme_summaries(records: DataFrame) -> DataFrame:
    """Count ``documents`` and build mergeable HLL sketches of organisations and persons per theme and month.

    Sketches are built once per document and then joined to its themes, avoiding a cross product of themes and names.
    """
    entities = materialize(
        document_entities(records, list(ENTITY_COLUMNS)).drop("first_offset")
    )
    sketches = entities.groupBy("url").agg(
        *[
            hll_sketch_agg(
                when(col("kind") == kind, col("name")), SKETCH_PRECISION
            ).alias(column)
            for column, kind in _SKETCHED_ENTITY_KINDS.items()
        ]
    )
    theme_sketches = Lookup(sketches).join(
        entities.filter(col("kind") == "theme"), ["url"], stored=True
    )
    return theme_sketches.groupBy(
        col("name").alias("theme"), date_format("date", "yyyy-MM").alias("period")
    ).agg(
        count("*").alias("documents"),
        *[hll_union_agg(column).alias(column) for column in _SKETCHED_ENTITY_KINDS],
    )


def theme_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``theme_summaries`` per month and, by merging sketches, for the period 'all'."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(column)).alias(column)
        for column in _SKETCHED_ENTITY_KINDS
    ]
    return (
        summaries.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("theme", "period")
        .agg(F.sum("documents").alias("documents"), *estimates)
    )


def dominant_organizations(
    records: DataFrame, min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Return organisations whose approximate share of a month's mentions is at least ``min_share``.

    Each task keeps a frequent-items sketch per month, so the long tail of names is not shuffled again.
    """
    top_k = call_function(
        "approx_top_k", col("name"), lit(int(2 / min_share)), lit(MAX_TRACKED_NAMES)
    )
    return (
        document_entities(records, ["organization"])
        .groupBy(month_start("date").alias("month"))
        .agg(top_k.alias("leaders"), count("*").alias("total"))
        .select("month", inline("leaders").alias("organization", "mentions"), "total")
        .filter(col("mentions") >= min_share * col("total"))
    )


def organization_pairs(records: DataFrame) -> DataFrame:
    """Return organisation pairs that co-occur in at least two documents, with their ``lift`` over chance."""
    mentions = document_entities(records, ["organization"])
    pairs = find_recurring_pairs(
        mentions.select(col("url").alias("group"), col("name").alias("member"), "date")
    )
    return pairs.select(
        col("a").alias("org_a"),
        col("b").alias("org_b"),
        "shared",
        col("groups_a").alias("documents_a"),
        col("groups_b").alias("documents_b"),
        (
            col("shared")
            * 1.0
            * col("groups_all")
            / (col("groups_a") * 1.0 * col("groups_b"))
        ).alias("lift"),
        "last_date",
    )


def organization_influence(pairs: DataFrame) -> DataFrame:
    """Compute weighted PageRank on the co-occurrence graph from ``organization_pairs``."""
    edges = pairs.select("org_a", "org_b", "shared").toDF("a", "b", "weight")
    return page_rank(edges).toDF("organization", "links", "score")


def distress_exposure(
    pairs: DataFrame, relevant_articles: DataFrame, clock: Clock
) -> DataFrame:
    """Compute each linked organisation's hop count to the ``nearest`` company in the last month's distress news."""
    distress_articles = relevant_articles.filter(
        (col("tipo") == "Distress") & is_recent(clock)
    )
    distressed_nodes = distress_articles.select(
        explode(normalize_names("empresas")).alias("node")
    )
    distances = nearest_sources(
        pairs.select("org_a", "org_b").toDF("a", "b"), distressed_nodes
    )
    return distances.select(
        col("node").alias("organization"), "hops", col("source").alias("nearest")
    )
