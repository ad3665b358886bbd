"""The ``estrutura`` block of the report: demography, size distribution and mean capital of each sector.

All metrics use the establishment row as their grain, so a company with fifty branches is counted fifty times.
Each input must be normalised and contain a single snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    desc,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import month_label
from sector_signals.functions.lists import collect_ordered_list
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.numbers import round2, sum_if
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.operators import registry
from sector_signals.vocabulary import SIZE_CLASSES

DEMOGRAPHY_FIELDS = ("ativas", "aberturas", "baixas")
BUCKET_FIELDS = ("code", "label", *DEMOGRAPHY_FIELDS)
SHARE_COLUMNS = {size: f"share_{size.lower()}" for size in SIZE_CLASSES}
FLOW_WINDOW_MONTHS = 12
STRUCTURE_TYPE = (
    "struct<fonte:string,ativas:bigint,aberturas12m:bigint,baixas12m:bigint,capitalMedio:bigint,"
    "porte:struct<ME:double,EPP:double,DEMAIS:double>,"
    "cnae:array<struct<code:string,label:string,ativas:bigint,aberturas:bigint,baixas:bigint>>>"
)

# Report labels for the registry source and for an unknown snapshot date.
REGISTRY_SOURCE_PREFIX = "RFB/CNPJ · "
NO_DATE_LABEL = "n.d."


def demography_count_aggs(clock: Clock) -> list[Column]:
    """Return aggregates counting active establishments and the last 12 months' openings (any status) and closures."""
    cutoff_date = lit(clock.months_ago(FLOW_WINDOW_MONTHS))
    return [
        count_if(registry.is_active()).alias("ativas"),
        count_if(col("opened") >= cutoff_date).alias("aberturas"),
        count_if(registry.closure_date() >= cutoff_date).alias("baixas"),
    ]


def demography_sum_aggs() -> list[Column]:
    """Return aggregates that roll up ``demography_count_aggs`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in DEMOGRAPHY_FIELDS]


def aggregate_bucket_demography(
    establishments: DataFrame, prefixes: PrefixLookup, clock: Clock
) -> DataFrame:
    """Compute ``demography_count_aggs`` per sector and activity bucket. Empty buckets are omitted."""
    stem_counts = (
        registry.filter_by_prefix(establishments, prefixes)
        .groupBy("stem")
        .agg(*demography_count_aggs(clock))
    )
    return (
        registry.bucket_by_prefix(stem_counts, prefixes)
        .groupBy("sector_id", "code", "label")
        .agg(*demography_sum_aggs())
    )


def rank_buckets(buckets: DataFrame) -> DataFrame:
    """Rank each sector's buckets by active establishments, descending. There is at most one bucket per rule."""
    rank_window = Window.partitionBy("sector_id").orderBy(
        desc("ativas"), "code", "label"
    )
    return buckets.withColumn("rank", row_number().over(rank_window))


def aggregate_sector_totals(
    ranked_buckets: DataFrame, sector_ids: Sequence[str]
) -> DataFrame:
    """Compute every sector's demography totals and net change, and collect its buckets by rank into ``cnae``."""
    totals = ranked_buckets.groupBy("sector_id").agg(
        F.sum("ativas").alias("ativas"),
        F.sum("aberturas").alias("aberturas12m"),
        F.sum("baixas").alias("baixas12m"),
        F.sum(col("aberturas") - col("baixas")).alias("net12m"),
        collect_ordered_list("rank", struct(*BUCKET_FIELDS)).alias("cnae"),
    )
    zero_filled = (
        build_sector_spine(ranked_buckets.sparkSession, sector_ids)
        .join(totals, "sector_id", "left")
        .fillna(0)
    )
    return zero_filled.withColumn("cnae", coalesce("cnae", array()))


def join_companies(
    establishments: DataFrame, companies: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Inner-join each sector's active establishments to their company rows, dropping unmatched establishments.

    Establishments are pre-aggregated per company into ``branches`` to avoid join skew: even a chain that owns
    a third of the registry contributes only one row per sector.
    """
    active = establishments.filter(registry.is_active()).withColumn("branches", lit(1))
    return join_branches_to_companies(active, company_sums(companies), prefixes)


def active_branches(establishments: DataFrame) -> DataFrame:
    """Count active ``branches`` per company and activity code."""
    active = establishments.filter(registry.is_active())
    return active.groupBy("cnpj_basico", "activity").agg(count("*").alias("branches"))


def company_sums(companies: DataFrame) -> DataFrame:
    """Compute the row count, non-null capital count and capital sum per company and raw size value."""
    return companies.groupBy("cnpj_basico", "porte").agg(
        count("*").alias("company_rows"),
        count("capital").alias("capital_rows"),
        F.sum("capital").alias("capital_sum"),
    )


def join_branches_to_companies(
    branches: DataFrame, company_totals: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Join ``active_branches`` to ``company_sums`` as in ``join_companies``, with no shuffle if bucketed by company."""
    sector_branches = registry.explode_sectors(
        registry.filter_by_prefix(branches, prefixes), prefixes
    )
    return (
        sector_branches.groupBy("sector_id", "cnpj_basico")
        .agg(F.sum("branches").alias("branches"))
        .join(company_totals, "cnpj_basico")
    )


def aggregate_size_capital_groups(joined: DataFrame) -> DataFrame:
    """Count establishment-company ``pairs`` and average their non-null capital, per sector and raw size value."""

    def weighted_sum(column: str) -> Column:
        return F.sum(col("branches") * col(column))

    return joined.groupBy("sector_id", "porte").agg(
        weighted_sum("company_rows").alias("pairs"),
        try_divide(weighted_sum("capital_sum"), weighted_sum("capital_rows")).alias(
            "mean_capital"
        ),
    )


def size_share_aggs() -> list[Column]:
    """Return aggregates over size groups for each class's share. Rounded to two decimals, they may not sum to 1."""
    return [
        round2(sum_if(col("size") == size, "pairs") / F.sum("pairs")).alias(name)
        for size, name in SHARE_COLUMNS.items()
    ]


def mean_capital_agg() -> Column:
    """Return an aggregate for the weighted average of the size groups' mean capital, rounded to whole reais.

    Each group is weighted by its total pair count, so missing capital is imputed with the group mean. This
    intentionally differs from a simple average of the non-null capital values.
    """
    total_weight = sum_if(col("mean_capital").isNotNull(), "pairs")
    weighted_mean = try_divide(F.sum(col("mean_capital") * col("pairs")), total_weight)
    return (
        rint(coalesce(weighted_mean, lit(0.0)))
        .try_cast("bigint")
        .alias("capital_medio")
    )


def build_size_capital_profile(
    joined: DataFrame, sector_ids: Sequence[str]
) -> DataFrame:
    """Compute size shares and mean capital for every sector, zero-filling sectors with no joined rows."""
    size_groups = registry.map_size_class(aggregate_size_capital_groups(joined))
    profile = size_groups.groupBy("sector_id").agg(
        F.sum("pairs").alias("pairs"), *size_share_aggs(), mean_capital_agg()
    )
    return (
        build_sector_spine(size_groups.sparkSession, sector_ids)
        .join(profile, "sector_id", "left")
        .fillna(0)
    )


def snapshot_provenance(establishments: DataFrame) -> DataFrame:
    """Return one row with the source and latest snapshot month in ``fonte``, e.g. 'RFB/CNPJ · fev/2026'."""
    latest_date = F.max("data")
    month = concat(month_label(latest_date), lit("/"), date_format(latest_date, "yyyy"))
    return establishments.agg(
        concat(lit(REGISTRY_SOURCE_PREFIX), coalesce(month, lit(NO_DATE_LABEL))).alias(
            "fonte"
        )
    )


def build_structure_block(
    totals: DataFrame, profile: DataFrame, provenance: DataFrame
) -> DataFrame:
    """Nest each sector's metrics into the ``estrutura`` struct."""
    structure = struct(
        provenance.scalar().alias("fonte"),
        "ativas",
        "aberturas12m",
        "baixas12m",
        col("capital_medio").alias("capitalMedio"),
        struct(*[col(name).alias(size) for size, name in SHARE_COLUMNS.items()]).alias(
            "porte"
        ),
        "cnae",
    )
    return totals.join(profile, "sector_id").select(
        "sector_id", structure.alias("estrutura")
    )


def build_sector_structure(
    establishments: DataFrame,
    companies: DataFrame,
    prefixes: PrefixLookup,
    clock: Clock,
) -> DataFrame:
    """Build ``estrutura`` for every sector that has prefix rules."""
    return build_structure_from_joined(
        establishments,
        join_companies(establishments, companies, prefixes),
        prefixes,
        clock,
    )


def build_structure_from_joined(
    establishments: DataFrame, joined: DataFrame, prefixes: PrefixLookup, clock: Clock
) -> DataFrame:
    """Build the same result as ``build_sector_structure`` from a precomputed establishment-company join."""
    totals = aggregate_sector_totals(
        rank_buckets(aggregate_bucket_demography(establishments, prefixes, clock)),
        prefixes.sector_ids,
    )
    profile = build_size_capital_profile(joined, prefixes.sector_ids)
    return build_structure_block(totals, profile, snapshot_provenance(establishments))


def flatten_structure_metrics(structure: Column) -> list[Column]:
    """Flatten the numeric metrics of an ``estrutura`` struct into top-level columns."""
    return [
        *[
            structure[name].alias(name)
            for name in ("ativas", "aberturas12m", "baixas12m")
        ],
        structure["capitalMedio"].alias("capital_medio"),
        *[structure["porte"][size].alias(name) for size, name in SHARE_COLUMNS.items()],
    ]
