"""Queries on the company registry."""

from pyspark.sql import DataFrame, SparkSession

from sector_signals.clock import DEFAULT_CLOCK, Clock
from sector_signals.jobs import registry_load
from sector_signals.operators import (
    lifecycles,
    markets,
    registry_history,
    sector_mapping,
    structure,
)
from sector_signals.plans.inputs import (
    load_companies,
    load_establishments,
    load_latest_companies,
    load_latest_establishments,
    resolve_output_folder,
)
from sector_signals.sources.tables import Tables


def registry_snapshot_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each release into normalised tables partitioned by snapshot and return its data quality metrics."""
    return registry_load.load_registry(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def bucket_demography(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count active establishments, openings and closures per sector and activity bucket, and rank the buckets."""
    tables = Tables(spark, data_dir)
    return structure.rank_buckets(
        structure.aggregate_bucket_demography(
            load_latest_establishments(tables), tables.prefixes, clock
        )
    )


def size_capital_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size class distribution and mean share capital for each sector."""
    tables = Tables(spark, data_dir)
    joined = structure.join_companies(
        load_latest_establishments(tables),
        load_latest_companies(tables),
        tables.prefixes,
    )
    return structure.build_size_capital_profile(joined, tables.prefixes.sector_ids)


def structure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute structure metrics per sector and snapshot."""
    tables = Tables(spark, data_dir)
    return registry_history.structure_history(
        load_establishments(tables), load_companies(tables), tables.prefixes
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments added, removed or changed in the latest snapshot."""
    return registry_history.snapshot_changes(
        load_establishments(Tables(spark, data_dir))
    )


def establishment_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge snapshots into the SCD Type 2 establishment history and return each version with its validity period."""
    return registry_load.merge_landed_snapshots(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def active_base_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each sector's active establishment count between snapshots by cause."""
    tables = Tables(spark, data_dir)
    return registry_history.active_base_bridge(
        load_establishments(tables), tables.prefixes
    )


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each company's share capital or size class between snapshots."""
    return registry_history.company_changes(load_companies(Tables(spark, data_dir)))


def openings_closures_series(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count monthly openings and closures per sector over the last five years."""
    tables = Tables(spark, data_dir)
    return lifecycles.openings_closures_series(
        load_latest_establishments(tables), tables.prefixes, clock
    )


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate establishment survival curves for each sector."""
    tables = Tables(spark, data_dir)
    return lifecycles.survival_curves(
        load_latest_establishments(tables), tables.prefixes
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration per activity bucket and state."""
    tables = Tables(spark, data_dir)
    return markets.market_concentration(
        load_latest_establishments(tables), tables.prefixes
    )


def top_chains(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the top 20 chains per sector by active establishment count."""
    tables = Tables(spark, data_dir)
    return markets.top_chains(
        load_latest_establishments(tables),
        load_latest_companies(tables),
        tables.prefixes,
        clock,
    )


def regional_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients to identify the states where each sector is over-represented."""
    tables = Tables(spark, data_dir)
    return markets.regional_specialisation(
        load_latest_establishments(tables), tables.prefixes
    )


def capital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share capital percentiles per sector, counting each company once."""
    tables = Tables(spark, data_dir)
    return markets.capital_percentiles(
        load_latest_establishments(tables),
        load_latest_companies(tables),
        tables.prefixes,
    )


def capital_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate registry-wide capital quantiles by snapshot and size class for low-cost drift detection."""
    return markets.capital_quantiles(load_companies(Tables(spark, data_dir)))


def activity_rollup(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Roll up registry-wide business demography at every level of the activity code hierarchy."""
    return sector_mapping.activity_rollup(
        load_latest_establishments(Tables(spark, data_dir)), clock
    )


def secondary_activity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage that secondary activity codes add to each sector beyond the primary code."""
    tables = Tables(spark, data_dir)
    return sector_mapping.secondary_activity_reach(
        load_latest_establishments(tables), tables.prefixes
    )


def prefix_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prefix rules that are unused, are shadowed, or overlap other sectors."""
    tables = Tables(spark, data_dir)
    return sector_mapping.prefix_rule_audit(
        load_latest_establishments(tables), tables.prefixes
    )
