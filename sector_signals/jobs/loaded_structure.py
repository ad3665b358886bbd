"""Sector structure from the loaded registry, using a bucketed join of establishments and companies.

Each snapshot is aggregated by company on first use and stored bucketed by company. The aggregates depend on neither
the prefix rules nor the run date, so later runs join them without a shuffle. Pre-aggregation also removes bucket skew:
even a chain that owns a third of the registry is reduced to a few rows.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sector_signals.clock import Clock
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.jobs.registry_load import read_loaded_snapshots, open_registry_table
from sector_signals.operators.structure import (
    active_branches,
    company_sums,
    join_branches_to_companies,
    build_structure_from_joined,
)
from sector_signals.session import run_concurrently
from sector_signals.sources.stored_table import StoredTable

_AGGREGATORS = {"establishments": active_branches, "companies": company_sums}


def build_loaded_structure(
    spark: SparkSession,
    out_dir: str,
    snapshot_dates: Mapping[str, date | None],
    prefixes: PrefixLookup,
    clock: Clock,
) -> DataFrame:
    """Build ``estrutura`` for every sector with prefix rules, reading each table at its date in ``snapshot_dates``."""
    establishments, _ = read_loaded_snapshots(spark, out_dir, snapshot_dates)
    return build_structure_from_joined(
        establishments,
        join_loaded_companies(spark, out_dir, snapshot_dates, prefixes),
        prefixes,
        clock,
    )


def join_loaded_companies(
    spark: SparkSession,
    out_dir: str,
    snapshot_dates: Mapping[str, date | None],
    prefixes: PrefixLookup,
) -> DataFrame:
    """Return the equivalent of ``join_companies`` for the loaded snapshots."""
    readers = [
        partial(_read_company_aggregates, spark, out_dir, name, snapshot_dates[name])
        for name in _AGGREGATORS
    ]
    branches, companies = run_concurrently(spark, readers)
    return join_branches_to_companies(branches, companies.hint("merge"), prefixes)


def _read_company_aggregates(
    spark: SparkSession, out_dir: str, name: str, day: date | None
) -> DataFrame:
    registry_table = open_registry_table(spark, out_dir, name)
    snapshot = str(day)
    aggregates = _AGGREGATORS[name](registry_table.read([snapshot]))
    table = StoredTable(
        spark,
        f"{out_dir}/{name}_by_company",
        aggregates.schema,
        lit(snapshot),
        bucket_by=["cnpj_basico"],
    )
    sources = table.progress.get("sources", {})
    source = registry_table.partitions.get(snapshot)
    if sources.get(snapshot) != source:
        table.replace_partitions(
            table.buckets.spread(aggregates),
            [snapshot],
            sources=sources | {snapshot: source},
        )
    return table.read([snapshot])
