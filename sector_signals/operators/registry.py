"""Select and normalize registry snapshots, and assign establishments to sectors and buckets."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lower, when

from sector_signals.functions.numbers import parse_finite_double
from sector_signals.functions.registry_codes import (
    PrefixLookup,
    activity_code,
    size_class,
    size_name,
    size_rank,
)
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.vocabulary import STATUS_ACTIVE, STATUS_CLOSED


def is_active() -> Column:
    """Return whether the status is active. Status codes are not normalized, so '02' does not match."""
    return col("status") == STATUS_ACTIVE


def closure_date() -> Column:
    """Return the date an establishment closed, or null for any other status."""
    return when(col("status") == STATUS_CLOSED, col("status_since"))


def normalize_establishments(establishments: DataFrame) -> DataFrame:
    """Shorten commonly used column names and normalize ``activity`` to a seven-character code."""
    return establishments.withColumnsRenamed(
        {
            "cnae_fiscal_principal": "activity",
            "situacao_cadastral": "status",
            "data_inicio_atividade": "opened",
            "data_situacao_cadastral": "status_since",
            "sigla_uf": "uf",
        }
    ).withColumn("activity", activity_code("activity"))


def normalize_companies(companies: DataFrame) -> DataFrame:
    """Parse ``capital_social`` into a numeric ``capital`` (null if invalid). ``porte`` is only lowercased."""
    normalized_cols = {
        "capital_social": parse_finite_double(col("capital_social")),
        "porte": lower("porte"),
    }
    return companies.withColumns(normalized_cols).withColumnRenamed(
        "capital_social", "capital"
    )


def latest_snapshot(table: DataFrame, day: date | None = None) -> DataFrame:
    """Return the table's latest snapshot. Keys missing from it count as deleted, even if present in older snapshots.

    The subquery result is pushed down to the scan, pruning the partitions and row groups of other snapshots.
    Pass the snapshot's ``day`` to avoid the subquery, which reads the dates of all snapshots.
    """
    return table.filter(col("data") == (day or table.select(F.max("data")).scalar()))


def snapshot_dates(table: DataFrame) -> list[date]:
    """Return the table's snapshot dates in ascending order."""
    return collect_distinct_values(table, "data", "registry snapshots")


def dedup_establishments(snapshot: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``establishment_id`` and ``cols`` from a snapshot, dropping rows duplicated in the registry release."""
    return snapshot.select("establishment_id", *cols).distinct()


def filter_by_prefix(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Keep establishments that match any sector, without fan-out, and add ``stem``, the sector lookup key."""
    return establishments.withColumn("stem", prefixes.stem("activity")).filter(
        col("stem").isNotNull()
    )


def explode_sectors(matched: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Explode into one row per ``sector_id`` that ``stem`` maps to, then drop ``stem``."""
    return matched.withColumn("sector_id", explode(prefixes.sectors("stem"))).drop(
        "stem"
    )


def bucket_by_prefix(matched: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Explode into one row per ``sector_id`` with the highest-priority rule's ``code`` and ``label``; drop ``stem``."""
    bucketed = matched.withColumn("_rule", explode(prefixes.buckets("stem")))
    return bucketed.select("*", "_rule.sector_id", "_rule.code", "_rule.label").drop(
        "_rule", "stem"
    )


def map_size_class(companies: DataFrame) -> DataFrame:
    """Add a ``size`` column by mapping ``porte`` to its size class."""
    return companies.withColumn("size", size_class("porte"))


def dedup_companies(companies: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate companies, resolving conflicts to the smallest ``size`` class and the largest valid ``capital``."""
    return companies.groupBy("cnpj_basico", *extra_keys).agg(
        size_name(F.min(size_rank("porte"))).alias("size"),
        F.max("capital").alias("capital"),
    )
