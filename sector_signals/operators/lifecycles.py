"""Establishment openings, closures and survival, derived from the dates in a single normalised snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    floor,
    posexplode,
    product,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.dates import explode_dates, month_start
from sector_signals.functions.literals import build_sector_spine
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.operators import registry
from sector_signals.operators.structure import FLOW_WINDOW_MONTHS
from sector_signals.vocabulary import STATUS_CLOSED

DAYS_PER_YEAR = 365


def openings_closures_series(
    establishments: DataFrame, prefixes: PrefixLookup, clock: Clock, months: int = 60
) -> DataFrame:
    """Count monthly openings and closures per sector, with the net change over the trailing twelve months."""
    month_range = clock.last_months(months + FLOW_WINDOW_MONTHS - 1)
    deduplicated = registry.dedup_establishments(
        registry.filter_by_prefix(establishments, prefixes),
        "stem",
        month_start("opened").alias("opened"),
        month_start(registry.closure_date()).alias("closed"),
    )
    events = deduplicated.select(
        "stem", posexplode(array("opened", "closed")).alias("is_closure", "month")
    )
    monthly_counts = (
        registry.explode_sectors(
            events.filter(col("month").between(month_range[0], month_range[-1])),
            prefixes,
        )
        .groupBy("sector_id", "month")
        .agg(
            F.sum(1 - col("is_closure")).alias("aberturas"),
            F.sum("is_closure").alias("baixas"),
        )
    )
    trailing_year_window = (
        Window.partitionBy("sector_id")
        .orderBy("month")
        .rowsBetween(1 - FLOW_WINDOW_MONTHS, 0)
    )
    return (
        build_sector_spine(establishments.sparkSession, prefixes.sector_ids)
        .withColumn("month", explode_dates(month_range))
        .join(monthly_counts, ["sector_id", "month"], "left")
        .fillna(0)
        .withColumn(
            "net12m", F.sum(col("aberturas") - col("baixas")).over(trailing_year_window)
        )
        .filter(col("month") >= month_range[-months])
    )


def survival_curves(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Compute Kaplan-Meier survival by age in years. Establishments not closed are censored at the snapshot date."""
    is_closed = col("status").eqNullSafe(STATUS_CLOSED)
    age_days = datediff(
        when(is_closed, col("status_since")).otherwise(col("data")), "opened"
    )
    lifetimes = registry.dedup_establishments(
        registry.filter_by_prefix(establishments.filter(age_days >= 0), prefixes),
        "stem",
        floor(age_days / DAYS_PER_YEAR).cast("int").alias("age"),
        is_closed.alias("closed"),
    )
    age_window = Window.partitionBy("sector_id").orderBy("age")
    at_risk = F.sum("lives").over(age_window.rowsBetween(0, Window.unboundedFollowing))
    return (
        registry.explode_sectors(lifetimes, prefixes)
        .groupBy("sector_id", "age")
        .agg(count("*").alias("lives"), count_if("closed").alias("closed"))
        .select("sector_id", "age", at_risk.alias("at_risk"), "closed")
        .withColumn(
            "survival", product(1 - col("closed") / col("at_risk")).over(age_window)
        )
    )
