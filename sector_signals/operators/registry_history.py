"""Track registry changes across releases. Inputs are normalised and contain multiple snapshots.

Windows are partitioned by establishment or company after deduplication, so each key has at most
one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from sector_signals.functions.dates import explode_dates
from sector_signals.functions.literals import typed_literal, build_sector_spine
from sector_signals.functions.numbers import sum_if
from sector_signals.functions.registry_codes import PrefixLookup, size_class
from sector_signals.operators import registry
from sector_signals.operators.structure import FLOW_WINDOW_MONTHS
from sector_signals.vocabulary import STATUS_ACTIVE, STATUS_CLOSED

VERSION_STATE = ("status", "code")
BRIDGE_CAUSES = (
    "appeared",
    "reactivated",
    "recoded_in",
    "vanished",
    "closed",
    "inactive",
    "recoded_out",
)


def structure_history(
    establishments: DataFrame, companies: DataFrame, prefixes: PrefixLookup
) -> DataFrame:
    """Compute business demography per sector and snapshot, using company sizes as of each snapshot date."""
    snapshots = registry.snapshot_dates(establishments)
    company_snapshots = registry.snapshot_dates(companies)
    as_of_dates = {
        day: max((d for d in company_snapshots if d <= day), default=None)
        for day in snapshots
    }
    company_snapshot_date = _lookup_date("data", as_of_dates)
    count_cols = ["ativas", "aberturas12m", "baixas12m"]
    small_companies = (
        companies.filter(size_class("porte") != "DEMAIS")
        .select(
            "cnpj_basico",
            col("data").alias("company_data"),
            lit(True).alias("is_small"),
        )
        .distinct()
    )
    demography = _yearly_demography(establishments, prefixes).withColumn(
        "company_data", company_snapshot_date
    )
    totals = (
        registry.explode_sectors(
            demography.join(small_companies, ["cnpj_basico", "company_data"], "left"),
            prefixes,
        )
        .groupBy("sector_id", "data")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            sum_if(col("is_small"), "ativas").alias("small"),
        )
    )
    sector_window = Window.partitionBy("sector_id").orderBy("data")
    return _fill_sector_snapshots(totals, prefixes, snapshots).select(
        "sector_id",
        "data",
        *count_cols,
        (col("ativas") - lag("ativas").over(sector_window)).alias("ativas_change"),
        company_snapshot_date.alias("company_data"),
        when(company_snapshot_date.isNotNull(), col("small")).alias("small"),
    )


def snapshot_changes(establishments: DataFrame) -> DataFrame:
    """Return establishments added, removed or changed (status, activity code or ``uf``) in the latest snapshot."""
    latest_dates = registry.snapshot_dates(establishments)[::-1][:2]
    state = struct(
        struct("status", col("activity").alias("code"), "uf").alias("state"),
        "cnpj_basico",
    )
    state_aggs = [
        F.max(when(col("data").isin(latest_dates[offset : offset + 1]), state)).alias(
            side
        )
        for offset, side in enumerate(("new", "old"))
    ]
    old, new = col("old"), col("new")
    return (
        establishments.filter(col("data").isin(latest_dates))
        .groupBy("establishment_id")
        .agg(*state_aggs)
        .filter(~old["state"].eqNullSafe(new["state"]))
        .select(
            "establishment_id",
            coalesce(new, old)["cnpj_basico"].alias("cnpj_basico"),
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            *[
                col(f"{side}.state.{field}").alias(f"{side}_{field}")
                for field in ("status", "code", "uf")
                for side in ("old", "new")
            ],
        )
    )


def build_versions(establishments: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Build SCD Type 2 history: one row per establishment and run of consecutive ``snapshots`` with equal status and code.

    ``valid_to`` is the first snapshot after the run (exclusive), or null for the current version.
    """
    states = registry.dedup_establishments(
        establishments.filter(col("data").isin(list(snapshots))),
        "data",
        "status",
        col("activity").alias("code"),
    ).withColumn("following", _next_snapshot_date(snapshots))
    establishment_window = Window.partitionBy("establishment_id").orderBy("data")
    expected_state = lag(struct(col("following").alias("data"), *VERSION_STATE)).over(
        establishment_window
    )
    return (
        states.withColumn(
            "starts", ~struct("data", *VERSION_STATE).eqNullSafe(expected_state)
        )
        .withColumn(
            "version", count_if("starts").over(establishment_window).cast("int")
        )
        .groupBy("establishment_id", "version", *VERSION_STATE)
        .agg(
            F.min("data").alias("valid_from"),
            max_by("following", "data").alias("valid_to"),
        )
    )


def advance_versions(
    history: DataFrame, establishments: DataFrame, snapshot: date
) -> DataFrame:
    """Return the SCD Type 2 rows that replace the open versions in ``history`` for the next snapshot.

    Each open version is carried forward or closed. Changed, new and returning establishments get a new version.
    """
    open_version = when(
        col("valid_to").isNull(),
        struct(struct(*VERSION_STATE).alias("state"), "valid_from"),
    )
    existing = history.groupBy("establishment_id").agg(
        F.max("version").alias("last"), F.max(open_version).alias("open")
    )
    incoming = registry.dedup_establishments(
        establishments.filter(col("data") == snapshot),
        struct("status", col("activity").alias("code")).alias("now"),
    )

    def build_version_row(
        version: Column, state: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        row = struct(
            version.alias("version"),
            *[state[name].alias(name) for name in VERSION_STATE],
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )
        return when(state.isNotNull(), row)

    old_state = col("open.state")
    new_state = col("now")
    has_changed = ~old_state.eqNullSafe(new_state)
    existing_row = build_version_row(
        col("last"), old_state, col("open.valid_from"), when(has_changed, lit(snapshot))
    )
    new_row = build_version_row(
        coalesce("last", lit(0)) + 1,
        when(has_changed, new_state),
        lit(snapshot),
        lit(None).cast("date"),
    )
    joined = existing.join(incoming, "establishment_id", "full")
    return joined.select(
        "establishment_id", inline(array(existing_row, new_row))
    ).filter(col("version").isNotNull())


def active_base_bridge(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Reconcile each sector's active count between consecutive snapshots using three gain and four loss causes."""
    snapshots = registry.snapshot_dates(establishments)
    old_state = col("before")
    new_state = col("now")

    def get_active_sectors(state: Column) -> Column:
        return coalesce(
            when(state["status"] == STATUS_ACTIVE, prefixes.sectors(state["stem"])),
            array(),
        )

    was_member = array_contains(get_active_sectors(old_state), col("sector_id"))
    is_member = array_contains(get_active_sectors(new_state), col("sector_id"))
    gain_cause = (
        when(old_state.isNull(), "appeared")
        .when(old_state["status"] != STATUS_ACTIVE, "reactivated")
        .otherwise("recoded_in")
    )
    loss_cause = (
        when(new_state.isNull(), "vanished")
        .when(new_state["status"] == STATUS_CLOSED, "closed")
        .when(new_state["status"] != STATUS_ACTIVE, "inactive")
        .otherwise("recoded_out")
    )
    totals = (
        _count_transitions(establishments, prefixes, snapshots)
        .withColumn(
            "sector_id",
            explode(
                array_union(
                    get_active_sectors(old_state), get_active_sectors(new_state)
                )
            ),
        )
        .withColumn("cause", when(~was_member, gain_cause).when(~is_member, loss_cause))
        .groupBy("sector_id", "data")
        .agg(
            sum_if(was_member, "n").alias("opening"),
            *[
                sum_if(col("cause") == cause, "n").alias(cause)
                for cause in BRIDGE_CAUSES
            ],
            sum_if(is_member, "n").alias("closing"),
        )
    )
    return _fill_sector_snapshots(totals, prefixes, snapshots[1:])


def company_changes(companies: DataFrame) -> DataFrame:
    """Return size class and capital changes since each company's previous snapshot, ignoring spelling differences."""
    company_window = Window.partitionBy("cnpj_basico").orderBy("data")
    old_capital = col("old_capital")
    new_capital = col("new_capital")
    return (
        registry.dedup_companies(companies, "data")
        .select(
            "cnpj_basico",
            "data",
            lag("data").over(company_window).alias("previous_data"),
            lag("size").over(company_window).alias("old_size"),
            col("size").alias("new_size"),
            lag("capital").over(company_window).alias("old_capital"),
            col("capital").alias("new_capital"),
        )
        .filter((col("old_size") != col("new_size")) | (old_capital != new_capital))
        .withColumn("growth", when(old_capital > 0, new_capital / old_capital - 1))
    )


def _yearly_demography(establishments: DataFrame, prefixes: PrefixLookup) -> DataFrame:
    """Count active establishments and trailing-year openings and closures per snapshot, company and stem."""
    year_bounds = add_months("data", -FLOW_WINDOW_MONTHS), col("data")
    flags = {
        "ativas": registry.is_active(),
        "aberturas12m": col("opened").between(*year_bounds),
        "baixas12m": registry.closure_date().between(*year_bounds),
    }
    keys = ["data", "cnpj_basico", "stem"]
    deduped = registry.dedup_establishments(
        registry.filter_by_prefix(establishments, prefixes).withColumns(flags),
        *keys,
        *flags,
    )
    return deduped.groupBy(*keys).agg(*[count_if(name).alias(name) for name in flags])


def _count_transitions(
    establishments: DataFrame, prefixes: PrefixLookup, snapshots: Sequence[date]
) -> DataFrame:
    """Count establishments by ``before`` and ``now`` state (null if absent) for each snapshot after the first."""
    status = when(
        col("status").isin(STATUS_ACTIVE, STATUS_CLOSED), col("status")
    ).otherwise("other")
    state = struct(status.alias("status"), prefixes.stem("activity").alias("stem"))
    # Emit each row twice: as 'now' for its own snapshot and as 'before' for the next.
    exploded_dates = posexplode(array("data", _next_snapshot_date(snapshots)))
    return (
        establishments.select(
            "establishment_id",
            state.alias("state"),
            exploded_dates.alias("age", "data"),
        )
        .filter(col("data").isin(list(snapshots[1:])))
        .groupBy("establishment_id", "data")
        .agg(
            F.max(when(col("age") == 1, col("state"))).alias("before"),
            F.max(when(col("age") == 0, col("state"))).alias("now"),
        )
        .groupBy("data", "before", "now")
        .agg(count("*").alias("n"))
    )


def _next_snapshot_date(snapshots: Sequence[date]) -> Column:
    """Return the next snapshot date for each row, or null for the latest snapshot."""
    return _lookup_date("data", dict(pairwise(snapshots)))


def _lookup_date(column: str, date_mapping: dict[date, date | None]) -> Column:
    lookup = map_from_arrays(
        typed_literal(list(date_mapping), "array<date>"),
        typed_literal(list(date_mapping.values()), "array<date>"),
    )
    return try_element_at(lookup, col(column))


def _fill_sector_snapshots(
    totals: DataFrame, prefixes: PrefixLookup, snapshots: Sequence[date]
) -> DataFrame:
    spine = build_sector_spine(totals.sparkSession, prefixes.sector_ids).withColumn(
        "data", explode_dates(snapshots)
    )
    return spine.join(totals, ["sector_id", "data"], "left").fillna(0)
