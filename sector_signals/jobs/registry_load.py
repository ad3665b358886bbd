"""Load registry releases into snapshot-partitioned tables and maintain each establishment's SCD Type 2 history."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sector_signals.operators import registry
from sector_signals.operators.registry_history import advance_versions, build_versions
from sector_signals.operators.release_checks import audit_release_quality
from sector_signals.session import run_concurrently
from sector_signals.sources.releases import Snapshot
from sector_signals.sources.stored_table import StoredTable
from sector_signals.sources.tables import Tables

NORMALIZED_SCHEMAS = {
    "establishments": (
        "establishment_id bigint, cnpj_basico string, data date, activity string, status string, opened date, "
        "status_since date, cnae_fiscal_secundaria string, nome_fantasia string, uf string"
    ),
    "companies": "cnpj_basico string, data date, porte string, capital double, razao_social string",
}
VERSIONS_SCHEMA = "establishment_id bigint, version int, status string, code string, valid_from date, valid_to date"

_NORMALIZERS = {
    "establishments": registry.normalize_establishments,
    "companies": registry.normalize_companies,
}
_OPEN_PARTITION = "open"


def registry_folder(out_dir: str) -> str:
    """Return the directory containing both loaded registry tables."""
    return f"{out_dir}/registry"


def open_registry_table(spark: SparkSession, out_dir: str, name: str) -> StoredTable:
    """Open the loaded ``establishments`` or ``companies`` table, which has one partition per complete snapshot."""
    return StoredTable(
        spark,
        f"{registry_folder(out_dir)}/{name}",
        NORMALIZED_SCHEMAS[name],
        col("data"),
    )


def load_snapshots(release: DataFrame, out_dir: str, name: str) -> StoredTable:
    """Normalise a raw release and store its snapshots, overwriting existing partitions for the same dates."""
    table = open_registry_table(release.sparkSession, out_dir, name)
    table.replace_partitions(_NORMALIZERS[name](release))
    return table


def load_landed_snapshots(
    tables: Tables, out_dir: str, require_markers: bool = False
) -> None:
    """For both tables, load the complete snapshots that are new or whose files changed since they were loaded."""

    def load_table(name: str) -> None:
        releases = tables.releases(name, out_dir)
        table = open_registry_table(tables.spark, out_dir, name)
        snapshots = releases.snapshots(require_markers)
        stored_signatures = table.progress.get("signatures", {})
        signatures = compute_snapshot_signatures(snapshots)
        pending_dates = [
            date.fromisoformat(day)
            for day, signature in signatures.items()
            if stored_signatures.get(day) != signature
        ]
        # Load an empty source as an empty table, but defer loading a source that has only incomplete snapshots.
        if pending_dates or not (table.version or require_markers or snapshots):
            table.replace_partitions(
                _NORMALIZERS[name](releases.read(pending_dates)),
                signatures=stored_signatures | signatures,
            )

    run_concurrently(
        tables.spark, [partial(load_table, name) for name in NORMALIZED_SCHEMAS]
    )


def compute_snapshot_signatures(snapshots: Mapping[date, Snapshot]) -> dict[str, str]:
    """Map each complete snapshot's date to a signature that changes whenever its files change."""
    return {
        day.isoformat(): snapshot.signature
        for day, snapshot in snapshots.items()
        if snapshot.complete
    }


def read_snapshot(
    tables: Tables,
    name: str,
    out_dir: str,
    day: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read only the normalised snapshot for ``day``, defaulting to the latest on or before ``until``."""
    if not tables.has(name):
        day = day or get_latest_snapshot_dates(tables.spark, tables.folder, until)[name]
        return read_normalized_snapshots(tables, name).filter(col("data") == lit(day))
    releases = tables.releases(name, out_dir)
    available_dates = sorted(
        snapshot_date
        for snapshot_date in releases.snapshots()
        if snapshot_date <= (until or date.max)
    )
    return _NORMALIZERS[name](
        releases.read(
            {day}.intersection(available_dates) if day else available_dates[-1:]
        )
    )


def read_normalized_snapshots(tables: Tables, name: str) -> DataFrame:
    """Read all snapshots of a registry table from its releases, falling back to the loaded table if there are none."""
    if (
        not tables.has(name)
        and (
            loaded_table := open_registry_table(tables.spark, tables.folder, name)
        ).version
    ):
        return loaded_table.read()
    return _NORMALIZERS[name](tables.read_release(name))


def get_latest_snapshot_dates(
    spark: SparkSession, out_dir: str, until: date | None = None
) -> dict[str, date | None]:
    """Return each loaded table's latest snapshot date on or before ``until``, using only partition metadata."""

    def get_latest_date(name: str) -> date | None:
        snapshot_dates = map(
            date.fromisoformat, open_registry_table(spark, out_dir, name).partitions
        )
        return max(
            (day for day in snapshot_dates if day <= (until or date.max)), default=None
        )

    return {name: get_latest_date(name) for name in NORMALIZED_SCHEMAS}


def read_loaded_snapshots(
    spark: SparkSession, out_dir: str, snapshot_dates: Mapping[str, date | None]
) -> list[DataFrame]:
    """Read the loaded establishments and companies at their ``snapshot_dates``. A None date yields no rows."""
    return [
        open_registry_table(spark, out_dir, name).read([str(snapshot_dates[name])])
        for name in NORMALIZED_SCHEMAS
    ]


def load_registry(tables: Tables, out_dir: str) -> DataFrame:
    """Load both tables, including invalid rows, and return the count of each data quality issue per snapshot."""
    establishments = tables.read_release("establishments")
    companies = tables.read_release("companies")
    load_snapshots(establishments, out_dir, "establishments")
    return audit_release_quality(
        establishments,
        companies,
        load_snapshots(companies, out_dir, "companies").read(),
    )


def merge_landed_snapshots(tables: Tables, out_dir: str) -> DataFrame:
    """Run ``update_version_history`` on the complete release snapshots, falling back to the loaded table."""
    name = "establishments"
    if not tables.has(name):
        return update_version_history(read_normalized_snapshots(tables, name), out_dir)
    releases = tables.releases(name, out_dir)
    signatures = compute_snapshot_signatures(releases.snapshots())
    complete_snapshots = releases.read(list(map(date.fromisoformat, signatures)))
    return update_version_history(
        _NORMALIZERS[name](complete_snapshots), out_dir, signatures
    )


def update_version_history(
    establishments: DataFrame, out_dir: str, signatures: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge new normalised snapshots into the stored version history, and return the history.

    Versions are partitioned by ``valid_to``, so each snapshot rewrites the open partition and adds one closed
    partition, leaving earlier closed partitions untouched. If ``signatures`` shows that a snapshot has changed
    since it was merged, the history is fully rebuilt.
    """
    partition = coalesce(col("valid_to").cast("string"), lit(_OPEN_PARTITION))
    history = StoredTable(
        establishments.sparkSession,
        f"{out_dir}/establishment_versions",
        VERSIONS_SCHEMA,
        partition,
    )
    merged_dates = list(history.progress.get("snapshots", []))
    snapshot_dates = registry.snapshot_dates(establishments)
    stored_signatures = history.progress.get("signatures", {})
    current_signatures = stored_signatures | dict(signatures or {})
    if changed_dates := [
        day
        for day in merged_dates
        if day in stored_signatures
        and stored_signatures[day] != current_signatures[day]
    ]:
        if not set(merged_dates) <= set(map(str, snapshot_dates)):
            raise ValueError(
                f"Snapshot {changed_dates[0]} has changed; give all merged snapshots to rebuild the history."
            )
        merged_dates = []
        history.replace(history.read([]), snapshots=merged_dates)
    pending_dates = [
        day for day in snapshot_dates if day.isoformat() not in merged_dates
    ]
    if (
        merged_dates
        and pending_dates
        and pending_dates[0].isoformat() < merged_dates[-1]
    ):
        raise ValueError(
            f"Snapshot {pending_dates[0]} precedes the stored {merged_dates[-1]}; rebuild in a new folder."
        )

    if not merged_dates and len(pending_dates) > 1:
        backfill_dates = pending_dates[:-1]
        pending_dates = pending_dates[-1:]
        merged_dates = [day.isoformat() for day in backfill_dates]
        history.replace(
            build_versions(establishments, backfill_dates),
            snapshots=merged_dates,
            signatures=current_signatures,
        )
    for day in pending_dates:
        merged_dates = [*merged_dates, day.isoformat()]
        updated_versions = advance_versions(history.read(), establishments, day)
        history.replace_partitions(
            updated_versions,
            [_OPEN_PARTITION],
            snapshots=merged_dates,
            signatures=current_signatures,
        )
    return history.read()
