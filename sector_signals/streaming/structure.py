"""Streaming job that rebuilds each sector's structure when a registry snapshot finishes loading."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sector_signals.clock import Clock
from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.jobs.loaded_structure import build_loaded_structure
from sector_signals.jobs.registry_load import (
    NORMALIZED_SCHEMAS,
    get_latest_snapshot_dates,
    registry_folder,
    open_registry_table,
)
from sector_signals.operators.structure import STRUCTURE_TYPE
from sector_signals.sources.stored_table import MANIFESTS_DIR, StoredTable
from sector_signals.streaming.runner import process_available_batches

STRUCTURE_SCHEMA = (
    f"sector_id string, data date, company_data date, estrutura {STRUCTURE_TYPE}"
)


def open_structure_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/sector_structure", STRUCTURE_SCHEMA)


def refresh_structure(
    spark: SparkSession, prefixes: PrefixLookup, out_dir: str, clock: Clock
) -> DataFrame:
    """Process new registry loads in ``out_dir`` and return the structure as of each table's latest complete snapshot.

    The stream reads the manifests committed at the end of each load, so partial writes are never visible.
    A late-arriving older snapshot neither replaces the latest one nor triggers a rebuild.
    Changing the prefix rules or the run date triggers a rebuild even without new data.
    """
    structure = open_structure_table(spark, out_dir)

    def rebuild_if_stale(**progress: int) -> None:
        tables = {
            name: open_registry_table(spark, out_dir, name)
            for name in NORMALIZED_SCHEMAS
        }
        if not all(table.version for table in tables.values()):
            return
        latest_dates = get_latest_snapshot_dates(spark, out_dir)
        files = [
            table.partitions.get(str(latest_dates[name]))
            for name, table in tables.items()
        ]
        input_digest = hashlib.sha256(
            repr([files, prefixes.rules, clock.today]).encode()
        ).hexdigest()
        if input_digest != structure.progress.get("inputs"):
            date_columns = {
                name: lit(day).cast("date")
                for name, day in zip(("data", "company_data"), latest_dates.values())
            }
            structure_df = build_loaded_structure(
                spark, out_dir, latest_dates, prefixes, clock
            )
            structure.replace(
                structure_df.withColumns(date_columns), inputs=input_digest, **progress
            )

    manifests = spark.readStream.text(f"{registry_folder(out_dir)}/*/{MANIFESTS_DIR}")
    process_available_batches(
        manifests, structure, lambda _, batch_id: rebuild_if_stale(batch_id=batch_id)
    )
    rebuild_if_stale()
    return structure.read()
