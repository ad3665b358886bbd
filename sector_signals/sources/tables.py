"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sector_signals.functions.registry_codes import PrefixLookup
from sector_signals.scaling.bounded import collect_bounded
from sector_signals.settings import EventRule, PrefixRule, Sector
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.release_index import ReleaseIndex
from sector_signals.sources.releases import CatalogReleases, FileReleases
from sector_signals.sources.schemas import SCHEMAS
from sector_signals.tuning import get_tuning_value

# Marks a location as the name of a table or view in Spark's catalog, which may be of any format.
CATALOG_PREFIX = "table:"
# Reader options by file extension; any other extension is read as Parquet. Reads fail on JSON or CSV records that
# do not match the declared schema, and on CSV headers with different column names or order.
FORMAT_OPTIONS = {
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


class Tables:
    """Reads input tables from ``<folder>/<name>.parquet`` (a file or directory), unless overridden in ``locations``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        unknown_tables = sorted(set(locations or {}) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}.")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.locations = {
            name: f"{self.folder}/{name}.parquet" for name in SCHEMAS
        } | dict(locations or {})
        self._files = HadoopFiles(spark)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        view = self._view(name)
        return (
            self.spark.catalog.tableExists(view)
            if view
            else self._files.exists(self.locations[name])
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        self._require(name)
        return self._read(name, StructType.fromDDL(SCHEMAS[name]))

    def read_release(self, name: str) -> DataFrame:
        """Read a registry table with its declared schema, validating that every release has the required columns.

        Some releases store string columns as numbers. These are read with their stored type and cast to string.
        """
        return self.releases(name).read()

    def releases(
        self, name: str, out_dir: str | None = None
    ) -> FileReleases | CatalogReleases:
        """Return a snapshot reader for a registry table. File metadata is cached in ``out_dir`` for later runs."""
        location = self._require(name)
        view = self._view(name)
        if view:
            return CatalogReleases(self.spark, name, view)
        index = ReleaseIndex(
            self._files, location, out_dir and f"{out_dir}/release_index/{name}.json"
        )
        return FileReleases(
            self.spark, name, index, partial(_reader, location=location)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, processing the oldest files first."""
        location = self._require(name)
        view = self._view(name)
        if view:
            return self.spark.readStream.table(view).to(
                StructType.fromDDL(SCHEMAS[name])
            )
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxFilesPerTrigger=get_tuning_value(self.spark, "filesPerBatch"),
            # By default a file copied in with an old modification time would be ignored.
            maxFileAge="36500d",
        )
        # The file stream source accepts only directories and globs, so wrap a single file name in a glob pattern.
        parent, separator, basename = location.rpartition("/")
        source_path = (
            f"{parent}{separator}{{{basename}}}"
            if self._files.is_file(location)
            else location
        )
        return _configure_reader_format(reader, location).load(source_path)

    @cached_property
    def sectors(self) -> list[Sector]:
        """The configured sectors, in report order."""
        return sorted(
            self._settings("sectors", Sector),
            key=lambda sector: (sector.sector_order, sector.sector_id),
        )

    @cached_property
    def sector_ids(self) -> list[str]:
        return [sector.sector_id for sector in self.sectors]

    @cached_property
    def prefixes(self) -> PrefixLookup:
        return PrefixLookup(self._settings("prefix_rules", PrefixRule))

    @cached_property
    def event_rules(self) -> list[EventRule]:
        return self._settings("event_rules", EventRule)

    def _settings(self, name: str, record_type: type) -> list:
        return [
            record_type(**row.asDict())
            for row in collect_bounded(self.read(name), f"rows of {name}")
        ]

    def _read(self, name: str, schema: StructType) -> DataFrame:
        location = self.locations[name]
        view = self._view(name)
        if view:
            return self.spark.table(view).to(schema)
        return _reader(self.spark, location).schema(schema).load(location)

    def _view(self, name: str) -> str | None:
        location = self.locations[name]
        return (
            location.removeprefix(CATALOG_PREFIX)
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    def _require(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(
                f"There is no {name} table at {self.locations[name]}."
            )
        return self.locations[name]


def _reader(spark: SparkSession, location: str) -> DataFrameReader:
    return _configure_reader_format(spark.read, location)


def _configure_reader_format(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrameReader | DataStreamReader:
    suffix = location.rstrip("/").rpartition(".")[2]
    return reader.format(suffix if suffix in FORMAT_OPTIONS else "parquet").options(
        **FORMAT_OPTIONS.get(suffix, {})
    )
