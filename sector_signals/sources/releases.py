"""Read registry tables by release, handling schema drift and partially delivered snapshots.

A release is either a subdirectory of the table directory or a group of files in it whose names differ only by part
number. Producers mark a snapshot as complete with a ``_COMPLETE_<date>`` file in the table directory or a
``_SUCCESS`` file in the release directory.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    lpad,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DateType, NumericType, StringType, StructType

from sector_signals.scaling.bounded import collect_bounded
from sector_signals.session import clone_session
from sector_signals.sources.release_index import ReleaseFile, ReleaseIndex, group_files
from sector_signals.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS

COMPANY_KEY_LENGTH = 8

# Enable aggregate pushdown so that Spark reads column min/max values from Parquet footers.
_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "csv,json,orc",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class MissingColumnsError(ValueError):
    """Raised when a registry release is missing required columns."""


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's completeness flag and a ``signature`` that changes whenever its rows may have changed."""

    signature: str
    complete: bool


class FileReleases:
    """File-based registry releases. Files that are already indexed are opened only to read their rows."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        index: ReleaseIndex,
        reader: Callable[[SparkSession], DataFrameReader],
    ):
        self._spark = spark
        self._name = name
        self._index = index
        self._reader = reader
        self._stored_schemas: dict[str, StructType] = {}
        if not index.files:
            raise FileNotFoundError(f"The {name} table has no files.")
        for files in group_files(
            (file for file in index.files if file.schema is None),
            lambda file: file.batch,
        ):
            self._find_schemas(files)

    def snapshots(self, require_markers: bool = False) -> dict[date, Snapshot]:
        """Return snapshots by date. If the table has no markers, all are complete unless ``require_markers`` is set."""
        index = self._index
        files_by_day = defaultdict(list)
        undated_files = [file for file in index.files if file.days is None]
        for files in group_files(
            undated_files, lambda file: (file.batch, self._stored_schemas[file.path])
        ):
            self._find_days(files)
        index.save()
        for file in index.files:
            for day in file.days:
                files_by_day[day].append(file)
        assume_complete = not (
            require_markers
            or index.marked_days
            or any(file.marked for file in index.files)
        )
        return {
            date.fromisoformat(day): Snapshot(
                signature=hashlib.sha256(
                    repr([(file.path, file.version) for file in files]).encode()
                ).hexdigest(),
                complete=assume_complete
                or day in index.marked_days
                or all(file.marked for file in files),
            )
            for day, files in files_by_day.items()
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read each release with its own types and cast to the declared schema, optionally filtering by ``days``."""
        files = self._index.files
        if days is not None:
            requested_days = set(map(str, days))
            files = [
                file
                for file in files
                if file.days is None or requested_days.intersection(file.days)
            ] or files[:1]
        dfs = (
            self._load(group, self._spark)
            for group in group_files(files, lambda file: (file.base, file.schema))
        )
        combined_df = reduce(
            DataFrame.union,
            (df.select(cast_to_declared_types(df.schema, self._name)) for df in dfs),
        )
        return _filter_by_snapshot_dates(combined_df, days)

    def _load(
        self,
        alike: list[ReleaseFile],
        spark: SparkSession,
        schema: StructType | None = None,
    ) -> DataFrame:
        reader = self._reader(spark)
        base_path = alike[0].base
        schema = schema or alike[0].schema
        reader = reader.option("basePath", base_path) if base_path else reader
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.load([file.path for file in alike])

    def _find_schemas(self, files: list[ReleaseFile]) -> None:
        """Infer file schemas, recursively bisecting the list until each group's schemas can be merged."""
        try:
            stored_schema = self._load(files, self._spark).schema
        except (PySparkException, Py4JJavaError) as error:
            if len(files) == 1 or "CANNOT_MERGE" not in str(error):
                raise
            self._find_schemas(files[: len(files) // 2])
            self._find_schemas(files[len(files) // 2 :])
            return
        read_schema_ddl = resolve_read_schema(
            stored_schema, self._name, files[0].path
        ).toDDL()
        for file in files:
            file.schema, self._stored_schemas[file.path] = (
                read_schema_ddl,
                stored_schema,
            )

    def _find_days(self, files: list[ReleaseFile]) -> None:
        """Set each file's snapshot dates. Footers usually show a single date; otherwise scan the date column."""
        schema = self._stored_schemas[files[0].path]
        min_date = date.min
        max_date = date.max
        # Spark looks up column statistics by position, so pushdown requires the files' own schema with no nesting.
        if schema["data"].dataType == DateType() and all(
            isinstance(field.dataType, AtomicType) for field in schema
        ):
            min_date, max_date = date_range(
                self._load(files, clone_session(self._spark, _FROM_FOOTERS), schema)
            )
        if min_date == max_date:
            for file in files:
                file.days = [min_date.isoformat()] if min_date else []
            return
        file_days_df = (
            self._load(files, self._spark)
            .groupBy("_metadata.file_name")
            .agg(collect_set("data"))
        )
        days_by_file = {
            unquote(name): days
            for name, days in collect_bounded(file_days_df, "files", len(files))
        }
        for file in files:
            file.days = sorted(
                map(str, days_by_file.get(file.path.rpartition("/")[2], []))
            )


class CatalogReleases:
    """Registry releases in a catalog table or view, where change detection requires scanning the rows."""

    def __init__(self, spark: SparkSession, name: str, view: str):
        schema = resolve_read_schema(spark.table(view).schema, name, view)
        self._rows = (
            spark.table(view).to(schema).select(cast_to_declared_types(schema, name))
        )

    def snapshots(self, require_markers: bool = False) -> dict[date, Snapshot]:
        """Return snapshots by date. Markers do not apply because the catalog exposes only complete data."""
        signature = concat_ws(
            ":", count("*"), F.sum(xxhash64(*self._rows.columns).cast("decimal(38)"))
        )
        signature_rows = collect_bounded(
            self._rows.groupBy("data").agg(signature), "registry snapshots"
        )
        return {
            day: Snapshot(checksum, complete=True)
            for day, checksum in signature_rows
            if day
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return _filter_by_snapshot_dates(self._rows, days)


def date_range(rows: DataFrame) -> tuple[date | None, date | None]:
    """Return the min and max snapshot dates: None if there are none, or the widest range if footer stats fail."""
    try:
        return tuple(rows.agg(F.min("data"), F.max("data")).first())
    except (PySparkException, Py4JJavaError) as error:
        if "No min/max found" not in str(error) and "ClassCastException" not in str(
            error
        ):
            raise
        return date.min, date.max


def resolve_read_schema(stored: StructType, name: str, release: str) -> StructType:
    """Validate required columns and return the declared schema, keeping stored numeric types for string columns."""
    stored_fields = {field.name: field for field in stored}
    declared = StructType.fromDDL(SCHEMAS[name])
    missing = [
        column
        for column in declared.names
        if column not in stored_fields and column not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise MissingColumnsError(
            f"The {name} release at {release} lacks: {', '.join(missing)}."
        )
    numeric_overrides = {
        field.name: stored_fields[field.name]
        for field in declared
        if field.dataType == StringType()
        and isinstance(stored_fields.get(field.name, field).dataType, NumericType)
    }
    return StructType([numeric_overrides.get(field.name, field) for field in declared])


def cast_to_declared_types(schema: StructType, name: str) -> list[Column]:
    """Return expressions that cast the columns from ``resolve_read_schema`` to their declared types."""
    return [
        (
            col(field.name)
            if field.dataType == schema[field.name].dataType
            else _cast_code_to_string(field.name)
        )
        for field in StructType.fromDDL(SCHEMAS[name])
    ]


def _filter_by_snapshot_dates(
    rows: DataFrame, days: Collection[date] | None
) -> DataFrame:
    return rows if days is None else rows.filter(col("data").isin(list(days)))


def _cast_code_to_string(column: str) -> Column:
    """Cast a numeric code to a string (1.0 becomes '1') and zero-pad company keys, without truncating."""
    number = col(column)
    integer = number.try_cast("bigint")
    text = when(integer == number, integer.cast("string")).otherwise(
        number.cast("string")
    )
    padded = lpad(text, greatest(length(text), lit(COMPANY_KEY_LENGTH)), "0")
    return (padded if column == "cnpj_basico" else text).alias(column)
