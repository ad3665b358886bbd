"""A Parquet table with atomic appends, full overwrites and partition overwrites.

Spark's built-in overwrite deletes the old files before the new ones are complete, and cannot overwrite a table
that it is reading. Here each write goes to a new directory and is committed by a versioned manifest listing
the table's data directories. An interrupted job leaves the previous state intact, and job progress is
committed atomically with the data. Old files are never deleted; see ``superseded_folders``.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sector_signals.functions.literals import single_row_df
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.sources.buckets import BucketSpec
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import materialize

MANIFESTS_DIR = "manifests"

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has committed to the table since it was opened."""


class StoredTable:
    """A snapshot of the table at ``folder`` as of when it was opened, plus this instance's own writes.

    ``partition`` is an expression that yields a short value of letters, digits and hyphens, such as a month.
    ``compact`` rebalances rows before writing to avoid small files. ``bucket_by`` enables shuffle-free joins and
    aggregations on that key; the bucket count is fixed to the number of shuffle partitions at the first write.
    Extra keyword arguments to the write methods are persisted in ``progress``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition: Column | None = None,
        compact: bool = False,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = None if partition is None else partition.cast("string")
        self._files = HadoopFiles(spark)
        self._manifest = _read_latest_manifest(self._files, self.folder)
        self._compact, self.buckets = compact, None
        if bucket_by:
            num_buckets = self._manifest.get("buckets") or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            self.buckets = BucketSpec(bucket_by, num_buckets)

    @property
    def version(self) -> int:
        """The table version, equal to the number of commits."""
        return self._manifest["version"]

    @property
    def progress(self) -> dict:
        """Job progress metadata committed with the data."""
        return self._manifest["progress"]

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition value to its data directories."""
        return self._manifest["partitions"]

    def read(
        self, partitions: Iterable[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table, optionally pruning files to the given ``partitions`` and writes after version ``since``."""
        selected_partitions = self.partitions if partitions is None else set(partitions)
        paths = [
            path
            for value in sorted(selected_partitions)
            for path in self.partitions.get(value, [])
        ]
        paths = [
            f"{self.folder}/{path}"
            for path in paths
            if _parse_path_version(path) > since
        ]
        if paths and self.buckets:
            return reduce(
                DataFrame.union,
                (self.buckets.read(self.spark, path, self.schema) for path in paths),
            )
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        empty_df = single_row_df(self.spark).filter(lit(False))
        return empty_df.select(lit(None).cast(self.schema).alias("row")).select("row.*")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return collect_distinct_values(rows, self._partition, "table partitions")

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Overwrite the table. Like the other updates, this raises ``ConcurrentWriteError`` on a write conflict."""
        self._commit(self._write(rows), progress)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the table with last-writer-wins semantics. ``rows`` must not be derived from the table."""
        new_partitions = self._write(rows)
        while not self._try_commit(new_partitions, {}):
            self._manifest = _read_latest_manifest(self._files, self.folder)

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[str] = (), **progress: object
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``emptied``."""
        new_partitions, emptied = self._write(rows), set(emptied)
        retained_partitions = {
            value: paths
            for value, paths in self.partitions.items()
            if value not in emptied
        }
        self._commit(retained_partitions | new_partitions, progress)

    def append(self, rows: DataFrame, **progress: object) -> None:
        updated_paths = {
            value: self.partitions.get(value, []) + paths
            for value, paths in self._write(rows).items()
        }
        self._commit(self.partitions | updated_paths, progress)

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        **progress: object,
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge(existing_partition_rows, rows)``."""
        rows = materialize(rows)
        self.replace_partitions(
            merge(self.read(self.partitions_of(rows)), rows), **progress
        )

    def superseded_folders(self) -> list[str]:
        """List data directories that the manifest no longer references. Delete them only while no job is running."""
        active = {
            path.split("/")[1] for paths in self.partitions.values() for path in paths
        }
        return [
            f"{self.folder}/data/{name}"
            for name in self._files.names(f"{self.folder}/data")
            if name not in active
        ]

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Stage rows in a new, uncommitted directory and return the paths by partition value."""
        path = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        target = f"{self.folder}/{path}"
        rows = rows.selectExpr(
            *[
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )
        partition_cols = [] if self._partition is None else [_PARTITION_COLUMN]
        rows = rows.withColumns(dict.fromkeys(partition_cols, self._partition))
        if self.buckets:
            self.buckets.write(rows, target, *partition_cols)
        else:
            (
                rows.hint("rebalance", *partition_cols) if self._compact else rows
            ).write.partitionBy(*partition_cols).parquet(target)
        if not partition_cols:
            return {_DEFAULT_PARTITION: [path]}
        partition_dirs = [
            name
            for name in self._files.names(target)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: [f"{path}/{name}"] for name in partition_dirs}

    def _commit(self, partitions: dict[str, list[str]], progress: dict) -> None:
        if not self._try_commit(partitions, progress):
            raise ConcurrentWriteError(
                f"Another run has written to {self.folder}; run this one again."
            )

    def _try_commit(self, partitions: dict[str, list[str]], progress: dict) -> bool:
        manifest = {
            "version": self.version + 1,
            "schema": self.schema.jsonValue(),
            "partitions": partitions,
            "buckets": self.buckets and self.buckets.count,
            "progress": self.progress | progress,
        }
        created = self._files.create(
            f"{self.folder}/{MANIFESTS_DIR}/{manifest['version']:08d}.json",
            json.dumps(manifest),
        )
        if created:
            self._manifest = manifest
        return created


def overwrite_table(
    rows: DataFrame, folder: str, partition: Column | None = None
) -> StoredTable:
    """Overwrite the table at ``folder`` with ``rows``."""
    table = StoredTable(rows.sparkSession, folder, rows.schema, partition)
    table.rebuild(rows)
    return table


def read_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed version of the table at ``folder``."""
    manifest = _read_latest_manifest(HadoopFiles(spark), folder)
    if not manifest["version"]:
        raise FileNotFoundError(f"No table has been stored at {folder}.")
    return StoredTable(spark, folder, StructType.fromJson(manifest["schema"])).read()


def _parse_path_version(path: str) -> int:
    return int(path.removeprefix("data/").partition("-")[0])


def _read_latest_manifest(files: HadoopFiles, folder: str) -> dict:
    manifest_names = [
        name
        for name in files.names(f"{folder}/{MANIFESTS_DIR}")
        if name.endswith(".json")
    ]
    if not manifest_names:
        return {"version": 0, "partitions": {}, "progress": {}}
    return json.loads(files.read(f"{folder}/{MANIFESTS_DIR}/{manifest_names[-1]}"))
