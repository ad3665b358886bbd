"""Parquet directories bucketed by key, so that Spark can aggregate and join them without a shuffle.

Spark stores bucketing metadata in its catalog, which may not outlive the session. A directory is therefore registered
as an external table only while it is being written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sector_signals.sources.files import HadoopFiles


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout. Tables with matching ``keys`` and the same bucket ``count`` join without a shuffle."""

    keys: Sequence[str]
    count: int

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        """Write to a new directory. Input from ``spread`` or with the same bucketing yields one file per bucket."""
        writer = (
            df.write.partitionBy(*partition_by)
            .bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=HadoopFiles(df.sparkSession).qualified(folder),
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        location = (
            HadoopFiles(spark)
            .qualified(folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        keys = ", ".join(self.keys)
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS"
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
