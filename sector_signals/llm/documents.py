"""Shared helpers for document operators: row keys, skew joins and clustering of linked documents."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json, xxhash64

from sector_signals.scaling.graphs import connected_components
from sector_signals.scaling.joins import salted_join
from sector_signals.session import temporary_setting
from sector_signals.sources.scratch import materialize
from sector_signals.tuning import get_tuning_value


def attributes_hash(df: DataFrame) -> Column:
    """Hash all columns except ``text``, regardless of their names and types."""
    attribute_cols = [
        col(f"`{name.replace('`', '``')}`") for name in df.columns if name != "text"
    ]
    return xxhash64(to_json(struct(*attribute_cols), {"timeZone": "UTC"}))


def document_key(docs: DataFrame) -> Column:
    """Build a struct key shared only by identical rows. It sorts by ``doc_id`` (nulls last), then by row hash."""
    row_hash = xxhash64("text", attributes_hash(docs))
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", row_hash.alias("variant")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct next to its ``key`` to avoid name collisions with operator columns."""
    return docs.select(document_key(docs).alias("key"), struct("*").alias("document"))


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``left_df``. This scans ``left_df`` twice."""
    return salted_join(
        left_df,
        right_df,
        join_keys,
        how,
        get_tuning_value(left_df.sparkSession, "rowsPerSalt"),
    )


def with_cluster_representatives(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``key`` in each ``node``'s connected component, to the materialized ``members``."""
    joined = skew_join(members, connected_components(edges), ["node"], "left")
    clustered = materialize(
        joined.withColumn("component", coalesce("component", "node"))
    )
    representatives = clustered.groupBy("component").agg(F.min("key").alias("leader"))
    return skew_join(clustered, representatives, ["component"]).drop("component")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each step's shuffle files are deleted as soon as its result is written."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
