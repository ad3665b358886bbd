"""Skew-aware equi-joins, for data in which one key may account for a large fraction of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sector_signals.sources.scratch import ScratchTable, materialize
from sector_signals.tuning import get_tuning_value

# Hot keys are hashed into a fixed number of slots to bound the broadcast size. A key that collides with a
# hot key is salted unnecessarily, which does not affect the result.
HOT_KEY_SLOTS = 1 << 21
MAX_SALT_BUCKETS = 16_384

# Per-value overhead of Spark's row format and per-row overhead of a hash table.
_VALUE_BYTES = 8
_ROW_BYTES = 32


class Lookup:
    """A materialized lookup table of unbounded size that picks a skew-safe join strategy.

    Its in-memory size is estimated during the write. A small table is broadcast, so the left side is not
    shuffled. A large table uses a shuffle join with salted hot keys. Detecting hot keys takes a second pass,
    so the left side is then materialized too, unless ``stored`` indicates that it is already cheap to
    read twice.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        observation = Observation()
        row_bytes = sum(
            (
                _estimate_size_bytes(F.col(field.name), field.dataType)
                for field in table.schema
            ),
            _ROW_BYTES,
        )
        self._written = ScratchTable(
            table.observe(observation, F.sum(lit(row_bytes)).alias("bytes"))
        )
        self.table = self._written.rows
        self.bytes = observation.get["bytes"] or 0
        self._small = self.bytes <= get_tuning_value(spark, "broadcastBytes")
        self._rows_per_salt = get_tuning_value(spark, "rowsPerSalt")

    @property
    def is_empty(self) -> bool:
        return not self.bytes

    def free(self) -> None:
        """Delete the materialized table. Call only after all joins against it have been computed."""
        self._written.free()

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        renamed: Mapping[str, str] | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the lookup table, after applying the ``renamed`` mapping to the lookup's columns."""
        column_mapping = renamed or {}
        table = self.table.toDF(
            *[column_mapping.get(column, column) for column in self.table.columns]
        )
        df = df if stored or self._small else materialize(df)
        return self._join(df, table, keys, how, df)

    def join_ends(
        self,
        pairs: DataFrame,
        key: str,
        columns: Sequence[str],
        shared_keys: Sequence[str] = (),
        stored: bool = False,
    ) -> DataFrame:
        """Join endpoints ``a`` and ``b`` of each pair on ``key``, adding ``columns`` suffixed ``_a`` and ``_b``.

        ``shared_keys`` lists additional join keys common to both endpoints.
        """
        joined = pairs = pairs if stored or self._small else materialize(pairs)
        for endpoint in "ab":
            value_columns = [
                F.col(column).alias(f"{column}_{endpoint}") for column in columns
            ]
            table = self.table.select(
                *shared_keys, F.col(key).alias(endpoint), *value_columns
            )
            joined = self._join(joined, table, [*shared_keys, endpoint], "inner", pairs)
        return joined

    def _join(
        self,
        df: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        how: str,
        stats_df: DataFrame,
    ) -> DataFrame:
        if self._small:
            return df.join(broadcast(table), list(keys), how)
        return salted_join(df, table, keys, how, self._rows_per_salt, stats_df)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int,
    stats_df: DataFrame | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each left key into buckets of about ``rows_per_salt`` rows.

    Only the matching rows of ``right_df`` are replicated, once per bucket. Key frequencies come from a separate
    pass over ``left_df``, or over the materialized ``stats_df``, where each row represents ``weight`` left rows.
    A row's salt is derived from its content and partition ID, which spreads even identical rows and is stable
    across task retries.
    """
    # Equal keys must have the same hash on both sides, even if one side uses a wider type.
    key_hash = xxhash64(
        *[
            F.col(key).try_cast(left_df.schema[key].dataType.simpleString())
            for key in keys
        ]
    )
    hot_slots = broadcast(
        (left_df if stats_df is None else stats_df)
        .groupBy(key_hash.alias("_key"))
        .agg(ceil(F.sum(lit(weight)) / rows_per_salt).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .groupBy(pmod("_key", HOT_KEY_SLOTS).alias("_slot"))
        .agg(least(F.max("_slices"), lit(MAX_SALT_BUCKETS)).alias("_slices"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_slot", pmod(key_hash, HOT_KEY_SLOTS)).join(
            hot_slots, "_slot", "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_salt"))

    num_buckets = coalesce("_slices", lit(1))
    hash_inputs = [
        col
        for field in left_df.schema
        for col in _get_hashable_fields(F.col(field.name), field.dataType)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hash_inputs), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    # Force a sort-merge join, or Spark would broadcast a table that is only small when compressed.
    replicated_df = add_salt(right_df, all_salts).hint("merge")
    return (
        add_salt(left_df, row_salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _get_hashable_fields(value: Column, data_type: DataType) -> list[Column]:
    """Return the column if hashable, otherwise its hashable struct fields. Spark cannot hash maps or variants."""
    if _is_hashable(data_type):
        return [value]
    fields = data_type if isinstance(data_type, StructType) else []
    return [
        col
        for field in fields
        for col in _get_hashable_fields(value[field.name], field.dataType)
    ]


def _is_hashable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_hashable(field.dataType) for field in data_type)
        case ArrayType(elementType=element_type):
            return _is_hashable(element_type)
        case _:
            return not isinstance(data_type, MapType | VariantType)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value).cast("bigint")
        case StructType():
            payload_bytes = lit(
                sum(
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        case ArrayType(elementType=element_type):
            zero = lit(0).cast("bigint")
            payload_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
            )
        case MapType() | VariantType():
            payload_bytes = octet_length(to_json(value)).cast("bigint")
        case _:
            return _VALUE_BYTES
    return coalesce(payload_bytes, lit(0)) + _VALUE_BYTES
