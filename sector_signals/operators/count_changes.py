"""Maintain counts incrementally by applying signed deltas instead of recomputing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
)


def cell_deltas(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str], identity: str
) -> DataFrame:
    """Count the rows ``added`` to and ``retracted`` from each cell.

    Each change has nullable ``before`` and ``after`` structs. A cell is the group defined by ``keys`` and the given
    ``fields`` of those structs. Rows whose cell and ``identity`` are both unchanged are ignored.
    """

    def project(side: str) -> Column:
        return when(
            col(side).isNotNull(),
            struct(*[f"{side}.{name}" for name in (*fields, identity)]),
        )

    changed = changes.filter(~project("before").eqNullSafe(project("after")))
    rows_by_sign = create_map(lit(-1), project("before"), lit(1), project("after"))
    deltas = changed.select(*keys, explode(rows_by_sign).alias("sign", "place")).filter(
        col("place").isNotNull()
    )
    cells = deltas.select(*keys, "sign", "place.*").groupBy(*keys, *fields)
    return cells.agg(
        count_if(col("sign") > 0).alias("added"),
        count_if(col("sign") < 0).alias("retracted"),
    )


def with_new_counts(
    deltas: DataFrame, counts: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Add the updated count ``n``, which may be 0, to each row from ``cell_deltas``."""
    new_count = coalesce("n", lit(0)) + col("added") - col("retracted")
    return deltas.join(counts, list(cell_keys), "left").withColumn("n", new_count)


def upsert_counts(
    counts: DataFrame, updates: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Upsert the rows from ``with_new_counts`` into ``counts``, deleting cells that are now empty."""
    unchanged = counts.join(updates, list(cell_keys), "left_anti")
    return unchanged.unionByName(updates.filter(col("n") > 0).select(*cell_keys, "n"))
