"""The single entry point for collecting rows to the driver: configuration, snapshot dates and other small results."""

from pyspark.sql import Column, DataFrame, Row

MAX_COLLECT_ROWS = 20_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def collect_distinct_values(
    df: DataFrame, column: Column | str, description: str
) -> list:
    """Collect the sorted distinct values of a low-cardinality, non-null column."""
    return sorted(
        row[0] for row in collect_bounded(df.select(column).distinct(), description)
    )
