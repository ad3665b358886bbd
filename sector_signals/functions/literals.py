"""Configuration values embedded in the query plan as literals, to avoid joins."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given SQL type. The optimiser constant-folds it before any rows are read."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal that keeps its type even when empty."""
    return typed_literal(list(values), "array<string>")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def build_sector_spine(spark: SparkSession, sector_ids: Iterable[str]) -> DataFrame:
    """Return one row per sector. Left-joining from it preserves sectors that have no data."""
    return single_row_df(spark).select(
        explode(string_array_literal(sorted(set(sector_ids)))).alias("sector_id")
    )
