"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, collect_list, explode, sort_array, struct


def collect_ordered_list(order_col: str, item: Column | str) -> Column:
    """Collect items into an array sorted by ``order_col``. Use only for groups known to be small."""
    item = col(item) if isinstance(item, str) else item
    return sort_array(
        collect_list(struct(col(order_col).alias("place"), item.alias("item")))
    )["item"]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that filter pushdown does not duplicate an expensive expression."""
    return explode(array(value))
