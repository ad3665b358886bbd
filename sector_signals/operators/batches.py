"""Group headlines into numbered batches and send them to a labeller."""

import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from sector_signals.functions.lists import collect_ordered_list
from sector_signals.scaling.ordering import with_row_number

BATCH_SIZE = 20

# Takes the titles of one batch and returns the raw reply, expected to be a JSON array with one label per title.
Labeller = Callable[[list[str]], str]


def batch_headlines(
    articles: DataFrame, order_by: Sequence[str], size: int = BATCH_SIZE
) -> DataFrame:
    """Split each sector's articles into batches in arrival order, adding zero-based ``batch_no`` and ``place``."""
    index = col("_number") - 1
    batch_cols = {
        "batch_no": call_function("div", index, lit(size)),
        "place": (index % size).cast("int"),
    }
    return (
        with_row_number(articles, ["sector_id"], order_by, "_number")
        .withColumns(batch_cols)
        .drop("_number")
    )


def pack_batches(batched: DataFrame, key_col: str) -> DataFrame:
    """Return one row per batch, with ordered arrays of its ``titles`` and its ``key_col`` values (``keys``)."""
    items = collect_ordered_list("place", struct(key_col, "title"))
    return batched.groupBy("sector_id", "batch_no").agg(
        items[key_col].alias("keys"), items["title"].alias("titles")
    )


def build_numbered_prompt(titles: Column | str) -> Column:
    """Format a batch's titles as numbered lines, such as '1. title'."""
    lines = transform(
        titles,
        lambda title, index: concat((index + 1).cast("string"), lit(". "), title),
    )
    return array_join(lines, "\n")


def call_labeller(
    batches: DataFrame,
    labeller: Labeller,
    concurrency: int,
    bisect_on_error: bool = False,
) -> DataFrame:
    """Add the labeller's ``reply`` to each row from ``pack_batches``, with at most ``concurrency`` calls at a time.

    A call that raises produces a null reply and an ``error``; it never fails the task or another batch. With
    ``bisect_on_error``, a failed batch is split in half and retried until the failing titles are isolated, yielding
    one row per sub-batch. ``calls`` counts all calls for a batch: at most ``1 + 2 * b * ceil(log2(n))`` for ``b`` bad
    titles among ``n``, and ``2 * n - 1`` during an outage.
    """

    def try_label(titles: Sequence[str]) -> tuple[str | None, str | None]:
        try:
            reply = labeller(list(titles))
            return reply.encode("utf-8", "replace").decode("utf-8"), None
        except Exception as error:
            return None, ascii(error)

    def label_batch(batch: dict) -> list[dict]:
        results, call_count = [], 0

        def label_range(start: int, end: int, expect_failure: bool = False) -> bool:
            """Label a range and return whether it all succeeded. ``expect_failure`` means the other half succeeded."""
            nonlocal call_count
            titles, is_final = (
                batch["titles"][start:end],
                end - start == 1 or not bisect_on_error,
            )
            if is_final or not expect_failure:
                (reply, error), call_count = try_label(titles), call_count + 1
                if is_final or error is None:
                    results.append(
                        {
                            "titles": titles,
                            "keys": batch["keys"][start:end],
                            "reply": reply,
                            "error": error,
                        }
                    )
                    return error is None
            left_succeeded = label_range(start, (start + end) // 2)
            return (
                label_range((start + end) // 2, end, expect_failure=left_succeeded)
                and left_succeeded
            )

        label_range(0, len(batch["titles"]))
        if failures := [result for result in results if result["error"]]:
            failed_count = sum(len(result["titles"]) for result in failures)
            logging.getLogger("sector_signals").warning(
                "No label for %d titles: %s", failed_count, failures[0]["error"]
            )
        return [batch | result | {"calls": call_count} for result in results]

    def label_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(
                [
                    result
                    for batch in frame.to_dict("records")
                    for result in label_batch(batch)
                ]
            )

    schema = (
        StructType([*batches.schema])
        .add("reply", "string")
        .add("error", "string")
        .add("calls", "integer")
    )
    return batches.repartition(concurrency, "sector_id", "batch_no").mapInPandas(
        label_partition, schema
    )
