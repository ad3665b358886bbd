"""Parse raw news search responses into one row per hit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, struct, when

from sector_signals.functions.dates import parse_timestamp
from sector_signals.functions.json_values import (
    as_array,
    as_struct,
    as_string,
    with_parsed_json,
)
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.text import strip_start

HIT_KEYS = ("seendate", "title", "domain", "url")
HIT_COLUMNS = ("page_id", "pos", "sector_id", "seen_ts", "stamp_valid", *HIT_KEYS)
HIT_ORDER = ("seen_ts", "page_id", "pos")

_PAGE_COLUMNS = ("page_id", "sector_id", "slice_start", "fetched_at", "status")


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once and explode it into one row per array element, or a single row if it has none.

    ``is_hit`` flags elements that are JSON objects. Unusable pages get a ``reason`` and retain their body.
    Hits with an invalid timestamp fall back to the start of the requested time slice.
    """
    succeeded = col("status") == 200
    reason = (
        when(col("status").isNull(), "no_response")
        .when(~succeeded, "bad_status")
        .when(col("body").isNull(), "no_body")
        .when(col("response").isNull(), "invalid_json")
        .when(~strip_start("body").startswith("{"), "not_an_object")
    )
    parsed = with_parsed_json(
        pages, "response", when(succeeded, col("body"))
    ).withColumn("reason", reason)
    elements = parsed.withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    ).select(
        *_PAGE_COLUMNS,
        "reason",
        "body",
        posexplode_outer(as_array("response", "$.articles")).alias("pos", "element")
    )
    fields = {key: as_string(col("record")[key]) for key in HIT_KEYS}
    fields["is_hit"] = col("record").isNotNull()
    return (
        elements.withColumn("record", as_struct("element", *HIT_KEYS))
        .withColumn(
            "hit",
            evaluate_once(
                struct(*[value.alias(name) for name, value in fields.items()])
            ),
        )
        .select(*_PAGE_COLUMNS, "reason", "body", "pos", "hit.*")
        .withColumn("stamp", evaluate_once(parse_timestamp("seendate")))
        .withColumns(
            {
                "seen_ts": coalesce("stamp", "slice_start"),
                "stamp_valid": col("stamp").isNotNull(),
            }
        )
        .drop("stamp")
    )


def select_hits(unpacked: DataFrame, *page_cols: str) -> DataFrame:
    """Select the hits from the ``unpack_pages`` output, optionally including extra page columns."""
    return unpacked.filter("is_hit").select(*HIT_COLUMNS, *page_cols)


def select_unusable_pages(unpacked: DataFrame) -> DataFrame:
    """Select the pages rejected by ``unpack_pages``, with the rejection reason."""
    return unpacked.filter(col("reason").isNotNull()).select(
        *_PAGE_COLUMNS, "reason", "body"
    )


def read_article_pages(pages: DataFrame, *page_cols: str) -> DataFrame:
    """Return the hits from all usable pages, without date filtering or deduplication."""
    return select_hits(unpack_pages(pages), *page_cols)
