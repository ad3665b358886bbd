"""Metric extraction, change detection and format validation for stored report versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    size,
    sort_array,
    substring,
    to_json,
    transform_values,
    when,
)

from sector_signals.functions.json_values import (
    as_integer,
    as_array,
    as_map,
    as_number,
    as_string,
    get_path,
    to_canonical_json,
)
from sector_signals.functions.literals import string_array_literal
from sector_signals.operators.counts import SERIES_MONTHS
from sector_signals.operators.news_blocks import FEED_FIELDS, FEED_LENGTH
from sector_signals.operators.report import BLOCKS, parse_reports, report_entries
from sector_signals.scaling.ordering import with_row_number
from sector_signals.vocabulary import EVENT_TYPES, SIZE_CLASSES, TRENDS

_FLATTEN_ENTRIES_SQL = """
WITH RECURSIVE nodes(sector_id, steps, node) AS (
  SELECT sector_id, CAST(array() AS array<string>), entry FROM {entries}
  UNION ALL
  SELECT sector_id, array_append(steps, coalesce(child.key, CAST(child.pos AS string))), child.value
  FROM nodes, LATERAL variant_explode(node) AS child
)
SELECT sector_id, array_join(steps, '/') AS path, node FROM nodes
"""


def extract_published_metrics(versions: DataFrame) -> DataFrame:
    """Extract the key metrics for each readable version and sector. Missing or wrongly typed values become null."""
    return report_entries(versions).select(
        "version_id",
        "sector_id",
        "position",
        as_string("entry", "$.nome").alias("nome"),
        as_integer("entry", "$.news.count").alias("count30"),
        as_number("entry", "$.news.momentum").alias("momentum"),
        as_string("entry", "$.news.trend").alias("trend"),
        as_string("entry", "$.estrutura.fonte").alias("fonte"),
        as_integer("entry", "$.estrutura.ativas").alias("ativas"),
        array_size(as_array("entry", "$.feed")).alias("feed_items"),
        array_size(as_array("entry", "$.teses")).alias("teses_count"),
        as_string("document", "$.meta.baseCNPJ").alias("base_cnpj"),
    )


def changed_sectors(versions: DataFrame) -> DataFrame:
    """Return sectors added, removed or altered between consecutive readable versions, with the changed blocks."""
    readable_versions = (
        parse_reports(versions).filter("readable").select("readable", "version_id")
    )
    numbered = with_row_number(
        readable_versions, ["readable"], ["version_id"], "number"
    ).drop("readable")
    previous_versions = numbered.select(
        col("version_id").alias("previous_id"), (col("number") + 1).alias("number")
    )
    version_pairs = numbered.join(previous_versions, "number", "left").drop("number")
    canonical_blocks = transform_values(
        as_map("entry"), lambda _, block: to_canonical_json(block)
    )
    entries = report_entries(versions).select(
        "version_id", "sector_id", canonical_blocks
    )
    new_entries = entries.toDF("version_id", "sector_id", "new")
    old_entries = (
        entries.toDF("previous_id", "sector_id", "old")
        .join(version_pairs, "previous_id")
        .drop("previous_id")
    )

    block_equality = map_zip_with(
        "old", "new", lambda _, before, after: before.eqNullSafe(after)
    )
    changed_blocks = coalesce(
        sort_array(map_keys(map_filter(block_equality, lambda _, is_equal: ~is_equal))),
        string_array_literal([]),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("altered")
    )
    return (
        new_entries.join(old_entries, ["version_id", "sector_id"], "full")
        .join(version_pairs, "version_id")
        .select(
            "version_id",
            "sector_id",
            "previous_id",
            change_type.alias("change"),
            changed_blocks.alias("blocks"),
        )
        .filter((col("change") != "altered") | (size("blocks") > 0))
    )


def find_format_violations(versions: DataFrame) -> DataFrame:
    """Validate reports against the format the front end expects, returning one row per version, sector and violation."""
    has_news = as_map("entry", "$.news").isNotNull()
    has_feed = get_path("entry", "$.feed").isNotNull()
    has_structure = size(as_map("entry", "$.estrutura")) > 0
    series = as_array("entry", "$.news.serie")
    feed = as_array("entry", "$.feed")
    event_types = map_keys(as_map("entry", "$.news.eventos"))
    size_classes = sort_array(map_keys(as_map("entry", "$.estrutura.porte")))
    buckets = coalesce(as_array("entry", "$.estrutura.cnae"), array())
    bucket_total = aggregate(
        buckets, lit(0.0), lambda acc, bucket: acc + as_number(bucket, "$[2]")
    )

    # Violation name -> (condition under which the rule applies, constraint that must hold).
    rules = {
        "repeated_id": (lit(True), ~col("repeated")),
        "missing_block": (
            lit(True),
            size(array_except(string_array_literal(BLOCKS), map_keys(as_map("entry"))))
            == 0,
        ),
        "bad_trend": (has_news, as_string("entry", "$.news.trend").isin(*TRENDS)),
        "bad_serie": (
            has_news,
            (array_size(series) == SERIES_MONTHS) & _all_have_length(series, 2),
        ),
        "bad_type": (
            event_types.isNotNull(),
            size(array_except(event_types, string_array_literal(EVENT_TYPES))) == 0,
        ),
        "bad_feed": (
            has_feed,
            (array_size(feed) <= FEED_LENGTH)
            & _all_have_length(feed, len(FEED_FIELDS)),
        ),
        "no_source": (has_structure, as_string("entry", "$.estrutura.fonte") != ""),
        "bad_porte": (
            has_structure,
            size_classes == string_array_literal(sorted(SIZE_CLASSES)),
        ),
        "bad_total": (
            has_structure,
            as_number("entry", "$.estrutura.ativas") == bucket_total,
        ),
    }
    violation_exprs = [
        when(applies & ~constraint.eqNullSafe(True), name)
        for name, (applies, constraint) in rules.items()
    ]
    violations = report_entries(versions).select(
        "version_id", "sector_id", explode(array(*violation_exprs)).alias("fault")
    )
    unreadable_versions = (
        parse_reports(versions)
        .filter(~col("readable"))
        .select("version_id", lit(""), lit("unreadable"))
    )
    return violations.filter(col("fault").isNotNull()).union(unreadable_versions)


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten report entries to one row per scalar, empty array or empty object, with a ``path`` like 'news/serie/0/1'."""
    nodes = report.sparkSession.sql(
        _FLATTEN_ENTRIES_SQL, entries=report_entries(report)
    )
    node_json = to_json("node")
    number = as_number("node")
    return nodes.filter(
        node_json.isin("[]", "{}") | ~substring(node_json, 1, 1).isin("[", "{")
    ).select(
        "sector_id",
        "path",
        when(number.isNull(), coalesce(as_string("node"), node_json)).alias(
            "text_value"
        ),
        number.alias("number_value"),
    )


def _all_have_length(rows: Column, length: int) -> Column:
    return forall(rows, lambda row: array_size(as_array(row)) == length)
