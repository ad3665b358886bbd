"""Parse and merge the report, a JSON document ``{meta, setores}`` with one entry per sector.

A report is a row with a string ``body`` column. The merge functions take and return a single such row, whose
size depends on the number of sectors rather than the data volume.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    create_map,
    forall,
    get,
    inline,
    lit,
    parse_json,
    posexplode,
    posexplode_outer,
    reverse,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    variant_get,
    when,
)

from sector_signals.clock import Clock
from sector_signals.functions.json_values import (
    as_integer,
    as_array,
    as_map,
    as_number,
    as_string,
    get_path,
    with_parsed_json,
    upsert_keys,
)
from sector_signals.functions.lists import collect_ordered_list
from sector_signals.functions.literals import typed_literal, single_row_df
from sector_signals.operators.momentum import RECENT_DAYS
from sector_signals.operators.news_blocks import FEED_FIELDS
from sector_signals.operators.structure import BUCKET_FIELDS, SHARE_COLUMNS
from sector_signals.settings import Sector

# Blocks that the news job preserves, mapped to the default JSON used when a block is missing.
KEPT_BLOCKS = {"estrutura": "{}", "fonteSetorial": "{}", "teses": "[]"}
BLOCKS = ("news", "feed", *KEPT_BLOCKS)

# Label templates for the momentum window and the news source in ``meta``.
WINDOW_LABEL = "últimos {days} dias"
NEWS_SOURCE_LABEL = "GDELT DOC API{archive} · backfill {days}d"
ARCHIVE_LABEL = " + GKG archive"


def parse_reports(reports: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed variant ``document`` and the ``ids`` of its entries.

    A report is ``readable`` if ``setores`` is an array of objects that all have a string id.
    """
    ids = transform(
        as_array("document", "$.setores"), lambda entry: as_string(entry, "$.id")
    )
    is_readable = coalesce(
        forall("ids", lambda sector_id: sector_id.isNotNull()), lit(False)
    )
    return (
        with_parsed_json(reports, "document", "body")
        .drop("body")
        .withColumn("ids", ids)
        .withColumn("readable", is_readable)
    )


def report_entries(reports: DataFrame) -> DataFrame:
    """Return one row per readable report and ``sector_id``, with its ``entry`` and ``position``.

    For duplicate ids, keep the last entry and flag it as ``repeated``.
    """
    entries = posexplode(when(col("readable"), as_array("document", "$.setores")))
    position = col("position")
    sector_id = col("sector_id")
    return (
        parse_reports(reports)
        .select("*", entries.alias("position", "entry"))
        .withColumn("sector_id", get("ids", position))
        .filter(position == F.size("ids") - array_position(reverse("ids"), sector_id))
        .withColumn("repeated", array_position("ids", sector_id) <= position)
        .drop("ids", "readable")
    )


def extract_positional_column(rows_path: str, index: int, data_type: str) -> Column:
    """Extract the element at ``index`` from each positional row at ``rows_path`` in an ``entry``."""
    return transform(
        as_array("entry", rows_path),
        lambda row: variant_get(row, f"$[{index}]", data_type),
    )


def published_structure() -> dict[str, Column]:
    """Return expressions that extract an ``entry``'s structure metrics, keyed by column name."""
    return {
        "fonte": as_string("entry", "$.estrutura.fonte"),
        **{
            name: as_integer("entry", f"$.estrutura.{name}")
            for name in ("ativas", "aberturas12m", "baixas12m")
        },
        "capital_medio": as_integer("entry", "$.estrutura.capitalMedio"),
        **{
            name: as_number("entry", f"$.estrutura.porte.{size}")
            for size, name in SHARE_COLUMNS.items()
        },
        "cnae_codes": extract_positional_column("$.estrutura.cnae", 0, "string"),
    }


def report_meta(
    clock: Clock, registry_source: Column, from_archive: bool = False
) -> Column:
    """Build the ``meta`` object with the run date, momentum window, and registry and news sources."""
    archive_suffix = ARCHIVE_LABEL if from_archive else ""
    return struct(
        lit(f"{clock.today:%d/%m/%Y}").alias("geradoEm"),
        lit(WINDOW_LABEL.format(days=RECENT_DAYS)).alias("janela"),
        registry_source.alias("baseCNPJ"),
        lit(
            NEWS_SOURCE_LABEL.format(archive=archive_suffix, days=clock.horizon_days)
        ).alias("fonteNoticias"),
    )


def merge_news(
    previous: DataFrame,
    news: DataFrame,
    sectors: Sequence[Sector],
    clock: Clock,
    from_archive: bool = False,
) -> DataFrame:
    """Build a report of exactly the configured sectors, refreshing ``news`` and ``feed`` and preserving other blocks.

    A ``previous`` report with a null or unreadable body is treated as empty.
    """
    sector_rows = [
        {"position": position, **asdict(sector)}
        for position, sector in enumerate(sectors)
    ]
    configured_sectors = single_row_df(news.sparkSession).select(
        inline(
            typed_literal(
                sector_rows,
                "array<struct<position:int,sector_id:string,nome:string,cor:string>>",
            )
        )
    )
    preserved_blocks = [
        coalesce(get_path("entry", f"$.{key}"), parse_json(lit(default))).alias(key)
        for key, default in KEPT_BLOCKS.items()
    ]
    entry = struct(
        col("sector_id").alias("id"),
        "nome",
        "cor",
        col("news")
        .withField("serie", _to_positional_rows("news.serie", ("mes", "n")))
        .alias("news"),
        _to_positional_rows("feed", FEED_FIELDS).alias("feed"),
        *preserved_blocks,
    )
    registry_source = (
        parse_reports(previous)
        .select(to_json(get_path("document", "$.meta.baseCNPJ")))
        .scalar()
    )
    meta = report_meta(
        clock, parse_json(coalesce(registry_source, lit("null"))), from_archive
    )
    return (
        configured_sectors.join(news, "sector_id")
        .join(
            report_entries(previous).select("sector_id", "entry"), "sector_id", "left"
        )
        .agg(_collect_ordered_entries(entry).alias("setores"))
        .select(to_json(struct(meta.alias("meta"), "setores")).alias("body"))
    )


def merge_structure(previous: DataFrame, structure: DataFrame) -> DataFrame:
    """Replace ``estrutura`` for the sectors listed in a readable ``previous`` report.

    ``meta.baseCNPJ`` is set to the first sector's structure source, if present. If that sector's id is
    duplicated, its last entry is used. All other fields are unchanged.
    """
    entries = (
        parse_reports(previous)
        .select(
            "document",
            posexplode_outer(as_array("document", "$.setores")).alias(
                "position", "entry"
            ),
        )
        .withColumn("sector_id", as_string("entry", "$.id"))
    )
    estrutura = to_variant_object(
        col("estrutura").withField(
            "cnae", _to_positional_rows("estrutura.cnae", BUCKET_FIELDS)
        )
    )
    merged = entries.join(structure, "sector_id", "left").agg(
        any_value("document").alias("document"),
        _collect_ordered_entries(
            _update_json_object("entry", estrutura=estrutura)
        ).alias("setores"),
    )
    first_sector_entries = F.filter(
        "setores",
        lambda entry: as_string(entry, "$.id") == as_string(get("setores", 0), "$.id"),
    )
    registry_source = as_string(
        try_element_at(first_sector_entries, lit(-1)), "$.estrutura.fonte"
    )
    meta = _update_json_object(get_path("document", "$.meta"), baseCNPJ=registry_source)
    return merged.select(
        to_json(
            _update_json_object("document", meta=meta, setores=col("setores"))
        ).alias("body")
    )


def _to_positional_rows(array_col: str, fields: Sequence[str]) -> Column:
    """Convert an array of structs to an array of mixed-type JSON arrays, the row format the front end expects."""
    return transform(
        array_col,
        lambda record: array(*[record[field].cast("variant") for field in fields]),
    )


def _update_json_object(value: Column | str, **updates: Column) -> Column:
    """Upsert the given keys into a JSON object, skipping null updates."""
    key_values = [
        item
        for key, new_value in updates.items()
        for item in (lit(key), new_value.cast("variant"))
    ]
    updated = to_variant_object(upsert_keys(as_map(value), create_map(*key_values)))
    return when(coalesce(*key_values[1::2]).isNull(), get_path(value, "$")).otherwise(
        updated
    )


def _collect_ordered_entries(entry: Column) -> Column:
    """Aggregate entries in ``position`` order, round-tripping through JSON because variants cannot be sorted."""
    return transform(
        array_compact(collect_ordered_list("position", to_json(entry))),
        lambda text: parse_json(text),
    )
