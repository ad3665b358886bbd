"""Parse labels from language model replies. Parsing fails open: articles without a valid label count as relevant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    transform,
    try_variant_get,
    when,
)

from sector_signals.functions.json_values import (
    as_array,
    as_struct,
    as_string,
    is_truthy,
    with_parsed_json,
)
from sector_signals.functions.lists import evaluate_once
from sector_signals.functions.literals import string_array_literal
from sector_signals.functions.text import strip
from sector_signals.scaling.ordering import last_per_key
from sector_signals.vocabulary import DEFAULT_EVENT_TYPE, EVENT_TYPES

LABEL_FIELDS = ("relevante", "tipo", "empresas", "valor")
LABEL_KEY = ("title", "sector_id")
CALL_ORDER = ("called_at", "batch_id", "pos")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with ``answers``, its parsed JSON array, or null if it is not a JSON array.

    Models often wrap the array in a ``json`` code fence, which is stripped first.
    """
    json_text = regexp_replace(strip("reply"), r"\A```json|```\z", "")
    return (
        with_parsed_json(replies, "answers", json_text)
        .withColumn("answers", as_array("answers"))
        .drop("reply")
    )


def align_labels(parsed: DataFrame, answer_index: Column | None = None) -> DataFrame:
    """Return one row per title, with the ``answer`` at ``answer_index`` (default ``pos``). Ignore other answers."""
    titles = parsed.select("*", posexplode("titles").alias("pos", "title"))
    answer = as_struct(
        get("answers", col("pos") if answer_index is None else answer_index),
        *LABEL_FIELDS
    )
    return titles.withColumn("answer", evaluate_once(answer)).drop("titles", "answers")


def normalize_labels(aligned: DataFrame) -> DataFrame:
    """Convert ``answer`` to typed label columns. Missing or wrongly typed fields fall back to their defaults."""
    answer = col("answer")
    event_type = try_variant_get(answer["tipo"], "$", "string")
    company_names = transform(
        as_array(answer["empresas"]), lambda name: as_string(name)
    )
    typed_columns = {
        "relevante": is_truthy(answer["relevante"]),
        "tipo": when(event_type.isin(*EVENT_TYPES), event_type),
        "empresas": array_compact(company_names),
        "valor": as_string(answer["valor"]),
        "defaulted": answer.isNull(),
    }
    return with_default_labels(aligned.withColumns(typed_columns).drop("answer"))


def read_replies(replies: DataFrame) -> DataFrame:
    """Return one validated label per element of ``titles``, preserving other columns. Requires no shuffle."""
    return normalize_labels(align_labels(parse_replies(replies)))


def with_default_labels(df: DataFrame) -> DataFrame:
    """Fill nulls with defaults in whichever label columns are present."""
    defaults = {
        "relevante": lit(True),
        "tipo": lit(DEFAULT_EVENT_TYPE),
        "empresas": string_array_literal([]),
        "valor": lit(""),
        "defaulted": lit(True),
    }
    label_columns = [name for name in df.columns if name in defaults]
    return df.withColumns(
        {name: coalesce(name, defaults[name]) for name in label_columns}
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return the model's latest label for each sector and exact title."""
    return last_per_key(labels, LABEL_KEY, CALL_ORDER)


def attach_latest_labels(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each article to the model's latest label for its sector and exact title.

    A boilerplate headline can be a hot key in both inputs without skewing the join: its labels are reduced to one
    row first, and article deduplication leaves one copy per two days.
    """
    latest = latest_labels(labels).drop("called_at", "pos")
    return with_default_labels(articles.join(latest, list(LABEL_KEY), "left"))


def filter_relevant(labelled: DataFrame) -> DataFrame:
    """Keep business news. This runs after deduplication, so an irrelevant first copy suppresses its duplicates."""
    return labelled.filter("relevante")


def label_class(
    is_relevant: Column | str = "relevante", event_type: Column | str = "tipo"
) -> Column:
    """Return a label's class: its event type, or 'irrelevant'."""
    is_relevant, event_type = (
        col(column) if isinstance(column, str) else column
        for column in (is_relevant, event_type)
    )
    return when(is_relevant, event_type).otherwise("irrelevant")
