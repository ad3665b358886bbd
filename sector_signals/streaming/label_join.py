"""Streaming join of search hits to the model replies that label them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from sector_signals.functions.dates import add_duration, to_utc_date
from sector_signals.functions.text import strip
from sector_signals.operators.labels import read_replies, with_default_labels
from sector_signals.operators.pages import read_article_pages
from sector_signals.scaling.ordering import asof_join_forward
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.runner import process_available_batches, is_batch_applied

MAX_LABEL_DELAY = timedelta(hours=24)

_LABEL_SCHEMA = "batch_id bigint, relevante boolean, tipo string, defaulted boolean"
ANSWERS_SCHEMA = (
    f"sector_id string, title string, called_at timestamp, pos int, {_LABEL_SCHEMA}"
)
LABELLED_HITS_SCHEMA = f"page_id bigint, pos int, sector_id string, title string, fetched_at timestamp, {_LABEL_SCHEMA}"

_HIT_COLUMNS = ("page_id", "pos", "sector_id", "title", "fetched_at")
_LABEL_COLUMNS = ("relevante", "tipo", "defaulted")


def label_hits(hits: DataFrame, answers: DataFrame) -> DataFrame:
    """Label each hit with the first answer for its sector and title requested within a day after ``fetched_at``."""
    calls = answers.select(
        "sector_id",
        "title",
        col("called_at").alias("at"),
        "batch_id",
        "pos",
        *_LABEL_COLUMNS,
    )
    joined = asof_join_forward(
        hits.withColumn("at", col("fetched_at")),
        calls,
        ["sector_id", "title"],
        "at",
        "call",
    )
    time_bounded = joined.withColumn(
        "call",
        when(
            col("call.at") <= add_duration("fetched_at", MAX_LABEL_DELAY), col("call")
        ),
    )
    label_columns = [f"call.{name}" for name in _LABEL_COLUMNS]
    return with_default_labels(
        time_bounded.select(*hits.columns, "call.batch_id", *label_columns)
    )


def join_labels(pages: DataFrame, replies: DataFrame, out_dir: str) -> DataFrame:
    """Join the page and reply streams into a table of all titled hits with their labels, and return it.

    Each hit is written immediately, with the default label if its reply has not arrived, and is updated when it
    does. No hits remain buffered when the streams end, and either stream may lag behind the other.
    Redelivered pages are deduplicated. Each micro-batch rewrites only the affected date partitions.
    """
    spark = pages.sparkSession
    answers = StoredTable(
        spark, f"{out_dir}/model_answers", ANSWERS_SCHEMA, to_utc_date("called_at")
    )
    hits = StoredTable(
        spark,
        f"{out_dir}/labelled_hits",
        LABELLED_HITS_SCHEMA,
        to_utc_date("fetched_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        if not is_batch_applied(answers, batch_id):
            answers.append(
                incoming.filter(col("called_at").isNotNull()), batch_id=batch_id
            )

        affected_times = array_compact(
            array(
                "fetched_at", "called_at", add_duration("called_at", -MAX_LABEL_DELAY)
            )
        )
        days = hits.partitions_of(
            incoming.select(explode(affected_times).alias("fetched_at"))
        )
        new_hits = incoming.filter(col("fetched_at").isNotNull()).select(*_HIT_COLUMNS)
        affected_hits = (
            hits.read(days)
            .select(*_HIT_COLUMNS)
            .union(new_hits)
            .dropDuplicates(["page_id", "pos"])
        )
        candidate_answers = answers.read(
            [*days, *(str(date.fromisoformat(day) + MAX_LABEL_DELAY) for day in days)]
        )
        labelled = label_hits(affected_hits, candidate_answers).withColumn(
            "day", to_utc_date("fetched_at")
        )
        hits.replace_partitions(labelled.hint("rebalance", "day"), batch_id=batch_id)

    page_hits = (
        read_article_pages(pages, "fetched_at")
        .withColumn("title", strip("title"))
        .select(*_HIT_COLUMNS)
    )
    combined = page_hits.unionByName(
        read_replies(replies).select(*answers.schema.names), allowMissingColumns=True
    )
    process_available_batches(combined.filter(col("title") != ""), hits, process_batch)
    return hits.read()
