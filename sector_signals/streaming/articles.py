"""Streaming ingestion and deduplication of articles from the headline feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from sector_signals.clock import Clock
from sector_signals.functions.dates import to_micros
from sector_signals.operators import articles
from sector_signals.operators.articles import ARTICLE_FIELDS, ARTICLE_KEY, FEED_ORDER
from sector_signals.operators.matching import match_sectors
from sector_signals.settings import Sector
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import StoredTable
from sector_signals.streaming.runner import process_available_batches

ARTICLES_SCHEMA = (
    "sector_id string, fingerprint string, stamp_days string, seen_ts timestamp, seq bigint, "
    "date date, date_imputed boolean, title string, source string, url string"
)


def publish_fresh_articles(
    headlines: DataFrame,
    sectors: Sequence[Sector],
    out_dir: str,
    clock: Clock,
    lateness: timedelta = timedelta(days=7),
) -> DataFrame:
    """Deduplicate with bounded state into a Spark file sink that other streams can read, and return all articles.

    The watermark would drop rows delayed by more than ``lateness``, and timestamps after the run time would advance it
    past valid articles. Each file is therefore matched to sectors and deduplicated once, and its articles are routed
    to either the watermarked stream or the ``recovered_articles`` table.
    """
    spark = headlines.sparkSession
    folder = f"{out_dir}/fresh_articles"
    key = list(ARTICLE_KEY)
    recovered = _open_article_table(headlines, f"{out_dir}/recovered_articles")
    seen_micros = unix_micros("seen_ts")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _deduplicate_batch(batch_df)
        max_seen = lit(recovered.progress.get("newest")).cast("bigint")
        is_on_time = (col("seen_ts") < lit(clock.now)) & (
            max_seen.isNull() | (seen_micros > max_seen - to_micros(lateness))
        )
        # If this batch is replayed after a restart, the watermarked stream drops the duplicates.
        incoming_df.filter(is_on_time).write.mode("append").parquet(f"{folder}/in_time")
        new_max_seen = (
            incoming_df.filter(is_on_time)
            .agg(greatest(F.max(seen_micros), max_seen))
            .first()[0]
        )
        recovered.append(
            _filter_new_articles(incoming_df.filter(~is_on_time), recovered),
            batch_id=batch_id,
            newest=new_max_seen,
        )

    process_available_batches(
        _prepare_sector_articles(headlines, sectors, clock), recovered, route_batch
    )
    if not HadoopFiles(spark).exists(f"{folder}/in_time"):
        return recovered.read()
    on_time_df = (
        spark.readStream.schema(ARTICLES_SCHEMA)
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/in_time")
    )
    deduped_df = on_time_df.withWatermark(
        "seen_ts", f"{to_micros(lateness)} microseconds"
    ).dropDuplicatesWithinWatermark(key)
    writer = deduped_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer.trigger(availableNow=True).start(f"{folder}/data").awaitTermination()
    published_df = spark.read.schema(ARTICLES_SCHEMA).parquet(f"{folder}/data")
    return published_df.unionByName(
        recovered.read().join(published_df, key, "left_anti")
    )


def append_new_articles(
    headlines: DataFrame, sectors: Sequence[Sector], out_dir: str, clock: Clock
) -> DataFrame:
    """Append articles whose fingerprint is not yet stored, and return the full table.

    Each row is deduplicated against the stored two-day bucket for its timestamp, so there is no limit on lateness.
    """
    table = _open_article_table(headlines, f"{out_dir}/feed_articles")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            _filter_new_articles(_deduplicate_batch(batch_df), table), batch_id=batch_id
        )

    process_available_batches(
        _prepare_sector_articles(headlines, sectors, clock), table, append_batch
    )
    return table.read()


def _open_article_table(headlines: DataFrame, folder: str) -> StoredTable:
    return StoredTable(
        headlines.sparkSession, folder, ARTICLES_SCHEMA, col("stamp_days"), compact=True
    )


def _filter_new_articles(incoming_df: DataFrame, table: StoredTable) -> DataFrame:
    if not table.partitions:
        return incoming_df
    return incoming_df.join(
        table.read(table.partitions_of(incoming_df)), list(ARTICLE_KEY), "left_anti"
    )


def _prepare_sector_articles(
    headlines: DataFrame, sectors: Sequence[Sector], clock: Clock
) -> DataFrame:
    return articles.prepare_articles(match_sectors(headlines, sectors), clock)


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    return materialize(
        articles.dedup_articles(batch_df, FEED_ORDER, ("stamp_days", *ARTICLE_FIELDS))
    )
