"""Incremental article labelling using a paid labeller whose calls may fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, get, lit, md5, size, struct, when

from sector_signals.operators.articles import ARTICLE_KEY
from sector_signals.operators.batches import (
    Labeller,
    batch_headlines,
    call_labeller,
    pack_batches,
)
from sector_signals.operators.labels import LABEL_FIELDS, read_replies
from sector_signals.scaling.bounded import collect_distinct_values
from sector_signals.sources.scratch import materialize
from sector_signals.sources.stored_table import StoredTable

LABEL_STORE_SCHEMA = (
    "sector_id string, fingerprint string, title_hash string, relevante boolean, tipo string, "
    "empresas array<string>, valor string, defaulted boolean, error string, calls int, rejected_title string"
)
BATCHES_PER_COMMIT = 100_000

_LABEL_KEY = [*ARTICLE_KEY, "title_hash"]
# Default labels are stored in a separate partition so that retrying them does not rewrite the other labels.
_ANSWERED, _DEFAULTED = "answered", "defaulted"


def classify_headlines(
    articles: DataFrame,
    arrival_cols: Sequence[str],
    labeller: Labeller,
    out_dir: str,
    concurrency: int | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    retry_failed: bool = False,
    isolate: bool = False,
) -> DataFrame:
    """Return each deduplicated article with its batch and label, calling the labeller only for unlabelled articles.

    Labels are keyed by article and full title, so new articles that shift batch boundaries cause no relabelling,
    and an earlier duplicate that replaces an article is labelled from its own title. Labels are committed every
    ``batches_per_commit`` batches per sector, which limits the paid calls repeated after a restart. Articles in a
    failed batch keep the default label until ``retry_failed`` is set. With ``isolate``, only titles that also fail
    individually get the default label; ``read_rejected_titles`` lists them.
    """
    spark = articles.sparkSession
    label_store = _open_label_store(spark, out_dir)
    if retry_failed and _DEFAULTED in label_store.partitions:
        label_store.replace_partitions(label_store.read([]), emptied=[_DEFAULTED])

    batched = batch_headlines(articles, arrival_cols).withColumn(
        "title_hash", md5("title")
    )
    pending = materialize(batched.join(label_store.read(), _LABEL_KEY, "left_anti"))
    chunk_id_col = call_function("div", col("batch_no"), lit(batches_per_commit))
    for chunk_id in collect_distinct_values(
        pending, chunk_id_col, "commits; raise batches_per_commit"
    ):
        first_batch = chunk_id * batches_per_commit
        chunk = pending.filter(
            col("batch_no").between(first_batch, first_batch + batches_per_commit - 1)
        )
        batches = pack_batches(chunk, "fingerprint")
        replies = call_labeller(
            batches,
            labeller,
            concurrency or spark.sparkContext.defaultParallelism,
            isolate,
        )
        key_cols = {"fingerprint": get("keys", col("pos")), "title_hash": md5("title")}
        rejected_title = when(
            col("error").isNotNull() & (size("keys") == 1), col("title")
        )
        label_store.append(
            read_replies(replies)
            .withColumns(key_cols)
            .withColumn("rejected_title", rejected_title)
        )
    return batched.join(label_store.read(), _LABEL_KEY).drop(
        "title_hash", "rejected_title"
    )


def read_rejected_titles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the titles that failed labelling even when sent individually, each with its ``error``."""
    failed = (
        _open_label_store(spark, out_dir)
        .read([_DEFAULTED])
        .filter(col("rejected_title").isNotNull())
    )
    return failed.select(*ARTICLE_KEY, col("rejected_title").alias("title"), "error")


def recover_labels(
    labelled: DataFrame,
    out_dir: str,
    labeller: Labeller | None = None,
    isolate: bool = False,
) -> DataFrame:
    """Replace default labels with those recovered for the same sector and exact title. Other labels are unchanged.

    If a ``labeller`` is given, each title that is still unlabelled is first sent to it once. The ``recovered``
    column flags articles whose label was replaced.
    """
    spark = labelled.sparkSession
    folder = f"{out_dir}/recovery"
    join_keys = ["sector_id", "title_hash"]
    if labeller:
        labelled = materialize(labelled)
        titles = (
            labelled.filter("defaulted")
            .select("sector_id", "title", lit("").alias("fingerprint"))
            .distinct()
        )
        unlabelled = titles.withColumn("title_hash", md5("title")).join(
            _read_recovered_labels(spark, folder), join_keys, "left_anti"
        )
        classify_headlines(
            unlabelled, ["title"], labeller, folder, retry_failed=True, isolate=isolate
        )
    if not _open_label_store(spark, folder).version:
        return labelled.withColumn("recovered", lit(False))
    joined = labelled.withColumn("title_hash", md5("title")).join(
        _read_recovered_labels(spark, folder), join_keys, "left"
    )
    is_recovered = col("defaulted") & col("label").isNotNull()
    label_cols = {
        name: when(is_recovered, col("label")[name]).otherwise(col(name))
        for name in LABEL_FIELDS
    }
    flag_cols = {
        "defaulted": col("defaulted") & ~is_recovered,
        "recovered": is_recovered,
    }
    return joined.withColumns(label_cols | flag_cols).select(
        *labelled.columns, "recovered"
    )


def _open_label_store(spark: SparkSession, out_dir: str) -> StoredTable:
    partition_expr = when(col("defaulted"), _DEFAULTED).otherwise(_ANSWERED)
    return StoredTable(spark, f"{out_dir}/labels", LABEL_STORE_SCHEMA, partition_expr)


def _read_recovered_labels(spark: SparkSession, folder: str) -> DataFrame:
    recovered_labels = _open_label_store(spark, folder).read().filter(~col("defaulted"))
    return recovered_labels.select(
        "sector_id", "title_hash", struct(*LABEL_FIELDS).alias("label")
    )
