"""Training data pipeline: quality filtering, deduplication, benchmark decontamination, secret masking and mixing.

Every stage takes the session, the previous stage's output, and the input table directory. Null text is treated as
empty, long text is not truncated, other nulls and extra columns pass through, and empty input yields empty output.
Only the second stage deduplicates rows or needs a tie-breaker; the others treat all rows uniformly.
"""

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from sector_signals.llm.decontamination import drop_contaminated
from sector_signals.llm.quality import keep_good
from sector_signals.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    read_table,
    build_weighted_mix,
)
from sector_signals.llm.secret_ledger import SecretLedger
from sector_signals.llm.simhash import drop_near_duplicates
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import ScratchTable, scratch_folder

INPUT_TABLES = ("documents", "labels", "benchmark")
MIX_COLUMNS = ("shard", "position", "epoch", "words")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no trusted documents to train on."""
    return keep_good(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the lowest ``doc_id``, even if rows or ids are duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), threshold=0.8, shingle_words=5
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` from the masked text. No rows are dropped."""
    return _recompute_n_chars(
        SecretLedger(spark, ledger_dir or scratch_folder(spark, "ledger")).redact(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence with ``MIX_COLUMNS``, prefixing conflicting columns with ``input_``."""
    row = col("document")
    for name in MIX_COLUMNS:
        unique_name = name
        while unique_name in map(str.lower, docs.columns):
            unique_name = f"input_{unique_name}"
        docs = docs.withColumnRenamed(name, unique_name)
        row = row.withField(name, col(name))
    return _recompute_n_chars(
        build_weighted_mix(docs).shards().select(row.alias("row")).select("row.*")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` table. Each result is written as Parquet and read by the next stage.

    If ``out_dir`` is set, stage outputs are checkpointed there so an interrupted run on the same input files can
    resume. The secret ledger is persisted there too, so later runs scan only newly added texts.
    """
    if out_dir:
        return _load_or_init_docs(spark, sf_dir, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.free()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _load_or_init_docs(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    fs = HadoopFiles(spark)
    docs = read_table(spark, sf_dir, "documents")
    input_files = [
        sorted(fs.walk(f"{sf_dir}/{table}.parquet")) for table in INPUT_TABLES
    ]
    run_dir = f"{out_dir}/{hashlib.sha256(repr(input_files).encode()).hexdigest()[:16]}"
    for name, stage in STAGES:
        stage = (
            partial(stage, ledger_dir=f"{out_dir}/ledger")
            if stage is mask_secrets
            else stage
        )
        attempt_dirs = (
            f"{run_dir}/{name}/{attempt}" for attempt in fs.names(f"{run_dir}/{name}")
        )
        if not (
            output_path := next(
                (path for path in attempt_dirs if fs.exists(f"{path}/_SUCCESS")), None
            )
        ):
            output_path = f"{run_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
