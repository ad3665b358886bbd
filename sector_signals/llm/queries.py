"""Queries that run the operators with production settings on the corpus tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each at ``<folder>/<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    nvl,
    sha2,
    size,
    sort_array,
    transform,
)

from sector_signals.clock import DEFAULT_CLOCK
from sector_signals.llm.collocations import top_collocations
from sector_signals.llm.decontamination import find_contamination
from sector_signals.llm.documents import eager_shuffle_cleanup
from sector_signals.llm.licenses import scan_licenses
from sector_signals.llm.mixing import CorpusMix, MixSettings
from sector_signals.llm.quality import QualityModel, fit_quality_model
from sector_signals.llm.repeated_substrings import remove_repeats
from sector_signals.llm.secret_ledger import BASE_RULES, SecretLedger
from sector_signals.llm.sentence_pieces import PieceTokenizer
from sector_signals.llm.simhash import simhash_components
from sector_signals.llm.warc import (
    assemble_captures,
    metadata_field,
    with_originals,
    write_captures,
)
from sector_signals.llm.warc_records import read_records
from sector_signals.scaling.ordering import with_row_number
from sector_signals.sources.scratch import scratch_folder

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"
PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, returning per-document counts and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and the location of each match."""
    licenses = sort_array(array_distinct("matches.license_id"))
    locations = transform(
        "matches",
        lambda match: concat_ws(
            ":", match["license_id"], match["scope"], match["line"]
        ),
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        size(licenses).cast("bigint").alias("n_licenses"),
        array_join(licenses, ",").alias("licenses"),
        array_join(locations, ",").alias("matches"),
    )


def archived_captures(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new folder ``archive_dir``, then read back and summarise each capture."""
    archive_dir = archive_dir or f"{scratch_folder(spark, 'archive')}/pages"
    with eager_shuffle_cleanup(spark):
        write_captures(
            read_table(spark, folder, "pages"),
            archive_dir,
            DEFAULT_CLOCK.now,
            min_revisit_bytes=1000,
        )
        captures = assemble_captures(
            read_records(spark, archive_dir, keep_payloads=False)
        )
    payload_record = coalesce("original.response", "response")
    return with_originals(captures).select(
        metadata_field(col("metadata"), "page-id").cast("bigint").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        metadata_field(col("original.metadata"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        "response.target_uri",
        size("requests").cast("bigint").alias("n_requests"),
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the secrets detected in each document. Reuse the same ``ledger_dir`` to scan incrementally."""

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, ledger_dir or scratch_folder(spark, "ledger"))
    return ledger.findings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "version.doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def build_weighted_mix(docs: DataFrame) -> CorpusMix:
    """Build a corpus mix, assigning ``SOURCE_WEIGHTS`` round-robin to the sources sorted by name (nulls last)."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [col("source").asc_nulls_last()], "place"
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)),
        ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int"),
    )
    return CorpusMix(docs, sources.withColumn("weight", weight), MIX_SETTINGS)


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    return build_weighted_mix(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    ).usage()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate cluster."""
    components = simhash_components(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, match count, maximum containment and matched item ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        nvl(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",", "null").alias(
            "items"
        ),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, using documents labelled good and not held out as positives."""
    return fit_quality_model(
        docs, labels.filter((col("quality") == 1) & ~_is_held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    score = train_quality_model(docs, read_table(spark, folder, "labels")).score(
        col("text")
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def piece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text.

    ``model_path`` defaults to ``PIECE_MODEL`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = PieceTokenizer(
        spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        (length("trip.packed") / 4).cast("bigint").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the language's
    total word count.
    """
    return top_collocations(
        read_table(spark, folder, "documents"), PHRASES_PER_LANGUAGE
    ).select(
        "lang",
        "rank",
        "phrase",
        col("occurrences").alias("a"),
        col("left_count").alias("l"),
        col("right_count").alias("r"),
        col("lang_words").alias("n"),
        "score",
    )


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
