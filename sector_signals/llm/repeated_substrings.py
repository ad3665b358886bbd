"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A single suffix array over the whole corpus would have to be built in one task. Instead, the corpus is partitioned so
that identical byte windows land in the same shard, and each shard builds its own suffix and longest common prefix
(LCP) arrays by external induced sorting.

Windows are routed by their anchor, a minimizer that depends only on their content. A window with a unique anchor
cannot be a duplicate and is not shuffled. The rest get a routing key (``home``) derived from one occurrence of their
anchor, which keeps a duplicated passage together. The windows of a hot anchor are salted across many shards
(``sliced``). The first occurrences in each salt bucket are then routed again, using the whole window as the anchor.
Identical documents and passages are deduplicated before the shuffle, so heavy duplication does not skew any shard.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    log2,
    pmod,
    sha2,
    shiftleft,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sector_signals.llm import repeat_shards
from sector_signals.llm.columns import (
    complement_spans,
    merge_spans,
    null_to_empty,
    span,
)
from sector_signals.llm.direct_files import direct_uri
from sector_signals.llm.documents import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    skew_join,
)
from sector_signals.scaling.joins import salted_join
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import (
    ScratchTable,
    frees_scratch,
    materialize,
    scratch_folder,
)
from sector_signals.tuning import get_tuning_value

MAX_WINDOW_LENGTH = 32_768

# The ``home`` routing key is a document hash with the chunk index in its low bits.
_CHUNK_BITS = 20
# Small shards sort fastest, but one task per shard would require millions of shuffle partitions.
_MAX_SHARDS_PER_TASK = 256


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    crowd_bytes: int = 64 << 10,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs earlier in the corpus.

    Text is treated as UTF-8, nulls are treated as empty, and matches never cross documents. The corpus is ordered by
    ``doc_id``, then by start offset. Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and
    the ``kept`` bytes, which may start or end mid-character. Rows with the same id and text count as one document
    and all get the same result; different texts with the same id are ordered by hash.

    An anchor is salted when its windows exceed ``crowd_bytes``. Shards are roughly ``shard_bytes`` in size. Each task
    holds ``memory_bytes`` of their arrays and queues in memory and spills the rest to the shared checkpoint directory.
    Fails before any work starts if tasks cannot access that directory directly.
    """
    if not 0 < length <= MAX_WINDOW_LENGTH:
        raise ValueError(f"The length must be from 1 to {MAX_WINDOW_LENGTH}.")
    doc_id = col("doc_id").cast("bigint")
    text = null_to_empty("text")
    full_docs = docs.select(
        doc_id,
        xxhash64(doc_id, text).alias("variant"),
        lit(0).alias("start"),
        text.cast("binary").alias("content"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        removed_spans = _find_spans_to_remove(
            full_docs, length, crowd_bytes, shard_bytes, memory_bytes
        )
    annotated = full_docs.withColumn("document", _document_key()).join(
        removed_spans.hint("merge"), "document", "left"
    )
    annotated = annotated.withColumns(
        {"removed": coalesce("removed", array()), "n_bytes": F.length("content")}
    )

    def slice_content(gap: Column) -> Column:
        return (
            col("content")
            .substr(gap["start"] + 1, gap["end"] - gap["start"])
            .cast("string")
        )

    kept_text = array_join(
        transform(complement_spans(col("removed"), col("n_bytes")), slice_content), ""
    )
    return annotated.select(
        "doc_id",
        col("n_bytes").cast("bigint"),
        "removed",
        kept_text.cast("binary").alias("kept"),
    )


@frees_scratch
def _find_spans_to_remove(
    whole: DataFrame, length: int, crowd_bytes: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    spark = whole.sparkSession
    spill_dir = direct_uri(
        HadoopFiles(spark).qualified(scratch_folder(spark, "queues"))
    )
    find_repeats = partial(
        repeat_shards.judge, length=length, folder=spill_dir, memory=memory_bytes
    )
    passages, duplicate_spans = _dedup_passages(
        whole.where(F.length("content") >= length)
    )
    span_dfs = [duplicate_spans]
    pending = passages.rows
    # Anchors one third of a window long are long enough to be rare and short enough to cover many windows each.
    for width in sorted({-(-length // 3), length}):
        routed = _route_passages(pending, length, width, crowd_bytes)
        passages.free()
        passages, duplicate_spans = _dedup_passages(routed)
        shard_results = _find_repeats_by_shard(passages.rows, find_repeats, shard_bytes)
        span_dfs += [
            duplicate_spans,
            shard_results.where(col("content").isNull()).drop("content"),
        ]
        pending = shard_results.where(col("content").isNotNull()).drop("end")
        if pending.isEmpty():
            break
    spans = merge_spans(collect_list(span(col("start"), col("end"))))
    return (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(_document_key().alias("document"))
        .agg(spans.alias("removed"))
    )


def _dedup_passages(passages: DataFrame) -> tuple[ScratchTable, DataFrame]:
    """Deduplicate passages by content, returning the first occurrences and the full spans of their duplicates."""
    hashed = passages.withColumns(
        {"digest": unhex(sha2("content", 256)), "place": _passage_sort_key()}
    )
    earliest = F.min(struct("place", *passages.columns)).alias("first")
    deduped = ScratchTable(
        hashed.groupBy("digest").agg(earliest).select("digest", "first.*")
    )
    spans = materialize(
        hashed.select(
            "digest", "place", (col("start") + F.length("content")).alias("end")
        )
    )
    joined = skew_join(
        spans, deduped.rows.select("digest", col("place").alias("first")), ["digest"]
    )
    return deduped, materialize(
        joined.where("place != first").select("place.*", "end").drop("unnamed")
    )


@frees_scratch
def _route_passages(
    passages: DataFrame, length: int, width: int, crowd_bytes: int
) -> DataFrame:
    """Return the sub-passages whose ``width``-byte anchors occur more than once, with their ``home`` routing key."""
    passages = passages.select(*dict(repeat_shards.PASSAGE_FIELDS))
    split_points = _compute_split_points(passages, length, width, crowd_bytes)
    joined = (
        passages.withColumn("place", _passage_sort_key())
        .join(split_points.hint("merge"), "place")
        .drop("place")
    )
    return joined.mapInArrow(
        partial(repeat_shards.cut, length=length),
        from_arrow_schema(repeat_shards.ROUTED_SCHEMA),
    )


@frees_scratch
def _compute_split_points(
    passages: DataFrame, length: int, width: int, crowd_bytes: int
) -> DataFrame:
    find_anchor_runs = partial(repeat_shards.stretches, length=length, width=width)
    anchor_runs = materialize(
        passages.mapInArrow(
            find_anchor_runs, from_arrow_schema(repeat_shards.SPANS_SCHEMA)
        )
    )
    chunk_index = floor((col("start") + col("first")) / repeat_shards.CHUNK_WINDOWS)
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        count("*").alias("stretches"),
        F.max("recurs").alias("recurred"),
        F.sum(col("count") + length - 1).alias("bytes"),
        F.min(shiftleft("variant", _CHUNK_BITS) + chunk_index).alias("holder"),
    )
    shared_anchors = materialize(
        anchor_stats.where((col("stretches") > 1) | col("recurred"))
    )
    is_hot = col("bytes") > crowd_bytes
    if width < length:
        num_salts = F.pow(2, ceil(log2(ceil(col("bytes") / crowd_bytes)))).cast(
            "bigint"
        )
        routing_key = xxhash64("holder", pmod("variant", num_salts))
        is_salted = is_hot
    else:
        # Routed on their own, copies of a hot window become identical passages and are deduplicated before sharding.
        routing_key = when(is_hot, col("anchor")).otherwise(col("holder"))
        is_salted = lit(False)
    rows_per_salt = get_tuning_value(passages.sparkSession, "rowsPerSalt")
    candidates = salted_join(
        anchor_runs,
        shared_anchors,
        ["anchor"],
        "inner",
        rows_per_salt,
        shared_anchors,
        col("stretches"),
    )
    ranges = candidates.withColumns({"home": routing_key, "sliced": is_salted}).select(
        repeat_shards.CUTS_SCHEMA.names
    )
    ranges = ranges.repartition("variant").sortWithinPartitions(
        "doc_id", "variant", "start", "first"
    )
    ranges = ranges.mapInArrow(
        partial(repeat_shards.joined_up, length=length),
        from_arrow_schema(repeat_shards.CUTS_SCHEMA),
    )
    range_list = collect_list(struct("first", "count", "home", "sliced"))
    return ranges.groupBy(_passage_sort_key().alias("place")).agg(
        range_list.alias("cuts")
    )


def _find_repeats_by_shard(
    routed: DataFrame, find_repeats: Callable, shard_bytes: int
) -> DataFrame:
    """Partition passages into shards by ``home``, then suffix-sort each task's shards sequentially."""
    spark = routed.sparkSession
    num_shards = (
        routed.agg(F.sum(F.length("content"))).first()[0] or 0
    ) // shard_bytes + 1
    shards_per_task = min(
        _MAX_SHARDS_PER_TASK, max(1, num_shards // get_shuffle_partitions(spark))
    )
    partitioned = routed.select(repeat_shards.ROUTED_SCHEMA.names).repartition(
        -(-num_shards // shards_per_task), "home"
    )
    ordered = partitioned.withColumn(
        "shard", pmod(xxhash64("home"), shards_per_task)
    ).sortWithinPartitions("shard", _passage_sort_key())
    return materialize(
        ordered.mapInArrow(
            find_repeats, from_arrow_schema(repeat_shards.REPEAT_SPAN_SCHEMA)
        )
    )


def _document_key() -> Column:
    return struct("doc_id", "variant")


def _passage_sort_key() -> Column:
    """Return the key that sorts passages in corpus order."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "variant", "start")
