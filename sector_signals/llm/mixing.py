"""Mix sources by target weight into evenly mixed, shuffled shards.

Each source is treated as a word stream: its documents in seeded order, repeated once per epoch up to its quota. The
stream is split into blocks. A splitting tree determines how many blocks each shard gets from each source, and a
permutation of the source's blocks selects which ones. Each shard is then shuffled independently, with no global sort.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    nvl,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.documents import document_key, with_document_key
from sector_signals.llm.splitting_tree import split_quotas
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import with_row_number
from sector_signals.sources.scratch import materialize

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
# Compute each source's cumulative word counts in 2^12 sort key ranges so that no task holds an entire source.
_RANGE_BITS = 12
# A prime larger than any block count, so multiplying by it modulo the block count permutes the blocks.
_PERMUTATION_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Mix options. ``volume`` is the output size as a multiple of the corpus; ``max_epochs`` is a per-source cap."""

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"[^{_ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )


class CorpusMix:
    """A weighted mix of documents by ``source``, where ``weights`` provides a ``weight`` per ``source``.

    A null source is treated like any other. Sources without a positive weight are not sampled, and duplicate weight
    rows are summed. Each source meets its target to the word: a document of any length is assigned whole to the block
    in which it starts, and only the last one sampled is truncated. Duplicate rows count as separate documents, and
    documents with no words are never sampled. The result is deterministic for the same rows and settings, regardless
    of partitioning.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs, self._settings = docs, settings
        # Wrap the source in a struct to get a null-safe join key.
        source_key = struct("source").alias("origin")
        size = word_count("text").alias("size")
        row_id = monotonically_increasing_id().alias("row")
        self._sized = materialize(
            docs.select(document_key(docs).alias("key"), row_id, source_key, size)
        )
        source_sizes = self._sized.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        weighted = source_sizes.join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        self._sources = Lookup(_with_quotas(weighted, settings))

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_words = (
            self._placements().groupBy("row").agg(F.sum("words").alias("taken"))
        )
        documents = self._sources.join(self._sized, ["origin"], stored=True).join(
            sampled_words, "row", "left"
        )
        return documents.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            nvl("taken", lit(0)).alias("taken"),
        )

    def shards(self) -> DataFrame:
        """Return each sampled ``document`` struct with its ``shard``, ``position``, ``epoch`` and ``words``."""
        # Join on a string key: the struct's type changes when read back, and that cast would shuffle the texts again.
        string_key = {"key": col("key").cast("string")}
        documents = (
            with_document_key(self._docs)
            .withColumns(string_key)
            .dropDuplicates(["key"])
        )
        sampled = self._placements().withColumns(string_key).join(documents, "key")
        text = col("document.text")
        leading_words = F.slice(
            split(text, f"(?<=[^{_ASCII_WHITESPACE}])(?=[{_ASCII_WHITESPACE}])"),
            1,
            col("words").cast("int"),
        )
        sampled_text = when(
            col("words") < col("size"), array_join(leading_words, "")
        ).otherwise(text)
        sort_key = xxhash64(lit(self._settings.seed), "source_index", "start")
        position = (
            row_number().over(
                Window.partitionBy("shard").orderBy(sort_key, "source_index", "start")
            )
            - 1
        )
        document = col("document").withField("text", sampled_text)
        return sampled.select(
            "shard",
            position.alias("position"),
            "epoch",
            "words",
            document.alias("document"),
        )

    def _placements(self) -> DataFrame:
        """Return one row per sampled document and epoch, with its stream offset ``start``, ``words`` and ``shard``."""
        epochs = sequence(lit(0), lit(math.ceil(self._settings.max_epochs) - 1))
        samples = (
            self._sources.join(self._in_stream_order(), ["origin"])
            .withColumn("epoch", explode(epochs))
            .withColumn("start", col("epoch") * col("source_size") + col("offset"))
            .withColumn("words", least("size", col("quota") - col("start")))
            .filter(col("words") > 0)
            .withColumn(
                "block",
                call_function("div", col("start"), lit(self._settings.block_words)),
            )
        )
        # The blocks are exploded from one row, so without the hint Spark would underestimate and broadcast them.
        return samples.join(
            self._dealt_blocks().hint("merge"), ["source_index", "block"]
        )

    def _in_stream_order(self) -> DataFrame:
        """Return each document with its ``offset``, the number of preceding words in its source's seeded order."""

        def exclusive_cumsum(size_col: str, window: Window) -> Column:
            return F.sum(size_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ) - col(size_col)

        hashed = self._sized.withColumn(
            "draw", xxhash64(lit(self._settings.seed), "key")
        )
        hashed = hashed.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
        ranges = hashed.groupBy("origin", "range").agg(
            F.sum("size").alias("range_size")
        )
        ranges = ranges.withColumn(
            "base",
            exclusive_cumsum(
                "range_size", Window.partitionBy("origin").orderBy("range")
            ),
        )
        offset_in_range = exclusive_cumsum(
            "size", Window.partitionBy("origin", "range").orderBy("draw", "key", "row")
        )
        return hashed.join(ranges, ["origin", "range"]).withColumn(
            "offset", col("base") + offset_in_range
        )

    def _dealt_blocks(self) -> DataFrame:
        """Assign each ``block`` of each source to a ``shard``."""
        quotas = self._sources.table.select("source_index", "blocks")
        num_shards = max(
            1,
            math.ceil(
                (quotas.agg(F.sum("blocks")).first()[0] or 0)
                / self._settings.shard_blocks
            ),
        )
        shard_quotas = self._sources.join(
            split_quotas(quotas, num_shards, self._settings.seed), ["source_index"]
        )
        slots = shard_quotas.withColumn(
            "draw", explode(sequence("first", col("first") + col("count") - 1))
        )
        shift = xxhash64(lit(self._settings.seed), "source_index")
        block = pmod(
            col("draw").cast("decimal(18)") * _PERMUTATION_PRIME + shift, col("blocks")
        )
        return slots.select(
            "source_index", block.cast("bigint").alias("block"), "shard"
        )


def _with_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Index the sources (one row each) and compute each ``target``, also as a whole-word ``quota`` and in ``blocks``."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    word_limit = when(
        weight > 0, col("source_size") * float(settings.max_epochs)
    ).otherwise(0.0)
    source_limits = materialize(
        sources.withColumns({"weight": weight, "limit": word_limit})
    )
    return (
        with_row_number(source_limits, [], ["origin"], "source_index")
        .withColumn(
            "target",
            least(
                "limit",
                col("weight") * _solve_words_per_weight(source_limits, settings.volume),
            ),
        )
        .withColumn("quota", least(F.round("target").cast("bigint"), floor("limit")))
        .withColumn("blocks", ceil(col("quota") / settings.block_words))
        .select("origin", "source_index", "source_size", "target", "quota", "blocks")
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute the number of words per unit of weight by water-filling.

    Allocate the volume by weight and redistribute any excess over the limits until no more sources are saturated.
    """

    def exact_sum(value: Column) -> Column:
        # Sum as decimal, since a floating-point sum would depend on the order in which partitions are merged.
        return F.sum(value.cast("decimal(38,18)")).cast("double")

    words_per_weight = 0.0
    while True:
        is_saturated = col("limit") <= col("weight") * words_per_weight
        remaining = F.sum("source_size") * float(volume) - exact_sum(
            when(is_saturated, col("limit")).otherwise(0.0)
        )
        candidate = sources.agg(
            try_divide(remaining, exact_sum(when(~is_saturated, col("weight"))))
        ).first()[0]
        if candidate is None or candidate <= words_per_weight:
            return words_per_weight
        words_per_weight = candidate
