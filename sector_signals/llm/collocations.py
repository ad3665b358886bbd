"""Extract collocations (phrases whose words occur together far more than apart), with exact counts per language.

Frequent words are assigned ids by rank, and adjacent id pairs are counted in tiles. The frequent pairs are then ranked
and replace the ids, so repeating the step counts trigrams, then 4-grams: an n-gram is represented as the pair of its
two overlapping (n-1)-grams, and can only be frequent if both are.

The vocabulary never has to fit in memory. The text is stored in blocks, each of which receives only the ids it needs.
Counts are pre-aggregated, so a block emits a single count per word or phrase, however frequent it is.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import zip_longest
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from sector_signals.llm import phrase_blocks
from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.documents import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    skew_join,
)
from sector_signals.llm.phrase_blocks import (
    find_frequent_pairs,
    held_ids,
    remap_ids,
    shelve_pairs,
    word_blocks,
)
from sector_signals.scaling.joins import Lookup
from sector_signals.scaling.ordering import with_row_number
from sector_signals.sources.scratch import ScratchTable, frees_scratch, materialize

UNKNOWN_LANGUAGE = "und"
# The maximum score, reached when a phrase's parts only occur within that phrase.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseSettings:
    """Collocation thresholds and partition sizes. ``block_bytes`` and ``pairs_per_shelf`` do not affect results."""

    min_count: int = 30
    max_words: int = 4
    # A phrase is dropped as a fragment if a longer frequent one accounts for this percentage of its occurrences.
    fragment_percent: int = 80
    # The amount of text and the number of partial counts that a task holds in memory at a time.
    block_bytes: int = 4 << 20
    pairs_per_shelf: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.block_bytes, self.pairs_per_shelf) < 1
        ):
            raise ValueError(
                "A phrase has at least two words, and counts and sizes must be positive."
            )


@frees_scratch
def collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang`` with its ``occurrences`` and ``score``, excluding fragments.

    Only A to Z are lowercased. Words end at spaces and tabs, and phrases at line breaks and at ``.,;:!?``. The score
    is the minimum Dice coefficient over all two-way splits of the phrase, in integer millionths. Ties go to the first
    split. ``left_count`` and ``right_count`` are the counts of its two parts, and ``lang_words`` is the language's
    total word count.

    A null language becomes ``und``. Null and empty texts are ignored, duplicate rows are each counted, and a very long
    text is processed in full in one block. Only ``lang`` and ``text`` are read, and empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        totals, ngram_dfs = _count_phrases(docs, settings)
    filtered_dfs = (
        _drop_subsumed_phrases(df, longer_df, settings)
        for df, longer_df in zip_longest(ngram_dfs[1:], ngram_dfs[2:])
    )
    return totals.join(
        _score_phrases(reduce(DataFrame.unionByName, filtered_dfs)), ["lang"]
    )


def top_collocations(
    docs: DataFrame, top_n: int, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return each language's top ``collocations`` with their ``rank``, by score, occurrences, then phrase bytes."""
    order_by = [desc("score"), desc("occurrences"), "phrase"]
    return with_row_number(
        collocations(docs, settings), ["lang"], order_by, "rank"
    ).filter(col("rank") <= top_n)


def _count_phrases(
    docs: DataFrame, settings: PhraseSettings
) -> tuple[Lookup, list[DataFrame]]:
    """Return the total word count per language and the frequent n-grams of each length, starting with unigrams.

    Each phrase has its prefix counts in ``heads``, shortest first, and its suffix counts in ``tails``, longest first.
    Both include the phrase itself.
    """
    texts_df = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)), null_to_empty("text").cast("binary")
    )
    build_blocks = partial(word_blocks, block_bytes=settings.block_bytes)
    parsed_df = texts_df.toDF("lang", "text").mapInArrow(
        build_blocks, phrase_blocks.WORD_BLOCKS_SCHEMA
    )
    blocks = ScratchTable(parsed_df.withColumn("block", monotonically_increasing_id()))
    counts_df = blocks.rows.select(
        inline(arrays_zip("langs", "counts")).alias("lang", "count")
    )
    totals = Lookup(counts_df.groupBy("lang").agg(F.sum("count").alias("lang_words")))

    words_df, ids_df = _rank_words(blocks.rows, settings)
    ngram_dfs = [words_df]
    for length in range(2, settings.max_words + 1):
        previous_blocks = blocks
        blocks = ScratchTable(_remap_block_ids(blocks.rows, ids_df, paired=length > 2))
        previous_blocks.free()
        pairs_df, ids_df = _rank_pairs(blocks.rows, settings)
        ngram_dfs.append(_build_phrases_from_pairs(pairs_df, ngram_dfs[-1]))
    return totals, ngram_dfs


def _rank_words(
    blocks_df: DataFrame, settings: PhraseSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words and a mapping from their block-local ``code`` to their global ``id``."""
    entries_df = blocks_df.select(
        "block",
        posexplode(arrays_zip("langs", "words", "counts")).alias("code", "entry"),
    )
    entries_df = entries_df.select("block", "code", "entry.*").toDF(
        "block", "code", "lang", "word", "count"
    )
    counts_df = entries_df.groupBy("word", "lang").agg(
        F.sum("count").alias("occurrences")
    )
    ranked_df = _assign_rank_ids(
        counts_df.filter(col("occurrences") >= settings.min_count), "word", "lang"
    )
    unigram_counts = array("occurrences")
    word = col("word").cast("string")
    words_df = ranked_df.withColumns(
        {"phrase": word, "word": word, "heads": unigram_counts, "tails": unigram_counts}
    )
    ids_df = entries_df.join(ranked_df.hint("shuffle_hash"), ["word", "lang"])
    return words_df, ids_df.select(
        col("block").alias("holder"), col("code").cast("bigint"), "id"
    )


def _rank_pairs(
    blocks_df: DataFrame, settings: PhraseSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent adjacent pairs (``a``, ``b``) and packed lists of the ids that each block needs."""
    num_pairs = blocks_df.agg(F.sum("pairs")).first()[0] or 0
    min_count = settings.min_count
    num_partitions = get_shuffle_partitions(blocks_df.sparkSession)
    num_buckets = num_partitions * max(
        ceil(num_pairs / settings.pairs_per_shelf / num_partitions), 1
    )
    frequent_df = materialize(
        blocks_df.mapInArrow(
            partial(shelve_pairs, shelves=num_buckets), phrase_blocks.SHARDS_SCHEMA
        )
        .groupBy("shelf")
        .applyInArrow(
            lambda bucket: find_frequent_pairs(bucket, min_count),
            phrase_blocks.FREQUENT_PAIRS_SCHEMA,
        )
    )
    ranked_df = _assign_rank_ids(
        frequent_df.filter(col("block").isNull()).drop("block", "codes"), "code"
    )
    grouped_codes = (
        frequent_df.filter(col("block").isNotNull())
        .select("shelf", "block", "codes")
        .groupBy("shelf")
    )
    cogrouped = grouped_codes.cogroup(
        ranked_df.select("shelf", "code", "id").groupBy("shelf")
    )
    return ranked_df, cogrouped.applyInArrow(held_ids, phrase_blocks.IDS_SCHEMA)


@frees_scratch
def _assign_rank_ids(frequent: DataFrame, *key: str) -> DataFrame:
    numbered_df = with_row_number(
        materialize(frequent), [], [desc("occurrences"), *key], "id"
    )
    return numbered_df.withColumn("id", col("id") - 1)


def _remap_block_ids(
    blocks_df: DataFrame, ids_df: DataFrame, paired: bool
) -> DataFrame:
    cogrouped = (
        blocks_df.select("block", "sequence")
        .groupBy("block")
        .cogroup(ids_df.groupBy("holder"))
    )
    return cogrouped.applyInArrow(
        lambda block, id_map: remap_ids(block, id_map, paired),
        phrase_blocks.BLOCKS_SCHEMA,
    )


@frees_scratch
def _build_phrases_from_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Join each pair to its overlapping ``parts`` to add its language, text, last ``word`` and count arrays."""
    prefixes_df = parts.select(col("id").alias("a"), "lang", "phrase", "heads")
    suffixes_df = parts.select(col("id").alias("b"), "word", "tails")
    phrase_columns = {
        "phrase": concat_ws(" ", "phrase", "word"),
        "heads": array_append("heads", col("occurrences")),
        "tails": array_prepend("tails", col("occurrences")),
    }
    return skew_join(
        materialize(skew_join(pairs, prefixes_df, ["a"])), suffixes_df, ["b"]
    ).withColumns(phrase_columns)


def _drop_subsumed_phrases(
    phrases_df: DataFrame, longer_df: DataFrame | None, settings: PhraseSettings
) -> DataFrame:
    """Drop phrases that are fragments of a longer frequent phrase.

    No phrase occurs more often than its parts, so ``longer_df`` only needs the phrases that are one word longer.
    """
    if longer_df is None:
        return phrases_df
    parts_df = longer_df.select(explode(array("a", "b")).alias("id"), "occurrences")
    max_counts_df = parts_df.groupBy("id").agg(
        F.max("occurrences").cast("decimal(20)").alias("within")
    )
    threshold = col("occurrences").cast("decimal(20)") * settings.fragment_percent
    is_standalone = col("within").isNull() | (col("within") * 100 < threshold)
    return (
        phrases_df.join(max_counts_df, "id", "left")
        .filter(is_standalone)
        .drop("within")
    )


def _score_phrases(phrases_df: DataFrame) -> DataFrame:
    numerator = col("occurrences").cast("decimal(20)") * (2 * SCORE_SCALE)
    num_splits = size("heads") - 1
    splits = transform(
        sequence(lit(1), num_splits),
        lambda split_at: struct(
            call_function(
                "div", numerator, col("heads")[split_at - 1] + col("tails")[split_at]
            ).alias("score"),
            split_at.alias("cut"),
            col("heads")[split_at - 1].alias("left_count"),
            col("tails")[split_at].alias("right_count"),
        ),
    )
    return phrases_df.withColumn("weakest", array_min(splits)).select(
        "lang", "phrase", "occurrences", "weakest.*"
    )
