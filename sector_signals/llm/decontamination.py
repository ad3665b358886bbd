"""Detect benchmark contamination with a size-partitioned MinHash containment search, verified on full shingle sets.

Containment is the fraction of an item's word shingles that appear in a document. Unlike Jaccard similarity, it does
not shrink as the document grows, so fixed-length sketches would miss a short item in a long text. Instead:

- Items are partitioned by shingle count. Each partition sets the length of its items' bottom-k MinHash sketches, so
  that a sketch is longer than the number of shingles that may be missing from a matching document.
- A document's sketch keeps all its hashes up to the largest sketched hash in any partition it is long enough to match.
- A Bloom filter of the item sketches drops most other hashes during the scan, limiting shuffle for large benchmarks.
- Candidate pairs whose sketches share enough hashes are verified exactly. Candidate selection has no false negatives.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sector_signals.llm.columns import let, tokenize_words
from sector_signals.llm.documents import with_document_key
from sector_signals.scaling.bounded import collect_bounded, collect_distinct_values
from sector_signals.scaling.joins import Lookup

# Extra sketch hashes beyond those that may be missing, so one coincidental shingle match does not create a candidate.
_GUARANTEED_HITS = 2
# The Bloom filter has at most 2^20 64-bit words, and each hash sets three bits in one word.
_FILTER_ADDRESS_BITS = 20
_FILTER_BITS_PER_HASH = 3
# An item whose candidate documents reach both this fraction and this count is more likely common text than a leak.
_SWEEPING_SHARE, _SWEEPING_DOCUMENTS = 0.05, 20
_MAX_LOGGED_ITEMS = 20

log = logging.getLogger(__name__)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``: the ``item_id`` and ``containment`` of each item it contains.

    ``benchmark`` has ``item_id`` and ``text`` columns. Case and punctuation are ignored. An item shorter than a shingle
    is treated as one shingle and matches documents that contain its words consecutively; an item with no words never
    matches. Duplicate items count once, while duplicate documents are kept in the result. Long texts are never
    truncated. A warning is logged for items that are candidate matches for a large fraction of the corpus.
    """
    return _with_matches(docs, benchmark, threshold, shingle_words).select(
        "key.doc_id", "matches"
    )


def count_documents_per_item(matches_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each ``item_id`` in the output of ``find_contamination``."""
    return (
        matches_df.select(inline("matches"))
        .groupBy("item_id")
        .agg(count("*").alias("documents"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, threshold, shingle_words)
        .filter(F.size("matches") == 0)
        .select("document.*")
    )


def shingle_hashes(
    text: Column, shingle_words: int, extra_lengths: Sequence[int] = ()
) -> Column:
    """Return 64-bit hashes of all word shingles of lengths ``shingle_words`` and ``extra_lengths``, with duplicates."""

    def hash_ngrams(words: Column, length: int) -> Column:
        starts = F.slice(words, 1, greatest(F.size(words) - length + 1, lit(1)))
        return transform(starts, lambda _, i: xxhash64(F.slice(words, i + 1, length)))

    lengths = [shingle_words, *extra_lengths]
    return let(
        tokenize_words(text),
        lambda words: reduce(
            concat, [hash_ngrams(words, length) for length in lengths]
        ),
    )


def apply_bloom_filter(df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Keep all rows whose ``hash`` is in ``hashes_df``, with a false positive rate of about 1% at four million hashes.

    ``df`` is not shuffled. The size of the broadcast filter is bounded regardless of the number of hashes.
    """
    value = col("hash")
    one = lit(1).cast("bigint")
    address = value.bitwiseAND((1 << _FILTER_ADDRESS_BITS) - 1)
    positions = [
        shiftright(value, _FILTER_ADDRESS_BITS + 6 * n).bitwiseAND(63)
        for n in range(_FILTER_BITS_PER_HASH)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, pos.cast("int")) for pos in positions],
    )
    filter_df = broadcast(
        hashes_df.groupBy(address.alias("address")).agg(bit_or(mask).alias("word"))
    )
    return df.join(
        filter_df,
        (address == col("address")) & (col("word").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items = Lookup(_build_item_sketches(benchmark, threshold, shingle_words))
    short_lengths = collect_distinct_values(
        items.table.filter(col("length") < shingle_words), "length", "item lengths"
    )
    keyed_df = with_document_key(docs)
    shingles = shingle_hashes(col("document.text"), shingle_words, short_lengths)
    pairs_df = _candidates(
        keyed_df.select("key", shingles.alias("shingles")), items.table, threshold
    )
    candidates = items.join(pairs_df, ["item"]).groupBy("key")
    candidates = Lookup(
        candidates.agg(collect_list(struct("item_id", "shingles")).alias("items"))
    )
    _warn_on_frequent_items(candidates.table, docs.count())

    def score_item(doc_shingles: Column, item: Column) -> Column:
        containment = F.size(array_intersect(doc_shingles, item["shingles"])) / F.size(
            item["shingles"]
        )
        return struct(
            item["item_id"].alias("item_id"), containment.alias("containment")
        )

    scored_items = let(
        shingles,
        lambda doc_shingles: transform(
            "items", lambda item: score_item(doc_shingles, item)
        ),
    )
    matched_items = sort_array(
        F.filter(scored_items, lambda match: match["containment"] >= threshold)
    )
    matches = when(col("items").isNull(), array()).otherwise(matched_items)
    return candidates.join(keyed_df, ["key"], "left", stored=True).select(
        "key", "document", matches.alias("matches")
    )


def _warn_on_frequent_items(candidates_df: DataFrame, total_docs: int) -> None:
    counts_df = count_documents_per_item(
        candidates_df.select(col("items").alias("matches"))
    )
    frequent_df = counts_df.filter(
        col("documents") >= max(_SWEEPING_SHARE * total_docs, _SWEEPING_DOCUMENTS)
    )
    for item_id, doc_count in frequent_df.orderBy(desc("documents")).head(
        _MAX_LOGGED_ITEMS
    ):
        log.warning(
            "Benchmark item %s seems to be in %d of %d documents.",
            item_id,
            doc_count,
            total_docs,
        )


def _build_item_sketches(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``shingles``, shingle ``length``, ``partition``, ``sketch`` and minimum hits for a match."""

    def max_missing(size: Column) -> Column:
        return size - greatest(floor(size * threshold), lit(1))

    shingles = sort_array(array_distinct(shingle_hashes(col("text"), shingle_words)))
    length = least(F.size(tokenize_words(col("text"))), lit(shingle_words))
    size = F.size("shingles")
    size_upper_bound = F.pow(2, col("partition") + 1)
    return (
        benchmark.select("item_id", shingles.alias("shingles"), length.alias("length"))
        .distinct()
        .filter(size > 0)
        .withColumns(
            {
                "item": monotonically_increasing_id(),
                "partition": floor(log2(size + 0.5)),
            }
        )
        .withColumn(
            "sketch",
            F.slice(
                "shingles",
                1,
                (max_missing(size_upper_bound) + _GUARANTEED_HITS).cast("int"),
            ),
        )
        .withColumn("least_hits", F.size("sketch") - max_missing(size))
    )


def _candidates(
    shingles_df: DataFrame, items_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs whose sketches share enough hashes."""
    bounds_df = items_df.groupBy("partition").agg(
        F.min(F.size("shingles")), F.max(array_max("sketch"))
    )
    size = F.size("shingles")
    cutoff = lit(None).cast("bigint")
    for _, min_size, max_hash in collect_bounded(bounds_df, "size partitions"):
        cutoff = greatest(cutoff, when(size / min_size >= threshold, lit(max_hash)))
    sketch = let(
        cutoff,
        lambda limit: array_distinct(
            F.filter("shingles", lambda value: value <= limit)
        ),
    )
    # A plain explode would make the optimiser compute the sketch a second time to filter out empty arrays.
    probes_df = shingles_df.select("key", explode_outer(sketch).alias("hash"))
    index = Lookup(
        items_df.select(explode("sketch").alias("hash"), "item", "least_hits")
    )
    hits_df = (
        index.join(apply_bloom_filter(probes_df, index.table), ["hash"])
        .groupBy("key", "item", "least_hits")
        .count()
    )
    return hits_df.filter(col("count") >= col("least_hits")).select("key", "item")
