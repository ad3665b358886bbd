"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in menus and lists. Each stop word anchors a signature made up of that word
and a chain of the content words that follow it. A document's fingerprint is its set of signatures, and fingerprints
are compared by Jaccard similarity.

Changing one word can alter any fraction of a text's signatures, so no fingerprint similarity threshold captures all
near duplicates. Near-duplicate detection therefore runs the same matcher on sets of word shingles.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    md5,
    monotonically_increasing_id,
    nvl,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sector_signals.llm.columns import let, null_to_empty, tokenize_words
from sector_signals.llm.common_words import COMMON_WORDS
from sector_signals.llm.decontamination import shingle_hashes
from sector_signals.llm.documents import (
    document_key,
    eager_shuffle_cleanup,
    skew_join,
    with_cluster_representatives,
)
from sector_signals.scaling.graphs import connected_components
from sector_signals.scaling.joins import Lookup, salted_join
from sector_signals.sources.scratch import ScratchTable, frees_scratch, materialize
from sector_signals.tuning import get_tuning_value

# Relax bounds by this amount so that rounding errors never prune a pair exactly at the threshold.
_TOLERANCE = 1e-9
# Shingles sampled to prune a text, as a multiple of the number a near duplicate may lack. Affects only performance.
_SHINGLE_OVERSAMPLING_FACTOR = 1.6


def spot_signatures(
    text: Column,
    anchors: Collection[str] = COMMON_WORDS,
    distance: int = 2,
    chain_length: int = 3,
) -> Column:
    """Return a text's sorted, distinct signature hashes. Each chain uses every ``distance``-th content word.

    Case and punctuation are ignored, and chains are truncated at the end of the text. A text with no chains, including
    a null or empty one, gets a single signature over all its words and so matches only texts with the same words.
    There is no limit on the number of signatures per text.
    """

    def hash_chains(words: Column, is_anchor: Column) -> Column:
        positions = array_compact(
            transform(is_anchor, lambda flag, pos: when(flag, pos))
        )

        def hash_chain(content: Column, pos: Column, anchors_before: Column) -> Column:
            chain = [
                get(content, pos - anchors_before + distance * n - 1)
                for n in range(1, chain_length + 1)
            ]
            return when(chain[0].isNotNull(), xxhash64(words[pos], *chain))

        content_words = F.filter(words, lambda _, pos: ~is_anchor[pos])
        return let(
            content_words,
            lambda content: transform(
                positions, lambda pos, n: hash_chain(content, pos, n)
            ),
        )

    def build_signatures(words: Column) -> Column:
        chain_hashes = let(
            transform(words, lambda word: word.isin(*sorted(anchors))),
            lambda flags: hash_chains(words, flags),
        )
        distinct = sort_array(array_distinct(array_compact(chain_hashes)))
        return let(
            distinct,
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
                array(xxhash64(words))
            ),
        )

    return let(tokenize_words(text), build_signatures)


def digest(signatures: Column) -> Column:
    """Return a 32-character hex MD5 digest that identifies a signature set."""
    return md5(array_join(signatures.cast("array<string>"), ","))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if their sizes alone put it below ``threshold``."""
    sizes = F.size(left), F.size(right)
    jaccard = let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(least(*sizes) / greatest(*sizes) >= threshold, jaccard).otherwise(0.0)


def cluster_by_spot_signatures(
    docs: DataFrame, threshold: float = 0.8, signatures: Column | None = None
) -> DataFrame:
    """Cluster documents by fingerprint, returning each row's ``doc_id``, ``fingerprint`` digest and ``class_id``.

    ``class_id`` is the minimum ``doc_id`` in the connected component of pairs with similarity of at least
    ``threshold``. Duplicate rows are preserved. ``signatures`` overrides the default ``spot_signatures`` of the text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with eager_shuffle_cleanup(docs.sparkSession):
        return _cluster_by_signatures(
            docs,
            threshold,
            spot_signatures(col("text")) if signatures is None else signatures,
        )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's ``doc_id``, ``text_md5`` and ``class_id``.

    Near duplicates are texts whose word shingle sets have a Jaccard similarity of at least ``threshold``, and
    ``class_id`` is the minimum ``doc_id`` in their connected component. There are no false negatives. Case and
    punctuation are ignored, a text shorter than one shingle matches only texts with the same words, and null is
    treated as empty text. Duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    distinct = array_distinct(shingle_hashes(col("text"), shingle_size))
    shingles = let(
        distinct,
        lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
            array(xxhash64(hashes))
        ),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        return _cluster_by_shingles(docs, threshold, shingles)


@frees_scratch
def _cluster_by_shingles(
    docs: DataFrame, threshold: float, shingles: Column
) -> DataFrame:
    node = md5(null_to_empty("text")).alias("node")
    texts = docs.select(node, "text")
    members = materialize(docs.select(document_key(docs).alias("key"), node))
    nodes = members.select(xxhash64("node").alias("owner"), "node").distinct()
    candidates = Lookup(
        nodes.join(
            _find_singleton_texts(texts, threshold, shingles), "owner", "left_anti"
        ).select("node")
    )
    sets = candidates.join(texts, ["node"], "left_semi", stored=True).dropDuplicates(
        ["node"]
    )
    sets = sets.select("node", shingles.alias("signatures"))
    sets = materialize(sets.withColumn("number", monotonically_increasing_id()))
    clustered = with_cluster_representatives(
        members, _SignatureMatcher(sets, threshold).links()
    )
    return clustered.select(
        "key.doc_id",
        col("node").alias("text_md5"),
        col("leader.doc_id").alias("class_id"),
    )


def _find_singleton_texts(
    texts: DataFrame, threshold: float, shingles: Column
) -> DataFrame:
    """Return the node hash, as ``owner``, of each text with too many unshared shingles to have a near duplicate.

    Only shingles in one hash range, the same for all texts, are counted. The count is a lower bound, so no text is
    pruned incorrectly.
    """
    max_hash = min(
        int((_SHINGLE_OVERSAMPLING_FACTOR * (1 - threshold) - 0.5) * 2**64), 2**63 - 1
    )
    sampled = F.filter("shingles", lambda value: value <= max_hash)
    size = col("size")
    sets = texts.select(xxhash64("node").alias("owner"), shingles.alias("shingles"))
    sets = sets.select(
        "owner", F.size("shingles").alias("size"), sampled.alias("counted")
    )
    owners = sets.select(
        "owner", "size", explode_outer("counted").alias("shingle")
    ).groupBy("shingle")
    owners = owners.agg(
        F.min("owner").alias("owner"),
        F.max("owner").alias("last"),
        F.min("size").alias("size"),
    )
    unique_counts = owners.filter(col("owner") == col("last")).groupBy("owner")
    unique_counts = unique_counts.agg(
        F.min("size").alias("size"), count("shingle").alias("own")
    )
    return unique_counts.filter(
        size - col("own") < size * threshold * (1 - _TOLERANCE)
    ).select("owner")


@frees_scratch
def _cluster_by_signatures(
    docs: DataFrame, threshold: float, signatures: Column
) -> DataFrame:
    fingerprints = docs.select(
        document_key(docs).alias("key"), signatures.alias("signatures")
    )
    fingerprints = ScratchTable(
        fingerprints.withColumn("node", digest(col("signatures")))
    )
    sets = fingerprints.rows.drop("key").dropDuplicates(["node"])
    sets = materialize(sets.withColumn("number", monotonically_increasing_id()))
    members = materialize(fingerprints.rows.drop("signatures"))
    fingerprints.free()
    clustered = with_cluster_representatives(
        members, _SignatureMatcher(sets, threshold).links()
    )
    return clustered.select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("class_id"),
    )


class _SignatureMatcher:
    """Exact similarity join over distinct signature sets, using an inverted index partitioned by set size.

    Sizes within a partition differ by less than the threshold allows, so similar sets fall in the same or adjacent
    partitions. Signatures are ordered by ascending frequency. Each set is indexed only by its first few, one of which
    any similar set must share (prefix filtering). A candidate pair is pruned if too few signatures remain after the
    shared one (positional filtering).
    """

    def __init__(self, sets: DataFrame, threshold: float):
        self._sets = sets
        self._threshold = threshold
        self._bound = threshold * (1 - _TOLERANCE)
        self._tile = get_tuning_value(sets.sparkSession, "membersPerTile")

    def links(self) -> DataFrame:
        """Return a subset of the similar pairs ``a``, ``b`` that preserves their connected components.

        A large group of near duplicates has a quadratic number of pairs. To avoid this, each posting list is first
        compared with its most central set, and then only sets in different components are compared.
        """
        postings = self._postings()
        centrality = struct(col("other_left") / col("other_size"), "other_node")
        centres = (
            self._listed(postings)
            .groupBy("list")
            .agg(max_by(struct("*"), centrality).alias("centre"))
        )
        initial_edges = materialize(
            self._verified(
                skew_join(self._probes(postings), centres.select("centre.*"), ["list"])
            )
        )

        with_components = postings.join(
            connected_components(initial_edges), "node", "left"
        )
        with_components = materialize(
            with_components.withColumn("component", coalesce("component", "node"))
        )
        inverted_index = self._listed(with_components)
        groups = inverted_index.groupBy("list", "other_component").agg(
            F.max(self._surplus("other_")).alias("best")
        )
        probes = salted_join(
            self._probes(with_components), groups, ["list"], "inner", self._tile
        )
        can_match = col("best") >= col("size") * self._bound / (1 + self._bound)
        probes = materialize(
            probes.filter((col("component") != col("other_component")) & can_match)
        )
        candidates = salted_join(
            probes, inverted_index, ["list", "other_component"], "inner", self._tile
        )
        return initial_edges.union(self._verified(candidates))

    @frees_scratch
    def _postings(self) -> DataFrame:
        """Return each set's shared prefix signatures, with the set's ``size`` and remaining signature count ``left``."""
        signature = explode("signatures").alias("signature")
        size = col("size")
        is_unique = col("sets") == 1
        frequencies = self._sets.select("number", signature).groupBy("signature")
        frequencies = frequencies.agg(
            count("*").alias("sets"), F.min("number").alias("owner")
        )
        # Most signatures occur in only one set. They sort first and produce no candidates, so only their count is kept.
        owner = when(is_unique, col("owner")).alias("number")
        counts = frequencies.groupBy(
            owner, when(~is_unique, col("signature")).alias("signature"), "sets"
        )
        counts = materialize(counts.agg(count("*").alias("own")))
        sets = self._sets.join(
            counts.filter(is_unique).select("number", "own"), "number", "left"
        )
        sets = sets.withColumns(
            {"size": F.size("signatures"), "own": nvl("own", lit(0))}
        )
        candidates = sets.filter(size - col("own") >= size * self._bound).select(
            "node", "size", "own", signature
        )

        shared = counts.filter(~is_unique).select("signature", "sets")
        rows_per_salt = get_tuning_value(sets.sparkSession, "rowsPerSalt")
        ranked = salted_join(
            candidates,
            shared,
            ["signature"],
            "inner",
            rows_per_salt,
            shared,
            col("sets"),
        )
        sorted_signatures = sort_array(collect_list(struct("sets", "signature")))[
            "signature"
        ]
        ranked = ranked.groupBy("node", "size", "own").agg(
            sorted_signatures.alias("order")
        )
        ranked = ranked.select(
            "node", "size", "own", posexplode("order").alias("place", "signature")
        )
        remaining = (size - col("own") - col("place")).alias("left")
        return ranked.select("signature", "node", "size", remaining).filter(
            col("left") >= size * self._bound
        )

    def _listed(self, postings: DataFrame) -> DataFrame:
        """Build the index entries. They match sets of equal or larger size, which need more overlap, so use a shorter prefix."""
        indexed = postings.filter(
            col("left") >= col("size") * 2 * self._bound / (1 + self._bound)
        )
        other_columns = [
            col(name).alias(f"other_{name}")
            for name in postings.columns
            if name != "signature"
        ]
        return indexed.select(
            xxhash64("signature", self._partition()).alias("list"), *other_columns
        )

    def _probes(self, postings: DataFrame) -> DataFrame:
        """Build the probes that look up sets of equal or smaller size, in a set's own partition and the previous one."""
        probe_keys = array(
            *[xxhash64("signature", self._partition() - offset) for offset in (0, 1)]
        )
        return postings.withColumn("list", explode(probe_keys)).drop("signature")

    def _partition(self) -> Column:
        return floor(log("size") / -math.log(self._bound))

    def _surplus(self, column_prefix: str) -> Column:
        """Return a set's remaining signature count minus its contribution to the minimum overlap of a similar pair."""
        return col(f"{column_prefix}left") - col(
            f"{column_prefix}size"
        ) * self._bound / (1 + self._bound)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        min_overlap = (
            (col("size") + col("other_size")) * self._bound / (1 + self._bound)
        )
        filtered = candidates.filter(
            (least("left", "other_left") >= min_overlap)
            & (col("node") != col("other_node"))
        )
        node_columns = ("node", "other_node")
        pairs = filtered.select(
            least(*node_columns).alias("a"), greatest(*node_columns).alias("b")
        ).distinct()
        endpoints = materialize(pairs).withColumn("node", explode(array("a", "b")))
        endpoints = salted_join(endpoints, self._sets, ["node"], "inner", self._tile)
        pair_sets = endpoints.groupBy("a", "b").agg(
            collect_list("signatures").alias("sets")
        )
        is_similar = (
            jaccard_similarity(col("sets")[0], col("sets")[1], self._threshold)
            >= self._threshold
        )
        return pair_sets.filter(is_similar).select("a", "b")
