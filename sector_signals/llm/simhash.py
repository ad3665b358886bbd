"""SimHash near-duplicate detection using the anchor points of a covering code (Afrati et al., 2012).

Each distinct fingerprint is replicated to all anchors within the covering radius plus the distance threshold. Each
anchor compares the fingerprints assigned to it (residents) with all the fingerprints it receives (probes). No pair
within the threshold is missed.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.covering_code import GolayCover
from sector_signals.llm.documents import (
    document_key,
    with_document_key,
    get_shuffle_partitions,
    with_cluster_representatives,
)
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import frees_scratch, materialize

HASH_SEED = 42
# One block has 4,096 anchors and, at Hamming distance 3, 71 replicas; two have 16.8 million anchors and 302 replicas.
# Above this many fingerprints, the comparisons saved outweigh the extra replication. Both find the same edges.
MAX_SINGLE_BLOCK_FINGERPRINTS = 4_000_000

_COMPARISON_BATCH_SIZE = 1 << 20


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component id is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null. Texts with no words have
    fingerprint zero and are matched like any other; very long texts are hashed in full. Duplicate rows are preserved.
    A hot anchor is split into tiles of ``tile_size`` residents by ``tile_size`` probes.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_size).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 20_000,
) -> DataFrame:
    """Keep exactly one row per component, with all columns: the one with the smallest ``doc_id``, ties broken by hash.

    The lookup holds only keys with rows to drop, so texts are shuffled at most once, and not at all if it is small.
    """
    key_counts = (
        _assign_components(docs, shingle_words, max_distance, tile_size)
        .groupBy("key", "leader")
        .count()
    )
    duplicates = Lookup(
        key_counts.filter("key != leader OR count > 1").select(
            "key", expr("key = leader AS leads")
        )
    )
    deduped = duplicates.join(
        with_document_key(docs), ["key"], "left_anti", stored=True
    )
    if not (
        duplicate_representatives := Lookup(duplicates.table.filter("leads"))
    ).is_empty:
        deduped = deduped.unionByName(
            duplicate_representatives.join(
                with_document_key(docs), ["key"], "left_semi", stored=True
            ).dropDuplicates(["key"])
        )
    return deduped.select("document.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's shingles, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("bigint")
    def fingerprints(contents: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(content.as_py()) for content in contents),
                np.int64,
            )
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, num_blocks: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    cover = GolayCover(max_distance, num_blocks)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, anchors, resident_rows = cover.anchors(
                batch["fingerprint"].to_numpy()
            )
            for is_resident, rows in ((True, resident_rows), (False, slice(None))):
                resident_flags = np.full(len(values[rows]), is_resident)
                yield pa.record_batch(
                    {
                        "anchor": anchors[rows],
                        "fingerprint": values[rows],
                        "resident": resident_flags,
                    }
                )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        is_resident = tile["resident"].to_numpy()
        return pa.table(
            _spanning_forest(values[is_resident], values[~is_resident], max_distance),
            names=["a", "b"],
        )

    partitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    replicas = partitioned.mapInArrow(
        replicate, "anchor bigint, fingerprint bigint, resident boolean"
    )
    tiles = _assign_tiles(replicas, tile_size).groupBy("anchor", "tile")
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint").distinct()


@frees_scratch
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words)
    members = materialize(
        docs.select(document_key(docs).alias("key"), fingerprint.alias("node"))
    )
    fingerprints = materialize(
        members.select(col("node").alias("fingerprint")).distinct()
    )
    num_blocks = 1 if fingerprints.count() <= MAX_SINGLE_BLOCK_FINGERPRINTS else 2
    return with_cluster_representatives(
        members, find_hamming_edges(fingerprints, max_distance, num_blocks, tile_size)
    )


def _assign_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split each hot anchor into a tile grid, replicating each resident across a row and each probe down a column."""
    is_resident = col("resident")
    grid_sizes = replicas.groupBy("anchor").agg(
        ceil(count_if(is_resident) / tile_size).alias("rows"),
        ceil(count_if(~is_resident) / tile_size).alias("columns"),
    )
    joined = Lookup(grid_sizes.filter(col("columns") > 1)).join(
        replicas, ["anchor"], "left", stored=True
    )
    num_rows = greatest("rows", lit(1))
    num_cols = greatest("columns", lit(1))
    exploded = joined.withColumn(
        "step",
        explode(sequence(lit(0), when(is_resident, num_cols).otherwise(num_rows) - 1)),
    )
    salt = xxhash64("fingerprint")
    step = col("step")
    tile = when(is_resident, pmod(salt, num_rows) * num_cols + step).otherwise(
        step * num_cols + pmod(salt, num_cols)
    )
    return exploded.select("anchor", tile.alias("tile"), "fingerprint", "resident")


def _spanning_forest(
    residents: np.ndarray, probes: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Run union-find over the resident-probe pairs within ``max_distance``.

    Returns the non-root fingerprints and their roots. A root is the smallest fingerprint in its component.
    """
    nodes, node_indices = np.unique(
        np.concatenate([residents, probes]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    probe_indices = node_indices[len(residents) :]
    batch_size = max(1, _COMPARISON_BATCH_SIZE // max(1, len(probes)))
    for start in range(0, len(residents), batch_size):
        diff_bits = (residents[start : start + batch_size, None] ^ probes).view(
            np.uint64
        )
        left, right = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
        left = node_indices[start + left]
        right = probe_indices[right]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]
