"""Executor-side steps of phrase counting, each operating on one text block or one bucket of pair counts.

A block is a few megabytes of text encoded as an integer ``sequence``. Pair addresses from all tiles are
hash-partitioned evenly into buckets, identified by the ``shelf`` column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sector_signals.llm.pair_tiles import (
    GAP,
    ID_BITS,
    count_addresses,
    find_adjacent_pairs,
    decode_pair_addresses,
)
from sector_signals.llm.portions import lengths_to_offsets, batch_by_size

WORD_BLOCKS_SCHEMA = (
    "sequence binary, langs array<string>, words array<binary>, counts array<bigint>"
)
BLOCKS_SCHEMA = "block bigint, sequence binary, pairs bigint"
SHARDS_SCHEMA = "shelf bigint, block bigint, addresses binary, counts binary"
FREQUENT_PAIRS_SCHEMA = "code bigint, a bigint, b bigint, occurrences bigint, block bigint, codes binary, shelf bigint"
IDS_SCHEMA = "holder bigint, codes binary, ids binary"

# Phrase delimiters and word delimiters, respectively.
PHRASE_BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

_SEPARATOR_TRANSLATION = bytes.maketrans(
    PHRASE_BREAKS + BLANKS, b"\n" * len(PHRASE_BREAKS) + b" " * len(BLANKS)
)
# Fibonacci hashing constant (2^64 / golden ratio), which distributes regularly spaced addresses evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group (language, text) rows into dictionary-encoded blocks, each with its own vocabulary and word counts."""
    rows = (
        (lang.as_py(), text.as_py())
        for batch in batches
        for lang, text in zip(*batch.columns)
    )
    for block in batch_by_size(rows, block_bytes, lambda row: len(row[1])):
        yield _build_word_block(*zip(*block))


def remap_ids(block: pa.Table, ids: pa.Table, use_pairs: bool) -> pa.Table:
    """Map a block's codes, or its adjacent pairs if ``use_pairs`` is set, to ids. Unmatched entries become ``GAP``."""
    sequence = _unpack_sequence(block["sequence"][0])
    positions, codes = slice(None), sequence
    if use_pairs:
        positions, codes = find_adjacent_pairs(sequence)
        ids = pa.table(
            {
                "code": _concat_binary_array(ids["codes"], "<i8"),
                "id": _concat_binary_array(ids["ids"], "<i8"),
            }
        )
    remapped = np.full(len(sequence), GAP)
    remapped[positions] = (
        ids["id"].take(pc.index_in(codes, ids["code"])).fill_null(GAP).to_numpy()
    )

    # Drop isolated ids, which cannot form a longer phrase, and keep a single gap after each run.
    is_id = np.pad(remapped != GAP, 1)
    in_pair = is_id[1:-1] & (is_id[:-2] | is_id[2:])
    compacted = np.where(in_pair, remapped, GAP)[in_pair | np.roll(in_pair, 1)]
    pair_count = int(np.count_nonzero(is_id[:-1] & is_id[1:]))
    return pa.table(
        {
            "block": block["block"],
            "sequence": [_pack_sequence(compacted)],
            "pairs": [pair_count],
        }
    )


def shelve_pairs(
    batches: Iterator[pa.RecordBatch], shelves: int
) -> Iterator[pa.RecordBatch]:
    """Count each block's pairs and hash-partition them by address, so that dense tiles do not cause skew."""
    for block, sequence in (
        row for batch in batches for row in zip(batch["block"], batch["sequence"])
    ):
        addresses, counts = count_addresses(
            find_adjacent_pairs(_unpack_sequence(sequence))[1]
        )
        hashes = addresses.view(np.uint64) * _HASH_MULTIPLIER
        bucket_ids = (
            ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32) % shelves
        ).astype(np.min_scalar_type(shelves))
        order = np.argsort(bucket_ids, kind="stable")
        unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        columns = {
            "shelf": unique_buckets.astype(np.int64),
            "block": pa.repeat(block, len(unique_buckets)),
        }
        cells = {
            "addresses": addresses[order].astype("<i8"),
            "counts": counts[order].astype("<u4"),
        }
        yield pa.record_batch(
            columns
            | {name: _to_binary_array(values, sizes) for name, values in cells.items()}
        )


def find_frequent_pairs(bucket: pa.Table, min_count: int) -> pa.Table:
    """Find the pairs in a bucket that occur at least ``min_count`` times.

    Returns two kinds of rows: one per frequent pair (``code``, ``a``, ``b``), and one per block that contains any of
    them, listing their ``codes``.
    """
    addresses = _concat_binary_array(bucket["addresses"], "<i8")
    distinct, totals = count_addresses(
        addresses, _concat_binary_array(bucket["counts"], "<u4")
    )
    frequent = distinct[totals >= min_count]
    totals = totals[totals >= min_count]
    pairs = pa.table(
        [frequent, *decode_pair_addresses(frequent), totals],
        ["code", "a", "b", "occurrences"],
    )

    is_frequent = pc.is_in(addresses, pa.array(frequent)).to_numpy(zero_copy_only=False)
    sizes = np.diff(
        lengths_to_offsets(is_frequent)[
            lengths_to_offsets(_address_counts(bucket["addresses"]))
        ]
    )
    block_codes = pa.table(
        {
            "block": bucket["block"],
            "codes": _to_binary_array(addresses[is_frequent], sizes),
        }
    ).filter(sizes > 0)
    combined = pa.concat_tables([pairs, block_codes], promote_options="default")
    return combined.append_column("shelf", pa.repeat(bucket["shelf"][0], len(combined)))


def held_ids(holdings: pa.Table, ranked: pa.Table) -> pa.Table:
    """Look up the ``ids`` for each block's frequent-pair ``codes`` within one bucket."""
    ids = (
        ranked["id"]
        .take(
            pc.index_in(_concat_binary_array(holdings["codes"], "<i8"), ranked["code"])
        )
        .to_numpy()
        .astype("<i8")
    )
    ids_by_block = _to_binary_array(ids, _address_counts(holdings["codes"]))
    return pa.table(
        {"holder": holdings["block"], "codes": holdings["codes"], "ids": ids_by_block}
    )


def _build_word_block(
    langs: tuple[str, ...], texts: tuple[bytes, ...]
) -> pa.RecordBatch:
    data = np.frombuffer(
        b"\n".join([b"", *texts, b""]).lower().translate(_SEPARATOR_TRANSLATION),
        np.uint8,
    )
    is_break = data == ord("\n")
    in_word = ~is_break & (data != ord(" "))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    tokens = _to_binary_array(data[in_word], ends - starts).dictionary_encode()

    languages = pa.array(langs, pa.string()).dictionary_encode()
    words_per_text = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    language_ids = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words_per_text
    )
    words = pa.array(language_ids << 32 | tokens.indices.to_numpy()).dictionary_encode()
    codes = words.indices.to_numpy()
    entries = words.dictionary.to_numpy()

    sequence = np.insert(
        codes, np.unique(np.searchsorted(starts, np.flatnonzero(is_break))), GAP
    )
    dictionary = {
        "langs": languages.dictionary.take(entries >> 32),
        "words": tokens.dictionary.take(entries & 0xFFFFFFFF),
        "counts": pa.array(np.bincount(codes)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(entries)], values)
        for name, values in dictionary.items()
    }
    return pa.record_batch({"sequence": [_pack_sequence(sequence)], **list_columns})


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _concat_binary_array(packed_values: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed_values.to_pylist()), dtype)


def _address_counts(packed_addresses: pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(packed_addresses).to_numpy() // np.dtype("<i8").itemsize


def _pack_sequence(sequence: np.ndarray) -> bytes:
    if int(sequence.max(initial=GAP)) - GAP >> ID_BITS:
        raise OverflowError(
            f"There are 2^{ID_BITS} frequent phrases of one length or more; raise min_count."
        )
    return (sequence - GAP).astype("<u4").tobytes()


def _unpack_sequence(sequence: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(sequence.as_buffer(), "<u4").astype(np.int64) + GAP
