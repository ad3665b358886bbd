"""Executor-side logic for ``repeated_substrings``: anchor selection, passage splitting and per-shard suffix sorting.

A passage is a row of ``PASSAGE_FIELDS``: a byte range of a document beginning at ``start``. A window is identified by
its start offset.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from sector_signals.llm.induced_sort import sort_suffixes
from sector_signals.llm.spilling import BucketQueue, PageStore, run_starts

# Passages are split at multiples of this many windows, which bounds both their length and their single-symbol runs.
CHUNK_WINDOWS = 4096

POSITION_FIELDS = [
    ("doc_id", pa.int64()),
    ("variant", pa.int64()),
    ("start", pa.int32()),
]
PASSAGE_FIELDS = [*POSITION_FIELDS, ("content", pa.binary())]
WINDOW_FIELDS = [*POSITION_FIELDS, ("first", pa.int32()), ("count", pa.int32())]
ROUTING_FIELDS = [("home", pa.int64()), ("sliced", pa.bool_())]
SPANS_SCHEMA = pa.schema(
    [*WINDOW_FIELDS, ("anchor", pa.int64()), ("recurs", pa.bool_())]
)
CUTS_SCHEMA = pa.schema([*WINDOW_FIELDS, *ROUTING_FIELDS])
ROUTED_SCHEMA = pa.schema([*PASSAGE_FIELDS, *ROUTING_FIELDS])
REPEAT_SPAN_SCHEMA = pa.schema([*PASSAGE_FIELDS, ("end", pa.int32())])

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 1024
_MEMORY_PER_COUNTER = 16
# Shard alphabet: the end sentinel, the passage separator, then the byte values.
_END, _BORDER, _FIRST_BYTE = range(3)


def stretches(
    passages: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of ``count`` consecutive windows, starting at ``first``, that share an ``anchor``.

    A window's anchor is its minimizer, the minimum hash of its ``width``-byte substrings, so identical windows have
    the same anchor. ``recurs`` flags an anchor that occurs more than once within the run.
    """
    chunks = (
        (row, offset, row["content"][offset : offset + CHUNK_WINDOWS + length - 1])
        for row in _rows(passages)
        for offset in range(0, len(row["content"]) - length + 1, CHUNK_WINDOWS)
    )
    for group in batched(chunks, _ROWS_PER_BATCH):
        anchor_runs = [
            _compute_anchor_runs(content, offset, length, width)
            for _, offset, content in group
        ]
        chunk_indices = np.repeat(
            np.arange(len(group)), [len(columns[0]) for columns in anchor_runs]
        )
        positions = [
            pa.array([row[name] for row, _, _ in group], dtype).take(chunk_indices)
            for name, dtype in POSITION_FIELDS
        ]
        yield pa.record_batch(
            [*positions, *map(np.concatenate, zip(*anchor_runs))], schema=SPANS_SCHEMA
        )


def joined_up(cuts: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted window ranges with the same routing and overlapping bytes, including the windows between them."""
    for batch in cuts:
        starts = batch["first"].to_numpy()
        ends = starts + batch["count"].to_numpy()
        is_run_start = run_starts(starts // CHUNK_WINDOWS) | (
            starts - np.roll(ends, 1) >= length
        )
        for name in ("variant", "start", "home", "sliced"):
            is_run_start |= run_starts(batch[name].to_numpy(zero_copy_only=False))
        counts = pa.array(ends[np.roll(is_run_start, -1)] - starts[is_run_start])
        yield batch.filter(pa.array(is_run_start)).set_column(
            CUTS_SCHEMA.names.index("count"), "count", counts
        )


def cut(passages: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Extract the window ranges listed in each passage's ``cuts`` column."""
    parts = (
        window_range
        | _slice_passage(
            row,
            window_range["first"],
            window_range["first"] + window_range["count"],
            length,
        )
        for row in _rows(passages)
        for window_range in row["cuts"]
    )
    return _to_record_batches(parts, ROUTED_SCHEMA)


def judge(
    passages: Iterator[pa.RecordBatch], length: int, folder: str, memory: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats by suffix-sorting each shard. Input must be grouped by ``shard``, in corpus order within each.

    Spans that repeat earlier text in the shard are yielded with null content. The rest of a salted (``sliced``)
    passage may still repeat text in another shard, so it is yielded with its content.
    """
    for _, shard in groupby(_split_by_shard(passages), itemgetter(0)):
        yield from _find_shard_repeats(
            map(itemgetter(1), shard), length, folder, memory
        )


def _split_by_shard(
    passages: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in passages:
        shard_ids = batch["shard"].to_numpy()
        boundaries = np.flatnonzero(
            run_starts(shard_ids) | (np.arange(len(batch)) % _ROWS_PER_BATCH == 0)
        )
        for start, end in pairwise([*boundaries, len(batch)]):
            yield shard_ids[start], batch.slice(start, end - start).select(
                ROUTED_SCHEMA.names
            ).cast(ROUTED_SCHEMA)


def _find_shard_repeats(
    shard: Iterator[pa.RecordBatch], length: int, folder: str, memory: int
) -> Iterator[pa.RecordBatch]:
    with PageStore(folder, memory) as store:
        page_ids, page_offsets = [], [0]

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in _filter_candidate_passages(shard, length, store):
                page_ids.append(_store_batch(store, batch))
                contents = batch["content"].to_pylist()
                symbols = np.frombuffer(b"".join(contents), np.uint8) + np.uint16(
                    _FIRST_BYTE
                )
                page_offsets.append(page_offsets[-1] + len(symbols) + len(contents))
                yield np.insert(symbols, np.cumsum(list(map(len, contents))), _BORDER)
            yield np.array([_END], np.uint16)

        repeats_by_page = BucketQueue(store)
        for positions in _find_repeat_positions(
            sort_suffixes(store, iter_symbols(), _FIRST_BYTE + 256), length
        ):
            repeats_by_page.push(
                np.searchsorted(page_offsets, positions, side="right") - 1, positions
            )
        for page_index, page_id in enumerate(page_ids):
            is_repeat = np.zeros(
                page_offsets[page_index + 1] - page_offsets[page_index], bool
            )
            if repeats_by_page.least == page_index:
                is_repeat[repeats_by_page.pop() - page_offsets[page_index]] = True
            yield from _to_record_batches(
                _extract_repeat_spans(
                    _load_batch(store, page_id).to_pylist(), is_repeat, length
                ),
                REPEAT_SPAN_SCHEMA,
            )


def _filter_candidate_passages(
    shard: Iterator[pa.RecordBatch], length: int, store: PageStore
) -> Iterator[pa.RecordBatch]:
    """Keep passages that are salted or share a longer anchor. Many others were routed here only by a common phrase.

    Anchors are counted in a fixed-size hash table. Collisions cause unnecessary sorting but no false negatives.
    """
    counters = np.zeros(store.memory // _MEMORY_PER_COUNTER + 1, np.uint8)
    page_ids = []
    for batch in shard:
        passage_indices, anchors = _compute_long_anchors(
            batch["content"].to_pylist(), length
        )
        slots = (anchors % len(counters)).astype(np.int64)
        unique_slots, counts = np.unique(slots, return_counts=True)
        counters[unique_slots] = np.minimum(counters[unique_slots] + counts, 2)
        page_ids.append(
            (_store_batch(store, batch), store.put(np.stack([passage_indices, slots])))
        )
    for batch_page_id, slots_page_id in page_ids:
        batch, (passage_indices, slots) = _load_batch(store, batch_page_id), store.take(
            slots_page_id
        )
        is_candidate = batch["sliced"].to_numpy(zero_copy_only=False, writable=True)
        is_candidate[passage_indices[counters[slots] > 1]] = True
        if is_candidate.any():
            yield batch.filter(is_candidate)


def _compute_long_anchors(
    contents: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and hash of every minimizer that is 4/5 of a window long, including ties."""
    max_offset = length // 5
    ends = np.cumsum(list(map(len, contents)))
    hashes = _rolling_hashes(b"".join(contents), length - max_offset)
    ranks = (hashes >> 32).astype(np.uint32)
    min_ranks = _sliding_extreme(np.minimum, ranks, max_offset + 1)
    # Mask out windows that cross a passage boundary.
    min_ranks[ends[:-1, None] - np.arange(1, length)] = 0
    positions = np.flatnonzero(
        ranks
        == _sliding_extreme(np.maximum, np.pad(min_ranks, max_offset), max_offset + 1)
    )
    return np.searchsorted(ends, positions, side="right"), hashes[positions]


def _store_batch(store: PageStore, passages: pa.RecordBatch) -> int:
    return store.put(np.frombuffer(passages.serialize(), np.uint8))


def _load_batch(store: PageStore, page_id: int) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(store.take(page_id)), ROUTED_SCHEMA)


def _find_repeat_positions(
    suffixes: Iterator[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Yield all but the earliest position of each suffix run sharing a ``length``-symbol prefix, in sorted batches."""
    carry = np.zeros(0, np.int64)
    for positions, lcp in suffixes:
        positions = np.append(carry, positions)
        is_run_start = np.append(np.ones(len(carry), bool), lcp < length)
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
        carry = earliest[-1:]
        yield np.sort(positions[positions != earliest[np.cumsum(is_run_start) - 1]])


def _extract_repeat_spans(
    passages: list[dict], is_repeat: np.ndarray, length: int
) -> Iterator[dict]:
    offset = 0
    for row in passages:
        window_is_repeat = is_repeat[offset : offset + len(row["content"]) - length + 1]
        offset += len(row["content"]) + 1
        boundaries = [
            *np.flatnonzero(run_starts(window_is_repeat)).tolist(),
            len(window_is_repeat),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if window_is_repeat[start]:
                yield _slice_passage(row, start, end, length) | {
                    "content": None,
                    "end": row["start"] + end + length - 1,
                }
            elif row["sliced"]:
                yield _slice_passage(row, start, end, length)


def _compute_anchor_runs(
    content: bytes, offset: int, length: int, width: int
) -> list[np.ndarray]:
    hashes = _rolling_hashes(content, width)
    position_mask = np.uint32((1 << (CHUNK_WINDOWS + length).bit_length()) - 1)
    # Rank hashes by their high bits. The position packed into the low bits breaks ties and locates the minimum.
    ranks = (hashes.view(np.uint32)[1::2] & ~position_mask) | np.arange(
        len(hashes), dtype=np.uint32
    )
    min_ranks = _sliding_extreme(np.minimum, ranks, length - width + 1)
    change_points = np.flatnonzero(run_starts(min_ranks))
    anchors = hashes[min_ranks[change_points] & position_mask].view(np.int64)
    is_new = np.append(run_starts(anchors), True)
    boundaries = np.append(change_points, len(min_ranks))[is_new].astype(np.int32)
    return [
        boundaries[:-1] + offset,
        boundaries[1:] - boundaries[:-1],
        anchors[is_new[:-1]],
        ~is_new[1:][is_new[:-1]],
    ]


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window_size`` consecutive values."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = reducer(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _rolling_hashes(content: bytes, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by repeatedly combining the hashes of shorter substrings."""
    current_width = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(
            len(content) - current_width + 1, f"<u{current_width}", content, strides=1
        )
        * _HASH_MULTIPLIER
    )
    while step := min(current_width, width - current_width):
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes = mixed
        current_width = current_width + step
    return hashes


def _slice_passage(row: dict, start: int, end: int, length: int) -> dict:
    """Return the sub-passage covering exactly the windows in ``[start, end)``."""
    content = row["content"][start : end + length - 1]
    return {
        "doc_id": row["doc_id"],
        "variant": row["variant"],
        "start": row["start"] + start,
        "content": content,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(group), schema)
        for group in batched(rows, _ROWS_PER_BATCH)
    )
