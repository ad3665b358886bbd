"""Suffix and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix preceded by an
L-type one is *leftmost S-type* (LMS, or a "valley"). The order of the LMS suffixes induces that of the L-type suffixes
in an ascending scan, which in turn induces that of the S-type suffixes in a descending scan. The LMS suffixes are
sorted by naming each LMS substring with its rank and recursing on the reduced text.

A scan pops tuples from a priority queue that spills to disk and pushes their predecessors. A tuple holds a suffix
position and the length of its longest common prefix (LCP) with the previous tuple's suffix. Tuples are streamed in
batches of shape (2, n).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from sector_signals.llm.spilling import (
    BucketQueue,
    PagedArray,
    PageStore,
    rebatch,
    run_starts,
)

TupleBatches = Iterator[np.ndarray]

_UNBOUNDED = np.iinfo(np.int32).max
# Memory budget per tuple in a batch, sized so that a scan's working arrays use only a small share of total memory.
_BYTES_PER_TUPLE = 4096
_NAMING_BYTES_PER_SYMBOL = 32


def sort_suffixes(
    store: PageStore, symbols: Iterable[np.ndarray], alphabet_size: int
) -> TupleBatches:
    """Return the suffixes of a text in descending order.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    return _Level(store, symbols, np.arange(alphabet_size)).suffixes()


class _Level:
    """One recursion level. Its text is stored as keys: ``2 * symbol``, plus 1 if the suffix is S-type.

    The queue has one bucket for each of a splitter's two keys, and one for all keys between adjacent splitters.
    ``splitters`` must include the largest symbol, with less than one batch of suffixes between adjacent splitters.
    """

    def __init__(
        self, store: PageStore, symbols: Iterable[np.ndarray], splitters: np.ndarray
    ):
        self._store = store
        self._batch = max(4, store.memory // _BYTES_PER_TUPLE)
        self._borders = np.unique(
            np.concatenate([[0], 2 * splitters, 2 * splitters + 1, 2 * splitters + 2])
        )
        keys = store.last_first(_keys(store.last_first(rebatch(symbols, self._batch))))
        self._keys = PagedArray(store, keys, np.min_scalar_type(self._borders[-1]))

    def suffixes(self) -> TupleBatches:
        if self._keys.length == 1:
            return iter([np.zeros((2, 1), np.int64)])
        fits_in_memory = (
            self._keys.length * _NAMING_BYTES_PER_SYMBOL <= self._store.memory
        )
        reduced = (
            self._reduced_in_memory()
            if fits_in_memory
            else self._reduced_by_induction()
        )
        return self._induced(self._reversed(self._lifted(reduced.suffixes())))

    def _induced(self, lms_suffixes: TupleBatches) -> TupleBatches:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        key_limit = int(self._borders[-1])
        keys = self._keys.narrow
        ascending = _InductionScan(self._store, keys, self._borders, self._batch).run(
            lms_suffixes
        )
        l_type = self._reversed(
            _filter_tuples(ascending, lambda positions: keys(positions) & 1 == 0)
        )
        # Invert the key order so that the descending scan can run as an ascending one.
        boundaries = key_limit - self._borders[::-1]
        yield from _InductionScan(
            self._store,
            lambda positions: key_limit - 1 - keys(positions),
            boundaries,
            self._batch,
        ).run(l_type)
        yield np.array([[self._keys.length - 1], [0]])

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self._keys[positions] & ~self._keys[positions - 1] & 1).astype(bool)

    def _valleys(self) -> Iterator[np.ndarray]:
        for start in range(0, self._keys.length, self._batch):
            is_s_type = (
                self._keys.narrow(
                    np.arange(start - 1, min(start + self._batch, self._keys.length))
                )
                & 1
            )
            yield start + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])

    def _reduced_in_memory(self) -> "_Level":
        """Build the reduced text in memory by replacing each LMS substring with its dense rank."""
        starts = np.concatenate(list(self._valleys()))
        ends = np.append(starts[1:], starts[-1])
        key_bits = int(self._borders[-1]).bit_length()
        rank = np.zeros(len(starts), np.int64)
        tied = np.arange(len(starts))
        depth = 0
        while len(tied):
            labels = rank[tied]
            first = starts[tied]
            last = ends[tied]
            for _ in range(
                max(
                    1,
                    (63 - len(tied).bit_length() - int(labels.max()).bit_length())
                    // key_bits,
                )
            ):
                labels <<= key_bits
                labels |= self._keys[np.minimum(first + depth, last)]
                depth += 1
            tied = _refine_ranks(rank, tied, labels)
            tied = tied[starts[tied] + depth <= ends[tied]]
        dense_ranks = np.cumsum(np.bincount(rank, minlength=len(rank)) > 0) - 1
        return _Level(self._store, [dense_ranks[rank]], dense_ranks[:: -self._batch])

    def _reduced_by_induction(self) -> "_Level":
        """Build the reduced text in external memory, inducing the order of LMS substrings from their first symbols."""
        unsorted = (
            np.stack([lms_positions, np.ones_like(lms_positions)])
            for lms_positions in self._valleys()
        )
        sorted_lms = self._reversed(
            _filter_tuples(self._induced(unsorted), self._is_valley)
        )
        position_queue = BucketQueue(self._store)
        splitters = []
        last_rank = -1
        previous_length = -1
        for positions, lcp in _rebatch_tuples(sorted_lms, self._batch):
            not_sentinel = positions < self._keys.length - 1
            lengths = 2 + _run_lengths(
                len(positions),
                lambda rows, steps: not_sentinel[rows]
                & ~self._is_valley(positions[rows] + 1 + steps),
            )
            ranks = last_rank + np.cumsum(
                (lcp < lengths) | (lengths != np.append(previous_length, lengths[:-1]))
            )
            last_rank = ranks[-1]
            previous_length = lengths[-1]
            splitters.append(last_rank)
            order = np.argsort(positions)
            position_queue.push(
                positions[order] // self._batch,
                np.stack([positions[order], ranks[order]]),
            )

        def iter_ranks_in_text_order() -> Iterator[np.ndarray]:
            while position_queue:
                positions, ranks = position_queue.pop()
                yield ranks[np.argsort(positions)]

        return _Level(self._store, iter_ranks_in_text_order(), np.array(splitters))

    def _lifted(self, reduced_suffixes: TupleBatches) -> TupleBatches:
        """Map suffixes of the reduced text to this level's LMS suffixes, with LCPs measured in this level's symbols."""
        lms_positions = PagedArray(
            self._store, self._valleys(), np.min_scalar_type(self._keys.length)
        )
        last_index = None
        for indices, reduced_lcp in reduced_suffixes:
            positions = lms_positions[indices]
            prev_indices = np.append(
                indices[0] if last_index is None else last_index, indices[:-1]
            )
            mismatch_starts = lms_positions[indices + reduced_lcp]
            extra_lcp = _common_prefix_lengths(
                self._keys.narrow,
                mismatch_starts,
                lms_positions[prev_indices + reduced_lcp],
            )
            yield np.stack([positions, mismatch_starts - positions + extra_lcp])
            last_index = indices[-1]

    def _reversed(self, tuples: TupleBatches) -> TupleBatches:
        carry_lcp = 0
        for positions, lcp in self._store.last_first(tuples):
            yield np.stack([positions[::-1], np.append(carry_lcp, lcp[:0:-1])])
            carry_lcp = lcp[0]


class _InductionScan:
    """An ascending scan that induces the suffixes with even keys from sorted seeds with odd keys.

    An induced suffix is queued in its bucket as its successor, so each bucket is a sorted list of suffixes with
    their LCPs. The seeds of bucket ``b`` are queued after them, with priority ``2b + 1``.
    """

    def __init__(
        self,
        store: PageStore,
        keys: Callable[[np.ndarray], np.ndarray],
        boundaries: np.ndarray,
        batch_size: int,
    ):
        self._keys = keys
        self._borders = boundaries
        self._batch = batch_size
        self._queue = BucketQueue(store)
        # For each bucket, the LCP of the last suffix pushed to it and the last suffix emitted by the scan.
        self._since_push = np.zeros(len(boundaries), np.int64)

    def run(self, seeds: TupleBatches) -> TupleBatches:
        """Yield the seeds and all suffixes induced from them, in ascending order."""
        for tuples in seeds:
            buckets, order = self._by_bucket(self._keys(tuples[0]))
            self._queue.push(2 * buckets + 1, tuples.take(order, axis=1))
        last_priority = last_position = None
        while self._queue:
            priority = self._queue.least
            low, high = self._borders[priority // 2 : priority // 2 + 2].tolist()
            if high - low > 1:
                tuples = self._resolve(priority // 2, high)
                min_pending_key = high
            else:
                # In a single-key bucket, insertion order already matches suffix order.
                tuples = self._queue.pop(self._batch)
                min_pending_key = low
                if low % 2 == 0:
                    tuples += [[-1], [1]]
            if priority != last_priority:
                first = tuples[0, :1]
                tuples[1, :1] = _common_prefix_lengths(
                    self._keys, first, first if last_position is None else last_position
                )
            last_priority = priority
            last_position = tuples[0, -1:].copy()
            self._push_predecessors(tuples, min_pending_key)
            yield tuples

    def _by_bucket(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted bucket IDs of ``keys`` and the indices that stably sort them."""
        one_key_per_bucket = self._borders[-1] < len(self._borders)
        buckets = (
            keys
            if one_key_per_bucket
            else np.searchsorted(self._borders, keys, side="right") - 1
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(len(self._borders))), kind="stable"
        )
        return buckets[order].astype(np.int32), order

    def _push_predecessors(self, tuples: np.ndarray, min_key: int) -> None:
        positions, lcp = tuples
        keys = self._keys(positions - 1)
        rows = np.flatnonzero((keys & 1 == 0) & (keys >= min_key) & (positions > 0))
        buckets, order = self._by_bucket(keys[rows])
        rows = rows[order]
        first = np.flatnonzero(run_starts(buckets))
        last = np.append(first, len(rows))[1:] - 1
        padded_lcp = np.append(lcp.astype(np.int32), np.int32(_UNBOUNDED))
        entries = np.empty((2, len(rows)), np.int64)
        # A row's new LCP is the range minimum from just after the previous row in its bucket through the row itself.
        entries[0], entries[1, 1:] = (
            positions[rows],
            np.minimum.reduceat(padded_lcp, rows + 1)[:-1],
        )
        prefix_min, suffix_min = _prefix_suffix_minima(
            padded_lcp, rows[first] + 1, rows[last] + 1
        )
        entries[1, first] = np.minimum(prefix_min, self._since_push[buckets[first]])
        np.minimum(self._since_push, padded_lcp.min(), out=self._since_push)
        self._since_push[buckets[last]] = suffix_min
        self._queue.push(2 * buckets, entries)

    def _resolve(self, bucket: int, high: int) -> np.ndarray:
        """Sort a bucket of many rare keys in one step by expanding each queued tuple into its predecessor chain."""
        successors, seeds = (
            (
                self._queue.pop()
                if self._queue.least == priority
                else np.zeros((2, 0), np.int64)
            )
            for priority in (2 * bucket, 2 * bucket + 1)
        )
        ends, end_lcp = np.concatenate([successors, seeds], axis=1)

        def extends_chain(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            predecessors = ends[rows] - 1 - steps
            keys = self._keys(predecessors)
            return (predecessors >= 0) & (keys & 1 == 0) & (keys < high)

        chain_lengths = _run_lengths(len(ends), extends_chain) + 1
        chain_ids = np.repeat(np.arange(len(ends)), chain_lengths)
        depth = (np.cumsum(chain_lengths) - 1)[chain_ids] - np.arange(len(chain_ids))
        positions = ends[chain_ids] - depth
        keys = self._keys(positions)
        order, lcp = _sort_chains(
            (keys - keys.min()) * np.int64(len(ends)) + chain_ids * (depth == 0)
        )
        left, right = order[:-1] + lcp, order[1:] + lcp
        key_xor = keys[left] ^ keys[right]
        is_known = (depth[left] == 0) & (key_xor == 0)
        known = np.flatnonzero(is_known)
        unknown = np.flatnonzero(~is_known & (key_xor < 2))
        lcp[known] += _RangeMinimumTable(end_lcp).between(
            chain_ids[left[known]] + 1, chain_ids[right[known]]
        )
        lcp[unknown] += _common_prefix_lengths(
            self._keys, positions[left[unknown]], positions[right[unknown]]
        )
        return np.stack([positions[order], np.append(0, lcp)])[:, successors.shape[1] :]


class _RangeMinimumTable:
    """Sparse table for range minimum queries. The LCP of two suffixes is the minimum adjacent LCP between them."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), np.int32)
        self._table[0] = np.minimum(values, _UNBOUNDED)
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            count = len(values) - (1 << level) + 1
            np.minimum(
                prev_row[:count],
                prev_row[half : half + count],
                out=self._table[level, :count],
            )

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        offset = level * self._table.shape[1]
        return np.minimum(
            self._table.take(offset + first),
            self._table.take(offset + last + 1 - (1 << level)),
        )


def _keys(reversed_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    next_key = 1
    for batch in reversed_batches:
        symbols = np.append(next_key >> 1, batch[::-1].astype(np.int64))
        is_s_type = np.append(next_key & 1, symbols[1:] < symbols[:-1])
        keys = 2 * symbols + is_s_type[_forward_fill_run_starts(run_starts(symbols))]
        next_key = keys[-1]
        yield keys[:0:-1]


def _sort_chains(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort chain suffixes by prefix doubling and return their order and adjacent LCPs, measured in labels.

    Each chain must end in a unique label.
    """
    count = len(labels)
    rank_history = []
    rank = np.zeros(count, np.int32)
    tied = np.arange(count)
    while len(tied):
        rank = rank.copy()
        tied = _refine_ranks(rank, tied, labels)
        labels = (
            rank[tied].astype(np.int64) * count + rank[tied + (1 << len(rank_history))]
        )
        rank_history.append(rank)
    order = np.empty(count, np.int64)
    lcp = np.zeros(count - 1, np.int64)
    order[rank] = np.arange(count)
    pairs = [np.arange(count - 1)]
    for ranks in rank_history[:-1]:
        pairs.append(pairs[-1][ranks[order[pairs[-1]]] == ranks[order[pairs[-1] + 1]]])
    for power in reversed(range(len(rank_history) - 1)):
        ranks = rank_history[power]
        rows = pairs[power + 1]
        lcp[rows] += (
            ranks[order[rows] + lcp[rows]] == ranks[order[rows + 1] + lcp[rows]]
        ) * (1 << power)
    return order, lcp


def _refine_ranks(rank: np.ndarray, tied: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Break ties in ``rank`` in place using ``labels``, which must be consistent with the existing rank order.

    ``tied`` must be sorted by rank. Return the rows that are still tied, also sorted by rank.
    """
    old_ranks, (labels, order) = rank[tied], _sort_with_indices(labels)
    tied, starts = tied[order], run_starts(labels)
    rank[tied] = (
        old_ranks
        + _forward_fill_run_starts(starts)
        - _forward_fill_run_starts(run_starts(old_ranks))
    )
    starts[:-1] &= starts[1:]
    return tied.compress(~starts)


def _sort_with_indices(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted labels and their original indices.

    Indices are packed into the low bits when they fit, since a direct sort is several times faster than ``argsort``.
    """
    index_bits = len(labels).bit_length()
    if int(labels.max()).bit_length() + index_bits > 63:
        order = np.argsort(labels)
        return labels[order], order
    packed = labels << index_bits
    packed |= np.arange(len(labels))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _prefix_suffix_minima(
    values: np.ndarray, ends: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minima of ``values[:end]`` and ``values[start:]`` for a small number of ``ends`` and ``starts``."""
    boundaries = np.unique(np.concatenate([[0], ends, starts]))
    minima = np.minimum.reduceat(values, boundaries)
    suffix_min = np.minimum.accumulate(minima[::-1])[::-1]
    prefix_min = np.minimum.accumulate(minima)
    return (
        prefix_min[boundaries.searchsorted(ends) - 1],
        suffix_min[boundaries.searchsorted(starts)],
    )


def _filter_tuples(
    tuples: TupleBatches, predicate: Callable[[np.ndarray], np.ndarray]
) -> TupleBatches:
    """Keep the tuples whose positions satisfy ``predicate`` and recompute the LCPs between them."""
    carry_lcp = 0
    for positions, lcp in tuples:
        rows = np.flatnonzero(predicate(positions))
        minima = np.minimum.reduceat(
            np.concatenate([[carry_lcp], lcp, [_UNBOUNDED]]), np.append(0, rows + 2)
        )
        carry_lcp = minima[-1]
        if len(rows):
            yield np.stack([positions[rows], minima[:-1]])


def _rebatch_tuples(tuples: TupleBatches, length: int) -> TupleBatches:
    return (
        flat.reshape(-1, 2).T
        for flat in rebatch((batch.T.ravel() for batch in tuples), 2 * length)
    )


def _common_prefix_lengths(
    keys: Callable[[np.ndarray], np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise LCPs by direct comparison. Intended for short LCPs; a suffix paired with itself gives 0."""

    def symbols_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
        first, second = left[rows], right[rows]
        return (first != second) & (keys(first + steps) ^ keys(second + steps) < 2)

    return _run_lengths(len(left), symbols_match)


def _run_lengths(
    num_rows: int, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the first step at which ``predicate`` is false for each row. The stride grows as fewer rows remain."""
    lengths = np.zeros(num_rows, np.int64)
    rows = np.arange(num_rows)
    offset = 0
    while len(rows):
        stride = max(1, min(offset, 4096 // len(rows)))
        mask = predicate(rows, offset + np.arange(stride)[:, None])
        if stride > 1:
            mask = np.logical_and.accumulate(mask)
            lengths[rows] += mask.sum(axis=0)
        rows = rows.compress(mask[-1])
        offset = offset + stride
        lengths[rows] = offset
    return lengths


def _forward_fill_run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return the index of the latest run start at or before each position."""
    return np.maximum.accumulate(
        np.arange(len(is_run_start), dtype=np.int32) * is_run_start
    )
