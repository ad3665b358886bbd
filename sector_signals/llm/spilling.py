"""Arrays and priority queues that spill to disk, for tasks whose data may far exceed available memory."""

import heapq
import itertools
import uuid
from collections import OrderedDict, deque
from collections.abc import Iterable, Iterator

import numpy as np
from pyarrow import fs


class PageStore:
    """An LRU store of immutable arrays that spills to disk when cached pages exceed ``memory`` bytes.

    Spill files are written to a new subdirectory of ``folder``, on any file system PyArrow supports, and are deleted
    when the store closes.
    """

    def __init__(self, folder: str, memory: int):
        self.memory = memory
        self.spilled_bytes = 0
        self._location = f"{folder}/{uuid.uuid4().hex}"
        self._system = self._path = None
        self._held = OrderedDict()
        self._held_bytes = 0
        self._on_disk = {}
        self._numbers = itertools.count()

    def __enter__(self) -> "PageStore":
        return self

    def __exit__(self, *_: object) -> None:
        if self._system:
            self._system.delete_dir(self._path)

    def put(self, values: np.ndarray) -> int:
        """Store a copy of an array and return its page ID."""
        page_id = next(self._numbers)
        self._hold(page_id, values.copy())
        return page_id

    def get(self, page_id: int) -> np.ndarray:
        if page_id in self._held:
            self._held.move_to_end(page_id)
            return self._held[page_id]
        dtype, shape = self._on_disk[page_id]
        with self._system.open_input_stream(f"{self._path}/{page_id}") as file:
            values = np.frombuffer(file.readall(), dtype).reshape(shape)
        self._hold(page_id, values)
        return values

    def take(self, page_id: int) -> np.ndarray:
        """Remove a page from the store and return it."""
        values = self.get(page_id)
        self._held_bytes -= self._held.pop(page_id).nbytes
        if self._on_disk.pop(page_id, None):
            self._system.delete_file(f"{self._path}/{page_id}")
        return values

    def last_first(self, batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Buffer a stream of batches and return them in reverse order."""
        return map(self.take, reversed([self.put(batch) for batch in batches]))

    def _hold(self, page_id: int, values: np.ndarray) -> None:
        self._held[page_id] = values
        self._held_bytes += values.nbytes
        while self._held_bytes > self.memory and len(self._held) > 1:
            self._spill(*self._held.popitem(last=False))

    def _spill(self, page_id: int, values: np.ndarray) -> None:
        self._held_bytes -= values.nbytes
        if page_id in self._on_disk:
            return
        if not self._system:
            self._system, self._path = fs.FileSystem.from_uri(self._location)
            self._system.create_dir(self._path)
        with self._system.open_output_stream(f"{self._path}/{page_id}") as file:
            file.write(values.tobytes())
        self._on_disk[page_id] = (values.dtype, values.shape)
        self.spilled_bytes += values.nbytes


class PagedArray:
    """A paged integer array, concatenated from batches, that supports vectorized indexing."""

    def __init__(
        self, store: PageStore, batches: Iterable[np.ndarray], dtype: np.dtype
    ):
        self._store, self._dtype = store, dtype
        self._page_length = max(1, store.memory // 4 // np.dtype(dtype).itemsize)
        self._pages, self.length = [], 0
        for page in rebatch(
            (batch.astype(dtype) for batch in batches), self._page_length
        ):
            self._pages.append(store.put(page))
            self.length += len(page)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """Return the values at the given indices as int64. Out-of-bounds indices are clipped to the valid range."""
        return self.narrow(places).astype(np.int64)

    def narrow(self, places: np.ndarray) -> np.ndarray:
        """Return the values at the given indices in the storage dtype, which is faster to compare but may overflow."""
        if len(self._pages) == 1:
            return self._store.get(self._pages[0]).take(places, mode="clip")
        page_indices, offsets = np.divmod(
            np.clip(places, 0, self.length - 1), self._page_length
        )
        values = np.empty(places.shape, self._dtype)
        for page_index in np.flatnonzero(np.bincount(page_indices.ravel())):
            mask = page_indices == page_index
            values[mask] = self._store.get(self._pages[page_index])[offsets[mask]]
        return values


class BucketQueue:
    """A priority queue of tuples stored as array columns. The lowest bucket is popped first, in FIFO order."""

    def __init__(self, store: PageStore):
        self._store = store
        self._priorities, self._pages = [], {}

    def __bool__(self) -> bool:
        return bool(self._priorities)

    @property
    def least(self) -> int | None:
        return self._priorities[0] if self._priorities else None

    def push(self, buckets: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by ``buckets``."""
        starts = np.flatnonzero(run_starts(buckets)).tolist()
        for bucket, start, end in zip(
            buckets[starts].tolist(), starts, [*starts[1:], None]
        ):
            if bucket not in self._pages:
                heapq.heappush(self._priorities, bucket)
                self._pages[bucket] = deque()
            self._pages[bucket].append(self._store.put(tuples[..., start:end]))

    def pop(self, min_count: float = np.inf) -> np.ndarray:
        """Dequeue whole pages from the lowest bucket, oldest first, until ``min_count`` tuples are read or it is empty."""
        page_ids, batches = self._pages[self.least], []
        while page_ids and min_count > 0:
            batches.append(self._store.take(page_ids.popleft()))
            min_count -= batches[-1].shape[-1]
        if not page_ids:
            del self._pages[heapq.heappop(self._priorities)]
        return np.concatenate(batches, axis=-1)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def rebatch(batches: Iterable[np.ndarray], length: int) -> Iterator[np.ndarray]:
    """Regroup values into batches of the given length. The last batch may be shorter."""
    buffer, buffered_count = [], 0
    for batch in batches:
        while buffered_count + len(batch) >= length:
            yield np.concatenate([*buffer, batch[: length - buffered_count]])
            buffer, buffered_count, batch = [], 0, batch[length - buffered_count :]
        buffer.append(batch)
        buffered_count += len(batch)
    if buffered_count:
        yield np.concatenate(buffer)
