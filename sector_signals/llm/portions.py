"""Batch a task's rows by size, so that memory usage does not depend on the Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np


def batch_by_size[T](
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, ending each batch once it reaches ``target_size``.

    Items are never split, and an empty item counts as size 1.
    """
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item) or 1
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
