"""Count pairs of frequency-ranked ids using direct addressing.

The pair matrix is split into square tiles, and a pair's address is its tile index followed by its cell offset. Because
ids are frequency ranks, many pairs fall in a few tiles near the origin. Those tiles are counted in a dense array, and
only the remaining pairs are sorted into a sparse coordinate list.
"""

import numpy as np

# Sentinel that separates non-adjacent ids in a sequence.
GAP = -1

SIDE_BITS = 8
ID_BITS = 32
TILE_CELLS = 1 << 2 * SIDE_BITS
# A tile is dense if it has at least DENSE_PAIRS pairs and lies within the first HEAD_BANDS tile rows and columns.
DENSE_PAIRS = TILE_CELLS // 16
HEAD_BANDS = 64

_BAND_BITS = ID_BITS - SIDE_BITS
_SIDE_MASK = (1 << SIDE_BITS) - 1
_BAND_MASK = (1 << _BAND_BITS) - 1


def encode_pair_addresses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as a signed 64-bit address. Ids must be below ``2 ** ID_BITS``."""
    tile = (left >> SIDE_BITS) << _BAND_BITS | right >> SIDE_BITS
    return tile << 2 * SIDE_BITS | (left & _SIDE_MASK) << SIDE_BITS | right & _SIDE_MASK


def decode_pair_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode addresses into left and right ids. Inverse of ``encode_pair_addresses``."""
    row, column = _decode_bands(addresses)
    return (
        row << SIDE_BITS | addresses >> SIDE_BITS & _SIDE_MASK,
        column << SIDE_BITS | addresses & _SIDE_MASK,
    )


def find_adjacent_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and addresses of all pairs of adjacent ids."""
    is_id = sequence != GAP
    positions = np.flatnonzero(is_id[:-1] & is_id[1:])
    return positions, encode_pair_addresses(
        sequence[positions], sequence[positions + 1]
    )


def count_addresses(
    addresses: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses in ascending order, with their counts or summed weights."""
    row, column = _decode_bands(addresses)
    head_tile = np.where(
        (row < HEAD_BANDS) & (column < HEAD_BANDS),
        row * HEAD_BANDS + column,
        HEAD_BANDS**2,
    )
    dense_tiles = np.flatnonzero(np.bincount(head_tile)[: HEAD_BANDS**2] >= DENSE_PAIRS)
    tile_to_slot = np.full(HEAD_BANDS**2 + 1, -1)
    tile_to_slot[dense_tiles] = np.arange(len(dense_tiles))
    slots = tile_to_slot[head_tile]
    is_dense = slots >= 0
    dense_weights, sparse_weights = (
        (None, None) if weights is None else (weights[is_dense], weights[~is_dense])
    )

    cell_counts = np.bincount(
        slots[is_dense] * TILE_CELLS + (addresses[is_dense] & TILE_CELLS - 1),
        dense_weights,
    )
    nonzero = np.flatnonzero(cell_counts)
    base_addresses = encode_pair_addresses(
        *(band << SIDE_BITS for band in np.divmod(dense_tiles, HEAD_BANDS))
    )
    dense_addresses = base_addresses[nonzero // TILE_CELLS] + nonzero % TILE_CELLS

    sparse_addresses, counts = _sorted_coordinates(addresses[~is_dense], sparse_weights)
    indices = np.searchsorted(sparse_addresses, dense_addresses)
    return np.insert(sparse_addresses, indices, dense_addresses), np.insert(
        counts, indices, cell_counts[nonzero].astype(np.int64)
    )


def _decode_bands(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tile = addresses >> 2 * SIDE_BITS
    return tile >> _BAND_BITS & _BAND_MASK, tile & _BAND_MASK


def _sorted_coordinates(
    addresses: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if weights is None or not len(addresses):
        return np.unique(addresses, return_counts=True)
    # Weighted addresses arrive as sorted runs, so a stable sort only has to merge them.
    order = np.argsort(addresses, kind="stable")
    sorted_addresses = addresses[order]
    group_starts = np.flatnonzero(
        np.append(True, sorted_addresses[1:] != sorted_addresses[:-1])
    )
    return sorted_addresses[group_starts], np.add.reduceat(
        weights[order], group_starts, dtype=np.int64
    )
