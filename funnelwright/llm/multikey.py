"""Multikey quicksort (Bentley and Sedgewick, 1997) on the rows of a byte matrix."""

from __future__ import annotations

import numpy as np

from funnelwright.llm.batches import ranges


def multikey_quicksort(
    keys: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of `keys` within each group. `group_ids` must be non-decreasing and start at 0.

    Returns the sort order and the positions in it where a new key or group starts.

    Each range of rows is partitioned three ways around a pivot on one 8-byte word, and only the equal partition
    advances to the next word. All ranges at the same recursion depth are partitioned together, so the work is vectorised.
    """
    num_rows = len(keys)
    num_words = max(1, -(-keys.shape[1] // 8))
    padded = np.zeros((num_rows, 8 * num_words), np.uint8)
    padded[:, : keys.shape[1]] = keys
    words = padded.view(">u8").T.astype(np.uint64, order="C").ravel()

    order = np.empty(num_rows, np.int64)
    is_run_start = np.zeros(num_rows, bool)
    # The cursor of a row at word w is w * num_rows + row. The cursors of each unsorted range are contiguous.
    cursors = np.arange(num_rows)
    output_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sizes = np.diff(output_starts, append=num_rows)
    rng = np.random.default_rng(0)
    while len(sizes):
        range_starts = np.cumsum(sizes) - sizes
        values = words.take(cursors)
        pivots = np.repeat(
            values.take(
                range_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
            ),
            sizes,
        )
        is_below, is_equal = values < pivots, values == pivots
        num_below, num_equal = (
            np.add.reduceat(mask, range_starts, dtype=np.int64)
            for mask in (is_below, is_equal)
        )
        partitions = (
            cursors.compress(is_below),
            cursors.compress(is_equal) + num_rows,
            cursors.compress(~(is_below | is_equal)),
        )
        cursors = np.concatenate(partitions)
        sizes = np.concatenate([num_below, num_equal, sizes - num_below - num_equal])
        output_starts = np.concatenate(
            [
                output_starts,
                output_starts + num_below,
                output_starts + num_below + num_equal,
            ]
        ).compress(sizes > 0)
        sizes = sizes.compress(sizes > 0)

        is_sorted = (sizes == 1) | (cursors.take(np.cumsum(sizes) - 1) >= len(words))
        if is_sorted.any():
            in_sorted_range = np.repeat(is_sorted, sizes)
            sorted_starts = output_starts.compress(is_sorted)
            order[ranges(sorted_starts, sizes.compress(is_sorted))] = (
                cursors.compress(in_sorted_range) % num_rows
            )
            is_run_start[sorted_starts] = True
            cursors = cursors.compress(~in_sorted_range)
            output_starts = output_starts.compress(~is_sorted)
            sizes = sizes.compress(~is_sorted)
    return order, np.flatnonzero(is_run_start)
