"""Minimizer-based suffix sampling and duplicate window detection.

A window is a byte string of the match length. Its anchor is its 16-byte substring with the lowest hash (a minimizer;
Roberts et al., 2004). Equal windows have the same anchor at the same offset, so sorting only the suffixes that start
at anchors is enough to group them. For 50-byte windows, that is about one suffix in 18.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from funnelwright.llm.batches import ranges
from funnelwright.llm.multikey import multikey_quicksort

ANCHOR_BYTES = 16

_WINDOW_BATCH_SIZE = 1 << 16

# A suffix represents `count` windows. The first begins at byte `start` of the document and at `offset` in the context.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("offset", "<i2"), ("count", "<i2")]
)

# Odd multipliers for hashing, from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


@dataclass
class Suffixes:
    """A batch of suffixes that start at anchors, with their locations (`places`) and surrounding bytes (`contexts`).

    Each context is centered on its anchor, and bytes outside the suffix's own windows are zeroed.
    """

    places: np.ndarray
    contexts: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given row indices."""
        return Suffixes(self.places.take(indices), self.contexts.take(indices, axis=0))

    @property
    def margin(self) -> int:
        """The number of context bytes on each side of the anchor."""
        return (self.contexts.shape[1] - ANCHOR_BYTES) // 2

    def around_anchor(self, before: int = 0, after: int = 0) -> np.ndarray:
        """Return each anchor with `before` bytes of leading context and `after` bytes of trailing context."""
        return self.contexts[
            :, self.margin - before : self.margin + ANCHOR_BYTES + after
        ]

    def anchors(self) -> np.ndarray:
        """Return the anchors as byte strings."""
        return (
            np.ascontiguousarray(self.around_anchor()).view(f"S{ANCHOR_BYTES}").ravel()
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize and compress the locations and contexts for the shuffle."""
        byte_planes = self.places.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize).T
        return compressor.compress(byte_planes.tobytes()), compressor.compress(
            self.contexts.tobytes()
        )

    @classmethod
    def unpack(cls, places: bytes, contexts: bytes) -> Suffixes:
        """Deserialize the output of `pack`."""
        places, contexts = (
            np.frombuffer(zstandard.decompress(payload), np.uint8)
            for payload in (places, contexts)
        )
        places = (
            places.reshape(_LOCATION_DTYPE.itemsize, -1).T.ravel().view(_LOCATION_DTYPE)
        )
        return cls(places, contexts.reshape(len(places), -1))

    @classmethod
    def join(cls, parts: Sequence[Suffixes]) -> Suffixes:
        """Concatenate one or more suffix batches."""
        return cls(
            np.concatenate([part.places for part in parts]),
            np.concatenate([part.contexts for part in parts]),
        )


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of unsigned 64-bit words. Only the upper 32 bits of the result are well mixed."""
    mixed = first * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def anchored_suffixes(
    doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Suffixes]:
    """Yield batches of suffixes from the texts concatenated in `data`. Every window belongs to exactly one suffix."""
    margin = window - ANCHOR_BYTES
    columns = np.arange(margin + window)
    tail_masks = np.where(
        columns >= np.arange(margin + window + 1)[:, None], 255, 0
    ).astype(np.uint8)
    for base in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        block = data[base : base + _WINDOW_BATCH_SIZE + window - 1]
        anchors = _find_window_anchors(block, window)
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        doc_indices = np.searchsorted(offsets, base + run_starts, "right") - 1
        counts = (
            np.minimum(
                np.append(run_starts[1:], len(anchors)),
                offsets[doc_indices + 1] - base - window + 1,
            )
            - run_starts
        )
        run_starts = run_starts[counts > 0]
        doc_indices = doc_indices[counts > 0]
        counts = counts[counts > 0]

        locations = np.empty(len(run_starts), _LOCATION_DTYPE)
        locations["doc_id"], locations["start"] = (
            doc_ids[doc_indices],
            base + run_starts - offsets[doc_indices],
        )
        locations["offset"], locations["count"] = (
            run_starts - anchors[run_starts] + margin,
            counts,
        )
        contexts = sliding_window_view(np.pad(block, margin), margin + window)[
            anchors[run_starts]
        ]
        contexts &= tail_masks.take(locations["offset"], axis=0)
        contexts &= ~tail_masks.take(locations["offset"] + counts + window - 1, axis=0)
        yield Suffixes(locations, contexts)


def find_repeats(
    suffixes: Suffixes, is_cross_bucket: np.ndarray
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Sort the suffixes of one bucket, and find the windows that also occur in a document with a smaller id.

    `is_cross_bucket` flags suffixes whose anchor may also occur in another bucket. Returns two column dicts: the
    duplicate spans `(doc_id, start, end)`, and the candidates for cross-bucket comparison `(doc_id, start, window)`.
    Candidates are the windows of flagged suffixes that occur in no earlier document within this bucket.
    """
    margin = suffixes.margin
    window = margin + ANCHOR_BYTES
    order, run_starts = multikey_quicksort(
        suffixes.around_anchor(), np.zeros(len(suffixes), np.int64)
    )
    suffixes, is_cross_bucket = suffixes.take(order), is_cross_bucket[order]
    doc_ids, starts, offsets, counts = (
        suffixes.places[name].astype(np.int64) for name in _LOCATION_DTYPE.names
    )
    anchor_group_ids = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )

    def get_doc_id_range(
        keys: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _id_range_per_run(
            doc_ids[rows], *multikey_quicksort(keys, anchor_group_ids[rows])
        )

    rows = np.flatnonzero(
        np.less(*_id_range_per_run(doc_ids, np.arange(len(order)), run_starts))
        | is_cross_bucket
    )

    # Fast path: copies of a passage have identical suffixes, including context, so they need no per-window comparison.
    extents = (
        np.column_stack([offsets[rows], counts[rows]]).astype(np.uint16).view(np.uint8)
    )
    is_copy = (
        doc_ids[rows]
        > get_doc_id_range(np.hstack([extents, suffixes.contexts[rows]]), rows)[0]
    )
    copy_rows, rows = rows[is_copy], rows[~is_copy]

    # Prefilter: two suffixes that share a window must match for half the margin on at least one side of the anchor.
    sides = suffixes.around_anchor(before=margin // 2), suffixes.around_anchor(
        after=margin // 2
    )
    matches_left, matches_right = (
        np.less(*get_doc_id_range(side[rows], rows)) for side in sides
    )
    rows = rows[matches_left | matches_right | is_cross_bucket[rows]]

    suffix_rows = np.repeat(rows, counts[rows])
    window_indices = ranges(np.zeros_like(rows), counts[rows])
    windows = sliding_window_view(suffixes.contexts, window, axis=1)[
        suffix_rows, offsets[suffix_rows] + window_indices
    ]
    is_duplicate = doc_ids[suffix_rows] > get_doc_id_range(windows, suffix_rows)[0]

    # All windows of a suffix overlap, so its duplicate windows form a single span.
    first = counts.copy()
    last = np.full(len(counts), -1)
    first[copy_rows], last[copy_rows] = 0, counts[copy_rows] - 1
    np.minimum.at(first, suffix_rows[is_duplicate], window_indices[is_duplicate])
    np.maximum.at(last, suffix_rows[is_duplicate], window_indices[is_duplicate])
    spans = {"doc_id": doc_ids, "start": starts + first, "end": starts + last + window}
    candidates = {
        "doc_id": doc_ids[suffix_rows],
        "start": starts[suffix_rows] + window_indices,
        "window": windows,
    }
    return (
        {name: column[last >= 0] for name, column in spans.items()},
        {
            name: column[is_cross_bucket[suffix_rows] & ~is_duplicate]
            for name, column in candidates.items()
        },
    )


def _find_window_anchors(block: np.ndarray, window: int) -> np.ndarray:
    """Return the offset in `block` of each window's anchor, breaking hash ties by the leftmost position."""
    words = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy()
    min_keys = hash_pair(words[:-8], words[8:])
    min_keys &= np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    num_covered = 1
    num_positions = window - ANCHOR_BYTES + 1
    while num_covered < num_positions:
        step = min(num_covered, num_positions - num_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered += step
    return min_keys.astype(np.uint32)


def _id_range_per_run(
    doc_ids: np.ndarray, order: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the minimum and maximum document id in its run of equal sort keys."""
    run_ids = np.empty(len(order), np.int64)
    run_ids[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )
    ordered_ids = doc_ids[order]
    return (
        np.minimum.reduceat(ordered_ids, run_starts)[run_ids],
        np.maximum.reduceat(ordered_ids, run_starts)[run_ids],
    )
