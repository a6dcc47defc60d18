"""Executor-side helpers: converting Arrow batches to NumPy arrays or rows, and word-level text encoding."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT_BATCH_BYTES = 8 << 20
_ROW_BATCH_BYTES = 1 << 21
_WORD_BATCH_BYTES = 1 << 18
_WORD_CACHE_BYTES = 8 << 20

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets, followed by the total length.

    Nulls are treated as empty strings.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each at most `max_bytes` in size excluding its last text."""
    starts = bytes_and_offsets(texts)[1][:-1]
    return (texts[start:end] for start, end in iter_key_runs(starts // max_bytes))


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the `(start, end)` indices of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    counts = counts.astype(np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each key. `batches` must be sorted by the integer column `key`."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in iter_key_runs(batch[key].to_numpy())
    )
    return (
        group
        for _, group in groupby(
            slices, key=lambda batch_slice: batch_slice[key][0].as_py()
        )
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply the generator `func` to each partition's rows in order, a few megabytes at a time.

    Suitable for folding sorted rows whose groups may not fit in memory. Output is flushed as input is consumed.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, should_flush = [], False

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal should_flush
            for batch in batches:
                rows_per_slice = 1 + len(batch) * _ROW_BATCH_BYTES // (batch.nbytes + 1)
                for start in range(0, len(batch), rows_per_slice):
                    yield from zip(
                        *(
                            column.to_pylist()
                            for column in batch.slice(start, rows_per_slice).columns
                        )
                    )
                    should_flush = True

        for row in func(iter_input_rows()):
            buffer.append(row)
            if should_flush:
                yield to_record_batch(buffer)
                buffer, should_flush = [], False
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)


class CachingWordEncoder:
    """Encodes texts by encoding each distinct word once.

    A word starts at any byte in `separators` that follows a non-separator, and at any byte in `punctuation` that
    follows an ASCII letter. A text with no such boundary is a single word. `encode_words` maps an array of words to
    their lists of token ids. The first few megabytes of distinct words are cached, which in natural text covers all
    frequent words.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        separators: bytes,
        punctuation: bytes = b"",
    ):
        self._encode_words = encode_words
        self._is_separator = np.isin(np.arange(256), list(separators))
        self._is_mark = np.isin(np.arange(256), list(punctuation))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text, in batches covering a few megabytes of text."""
        for batch in iter_slices(texts, _TEXT_BATCH_BYTES):
            words, first_word_indices = self._split(batch)
            words = words.dictionary_encode()
            ids = self._look_up(words.dictionary).take(words.indices)
            yield pa.ListArray.from_arrays(
                ids.offsets.take(first_word_indices), ids.values
            )
            # Arrow's pool retains freed memory even while the worker is idle, and that exceeds the worker's other usage.
            pa.default_memory_pool().release_unused()

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = bytes_and_offsets(texts)
        is_separator = self._is_separator[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] > is_separator[:-1]
        is_boundary[offsets] = True
        if self._is_mark.any():
            before_punctuation = np.flatnonzero(self._is_mark[data[1:]])
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Arrow builds a hash table from the second array on every call, and `words` is usually the smaller one.
        cache_hits = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        is_new = indices < 0
        new_words = words.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_words, iter_slices(new_words, _WORD_BATCH_BYTES)),
            ]
        )
        free_bytes = _WORD_CACHE_BYTES - len(bytes_and_offsets(self._words)[0])
        num_to_cache = np.searchsorted(bytes_and_offsets(new_words)[1][1:], free_bytes)
        if num_to_cache:
            self._words = pa.concat_arrays([self._words, new_words[:num_to_cache]])
            self._ids = ids[: len(self._words)]
        return ids.take(indices)
