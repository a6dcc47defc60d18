"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the bins for a whole corpus can be planned from its length histogram,
which has at most `capacity` rows. Pieces are then assigned to their planned slots with a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.llm.batches import CachingWordEncoder, ranges
from funnelwright.llm.corpus import cache_per_worker, store
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import get_num_salt_buckets

_WHITESPACE = " \t\n\v\f\r"
_PUNCTUATION = '.,:;!?)"'

_WORD_SEPARATOR = " ~ "
_WORDS_PER_CALL = 128


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces only if they exceed `capacity`.

    `tokenizer_file` is a JSON file for the `tokenizers` library. Returns `doc_id`, `piece` (zero-based), `start` (the
    piece's token offset in the document), `length`, and `ids` as little-endian unsigned 32-bit integers.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text produces
    only the end id. Other columns are ignored. Empty input produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        _build_encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for encoded in get_encoder().encode(batch["text"]):
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                    "<u4"
                )
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    doc_lengths[doc_indices] - piece_indices * capacity, capacity
                )
                id_bytes = pa.array(
                    map(np.ndarray.tobytes, np.split(ids, np.cumsum(lengths)[:-1])),
                    pa.binary(),
                )
                columns = [
                    doc_ids.take(doc_indices),
                    piece_indices.astype(np.int32),
                    piece_indices * capacity,
                    lengths,
                    id_bytes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
                doc_ids = doc_ids[len(encoded) :]

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row of `pieces (doc_id, piece, length, ...)` a `sequence_id` and an `offset` within that sequence.

    Both start at 0, and the pieces in a sequence are contiguous. Every row gets its own slot, including duplicates.
    Pieces of equal length are assigned in a deterministic order based on `doc_id` and `piece`. Lengths must be between
    1 and `capacity`. Other columns pass through, except that an existing `sequence_id` or `offset` is replaced.
    Empty input produces empty output.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    # Each pattern at least halves the remaining count of one length, so there are at most 64 * capacity patterns.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )

    rank, length = F.col("rank"), F.col("length")
    assigned = (
        _rank_within_length(pieces)
        .join(slots, "length")
        .where("first_rank <= rank AND rank < end_rank")
    )
    position_columns = alias_columns(
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_bin"),
        offset=F.col("first_offset")
        + (rank - F.col("first_rank")) % F.col("per_bin") * length,
    )
    return assigned.select("row.*", *position_columns)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its `pieces (offset, doc_id, piece, length)`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    ).alias("parts")
    columns = alias_columns(
        ids=F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
        ),
        pieces=F.transform("parts", lambda part: part.dropFields("ids")),
    )
    return (
        packed_pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return (pattern, number of bins) pairs that cover every piece. A pattern counts the pieces per length in a bin.

    Each bin is seeded with the longest remaining piece and completed with the combination that leaves the least slack
    (Fleszar and Hindi, 2002). This can leave many pieces of the same length, which pack poorly on their own. A second
    plan therefore uses them while short pieces are still available to fill the gaps, and the plan with fewer bins is
    returned.
    """
    plans = (
        list(fill_bins(histogram, capacity, with_companions))
        for with_companions in (False, True)
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def fill_bins(
    histogram: Mapping[int, int], capacity: int, with_companions: bool = False
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, number of bins) pairs, seeding with the longest remaining piece and filling by subset sum.

    With `with_companions`, the seed also includes as many pieces as fit of the longest length that fits the free space.
    A pattern stays optimal until its pieces run out, so all of its bins are allocated at once.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    for longest in list(remaining):
        while longest in remaining:
            seed = Counter([longest])
            if with_companions:
                seed += _choose_companion_piece(longest, remaining, capacity - longest)
            pattern = _fill_bin_by_subset_sum(
                seed, remaining, capacity - sum(seed.elements())
            )
            num_bins = min(
                remaining[length] // per_bin for length, per_bin in pattern.items()
            )
            for length, per_bin in pattern.items():
                remaining[length] -= num_bins * per_bin
                if not remaining[length]:
                    del remaining[length]
            yield pattern, num_bins


def _choose_companion_piece(
    seed_length: int, remaining: Mapping[int, int], free_space: int
) -> Counter:
    for length in filter(free_space.__ge__, remaining):
        if available := remaining[length] - (length == seed_length):
            return Counter({length: min(available, free_space // length)})
    return Counter()


def _fill_bin_by_subset_sum(
    seed: Counter, remaining: Mapping[int, int], free_space: int
) -> Counter:
    """Fill a bin by bitset subset sum, where bit s marks sum s as reachable. Short pieces are used only if needed."""
    reachable = 1
    mask = (2 << free_space) - 1
    steps = []
    for length in filter(free_space.__ge__, remaining):
        for _ in range(
            min(remaining[length] - seed.get(length, 0), free_space // length)
        ):
            steps.append((length, reachable))
            reachable |= reachable << length & mask
        if reachable >> free_space:
            break
    pattern = seed.copy()
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, mapping a range of ranks of that length to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * per_bin,
                    sequence_id,
                    offset,
                    per_bin,
                )
            )
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins
    names = [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "per_bin",
    ]
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each `row` with its `length` and zero-based `rank` within that length, sharding to avoid skew."""
    shard = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(get_num_salt_buckets(pieces))
    ).alias("shard")
    shard_sizes = pieces.groupBy("length", shard).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = shard_sizes.select(
        "length", "shard", preceding_count.alias("before")
    )
    rows = pieces.select(F.struct("*").alias("row"), "length", shard).join(
        shard_offsets, ["length", "shard"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    return rows.select(
        "row", "length", (F.col("before") + row_number - 1).alias("rank")
    )


def _build_encoder(definition: str) -> CachingWordEncoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # A tokenizer that splits on whitespace and discards it encodes each word the same way regardless of context.
    word_ids, *spaced_ids = _ids(
        tokenizer, ["word", *(f"{space}word{space}word" for space in _WHITESPACE)]
    )
    if any(ids != 2 * word_ids for ids in spaced_ids):
        return CachingWordEncoder(partial(_encode_individually, tokenizer), b"")
    punctuation = "".join(
        char for char in _PUNCTUATION if _is_tokenized_separately(tokenizer, char)
    )
    return CachingWordEncoder(
        partial(_encode_concatenated, tokenizer),
        _WHITESPACE.encode(),
        punctuation.encode(),
    )


def _is_tokenized_separately(tokenizer: tokenizers.Tokenizer, punctuation: str) -> bool:
    """Return whether trailing `punctuation` is tokenized separately from a word, so the word's cached ids still apply."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        punctuation in token.content for token in added_tokens
    ):
        return False
    unspaced, spaced = (
        tokenizer.pre_tokenizer.pre_tokenize_str(f"word{space}{punctuation}")
        for space in ("", " ")
    )
    return [part for part, _ in unspaced] == [part for part, _ in spaced]


def _encode_concatenated(tokenizer: tokenizers.Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's ids, joining many words with a separator to amortise the tokenizer's per-call overhead.

    If a word itself encodes to the separator id, word boundaries are ambiguous and its chunk is encoded word by word.
    """
    (separator_ids,) = _ids(tokenizer, [_WORD_SEPARATOR])
    if len(separator_ids) != 1:
        return _encode_individually(tokenizer, words)

    def encode_chunk(chunk: pa.Array) -> pa.Array:
        ids = np.array(
            _ids(
                tokenizer, [_WORD_SEPARATOR.join(chunk.to_pylist()) + _WORD_SEPARATOR]
            )[0],
            np.int32,
        )
        word_ends = np.flatnonzero(ids == separator_ids[0])
        if len(word_ends) != len(chunk):
            return _encode_individually(tokenizer, chunk)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[ids != separator_ids[0]])

    starts = range(0, len(words), _WORDS_PER_CALL)
    return pa.concat_arrays(
        [encode_chunk(words.slice(start, _WORDS_PER_CALL)) for start in starts]
    )


def _encode_individually(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(_ids(tokenizer, texts.to_pylist()), pa.list_(pa.int32()))


def _ids(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
