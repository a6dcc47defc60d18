"""SentencePiece encoding and decoding.

The distinct words of a batch are concatenated and indexed with a suffix array. A binary search for each piece finds its
occurrences, which form the edges of a lattice (see `lattice`). The edges are then relaxed in position order.

- For a unigram model, each node keeps the incoming edge with the best total score (Viterbi).
- For a BPE model, scores are merge priorities and are not additive. Each node keeps the single incoming edge whose
  piece forms a valid BPE pair with the preceding piece, since a sequence is a BPE tokenization if and only if every
  adjacent pair is one (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.batches import (
    CachingWordEncoder,
    bytes_and_offsets,
    iter_key_runs,
    iter_slices,
)
from funnelwright.llm.corpus import cache_per_worker, text_or_empty
from funnelwright.llm.lattice import SPACE_MARK, Lattice, Vocabulary

# SentencePiece scores an unknown character this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 1 << 17
_TEXT_BATCH_BYTES = 4 << 20
_ID_BATCH_SIZE = 1 << 18


def encode(docs: DataFrame, model_file: str, output: str = "ids") -> DataFrame:
    """Add an `output` column with the token ids of each full `text` under the SentencePiece model in `model_file`.

    The model's normalisation is applied, and unknown characters fall back to bytes if the model has byte pieces.
    Ties between segmentations are broken in favour of the longer last piece.

    Every row is encoded independently, including duplicates and rows with a null id. A null or empty text has no ids.
    Other columns pass through, except that an existing `output` is replaced. Empty input produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, _load_validated_model(model_file)
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from get_encoder().encode(texts)

    return docs.withColumn(
        output,
        F.arrow_udf(encode_batches, "array<int>").asNondeterministic()(text_or_empty()),
    )


def decode(
    df: DataFrame, model_file: str, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add an `output` column with the text decoded from each list of `ids`.

    A null or empty list decodes to an empty string. Control ids produce no text, null and out-of-vocabulary ids decode
    as the unknown piece, and invalid UTF-8 bytes become U+FFFD. An existing `output` is replaced.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, _Decoder, _load_validated_model(model_file)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn(output, F.arrow_udf(decode_batch, "string")(ids))


def encode_and_verify(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, its `ids` from `encode`, and `round_trip`: whether they `decode` to the original text.

    The round trip fails when normalisation or unknown characters lose information. Both steps run in one task, so the
    ids are serialised out of Python only once. A null text is treated as empty, and other columns are ignored.
    Empty input produces empty output.
    """
    model_bytes = _load_validated_model(model_file)
    get_encoder, get_decoder = (
        cache_per_worker(docs.sparkSession, factory, model_bytes)
        for factory in (_Encoder, _Decoder)
    )

    def verify_round_trip(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in get_encoder().encode(batch["text"]):
                chunk = batch[: len(ids)]
                batch = batch[len(ids) :]
                is_lossless = pc.equal(get_decoder().decode(ids), chunk["text"])
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, "round_trip": is_lossless}
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        verify_round_trip, "doc_id long, ids array<int>, round_trip boolean"
    )


def _load_validated_model(model_file: str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    Vocabulary(model_bytes)
    return model_bytes


class _Encoder:
    def __init__(self, model_bytes: bytes):
        self._vocabulary = vocabulary = Vocabulary(model_bytes)
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        ).normalize
        self._scores = vocabulary.scores.tolist()
        self._scores[vocabulary.unknown_id] = (
            float(vocabulary.scores[vocabulary.ordinary_ids].min()) - _UNKNOWN_PENALTY
        )
        self._priorities = {
            text: score for text, score in zip(vocabulary.pieces, self._scores) if text
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        spans_words = any(" " in text.lstrip(" ") for text in vocabulary.pieces)
        spans_lines = not vocabulary.byte_ids or any(
            "\n" in text[1:] for text in vocabulary.pieces
        )
        self._words = CachingWordEncoder(
            self._encode_words, b"" if spans_words else b" " if spans_lines else b" \n"
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in iter_slices(texts, _TEXT_BATCH_BYTES):
            normalized = [
                self._normalize(text).replace(SPACE_MARK, " ")
                for text in chunk.to_pylist()
            ]
            yield from self._words.encode(pa.array(normalized, pa.large_string()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(words, self._vocabulary)
        vocabulary = self._vocabulary
        best_pieces = array("i", [-1]) * lattice.nodes
        backpointers = array("i", [0]) * lattice.nodes
        (self._relax_merges if vocabulary.is_bpe else self._relax_scores)(
            lattice, best_pieces, backpointers
        )

        ids, offsets = array("i"), [0]
        for word_index, (first_node, node) in enumerate(
            zip(lattice.first.tolist(), lattice.last.tolist())
        ):
            reversed_ids, word_bytes = [], None
            while node > first_node:
                piece = best_pieces[node]
                start = backpointers[node]
                if piece != vocabulary.unknown_id:
                    reversed_ids.append(piece)
                elif vocabulary.byte_ids:
                    word_bytes = word_bytes or words[word_index].as_py().encode()
                    reversed_ids += map(
                        vocabulary.byte_ids.get,
                        reversed(word_bytes[start - first_node : node - first_node]),
                    )
                elif reversed_ids[-1:] != [piece]:
                    reversed_ids.append(piece)
                node = start
            ids.extend(reversed(reversed_ids))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids, np.int32))

    def _relax_scores(
        self, lattice: Lattice, best_pieces: array, backpointers: array
    ) -> None:
        best_scores = array("d", [-math.inf]) * lattice.nodes
        scores = self._scores
        np.asarray(best_scores)[lattice.first] = 0
        for block in lattice.edges():
            for start, end, piece in zip(*map(memoryview, block)):
                if (path_score := best_scores[start] + scores[piece]) > best_scores[
                    end
                ]:
                    best_scores[end], best_pieces[end], backpointers[end] = (
                        path_score,
                        piece,
                        start,
                    )

    def _relax_merges(
        self, lattice: Lattice, best_pieces: array, backpointers: array
    ) -> None:
        is_valid_pair = self._may_follow
        # Use the unknown id as the start-of-word sentinel, since it never merges with anything.
        np.asarray(best_pieces)[lattice.first] = self._vocabulary.unknown_id
        for block in lattice.edges():
            for start, end, piece in zip(*map(memoryview, block)):
                if best_pieces[end] < 0 and is_valid_pair(best_pieces[start], piece):
                    best_pieces[end], backpointers[end] = piece, start

    def _survives_merging(self, left: int, right: int) -> bool:
        """Return whether applying BPE merges in priority order to two pieces' characters reproduces those pieces."""
        pair = [
            text
            for text in (self._vocabulary.pieces[left], self._vocabulary.pieces[right])
            if text
        ]
        symbols = list("".join(pair))
        while True:
            priorities = [
                self._priorities.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if max(priorities, default=-math.inf) == -math.inf:
                return symbols == pair
            merge_index = priorities.index(max(priorities))
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


class _Decoder:
    def __init__(self, model_bytes: bytes):
        self._vocabulary = vocabulary = Vocabulary(model_bytes)
        piece_bytes = [text.encode() for text in vocabulary.pieces]
        self._opens_with_added_space = np.array(
            [vocabulary.adds_space and text[:1] == b" " for text in piece_bytes]
        )
        piece_bytes[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        for byte, piece in vocabulary.byte_ids.items():
            piece_bytes[piece] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        chunks = [
            self._spell(id_lists[start:end])
            for start, end in iter_key_runs(
                id_lists.offsets.to_numpy()[:-1] // _ID_BATCH_SIZE
            )
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._vocabulary.unknown_id
        )
        data, offsets = bytes_and_offsets(self._spellings.take(ids))
        bounds = offsets[
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
        ]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        non_empty = np.flatnonzero(starts < ends)
        starts[non_empty] += self._opens_with_added_space[
            ids[np.searchsorted(offsets, starts[non_empty], "right") - 1]
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )
