"""Build the lattice of all vocabulary pieces in a batch of words, using a suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from sentencepiece import sentencepiece_model_pb2

from funnelwright.llm.batches import bytes_and_offsets, ranges

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_MAX_NODES_PER_BATCH = 320_000


class Vocabulary:
    """The vocabulary of a serialized SentencePiece model. Unigram and BPE models are supported.

    `pieces` maps each id to its text, with plain spaces. The text is empty for control, byte and unknown pieces.
    """

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that put spaces before words are supported."
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self.is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self.unknown_id = trainer_spec.unk_id
        self.unknown_text = trainer_spec.unk_surface
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.pieces = [
            entry.piece.replace(SPACE_MARK, " ") * (entry.type == piece_types.NORMAL)
            for entry in model.pieces
        ]
        self.scores = np.array([entry.score for entry in model.pieces])
        self.byte_ids = {
            int(entry.piece[1:-1], 16): piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.BYTE
        }

        sorted_pieces = sorted(
            (text.encode(), piece_id)
            for piece_id, text in enumerate(self.pieces)
            if text
        )
        self.ordinary_ids = np.array(
            [piece_id for _, piece_id in sorted_pieces], np.int32
        )
        self.sizes = np.array([len(text.encode()) for text in self.pieces], np.int32)
        self.is_character = np.array([len(text) == 1 for text in self.pieces])
        # Search bounds for the suffixes that start with each piece. Bytes are shifted by one, as in the lattice.
        shifted_pieces = [bytes(byte + 1 for byte in text) for text, _ in sorted_pieces]
        self.bounds = np.array(
            [shifted_pieces, [text + b"\xff" for text in shifted_pieces]]
        )


class Lattice:
    """All possible segmentations of each of `words` into pieces.

    Nodes are byte boundaries, numbered consecutively across all words; a word spans its `first` to its `last` node.
    Each edge is an occurrence of a piece. An out-of-vocabulary character gets an edge with the unknown id.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = bytes_and_offsets(words)
        self._vocabulary = vocabulary
        # UTF-8 has no byte above 0xF4. Adding one frees 0 as a word terminator, so no piece matches across words.
        self._text = np.insert(data + np.uint8(1), offsets[1:], 0)
        self.nodes = len(self._text)
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))

    def edges(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start nodes, end nodes and piece ids of all edges, sorted by start, in blocks of bounded size."""
        vocabulary = self._vocabulary
        depth = self._vocabulary.bounds.itemsize
        for block_start in range(0, self.nodes, _MAX_NODES_PER_BATCH):
            num_nodes = min(_MAX_NODES_PER_BATCH, self.nodes - block_start)
            block = self._text[block_start : block_start + num_nodes + depth]
            order = _suffix_array(block, depth)
            order = order[order < num_nodes]
            suffixes = (
                sliding_window_view(np.pad(block, (0, depth)), depth)[order]
                .view(f"S{depth}")
                .ravel()
            )
            lower, upper = (
                np.searchsorted(suffixes, bound) for bound in vocabulary.bounds
            )
            starts = order[ranges(lower, upper - lower)]
            piece_ids = np.repeat(vocabulary.ordinary_ids, upper - lower)

            widths = _character_widths(block[:num_nodes])
            widths[starts[vocabulary.is_character[piece_ids]]] = 0
            unknown_starts = np.flatnonzero(widths)
            sizes = np.concatenate(
                [vocabulary.sizes[piece_ids], widths[unknown_starts]]
            )
            piece_ids = np.concatenate(
                [
                    piece_ids,
                    np.full(len(unknown_starts), vocabulary.unknown_id, np.int32),
                ]
            )
            starts = (block_start + np.concatenate([starts, unknown_starts])).astype(
                np.int32
            )
            edge_order = np.argsort(starts)
            yield starts[edge_order], (starts + sizes)[edge_order], piece_ids[
                edge_order
            ]


def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of `text` by prefix doubling, sorting on at least the first `depth` bytes."""
    keys = np.ndarray(len(text), ">u8", np.pad(text, (0, 7)), strides=(1,)).astype(
        np.uint64
    )
    order, prefix_len = np.argsort(keys), 8
    keys = keys[order]
    while prefix_len < depth:
        sorted_ranks = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
        ranks = np.zeros(len(text) + prefix_len, np.int64)
        ranks[order] = sorted_ranks
        keys = sorted_ranks << 32 | ranks[order + prefix_len]
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        prefix_len = 2 * prefix_len
    return order


def _character_widths(text: np.ndarray) -> np.ndarray:
    """Return the byte length of the character starting at each position of a lattice's text, or 0 if none does."""
    return np.repeat(np.array([0, 1, 0, 2, 3, 4], np.int32), [1, 128, 64, 32, 16, 15])[
        text
    ]
