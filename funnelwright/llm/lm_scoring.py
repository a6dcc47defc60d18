"""Score texts with a subword unigram language model, marginalising over all segmentations.

Pieces never cross word boundaries, so the probability of a text is the product of its word probabilities and the
end-token probability. The forward algorithm therefore runs once per distinct word in the corpus, and documents are
scored with a join. A vocabulary trained on a different corpus splits even common words into several pieces, so the
model also learns each training word as a whole-word piece.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.batches import bytes_and_offsets, iter_key_runs, iter_slices
from funnelwright.llm.corpus import deduplicate_by_key, cache_per_worker, store
from funnelwright.llm.lattice import Lattice, Vocabulary
from funnelwright.operators.reshape import sum_by_key
from funnelwright.operators.skew import get_num_salt_buckets
from funnelwright.workspace import scratch_scope

# The end token is whitespace so that it cannot collide with a word.
_END_TOKEN = "\n"

# An unknown character is scored as the unknown piece times a uniform probability over all code points.
_LOG_CODE_POINTS = math.log(0x110000)

_MAX_BROADCAST_WORD_BYTES = 40
_TEXT_BATCH_BYTES = 4 << 20
_WORD_BATCH_BYTES = 1 << 18


def score_documents(
    docs: DataFrame,
    is_training: Column,
    model_file: str,
    adaptation_passes: int = 1,
    prior_pieces: float = 10_000.0,
    smoothing: float = 0.1,
    broadcast_words: int = 200_000,
    discount: float = 0.75,
) -> DataFrame:
    """Score the full text of every document with a model trained on the rows where `is_training` is true.

    A text is tokenized into ASCII-lowercased words followed by one end token. Returns one row per document with
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens), and these log10
    probabilities:

    - `vocabulary_score` sums over all segmentations under the SentencePiece model in `model_file`. Pieces are weighted
      by the vocabulary's scores; BPE scores are ranks and are converted to a Zipf distribution.
    - `adapted_score` is the same sum with weights adapted to the corpus. Each of the `adaptation_passes` re-estimates
      them from expected piece counts in all training texts, with the vocabulary's scores as a prior of `prior_pieces`
      pseudo-counts.
    - `score` uses the full model, where every training token is also a whole-word piece, i.e. one extra lattice path.
      Its weight is the token's count minus `discount`. The discounted mass, plus one pseudo-count, goes to the
      segmentations of `adapted_score`, so unseen words back off to the subword model.
    - `base_score` is a baseline word unigram model with additive `smoothing`.

    The `broadcast_words` most frequent words are broadcast to keep hot keys out of the shuffle. The rest use a shuffle
    join, so this setting affects the query plan but never the result.

    A null text is treated as empty and contains only the end token. Scores do not underflow at any text length. A null
    `is_training` is treated as false. Rows with a null id are dropped, rows are deduplicated by id (see
    `deduplicate_by_key`), and other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= discount < 1:
        raise ValueError("The discount must be at least 0 and less than 1.")
    spark = docs.sparkSession
    model_bytes = Path(model_file).read_bytes()
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text", training_flag)
    )
    get_vocabulary = cache_per_worker(spark, Vocabulary, model_bytes)
    train_count = F.col("trained")

    with scratch_scope(spark) as output_scope:
        counts = texts.mapInArrow(
            _count_tokens, "token string, occurrences long, trained long"
        )
        counts = store(sum_by_key(counts, ["token"]), "word-counts")
        totals = (
            F.sum(train_count),
            F.count_if(train_count > 0),
            F.sum(F.when(F.col("token") == _END_TOKEN, train_count)),
        )
        train_tokens, num_distinct, num_end_tokens = (
            total or 0 for total in counts.agg(*totals).first()
        )
        counts = counts.repartition(get_num_salt_buckets(counts), "token")

        probabilities = prior = _prior_probabilities(Vocabulary(model_bytes))
        for _ in range(adaptation_passes):
            expected = (
                np.append(
                    _expected_piece_counts(counts, get_vocabulary, probabilities),
                    num_end_tokens,
                )
                + prior_pieces * prior
            )
            probabilities = expected / expected.sum()
        scores = _log10_probabilities(
            get_vocabulary, {"vocabulary_score": prior, "adapted_score": probabilities}
        )
        metrics = {
            "n_known": (train_count > 0).cast("long"),
            "base_score": F.log10(
                (train_count + smoothing)
                / (train_tokens + smoothing * (num_distinct + 1))
            ),
            "score": _word_log10_probability(
                train_count,
                F.col("scores.adapted_score"),
                train_tokens,
                num_distinct,
                discount,
            ),
            "adapted_score": F.col("scores.adapted_score"),
            "vocabulary_score": F.col("scores.vocabulary_score"),
        }
        word_scores = (
            counts.withColumn("scores", scores)
            .withColumns(metrics)
            .select("token", "occurrences", *metrics)
        )
        word_scores = store(word_scores, "word-scores")

        short_words = word_scores.where(
            F.octet_length("token") <= _MAX_BROADCAST_WORD_BYTES
        )
        frequent_words = short_words.where(
            F.col("occurrences") > _frequency_cutoff(short_words, broadcast_words)
        )
        doc_scores = store(
            _sum_terms(texts, frequent_words, word_scores, list(metrics)),
            "document-scores",
            output_scope,
        )
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    return doc_scores.select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long"),
        train_tokens_col,
        *list(metrics)[1:],
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield slices of a few megabytes as (documents, distinct tokens, row index and token index per occurrence)."""
    for batch in batches:
        for start, end in iter_key_runs(
            bytes_and_offsets(batch["text"])[1][:-1] // _TEXT_BATCH_BYTES
        ):
            word_lists = pc.ascii_split_whitespace(
                pc.ascii_lower(batch["text"][start:end])
            )
            words = word_lists.flatten()
            is_word = pc.not_equal(words, "")
            end_tokens = pa.repeat(pa.scalar(_END_TOKEN, words.type), end - start)
            tokens = pa.concat_arrays(
                [words.filter(is_word), end_tokens]
            ).dictionary_encode()
            row_indices = np.append(
                pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
                np.arange(end - start),
            )
            yield batch[
                start:end
            ], tokens.dictionary, row_indices, tokens.indices.to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, tokens, row_indices, token_indices in _tokenize_batches(batches):
        train_indices = token_indices[
            docs["is_training"].to_numpy(zero_copy_only=False)[row_indices]
        ]
        counts = {
            "occurrences": np.bincount(token_indices),
            "trained": np.bincount(train_indices, minlength=len(tokens)),
        }
        yield pa.record_batch({"token": tokens, **counts})


def _prior_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece id's probability from the vocabulary's scores, with the end-token probability appended."""
    scores = vocabulary.scores[vocabulary.ordinary_ids]
    weights = np.zeros(len(vocabulary.pieces) + 1)
    ranks = np.searchsorted(np.sort(-scores), -scores, "right")
    weights[vocabulary.ordinary_ids] = (
        1 / ranks if vocabulary.is_bpe else np.exp(scores)
    )
    weights[[vocabulary.unknown_id, -1]] = weights[vocabulary.ordinary_ids].min()
    return weights / weights.sum()


def _edge_weights(vocabulary: Vocabulary, probabilities: np.ndarray) -> np.ndarray:
    weights = np.log(np.maximum(probabilities[:-1], np.finfo(float).tiny))
    weights[vocabulary.unknown_id] -= _LOG_CODE_POINTS
    return weights


def _log_path_sums(
    lattice: Lattice,
    origins: np.ndarray,
    edge_blocks: Iterable[tuple],
    weights: np.ndarray,
) -> np.ndarray:
    """Return, for each node, the log of the total weight of all paths from its word's origin.

    `edge_blocks` must be directed and ordered away from the origins. Edges whose sources have the same depth never
    share a target, so each step is vectorised across all words.
    """
    log_sums = np.full(lattice.nodes, -math.inf)
    log_sums[origins] = 0
    depths = np.abs(
        np.arange(lattice.nodes) - np.repeat(origins, lattice.last - lattice.first + 1)
    )
    depths = depths.astype(np.min_scalar_type(depths.max()))
    for sources, targets, pieces in edge_blocks:
        order = np.argsort(depths[sources], kind="stable")
        sources = sources[order]
        targets = targets[order]
        block_weights = weights[pieces[order]]
        for start, end in iter_key_runs(depths[sources]):
            step_targets = targets[start:end]
            log_sums[step_targets] = np.logaddexp(
                log_sums[step_targets],
                log_sums[sources[start:end]] + block_weights[start:end],
            )
    return log_sums


def _expected_piece_counts(
    counts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece id in the training words with the forward-backward algorithm."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = _edge_weights(get_vocabulary(), probabilities)
        expected = np.zeros(len(weights))
        for batch in batches:
            log_counts = np.log(batch["trained"].to_numpy())
            for words in iter_slices(batch["word"], _WORD_BATCH_BYTES):
                slice_log_counts, log_counts = np.split(log_counts, [len(words)])
                lattice = Lattice(words, get_vocabulary())
                edge_blocks = list(lattice.edges())
                reversed_blocks = (
                    (ends[::-1], starts[::-1], pieces[::-1])
                    for starts, ends, pieces in reversed(edge_blocks)
                )
                forward = _log_path_sums(lattice, lattice.first, edge_blocks, weights)
                backward = _log_path_sums(
                    lattice, lattice.last, reversed_blocks, weights
                )
                backward += np.repeat(
                    slice_log_counts - forward[lattice.last],
                    lattice.last - lattice.first + 1,
                )
                for starts, ends, pieces in edge_blocks:
                    edge_counts = np.exp(
                        forward[starts] + weights[pieces] + backward[ends]
                    )
                    expected += np.bincount(pieces, edge_counts, len(expected))
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "expected": expected[expected > 0]}
        )

    words = counts.where(
        (F.col("trained") > 0) & (F.col("token") != _END_TOKEN)
    ).select(_space_prefixed_token().alias("word"), "trained")
    piece_counts = (
        words.mapInArrow(accumulate_counts, "piece long, expected double")
        .groupBy("piece")
        .sum("expected")
        .toArrow()
    )
    return np.bincount(
        piece_counts[0].to_numpy(), piece_counts[1].to_numpy(), len(probabilities) - 1
    )


def _log10_probabilities(
    get_vocabulary: Callable[[], Vocabulary], models: Mapping[str, np.ndarray]
) -> Column:
    """Return a struct of each token's log10 marginal probability under each of `models`, using one shared lattice."""

    def compute_marginals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_weights = [
            _edge_weights(get_vocabulary(), probabilities)
            for probabilities in models.values()
        ]
        for batch in batches:
            for words in iter_slices(batch, _WORD_BATCH_BYTES):
                lattice = Lattice(words, get_vocabulary())
                edge_blocks = list(lattice.edges())
                forward_sums = (
                    _log_path_sums(lattice, lattice.first, edge_blocks, weights)
                    for weights in model_weights
                )
                yield pa.StructArray.from_arrays(
                    [sums[lattice.last] / math.log(10) for sums in forward_sums],
                    list(models),
                )

    word_scores = F.arrow_udf(
        compute_marginals, ", ".join(f"{name} double" for name in models)
    )(_space_prefixed_token())
    end_scores = F.struct(
        *(
            F.lit(math.log10(probabilities[-1])).alias(name)
            for name, probabilities in models.items()
        )
    )
    return F.when(F.col("token") == _END_TOKEN, end_scores).otherwise(word_scores)


def _word_log10_probability(
    count: Column,
    subword_score: Column,
    num_tokens: int,
    num_distinct: int,
    discount: float,
) -> Column:
    """Return a token's log10 probability, interpolating its discounted whole-word `count` with its `subword_score`.

    Unseen words stay in log space, since the probability of a long word would underflow.
    """
    log_subword_mass = subword_score + math.log10(1 + discount * num_distinct)
    log_mass = F.when(
        count > 0, F.log10(count - discount + F.pow(10.0, log_subword_mass))
    ).otherwise(log_subword_mass)
    return log_mass - math.log10(num_tokens + 1)


def _space_prefixed_token() -> Column:
    return F.concat(F.lit(" "), "token")


def _frequency_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest occurrence count that at most `max_words` words exceed.

    The distinct counts sum to at most the number of tokens, so the collected histogram has at most sqrt(2 * tokens) rows.
    """
    histogram = (
        word_counts.groupBy("occurrences")
        .count()
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    excluded_counts = histogram["occurrences"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    return int(excluded_counts.max(initial=0))


def _sum_terms(
    texts: DataFrame,
    frequent_words: DataFrame,
    word_scores: DataFrame,
    metrics: list[str],
) -> DataFrame:
    """Sum `metrics` per document, using a map-side lookup for `frequent_words` and a shuffle join for the rest."""
    get_lookup = cache_per_worker(
        texts.sparkSession,
        pa.Table.combine_chunks,
        frequent_words.select("token", *metrics).toArrow(),
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "token", "n_tokens", *metrics]
        for docs, tokens, row_indices, token_indices in _tokenize_batches(batches):
            lookup_indices = (
                pc.index_in(tokens, get_lookup()["token"])
                .fill_null(-1)
                .to_numpy()[token_indices]
            )
            is_rare = lookup_indices < 0
            matched_rows, lookup_indices = (
                row_indices[~is_rare],
                lookup_indices[~is_rare],
            )
            sums = (
                np.bincount(
                    matched_rows,
                    get_lookup()[metric].to_numpy()[lookup_indices],
                    len(docs),
                ).astype(float)
                for metric in metrics
            )
            counts = np.bincount(matched_rows, minlength=len(docs))
            yield pa.record_batch(
                [docs["doc_id"], pa.nulls(len(docs), tokens.type), counts, *sums], names
            )

            pair_keys, counts = np.unique(
                row_indices[is_rare] * len(tokens) + token_indices[is_rare],
                return_counts=True,
            )
            rare_columns = docs["doc_id"].take(pair_keys // len(tokens)), tokens.take(
                pair_keys % len(tokens)
            )
            yield pa.record_batch(
                [
                    *rare_columns,
                    counts,
                    *[pa.nulls(len(pair_keys), pa.float64())] * len(metrics),
                ],
                names,
            )

    metric_schema = ", ".join(f"{metric} double" for metric in metrics)
    partial_sums = texts.mapInArrow(
        pre_aggregate, f"doc_id long, token string, n_tokens long, {metric_schema}"
    )
    # A document's frequent words are shuffled as one pre-aggregated row, with a unique join key that matches no word.
    partial_sums = partial_sums.withColumn(
        "token", F.coalesce("token", F.concat(F.lit(" "), "doc_id"))
    )
    joined = partial_sums.join(
        word_scores.select("token", F.struct(*metrics).alias("entry")), "token", "left"
    )
    sums = (
        F.sum(F.coalesce(metric, F.col("n_tokens") * F.col("entry")[metric])).alias(
            metric
        )
        for metric in metrics
    )
    return joined.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), *sums)
