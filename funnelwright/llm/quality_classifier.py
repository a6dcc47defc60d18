"""Classify text quality by comparing compressed sizes under dictionaries trained on good and bad examples."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import (
    deduplicate_by_key,
    cache_per_worker,
    store,
    text_or_empty,
)
from funnelwright.workspace import scratch_scope

# Compress in chunks. Otherwise, back-references to earlier parts of a long text would outweigh the dictionary.
CHUNK_BYTES = 1024

# The dictionary trainer rejects smaller samples, so they are repeated until they reach this size.
_MIN_SAMPLE_BYTES = 16 * CHUNK_BYTES
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 6
_FRAME_BYTES = 9
_NUM_FOLDS = 2


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier with a (bad, good) pair of zstandard dictionaries per fold and logistic calibration weights."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    weights: Sequence[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that a document is good, based only on its full `text`.

        Every row is scored independently, including duplicates and rows with a null id. A null or empty text scores 0.
        Other columns pass through, except that an existing `score` is replaced. Empty input produces empty output.
        """
        get_compressors = cache_per_worker(
            docs.sparkSession, _build_compressors, list(self.dictionaries)
        )
        weights = np.array(self.weights)

        def predict_probability(texts: pa.Array) -> pa.Array:
            features = np.mean(
                [_compression_features(texts, *pair) for pair in get_compressors()],
                axis=0,
            )
            return pa.array(_sigmoid(features @ weights))

        # Mark the UDF as nondeterministic so that filtering on the score doesn't make Spark evaluate it twice.
        score = F.arrow_udf(predict_probability, "double").asNondeterministic()(
            _text_bytes()
        )
        return docs.withColumn(
            "score", F.when(text_or_empty() != "", score).otherwise(0.0)
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 4000,
    dictionary_bytes: int = 110 << 10,
) -> CompressionClassifier:
    """Train a classifier on the documents that `labels (doc_id, label)` marks as good (1) or bad (0).

    At most `examples_per_class` documents per class are sampled by a hash of the id. This is the only size limit:
    examples are never truncated. Each dictionary is trained in a single task, and the texts are never collected.

    The examples are split into two folds, and each fold's features are computed with the other fold's dictionaries.
    A logistic regression is fitted to these out-of-fold features (Platt, 1999): the difference between the two
    compressed sizes per byte of text, and the overall compression ratio. The ratio is included because repetitive text
    compresses equally well under any dictionary.

    Empty texts, null ids, and null or conflicting labels are ignored. With no examples, every non-empty text scores 0.5.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sampled_labels = _sample_examples(docs, labels, examples_per_class)
        examples = (
            docs.select("doc_id", "text")
            .where(F.col("text") != "")
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        examples = deduplicate_by_key(store(examples, "quality-examples")).withColumn(
            "text", _text_bytes()
        )

        def train_group(group: pa.Table) -> pa.Table:
            dictionary = _train_dictionary(
                group.sort_by("doc_id")["text"].to_pylist(), dictionary_bytes
            )
            return group.select(["fold", "label"])[:1].append_column(
                "dictionary", pa.array([dictionary])
            )

        dictionaries_df = examples.groupBy("fold", "label").applyInArrow(
            train_group, "fold int, label int, dictionary binary"
        )
        by_fold_and_label = {
            (fold, label): bytes(dictionary)
            for fold, label, dictionary in dictionaries_df.collect()
        }
        dictionaries = [
            (
                by_fold_and_label.get((fold, 0), b""),
                by_fold_and_label.get((fold, 1), b""),
            )
            for fold in range(_NUM_FOLDS)
        ]

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressors = _build_compressors(dictionaries)
            for batch in batches:
                for fold, pair in enumerate(compressors):
                    held_out = batch.filter(batch["fold"].to_numpy() != fold)
                    features = pa.array(
                        _compression_features(held_out["text"], *pair).tolist(),
                        pa.list_(pa.float64()),
                    )
                    yield pa.record_batch(
                        {"label": held_out["label"], "evidence": features}
                    )

        feature_rows = sorted(
            examples.mapInArrow(
                extract_features, "label int, evidence array<double>"
            ).collect()
        )
    features = np.array([row.evidence for row in feature_rows]).reshape(-1, 3)
    return CompressionClassifier(
        dictionaries,
        _calibrate(features, np.array([row.label for row in feature_rows])),
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_dfs = (matched_labels.where(F.col("label") == label) for label in (0, 1))
    bad, good = (
        df.orderBy(F.xxhash64("doc_id")).limit(examples_per_class) for df in class_dfs
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(_NUM_FOLDS))
    return bad.union(good).select(
        "doc_id", F.col("label").cast("int"), fold.alias("fold")
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    repeats = math.ceil(_MIN_SAMPLE_BYTES / sum(map(len, texts)))
    sample = [chunk for text in texts for chunk in _split_into_chunks(text)] * repeats
    size = min(max_bytes, sum(map(len, sample)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    return zstandard.train_dictionary(
        size, sample, k=256, d=8, split_point=1.0
    ).as_bytes()


def _build_compressors(
    dictionaries: Sequence[tuple[bytes, bytes]],
) -> list[list[zstandard.ZstdCompressor]]:
    def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            level=3, dict_data=dict_data, write_dict_id=False, write_content_size=False
        )

    return [
        [build_compressor(dictionary) for dictionary in pair] for pair in dictionaries
    ]


def _compression_features(
    texts: pa.Array,
    bad_compressor: zstandard.ZstdCompressor,
    good_compressor: zstandard.ZstdCompressor,
) -> np.ndarray:
    """Return each text's features: intercept, normalised difference in compressed size, and mean compression ratio."""
    features = np.ones((len(texts), 3))
    for row, text in zip(features, map(pa.BinaryScalar.as_py, texts)):
        chunks = _split_into_chunks(text)
        bad_size, good_size = (
            sum(len(compressor.compress(chunk)) - _FRAME_BYTES for chunk in chunks)
            for compressor in (bad_compressor, good_compressor)
        )
        raw_size = max(len(text), 1)
        row[1:] = (bad_size - good_size) / raw_size, (bad_size + good_size) / (
            2 * raw_size
        )
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with damped Newton steps. Label smoothing keeps the weights finite on separable data."""
    num_good = (labels == 1).sum()
    num_bad = (labels == 0).sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = np.zeros(features.shape[1])
    ridge = 1e-6 * np.eye(features.shape[1])
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (predicted - targets) + ridge @ weights
        )
    return weights.tolist()
