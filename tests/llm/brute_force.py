"""Brute-force reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import xxhash
import zstandard

from tests.llm.corpora import lower_ascii, split_words


def secrets(text: str | None, rules) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def remove_duplicate_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each document."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + window_size] = b"x" * window_size
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def word_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and labels[left] != labels[right]:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def top_k(
    vectors: dict[int, list[int]], query_ids, k: int
) -> list[tuple[int, int, int, int]]:
    hits = []
    for query_id in query_ids:
        scores = {
            vector_id: sum(map(int.__mul__, vectors[query_id], vectors[vector_id]))
            for vector_id in vectors
            if vector_id != query_id
        }
        top_ids = sorted(scores, key=lambda vector_id: (-scores[vector_id], vector_id))[
            :k
        ]
        hits += [
            (query_id, rank, vector_id, scores[vector_id])
            for rank, vector_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def unigram_scores(
    texts: dict[int, str | None], training_ids: set[int]
) -> dict[int, tuple[int, int, int, float]]:
    """Return each document's token count, in-vocabulary count, training token total and smoothed log10 probability."""
    tokens = {
        doc_id: [*split_words(lower_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in training_ids for token in tokens[doc_id])
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


def sequence_lengths(packed_chunks) -> list[int]:
    """Return the length of each packed sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda row: row.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    first_mismatch = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and longer[first_mismatch + 1 :]
        == shorter[first_mismatch + (len(shorter) == len(longer)) :]
    )


def spelling_groups(
    occurrences, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return `(word, canonical form, root, count, neighbor count, canonical form's count)` for each word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    # A single edit leaves the prefix or the suffix unchanged, so only compare words that share one.
    buckets = defaultdict(list)
    neighbors = defaultdict(set)
    affix_length = min_length // 2
    for word in counts:
        buckets["begins", word[:affix_length]].append(word)
        buckets["ends", word[len(word) - affix_length :]].append(word)
    for left, right in (
        pair for words in buckets.values() for pair in combinations(words, 2)
    ):
        if abs(len(left) - len(right)) <= 1 and is_one_edit_apart(left, right):
            neighbors[left].add(right)
            neighbors[right].add(left)
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
    }
    canonical_forms = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def alphabetic_tokens(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", lower_ascii(text))


def apply_infilling(doc_id: int | None, text: str | None, seed: int = 1) -> tuple:
    """Apply fill-in-the-middle and return `(code point count, format, prefix length, middle length, output text)`."""
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    first_split, second_split, apply_draw, format_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or apply_draw % 100 >= 90:
        return len(text), "plain", None, None, text
    start, end = sorted((first_split % (len(text) + 1), second_split % (len(text) + 1)))
    prefix = text[:start]
    middle = text[start:end]
    suffix = text[end:]
    if format_draw % 100 < 20:
        return (
            len(text),
            "spm",
            start,
            end - start,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return len(text), "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def chat_digests(turns) -> list[tuple]:
    """Summarize `(conv_id, turn, role, text)` rows as turn count and digest, and assistant text length and digest."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        results.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return results


def remove_duplicate_lines(
    texts: dict[int, str | None], min_lines: int, max_lines: int | None = None
) -> dict:
    """Remove duplicate runs of `min_lines` to `max_lines` lines, checking each against all runs that end before it."""
    first_ends, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_runs = (text or "").split("\n"), []
        for start in range(len(lines)):
            for end in range(
                start + min_lines,
                min(len(lines), start + (max_lines or len(lines))) + 1,
            ):
                if first_ends.setdefault(
                    "\n".join(lines[start:end]), (doc_id, end)
                ) <= (doc_id, start):
                    if not duplicate_runs or start not in duplicate_runs[-1]:
                        duplicate_runs.append(set())
                    duplicate_runs[-1].update(range(start, end))
        removed_indices = {
            i
            for run in duplicate_runs
            if any(split_words(lines[i]) for i in run)
            for i in run
        }
        deduplicated[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduplicated


def compression_scores(texts, dictionaries, weights) -> list[float]:
    """Return a logistic score of each text's compression ratios, using 1 KiB chunks less 9 bytes of frame overhead."""
    options = {"level": 3, "write_dict_id": False, "write_content_size": False}
    ratios = np.zeros((len(texts), 2))
    for pair in dictionaries:
        for label, dictionary in enumerate(pair):
            compress = zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionary), **options
            ).compress
            for row, data in zip(ratios, map(str.encode, texts)):
                size = sum(
                    len(compress(data[start : start + 1024])) - 9
                    for start in range(0, len(data), 1024)
                )
                row[label] += size / len(data) / len(dictionaries)
    return [
        1 / (1 + math.exp(-np.dot(weights, [1, bad - good, (bad + good) / 2])))
        for bad, good in ratios
    ]


def lattice_scores(
    texts, probabilities: dict[str, float], min_prob: float
) -> list[float]:
    """Return each text's log10 probability by the forward algorithm. The unknown and EOS pieces use `min_prob`."""

    @cache
    def score_word(word: str) -> float:
        forward = [0.0]
        for end in range(1, len(word) + 1):
            piece_probs = {
                start: probabilities.get(word[start:end]) for start in range(end)
            }
            piece_probs[end - 1] = piece_probs[end - 1] or min_prob / 0x110000
            path_scores = [
                forward[start] + math.log(prob)
                for start, prob in piece_probs.items()
                if prob
            ]
            forward.append(
                max(path_scores)
                + math.log(
                    sum(math.exp(score - max(path_scores)) for score in path_scores)
                )
            )
        return forward[-1] / math.log(10)

    return [
        math.log10(min_prob)
        + sum(score_word(f" {word}") for word in split_words(lower_ascii(text)))
        for text in texts
    ]


def fit_subword_model(training_texts, prior: dict[str, float], min_prob: float):
    """Run one EM iteration and return a function that gives the log10 probability of a word, or of EOS for None."""
    unk, eos = 0, None
    prior = prior | {unk: min_prob, eos: min_prob}

    def forward_backward(word: str, weights: dict) -> tuple[list, list, list]:
        text, edges = f" {word}", []
        for start, stop in combinations(range(len(text) + 1), 2):
            if text[start:stop] in weights:
                edges.append(
                    (start, stop, text[start:stop], Decimal(weights[text[start:stop]]))
                )
            elif stop == start + 1:
                edges.append((start, stop, unk, Decimal(weights[unk]) / 0x110000))
        forward = [1] + [0] * len(text)
        backward = [0] * len(text) + [1]
        for start, stop, _, weight in edges:
            forward[stop] += forward[start] * weight
        for start, stop, _, weight in reversed(edges):
            backward[start] += weight * backward[stop]
        return edges, forward, backward

    expected_counts = Counter(
        {piece: 10_000 * probability for piece, probability in prior.items()}
    )
    expected_counts[eos] += len(training_texts)
    for word, count in Counter(
        word for text in training_texts for word in split_words(lower_ascii(text))
    ).items():
        edges, forward, backward = forward_backward(word, prior)
        for start, stop, piece, weight in edges:
            expected_counts[piece] += count * float(
                forward[start] * weight * backward[stop] / forward[-1]
            )
    total = expected_counts.total()
    fitted_probs = {piece: count / total for piece, count in expected_counts.items()}
    return cache(
        lambda word: (
            float(forward_backward(word, fitted_probs)[1][-1].log10())
            if word
            else math.log10(fitted_probs[eos])
        )
    )


def word_backoff_scores(texts, training_texts, subword_log_prob) -> list[float]:
    """Return each text's log10 probability under a word unigram model with a 0.75 discount and subword backoff."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    backoff_mass = Decimal(1 + 0.75 * len(counts))
    total = counts.total() + 1

    @cache
    def score_token(token: str | None) -> float:
        return float(
            (
                (
                    Decimal(max(counts[token] - 0.75, 0))
                    + backoff_mass * 10 ** Decimal(subword_log_prob(token))
                )
                / total
            ).log10()
        )

    return [
        sum(map(score_token, [*split_words(lower_ascii(text)), None])) for text in texts
    ]


def text_features(text: str) -> tuple[float, ...]:
    """Return six transformed text statistics, followed by their sampling variances."""
    words = split_words(text)
    categories = [unicodedata.category(char) for char in text]
    num_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if split_words(line)]
    proportions = [
        (sum(len(word) <= 3 for word in words), len(words) + 5),
        (sum(left == right for left, right in pairwise(words)), len(words) + 5),
        (categories.count("Lu"), num_chars + 5),
        (sum(category[0] in "PS" for category in categories), num_chars + 5),
        (len(lines) - len(set(lines)), len(lines) + 5),
    ]
    features = math.log(num_chars / len(words)), *(
        math.asin(math.sqrt(count / total)) for count, total in proportions
    )
    return *features, 1 / num_chars, *(1 / (4 * total) for _, total in proportions)


def squared_mahalanobis_distances(
    vectors: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.einsum(
        "...j,jk,...k->...",
        vectors - center,
        np.linalg.inv(covariance),
        vectors - center,
    )


def mcd(
    vectors: np.ndarray, noise: np.ndarray, consistency_factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularized minimum covariance determinant center and covariance, using 75% support and 30 C-steps."""
    (num_rows, num_features), estimates = vectors.shape, []

    def regularize(raw_cov: np.ndarray) -> np.ndarray:
        return raw_cov + np.diag(
            np.maximum(noise - np.diag(raw_cov), 0) + noise * num_features / num_rows
        )

    q1, median, q3 = np.quantile(
        vectors, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    deviations = vectors - vectors.mean(axis=0)
    weights = np.clip(0.75 * num_rows - np.arange(num_rows), 0, 1) / (0.75 * num_rows)
    initial_estimates = (vectors.mean(axis=0), deviations.T @ deviations / num_rows), (
        median,
        np.diag(((q3 - q1) / 1.349) ** 2),
    )
    for center, raw_cov in initial_estimates:
        for _ in range(30):
            sorted_vectors = vectors[
                np.argsort(
                    squared_mahalanobis_distances(vectors, center, regularize(raw_cov))
                )
            ]
            center = weights @ sorted_vectors
            raw_cov = (
                consistency_factor
                * ((sorted_vectors - center).T * weights)
                @ (sorted_vectors - center)
            )
        estimates.append((center, regularize(raw_cov)))
    return min(estimates, key=lambda estimate: np.linalg.det(estimate[1]))


def outlier_distances(rows, prior_rows: int = 100) -> list[float]:
    """Return each `(text, lang, source)` row's Mahalanobis distance.

    The estimate for each source is shrunk toward its language's, which is in turn shrunk toward the corpus estimate.
    """
    feature_rows = [(text_features(text), cohort) for text, *cohort in rows]

    @cache
    def fit_cohort(*cohort) -> tuple[np.ndarray, ...]:
        members = {
            (features, *labels)
            for features, labels in feature_rows
            if tuple(labels[: len(cohort)]) == cohort
        }
        vectors, variances = np.hsplit(
            np.array([features for features, *_ in members]), 2
        )
        noise = np.exp(np.log(variances).mean(axis=0))
        # Consistency factor: the central 75% of a six-dimensional normal sample has 1 / 1.361 of its variance.
        local_fit = *mcd(vectors, noise, 1.361), noise
        parent_fit = fit_cohort(*cohort[:-1]) if cohort else local_fit
        weight = len(members) / (len(members) + prior_rows)
        center, covariance, noise = (
            weight * local + (1 - weight) * parent
            for local, parent in zip(local_fit, parent_fit)
        )
        return (
            center,
            covariance
            + weight
            * (1 - weight)
            * np.outer(local_fit[0] - parent_fit[0], local_fit[0] - parent_fit[0]),
            noise,
        )

    distances = []
    for features, cohort in feature_rows:
        center, covariance, noise = fit_cohort(*cohort)
        inflation_factor = max(1, np.mean(np.array(features[6:]) / noise))
        distances.append(
            math.sqrt(
                squared_mahalanobis_distances(
                    np.array(features[:6]), center, inflation_factor * covariance
                )
            )
        )
    return distances
