"""Queries that run each corpus operator on its full table with production settings, given a session and data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.llm.chat import turns_to_events, format_chats
from funnelwright.llm.infilling import fill_in_middle
from funnelwright.llm.line_dedup import remove_repeated_lines
from funnelwright.llm.lm_scoring import score_documents
from funnelwright.llm.packing import pack, tokenize_pieces
from funnelwright.llm.piece_codec import encode_and_verify
from funnelwright.llm.quality_classifier import CompressionClassifier, fit_classifier
from funnelwright.llm.quality_rules import evaluate_quality
from funnelwright.llm.secret_scan import BASE_RULES, scan_secrets
from funnelwright.llm.simhash import group_near_duplicates
from funnelwright.llm.spelling import group_spellings, extract_letter_runs
from funnelwright.llm.suffix_dedup import remove_repeated_passages
from funnelwright.llm.top_k import quantize, top_k_inner_products
from funnelwright.operators.reshape import alias_columns

QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 4096

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Train a classifier on `labels.quality`, holding out a quarter of the ids for evaluation."""
    return fit_classifier(
        docs,
        labels.where(_assign_fold(4) != 2).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [rule.kind for rule in BASE_RULES]
    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    spans = alias_columns(
        base_sha256=F.sha2(format_spans(filter_by_kind(*kinds)), 256),
        spans=format_spans(F.col("secrets")),
    )
    return scan_secrets(_read_texts(spark, data_dir)).select("doc_id", *counts, *spans)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted class, and whether it was held out."""
    docs = _read_texts(spark, data_dir)
    scored = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=_assign_fold(4) == 2, score="score", predicted=predicted
        ),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a digest of the rest."""
    summary = alias_columns(
        n_removed=F.col("n_bytes") - F.length("kept"),
        n_spans=F.size("removed").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id", "n_bytes", *summary
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_and_verify(
        _read_texts(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, outlier distance within its language and source, and `kept` flag."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences; return each piece's position and a checksum of its ids."""
    pieces = tokenize_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the five other embeddings with the highest quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, plus removal counts."""
    summary = alias_columns(
        n_removed_chunks=F.size("removed_chunks").cast("long"),
        n_removed_lines=F.aggregate(
            "removed_chunks",
            F.lit(0).cast("long"),
            lambda acc, chunk: acc + chunk.n_lines,
        ),
    )
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "text", *summary
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return grouped.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a subword model and a word model trained on 90% of the corpus."""
    held_out = _assign_fold(10) == 0
    scores = score_documents(
        _read_texts(spark, data_dir),
        ~held_out,
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to the more frequent spelling it is a variant of, if any."""
    return group_spellings(extract_letter_runs(_read_texts(spark, data_dir)))


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and of the restored text."""
    return fill_in_middle(_read_texts(spark, data_dir), with_output=False)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_chats(turns_to_events(read_table(spark, data_dir, "conversations")))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
