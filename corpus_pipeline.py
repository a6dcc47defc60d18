"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the columns of `docs`, with `n_chars`, if present, recomputed for modified texts.

Every stage processes each text without truncation and returns an empty table for empty input. Extra columns never
affect a stage, regardless of their names: they pass through unchanged until the last stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.llm import queries
from funnelwright.llm.corpus import store
from funnelwright.llm.line_dedup import remove_repeated_lines
from funnelwright.llm.packing import pack, tokenize_pieces
from funnelwright.llm.secret_scan import redacted, scan_secrets
from funnelwright.llm.simhash import drop_near_duplicates
from funnelwright.workspace import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the compression classifier, including null and empty texts.

    Each row is scored on its full text only, so duplicate rows get the same result and no id is required.
    """
    model = queries.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return (
        model.score(_pack_extra_columns(docs))
        .where(F.col("score") >= queries.QUALITY_THRESHOLD)
        .transform(_unpack_extra_columns, docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and drop documents emptied as a result. Null and empty input texts are kept.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    deduped = remove_repeated_lines(_pack_extra_columns(docs)).withColumn(
        "changed", F.size("removed_chunks") > 0
    )
    return deduped.where(~F.col("changed") | (F.col("text") != "")).transform(
        _unpack_extra_columns, docs
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null texts and texts with no words form one cluster.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and texts without secrets are unchanged."""
    updates = {
        "text": redacted(F.col("text"), F.col("secrets")),
        "changed": F.size("secrets") > 0,
    }
    return (
        scan_secrets(_pack_extra_columns(docs))
        .withColumns(updates)
        .transform(_unpack_extra_columns, docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text piece with its token ids and position in a sequence. Null text is treated as empty."""
    pieces = tokenize_pieces(
        docs,
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.SEQUENCE_TOKENS,
    )
    packed = pack(pieces, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to shared storage and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (last_name, last_stage) = STAGES
    with scratch_scope(spark) as keep_result:
        for name, stage in preprocessing_stages:
            with scratch_scope(spark) as keep_stage_output:
                docs = store(stage(spark, docs, sf_dir), name, keep_stage_output)
        return store(last_stage(spark, docs, sf_dir), last_name, keep_result)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting non-text columns in a `rest` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse `_pack_extra_columns`, recomputing `n_chars` for rows flagged by an optional `changed` column."""
    columns = {
        name: F.col("text") if name == "text" else F.col("rest")[name]
        for name in docs.columns
    }
    if "n_chars" in columns and "changed" in rows.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed"), text_length).otherwise(
            columns["n_chars"]
        )
    return rows.select([column.alias(name) for name, column in columns.items()])
