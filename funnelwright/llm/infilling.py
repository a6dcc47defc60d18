"""The fill-in-the-middle (FIM) transformation, which trains a model to infill text (Bavarian et al., 2022).

A text is split into prefix, middle and suffix, and the middle is moved to the end. The parts are shuffled as small
pieces keyed by document and output position, then ordered by a secondary sort: `repartition` plus
`sortWithinPartitions`, the DataFrame equivalent of `repartitionAndSortWithinPartitions`. The pieces are hashed
incrementally. In the same pass the markers are parsed from the output, and a second sort restores the original order to
verify that no data was lost.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.batches import map_partition_rows
from funnelwright.llm.corpus import text_or_empty
from funnelwright.operators.reshape import alias_columns

PLAIN, PSM, SPM = "plain", "psm", "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)

# The order of the parts in each output format.
_LAYOUTS = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}

_METADATA_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long"
)
_SUMMARY_SCHEMA = f"{_METADATA_SCHEMA}, output string, output_sha256 string"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the texts are transformed, and `spm_percent` of those use the suffix-first format.

    `markers` are the sentinels that precede the prefix, middle and suffix. Use a different `seed` for each epoch to
    get different split points.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if len(set(self.markers)) != 3 or not all(
            re.fullmatch("<[^<>]+>", marker) for marker in self.markers
        ):
            raise ValueError(
                "Give three different markers of the form <name>, so that none can arise at a cut."
            )


def choose_split_points(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Choose each row's format and split points, returning `(doc_id, n, form, prefix_chars, middle_chars, text)`.

    `n` is the length of `text` in code points. All choices are derived from the SHA-256 of `<seed>:<doc_id>`. Texts
    that are not sampled, are empty, or already contain a marker get the plain format and null split points.
    """
    text = text_or_empty()
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    n = F.length(text).cast("long")
    start, end = (
        func(split_hash_a % (n + 1), split_hash_b % (n + 1))
        for func in (F.least, F.greatest)
    )
    is_plain = F.greatest(
        n == 0, sample_hash % 100 >= config.percent, *map(text.contains, config.markers)
    )
    form = (
        F.when(is_plain, PLAIN)
        .when(form_hash % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    splits_df = docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(n=n, form=form, start=start, end=end, text=text),
    )
    start, end = (
        F.when(F.col("form") != PLAIN, F.col(name)) for name in ("start", "end")
    )
    return splits_df.select(
        "doc_id",
        "n",
        "form",
        *alias_columns(prefix_chars=start, middle_chars=end - start),
        "text",
    )


def build_output_pieces(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    piece_chars: int = 1 << 13,
) -> DataFrame:
    """Split each row's output into pieces `(document, position, piece, facts)`, sorted within a single partition.

    `document` is a unique id for each row of `docs`, `position` is the piece's code point offset in the output, and
    `facts` holds the row's metadata from `choose_split_points`. A piece has at most `piece_chars` code points, and a
    marker always starts a new piece.
    """
    if piece_chars < max(map(len, config.markers)):
        raise ValueError("A piece must have room for a marker.")
    text = F.col("text")
    start = F.col("prefix_chars").cast("int")
    end = start + F.col("middle_chars").cast("int")
    parts = (
        F.left(text, start),
        F.substr(text, start + 1, end - start),
        F.substr(text, end + 1),
    )
    sizes = start, end - start, F.col("n") - end

    def build_segments(layout: tuple[int, ...]) -> Column:
        segments, offset = [], F.lit(0).cast("long")
        for part in layout:
            marker = config.markers[part]
            segments.append(
                F.struct(
                    *alias_columns(
                        offset=offset, stretch=F.concat(F.lit(marker), parts[part])
                    )
                )
            )
            offset += len(marker) + sizes[part]
        return F.array(*segments)

    plain_segments = F.array(
        F.struct(*alias_columns(offset=F.lit(0).cast("long"), stretch=text))
    )
    output_segments = F.coalesce(
        *(
            F.when(F.col("form") == form, build_segments(layout))
            for form, layout in _LAYOUTS.items()
        ),
        plain_segments,
    )
    split_segment = F.regexp_extract_all(
        "stretch", F.lit(f"(?s).{{1,{piece_chars}}}"), 0
    )
    pieces = F.when(F.octet_length("stretch") > piece_chars, split_segment).otherwise(
        F.array("stretch")
    )
    # Rows with the same doc_id are distinguished by a surrogate key and salted with their source partition id.
    keys = alias_columns(
        document=F.monotonically_increasing_id(), source=F.spark_partition_id()
    )
    return (
        choose_split_points(docs, config)
        .select(
            *keys,
            F.struct("*").dropFields("text").alias("facts"),
            output_segments.alias("stretches"),
        )
        .select("document", "source", "facts", F.inline("stretches"))
        .select(
            "document",
            "source",
            "facts",
            "offset",
            F.posexplode(pieces).alias("number", "piece"),
        )
        .withColumn("position", F.col("offset") + F.col("number") * piece_chars)
        .repartition("facts.doc_id", "source")
        .sortWithinPartitions("document", "position")
        .select("document", "position", "piece", "facts")
    )


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    piece_chars: int = 1 << 13,
    with_output: bool = True,
) -> DataFrame:
    """Apply the fill-in-the-middle transformation to each row.

    Returns the columns of `choose_split_points` except `text`, plus the transformed `output` and two SHA-256 digests.
    The output is `<P>prefix<S>suffix<M>middle` for psm, `<S>suffix<P>prefix<M>middle` for spm, and the original text
    for plain. `output_sha256` is the digest of the output, and `restored_sha256` is the digest of the text
    reconstructed from only the output and its format. If `with_output` is false, `output` is omitted and no task holds
    more than one piece of it at a time.

    Every row is returned regardless of text length, and duplicate rows get identical results. A null text or id is
    treated as an empty string. Other columns are ignored, and empty input produces empty output.
    """
    document_key = itemgetter(0)

    def assemble_output(pieces: Iterable[tuple]) -> Iterator[tuple]:
        for document, group in groupby(pieces, document_key):
            digest = hashlib.sha256()
            output_pieces = []
            part = _PREFIX
            for _, position, piece, metadata in group:
                digest.update(piece.encode())
                if with_output:
                    output_pieces.append(piece)
                if metadata["form"] != PLAIN and piece.startswith(config.markers):
                    name, closing, piece = piece.partition(">")
                    part = config.markers.index(name + closing)
                yield document, part, position, piece, None
            yield document, None, None, None, {
                **metadata,
                "output": "".join(output_pieces),
                "output_sha256": digest.hexdigest(),
            }

    def hash_restored_text(pieces: Iterable[tuple]) -> Iterator[tuple]:
        for _, group in groupby(pieces, document_key):
            digest, (*_, summary) = hashlib.sha256(), next(group)
            for _, piece, _ in group:
                digest.update(piece.encode())
            yield *summary.values(), digest.hexdigest()

    parsed_schema = f"document long, part int, position long, piece string, summary struct<{_SUMMARY_SCHEMA}>"
    parsed_df = map_partition_rows(
        build_output_pieces(docs, config, piece_chars), assemble_output, parsed_schema
    )
    # A document's summary row has a null part, so it sorts before its pieces.
    sorted_df = parsed_df.sortWithinPartitions("document", "part", "position").select(
        "document", "piece", "summary"
    )
    result_df = map_partition_rows(
        sorted_df, hash_restored_text, f"{_SUMMARY_SCHEMA}, restored_sha256 string"
    )
    return result_df if with_output else result_df.drop("output")
