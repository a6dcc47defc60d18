"""Graph operators for fuzzy string matching and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import get_num_salt_buckets
from funnelwright.workspace import materialize, scratch_scope

_ORDERED_ITERATIONS = 3


def build_one_edit_edges(df: DataFrame, text_col: str, node_col: str) -> DataFrame:
    """Build edges `(node, other)` between distinct strings that differ by one inserted, deleted or replaced code point.

    `node_col` identifies each string in the edges. Edges point to the lowest node IDs, so make likely hubs sort first.

    Two such strings are equal once a wildcard is placed at the edit position, either replacing a code point or inserted
    between two. All strings that share a wildcard variant are within one edit of each other, so linking each to the
    lowest node gives the same components as linking all pairs. A variant is shared by at most one string per code
    point, which bounds the size of its window partition.
    """
    variants = _hash_wildcard_variants(
        df.select(alias_columns(node=node_col, text=text_col))
    )
    edges = variants.select(
        "node", F.min("node").over(Window.partitionBy("rest", "place")).alias("other")
    )
    return edges.where(F.col("node") != F.col("other"))


def _hash_wildcard_variants(df: DataFrame) -> DataFrame:
    """Return each wildcard variant of a node's `text` as its position (`place`) and a 128-bit digest (`rest`).

    The digest covers the remaining text, and is the XOR of one hash per code point and position (Zobrist, 1970).
    Cumulative XORs therefore give all digests in one pass, whereas hashing each variant would take quadratic time.
    """
    char_index, char = F.col("place"), F.col("letter")
    window = Window.partitionBy("node").orderBy(char_index)
    prefix_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_char(seed: int, position: Column) -> Column:
        return F.when(char != "", F.xxhash64(F.lit(seed), position, char)).otherwise(0)

    full_hashes, deletion_hashes = [], []
    for seed in range(2):
        char_hash = hash_char(seed, char_index)
        shifted_hash = hash_char(seed, char_index - 1)
        prefix = F.bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash)
        suffix = (
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(prefix_window))
        )
        full_hashes.append(F.bit_xor(char_hash).over(full_window))
        deletion_hashes.append(prefix.bitwiseXOR(suffix))
    # Append an empty string as a sentinel for a wildcard at the end of the text.
    chars = F.posexplode(F.array_append(F.split("text", ""), "")).alias(
        "place", "letter"
    )
    return (
        df.repartition(get_num_salt_buckets(df), "node")
        .select("node", chars)
        .withColumn(
            "digests", F.array(F.array(*full_hashes), F.array(*deletion_hashes))
        )
        .select("node", char_index, F.explode("digests").alias("rest"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the undirected edges `(node, other)` with the ID of its connected `component`.

    Each iteration merges every node into the lowest-ranked member of its neighbourhood. The first iterations rank by
    node ID, which collapses hubs that sort first. Later ones rank by a new hash each time, which shrinks any graph by a
    constant fraction, so even long chains converge quickly (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    mappings = []
    with scratch_scope(edges.sparkSession) as materialize_result:
        edges = materialize(edges, "links")
        while not mappings or not edges.isEmpty():
            representatives = materialize(
                _choose_representatives(edges, len(mappings)), "leaders"
            )
            mappings.append(representatives)
            edges = materialize(_contract_edges(edges, representatives), "links")
        # Spark knows the size of a materialized join side, so it can broadcast it if small or split skewed partitions.
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _compose_component_mappings(
                materialize(components, "later-merges"), mapping
            )
        return materialize_result(components, "components")


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = (
            F.lit(0)
            if iteration < _ORDERED_ITERATIONS
            else F.xxhash64(node_col, F.lit(iteration))
        )
        return F.struct(*alias_columns(rank=rank, node=node_col))

    min_endpoint = F.least(sort_key("node"), sort_key("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("node", "near"), "node").join(
        mapping.toDF("other", "far"), "other"
    )
    cross_edges = relabelled.where(F.col("near") != F.col("far"))
    return cross_edges.select(
        alias_columns(node=F.least("near", "far"), other=F.greatest("near", "far"))
    ).distinct()


def _compose_component_mappings(
    later_mapping: DataFrame, earlier_mapping: DataFrame
) -> DataFrame:
    joined = earlier_mapping.join(
        later_mapping.toDF("component", "final"), "component", "left"
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))
