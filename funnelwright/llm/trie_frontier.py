"""Find word pairs at edit distance 1 with a breadth-first trie traversal over all words at once.

The trie is a table of edges, and the traversal is a table of states `(word, position, node, edits)`: the first
`position` code points of `word` reach `node` using `edits` edits. Each join advances every state by one level. A node
is identified by its prefix string.

Four optimizations limit the frontier size and the number of levels:

- Path compression: an edge spans all code points up to the next branching node, so a long word needs no more levels
  than a short one. Two words first differ at a branching node, so edits only have to be tried there.
- Forward-backward search: each word also traverses a trie of reversed words, and each traversal may only edit in its
  second half (Mihov and Schulz, 2004). This avoids branching near the root, where every letter has an edge.
- Length partitioning: words of very different lengths can't be neighbours, so there is a separate trie for each
  first-half length. Its words consume their first half in a single step.
- Bloom filter pruning: each edge stores a 64-bit Bloom filter of the suffixes below it. A state that has used its edit
  follows an edge only if the filter may contain its remaining suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import broadcast_if_small, store
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.workspace import scratch_scope

_VALUES_PER_EDGE = 6


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the unique pairs `(word, neighbour)` at edit distance 1 among the distinct, non-null values of `word`.

    An edit inserts, deletes or substitutes one code point. `word` is the longer of the two, or the lexicographically
    greater if their lengths are equal.
    """
    with scratch_scope(words.sparkSession) as persist_result:
        levels = [store(build_initial_frontier(words), "trie-states")]
        while not (frontier := levels[-1].where(~F.col("is_terminal"))).isEmpty():
            # Count the node and label strings towards the broadcast threshold.
            edge_size = _VALUES_PER_EDGE + F.octet_length(F.concat("node", "label"))
            edges = broadcast_if_small(
                store(get_outgoing_edges(frontier), "trie-edges"), edge_size
            )
            levels.append(store(advance(frontier, edges), "trie-states"))
        matches = union_by_name(levels).where("is_terminal")
        return persist_result(
            matches.select(
                alias_columns(
                    word=_reverse_if_backward("word"),
                    neighbour=_reverse_if_backward("node"),
                )
            ).distinct(),
            "near-words",
        )


def build_initial_frontier(words: DataFrame) -> DataFrame:
    """Start each word halfway into its forward and backward `trie`, and into those for words one code point longer."""
    trie_ids = F.array(
        *(
            _trie_id(F.length("word") + extra, is_backward)
            for extra in (0, 1)
            for is_backward in (0, 1)
        )
    )
    prefix_length = F.shiftright("trie", 1)
    state_columns = alias_columns(
        position=prefix_length,
        node=F.left("word", prefix_length),
        edits=F.lit(0),
        is_terminal=F.lit(False),
    )
    words_by_trie = words.select(
        F.explode(F.array_distinct(trie_ids)).alias("trie"), "word"
    )
    return words_by_trie.withColumn("word", _reverse_if_backward("word")).select(
        "*", *state_columns
    )


def get_outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Return the outgoing edges `(trie, node, letter, label, endings, is_leaf)` of the nodes in `frontier`.

    The zero-edit states at a node are the words in its subtree, so an edge's `label` is the longest common prefix of
    the minimum and maximum remaining suffixes that start with its `letter`. `endings` is a Bloom filter of what follows
    that letter in each word. A word that ends at the node gets a leaf edge with an empty label.
    """
    min_suffix = F.col("least")
    max_suffix = F.col("greatest")
    bloom_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _suffix_hash_bit(_remaining_suffix(1))
    )
    grouped = frontier.where(F.col("edits") == 0).groupBy(
        "node", "trie", _first(_remaining_suffix()).alias("letter")
    )
    edges = grouped.agg(
        *alias_columns(
            least=F.min(_remaining_suffix()),
            greatest=F.max(_remaining_suffix()),
            endings=F.bit_or(bloom_mask),
        )
    )
    char_matches = F.zip_with(
        F.split(min_suffix, ""), F.split(max_suffix, ""), lambda x, y: x.eqNullSafe(y)
    )
    common_prefix = F.left(
        min_suffix, F.array_position(char_matches, False).cast("int") - 1
    )
    label = F.when(min_suffix == max_suffix, min_suffix).otherwise(common_prefix)
    return edges.select(
        "trie",
        "node",
        "letter",
        *alias_columns(
            label=label, endings="endings", is_leaf=min_suffix == max_suffix
        ),
    )


def advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the frontier by one trie level. Each state joins with at most one edge per letter of the alphabet.

    Edit distance is symmetric, so only deletions and substitutions with a smaller letter are tried. A state that
    reaches its own word's leaf is dropped, so every terminal state has exactly one edit.
    """
    remaining = _remaining_suffix()
    label = F.col("label")
    letter = F.col("letter")
    position = F.col("position")
    is_primary_trie = F.col("trie") == _trie_id(F.length("word"), F.col("trie") % 2)
    lookahead_columns = {
        "due": _first(remaining),
        "due_next": _first(_remaining_suffix(1)),
        "ending": _suffix_hash_bit(_remaining_suffix(1)),
        "may_edit": (F.col("edits") == 0) & is_primary_trie & (remaining != ""),
    }
    matches_current = letter == F.col("due")
    matches_next = letter == F.col("due_next")
    is_bloom_hit = F.bit_get("endings", "ending") == 1
    is_candidate = F.when(F.col("may_edit"), is_bloom_hit | matches_next).otherwise(
        is_bloom_hit & matches_current
    )
    candidates = (
        frontier.withColumns(lookahead_columns)
        .join(edges, ["node", "trie"])
        .where(is_candidate)
    )

    def matches_label(text: Column, edge_label: Column) -> Column:
        return F.when(F.col("is_leaf"), text == edge_label).otherwise(
            text.startswith(edge_label)
        )

    is_match = matches_current & F.when(
        F.col("edits") == 0, ~F.col("is_leaf")
    ).otherwise(matches_label(remaining, label))
    is_smaller_letter = (letter != "") & (letter < F.col("due"))
    is_substitution = (
        is_smaller_letter
        & is_bloom_hit
        & matches_label(_remaining_suffix(1), F.substr(label, F.lit(2)))
    )
    is_deletion = (
        matches_next
        & ~matches_current
        & (F.bit_get("endings", _suffix_hash_bit(_remaining_suffix(2))) == 1)
        & matches_label(_remaining_suffix(1), label)
    )
    num_skipped = F.explode(
        F.array(F.when(is_match | is_substitution, 0), F.when(is_deletion, 1))
    )
    state_columns = alias_columns(
        position=position + F.col("skipped") + F.length(label),
        node=F.concat("node", label),
        edits=F.col("edits") + (~matches_current).cast("int"),
        is_terminal="is_leaf",
    )
    return (
        candidates.withColumn("skipped", num_skipped)
        .where(F.col("skipped").isNotNull())
        .select("trie", "word", *state_columns)
    )


def _trie_id(length: Column, is_backward: Column | int) -> Column:
    """Return `2 * prefix_length + is_backward`, where `prefix_length` code points must match before any edit."""
    return 2 * F.shiftright(length + is_backward, 1) + is_backward


def _suffix_hash_bit(ending: Column) -> Column:
    return F.hash(ending).bitwiseAND(63)


def _reverse_if_backward(text: str) -> Column:
    return F.when(F.col("trie") % 2 == 1, F.reverse(text)).otherwise(F.col(text))


def _remaining_suffix(offset: int = 0) -> Column:
    return F.substr("word", F.col("position") + 1 + offset, F.octet_length("word"))


def _first(text: Column) -> Column:
    return F.substring(text, 1, 1)
