"""Compute success probabilities for many absorbing Markov chains at once using state elimination.

Eliminating a state redistributes its incoming transitions to its successors. This needs no subtraction, so very small
probabilities stay accurate (Grassmann, Taksar and Heyman, 1985), and the result is exact rather than iterative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.operators.reshape import sum_by_key, alias_columns, union_by_name
from funnelwright.operators.skew import lookup
from funnelwright.workspace import materialize, scratch_scope

MAX_STATES_PER_BLOCK = 500

# Each node is a (chain, state) pair encoded as JSON. This sentinel represents success, and null represents failure.
_SUCCESS_NODE = "won"


def success_probability(
    transitions: DataFrame, block_states: int = MAX_STATES_PER_BLOCK
) -> DataFrame:
    """Return the `probability` of eventual success for each `chain` and `state` with outgoing transitions.

    Each input row counts `weight` transitions in a `chain` from `state` to `target`. A null target ends the process,
    and `gain` of those transitions are successes. A target with no outgoing transitions is an absorbing failure state.
    The probability is exactly 0 when success is unreachable.

    Each round eliminates the `block_states` lowest-degree states of every chain in a single task, plus any other state
    with a lower degree than all of its neighbours. A chain of n states therefore takes at most n / `block_states`
    rounds, and rings, paths, trees and stars take at most about log n.
    """
    with scratch_scope(transitions.sparkSession) as keep:
        transitions = materialize(
            transitions.withColumn("node", _node_id("state")), "chain-moves"
        )
        edges, exits_by_round = _build_edges(transitions), []
        while not exits_by_round or not edges.isEmpty():
            selected = materialize(
                _choose_states(edges, block_states, len(exits_by_round)), "chain-states"
            )
            exits_by_round.append(
                materialize(_exit_probabilities(edges, selected), "chain-exits")
            )
            edges = materialize(
                _eliminate_states(
                    edges.join(selected, "node", "left_anti"), exits_by_round[-1]
                ),
                "chain-edges",
            )
        probabilities = []
        for exits in reversed(exits_by_round):
            probabilities.append(
                materialize(_back_substitute(exits, probabilities), "chain-chances")
            )
        states = (
            transitions.select("chain", "state", "node")
            .distinct()
            .join(union_by_name(probabilities), "node", "left")
        )
        return keep(
            states.select("chain", "state", "probability").fillna({"probability": 0.0}),
            "chain-solution",
        )


def _node_id(state: str) -> Column:
    return F.to_json(F.struct("chain", F.col(state).alias("state")))


def _build_edges(transitions: DataFrame) -> DataFrame:
    """Convert transitions to a `(chain, node, target, weight)` edge list."""
    target = F.when(F.col("target").isNotNull(), _node_id("target"))
    weight, gain = (F.col(name).cast("double") for name in ("weight", "gain"))
    weighted_targets = F.stack(
        F.lit(2), target, weight - gain, F.lit(_SUCCESS_NODE), gain
    ).alias("target", "weight")
    return _remove_self_loops(transitions.select("chain", "node", weighted_targets))


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption. A state with no other edge becomes an absorbing failure state."""
    return edges.where(
        ~F.col("target").eqNullSafe(F.col("node")) & (F.col("weight") > 0)
    )


def _choose_states(edges: DataFrame, block_states: int, seed: int) -> DataFrame:
    """Select the nodes to eliminate in one round. Those not `in_block` share no edge with any other selected node."""
    endpoints = edges.select(
        "chain", F.posexplode(F.array("node", "target")).alias("side", "node")
    )
    rank = F.struct(
        *alias_columns(
            degree=F.floor(F.log2(F.count("*"))), draw=F.xxhash64("node", F.lit(seed))
        ),
        "node",
    )
    nodes = endpoints.groupBy("chain", "node").agg(
        *alias_columns(rank=rank, has_moves=F.min("side") == 0)
    )
    states = materialize(nodes.where("has_moves"), "chain-ranks")

    row_number = F.row_number().over(Window.partitionBy("chain").orderBy("rank"))
    block = states.withColumn("place", row_number).where(F.col("place") <= block_states)
    ranks = states.select("node", "rank")
    state_edges = edges.where(F.col("target") != _SUCCESS_NODE)
    ranked_edges = state_edges.join(ranks, "node").join(
        ranks.toDF("target", "target_rank"), "target"
    )
    higher_ranked = ranked_edges.select(
        F.greatest("rank", "target_rank")["node"].alias("node")
    ).distinct()
    selected = union_by_name(
        [
            block.withColumn("in_block", F.lit(True)),
            states.join(higher_ranked, "node", "left_anti"),
        ]
    )
    return selected.groupBy("node").agg((F.count("in_block") > 0).alias("in_block"))


def _exit_probabilities(edges: DataFrame, selected: DataFrame) -> DataFrame:
    """For each selected `node`, compute the probability (`chance`) that `target` is the first unselected node reached."""
    block = selected.where("in_block").select(
        alias_columns(target="node", inner="node")
    )
    selected_edges = materialize(
        lookup(edges.join(selected, "node"), block, "target"), "chain-edges"
    )
    exit_edges = selected_edges.where(F.col("inner").isNull())
    totals = exit_edges.groupBy("node").agg(F.sum("weight").alias("outward"))
    share_cols = alias_columns(
        door="node", target="target", share=F.col("weight") / F.col("outward")
    )
    exit_shares = lookup(exit_edges, totals, "node").select(share_cols)

    independent_nodes = selected.where(~F.col("in_block")).select(
        "node", *alias_columns(door="node", chance=F.lit(1.0))
    )
    block_edges = sum_by_key(
        selected_edges.where("in_block").select("chain", "node", "inner", "weight"),
        ["chain", "node", "inner"],
    )
    paths = union_by_name(
        [independent_nodes, _block_exit_probabilities(block_edges)]
    ).join(exit_shares, "door", "left")
    return paths.groupBy("node", "target").agg(
        F.sum(F.col("chance") * F.coalesce("share", F.lit(1.0))).alias("chance")
    )


def _block_exit_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the probability (`chance`) that a walk from `node` leaves its chain's block via the exit state `door`.

    `door` is null for walks that never leave. `edges` holds the `weight` from each `node` to each `inner` state of the
    block, with a null `inner` for the total weight leaving the block.
    """

    def solve_block(block: pa.Table) -> pa.Table:
        nodes = pc.unique(block["node"])
        sources, targets = (
            pc.index_in(block[col_name], nodes).fill_null(-1).to_numpy()
            for col_name in ("node", "inner")
        )
        # Each row holds a state's weights to every state, then to every exit, and finally to never leaving the block.
        matrix = np.zeros((len(nodes), 2 * len(nodes) + 1))
        matrix[sources, np.where(targets < 0, len(nodes) + sources, targets)] = block[
            "weight"
        ].to_numpy()
        for pivot, pivot_row in enumerate(matrix):
            pivot_row[pivot] = 0
            pivot_row[-1] += not pivot_row.any()
            pivot_row /= pivot_row.sum()
            predecessors = np.flatnonzero(matrix[:, pivot])
            matrix[predecessors] += np.outer(matrix[predecessors, pivot], pivot_row)
            matrix[predecessors, pivot] = 0
        probabilities = matrix[:, len(nodes) :]
        start_idx, exit_idx = np.nonzero(probabilities)
        exit_nodes = pa.concat_arrays([nodes, pa.nulls(1, nodes.type)])
        return pa.table(
            {
                "node": nodes.take(start_idx),
                "door": exit_nodes.take(exit_idx),
                "chance": probabilities[start_idx, exit_idx],
            }
        )

    return edges.groupBy("chain").applyInArrow(
        solve_block, "node string, door string, chance double"
    )


def _eliminate_states(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Reroute each edge into an eliminated state to that state's exits."""
    is_state_edge = F.coalesce(F.col("target") != _SUCCESS_NODE, F.lit(False))
    joined = edges.where(is_state_edge).join(
        exits.toDF("target", "onward", "chance"), "target", "left"
    )
    is_unchanged = F.col("chance").isNull()
    rerouted_cols = alias_columns(
        target=F.when(is_unchanged, F.col("target")).otherwise(F.col("onward")),
        weight=F.col("weight") * F.when(is_unchanged, 1.0).otherwise(F.col("chance")),
    )
    rerouted = edges.where(~is_state_edge).unionByName(
        joined.select("chain", "node", *rerouted_cols)
    )
    return sum_by_key(_remove_self_loops(rerouted), ["chain", "node", "target"])


def _back_substitute(exits: DataFrame, later_rounds: list[DataFrame]) -> DataFrame:
    """Compute the success `probability` of one round's nodes from the probabilities solved for `later_rounds`."""
    terms = [
        exits.where(F.col("target") == _SUCCESS_NODE).withColumn(
            "probability", F.lit(1.0)
        )
    ]
    if later_rounds:
        terms.append(
            exits.where(F.col("target") != _SUCCESS_NODE).join(
                union_by_name(later_rounds).toDF("target", "probability"), "target"
            )
        )
    return (
        union_by_name(terms)
        .groupBy("node")
        .agg(F.sum(F.col("chance") * F.col("probability")).alias("probability"))
    )
