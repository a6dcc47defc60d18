"""Tests that compare the iterative operators with dense, single-machine reference solutions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelwright.operators import markov
from funnelwright.operators.effects import fit_unit_effects
from funnelwright.operators.graphs import connected_components, build_one_edit_edges
from funnelwright.operators.markov import success_probability
from funnelwright.plans.funnel import (
    recruiter_stage_effects,
    stage_completion_probability,
)
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.datasets import make_dataframe

TRANSITIONS_SQL = """
    SELECT recruiter_id, stage_name, outcome, date_trunc('quarter', event_date),
           lead(event_date) OVER w - event_date, lead(stage_name) OVER w
    FROM (SELECT DISTINCT * FROM stage_events WHERE candidate_id IS NOT NULL AND event_date IS NOT NULL)
    WINDOW w AS (PARTITION BY candidate_id ORDER BY event_date, event_id)
    QUALIFY recruiter_id IS NOT NULL
"""


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_component(components):
    members = {}
    for node, component in collect_sorted_rows(components):
        members.setdefault(component, set()).add(node)
    return {frozenset(group) for group in members.values()}


def success_probabilities(transitions):
    """Compute success probabilities from `(chain, state, target, weight, gain)` rows by squaring each transition matrix 60 times."""
    result = {}
    for chain in {transition[0] for transition in transitions}:
        chain_transitions = [
            transition[1:] for transition in transitions if transition[0] == chain
        ]
        state_index = {
            state: i
            for i, state in enumerate(
                {transition[0] for transition in chain_transitions}
            )
        }
        matrix = np.zeros((len(state_index) + 2,) * 2)
        matrix[-1, -1] = matrix[-2, -2] = 1
        for state, target, weight, gain in chain_transitions:
            matrix[state_index[state], state_index.get(target, -1)] += weight - gain
            matrix[state_index[state], -2] += gain
        for _ in range(60):
            matrix /= matrix.sum(axis=1, keepdims=True)
            matrix = matrix @ matrix
        result.update(
            {(chain, state): float(matrix[i, -2]) for state, i in state_index.items()}
        )
    return result


def ridge_effects(rows, penalty):
    """Fit per-unit ridge effects to `(unit, cell, value)` rows by solving the normal equations."""
    unit_index = {unit: i for i, unit in enumerate({row[0] for row in rows})}
    cell_index = {
        cell: i
        for i, cell in enumerate({row[1] for row in rows}, start=len(unit_index))
    }
    design = np.zeros((len(rows), len(unit_index) + len(cell_index)))
    for i, (unit, cell, _) in enumerate(rows):
        design[i, [unit_index[unit], cell_index[cell]]] = 1
    penalties = np.diag([penalty] * len(unit_index) + [0] * len(cell_index))
    solution = np.linalg.solve(
        design.T @ design + penalties, design.T @ [row[2] for row in rows]
    )
    return {unit: solution[i] for unit, i in unit_index.items()}


def test_long_path_is_one_connected_component(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001),
        (1002, 1000),
        (1001, 1002),
    ]
    components = connected_components(
        make_dataframe(spark, "node long, other long", edges)
    )
    assert group_by_component(components) == {
        frozenset(range(301)),
        frozenset([1000, 1001, 1002]),
    }


def test_one_edit_edges_give_same_components_as_all_pairs_join(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé😀", k=rng.randint(4, 6))) for _ in range(120)}
    words |= {"long" * 2_000 + suffix for suffix in ("", "a", "ab", "😀😀😀😀")}
    texts = make_dataframe(spark, "text string", [(word,) for word in words])
    all_pairs = texts.toDF("node").join(
        texts.toDF("other"), F.levenshtein("node", "other", 1) == 1
    )
    expected = group_by_component(connected_components(all_pairs))
    assert len(expected) > 3
    assert (
        group_by_component(
            connected_components(build_one_edit_edges(texts, "text", "text"))
        )
        == expected
    )


def test_detects_single_edit_in_middle_of_long_string(spark):
    half = "abcde" * 50_000
    texts = [f"{half}x{half}", f"{half}{half}", f"{half}yz{half}"]
    assert_rows_equal(
        build_one_edit_edges(
            make_dataframe(spark, "id int, text string", enumerate(texts)), "text", "id"
        ),
        [(1, 0)],
    )


@pytest.mark.parametrize("block_states", [500, 3], ids=["one block", "several blocks"])
def test_success_probability(spark, block_states):
    rng = random.Random(4)
    transitions = [
        (0, f"s{rng.randrange(9)}", f"s{rng.randrange(11)}", rng.randint(1, 5), 0)
        for _ in range(16)
    ]
    transitions += [
        (0, "s1", None, 4, 3),
        (0, "s2", None, 2, 0),
        (0, "s3", "self", 1, 0),
        (0, "self", "self", 5, 0),
    ]
    transitions += [
        (1, "a", "b", 10**6, 0),
        (1, "b", "a", 10**6, 0),
        (1, "a", None, 1, 1),
        (1, "b", "dead end", 2, 0),
    ]
    transitions += [(2, "in", "x", 1, 0), (2, "in", None, 1, 1)]
    transitions += [(2, "x", "y", 1, 0), (2, "y", "z", 1, 0), (2, "z", "x", 1, 0)]
    edges = make_dataframe(
        spark,
        "chain int, state string, target string, weight long, gain long",
        transitions,
    )
    actual = {
        (chain, state): prob
        for chain, state, prob in collect_sorted_rows(
            success_probability(edges, block_states)
        )
    }
    assert actual == pytest.approx(success_probabilities(transitions), rel=1e-7, abs=0)


def test_small_and_large_fully_connected_chains_match_reference(spark):
    rng, transitions = random.Random(5), []
    for size in (6, 500):
        transitions += [
            (size, state, target, rng.randint(1, 9), 0)
            for state in range(size)
            for target in range(size)
        ]
        transitions += [
            (size, state, None, 3, state % 3) for state in range(0, size, 5)
        ]
    edges = make_dataframe(
        spark, "chain int, state int, target int, weight long, gain long", transitions
    )
    actual = {
        (chain, state): prob
        for chain, state, prob in collect_sorted_rows(success_probability(edges))
    }
    assert actual == pytest.approx(success_probabilities(transitions), rel=1e-7, abs=0)


@pytest.mark.parametrize(("size", "most_rounds"), [(501, 2), (5_000, 6)])
def test_ring_path_and_star_graphs_are_solved_in_few_rounds(
    spark, monkeypatch, size, most_rounds
):
    original, rounds = markov._choose_states, []
    monkeypatch.setattr(
        markov, "_choose_states", lambda *args: rounds.append(1) or original(*args)
    )
    states, half = range(size), size // 2
    ring = [(0, state, (state + 1) % size, 1, 0) for state in states] + [
        (0, 0, None, 1, 1),
        (0, half, None, 1, 0),
    ]
    path = [
        (1, state, state + step, 1, 0) for state in states[:-1] for step in (-1, 1)
    ] + [(1, size - 1, None, 1, 1)]
    star = [
        (2, *endpoints, 1, 0)
        for state in states[1:]
        for endpoints in ((0, state), (state, 0))
    ] + [(2, 0, None, 4, 1)]
    edges = make_dataframe(
        spark,
        "chain int, state int, target int, weight long, gain long",
        ring + path + star,
    )
    expected = [(0, state, 1 / 3 if 0 < state <= half else 2 / 3) for state in states]
    expected += [(1, state, (state + 1) / size) for state in states] + [
        (2, state, 0.25) for state in states
    ]
    assert_rows_equal(success_probability(edges), expected)
    assert len(rounds) <= most_rounds


def test_random_chain_larger_than_one_block_is_solved_exactly(spark):
    rng = random.Random(6)
    transitions = [
        (0, state, rng.randrange(420), rng.randint(1, 9), 0)
        for state in range(400)
        for _ in range(3)
    ]
    transitions += [(0, state, None, 2, state % 3) for state in range(0, 400, 50)]
    edges = make_dataframe(
        spark, "chain int, state int, target int, weight long, gain long", transitions
    )
    actual = {
        (chain, state): prob
        for chain, state, prob in collect_sorted_rows(
            success_probability(edges, block_states=100)
        )
    }
    assert actual == pytest.approx(success_probabilities(transitions), rel=1e-9, abs=0)


def test_stage_completion_probability(spark, data_dir):
    transitions, counts = [], Counter()
    for recruiter, stage, outcome, _, gap, next_stage in (
        connect_duckdb(data_dir).sql(TRANSITIONS_SQL).fetchall()
    ):
        is_success = gap is None and (stage, outcome) == ("Offer Extended", "pass")
        if gap is not None or is_success or outcome in ("fail", "withdrawn"):
            transitions.append(
                (
                    recruiter,
                    (stage,),
                    None if gap is None else (next_stage,),
                    1,
                    int(is_success),
                )
            )
            counts[recruiter, stage] += 1
    expected = [
        (chain, stage, counts[chain, stage], prob)
        for (chain, (stage,)), prob in success_probabilities(transitions).items()
    ]
    assert_rows_equal(stage_completion_probability(spark, data_dir), expected)


def test_recruiter_stage_effects(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(TRANSITIONS_SQL).fetchall()
    gaps = [
        (recruiter, (stage, quarter), gap)
        for recruiter, stage, _, quarter, gap, _ in transitions
        if gap is not None
    ]
    effects = ridge_effects(gaps, 10)
    overall_mean = np.mean([gap for _, _, gap in gaps])
    result = collect_sorted_rows(recruiter_stage_effects(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(effects)
    for recruiter, n, mean, adjusted_mean in result:
        recruiter_gaps = [gap for unit, _, gap in gaps if unit == recruiter]
        assert (n, mean) == (
            len(recruiter_gaps),
            pytest.approx(np.mean(recruiter_gaps)),
        )
        assert adjusted_mean == pytest.approx(
            overall_mean + effects[recruiter], abs=5e-4
        )


def test_effects_converge_when_large_units_have_little_cell_overlap(spark):
    rows = [(unit, unit, 3 * unit + i % 5) for unit in range(4) for i in range(3_000)]
    rows += [(unit, unit + 1, 40) for unit in range(3)]
    effects_df = fit_unit_effects(
        make_dataframe(spark, "unit int, cell int, value int", rows),
        "unit",
        F.col("cell"),
        "value",
        10,
    )
    assert dict(
        collect_sorted_rows(effects_df.select("unit", "effect"))
    ) == pytest.approx(ridge_effects(rows, 10), abs=5e-4)
