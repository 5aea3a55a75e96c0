"""The array code that runs inside tasks, against brute force."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.chain_crf import forward_backward, compute_marginals
from tablewright.llm.components import build_spanning_forest
from tablewright.llm.lsh_forest import LshForest
from tablewright.llm.optimize import minimize
from tablewright.llm.text import shingle_sets
from tablewright.llm.token_files import Shard, pack, unpack
from tablewright.llm.tree_crf import Trees

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "🍜",
    "\0",
    " ",
    "\n",
    "\xa0",
    "abcdefgh",
    "abcdefghi",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_shingle_hashes_are_equal_exactly_where_the_words_are(texts):
    words = [re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts]
    expected = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))}
        for w in words
    ]
    hashes, offsets = shingle_sets(pa.array(["sliced off", *texts])[1:], 3)
    found = [set(own) for own in np.split(hashes, offsets[1:-1])]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in found for b in found] == [
        len(a & b) for a in expected for b in expected
    ]


def brute_force_marginals(node_scores, edges):
    """Marginals and the log partition from every labelling; edges are (parent, child, scores)."""
    count, states = node_scores.shape
    marginals = np.zeros_like(node_scores)
    for labels in product(range(states), repeat=count):
        score = node_scores[range(count), labels].sum()
        score += sum(
            scores[labels[parent], labels[child]] for parent, child, scores in edges
        )
        marginals[range(count), labels] += np.exp(score)
    return marginals / marginals[0].sum(), np.log(marginals[0].sum())


def test_forward_backward_equals_enumeration():
    chance = np.random.default_rng(0)
    emissions = chance.normal(size=(7, 3))
    transitions = chance.normal(size=(3, 3))
    marginals, total = brute_force_marginals(
        emissions, [(n, n + 1, transitions) for n in (0, 2, 3, 4)]
    )
    posterior = forward_backward(emissions, np.array([2, 0, 4, 1]), transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(total)
    assert posterior.transition_counts.sum(axis=1) == pytest.approx(
        marginals[[0, 2, 3, 4]].sum(0)
    )


@pytest.mark.parametrize("window", [1, 7, 256])
@pytest.mark.parametrize("stickiness", [0, 15])
def test_windows_change_no_marginal_even_if_a_label_is_remembered_for_long(
    window, stickiness
):
    chance = np.random.default_rng(0)
    lengths = np.array([900, 0, 1, 7, 300])
    emissions = chance.normal(size=(lengths.sum(), 3)) / 10
    emissions[0] = [9, 0, 0]
    transitions = chance.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected = forward_backward(emissions, lengths, transitions).marginals
    assert compute_marginals(emissions, lengths, transitions, window) == pytest.approx(
        expected, 1e-9
    )


def test_sum_product_equals_enumeration():
    chance = np.random.default_rng(0)
    scores = chance.normal(size=(7, 3))
    edge_scores = chance.normal(size=(2, 3, 3))
    parents = [-1, 0, 1, 1, 0, -1, 5]
    depths = [0, 1, 2, 2, 1, 0, 1]
    kinds = [0, 0, 1, 0, 1, 0, 1]
    edges = [
        (p, child, edge_scores[kinds[child]])
        for child, p in enumerate(parents)
        if p >= 0
    ]
    marginals, total = brute_force_marginals(scores, edges)
    posterior = Trees(*map(np.array, (parents, depths, kinds))).sum_product(
        scores, edge_scores
    )
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(total)
    assert posterior.edge_counts[1].sum(axis=0) == pytest.approx(
        marginals[[2, 4, 6]].sum(0)
    )


def test_the_optimizer_finds_the_bottom_of_a_narrow_valley():
    scales = np.array([1.0, 30.0, 900.0])
    found = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 100, 1e-12
    )
    assert found == pytest.approx([2, 2, 2], abs=1e-4)


def test_spanning_links_lead_to_the_smallest_id():
    links = build_spanning_forest(
        np.array([9, 4, 7, 9, 1, 5]), np.array([0, 2, 1]), np.array([1, 3, 4])
    )
    assert links.to_pydict() == {"node": [4, 7, 9], "parent": [1, 1, 1]}


def test_only_crowded_regions_are_searched_deeper():
    common_prefixes = np.array([0, 1, 0, 2, 1, 5, 5])
    assert LshForest(region_size=2).region_depths(common_prefixes).tolist() == [
        1,
        1,
        2,
        2,
        5,
        5,
        5,
    ]


@given(st.lists(st.integers(0, 2**32 - 1)))
@settings(deadline=None)
def test_packed_values_take_their_own_bytes_and_come_back(values):
    control, data = pack(np.array(values, np.uint32))
    assert unpack(control, data, len(values)).tolist() == values
    assert (
        len(data)
        == sum(max(1, -(-v.bit_length() // 8)) for v in values) + -len(values) % 4
    )


def test_a_shard_is_laid_out_as_documented_and_refuses_to_be_cut():
    content = Shard(
        np.array([5]), np.array([3]), np.array([70_000, 9, 70_000])
    ).to_bytes()
    id_of_rank = (70_000).to_bytes(4, "little") + (9).to_bytes(4, "little")
    assert content[44:] == id_of_rank + bytes([0]) + bytes([0, 1, 0, 0])
    with pytest.raises(ValueError):
        Shard.from_bytes(content[:-1])
