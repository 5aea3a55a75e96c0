"""Extract a web page's main content with a conditional random field (CRF) over its DOM tree.

Each node is boilerplate, content, or a frame (an ancestor of the article). Node features score each
state, and learned parent-child potentials couple neighbouring nodes: a long paragraph in a comment
section is dropped with that section, while a two-word paragraph is kept with its article. Text is
kept when its marginal probability of being content is at least 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, octet_length, size

from tablewright.expressions import Expression
from tablewright.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from tablewright.llm.dom import TEXT_TAG, Node, Page, parse
from tablewright.llm.dom_features import (
    names_of,
    extract_node_features,
    get_semantic_role,
)
from tablewright.llm.frames import bounded_sample, stored, apply_text_udf
from tablewright.llm.layouts import LabelledPage, generate_example_pages
from tablewright.llm.optimize import minimize, sum_by_group
from tablewright.llm.tree_crf import Trees

BOILERPLATE, CONTENT, FRAME = STATES = range(3)

_TO_BLOCK, _TO_TEXT, _TO_INLINE = _EDGE_KINDS = range(3)


def _build_forest(pages: Sequence[Page]) -> Trees:
    """Combine the pages' DOM trees. Block, text and inline children get separate edge potentials."""

    def get_edge_kind(node: Node) -> int:
        return (
            _TO_TEXT
            if node.tag == TEXT_TAG
            else _TO_INLINE if node.is_inline else _TO_BLOCK
        )

    sizes = np.array([len(page.nodes) for page in pages], np.int64)
    rows = [
        (node.parent, node.depth, get_edge_kind(node))
        for page in pages
        for node in page.nodes
    ]
    parents, depths, kinds = np.array(rows, np.int64).reshape(-1, 3).T
    return Trees(
        parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes), depths, kinds
    )


def _index_features(
    features: Sequence[Sequence[str]], vocabulary: Mapping[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of node indices and feature ids. Unknown features map to id 0."""
    feature_ids = [vocabulary.get(name, 0) for names in features for name in names]
    return lengths_to_row_indices(np.fromiter(map(len, features), np.intp)), np.array(
        feature_ids, np.intp
    )


@dataclass(frozen=True)
class ContentModel:
    vocabulary: dict[str, int]
    weights: np.ndarray
    """Indexed by feature and state."""
    edge_scores: np.ndarray
    """Indexed by edge kind, parent state and child state."""

    def content_blocks(self, html: Expression = "html") -> Column:
        """Return a page's content blocks in order, as structs of ``text`` and ``probability``."""
        return apply_text_udf(
            self._blocks, "ARRAY<STRUCT<text: STRING, probability: DOUBLE>>", html
        )

    def extract(self, pages: Sequence[Page]) -> list[list[tuple[str, float]]]:
        """Return the content blocks of each parsed page, with their probabilities."""
        features = [names for page in pages for names in extract_node_features(page)]
        node_ids, feature_ids = _index_features(features, self.vocabulary)
        scores = sum_by_group(node_ids, self.weights, feature_ids, len(features))
        marginals = _build_forest(pages).sum_product(scores, self.edge_scores).marginals
        page_probs = np.split(
            marginals[:, CONTENT], np.cumsum([len(page.nodes) for page in pages])
        )
        return [
            list(_select_content_blocks(page, probs.tolist()))
            for page, probs in zip(pages, page_probs)
        ]

    def _blocks(self, column: pa.Array) -> pa.Array:
        block_type = pa.struct({"text": pa.string(), "probability": pa.float64()})
        return pa.array(
            self.extract([parse(html) for html in column.to_pylist()]),
            pa.list_(block_type),
        )


def label_by_markup(
    pages_df: DataFrame, max_pages: int = 300, max_page_bytes: int = 200_000
) -> DataFrame:
    """Label a sample of pages from their ``article`` or ``main`` element: ``html``, ``blocks``.

    The sample is bounded as in :func:`train_content_model`. The content is that element's text,
    excluding its ``nav``, ``aside``, ``footer`` and ``form`` elements. Labels come from tags only.
    A page is dropped if it has no such text, or if a descendant's names suggest boilerplate.
    """

    def extract_blocks(column: pa.Array) -> pa.Array:
        blocks = [_extract_blocks_by_markup(parse(html)) for html in column.to_pylist()]
        return pa.array(blocks, pa.list_(pa.string()))

    eligible_df = pages_df.select("html").filter(octet_length("html") <= max_page_bytes)
    blocks = apply_text_udf(extract_blocks, "ARRAY<STRING>", "html")
    labelled_df = bounded_sample(eligible_df, "html", max_pages).withColumn(
        "blocks", blocks
    )
    return stored(labelled_df.filter(size("blocks") > 0))


def train_content_model(
    labelled_df: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    example_layouts: int = 600,
    l2_penalty: float = 0.1,
) -> ContentModel:
    """Train a content model on pages with their ``html`` and their articles' text ``blocks``.

    Samples at most ``max_pages`` distinct pages without nulls, each no larger than
    ``max_page_bytes``; together, these bound memory use during fitting. The sample is augmented
    with ``example_layouts`` synthetic pages from :mod:`tablewright.llm.layouts`. Training maximizes
    the likelihood of the node states, regularized by ``l2_penalty``.
    """
    eligible_df = labelled_df.select("html", "blocks").dropna()
    eligible_df = eligible_df.filter(octet_length("html") <= max_page_bytes)
    examples = bounded_sample(
        eligible_df, "html", max_pages
    ).collect() + generate_example_pages(example_layouts)
    return fit_content_model(examples, l2_penalty)


def fit_content_model(
    examples: Sequence[LabelledPage], l2_penalty: float
) -> ContentModel:
    """Fit the CRF potentials to a small in-memory set of labelled pages."""
    pages = [parse(html) for html, _ in examples]
    labels = [
        _assign_node_states(page, set(blocks))
        for page, (_, blocks) in zip(pages, examples)
    ]
    states = np.array(
        [state for page_states in labels for state in page_states], np.intp
    )
    features = [names for page in pages for names in extract_node_features(page)]
    feature_names = sorted({name for names in features for name in names})
    vocabulary = {
        name: feature_id for feature_id, name in enumerate(feature_names, start=1)
    }
    node_ids, feature_ids = _index_features(features, vocabulary)

    trees = _build_forest(pages)
    num_states = len(STATES)
    children = np.flatnonzero(trees.depths)
    true_states = np.eye(num_states)[states]
    true_edges = np.zeros((len(_EDGE_KINDS), num_states, num_states))
    edges = (
        trees.edge_kinds[children],
        states[trees.parents[children]],
        states[children],
    )
    np.add.at(true_edges, edges, 1)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edge_scores, weights = np.split(params, [true_edges.size])
        return weights.reshape(-1, num_states), edge_scores.reshape(true_edges.shape)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, edge_scores = unpack_params(params)
        scores = sum_by_group(node_ids, weights, feature_ids, len(states))
        posterior = trees.sum_product(scores, edge_scores)
        gold_score = (scores * true_states).sum() + (edge_scores * true_edges).sum()
        weight_grads = sum_by_group(
            feature_ids, posterior.marginals - true_states, node_ids, len(weights)
        )
        gradient = np.append(posterior.edge_counts - true_edges, weight_grads)
        loss = posterior.log_partition - gold_score + l2_penalty / 2 * params @ params
        return loss, gradient + l2_penalty * params

    initial_params = np.zeros(true_edges.size + num_states * (len(vocabulary) + 1))
    return ContentModel(
        vocabulary, *unpack_params(minimize(objective, initial_params, iterations=80))
    )


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the article's ``text`` and ``blocks`` for each row.

    The text is the blocks joined by single spaces. Pages are parsed in full, even if long or
    malformed, and null or empty HTML yields empty text. Rows are independent, so ``page_id`` may be
    null or duplicated. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    blocks_df = pages_df.select(
        "page_id", "url", model.content_blocks().alias("blocks")
    )
    return blocks_df.select(
        "page_id", "url", concat_ws(" ", "blocks.text").alias("text"), "blocks"
    )


def _select_content_blocks(
    page: Page, probs: Sequence[float]
) -> Iterator[tuple[str, float]]:
    """Yield each block's predicted content, with the lowest probability among its retained runs."""
    for runs in page.blocks():
        if content_probs := [probs[run] for run in runs if probs[run] >= 0.5]:
            yield page.spell(runs, {run for run in runs if probs[run] < 0.5}), min(
                content_probs
            )


def _extract_blocks_by_markup(page: Page) -> list[str]:
    states = [FRAME]
    for node in page.nodes[1:]:
        parent_state = states[node.parent]
        role = get_semantic_role(node)
        if parent_state == BOILERPLATE or role not in (None, "article", "header"):
            states.append(BOILERPLATE)
        elif parent_state == CONTENT and names_of(node.tag, node.attributes).roles - {
            "article",
            "header",
        }:
            return []
        else:
            states.append(CONTENT if role == "article" else parent_state)
    return [page.spell(runs) for runs in page.blocks() if states[runs[0]] == CONTENT]


def _find_labelled_runs(page: Page, blocks: set[str]) -> Iterator[int]:
    """Yield the text runs that concatenate to a labelled block. They need not be contiguous."""
    stripped_blocks = [
        block.replace(" ", "") for block in sorted(blocks, key=lambda b: (-len(b), b))
    ]

    def match_runs(runs: list[int], block: str) -> list[int]:
        matched = []
        for run in runs:
            if (
                remainder := block.removeprefix(page.nodes[run].text.replace(" ", ""))
            ) != block:
                matched.append(run)
                block = remainder
        return [] if block else matched

    for runs in page.blocks():
        if page.spell(runs) in blocks:
            yield from runs
        elif len(runs) > 1:
            yield from next(
                filter(None, (match_runs(runs, block) for block in stripped_blocks)), []
            )


def _assign_node_states(page: Page, blocks: set[str]) -> list[int]:
    """Assign each node its training state.

    Nodes containing labelled text are content from the blocks' lowest common ancestor downward,
    and frames above it. All other nodes are boilerplate.
    """
    labelled_runs = set(_find_labelled_runs(page, blocks))
    run_counts = [int(index in labelled_runs) for index in range(len(page.nodes))]
    for index in range(len(run_counts) - 1, 0, -1):
        run_counts[page.nodes[index].parent] += run_counts[index]
    ancestors = [
        i
        for i, node in enumerate(page.nodes)
        if run_counts[i] == run_counts[0] and node.last > i + 1
    ]
    article_root = max(ancestors, default=0)
    return [
        BOILERPLATE if not count else FRAME if index < article_root else CONTENT
        for index, count in enumerate(run_counts)
    ]
