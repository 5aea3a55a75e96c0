"""Top-k aggregation with the no random access (NRA) algorithm, over impact-ordered posting lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import lengths_to_row_indices, concat_ranges


class Postings(NamedTuple):
    """Concatenated posting lists, each sorted by descending impact, with at most one entry per document."""

    documents: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray
    """The minimum impact that each document can have in any list."""


class TopKResult(NamedTuple):
    documents: np.ndarray
    scores: np.ndarray
    entries_read: int


def top_k_documents(
    postings: Postings, list_ids: np.ndarray, weights: np.ndarray, count: int
) -> TopKResult:
    """Return the ``count`` documents with the highest positive weighted sums over the given lists.

    Lists are read sequentially, in batches that double in size. A document's lower bound is the score
    accumulated so far, and its upper bound adds the next weighted impact of each list that may still
    contain it. A candidate is pruned once its upper bound falls below the top ``count`` lower bounds.
    Reading continues until the bounds are equal for all remaining candidates, which determines the
    result set, ties and exact scores together. Ties are broken by lowest document ID.
    """
    cursors = postings.offsets[list_ids]
    ends = postings.offsets[list_ids + 1]
    lower_bounds = np.zeros(len(postings.floors), np.int64)
    candidates = np.arange(len(lower_bounds))
    is_candidate = np.ones(len(lower_bounds), bool)
    seen_lists = seen_docs = np.empty(0, np.int64)
    batch_size, entries_read = count, 0
    while True:
        lengths = np.minimum(ends - cursors, batch_size)
        entries = concat_ranges(cursors, lengths)
        candidate_mask = is_candidate[postings.documents[entries]]
        entries = entries[candidate_mask]
        entry_lists = lengths_to_row_indices(lengths)[candidate_mask]
        documents = postings.documents[entries]
        np.add.at(
            lower_bounds, documents, weights[entry_lists] * postings.impacts[entries]
        )
        cursors = cursors + lengths
        batch_size = 2 * batch_size
        entries_read = entries_read + lengths.sum()

        has_next = cursors < ends
        next_impacts = np.zeros(len(list_ids), np.int64)
        next_impacts[has_next] = postings.impacts[cursors[has_next]]
        # A list can only still contain a document if its next impact is at least that document's minimum.
        seen_lists = np.append(seen_lists, entry_lists)
        seen_docs = np.append(seen_docs, documents)
        affects_bound = is_candidate[seen_docs] & (
            next_impacts[seen_lists] >= postings.floors[seen_docs]
        )
        seen_lists = seen_lists[affects_bound]
        seen_docs = seen_docs[affects_bound]
        order = np.argsort(next_impacts)
        max_gains = weights * next_impacts
        suffix_sums = np.append(np.cumsum(max_gains[order][::-1])[::-1], 0)
        upper_bounds = lower_bounds.copy()
        np.subtract.at(upper_bounds, seen_docs, max_gains[seen_lists])
        upper_bounds = upper_bounds[candidates]
        upper_bounds += suffix_sums[
            np.searchsorted(next_impacts[order], postings.floors[candidates])
        ]

        partial_scores = lower_bounds[candidates]
        threshold = (
            np.partition(partial_scores, -count)[-count]
            if len(partial_scores) >= count
            else 0
        )
        keep_mask = upper_bounds >= max(threshold, 1)
        is_candidate[candidates[~keep_mask]] = False
        candidates = candidates[keep_mask]
        if np.array_equal(upper_bounds[keep_mask], partial_scores[keep_mask]):
            top_docs = candidates[
                np.argsort(-partial_scores[keep_mask], kind="stable")[:count]
            ]
            return TopKResult(top_docs, lower_bounds[top_docs], int(entries_read))
