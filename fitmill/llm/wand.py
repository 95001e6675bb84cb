"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Each query has a cursor in the posting list of each of its terms. All queries in a batch advance in
lockstep, so each iteration is a few vectorized array operations.
"""

from collections.abc import Iterator

import numpy as np

from fitmill.llm.ragged import HashIndex, mark_run_starts

# Summed upper bounds round differently from scores, so allow a tolerance to avoid missing matches.
_MATCH_THRESHOLD = 1 - 1e-6


class InvertedIndex:
    """Index of (term hash, item ID, impact) postings. An item matches if its impacts sum to >= 1."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self.vocabulary = HashIndex(vocabulary)
        # Sentinel item ID that terminates every posting list.
        self._end = int(items.max(initial=-1)) + 1
        self._list_keys = np.arange(len(vocabulary)) * (self._end + 1)
        keys = np.append(self._list_keys[term_ids] + items, self._list_keys + self._end)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(vocabulary)))[order]
        list_ids, self._items = np.divmod(self._keys, self._end + 1)
        self._list_starts = np.flatnonzero(mark_run_starts(list_ids))
        self._list_maxima = np.maximum.reduceat(self._impacts, self._list_starts)
        starts_block = (
            np.arange(len(keys)) - self._list_starts[list_ids]
        ) % block_size == 0
        self._block_maxima = np.maximum.reduceat(
            self._impacts, np.flatnonzero(starts_block)
        )
        self._block_last_keys = self._keys[np.roll(starts_block, -1)]

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, item, score) for every match, given distinct (query, term ID) pairs."""
        items = self._items[self._list_starts[terms]]
        while len(queries):
            order = np.argsort(queries * self._end + items, kind="stable")
            queries, terms, items = queries[order], terms[order], items[order]
            is_query_start = mark_run_starts(queries)
            starts = np.flatnonzero(is_query_start)
            query_idx = is_query_start.cumsum() - 1

            # The pivot is the first item where the cumulative upper bound reaches the threshold.
            maxima = self._list_maxima[terms]
            cumulative = maxima.cumsum()
            could_match = (
                cumulative - (cumulative - maxima)[starts][query_idx]
                >= _MATCH_THRESHOLD
            )
            pivots = np.minimum.reduceat(
                np.where(could_match, items, self._end), starts
            )
            up_to_pivot = items <= pivots[query_idx]
            pivot_keys = self._list_keys[terms] + pivots[query_idx]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            block = np.searchsorted(self._block_last_keys, pivot_keys)
            is_candidate = (
                np.add.reduceat(up_to_pivot * self._block_maxima[block], starts)
                >= _MATCH_THRESHOLD
            )
            to_score = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            posting = np.searchsorted(self._keys, pivot_keys[to_score])
            impacts = self._impacts[posting] * (
                self._keys[posting] == pivot_keys[to_score]
            )
            scores = np.bincount(query_idx[to_score], impacts, len(starts))
            hit = scores >= 1
            yield from zip(
                queries[starts[hit]].tolist(),
                pivots[hit].tolist(),
                scores[hit].tolist(),
            )

            # Otherwise skip to the next block boundary or cursor, as no earlier item can match.
            after_block = self._block_last_keys[block] - self._list_keys[terms] + 1
            next_candidate = np.minimum.reduceat(
                np.where(up_to_pivot, after_block, items), starts
            )
            items = np.maximum(
                items, np.where(is_candidate, pivots + 1, next_candidate)[query_idx]
            )
            queries, terms, items = (
                arr[items < self._end] for arr in (queries, terms, items)
            )
            items = self._items[
                np.searchsorted(self._keys, self._list_keys[terms] + items)
            ]
            queries, terms, items = (
                arr[items < self._end] for arr in (queries, terms, items)
            )
