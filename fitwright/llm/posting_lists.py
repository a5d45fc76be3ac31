"""Top-k retrieval over a query's posting lists, using hybrid term-at-a-time and document-at-a-time evaluation.

Short lists are cheap to scan in full, so they are summed into accumulators. The accumulators form one extra iterator
whose upper bound is the actual maximum sum, far tighter than the sum of the lists' bounds (Fontoura et al., 2011).
The iterators then advance in document order with MaxScore pruning (Turtle and Flood, 1995): those whose combined
bounds fall below the k-th best score generate no candidates and only skip to the candidates of the others. Documents
are processed one window at a time so that NumPy can vectorize the traversal.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# A posting list is short if it contains at most this fraction of a segment's documents.
SHORT_LIST_RATIO = 0.1
# Start with small windows because the top-k threshold rises quickly at first.
FIRST_WINDOW, WINDOW_GROWTH = 64, 4


class PostingList(NamedTuple):
    """Documents in ascending order, their score contributions, and an upper ``bound`` on those contributions."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int

    @classmethod
    def of(cls, documents: np.ndarray, scores: np.ndarray) -> "PostingList":
        return cls(documents, scores, int(scores.max()))

    def within(self, window: range) -> np.ndarray:
        """Return the documents that fall within ``window``."""
        start, stop = self.documents.searchsorted((window.start, window.stop))
        return self.documents[start:stop]

    def skip_to(self, documents: np.ndarray) -> np.ndarray:
        """Return the score contribution for each of the sorted ``documents``, skipping the postings in between."""
        positions = self.documents.searchsorted(documents)
        return self.scores.take(positions, mode="clip") * (
            self.documents.take(positions, mode="clip") == documents
        )


class TopKCollector:
    """Collects a query's top ``k`` positive scores across segments, breaking ties by the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.seen = k, 0
        self.ids, self.scores = np.empty((2, 0), np.int64)

    @property
    def bar(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, posting_lists: Sequence[PostingList], doc_ids: np.ndarray) -> None:
        """Search the query's posting lists for one segment and merge the results into the top k."""
        iterators = build_hybrid_iterators(posting_lists, len(doc_ids))
        start = 0
        while start < len(doc_ids):
            window = range(
                start,
                min(start + max(FIRST_WINDOW, WINDOW_GROWTH * self.seen), len(doc_ids)),
            )
            documents, scores = score_window(iterators, window, self.bar)
            if len(documents):
                ids = np.append(self.ids, doc_ids[documents])
                scores = np.append(self.scores, scores)
                top_k = np.lexsort((ids, -scores))[: self.k]
                self.ids, self.scores = ids[top_k], scores[top_k]
            start, self.seen = window.stop, self.seen + len(window)


def build_hybrid_iterators(
    posting_lists: Sequence[PostingList], num_docs: int
) -> list[PostingList]:
    """Merge the short posting lists into one and return it with the long lists, sorted by ascending upper bound."""
    iterators = []
    accumulators = np.zeros(num_docs, np.int64)
    for postings in posting_lists:
        if len(postings.documents) <= SHORT_LIST_RATIO * num_docs:
            accumulators[postings.documents] += postings.scores
        else:
            iterators.append(postings)
    if len(matched_docs := np.flatnonzero(accumulators)):
        iterators.append(PostingList.of(matched_docs, accumulators[matched_docs]))
    return sorted(iterators, key=lambda iterator: iterator.bound)


def score_window(
    iterators: Sequence[PostingList], window: range, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents in ``window`` that score at least ``threshold``, with their total scores.

    A candidate is pruned as soon as its partial score plus the remaining iterators' bounds is below the threshold.
    """
    cumulative_bounds = list(
        accumulate((iterator.bound for iterator in iterators), initial=0)
    )
    candidates = [
        iterator.within(window)
        for iterator in iterators[bisect_left(cumulative_bounds, threshold) - 1 :]
    ]
    documents = np.unique(np.concatenate([np.empty(0, np.int64), *candidates]))
    scores = np.zeros(len(documents), np.int64)
    for iterator, remaining_bound in reversed(list(zip(iterators, cumulative_bounds))):
        if not len(documents):
            break
        scores += iterator.skip_to(documents)
        is_competitive = scores >= threshold - remaining_bound
        documents = documents[is_competitive]
        scores = scores[is_competitive]
    return documents, scores
