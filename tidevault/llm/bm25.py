"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011).

The search returns every entry that reaches a fixed score, so it needs no heap. All queries of a
batch take each step together, as array operations.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tidevault.llm.arrays import concat_ranges, find_run_starts
from tidevault.llm.columns import bind_once
from tidevault.operators.joins import lookup_join

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 8
# Rounding in the running sums must never make a bound look lower than the score below it.
_SCORE_TOLERANCE = 1e-6


class Bm25Index:
    """Postings in blocks that know their highest weight.

    Attributes:
        terms, entries, weights: the postings, by term and then by entry. Each term's list ends
            with a posting of weight 0 for ``end``, an entry beyond all others.
    """

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray | None = None
    ) -> None:
        """Index occurrences, given as their term and their entry, both numbered from 0.

        A posting weighs what its occurrences do together: by default, their ``score_shares``.
        """
        self.end = int(entries.max()) + 1
        term_count = int(terms.max()) + 1
        keys, postings = np.unique(self._key(terms, entries), return_inverse=True)
        weights = (
            compute_normalized_weights(terms, entries) if weights is None else weights
        )

        keys = np.append(keys, self._key(np.arange(term_count), self.end))
        order = np.argsort(keys)
        self._keys = keys[order]
        self.weights = np.append(np.bincount(postings, weights), np.zeros(term_count))[
            order
        ]
        self.terms, self.entries = np.divmod(self._keys, self.end + 1)

        self._firsts = find_run_starts(self.terms)
        self.term_max = np.maximum.reduceat(self.weights, self._firsts)
        rank = concat_ranges(0, np.diff(self._firsts, append=len(keys)))
        blocks = find_run_starts(
            self.terms, rank // BLOCK_POSTINGS, self.entries == self.end
        )
        self._block_max = np.maximum.reduceat(self.weights, blocks)
        self._block_keys = np.maximum.reduceat(self._keys, blocks)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Every query, entry and score of at least ``threshold``, which must be positive.

        The arrays pair each query number with one of its terms; repeats count once.
        """
        pairs = np.sort(queries * len(self.term_max) + terms)
        query, term = np.divmod(pairs[find_run_starts(pairs)], len(self.term_max))
        at = self._firsts[term]
        while len(at):
            query, at, pivot = self._pivots(query, at, threshold)
            starts = find_run_starts(query)
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
            entry = self.entries[at]
            behind = np.flatnonzero(entry <= pivot)
            owner = group[behind]
            term = self.terms[at[behind]]
            sought = self._key(term, pivot[behind])

            # The blocks that could hold the pivot bound its score more tightly than whole lists.
            block = np.searchsorted(self._block_keys, sought)
            promising = (
                np.bincount(owner, self._block_max[block])
                >= threshold - _SCORE_TOLERANCE
            )
            scored = promising[owner]
            posting = np.searchsorted(self._keys, sought[scored])
            gain = self.weights[posting] * (self._keys[posting] == sought[scored])
            score = np.bincount(owner[scored], gain, len(starts))
            for hit in np.flatnonzero(score >= threshold):
                yield int(query[starts[hit]]), int(pivot[starts[hit]]), float(
                    score[hit]
                )

            # Otherwise nothing can qualify until a block ends or another list joins in.
            entry[behind] = self._block_keys[block] % (self.end + 1) + 1
            target = np.where(
                promising, pivot[starts] + 1, np.minimum.reduceat(entry, starts)
            )
            target = np.minimum(target, self.end)
            at[behind] = np.searchsorted(self._keys, self._key(term, target[owner]))
            unfinished = self.entries[at] < self.end
            query, at = query[unfinished], at[unfinished]

    def _pivots(
        self, query: np.ndarray, at: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order each query's cursors, and find the first entry at which their bounds suffice.

        Returns the cursors of the queries that have such a pivot, each with that pivot.
        """
        at = at[np.argsort(self._key(query, self.entries[at]), kind="stable")]
        starts = find_run_starts(query)
        sizes = np.diff(starts, append=len(at))
        # Beyond the threshold a bound moves no pivot, and would cost the running sum its precision.
        bounds = np.minimum(self.term_max[self.terms[at]], threshold)
        total = np.cumsum(bounds)
        reached = (
            total - np.repeat(total[starts] - bounds[starts], sizes)
            >= threshold - _SCORE_TOLERANCE
        )
        pivots = np.minimum.reduceat(
            np.where(reached, self.entries[at], self.end), starts
        )
        pivot = np.repeat(pivots, sizes)
        alive = pivot < self.end
        return query[alive], at[alive], pivot[alive]

    def _key(self, major: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return major.astype(np.int64, copy=False) * (self.end + 1) + entry


def compute_normalized_weights(terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The share that each occurrence has in its entry's BM25 score against itself; never 0."""
    lengths = np.bincount(entries)
    keys = terms.astype(np.int64) * len(lengths) + entries
    keys, postings, counts = np.unique(keys, return_inverse=True, return_counts=True)
    holders = np.bincount(keys // len(lengths))[terms]
    entry_count = np.count_nonzero(lengths)
    rarity = np.log1p((entry_count - holders + 0.5) / (holders + 0.5))
    damping = K1 * (1 - B + B * lengths[entries] / (len(entries) / entry_count))
    weights = rarity * (K1 + 1) / (counts[postings] + damping)
    return weights / np.bincount(entries, weights)[entries]


def compute_entry_weights(entries: DataFrame) -> DataFrame:
    """``score_shares`` for a collection of any size, with a row per ``entry`` and its ``terms``.

    Gives each entry that has terms their ``weights``, in the same order.
    """
    entries = entries.withColumn("length", size("terms"))
    entry_count, total = entries.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    postings = (
        entries.select("entry", "length", posexplode("terms").alias("at", "term"))
        .groupBy("entry", "length", "term")
        .agg(collect_list("at").alias("places"))
    )
    holders = postings.groupBy("term").agg(count("*").alias("holders"))
    rarity = log1p((entry_count - col("holders") + 0.5) / (col("holders") + 0.5))
    damping = K1 * (
        1 - B + B * col("length") / (total / entry_count if entry_count else 1)
    )
    weight = rarity * (K1 + 1) / (size("places") + damping)
    weighed = (
        lookup_join(postings, holders, "term", "inner")
        .withColumn("weight", weight)
        .select("entry", "weight", explode("places").alias("at"))
        .groupBy("entry")
        .agg(
            sort_array(collect_list(struct("at", "weight")))["weight"].alias("weights")
        )
    )
    # Summed in the order of the terms, the score doesn't depend on how rows were shuffled.
    own_score = aggregate("weights", lit(0.0), lambda score, each: score + each)
    shares = bind_once(
        own_score, lambda score: transform("weights", lambda each: each / score)
    )
    return weighed.select("entry", shares.alias("weights"))
