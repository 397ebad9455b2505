"""BM25 inverted index with block-max WAND search (Ding and Suel, 2011) for all entries above a score threshold.

The cursors for a batch of queries advance in lockstep, so each step is a single vectorized operation.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frontage.llm.ragged import Ragged, bounds_of, distinct, ranges, run_starts
from frontage.llm.words import hash_to_bucket
from frontage.operators.joins import join_lookup
from frontage.runtime import materialize_with

# Fixed-point value of an entry's maximum score. Impacts are quantized to integers so bounds and sums are exact.
IMPACT_SCALE = 2**20


def with_impacts(entries: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Return the distinct ``terms`` and their BM25 ``impacts`` for each ``entry``, given its ``terms`` array.

    Impacts are normalized so that a query containing all of an entry's terms scores 1. The same threshold then
    applies regardless of entry length or term rarity.
    """
    entries, metrics = materialize_with(
        entries, entries=F.count("*"), length=F.avg(F.size("terms"))
    )
    postings = entries.selectExpr(
        "entry", "size(terms) AS length", "explode(terms) AS term"
    )
    postings = postings.groupBy("entry", "length", "term").agg(F.count("*").alias("tf"))
    postings = join_lookup(
        postings,
        postings.groupBy("term").agg(F.count("*").alias("df")),
        ["term"],
        "entry",
    )
    idf = F.log1p((metrics["entries"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / (metrics["length"] or 1))
    weighted = postings.withColumn(
        "weight", idf * F.col("tf") * (k1 + 1) / (F.col("tf") + length_norm)
    )
    impact = F.ceil(
        IMPACT_SCALE
        * F.col("weight")
        / F.sum("weight").over(Window.partitionBy("entry"))
    )
    scaled = weighted.withColumn("impact", impact)
    grouped = scaled.groupBy("entry").agg(
        F.expr("collect_list(struct(term, impact)) AS held")
    )
    return grouped.selectExpr("entry", "held.term AS terms", "held.impact AS impacts")


@dataclass(frozen=True)
class BlockMaxIndex:
    """Concatenated posting lists, sorted by the posting key ``term * stride + entry``."""

    terms: np.ndarray
    may_be_term: np.ndarray
    first_posting: np.ndarray
    term_max: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    block_last_key: np.ndarray
    block_max: np.ndarray
    stride: int

    @classmethod
    def of(cls, entry_terms: Ragged, impacts: np.ndarray, block_size: int = 32) -> Self:
        """Index the rows of :func:`with_impacts`, at least one of which must be non-empty. Entry ids are row indices."""
        terms, term_ids, lengths = np.unique(
            entry_terms.values, return_inverse=True, return_counts=True
        )
        stride = len(entry_terms) + 1
        keys = term_ids * stride + entry_terms.rows()
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        first_posting = bounds_of(lengths)[:-1]
        block_starts = np.flatnonzero(ranges(0, lengths) % block_size == 0)
        may_be_term = np.zeros(16 << len(terms).bit_length(), bool)
        may_be_term[hash_to_bucket(terms, len(terms).bit_length() + 4)] = True

        # Append a sentinel posting and block for cursors that advance past the last posting list.
        sentinel_key = len(terms) * stride
        return cls(
            terms=terms,
            may_be_term=may_be_term,
            first_posting=first_posting,
            term_max=np.maximum.reduceat(impacts, first_posting),
            keys=np.append(keys, sentinel_key),
            impacts=np.append(impacts, 0),
            block_last_key=np.append(
                np.maximum.reduceat(keys, block_starts), sentinel_key
            ),
            block_max=np.append(np.maximum.reduceat(impacts, block_starts), 0),
            stride=stride,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are in the index."""
        positions = np.flatnonzero(
            self.may_be_term.take(
                hash_to_bucket(hashes, len(self.terms).bit_length() + 4)
            )
        )
        term_ids = np.searchsorted(self.terms, hashes[positions]).clip(
            max=len(self.terms) - 1
        )
        found = self.terms[term_ids] == hashes[positions]
        return positions[found], term_ids[found]

    def best_score(self, hashes: np.ndarray, entries: np.ndarray) -> float:
        """Return the highest score among ``entries`` for a single query's term ``hashes``, with no threshold."""
        keys = distinct(self.look_up(hashes)[1]) * self.stride + entries[:, None]
        postings = np.searchsorted(self.keys, keys)
        return min(
            (self.impacts[postings] * (self.keys[postings] == keys)).sum(axis=1).max()
            / IMPACT_SCALE,
            1.0,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that meets ``threshold``. Query ``queries[i]`` contains term ``terms[i]``."""
        min_score = max(threshold * IMPACT_SCALE, 1)
        results = []
        queries, terms = np.divmod(
            distinct(queries * len(self.terms) + terms), len(self.terms)
        )
        entries = self.keys[self.first_posting[terms]] - terms * self.stride
        while True:
            queries, terms, entries = self._hopeful(queries, terms, entries, min_score)
            if len(queries) == 0:
                return results
            query_starts = np.flatnonzero(run_starts(queries))
            cursor_query = np.repeat(
                np.arange(len(query_starts)), np.diff(query_starts, append=len(queries))
            )

            # The pivot is the first entry at which the cumulative term upper bounds reach the threshold.
            cumulative_max = bounds_of(self.term_max[terms])
            pivots = entries[
                np.searchsorted(
                    cumulative_max, cumulative_max[query_starts] + min_score
                )
                - 1
            ]
            lagging = np.flatnonzero(entries <= pivots[cursor_query])
            query_idx = cursor_query[lagging]
            list_start = terms[lagging] * self.stride
            pivot_keys = list_start + pivots[query_idx]

            # Block maxima give a tighter upper bound. Score the pivot only if that bound meets the threshold.
            blocks = np.searchsorted(self.block_last_key, pivot_keys)
            block_ends = np.minimum(
                self.block_last_key[blocks] - list_start, self.stride - 1
            )
            is_candidate = (
                np.bincount(
                    query_idx, self.block_max[blocks] * (block_ends < self.stride - 1)
                )
                >= min_score
            )
            to_score = np.flatnonzero(is_candidate[query_idx])
            postings = np.searchsorted(self.keys, pivot_keys[to_score])
            scores = np.bincount(
                query_idx[to_score],
                self.impacts[postings] * (self.keys[postings] == pivot_keys[to_score]),
            )
            hits = np.flatnonzero(scores >= min_score)
            results += zip(
                queries[query_starts[hits]],
                pivots[hits],
                np.minimum(scores[hits] / IMPACT_SCALE, 1),
            )

            # If the pivot was pruned, no entry can qualify before the next block boundary or the next term's cursor.
            boundaries = entries.copy()
            boundaries[lagging] = block_ends + 1
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(boundaries, query_starts)
            )
            entries[lagging] = (
                self.keys[np.searchsorted(self.keys, list_start + targets[query_idx])]
                - list_start
            )

    def _hopeful(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        entries: np.ndarray,
        min_score: float,
    ) -> tuple:
        """Drop exhausted cursors and queries that cannot reach ``min_score``, then sort by query and entry."""
        is_active = entries < self.stride
        indices = np.flatnonzero(
            is_active
            & (np.bincount(queries, self.term_max[terms] * is_active) >= min_score)[
                queries
            ]
        )
        indices = indices[
            np.argsort(queries[indices] * self.stride + entries[indices], kind="stable")
        ]
        return queries[indices], terms[indices], entries[indices]
