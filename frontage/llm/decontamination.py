"""Benchmark contamination detection using BM25 retrieval followed by a question and answer overlap check.

Benchmark items are split into segments, which form the entries of a BM25 index. Each document is split into passages
that overlap by one segment length, so a copied segment is fully contained in some passage. Each passage is a query,
and a retrieved item is a match if the text around the passage also overlaps enough with its question and answer.
An item also matches if the document shares a long n-gram with it. Such a quote may cover too little of any segment
to retrieve it, so these n-grams are indexed separately.

Case, punctuation and whitespace are ignored. Null or empty documents are clean, as are all documents if there are
no items. Rows are evaluated independently, so duplicate rows and null ids need no special handling. A null question
or answer is treated as empty, and items are deduplicated.

An item shorter than ``min_item_words`` matches only if its full question is followed by its full answer, directly
or after one of ``ANSWER_PREFIXES``. Short items that lack a question or an answer cannot leak an answer, so they are
skipped and their count is logged as a warning.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    make_text_udf,
    slice_by_bytes,
    sanitize_text,
)
from frontage.llm.bm25 import BlockMaxIndex, with_impacts
from frontage.llm.corpus import content_hash
from frontage.llm.phrases import PhraseIndex
from frontage.llm.ragged import Ragged, bounds_of, window_coverage_mask
from frontage.llm.words import hash_ngrams, hash_windows, hash_words
from frontage.operators.joins import join_lookup
from frontage.operators.rows import ensure_min_partitions, union_all, deduplicate_by_key
from frontage.runtime import materialize, materialize_with, stored

CONTAMINATION_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
CONTAMINATION_MATCHES_DDL = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
ANSWER_PREFIXES = ("A:", "Answer:", "The answer is")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Retrieval and matching parameters for contamination detection.

    A term is an n-gram of ``term_words`` words; bigrams keep the posting lists of common words short.
    Overlap is the fraction of a question's or answer's words covered by n-grams of ``overlap_words`` words that also
    occur in the document. A question of at least ``telling_words`` words matches without its answer if its overlap
    reaches ``question_alone``. Any ``quote_words`` consecutive words of an item are a match, regardless of overlap.
    The index is built and broadcast in shards of about ``shard_words`` words, with one corpus scan per shard.
    """

    term_words: int = 2
    segment_terms: int = 32
    passage_terms: int = 128
    min_score: float = 0.5
    overlap_words: int = 3
    min_question_overlap: float = 0.7
    min_answer_overlap: float = 0.5
    question_alone: float = 0.9
    telling_words: int = 13
    min_item_words: int = 8
    shard_words: int = 1_000_000
    quote_words: int = 13


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` at its last "Answer:" or question mark, or else after 75% of its words."""
    by_delimiter = [
        F.regexp_extract(sanitize_text(), r"(?is)^(.*)(?:\banswer:|\?)(.*)$", group)
        for group in (1, 2)
    ]
    words = F.split(F.trim(sanitize_text()), r"\s+")
    question_length = F.ceil(F.size(words) * 0.75).cast("int")
    by_length = [
        F.slice(words, 1, question_length),
        F.slice(words, question_length + 1, F.size(words)),
    ]
    parts = (
        F.when(by_delimiter[0] != "", part).otherwise(F.array_join(fallback, " "))
        for part, fallback in zip(by_delimiter, by_length)
    )
    return items.select("item_id", *parts).toDF("item_id", "question", "answer")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the item id, BM25 score and both overlaps, sorted by item id.

    ``items`` must have a bigint ``item_id``, a ``question`` and an ``answer``. An empty part has an overlap of 1.
    """
    return _with_contamination_matches(
        docs.select("doc_id", "text"), items, settings
    ).select("row.doc_id", "leaks")


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the uncontaminated rows with all their columns. No text is shuffled if the index has a single shard."""
    return (
        _with_contamination_matches(docs, items, settings)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _with_contamination_matches(
    docs: DataFrame, items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    docs = ensure_min_partitions(docs)
    searches = _iter_shard_searches(items, settings)
    first_search = next(searches, F.array().cast(CONTAMINATION_MATCHES_DDL))
    digest = content_hash().alias("digest")
    shard_matches = (
        docs.select(digest, search.alias("more")).filter("size(more) > 0")
        for search in searches
    )
    stored_matches = [
        stored(deduplicate_by_key(matches, "digest")) for matches in shard_matches
    ]
    rows = docs.select(F.struct("*").alias("row"), digest, first_search.alias("leaks"))
    if not stored_matches:
        return rows
    extra_matches = (
        union_all(stored_matches)
        .groupBy("digest")
        .agg(F.expr("flatten(collect_list(more)) AS more"))
    )
    rows = join_lookup(rows, extra_matches, ["digest"], "row.doc_id")
    return rows.withColumn(
        "leaks", F.expr("array_sort(concat(leaks, coalesce(more, array())))")
    )


def _iter_shard_searches(
    items: DataFrame, settings: DecontaminationSettings
) -> Iterator[Column]:
    """Yield one column expression per index shard that finds the shard's items in a row's text."""
    parts = (sanitize_text(part).alias(part) for part in ("question", "answer"))
    items = items.select(F.col("item_id").cast("long"), *parts).distinct()
    hashed_schema = (
        "item_id long, asked int, words array<long>, segments array<array<long>>"
    )
    hashed = map_arrow_batches(items, partial(_hash_items, settings), hashed_schema)
    is_short = F.size("words") < max(settings.min_item_words, settings.term_words)
    is_skipped = is_short & F.expr("asked IN (0, size(words))")
    hashed = hashed.withColumns(
        {"item": F.monotonically_increasing_id(), "is_short": is_short}
    )
    indexed_word_count = F.sum(F.when(~is_skipped, F.size("words")))
    hashed, metrics = materialize_with(
        hashed, words=indexed_word_count, phrases=F.count_if(is_skipped)
    )
    if metrics["phrases"]:
        log.warning(
            "short items left out for lack of a question or an answer: %d",
            metrics["phrases"],
        )
    if not metrics["words"]:
        return

    hashed = hashed.filter(~is_skipped)
    segments = hashed.filter("NOT is_short").selectExpr(
        "item", "posexplode(segments) AS (segment, terms)"
    )
    entries = materialize(
        with_impacts(segments.selectExpr("struct(item, segment) AS entry", "terms"))
    )
    num_shards = math.ceil(metrics["words"] / settings.shard_words)
    for shard in range(num_shards):
        in_shard = f"pmod(xxhash64(item), {num_shards}) = {shard}"
        shard_items = hashed.filter(in_shard).drop("segments").toArrow().sort_by("item")
        if len(shard_items):
            shard_entries = (
                entries.select("entry.item", "terms", "impacts")
                .filter(in_shard)
                .toArrow()
            )
            yield make_text_udf(
                items.sparkSession,
                _IndexShard(settings, shard_items, shard_entries).leaks_in,
                CONTAMINATION_MATCHES_DDL,
            )(sanitize_text())


def _hash_items(settings: DecontaminationSettings, batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_bytes(batch["question"], batch["answer"]):
            questions, answers = hash_words(batch["question"][rows]), hash_words(
                batch["answer"][rows]
            )
            item_words = [np.concatenate(parts) for parts in zip(questions, answers)]
            segments = [_split_into_segments(words, settings) for words in item_words]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"][rows],
                    "asked": questions.lengths.astype(np.int32),
                    "words": pa.array(
                        [words.view(np.int64) for words in item_words],
                        pa.list_(pa.int64()),
                    ),
                    "segments": pa.array(segments, pa.list_(pa.list_(pa.int64()))),
                }
            )


def _split_into_segments(
    item_words: np.ndarray, settings: DecontaminationSettings
) -> list[np.ndarray]:
    terms = hash_windows(item_words, settings.term_words).view(np.int64)
    return np.array_split(terms, max(math.ceil(len(terms) / settings.segment_terms), 1))


class _IndexShard:
    """Search indexes for one shard of items, with the word hashes needed for the overlap check."""

    def __init__(
        self, settings: DecontaminationSettings, items: pa.Table, entries: pa.Table
    ):
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.item_words = _to_unsigned_hashes(items["words"])
        self.item_of_entry = np.searchsorted(
            items["item"].to_numpy(), entries["item"].to_numpy()
        )
        self.index = None
        if len(entries):
            self.index = BlockMaxIndex.of(
                _to_unsigned_hashes(entries["terms"]),
                Ragged.of_arrow(entries["impacts"]).values,
            )
        entry_counts = np.bincount(self.item_of_entry, minlength=len(items))
        self.entries_of_item = Ragged(
            np.argsort(self.item_of_entry), bounds_of(entry_counts)
        )
        ngrams = hash_ngrams(self.item_words, settings.quote_words)
        self.quotes = PhraseIndex(settings.quote_words, ngrams.values, ngrams.rows())
        self.short_items = self._spelled_out(
            np.flatnonzero(items["is_short"].to_numpy())
        )

    def _spelled_out(self, items: np.ndarray) -> list[PhraseIndex]:
        """Build one exact-match index per phrase length, covering each item with and without an answer prefix."""
        prefixes = hash_words(pa.array(["", *ANSWER_PREFIXES]))
        hashes = defaultdict(list)
        item_indices = defaultdict(list)
        for item, prefix in product(items, prefixes):
            phrase = np.insert(self.item_words[item], self.asked[item], prefix)
            hashes[len(phrase)].extend(hash_windows(phrase, len(phrase)))
            item_indices[len(phrase)].append(item)
        return [
            PhraseIndex(
                length, np.array(hashes[length]), np.array(item_indices[length])
            )
            for length in hashes
        ]

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        text_words = hash_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for row, item, *scores in self._leaks(text_words):
            item_id = self.item_ids[item]
            best_matches[row][item_id] = max(
                best_matches[row].get(item_id, ()), (item_id, *scores)
            )
        return pa.array(
            [
                sorted(matches.values(), key=_nulls_first_key)
                for matches in best_matches
            ],
            pa.list_(CONTAMINATION_MATCH_TYPE),
        )

    def _leaks(
        self, text_words: Ragged
    ) -> Iterator[tuple[int, int, float, float, float]]:
        """Yield (row, item, score, question overlap, answer overlap) per match. A (row, item) pair may repeat."""
        matched = {
            (row, item)
            for phrase_index in self.short_items
            for row, _, item in phrase_index.search(text_words)
        }
        yield from ((row, item, 1.0, 1.0, 1.0) for row, item in matched)
        if self.index is None:
            return
        for row, start, item, score in self._retrieve(text_words):
            overlaps = self._overlaps(item, self._around(text_words[row], start, item))
            if self._is_leak(*overlaps, self.asked[item]):
                matched.add((row, item))
                yield row, item, score, *overlaps
        for row, start, item in self.quotes.search(text_words):
            if (row, item) not in matched:
                context = self._around(text_words[row], start, item)
                score = self.index.best_score(
                    hash_windows(context, self.settings.term_words),
                    self.entries_of_item[item],
                )
                yield row, item, score, *self._overlaps(item, context)

    def _retrieve(self, text_words: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, passage word offset, item, score) for every segment retrieved by a passage."""
        terms = hash_ngrams(text_words, self.settings.term_words)
        stride = self.settings.passage_terms - self.settings.segment_terms
        first_passage = bounds_of(terms.lengths // stride + 1)
        positions, term_ids = self.index.look_up(terms.values)
        rows = np.searchsorted(terms.bounds, positions, "right") - 1
        passage_in_row, offset = np.divmod(positions - terms.bounds[rows], stride)
        passages = first_passage[rows] + passage_in_row
        also_in_previous = (passage_in_row > 0) & (offset < self.settings.segment_terms)
        queries = np.concatenate([passages, passages[also_in_previous] - 1])
        term_ids = np.concatenate([term_ids, term_ids[also_in_previous]])
        for passage, entry, score in self.index.search(
            queries, term_ids, self.settings.min_score
        ):
            row = np.searchsorted(first_passage, passage, "right") - 1
            yield row, (passage - first_passage[row]) * stride, self.item_of_entry[
                entry
            ], score

    def _around(self, text: np.ndarray, start: int, item: int) -> np.ndarray:
        margin = len(self.item_words[item])
        return text[
            max(start - margin, 0) : start + self.settings.passage_terms + margin
        ]

    def _overlaps(self, item: int, text: np.ndarray) -> list[float]:
        bounds = (0, self.asked[item], len(self.item_words[item]))
        return [
            self._overlap(self.item_words[item][start:end], text)
            for start, end in pairwise(bounds)
        ]

    def _overlap(self, part: np.ndarray, text: np.ndarray) -> float:
        if len(part) == 0:
            return 1.0
        ngram_size = min(self.settings.overlap_words, len(part))
        is_shared = np.isin(
            hash_windows(part, ngram_size), hash_windows(text, ngram_size), kind="sort"
        )
        return float(
            window_coverage_mask(
                np.flatnonzero(is_shared), ngram_size, len(part)
            ).mean()
        )

    def _is_leak(
        self, question_overlap: float, answer_overlap: float, question_length: int
    ) -> bool:
        settings = self.settings
        both_match = (
            question_overlap >= settings.min_question_overlap
            and answer_overlap >= settings.min_answer_overlap
        )
        return both_match or (
            question_overlap >= settings.question_alone
            and question_length >= settings.telling_words
        )


def _to_unsigned_hashes(column: pa.ChunkedArray) -> Ragged:
    signed = Ragged.of_arrow(column)
    return Ragged(signed.values.view(np.uint64), signed.bounds)


def _nulls_first_key(leak: tuple) -> tuple:
    return leak[0] is not None, leak[0]
