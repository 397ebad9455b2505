"""Extract the main text of web pages by detecting the template shared by each host's pages.

The token streams (words and markup) of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by these repeats are treated as site template and removed. Two cases need
extra handling. Article text also repeats, in copies and quotations, so a repeat counts as template only if its layout
slot is mostly repeated content or if it appears on nearly every page. Ads and comments are often unique, so the
remaining blocks are narrowed down to the article using the page's own markup.

A host that is too large for one task is partitioned into shards. Shards count substrings by their 64-bit hashes, and
every count is aggregated over the whole host before a threshold is applied, so the output is independent of sharding.
Most substrings occur on only one page. Short fingerprints are aggregated first to avoid shuffling their full hashes.
Each shard emits compact intermediate state with its counts, so that the next pass does not have to recompute it.
"""

from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    slice_by_bytes,
    sanitize_text,
)
from frontage.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, Element, Page
from frontage.llm.ragged import Ragged, bounds_of, ranges, run_starts
from frontage.llm.suffix_array import RepeatedSubstrings
from frontage.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    PartialCounts,
    aggregate_host_totals,
    read_shard_state,
    lookup_totals,
)
from frontage.llm.words import (
    mix64,
    normalize_lines,
    hash_windows,
    hash_windows_at,
    hash_words,
    hash_words_by_line,
)
from frontage.operators.joins import Lookup, join_lookup
from frontage.operators.rows import ensure_min_partitions, union_all, top_n_per_key
from frontage.runtime import ship_library, get_shuffle_partitions

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
UNIQUE, IN_TEMPLATE_SLOT, SITE_WIDE = 0, 1, 2
# Host-level aggregations, in execution order. Each depends on the totals of the previous ones.
AGGREGATION_STEPS = ("pages", "originals", "slots")
# Maps each cross-shard aggregation to the totals that the next pass reads. Saved shard state replaces earlier totals.
SHARD_AGGREGATION_STEPS = {
    "fingerprints": ["fingerprints"],
    "pages": ["pages"],
    "originals": ["pages", "originals"],
    "slots": ["slots"],
}
# A substring's fingerprint is the minimum hash of this many overlapping windows, so adjacent substrings often share it.
FINGERPRINT_PARTS = 3
# Sentinel key for the total number of original pages in a host.
ALL_PAGES_KEY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template detection.

    A block is repeated if shared substrings of ``repeat_tokens`` tokens cover ``block_share`` of it. It is template
    if repeated blocks make up ``slot_share`` of its layout slot, or if it appears on ``site_share`` of the pages and
    on at least ``site_pages``. Only original pages, those with at least ``own_words`` tokens outside shared
    substrings, are counted, so duplicate pages do not inflate the counts.

    A host with more than ``shard_bytes`` of HTML is split into shards of about that size. This does not affect results.
    """

    repeat_tokens: int = 8
    block_share: float = 0.8
    slot_share: float = 0.5
    site_share: float = 0.8
    site_pages: int = 6
    own_words: int = 12
    shard_bytes: int = 2 * 2**20


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` for every row, including duplicates.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed. A page with no main
    text or with null HTML yields an empty string. A page whose URL has no host is processed independently.
    """
    spark = pages.sparkSession
    ship_library(spark)
    host = F.coalesce(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        host.alias("host"),
    )
    shard_counts = rows.groupBy("host").agg(
        F.ceil(F.sum(F.octet_length("html") + 100) / settings.shard_bytes).alias(
            "shards"
        )
    )
    shard_counts = Lookup.of(shard_counts.filter("shards > 1"))
    is_sharded = F.col("shards").isNotNull() & (F.col("host") != "")
    unsharded = join_lookup(rows, shard_counts, ["host"], "url").filter(~is_sharded)
    # On this path only pages without a host span multiple shards, and they are never compared with each other.
    shard = F.pmod(F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _extract_shard(batches, settings)

    partitioned = (
        unsharded.withColumn("shard", shard)
        .drop("shards")
        .repartition(get_shuffle_partitions(spark), "host", "shard")
    )
    texts = partitioned.groupBy("host", "shard").applyInArrow(
        extract, "page_id long, url string, text string"
    )
    if not shard_counts.size_bytes:
        return texts

    rows = ensure_min_partitions(rows).withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws("/", "host", "html"), 256))
    )
    sharded = join_lookup(rows, shard_counts, ["host"], "url", "inner").filter(
        is_sharded
    )
    classified = join_lookup(
        sharded,
        _classify_blocks_across_shards(sharded, settings),
        ["digest"],
        "url",
        sample_from=rows,
    )
    classified = classified.select("page_id", "url", "html", "verdicts")
    return texts.unionByName(
        map_arrow_batches(classified, _extract_classified_pages, texts.schema)
    )


def _extract_shard(
    batches: Iterator[pa.RecordBatch], settings: TemplateSettings
) -> Iterator[pa.RecordBatch]:
    """Extract the main text of every row in a shard.

    Duplicate rows are counted rather than buffered, because a shard may contain arbitrarily many of them.
    """
    row_counts = Counter()
    for batch in batches:
        row_counts.update(
            zip(
                *(
                    batch[column].to_pylist()
                    for column in ("host", "page_id", "url", "html")
                )
            )
        )
    pages = {source: Page(source) for *_, source in row_counts}
    if any(host for host, *_ in row_counts):
        verdicts = classify_template_blocks(list(pages.values()), settings)
    else:
        verdicts = [[UNIQUE] * len(page.blocks) for page in pages.values()]
    texts = {
        source: main_text(page, page_verdicts)
        for (source, page), page_verdicts in zip(pages.items(), verdicts)
    }
    for chunk in batched(row_counts.elements(), 1000):
        _, page_ids, urls, sources = zip(*chunk)
        yield pa.record_batch(
            [page_ids, urls, [texts[source] for source in sources]], EXTRACTED_SCHEMA
        )


def _extract_classified_pages(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            page_ids, urls, sources, verdicts = (
                column.to_pylist() for column in batch[row_slice].columns
            )
            texts = {
                source: main_text(Page(source), list(page_verdicts))
                for source, page_verdicts in set(zip(sources, verdicts))
            }
            yield pa.record_batch(
                [page_ids, urls, [texts[source] for source in sources]],
                EXTRACTED_SCHEMA,
            )


def _classify_blocks_across_shards(
    rows: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the ``digest`` and ``verdicts`` (one byte per block) of each distinct page.

    The compressed blocks are shuffled once, and every aggregation pass reuses that shuffle output.
    """
    shard_keys = ["host", "shard"]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    parsed_schema = "host string, shards long, digest binary, slots array<long>, texts binary, text_bytes long"
    parsed = map_arrow_batches(
        rows.select("host", "shards", "digest", "html"),
        _parse_distinct_pages,
        parsed_schema,
    )
    partitioned = parsed.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), "shards")
    ).repartition(num_partitions, *shard_keys)
    pages = top_n_per_key(partitioned, [*shard_keys, "digest"], ["digest"], 1)

    def run_first_pass(shard: pa.Table) -> pa.Table:
        return _run_shard_pass(shard.sort_by("digest"), [], settings)

    def build_next_pass(sums: list[DataFrame], output_schema: str) -> DataFrame:
        totals_by_step = dict(zip(SHARD_AGGREGATION_STEPS, sums))
        completed_steps = list(totals_by_step)

        def run_pass(shard: pa.Table, totals: pa.Table) -> pa.Table:
            step_totals = [
                totals.filter(pc.equal(totals["sum"], step)) for step in completed_steps
            ]
            return _run_shard_pass(shard.sort_by("digest"), step_totals, settings)

        # Each step's totals get their own shuffle, which later passes reuse without recomputing the aggregation.
        tagged_totals = (
            totals_by_step[step].withColumn("sum", F.lit(step))
            for step in SHARD_AGGREGATION_STEPS[completed_steps[-1]]
        )
        totals = union_all(
            df.repartition(num_partitions, *shard_keys) for df in tagged_totals
        )
        # Both sides share lineage, so re-alias one side's columns to avoid ambiguous references in the cogroup.
        shards = pages.toDF(*pages.columns).groupBy(*shard_keys)
        return shards.cogroup(totals.groupBy(*shard_keys)).applyInArrow(
            run_pass, output_schema
        )

    sums = [
        aggregate_host_totals(
            pages.groupBy(*shard_keys).applyInArrow(
                run_first_pass, PARTIAL_COUNTS_SCHEMA
            )
        )
    ]
    while len(sums) < len(SHARD_AGGREGATION_STEPS):
        sums.append(aggregate_host_totals(build_next_pass(sums, PARTIAL_COUNTS_SCHEMA)))
    return build_next_pass(sums, "digest binary, verdicts binary")


def _parse_distinct_pages(batches: Batches) -> Batches:
    """Parse pages into compressed blocks, deduplicating within each task so that duplicates do not skew one shard."""
    seen = set()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            digests = enumerate(batch["digest"][row_slice].to_pylist(), row_slice.start)
            if unseen := {
                digest: index for index, digest in digests if digest not in seen
            }:
                seen.update(unseen)
                new_rows = batch.take(list(unseen.values()))
                blocks = _compress_blocks(
                    [Page(source) for source in new_rows["html"].to_pylist()]
                )
                yield pa.record_batch(
                    {name: new_rows[name] for name in ("host", "shards", "digest")}
                    | blocks
                )


def _compress_blocks(pages: list[Page]) -> dict[str, pa.Array]:
    """Return each page's ``slots`` and compressed ``texts``, one line per block. Blocks never contain newlines."""
    texts = ["".join([f"{block.text}\n" for block in page.blocks]) for page in pages]
    lines = normalize_lines(pa.array(texts, pa.string()))
    return {
        "slots": _get_block_slots(pages).to_arrow(),
        "texts": pa.array(
            [pa.compress(page_lines, "zstd", asbytes=True) for page_lines in lines],
            pa.binary(),
        ),
        "text_bytes": pa.array(map(len, lines), pa.int64()),
    }


def _decompress_words(pages: pa.Table) -> Ragged:
    codec = pa.Codec("zstd")
    compressed = zip(pages["texts"].to_pylist(), pages["text_bytes"].to_pylist())
    return hash_words_by_line(
        b"".join(
            [
                codec.decompress(payload, size, asbytes=True)
                for payload, size in compressed
            ]
        )
    )


def _run_shard_pass(
    pages: pa.Table, sums: list[pa.Table], settings: TemplateSettings
) -> pa.Table:
    """Return a shard's partial counts for the next aggregation step, or its verdicts after the final step.

    ``sums`` holds the totals of the completed steps. Shard state is positional, so every pass must receive the pages
    in the same order.
    """
    host, shard, num_shards = (
        pages[name][0].as_py() for name in ("host", "shard", "shards")
    )
    slots = Ragged.of_arrow(pages["slots"])
    totals_by_step = dict(zip(SHARD_AGGREGATION_STEPS, sums))
    if "slots" in totals_by_step:
        slot_totals = lookup_totals(_slot_keys(slots)[0], totals_by_step["slots"])
        verdicts = _confirm_template_blocks(
            read_shard_state(totals_by_step["slots"]), slots, slot_totals, settings
        )
        return pa.table({"digest": pages["digest"], "verdicts": verdicts.to_binary()})
    stream = _TokenStream.of(slots, _decompress_words(pages), settings.repeat_tokens)
    return _next_partial_counts(stream, num_shards, totals_by_step, settings).sent(
        host, shard, num_shards
    )


def classify_template_blocks(
    pages: list[Page], settings: TemplateSettings
) -> list[list[int]]:
    """Classify each block of a host's distinct pages as ``UNIQUE``, ``IN_TEMPLATE_SLOT`` or ``SITE_WIDE``."""
    texts = pa.array(
        [block.text for page in pages for block in page.blocks], pa.string()
    )
    stream = _TokenStream.of(
        _get_block_slots(pages), hash_words(texts), settings.repeat_tokens
    )
    classifier = _classify_blocks(
        stream,
        RepeatedSubstrings.among(stream.by_page, settings.repeat_tokens),
        settings,
    )
    result = next(classifier)
    for _ in AGGREGATION_STEPS:
        result = classifier.send(result.counts)
    return [page_verdicts.tolist() for page_verdicts in result]


def _get_block_slots(pages: list[Page]) -> Ragged:
    return Ragged.of_lists(
        [[block.element.slot for block in page.blocks] for page in pages], np.int64
    )


@dataclass(frozen=True)
class _TokenStream:
    """The tokens of a set of pages, grouped by block and by page, with the ``slots`` of each page's blocks."""

    by_block: Ragged
    by_page: Ragged
    slots: Ragged

    @classmethod
    def of(cls, slots: Ragged, block_words: Ragged, repeat_tokens: int) -> Self:
        # Pad each block's words with slot tokens on both sides, so that even a short block reaches the repeat length.
        block_sizes = np.maximum(block_words.lengths + 2, repeat_tokens)
        by_block = Ragged(
            np.repeat(slots.values.view(np.uint64), block_sizes), bounds_of(block_sizes)
        )
        by_block.values[ranges(by_block.bounds[:-1] + 1, block_words.lengths)] = (
            block_words.values
        )
        return cls(
            by_block, Ragged(by_block.values, by_block.bounds[slots.bounds]), slots
        )

    def fingerprints(self, length: int, num_bits: int) -> tuple[Ragged, np.ndarray]:
        """Compute ``num_bits``-bit fingerprints of all substrings of ``length`` tokens.

        Return the start offsets, grouped into runs that share a page and a fingerprint, and each run's fingerprint.
        """
        window_counts = np.maximum(self.by_page.lengths - length + 1, 0)
        starts = ranges(self.by_page.bounds[:-1], window_counts)
        num_parts = min(FINGERPRINT_PARTS, length)
        hashes = hash_windows(self.by_page.values, length - num_parts + 1)
        num_windows = max(len(hashes) - num_parts + 1, 0)
        min_hashes = reduce(
            np.minimum,
            (hashes[offset : offset + num_windows] for offset in range(num_parts)),
        )[starts]
        is_boundary = np.append(run_starts(min_hashes), True)
        is_boundary[bounds_of(window_counts)] = True
        bounds = np.flatnonzero(is_boundary)
        return Ragged(starts, bounds), mix64(min_hashes[bounds[:-1]]) & np.uint64(
            2**64 - 2 ** (64 - num_bits)
        )

    def repeats_at(self, starts: np.ndarray, length: int) -> RepeatedSubstrings:
        """Return the substrings that begin at ``starts``, identified by their hashes."""
        _, substring_ids = np.unique(
            hash_windows_at(self.by_page.values, length, starts), return_inverse=True
        )
        page_indices = Ragged(
            starts, np.searchsorted(starts, self.by_page.bounds)
        ).rows()
        return RepeatedSubstrings(
            length, len(self.by_page.values), starts, substring_ids, page_indices
        )


def _next_partial_counts(
    stream: _TokenStream,
    num_shards: int,
    totals_by_step: dict[str, pa.Table],
    settings: TemplateSettings,
) -> PartialCounts:
    """Return a shard's next partial counts: first for the fingerprint prefilter, then from :func:`_classify_blocks`.

    The prefilter selects substrings that may repeat. Equal substrings have equal fingerprints, so there are no false
    negatives. False positives are resolved by counting on the full hash.
    """
    if "pages" in totals_by_step:
        starts = np.cumsum(read_shard_state(totals_by_step["pages"]))
    else:
        num_bits = (2 * num_shards * settings.shard_bytes).bit_length()
        runs, fingerprints = stream.fingerprints(settings.repeat_tokens, num_bits)
        if not totals_by_step:
            return PartialCounts(*np.unique(fingerprints, return_counts=True))
        keys, key_indices = np.unique(fingerprints, return_inverse=True)
        is_candidate = (lookup_totals(keys, totals_by_step["fingerprints"]) >= 2)[
            key_indices
        ]
        starts = runs.values[np.repeat(is_candidate, runs.lengths)]

    classifier = _classify_blocks(
        stream, stream.repeats_at(starts, settings.repeat_tokens), settings
    )
    partial_counts = replace(next(classifier), memo=np.diff(starts, prepend=0))
    for step in AGGREGATION_STEPS[: len(totals_by_step) - 1]:
        partial_counts = classifier.send(
            lookup_totals(partial_counts.keys, totals_by_step[step])
        )
    return partial_counts


def _classify_blocks(
    stream: _TokenStream, repeats: RepeatedSubstrings, settings: TemplateSettings
) -> Generator[PartialCounts | Ragged, np.ndarray, None]:
    """Yield partial counts for each of ``AGGREGATION_STEPS``, then each page's verdicts.

    The caller must send back the host-level totals after each step.
    """
    counts = repeats.page_counts(np.ones(len(stream.by_page), bool))
    keys = np.empty(len(counts), np.uint64)
    keys[repeats.substrings] = hash_windows_at(
        stream.by_page.values, repeats.length, repeats.starts
    )
    is_shared = (yield PartialCounts(keys, counts)) >= 2

    shared_tokens = repeats.covered_between(
        stream.by_page.bounds, is_shared[repeats.substrings]
    )
    is_original = stream.by_page.lengths - shared_tokens >= settings.own_words
    doc_freq = repeats.page_counts(is_original)
    totals = yield PartialCounts(
        np.append(keys[is_shared], ALL_PAGES_KEY),
        np.append(doc_freq[is_shared], is_original.sum()),
    )
    doc_freq[is_shared], num_originals = totals[:-1], totals[-1]

    block_bounds = stream.by_block.bounds
    block_sizes = stream.by_block.lengths
    is_repeated, is_site_wide = (
        repeats.covered_between(
            block_bounds, (doc_freq >= min_pages)[repeats.substrings]
        )
        >= settings.block_share * block_sizes
        for min_pages in (
            2,
            max(settings.site_pages, settings.site_share * num_originals),
        )
    )
    provisional_verdicts = np.select(
        [is_site_wide, is_repeated], [SITE_WIDE, IN_TEMPLATE_SLOT], UNIQUE
    )
    slot_keys, slot_indices = _slot_keys(stream.slots)
    token_counts = np.append(
        np.bincount(slot_indices, block_sizes * is_repeated),
        np.bincount(slot_indices, block_sizes),
    )
    slot_totals = yield PartialCounts(slot_keys, token_counts, provisional_verdicts)
    yield _confirm_template_blocks(
        provisional_verdicts, stream.slots, slot_totals, settings
    )


def _slot_keys(slots: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the aggregation keys of the distinct slots, and each block's index into those slots.

    A slot's repeated token count is keyed by its hash, and its total token count by the hash's bitwise complement.
    """
    hashes, slot_indices = np.unique(slots.values.view(np.uint64), return_inverse=True)
    return np.append(hashes, ~hashes), slot_indices


def _confirm_template_blocks(
    provisional_verdicts: np.ndarray,
    slots: Ragged,
    slot_totals: np.ndarray,
    settings: TemplateSettings,
) -> Ragged:
    """Return each page's final verdicts. A block stays ``IN_TEMPLATE_SLOT`` only if its slot is mostly repeated."""
    repeated_tokens, total_tokens = np.split(slot_totals, 2)
    in_template_slot = (repeated_tokens >= settings.slot_share * total_tokens)[
        _slot_keys(slots)[1]
    ]
    verdicts = np.where(
        in_template_slot | (provisional_verdicts == SITE_WIDE),
        provisional_verdicts,
        UNIQUE,
    )
    return Ragged(verdicts.astype(np.uint8), slots.bounds)


def main_text(page: Page, verdicts: list[int]) -> str:
    """Return the text from the headline to the end of the article, excluding template and boilerplate blocks."""
    boilerplate = _find_boilerplate(page)
    eligible_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.element not in boilerplate
        and not (block.is_link and block.element.tag not in HEADING_TAGS | {"p"})
    ]
    unique_indices = [index for index in eligible_indices if verdicts[index] == UNIQUE]
    if not unique_indices:
        return ""
    headline_index = next(
        (index for index in unique_indices if page.blocks[index].element.tag == "h1"),
        None,
    )
    containers = _find_content_containers(page, unique_indices, headline_index)
    start = (
        containers[0].first
        if headline_index is None
        else min(headline_index, containers[0].first)
    )
    return "\n".join(
        page.blocks[index].text
        for index in eligible_indices
        if start <= index < containers[-1].end
        and (
            verdicts[index] == UNIQUE
            or (
                verdicts[index] != SITE_WIDE
                and _is_plain_prose(page.blocks[index].element, containers)
            )
        )
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants, exempting page-level wrappers and article headlines."""
    text_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    landmark = next(
        (
            element
            for element in page.elements
            if element.tag in ("h1", "main", "article")
        ),
        None,
    )
    boilerplate, article_elements = set(), set()
    for element in page.elements:
        is_in_article = element.parent in article_elements
        if is_in_article or element.tag == "article":
            article_elements.add(element)
        if element.parent in boilerplate or (
            is_in_article and element.tag == "article"
        ):
            boilerplate.add(element)
        elif element.is_furniture:
            contains_most_text = (
                2 * (text_offsets[element.end] - text_offsets[element.first])
                > text_offsets[-1]
            )
            contains_landmark = (
                landmark is not None
                and element.first <= landmark.first < landmark.end <= element.end
            )
            is_wrapper = contains_most_text and (
                element.tag == "form"
                or (contains_landmark and element.tag in CONTAINER_TAGS)
            )
            starts_with_headline = (
                element.end > element.first
                and page.blocks[element.first].element.tag == "h1"
            )
            if not (is_wrapper or (is_in_article and starts_with_headline)):
                boilerplate.add(element)
    return boilerplate


def _find_content_containers(
    page: Page, unique_indices: list[int], headline_index: int | None
) -> list[Element]:
    """Return the elements that contain the main content.

    Prefer the article element, then the headline's container if prose follows in it, then the container with the most
    unique text after the headline. The last two cases also include the other containers in the same slot.
    """
    nearest_article = {None: None}
    nearest_container = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
        nearest_container[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    article_chars = Counter()
    container_chars = Counter()
    paragraph_counts = Counter()
    for block in (
        page.blocks[index] for index in unique_indices if index >= (headline_index or 0)
    ):
        article_chars[nearest_article[block.element]] += len(block.text)
        container_chars[nearest_container[block.element]] += len(block.text)
        paragraph_counts[nearest_container[block.element]] += (
            block.element.tag == "p" and not block.element.is_named
        )

    headline = None if headline_index is None else page.blocks[headline_index].element
    if article := nearest_article[headline] or max(
        article_chars, key=article_chars.get
    ):
        return [article]
    h1_container = nearest_container[headline]
    largest = max(container_chars, key=container_chars.get)
    has_prose = (
        paragraph_counts[h1_container] >= 2
        or 2 * paragraph_counts[h1_container] * container_chars[h1_container]
        >= container_chars[largest]
    )
    slot = (h1_container if has_prose else largest).slot
    return [container for container in container_chars if container.slot == slot]


def _is_plain_prose(element: Element, containers: list[Element]) -> bool:
    """Return whether ``element`` is in one of ``containers`` with no other container or named element in between."""
    while element.tag not in CONTAINER_TAGS and not element.is_named:
        element = element.parent
    return element in containers
