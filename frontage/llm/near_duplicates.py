"""Detect near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts whose signatures match in a band share a bucket, and are joined by an edge
if the exact probability Jaccard similarity of their count-weighted shingles reaches the threshold.

Buckets are never expanded into all pairs. Each text is first verified against the most central text in its buckets,
which connects a cluster of near duplicates with one comparison per member. Texts still in different components are
then compared by signature, and each is verified against its best candidate, which connects chains. The remaining
candidate pairs are the expensive ones: texts that fall just below the threshold with many others. They are grouped
into neighbourhoods and verified in tiles, so that a text is shuffled once per tile rather than once per pair.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frontage.llm.batches import (
    Batches,
    map_arrow_batches,
    make_text_udf,
    slice_by_bytes,
    sanitize_text,
)
from frontage.llm.corpus import content_hash, fetch_texts
from frontage.llm.probminhash import (
    probability_jaccard,
    minhash_signatures,
    similarity_upper_bounds,
)
from frontage.llm.ragged import Ragged, bounds_of, run_starts
from frontage.llm.tiles import TileKernel, compare_in_tiles
from frontage.llm.words import hash_shingles, hash_words
from frontage.operators.components import connected_components, label_components
from frontage.operators.joins import join_lookup, salted_join, sparse_join
from frontage.operators.rows import (
    ensure_min_partitions,
    top_n_per_key,
    deduplicate_by_key,
)
from frontage.runtime import materialize, materialize_with, stored

# Pairs whose signature agreement is more than this many standard errors below the threshold are pruned unverified.
SIGNATURE_MARGIN = 4.5
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash and LSH parameters.

    With 36 bands of 7 registers, a pair with similarity 0.8 shares a bucket with probability 0.9998.

    ``block_size`` (in texts) and ``block_bytes`` are approximate limits on a tile's blocks. Neither affects results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_size: int = 7
    block_size: int = 256
    block_bytes: int = 2**22

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        std_dev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return self.registers * self.threshold - SIGNATURE_MARGIN * std_dev


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``kept`` flag.

    Exactly one document per cluster is kept: the one with the lowest id (nulls last), then the lowest text digest.
    Rows with the same id and text count as one document; rows that share only the id are separate documents. A text
    shorter than a shingle forms a single shingle. A text with no words matches only its exact duplicates, and null
    is treated as empty.
    """
    return _assign_clusters(docs, settings).select("doc_id", "class_id", "kept")


def deduplicate_documents(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row, with all its columns, for each cluster found by :func:`cluster_near_duplicates`."""
    duplicates = _assign_clusters(docs, settings).filter("NOT kept OR repeats > 1")
    duplicates = duplicates.select(
        F.struct("digest", _doc_id_hash().alias("holder")).alias("document"), "kept"
    )
    duplicates, metrics = materialize_with(duplicates, repeated=F.count_if("kept"))
    document_key = F.struct(
        content_hash().alias("digest"), _doc_id_hash().alias("holder")
    )
    rows = docs.select(document_key.alias("document"), F.struct("*").alias("row"))

    deduplicated = sparse_join(rows, duplicates.drop("kept"), ["document"], "anti")
    if metrics["repeated"]:
        repeated_rows = sparse_join(
            rows, duplicates.filter("kept"), ["document"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            top_n_per_key(repeated_rows, ["document"], [F.col("row").cast("string")], 1)
        )
    return deduplicated.select("row.*")


def _doc_id_hash() -> Column:
    return F.xxhash64("doc_id")


def _assign_clusters(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    docs = docs.select("doc_id", "text")
    signature_udf = make_text_udf(
        docs.sparkSession, partial(_compute_signatures, settings), "binary"
    )
    signature = signature_udf(sanitize_text()).alias("signature")
    doc_signatures = stored(
        ensure_min_partitions(docs).select(
            "doc_id", content_hash().alias("digest"), signature
        )
    )
    texts = deduplicate_by_key(doc_signatures, "digest").select(
        "digest", _doc_id_hash().alias("holder"), "signature"
    )
    # The generated ids are nondeterministic, so store them to keep them stable. Their values do not affect clusters.
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()))

    components = _find_components(docs, texts, settings)
    clusters = texts.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    documents = doc_signatures.groupBy("doc_id", "digest").agg(
        F.count("*").alias("repeats")
    )
    documents = stored(join_lookup(documents, clusters, ["digest"], "doc_id"))
    representatives = top_n_per_key(
        documents, ["component"], [F.asc_nulls_last("doc_id"), "digest"], 1
    )
    representatives = representatives.selectExpr(
        "component", "doc_id AS class_id", "xxhash64(digest) AS first_text"
    )
    clustered = join_lookup(documents, representatives, ["component"], "doc_id")
    return clustered.withColumn(
        "kept", F.expr("doc_id <=> class_id AND xxhash64(digest) = first_text")
    )


def _find_components(
    docs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one near duplicate."""
    members = stored(_get_bucket_members(texts, settings))
    candidates = stored(texts.join(members.select("node").distinct(), "node"))
    bodies = fetch_texts(
        docs, candidates.select("digest", "holder", "node"), _doc_id_hash()
    )
    bodies = stored(deduplicate_by_key(bodies.select("node", "text"), "node"))

    def label_candidates(components: DataFrame) -> DataFrame:
        joined = candidates.join(components, "node", "left")
        return joined.selectExpr(
            "node", "signature", "coalesce(component, node) AS component"
        )

    edges = _checked(_pairs_with_hubs(members), bodies, settings)
    components, large_buckets = connected_components(edges), members.filter(
        "size > 2"
    ).select("band", "bucket", "node")

    matches = _find_candidate_matches(
        large_buckets, label_candidates(components), settings
    )
    if matches.isEmpty():
        return components
    edges = edges.union(
        _checked(
            matches.groupBy("node").agg(F.max_by("partner", "agreement")),
            bodies,
            settings,
        )
    )
    components = connected_components(edges)

    matches = _find_candidate_matches(
        large_buckets.join(matches.select("node").distinct(), "node"),
        label_candidates(components),
        settings,
    )
    if matches.isEmpty():
        return components
    neighbourhoods = connected_components(
        matches.selectExpr("root AS a", "node AS b").distinct()
    ).toDF("node", "around")
    unresolved = stored(
        neighbourhoods.join(label_candidates(components), "node").join(bodies, "node")
    )
    block_fraction = F.greatest(
        F.lit(1 / settings.block_size), F.octet_length("text") / settings.block_bytes
    )
    tile_edges = _compare_across_components(
        unresolved,
        unresolved,
        "around",
        block_fraction,
        partial(_link_tile, settings),
        "a long, b long",
    )
    return connected_components(edges.union(tile_edges.distinct()))


def _get_bucket_members(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the nodes of every non-singleton LSH bucket, with the bucket ``size`` and node ``centrality``.

    Centrality is the sum of a node's bucket sizes. Each edit moves a near duplicate out of some of its cluster's large
    buckets, so centrality is highest for the text that is most similar to all the others.
    """
    bands = texts.filter("length(signature) > 0").selectExpr(
        "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
    )
    band_expr = (
        f"substring(signature, band * {settings.band_size} + 1, {settings.band_size})"
    )
    # Encode the band index in the bucket id (bucket % bands) to shuffle one less column.
    bucket_expr = f"shiftrightunsigned(xxhash64({band_expr}), {settings.bands.bit_length() + 1}) * {settings.bands} + band"
    bucketed = bands.selectExpr("node", f"{bucket_expr} AS bucket")
    shared_buckets = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return join_lookup(
        bucketed, shared_buckets, ["bucket"], "node", "inner"
    ).withColumns(
        {
            "band": F.col("bucket") % settings.bands,
            "centrality": F.sum("size").over(Window.partitionBy("node")),
        }
    )


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each node with the most central node across its buckets, and pair the nodes of every two-node bucket."""
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("hub")
    )
    with_hub = join_lookup(members, hubs, ["bucket"], "node")
    best_hubs = with_hub.groupBy("node", F.expr("if(size = 2, hub.node, NULL)")).agg(
        F.max("hub").node.alias("hub")
    )
    return best_hubs.filter("hub != node").select("hub", "node")


def _find_candidate_matches(
    members: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return, per tile, each matched ``node``, its best ``partner`` and its component ``root`` in the candidate graph."""
    member_metadata = stored(members.join(nodes.drop("signature"), "node"))
    kernel = partial(_select_tile_candidates, settings)
    output_schema = "node long, partner long, agreement int, root long"
    block_fraction = F.lit(1 / settings.block_size)
    return materialize(
        _compare_across_components(
            members.join(nodes, "node"),
            member_metadata,
            "bucket",
            block_fraction,
            kernel,
            output_schema,
        )
    )


def _compare_across_components(
    members: DataFrame,
    member_metadata: DataFrame,
    group: str,
    block_fraction: Column,
    kernel: TileKernel,
    output_schema: str,
) -> DataFrame:
    """Run ``kernel`` on tiles that cover every pair of members in the same ``group`` but different components.

    ``member_metadata`` is a stored table of the members, and ``block_fraction`` is the share of a block that one member
    fills. Blocks of a group's largest component are compared only with those of other components, so a large cluster
    with few outliers takes linear work.
    """
    component_loads = member_metadata.groupBy(group, "component").agg(
        F.sum(block_fraction).alias("load")
    )
    block_counts = component_loads.groupBy(group).agg(
        F.expr("max_by(component, load) AS largest"),
        F.expr("ceil(max(load)) AS inside"),
        F.expr("ceil(sum(load) - max(load)) AS outside"),
    )
    members = join_lookup(
        members,
        block_counts.filter("outside > 0"),
        [group],
        "node",
        "inner",
        sample_from=member_metadata,
    )
    block_id = F.expr(
        "if(component = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    )
    num_blocks_to_compare = F.expr("if(component = largest, outside, outside + inside)")
    return compare_in_tiles(
        members, [group], block_id, num_blocks_to_compare, kernel, output_schema
    )


def _checked(
    pairs: DataFrame, bodies: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the node ``pairs`` whose exact text similarity reaches the threshold, as columns ``a`` and ``b``."""
    pairs = materialize(
        pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns))
        .toDF("a", "b")
        .distinct()
    )
    with_texts = pairs
    for join_key, other_key in ("ab", "ba"):
        with_texts = salted_join(
            with_texts,
            bodies.toDF(join_key, f"text_{join_key}"),
            [join_key],
            other_key,
            "inner",
            sample_from=pairs,
        )
    return materialize(
        map_arrow_batches(
            with_texts, partial(_verify_pairs, settings), "a long, b long"
        )
    )


def _shingle_texts(texts: pa.Array, settings: MinHashSettings) -> Ragged:
    return hash_shingles(hash_words(texts), settings.shingle_words)


def _compute_signatures(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingles = _shingle_texts(texts, settings)
    has_words = shingles.lengths > 0
    signatures = minhash_signatures(
        shingles.take(np.flatnonzero(has_words)), settings.registers
    )
    return Ragged(
        signatures.ravel(), bounds_of(has_words * settings.registers)
    ).to_binary()


def _find_candidate_pairs(
    settings: MinHashSettings, left: pa.Table, right: pa.Table, due: np.ndarray
) -> np.ndarray:
    """Return the left index, right index, agreement and first shared band of pairs that could merge two components.

    ``due`` is a boolean mask of the pairs to compare.
    """
    left_bytes, right_bytes = (
        Ragged.of_bytes(side["signature"].combine_chunks()).values
        for side in (left, right)
    )
    register_matches = left_bytes.reshape(
        -1, 1, settings.registers
    ) == right_bytes.reshape(1, -1, settings.registers)
    agreement = register_matches.sum(axis=2, dtype=np.int32)
    is_cross_component = (
        left["component"].to_numpy()[:, None] != right["component"].to_numpy()
    )
    i, j = np.nonzero(
        due & is_cross_component & (agreement >= settings.least_agreement)
    )
    band_matches = (
        register_matches[i, j]
        .reshape(-1, settings.bands, settings.band_size)
        .all(axis=2)
    )
    return np.stack([i, j, agreement[i, j], band_matches.argmax(axis=1)])[
        :, band_matches.any(axis=1)
    ]


def _select_tile_candidates(
    settings: MinHashSettings, left: pa.Table, right: pa.Table, due: np.ndarray
) -> pa.Table:
    """Select each node's best candidate in a tile. A pair is considered only in its first shared band."""
    i, _, _, first_band = pairs = _find_candidate_pairs(settings, left, right, due)
    i, j, agreement, _ = pairs[:, first_band == left["band"].to_numpy()[i]]
    nodes, endpoints = np.unique(
        np.append(left["node"].to_numpy()[i], right["node"].to_numpy()[j]),
        return_inverse=True,
    )
    partners = np.roll(endpoints, len(i))
    agreement = np.tile(agreement, 2).astype(np.int32)
    order = np.lexsort((-agreement, endpoints))
    best = order[run_starts(endpoints[order])]
    roots = nodes[label_components(endpoints, partners, len(nodes))]
    return pa.table(
        {
            "node": nodes,
            "partner": nodes[partners[best]],
            "agreement": agreement[best],
            "root": roots,
        }
    )


def _link_tile(
    settings: MinHashSettings, left: pa.Table, right: pa.Table, due: np.ndarray
) -> pa.Table:
    """Return enough edges to connect all similar pairs in a tile, skipping pairs that are already connected."""
    i, j, *_ = _find_candidate_pairs(settings, left, right, due)
    left_shingles, right_shingles = (
        _shingle_texts(side["text"].combine_chunks(), settings)
        for side in (left, right)
    )
    may_match = (
        similarity_upper_bounds(left_shingles, right_shingles, i, j)
        >= settings.threshold - FLOAT_TOLERANCE
    )
    components = np.append(left["component"], right["component"])
    edges = {"a": [], "b": []}
    for left_row, right_row in zip(i[may_match], j[may_match]):
        left_component = components[left_row]
        right_component = components[len(left) + right_row]
        if (
            left_component != right_component
            and probability_jaccard(left_shingles[left_row], right_shingles[right_row])
            >= settings.threshold - FLOAT_TOLERANCE
        ):
            components[components == right_component] = left_component
            edges["a"].append(left["node"][left_row])
            edges["b"].append(right["node"][right_row])
    return pa.table(
        {column: pa.array(nodes, pa.int64()) for column, nodes in edges.items()}
    )


def _verify_pairs(settings: MinHashSettings, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text_a"], batch["text_b"]):
            shingles = (
                _shingle_texts(batch[column][row_slice], settings)
                for column in ("text_a", "text_b")
            )
            is_similar = (
                np.fromiter(map(probability_jaccard, *shingles), float)
                >= settings.threshold - FLOAT_TOLERANCE
            )
            yield batch[row_slice].select(["a", "b"]).filter(is_similar)
