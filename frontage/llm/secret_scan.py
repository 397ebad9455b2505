"""Incremental secret scanning of a corpus and its history.

Each version of each path is a content-addressed blob, keyed by the SHA-256 of its text. A ledger records which rule
versions have been run on each blob, along with their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, then joins the findings back to every path that references the blob. The ledger stores only
offsets, never the secrets themselves.

Null text is treated as the empty blob. Every input row produces one output row, even if its path is null or
duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frontage.llm.batches import Batches, map_arrow_batches, sanitize_text
from frontage.llm.corpus import content_hash, fetch_texts
from frontage.llm.secret_rules import RULES, Rule
from frontage.operators.joins import Lookup, join_lookup, sparse_join
from frontage.operators.rows import ensure_min_partitions, deduplicate_by_key
from frontage.runtime import stored, store_with_metrics
from frontage.sources.store import Store

FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
FINDINGS_DDL = "array<struct<rule: string, start: int, end: int>>"
SECRETS_DDL = "array<struct<kind: string, start: int, end: int>>"
# A blob's pending rules are encoded as a bitmask in a single long.
RULES_PER_PASS = 63
# Up to this many rows per blob, scanning duplicates is cheaper than shuffling the corpus to deduplicate it.
ROWS_PER_BLOB_THRESHOLD = 2


@dataclass(frozen=True)
class SecretLedger:
    """An append-only table of scan results in ``store``. An interrupted run leaves the table unchanged."""

    store: Store
    rules: Sequence[Rule] = RULES
    table: str = "secret_ledger"

    def scan(
        self, versions: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``path_cols`` (e.g. file and commit) and the ``secrets`` found in its ``text``.

        Each secret has a ``kind``, a ``start`` and an exclusive ``end``, given as zero-based code point offsets.
        Secrets are sorted by start offset, then by rule order.
        """
        blob_keys_df = self._updated(versions, path_cols)
        joined_df = join_lookup(blob_keys_df, self._secrets(), ["digest"], "holder")
        return joined_df.select(
            "path.*", F.expr("coalesce(secrets, array()) AS secrets")
        )

    def redact(
        self,
        docs: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        replacement: str = "[REDACTED]",
    ) -> DataFrame:
        """Replace every secret with ``replacement``, preserving all rows and columns.

        Texts without secrets, including nulls, are unchanged.
        """
        self._updated(docs, path_cols)
        keyed_df = docs.select(
            F.struct("*").alias("row"),
            sanitize_text().alias("text"),
            *_blob_key_columns(path_cols),
        )
        joined_df = sparse_join(keyed_df, self._secrets(), ["digest"], "left", "holder")
        text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(
            _redact_secrets(replacement)
        )
        return joined_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _updated(self, versions: DataFrame, path_cols: Sequence[str]) -> DataFrame:
        """Update the ledger with any pending scans of ``versions``, and return each row's path and blob keys."""
        blob_keys_df = stored(
            versions.select(
                F.struct(*path_cols).alias("path"), *_blob_key_columns(path_cols)
            )
        )
        for offset in range(0, len(self.rules), RULES_PER_PASS):
            rules = self.rules[offset : offset + RULES_PER_PASS]
            blobs_df, metrics = store_with_metrics(
                self._blobs(blob_keys_df, rules),
                pairs=F.sum(F.bit_count("due")),
                is_full_pass=F.expr(
                    f"min(due) = max(due) AND avg(copies) <= {ROWS_PER_BLOB_THRESHOLD}"
                ),
            )
            if metrics["pairs"]:
                texts_df = _get_texts_to_scan(
                    versions, path_cols, blobs_df, metrics["is_full_pass"]
                )
                scanned_df = map_arrow_batches(
                    texts_df,
                    partial(_scan, rules),
                    f"digest binary, due long, findings {FINDINGS_DDL}",
                )
                rule_versions = F.filter(
                    F.lit([rule.version for rule in rules]),
                    lambda _, bit: F.getbit("due", bit) == 1,
                )
                entries_df = deduplicate_by_key(scanned_df, "digest").select(
                    "digest", rule_versions.alias("rules"), "findings"
                )
                self.store.append(
                    self.table, entries_df, scanned_pairs=metrics["pairs"]
                )
        return blob_keys_df

    def _blobs(self, blob_keys_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's pending-rule bitmask (``due``), row count (``copies``) and one path hash (``holder``)."""
        blobs_df = blob_keys_df.groupBy("digest").agg(
            F.min("holder").alias("holder"), F.count("*").alias("copies")
        )
        all_rules_mask = F.lit((1 << len(rules)) - 1).cast("long")
        if not self.store.exists(self.table):
            return blobs_df.withColumn("due", all_rules_mask)
        scanned_mask = sum(
            F.array_contains("rules", rule.version).cast("long") * (1 << bit)
            for bit, rule in enumerate(rules)
        )
        scanned_df = (
            self.store.read(self.table)
            .groupBy("digest")
            .agg(F.bit_or(scanned_mask).alias("done"))
        )
        return (
            blobs_df.join(scanned_df, "digest", "left")
            .withColumn("due", all_rules_mask - F.zeroifnull("done"))
            .drop("done")
        )

    def _secrets(self) -> DataFrame:
        """Return the ``secrets`` found in each blob by the current rule versions, omitting blobs with none."""
        if self.store.exists(self.table):
            entries_df = self.store.read(self.table)
        else:
            entries_df = self.store.spark.createDataFrame(
                [], f"digest binary, findings {FINDINGS_DDL}"
            )
        rule_position = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule")
        ).cast("int")
        findings_df = (
            entries_df.select("digest", F.inline("findings"))
            .withColumn("number", rule_position)
            .filter("number > 0")
        )
        sorted_spans = F.array_sort(F.collect_set(F.struct("start", "number", "end")))
        kinds = F.lit([rule.kind for rule in self.rules])
        secrets = F.transform(
            sorted_spans,
            lambda span: F.struct(
                F.element_at(kinds, span.number), span.start, span.end
            ),
        )
        return findings_df.groupBy("digest").agg(
            secrets.cast(SECRETS_DDL).alias("secrets")
        )


def _blob_key_columns(path_cols: Sequence[str]) -> list[Column]:
    return [content_hash().alias("digest"), F.xxhash64(*path_cols).alias("holder")]


def _get_texts_to_scan(
    versions: DataFrame,
    path_cols: Sequence[str],
    blobs_df: DataFrame,
    is_full_pass: bool,
) -> DataFrame:
    """Return ``digest``, ``text`` and ``due`` for the blobs with pending rules, normally one row per blob.

    On the first run, or after a rule is added, all blobs have the same pending rules. If the blobs are too many to
    broadcast and have few duplicates, all rows are returned without deduplication to avoid a shuffle.
    """
    texts_df = ensure_min_partitions(versions.select(*path_cols, "text"))
    pending_lookup = Lookup.of_stored(blobs_df.filter("due != 0").drop("copies"))
    if pending_lookup.is_small or not is_full_pass:
        return fetch_texts(texts_df, pending_lookup, F.xxhash64(*path_cols))
    pending_mask = F.lit(blobs_df.first()["due"]).cast("long")
    return texts_df.select(
        content_hash().alias("digest"),
        sanitize_text().alias("text"),
        pending_mask.alias("due"),
    )


def _redact_secrets(replacement: str) -> Column:
    """Return ``text`` with each group of overlapping ``secrets`` replaced by a single ``replacement``."""

    def merge(acc: Column, secret: Column) -> Column:
        preceding_text = F.substring("text", acc.end + 1, secret.start - acc.end)
        pieces = F.when(secret.start < acc.end, acc.pieces).otherwise(
            F.array_append(acc.pieces, preceding_text)
        )
        return F.struct(
            pieces.alias("pieces"), F.greatest(acc.end, secret.end).alias("end")
        )

    def finish(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc.pieces, F.substr("text", acc.end + 1)), replacement
        )

    return F.aggregate(
        "secrets",
        F.expr("struct(cast(array() AS array<string>) AS pieces, 0 AS end)"),
        merge,
        finish,
    )


def _scan(rules: Sequence[Rule], batches: Batches) -> Batches:
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        for bit, rule in enumerate(rules):
            pending_rows = np.flatnonzero(batch["due"].to_numpy() >> bit & 1)
            texts = (
                batch["text"]
                if len(pending_rows) == len(batch)
                else batch["text"].take(pending_rows)
            )
            for row in pending_rows[
                pc.match_substring_regex(texts, rule.sieve).to_numpy(
                    zero_copy_only=False
                )
            ]:
                findings[row] += (
                    (rule.version, *span)
                    for span in rule.spans(batch["text"][row].as_py())
                )
        yield batch.select(["digest", "due"]).append_column(
            "findings", pa.array(findings, pa.list_(FINDING_TYPE))
        )
