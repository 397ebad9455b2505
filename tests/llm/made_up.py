"""Test corpora. All texts, insults, credentials and malformed strings here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontage.operators.rows import literal_table

SYLLABLES = "ka lo mi ra ten vu sel dor pi an ést gü ño ber ish".split()
COMMON_WORDS = "the of and to in a is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "?!",
    "one",
    "It's   they'll  we'VE\n\n'd 'l l 1234.50",
    "a<|endoftext|>b <|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endof",
    "é ́x İstanbul ΟΔΥΣΣΕΥΣ Straße ﬁn ǅ K",
    "x  y  　 z\u0085 w \n\x1c v᠎ u﻿ t\x00 s\x7f r",
    "東京は日本の首都です。한국어 🙂👩‍👩‍👧 \U0010ffff",
    "a" * 3000,
    "ab " * 2000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label weight key kept digest holder node component bucket row document leaks secrets path due ids start "
    "tie result n_tokens host shard vector pivot"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return (
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            + rng.choices(["", ",", "."], [10, 1, 1])[0]
        )

    return " ".join(random_word() for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower().replace("ß", "ss"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, plus extra columns that collide with internal column names."""
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts and one very long text, plus a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 120_000)], 1000)
    )
    return [
        *rows,
        rows[6],
        (1006, "the same id with another text"),
        (None, "no id"),
        (None, None),
    ]


def sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}
