"""Test the pipeline on a synthetic corpus with a test case for each stage. All credentials are fake."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run_pipeline
from frontage.llm.queries import table
from frontage.operators.rows import literal_table
from frontage.runtime import stored
from tests.llm.made_up import (
    make_documents,
    mutate_text,
    make_edge_case_rows,
    random_text,
)

JUNK = range(80, 100)
COPIES = (71, 72)
LEAK = 73
SECRET = 74


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(14)
    texts = {doc_id: random_text(rng, 200) for doc_id in range(80)}
    texts |= {
        doc_id: "!! ".join(random_text(rng, 200).upper().split()) for doc_id in JUNK
    }
    return texts | {
        71: texts[1],
        72: mutate_text(rng, texts[1], 1),
        SECRET: f"{texts[SECRET]} password=made-up-value",
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, 100, 4)]
    tables = {
        "documents": with_lengths(make_documents(spark, texts.items())),
        "labels": literal_table(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_table(
            spark,
            [(1, " ".join(texts[LEAK].split()[50:90]))],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


def test_each_stage_affects_only_its_target_documents(spark, folder, texts):
    docs = table(spark, folder, "documents")
    expected_dtypes, expected = docs.dtypes, dict(texts)
    for (name, stage), dropped_ids in zip(STAGES, [JUNK, COPIES, [LEAK], []]):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "secrets":
            expected[SECRET] = expected[SECRET].replace("made-up-value", "[REDACTED]")
        docs = stored(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        assert {
            row.doc_id: row.text
            for row in docs.filter("n_chars = length(text)").collect()
        } == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases_without_adding_rows(spark, folder, name, rows):
    output_ids = [
        row.doc_id
        for row in dict(STAGES)[name](
            spark, with_lengths(make_documents(spark, rows)), folder
        ).collect()
    ]
    assert set(output_ids) <= {doc_id for doc_id, _ in rows} and 0.75 * len(
        rows
    ) <= len(output_ids) <= len(rows)
