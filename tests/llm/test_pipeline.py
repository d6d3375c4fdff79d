"""End-to-end pipeline tests on a corpus with synthetic test cases for each stage."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from comeback.llm.frames import materialize_parquet
from tests.builders import make_df, write_parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(12)
CLEAN_DOCS = [
    (n, generate_text(RNG, 200), "ka", "web" if n % 5 else None) for n in range(100)
]
CLEAN_DOCS += [
    (100, generate_text(RNG, 200), None, "web"),
    (None, generate_text(RNG, 20_000), "ka", "web"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1], "ka", "web"),
    (201, f"{CLEAN_DOCS[2][1]} kato", "ka", "web"),
]
FOREIGN_LANGUAGE_DOCS = [(300, generate_text(RNG, 200, "zh"), None, "web")]
LOW_QUALITY_DOCS = [
    (400 + n, text, "ka", "web") for n, text in enumerate(EDGE_CASE_TEXTS)
]
LOW_QUALITY_DOCS += [(500, generate_text(RNG, 200).replace(" ", "### "), "ka", "web")]


@pytest.fixture(scope="module")
def outputs(spark):
    tables = {
        "input": with_conflicting_columns(
            make_df(
                spark,
                CLEAN_DOCS + DUPLICATE_DOCS + FOREIGN_LANGUAGE_DOCS + LOW_QUALITY_DOCS,
                DOCUMENT_SCHEMA,
            )
        )
    }
    docs = tables["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = tables[name] = materialize_parquet(stage(spark, docs, "unused"), name)
    return tables


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_removes_only_its_target_documents(outputs):
    assert ids(outputs["quality_rules"].collect()) == ids(
        CLEAN_DOCS + DUPLICATE_DOCS + FOREIGN_LANGUAGE_DOCS
    )
    assert ids(outputs["language_id"].collect()) == ids(CLEAN_DOCS + DUPLICATE_DOCS)
    assert ids(outputs["near_dedup"].collect()) == ids(CLEAN_DOCS)


def test_all_stages_except_last_preserve_input_schema(outputs):
    *tables, _ = outputs.values()
    assert all(table.dtypes == outputs["input"].dtypes for table in tables)


def test_packing_preserves_all_sampled_copies_and_tokens(outputs, tokenizer):
    mixed = outputs["mixing"].collect()
    pieces = outputs["packing"].collect()
    assert max(ids(mixed).values()) > 1
    assert ids(piece for piece in pieces if piece.piece == 0) == ids(mixed)
    expected_tokens = sum(len(tokenizer.encode(doc.text)) + 1 for doc in mixed)
    assert sum(piece.length for piece in pieces) == expected_tokens


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet", [], StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
