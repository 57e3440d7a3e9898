"""Tests for the document-to-sequence pipeline. The low-quality text and credentials are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, length, lit

import corpus_pipeline
from rentspark.llm.bpe import resolve_tokenizer_path
from rentspark.session import checkpoint_to_parquet
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 140)} | {
    140: generate_text(140, 20_000)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 200).replace(" ", "### ")
    for doc_id in range(200, 215)
}
EXACT_COPY = {90: CLEAN_DOCS[100].replace("a", "A", 1)}
NEAR_COPY = {300: CLEAN_DOCS[140] + " more"}
DOCS_WITH_SECRETS = {400: f"{generate_text(400, 200)} password=letmein99"}


def make_corpus_df(spark, rows):
    columns = {
        "lang": lit(None).cast("string"),
        "source": expr("string(doc_id % 3)"),
        "n_chars": length("text"),
    }
    return (
        make_documents_df(spark, rows)
        .withColumns(columns)
        .withColumn("n_chars", col("n_chars").cast("bigint"))
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EXACT_COPY | NEAR_COPY | DOCS_WITH_SECRETS
    make_corpus_df(spark, list(texts.items())).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES, (LOW_QUALITY_DOCS, EXACT_COPY, NEAR_COPY, {})
    ):
        result_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id
            for row in docs_df.join(result_df, "doc_id", "left_anti").collect()
        } == set(expected_removed)
        docs_df = result_df
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_tuples(docs_df, "text", "n_chars")
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage, rows
):
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    result_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert ((7,) in collect_tuples(result_df, "doc_id")) == bool(rows)
