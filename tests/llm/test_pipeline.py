"""End-to-end tests for the corpus pipeline. The passwords in this file are fake test values."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    token_bytes,
    with_conflicting_columns,
)
from tests.rows import arrow_table
from tillbook.llm import queries
from tillbook.llm.tables import read_table
from tillbook.llm.tokenizing import resolve_tokenizer_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_tables(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, document_rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table("doc_id BIGINT, quality INT", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_docs = {n: generate_text(n, 100 + 40 * n) for n in range(20)}
    low_quality_docs = {
        n: generate_text(n, 100).replace(" ", "### ") for n in range(20, 35)
    }
    duplicate_or_short_docs = {
        40: clean_docs[3],
        41: clean_docs[19] + " And one more line.",
        42: None,
        43: "too short",
    }
    secret_template = generate_text(50, 60) + " password={} " + generate_text(51, 60)
    docs = (
        clean_docs
        | low_quality_docs
        | duplicate_or_short_docs
        | {50: secret_template.format("Zk8vQ2mW9x")}
    )
    labels = [(n, int(n in clean_docs)) for n in range(10, 30)]
    pieces_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, list(docs.items()), labels)
    )

    tokens_by_doc = {}
    for piece in pieces_df.orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] = (
            tokens_by_doc.get(piece.doc_id, b"") + piece.tokens
        )
    expected_docs = clean_docs | {50: secret_template.format("[SECRET]")}
    ids = corpora.reference_token_ids(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER), expected_docs.values()
    )
    assert tokens_by_doc == dict(zip(expected_docs, map(token_bytes, ids)))


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        (corpus_pipeline.drop_junk, 8),
        (corpus_pipeline.drop_copies, 13),
        (corpus_pipeline.redact_secrets, 16),
    ],
)
def test_cleaning_stages_preserve_schema_and_row_values(
    spark, tmp_path, stage, rows_left
):
    data_dir = write_tables(tmp_path, edge_case_rows(), [])
    input_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    result_df = stage(spark, input_df, data_dir)
    assert result_df.dtypes == input_df.dtypes
    assert result_df.count() == rows_left and result_df.exceptAll(input_df).isEmpty()


def test_redaction_updates_n_chars(spark, tmp_path):
    data_dir = write_tables(tmp_path, [(1, "é password=Zk8vQ2mW9xZk8v")], [])
    redacted_df = corpus_pipeline.redact_secrets(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert_same_rows(
        redacted_df.select("text", "n_chars"), [("é password=[SECRET]", 19)]
    )


def test_packing_stage_packs_all_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, edge_case_rows(), [])
    input_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    first_pieces_df = corpus_pipeline.pack_sequences(spark, input_df, data_dir).filter(
        "piece = 0 AND offset >= 0"
    )
    assert_same_rows(first_pieces_df.select("doc_id"), input_df.select("doc_id"))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
