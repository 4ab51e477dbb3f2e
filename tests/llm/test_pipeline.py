"""Test the five-stage corpus pipeline end to end. The low-quality text and the credential are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tidebook.llm.frames import materialize

LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 20 + 7 * (doc_id % 90))
        for doc_id in range(100, 220)
    }
    low_quality_docs = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(300, 340)
    }
    long_text = generate_text(1000, 900)
    text_with_secret = f"{generate_text(1001, 90)} token=made-up-value-1"
    injected_docs = {
        400: clean_docs[100].capitalize(),
        401: long_text,
        402: long_text + " end",
        403: text_with_secret,
    }
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean_docs)}
        for doc_id in clean_docs | low_quality_docs
    ]
    pq.write_table(pa.Table.from_pylist(labels, LABELS), tmp_path / "labels.parquet")
    docs_df = documents(
        spark,
        [
            *(clean_docs | low_quality_docs | injected_docs).items(),
            *make_edge_case_documents(),
        ],
    )
    docs_df = source_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    stage_outputs = []
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), stage_name)
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs_df.filter("doc_id BETWEEN 100 AND 999").collect()
            }
        )
    quality_filtered, exact_deduped, near_deduped, redacted, packed = stage_outputs
    assert set(quality_filtered) == set(clean_docs | injected_docs)
    assert set(exact_deduped) == set(quality_filtered) - {100}
    assert (
        set(near_deduped) == set(exact_deduped) - {402} == set(redacted) == set(packed)
    )
    assert [
        doc_id for doc_id in redacted if redacted[doc_id] != near_deduped[doc_id]
    ] == [403]
    assert (redacted[403].text, redacted[403].n_chars) == (
        f"{generate_text(1001, 90)} [SECRET]",
        len(generate_text(1001, 90)) + 9,
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(LABELS.empty_table(), tmp_path / "labels.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}).empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
