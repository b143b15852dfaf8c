"""Test the jobs and the pipeline on the sample corpus and on edge-case and empty datasets."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import edge_case_texts, generate_text, with_clashing_columns
from wardlens.llm.secret_scan import SecretScanner
from wardlens.sources.folder import read_table, table_path
from wardlens.sources.workspace import materialize_table


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    results = []
    schema, input_count = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize_table(stage(spark, docs, sample_dir), name)
        results.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, pieces = results

    assert (
        input_count > len(non_toxic) > len(deduplicated) == len(redacted) > len(mixed)
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert any(SecretScanner().spans(row.text) for row in deduplicated)
    assert all(
        not SecretScanner().spans(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )
    assert set(mixed) <= set(redacted) and {row.doc_id for row in pieces} == {
        row.doc_id for row in mixed
    }
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)


@pytest.mark.parametrize("copies", [0, 2])
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, copies):
    texts = [*edge_case_texts(), generate_text(random.Random(21), 99)]
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(texts)
    ] * copies
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    with_clashing_columns(docs, "domain", "score", "epoch").write.parquet(
        table_path(tmp_path, "documents")
    )
    labels_df = spark.createDataFrame(
        [(3, 0), (4, None), (None, 1)] * copies, "doc_id long, toxic int"
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(copies) and len({row[:2] for row in pieces}) == len(
        pieces
    )
