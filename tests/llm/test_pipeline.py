"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from shiftbite.llm import pii, queries, simhash
from shiftbite.llm.__main__ import main
from shiftbite.scratch import stage_as_parquet
from tests.comparison import values
from tests.llm.corpora import create_documents_df


def test_stages_on_sample_documents_with_edge_cases(spark, data_dir):
    input_dir = f"{data_dir}/sf0.001"
    sample_df = queries.read_table(spark, input_dir, "documents")
    rows = values(sample_df, "doc_id", "text", "lang", "source")
    rows += [
        (900, None),
        (901, ""),
        rows[0],
        (902, rows[1][1]),
        (903, rows[2][1], None, None),
    ]
    docs_df = create_documents_df(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == create_documents_df(spark, []).columns
        docs_df = stage_as_parquet(stage(spark, docs_df, input_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, chunks = stage_outputs

    labels = dict(
        values(queries.read_table(spark, input_dir, "labels"), "doc_id", "quality")
    )
    retained_ids = {row.doc_id for row in filtered}
    assert not retained_ids & {900, 901}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)

    fingerprints = [simhash.fingerprint(row.text) for row in deduplicated]
    assert len(set(fingerprints)) == len(fingerprints) and set(deduplicated) < set(
        filtered
    )
    for row in filtered:
        assert (
            min(
                ((simhash.fingerprint(row.text) ^ fp) % 2**64).bit_count()
                for fp in fingerprints
            )
            <= 4
        )

    assert any(pii.find_spans(row.text) for row in deduplicated) and len(
        redacted
    ) == len(deduplicated)
    assert all(
        not pii.find_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and 1 < max(copy_counts.values()) <= 3
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == copy_counts


def test_run_on_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [queries.source_mix, queries.document_licenses])
def test_mixing_and_license_plans_avoid_python_udfs_and_cross_joins(
    spark, data_dir, capsys, job
):
    job(spark, f"{data_dir}/sf0.001").explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cli_writes_one_row_per_document(spark, data_dir, tmp_path):
    input_dir = f"{data_dir}/sf0.001"
    main(["document_licenses", input_dir, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        output_df.count() == queries.read_table(spark, input_dir, "documents").count()
    )
