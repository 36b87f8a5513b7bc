import pytest

import corpus_pipeline
from cataloom.llm.queries import read_documents
from cataloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import sorted_rows, stop_before_publishing


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path, monkeypatch):
    input_rows = read_documents(spark, small_dir).collect()
    # This is a fake password, used only for testing.
    text_with_secret = f"{input_rows[1].text[:300]} password = hunter2hunter2 {input_rows[2].text[:300]}"
    injected_rows = [
        make_document(1000, "1234 5678"),
        make_document(1001, input_rows[0].text),
        make_document(1002, text_with_secret),
    ]
    make_documents_df(spark, input_rows + injected_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_outputs = []

    def materialize_spy(df):
        materialized = materialize(df)
        stage_outputs.append({row.doc_id: row for row in materialized.collect()})
        return materialized

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    corpus_pipeline.run(spark, str(tmp_path))
    identified, deduplicated, redacted, mixed, encoded = stage_outputs

    assert 1000 not in identified and len(identified) >= len(input_rows)
    assert 1001 in set(identified) - set(deduplicated)
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(input_rows)
    )
    assert set(redacted) == set(deduplicated)
    assert redacted[1002].text == text_with_secret.replace(
        "hunter2hunter2", "[REDACTED]"
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert mixed.items() < redacted.items()
    assert set(encoded) == set(mixed)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded.values())


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, small_dir, root, monkeypatch, capsys
):
    stage_calls = []

    def make_filter_stage(limit):
        def stage(spark, docs, sf_dir):
            stage_calls.append((limit, docs.count()))
            return materialize(docs.filter(docs.doc_id < limit))

        return f"below_{limit}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(30), make_filter_stage(20), make_filter_stage(10)],
    )
    with stop_before_publishing(2):
        corpus_pipeline.publish(spark, small_dir, root)
    corpus_pipeline.main(["--data", small_dir, "--out", root])
    assert stage_calls[1:] == [(20, 30), (20, 30), (10, 20)]
    assert capsys.readouterr().out.splitlines() == [
        "below_30 30",
        "below_20 20",
        "below_10 10",
    ]
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.publish(spark, "elsewhere", root)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 2, 3, 7]),
        ("simhash_near_dedup", [None, 1, 3, 4, 6, 7]),
        ("secret_scan", [None, 1, 1, 2, 3, 4, 5, 6, 7]),
        # The long German document sorts first in its leaf and exhausts that leaf's token budget.
        ("mix_sources", [None, 1, 1, 2, 4, 6, 7]),
        ("bpe_encode_decode", [None, 1, 1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1]))
    result = materialize(stage(spark, docs, "unused"))
    assert sorted_rows(result.select("doc_id")) == [(doc_id,) for doc_id in kept]
    if stage is not corpus_pipeline.encode_tokens:
        assert result.dtypes == docs.dtypes
        assert set(result.collect()) <= set(docs.collect())
    assert stage(spark, make_documents_df(spark, []), "unused").collect() == []
