"""The corpus pipeline applies its stages in order."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from hazeflow.llm.corpus import read_corpus
from hazeflow.sources.workspace import materialize_to_parquet
from tests.llm.documents import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_mixing import reference_targets, count_words
from tests.llm.test_packing import count_valid_sequences, reference_chunks
from tests.llm.test_simhash import brute_force_dedup as near_duplicate_groups
from tests.llm.test_suffix_dedup import brute_force as repeated_passages


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents")
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sample_dir))
        results.append(docs.collect())
    raw, filtered, deduplicated, cleaned, mixed, packed = results

    filtered_ids = {row.doc_id for row in filtered}
    labels = read_corpus(spark, sample_dir, "labels").collect()
    assert set(filtered) <= set(raw)
    assert sum(
        (row.doc_id in filtered_ids) != row.quality for row in labels
    ) < 0.01 * len(labels)

    assert {row.doc_id for row in deduplicated} == {
        group for *_, group in near_duplicate_groups(filtered)
    }

    expected_texts = {
        doc_id: text.decode(errors="ignore")
        for doc_id, *_, text in repeated_passages(deduplicated)
    }
    assert {row.doc_id: row.text for row in cleaned} == {
        i: t for i, t in expected_texts.items() if t.strip()
    }

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += count_words(row.text)
    assert word_counts == pytest.approx(reference_targets(cleaned)[1], abs=0.5)

    assert Counter(row[:5] for row in packed) == Counter(reference_chunks(mixed, 4096))
    assert (
        count_valid_sequences(packed, 4096)
        <= sum(row.length for row in packed) // 4096 + 2
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(packed)


def test_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, folder, monkeypatch
):
    def patch_stages(*conditions):
        stages = [
            (
                f"stage{index}",
                lambda spark, docs, sf_dir, condition=condition: docs.filter(condition),
            )
            for index, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(doc_id IS NULL, 'cut off') IS NULL"
    patch_stages("doc_id % 2 = 0", failing_condition)
    with pytest.raises(SparkRuntimeException, match="cut off"):
        corpus_pipeline.run_and_persist(spark, sample_dir, folder.path)
    assert folder.names() == ["stage0"]

    patch_stages(failing_condition, "doc_id % 3 = 0")
    actual = corpus_pipeline.run_and_persist(spark, sample_dir, folder.path).collect()
    expected = (
        read_corpus(spark, sample_dir, "documents").filter("doc_id % 6 = 0").collect()
    )
    assert sorted(actual) == sorted(expected)
    with pytest.raises(ValueError, match="was begun with"):
        corpus_pipeline.run_and_persist(spark, f"{sample_dir}-other", folder.path)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage, rows
):
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = materialize_to_parquet(stage(spark, docs, sample_dir))
    assert result_df.isEmpty() == (not rows)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
