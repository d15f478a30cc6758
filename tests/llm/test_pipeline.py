import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import bag, collect_sorted_column
from zonelake.llm.corpus import DOCUMENTS_SCHEMA
from zonelake.workspace import save


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text = generate_prose("copied", 300)
    texts = [
        text,
        text,
        text + " More.",
        "junk",
        *(generate_prose(seed, 100) for seed in range(100)),
    ]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        documents = save(stage(spark, documents, str(tmp_path)))
        ids_by_stage.append(set(collect_sorted_column(documents, "doc_id")))

    clean_ids = set(range(4, len(texts)))
    assert ids_by_stage[:3] == [
        clean_ids | {0, 1, 2},
        clean_ids | {1, 2},
        clean_ids | {1},
    ]
    assert ids_by_stage[3] < ids_by_stage[2] and len(ids_by_stage[3]) == pytest.approx(
        0.8 * len(ids_by_stage[2]), abs=3
    )
    assert (
        ids_by_stage[4]
        == ids_by_stage[3]
        == set(
            collect_sorted_column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
        )
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_schema_and_values_on_edge_case_input(
    spark, name, stage
):
    rows = [
        (i % 4 or None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    documents = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS epoch")
    result_df = stage(spark, documents, "unused")
    assert result_df.dtypes == documents.dtypes
    assert bag([]) < bag(result_df) <= bag(documents)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_output_is_unchanged_by_input_task_retries(spark, name, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    texts = [
        generate_prose(seed % 20, 60) + " More." * (seed % 3) for seed in range(70)
    ]
    documents = (
        with_conflicting_columns(corpus(spark, [*texts, None])).drop("a.b").coalesce(2)
    )
    flaky_df = documents.mapInArrow(fail_first_attempt, documents.schema)
    assert bag(stage(spark, flaky_df, "unused")) == bag(
        stage(spark, documents, "unused")
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
