from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from orbitscreen.llm.corpus import read_table
from orbitscreen.llm.queries_sql import BENCHMARK_CONTAMINATION, DOCUMENT_DUPLICATES
from tests.llm.corpora import documents, collect_sorted_tuples, with_edge_case_rows
from tests.llm.test_queries_match_sql import run_sql


@pytest.fixture(scope="module")
def stages(spark, sample_dir) -> dict:
    """Return the pipeline input and each stage's persisted output as Arrow tables, keyed by stage name."""
    results = {"input": read_table(spark, sample_dir, "documents")}
    persist_stage = corpus_pipeline.stored
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "stored",
            lambda df, name: results.setdefault(name, persist_stage(df, name)),
        )
        assert corpus_pipeline.run(spark, sample_dir) is results["packing"]
    return {name: df.toArrow() for name, df in results.items()}


def ids(table) -> set[int]:
    return set(table["doc_id"].to_pylist())


def test_filters_only_drop_rows_and_remaining_documents_are_packed(stages):
    stage_tables = list(stages.values())[:-1]
    for before, after in zip(stage_tables, stage_tables[1:]):
        assert after.schema == before.schema
        assert {tuple(row.values()) for row in after.to_pylist()} < {
            tuple(row.values()) for row in before.to_pylist()
        }
    assert ids(stages["packing"]) == ids(stages["decontamination"])


def test_classifiers_drop_toxic_or_low_quality_documents_and_keep_clean_ones(
    spark, sample_dir, stages
):
    labels_pdf = read_table(spark, sample_dir, "labels").toPandas()
    retained_ids = ids(stages["toxicity"])
    is_clean = (labels_pdf.quality == 1) & (labels_pdf.toxic == 0)
    assert (
        labels_pdf.doc_id[is_clean].isin(retained_ids).mean() > 0.97
        and labels_pdf.doc_id[~is_clean].isin(retained_ids).mean() < 0.1
    )


def test_dedup_and_decontamination_match_reference_sql_on_upstream_output(
    sample_dir, stages
):
    dedup_rows = run_sql(DOCUMENT_DUPLICATES, sample_dir, documents=stages["toxicity"])
    assert ids(stages["near_dedup"]) == {
        row["doc_id"] for row in dedup_rows if row["kept"]
    }
    contamination_rows = run_sql(
        BENCHMARK_CONTAMINATION, sample_dir, documents=stages["near_dedup"]
    )
    assert ids(stages["decontamination"]) == {
        row["doc_id"] for row in contamination_rows if not row["contaminated"]
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_root, name, stage):
    data_dir = f"{data_root}/sf0.001"
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    rows = with_edge_case_rows(
        [
            "A plain line of text that is fit to be read.",
            benchmark_text,
            benchmark_text.replace(" ", "\n"),
        ]
    )
    docs_df = documents(spark, rows)
    output_rows = collect_sorted_tuples(stage(spark, docs_df, data_dir))
    assert stage(spark, documents(spark, []), data_dir).isEmpty()

    if name == "packing":
        assert Counter(piece[0] for piece in output_rows if piece[1] == 0) == Counter(
            doc_id for doc_id, _ in rows
        )
        return
    assert Counter(output_rows) <= Counter(collect_sorted_tuples(docs_df))
    dropped_ids = {
        row[0] for row in Counter(collect_sorted_tuples(docs_df)) - Counter(output_rows)
    }
    if name == "quality":
        assert dropped_ids & {None, *range(6)} == {3, 4, 5}
    else:
        assert (
            dropped_ids
            == {"toxicity": set(), "near_dedup": {0, 2}, "decontamination": {1, 2}}[
                name
            ]
        )
    assert any(row[0] == 0 for row in output_rows)
