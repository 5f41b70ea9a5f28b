from collections import Counter

import corpus_pipeline
from exportlake.llm import queries
from exportlake.staging import stage
from tests.llm.corpora import (
    replace_words,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


def compute_pipeline_outputs(spark, docs_df, data_dir) -> list:
    outputs = []
    for _, transform in corpus_pipeline.STAGES:
        outputs.append(
            stage(transform(spark, outputs[-1] if outputs else docs_df, data_dir))
        )
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    return outputs


def ids_of(rows) -> Counter:
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_outputs_expected_rows_with_edge_cases(spark, corpus_dir):
    # Synthetic rows: a toxic document, a near-duplicate, and a document that quotes the benchmark.
    injected_rows = [
        (1, f"{generate_text(1, 200)} you stupid idiot {generate_text(2, 200)}", "a"),
        (999, replace_words(generate_text(906, 80), 0), "a"),
        (
            3,
            f"{generate_text(3, 200)} {read_rows(corpus_dir, 'benchmark')[0]['text']}",
            "a",
        ),
    ]
    docs_df = documents(spark, make_edge_case_rows() + injected_rows)
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        stored_ids,
    ) = map(ids_of, [docs_df, *compute_pipeline_outputs(spark, docs_df, corpus_dir)])
    assert input_ids - non_toxic_ids == {1: 1}
    assert non_toxic_ids - deduplicated_ids == {902: 1, 903: 1, None: 1, 905: 1, 999: 1}
    assert deduplicated_ids - decontaminated_ids == {3: 1}
    assert mixed_ids <= decontaminated_ids + decontaminated_ids and mixed_ids[905] == 2
    assert stored_ids == mixed_ids


def test_full_run_matches_stage_by_stage_output(spark, corpus_dir, location):
    *_, expected_df = compute_pipeline_outputs(
        spark, queries.load(spark, corpus_dir, "documents"), corpus_dir
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir, location), expected_df)


def test_all_stages_handle_empty_corpus(spark, data_root):
    assert all(
        output_df.isEmpty()
        for output_df in compute_pipeline_outputs(
            spark, documents(spark, []), str(data_root / "sf0.001")
        )
    )
