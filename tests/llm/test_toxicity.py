import zlib

from exportlake.llm import queries, toxicity
from exportlake.sizing import create_control_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

# Made-up insults.
INSULTS = ["wazzock", "Quixhy", "jyxcur"]


def labels(spark, rows):
    return with_conflicting_columns(
        create_control_df(spark, rows, "doc_id long, toxic int")
    )


def make_labelled_texts(count: int) -> list[tuple]:
    """Build labelled rows with an insult in every fourth text and some clean texts mislabelled as toxic."""
    return [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n - 5000, 20)}",
            n % 4 == 0 or n % 31 == 0,
        )
        for n in range(count)
    ]


def test_held_out_accuracy_on_example_corpus(spark, data_root):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_root / "sf0.1", "labels")
    }
    scored_rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )

    held_out_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    flagged_labels = [label for predicted, label in held_out_pairs if predicted]
    assert sum(predicted == label for predicted, label in held_out_pairs) > 0.93 * len(
        held_out_pairs
    )
    assert sum(flagged_labels) > 0.95 * len(flagged_labels) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = make_labelled_texts(200)

    def compute_scores(name, flip_held_out):
        documents(spark, [row[:2] for row in rows]).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        label_rows = [
            (
                n,
                int(
                    is_toxic ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0)
                ),
            )
            for n, _, is_toxic in rows
        ]
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scored_rows = queries.toxicity_scores(spark, f"{tmp_path}/{name}").collect()
        return [(row.doc_id, round(row.score, 4)) for row in scored_rows]

    assert_same_rows(compute_scores("given", False), compute_scores("flipped", True))


def test_detects_single_insult_at_any_text_length_and_scores_edge_case_rows(spark):
    rows = make_labelled_texts(400)
    label_rows = [(n, int(is_toxic)) for n, _, is_toxic in rows] + [
        (0, 0),
        (None, 1),
        (1, None),
        (901, 0),
        (905, 0),
    ]
    train_df = documents(spark, [row[:2] for row in rows] + make_edge_case_rows(10))
    model = toxicity.train(train_df, labels(spark, label_rows), max_training_rows=300)

    toxic_rows = [
        (1, "WAZZOCK"),
        (2, f"{generate_text(1, 60_000)}\nquixhy"),
        (None, "a jyxcur b"),
    ]
    test_df = documents(spark, make_edge_case_rows() + toxic_rows)
    scored_rows = toxicity.score(test_df, model).collect()
    expected = [(row[0], False) for row in make_edge_case_rows()] + [
        (row[0], True) for row in toxic_rows
    ]
    assert_same_rows([(row.doc_id, row.score >= 0.5) for row in scored_rows], expected)
    assert len({row.score for row in scored_rows if row.doc_id in (901, 902)}) == 1
    assert_same_rows(
        toxicity.drop_toxic(test_df, model), documents(spark, make_edge_case_rows())
    )


def test_drops_no_rows_when_trained_without_toxic_examples(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    for train_df, label_rows in ((documents(spark, []), []), (docs_df, [(1, 0)])):
        model = toxicity.train(train_df, labels(spark, label_rows))
        assert toxicity.drop_toxic(docs_df, model).count() == 2
        assert toxicity.score(documents(spark, []), model).collect() == []
