import re
from collections import Counter
from itertools import cycle

import pytest

from exportlake.llm import queries, source_mix
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_executed_plan, read_rows


def count_words(text) -> int:
    return len(re.findall(r"[^ \t\n\v\f\r]+", text or ""))


def compute_expected_targets(source_sizes: Counter, budget: float) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * source_sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_reaches_targets(allocations, rows, budget):
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in allocations],
        [(n, count_words(t), s) for n, t, s in rows],
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    sizes_by_doc_key = Counter()
    for row in allocations:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        sizes_by_doc_key[row.source, row.doc_id] += row.size
    targets = compute_expected_targets(source_sizes, budget)
    for row in allocations:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for key, size in sizes_by_doc_key.items() if key[0] == source)
            / 2
            + 0.5
        )


def test_example_corpus_allocation_reaches_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_reaches_targets(
        queries.source_allotment(spark, corpus_dir).collect(), rows, 1.5
    )


def test_samples_are_nested_across_budgets_with_skewed_source_and_edge_case_rows(
    spark, large_plans
):
    rows = [
        *make_edge_case_rows(),
        *(
            (1000 + n, "w\xa0w " * (1 + n % 3), "hot" if n % 4 else None)
            for n in range(6000)
        ),
    ]
    budgets = [0, 0.05, 0.3, 1.5, 3]
    allocations = source_mix.allocate_budgets(
        documents(spark, rows), source_mix.cyclic_weights([3, 1, 2]), budgets
    ).collect()
    previous_copies = Counter()
    for budget in budgets:
        budget_allocations = [row for row in allocations if row.budget == budget]
        assert_reaches_targets(budget_allocations, rows, budget)
        copies = Counter(
            {(row.doc_id, row.size): row.copies for row in budget_allocations}
        )
        assert previous_copies <= copies
        previous_copies = copies


def test_mix_replicates_rows_as_allocated_regardless_of_input_order(spark):
    rows = [
        *make_edge_case_rows(300),
        *((n, generate_text(n, 20), "abc"[n % 3]) for n in range(90)),
    ]
    weight = source_mix.weights_by_source({"a": 5, "b": 1, None: 1})
    copies = {
        (r.doc_id, r.size): r.copies
        for r in source_mix.allocate_budgets(
            documents(spark, rows), weight, [0.5]
        ).collect()
    }
    mixed_df = source_mix.mix(documents(spark, rows[::-1]).repartition(3), weight, 0.5)
    assert set(copies.values()) == {0, 1, 2} and not any(
        copies[n, 20] for n in range(2, 90, 3)
    )
    assert_same_rows(
        mixed_df,
        documents(
            spark,
            [row for row in rows for _ in range(copies[row[0], count_words(row[1])])],
        ),
    )
    assert not re.search("Python|Arrow|Pandas|Sort", get_executed_plan(mixed_df))


def test_empty_corpus_returns_no_allocations(spark):
    assert (
        source_mix.allocate_budgets(
            documents(spark, []), source_mix.cyclic_weights([1]), [1.5]
        ).collect()
        == []
    )
