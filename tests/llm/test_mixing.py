"""Test source mixing: hand-computed targets, exact word budgets and a plan without Python UDFs."""

from collections import Counter

import pytest

from tests.llm.support import documents, make_edge_case_rows, generate_text, words
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)

# In code point order, the source weights are 5, 2, 1, 5 and (for null) 2. The total is 1,000 words.
WORD_COUNTS_BY_SOURCE = {
    "B": [4, 6],
    "a": [7, 13] * 3,
    "b": [9, 0, 11] * 40,
    "é": [0],
    None: [10] * 13,
}
ROWS = [
    (
        100 * source_index + doc_index,
        generate_text(f"{source} {doc_index}", size) or None,
        source,
    )
    for source_index, (source, sizes) in enumerate(
        sorted(WORD_COUNTS_BY_SOURCE.items(), key=lambda item: len(item[1]))
    )
    for doc_index, size in enumerate(sizes)
]


def test_targets_are_capped_redistributed_and_met_exactly(spark):
    docs_df = documents(spark, ROWS)
    plan_df = plan_mix(docs_df, MixtureConfig(assign_cyclic_weights(docs_df)))
    plan_rows = collect_dicts(plan_df)
    sampled_words = Counter()
    # "é" and "B" hit their caps first. Redistributing the excess caps "a", then the null source.
    targets = {"B": 30, "a": 180, "b": 400, "é": 0, None: 390}
    for row in plan_rows:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sum(WORD_COUNTS_BY_SOURCE[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == Counter(targets)
    assert sum(row["taken"] % row["size"] > 0 for row in plan_rows if row["size"]) <= 1

    shuffled_df = documents(spark, ROWS[::-1]).repartition(3)
    assert_same_rows(
        plan_mix(shuffled_df, MixtureConfig(assign_cyclic_weights(shuffled_df))),
        plan_rows,
    )


def test_mixed_word_counts_match_plan(spark):
    weighted_rows = [(*row, "odd") for row in make_edge_case_rows(1000)] + [
        (*row[:2], None) for row in ROWS
    ]
    docs_df = documents(spark, [*weighted_rows, (5000, "left out", "unweighted")])
    config = MixtureConfig({"odd": 9.0, None: 1.0}, share=0.6, max_epochs=4)
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    planned_words = Counter()
    actual_words = Counter()
    words_by_source = Counter()
    for row in collect_dicts(plan_mix(docs_df, config)):
        planned_words[row["doc_id"]] += row["taken"]
    for row in collect_dicts(mixed_df):
        actual_words[row["doc_id"]] += len(words(row["text"]))
        words_by_source[row["source"]] += len(words(row["text"]))
        assert row["n_chars"] == len(row["text"]) and row["size"] == "size"
        assert any(
            text and text.startswith(row["text"]) for _, text, _ in weighted_rows
        )
    assert actual_words == planned_words
    word_budget = 0.6 * (sum(len(words(text)) for _, text, _ in weighted_rows) + 2)
    assert words_by_source == {
        "odd": round(0.9 * word_budget),
        None: round(0.1 * word_budget),
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_empty_input_or_null_text(spark, rows):
    docs_df = documents(spark, rows)
    expected = [(1, "a", 0, 0, 0.0, 0)] * len(rows)
    assert_same_rows(
        plan_mix(docs_df, MixtureConfig(assign_cyclic_weights(docs_df))), expected
    )
