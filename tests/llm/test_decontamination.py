"""Test benchmark decontamination against a brute-force search over all alignments."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.support import documents, make_edge_case_rows, generate_text, words
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tuneloom.workspace import create_small_dataframe

BENCHMARK_ITEMS = [
    (1, generate_text("one", 40)),
    (2, generate_text("two", 13)),
    (3, generate_text("three", 8)),
    (4, "too short"),
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (5, None),
    (6, ""),
    (None, generate_text("unnamed", 20)),
]


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text, "seed": 0} for item_id, text in items]
    return create_small_dataframe(spark, rows, "item_id bigint, text string, seed int")


def substitute_words(text, *positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(words(text))
    )


def brute_force_overlaps(text, items):
    doc_words = re.findall(r"\w+", text)
    overlaps = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        for shift in range(-len(item_words), len(doc_words)):
            positions = range(
                max(shift, 0), min(len(doc_words), shift + len(item_words))
            )
            matches = [doc_words[pos] == item_words[pos - shift] for pos in positions]
            if match_starts := [
                i for i in range(len(matches) - 12) if sum(matches[i : i + 13]) >= 11
            ]:
                start = match_starts[0]
                end = match_starts[-1] + 13
                overlaps.add(
                    (
                        item_id,
                        positions[0] + start,
                        positions[0] + end,
                        sum(matches[start:end]),
                    )
                )
    return sorted(overlaps)


def test_window_tolerates_two_substitutions_but_not_three(spark):
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(n, 3)} {substitute_words(BENCHMARK_ITEMS[1][1], *edit)}")
        for n, edit in enumerate(edits)
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    expected = [
        (n, True, [2], [(2, 3, 16, 11)]) if len(edit) == 2 else (n, False, [], [])
        for n, edit in enumerate(edits)
    ]
    assert_same_rows(result_df, expected)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(13, 30)))) for n in range(4)
    ]
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(50)))) for n in range(40)]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [(doc_id, brute_force_overlaps(text, items)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "overlaps"), expected)


def test_handles_case_punctuation_short_items_and_edge_cases(spark):
    contaminated_rows = [
        (1, f"Quiz: “{BENCHMARK_ITEMS[0][1].upper().replace(' ', ',\n')}”!"),
        (2, f"{generate_text(2, 9000)} {' '.join(words(BENCHMARK_ITEMS[0][1])[20:])}"),
        (3, f"{BENCHMARK_ITEMS[2][1]} and {BENCHMARK_ITEMS[1][1]}"),
        *[(None, EDGE_CASE_ITEMS[3][1])] * 2,
        (3, "too short"),
        (5, substitute_words(BENCHMARK_ITEMS[2][1], 7)),
    ]
    clean_rows = [
        (3, "too long"),
        (5, substitute_words(BENCHMARK_ITEMS[2][1], 0, 7)),
        *make_edge_case_rows(100),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    result_rows = collect_dicts(find_contamination(docs_df, benchmark_df))
    assert len(result_rows) == len(contaminated_rows + clean_rows)
    assert_same_rows(
        [
            (row["doc_id"], row["item_ids"])
            for row in result_rows
            if row["contaminated"]
        ],
        [
            (1, [1]),
            (2, [1]),
            (3, [2, 3]),
            (None, [None]),
            (None, [None]),
            (3, [4]),
            (5, [3]),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), documents(spark, clean_rows)
    )


def test_short_items_tolerate_one_substitution_but_not_two(spark):
    # The items and their modified copies are synthetic test data.
    items = [(n, generate_text(f"short {n}", n)) for n in range(1, 13)]
    rows = []
    expected = []
    for n, item_text in items:
        for edit in (
            edit for count in range(3) for edit in combinations(range(n), count)
        ):
            for padding in (0, 2):
                overlap = (n, padding, padding + n, n - len(edit))
                expected.append((len(rows), [overlap] if len(edit) <= (n > 3) else []))
                rows.append(
                    (
                        len(rows),
                        "pad " * padding
                        + substitute_words(item_text, *edit)
                        + " pad" * padding,
                    )
                )
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(result_df.select("doc_id", "overlaps"), expected)


def test_logs_count_of_items_without_words(spark, caplog):
    find_contamination(
        documents(spark, []),
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS, (7, "?!")]),
    )
    assert "Benchmark items without a word to search for: 3" in caplog.messages


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df, [(1, False, [], [])])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask avoids"):
        SpacedSeeds(masks=("1111111",))
