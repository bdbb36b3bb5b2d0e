"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from tests.llm.support import (
    WORD_PATTERN,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows
from tuneloom.llm.substring_dedup import find_longest_repeats, remove_repeated_passages


def brute_force_substring_dedup(rows, window):
    def hash_windows(text):
        tokens = words(text)
        return [
            hash(tuple(tokens[i : i + window])) for i in range(len(tokens) - window + 1)
        ]

    def get_sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_id_by_hash, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: get_sort_key(row[0])):
        duplicate_starts = [
            start
            for start, window_hash in enumerate(hash_windows(text))
            if min_id_by_hash.setdefault(window_hash, get_sort_key(doc_id))
            < get_sort_key(doc_id)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        spans = zip(
            sorted(
                pos for pos in removed_positions if pos - 1 not in removed_positions
            ),
            sorted(
                pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
            ),
        )
        boundaries = [
            0,
            *(match.start() for match in WORD_PATTERN.finditer(text or "")),
            None,
        ]
        segments = [
            (text or "")[start:end] for start, end in zip(boundaries, boundaries[1:])
        ]
        kept_text = "".join(
            segment
            for pos, segment in enumerate(segments, -1)
            if pos not in removed_positions
        )
        result.append(
            (doc_id, kept_text, len(segments) - 1, len(removed_positions), list(spans))
        )
    return result


def test_removes_only_repeated_passages_of_at_least_fifty_words(spark):
    passage = generate_text("passage", 130)
    rows = [
        (5, f"{generate_text(5, 20)} {passage}"),
        (1, f"{passage}\n{generate_text(1, 70)} {passage}"),
        (6, " ".join(words(passage)[3:52])),
        (7, "\t" + "\n\n".join(words(passage)[3:53]) + "  end "),
        (8, replace_words(passage, 60)),
        (9, replace_words(passage, 40, 85)),
        (10, passage.upper()),
        *((doc_id, "la " * 80) for doc_id in range(20, 50)),
        *make_edge_case_rows(100),
    ]
    expected = brute_force_substring_dedup(rows, 50)
    removed_counts = {row[0]: row[3] for row in expected}
    assert [removed_counts[doc_id] for doc_id in (1, 5, 6, 7, 8, 9, 10)] == [
        0,
        130,
        0,
        50,
        129,
        0,
        0,
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), block_bytes=4000), expected
    )


@pytest.mark.parametrize(("window", "first_level"), [(11, 2), (1, 10)])
def test_dense_repeats_with_small_vocabulary_match_brute_force(
    spark, window, first_level
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, first_level, 3000
    )
    assert_same_rows(deduplicated_df, brute_force_substring_dedup(rows, window))


def test_window_doubles_until_no_repeats_remain(spark):
    long_text = generate_text("long", 45)
    short_text = generate_text("short", 12)
    rows = [
        (1, long_text),
        (2, f"{short_text} {long_text}"),
        (3, f"{short_text} x"),
        (4, generate_text(4, 99)),
        (5, None),
    ]
    assert_same_rows(
        find_longest_repeats(documents(spark, rows)),
        [(1, 40), (2, 40), (3, 10), (4, 0), (5, 0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 80)), (2, None)]])
def test_input_without_repeated_passages(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_substring_dedup(rows, 50),
    )
