"""Test the suffix array and line deduplication against pure-Python reference implementations."""

import os
import random

import pytest

from tests.llm.support import sort_by_doc_id, documents, make_edge_case_rows
from tests.support.compare import assert_same_rows
from tuneloom.llm.line_dedup import remove_repeated_lines
from tuneloom.llm.suffix_array import rank_suffixes, build_suffix_array
from tuneloom.llm.words import WHITESPACE_CHARS


def shared(one, other):
    return len(os.path.commonprefix([one, other]))


def brute_force_line_dedup(rows, min_lines):
    first_occurrences, result = {}, []
    for doc_id, text in sort_by_doc_id(rows):
        raw_lines = (text or "").split("\n")
        lines = [
            line.strip(WHITESPACE_CHARS)
            for line in raw_lines
            if line.strip(WHITESPACE_CHARS)
        ]
        runs = []
        for start in range(len(lines) - min_lines + 1):
            occurrence = (doc_id, start, lines[start:])
            source = first_occurrences.setdefault(
                tuple(lines[start : start + min_lines]), occurrence
            )
            end = start + shared(source[2], occurrence[2])
            if source is not occurrence and (not runs or end > runs[-1][1]):
                runs.append((start, end, *source[:2]))
        removed_indices = {
            index for start, end, *_ in runs for index in range(start, end)
        }
        line_numbers = [
            sum(bool(line.strip(WHITESPACE_CHARS)) for line in raw_lines[: i + 1])
            for i in range(len(raw_lines))
        ]
        kept_lines = [
            line
            for line, number in zip(raw_lines, line_numbers)
            if number - 1 not in removed_indices
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(removed_indices), runs)
        )
    return result


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(3)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 15))] for _ in range(30)
    ]
    sequences += [[1] * 15, [1] * 8, sequences[0]]
    sequences_df = spark.createDataFrame(
        enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )
    suffix_array_df = build_suffix_array(rank_suffixes(sequences_df)).orderBy("index")
    actual = [
        (tuple(sequences[sequence_id][position:]), *lcps)
        for sequence_id, position, *lcps in suffix_array_df.select(
            "earliest.*", "lcp", "next_lcp"
        ).collect()
    ]
    sorted_suffixes = sorted(
        {tuple(sequence[i:]) for sequence in sequences for i in range(len(sequence))}
    )
    lcp = [0, *map(shared, sorted_suffixes, sorted_suffixes[1:]), 0]
    assert actual == list(zip(sorted_suffixes, lcp, lcp[1:]))


@pytest.mark.parametrize("min_lines", [1, 2])
def test_removes_repeated_runs_after_first_occurrence(spark, min_lines):
    rng = random.Random(min_lines)
    choices = ["a", "a", " a\r", "b", "b", "c", "d", "e", "", " "]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*choices, str(rng.random())]) for _ in range(doc_id % 15)
            ),
        )
        for doc_id in rng.sample(range(-5, 75), 80)
    ]
    rows += [(80, "same\n" * 7), *make_edge_case_rows(100)]
    deduplicated_df = remove_repeated_lines(
        documents(spark, rows), min_lines, block_bytes=5000
    )
    assert_same_rows(deduplicated_df, brute_force_line_dedup(rows, min_lines))


def test_removed_run_references_first_occurrence(spark):
    rows = [(7, "intro\nHome\n\n About \nbody\nHome"), (3, "title\nHome\nAbout")]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)),
        [
            (3, "title\nHome\nAbout", 3, 0, []),
            (7, "intro\nbody\nHome", 5, 2, [(1, 3, 3, 1)]),
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
