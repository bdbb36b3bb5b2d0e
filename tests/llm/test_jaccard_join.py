"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    sort_by_doc_id,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows
from tuneloom.llm import tiles
from tuneloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tuneloom.llm.partenum import PartEnum

# Limit each cell to a few sets so that most similar pairs span two cells.
SMALL_TASK_CONFIG = SimilarityConfig(block_bytes=20_000, cell_features=3000)


def make_corpus():
    rng = random.Random(8)
    base_text = generate_text("flood", 70)
    chain_words = words(generate_text("chain", 200))
    threshold_words = words(generate_text("border", 44))
    texts = [
        replace_words(base_text, *rng.sample(range(70), rng.randrange(4)))
        for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 130, 8)]
    texts += [
        " ".join(threshold_words[:count]) for count in (44, 34, 26, 9, 8, 7, 6, 5)
    ]
    texts += [
        f"{generate_text('boilerplate', 30)} {generate_text(i, i % 9)}"
        for i in range(30)
    ]
    texts += ["One two", "one\tTWO ", "one two three", "É a", "é a", *[base_text] * 5]
    return [*zip(rng.sample(range(900), len(texts)), texts), *make_edge_case_rows(1000)]


def get_shingles(text):
    tokens = words((text or "").encode().lower().decode())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_near_dedup(rows):
    rows = sort_by_doc_id(rows)
    shingle_sets, roots = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if roots[a] != roots[b] and is_similar(shingle_sets[a], shingle_sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    min_id_by_text = {text or "": doc_id for doc_id, text in reversed(rows)}
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            rows[root][0],
            roots.count(root),
            i == root,
            min_id_by_text[text or ""],
        )
        for i, ((doc_id, text), root) in enumerate(zip(rows, roots))
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("3/4", "1/2", "9/10", "1")]
)
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 140), *rng.integers(140, 3000, 60)] * 3:
        features = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_different = int(union_size * (1 - threshold))
        num_left_only = rng.choice([0, num_different // 2, num_different])
        # Make the differing features the rarest, which is the worst-case ordering for both sets.
        frequencies = rng.integers(5, 9, union_size)
        frequencies[:num_different] = rng.integers(rng.choice([1, 2]), 3, num_different)
        left, right = (
            np.r_[:num_left_only, num_different:union_size],
            np.r_[num_left_only:union_size],
        )
        signatures = [
            scheme.signatures(features[side], frequencies[side])
            for side in (left, right)
        ]
        assert len(np.intersect1d(*signatures))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TASK_CONFIG])
def test_components_match_brute_force(spark, similarity):
    expected = brute_force_near_dedup(make_corpus())
    assert len(Counter(row[3] for row in expected)) > 4
    assert_same_rows(
        find_near_duplicates(documents(spark, make_corpus()), similarity), expected
    )


def test_finds_each_similar_pair_of_distinct_texts_once(spark):
    min_id_by_text = {
        text or "": doc_id for doc_id, text in reversed(sort_by_doc_id(make_corpus()))
    }
    doc_shingles = sort_by_doc_id(
        [(doc_id, get_shingles(text)) for text, doc_id in min_id_by_text.items()]
    )
    expected = [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(doc_shingles, 2)
        if is_similar(a, b)
    ]
    assert any(
        4 * intersection_size == 3 * union_size
        for _, _, intersection_size, union_size in expected
    )
    assert_same_rows(
        find_similar_pairs(documents(spark, make_corpus()), SMALL_TASK_CONFIG), expected
    )


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    """Every third copy is below the threshold but still shares most signatures with the others."""
    text = generate_text("flood", 104)
    rng = random.Random(5)
    assignment_counts = []
    edits = [rng.sample(range(4, 100, 5), 4 if n % 3 == 0 else 1) for n in range(600)]
    rows = [
        (n, replace_words(text, *positions, 1000 + n))
        for n, positions in enumerate(edits)
    ]
    original_map_tiles = tiles._map_tiles

    def spy_map_tiles(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_map_tiles(assignments_df, *args)

    monkeypatch.setattr(tiles, "_map_tiles", spy_map_tiles)
    result_df = find_near_duplicates(documents(spark, rows), SMALL_TASK_CONFIG)
    expected = [(n, n if n % 3 == 0 else 1) for n, _ in rows]
    assert_same_rows(result_df.select("doc_id", "component_id"), expected)
    assert sum(assignment_counts) < 5 * len(rows)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text("group", 90)
    rows = [
        (4, text),
        (2, replace_words(text, 5)),
        (2, replace_words(text, 5)),
        (None, text),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(deduplicated_df, documents(spark, [rows[1], *rows[4:]]))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
