"""Test exact deduplication against a reference that groups by whitespace-normalized text."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    sort_by_doc_id,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tuneloom.llm.exact_dedup import Chunker, find_exact_duplicates


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_by_doc_id(rows):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


# With one-byte fingerprints, most chunks collide and only the byte comparison distinguishes them.
@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(16, 64, 4, fingerprint_bytes=1)]
)
def test_duplicate_groups_match_brute_force(spark, chunker):
    first = generate_text("first", 900)
    second = generate_text("second", 900)
    texts = [
        first,
        first.replace(" ", " \n\t"),
        f" {first}",
        first.upper(),
        replace_words(first, 899),
    ]
    texts += [f"{first} {second}", f"{second} {first}", "a\xa0b", "a b", *["hot"] * 200]
    texts += [f"short {i}" for i in range(300)]
    rows = [*zip(range(len(texts), 0, -1), texts), *make_edge_case_rows(1000)]
    result_df = find_exact_duplicates(
        documents(spark, rows), chunker, block_bytes=30_000
    )
    assert_same_rows(result_df, brute_force_exact_dedup(rows))


def test_chunks_are_content_defined_and_within_size_limits():
    def split_into_chunks(text):
        boundaries = Chunker().cuts(np.frombuffer(text, np.uint8))
        return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]

    text = generate_text("chunks", 9000).encode() + b"z" * 20_000
    chunks = split_into_chunks(text)
    shifted_chunks = split_into_chunks(b"a new opening " + text)
    assert b"".join(chunks) == text
    assert all(512 <= len(chunk) <= 8192 for chunk in chunks[:-1])
    assert len(set(chunks) - set(shifted_chunks)) <= 2 < len(chunks) // 10


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
