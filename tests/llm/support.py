"""Helpers for building small synthetic test corpora."""

import random
import re

from tuneloom.workspace import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row",
    "size",
    "key",
    "group",
    "document",
    "others",
    "score",
    "spans",
    "a.b",
)


def words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, num_words):
    """Generate `num_words` random words. Different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6)}{'é' * rng.randrange(9)}" for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced."""
    replacement = "x" + "-".join(map(str, positions))
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(words(text))
    )


def make_edge_case_rows(first_id):
    """Build rows with null, empty, blank and very long texts, duplicates, and reused or null IDs."""
    duplicate_text = "\n".join(
        generate_text(f"repeated {line}", 30) for line in range(3)
    )
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "\x00",
        "z" * 300_000,
        generate_text("long", 40_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, generate_text("same id", 60)),
        (None, duplicate_text),
        (None, generate_text("no id", 60)),
        (None, None),
    ]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding the conflicting columns."""
    extra_columns = {name: name for name in CONFLICTING_COLUMN_NAMES}
    records = [
        dict(zip(("doc_id", "text", "source"), row)) | extra_columns for row in rows
    ]
    for record in records:
        record["n_chars"] = len(record["text"] or "")
    schema = "doc_id bigint, text string, source string, n_chars bigint, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return create_small_dataframe(spark, records, schema)


def sort_by_doc_id(rows):
    """Sort rows by `doc_id` with nulls last, preserving input order for ties."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
