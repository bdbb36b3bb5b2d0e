"""Exact deduplication using content-defined chunking.

Chunk boundaries depend only on content, so identical texts produce identical chunks. Identical
chunks share an ID, and a text's recipe is its ordered list of chunk IDs. Two texts are equal if and
only if their recipes are equal, so documents are never shuffled. Only chunks with a repeated
fingerprint are shuffled, once per block, for a byte-level comparison, so hash collisions cannot
affect the result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)

from tuneloom.llm.arrays import GOLDEN_RATIO_64, unpack_binary
from tuneloom.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    find_document_indices,
    document_order_key,
    materialize_blocks,
)
from tuneloom.llm.groups import with_group_aggregates
from tuneloom.llm.tasks import Columns
from tuneloom.llm.words import collapse_whitespace, text_or_empty
from tuneloom.workspace import materialize

_HASH_WINDOW_BYTES = 8


@dataclass(frozen=True)
class Chunker:
    """Splits after 8-byte windows whose hash has `zero_bits` leading zeros, within size limits."""

    min_bytes: int = 512
    max_bytes: int = 8192
    zero_bits: int = 10
    fingerprint_bytes: int = 8

    def cuts(self, text: np.ndarray) -> list[int]:
        """Return the start offset of each chunk, followed by the end offset of the last chunk."""
        candidates = []
        if len(text) > max(self.min_bytes, _HASH_WINDOW_BYTES):
            windows = np.ndarray(
                len(text) - _HASH_WINDOW_BYTES + 1, "<u8", text, strides=(1,)
            )
            is_candidate = windows * GOLDEN_RATIO_64 < 1 << (64 - self.zero_bits)
            candidates = (np.flatnonzero(is_candidate) + _HASH_WINDOW_BYTES).tolist()
        boundaries = [0]
        while boundaries[-1] < len(text):
            idx = bisect_left(candidates, boundaries[-1] + self.min_bytes)
            boundaries.append(
                min(
                    *candidates[idx : idx + 1],
                    boundaries[-1] + self.max_bytes,
                    len(text),
                )
            )
        return boundaries

    def fingerprint(self, chunk: np.ndarray) -> int:
        """Hash a chunk. The hash is only used to select candidates for byte-level comparison."""
        digest = hashlib.blake2b(chunk, digest_size=self.fingerprint_bytes).digest()
        return int.from_bytes(digest, signed=True)


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose text is identical after collapsing whitespace.

    Returns one row per input row: `doc_id`, `keep_id` (the smallest ID in its group), `group_size`,
    `kept`, and `text_sha256`, the digest of the whitespace-normalized text.

    Null text is treated as empty. Exactly one row per group is marked `kept`: null `doc_id` values
    sort last, and ties on `doc_id` are broken by input order.
    """
    normalized = documents.select(
        "doc_id", collapse_whitespace(text_or_empty()).alias("text")
    )
    blocks = materialize_blocks(normalized, block_bytes)
    digests = blocks.rows.select(
        "row", "doc_id", sha2("text", 256).alias("text_sha256")
    )
    recipes = digests.join(
        _build_chunk_recipes(blocks, chunker), "row", "left"
    ).withColumn("recipe", coalesce("recipe", array()))
    grouped = with_group_aggregates(
        materialize(recipes),
        ["recipe"],
        F.min(document_order_key()).alias("first"),
        count("*").alias("group_size"),
    )
    return grouped.select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.row") == col("row")).alias("kept"),
        "text_sha256",
    )


def _build_chunk_recipes(blocks: DocumentBlocks, chunker: Chunker) -> DataFrame:
    """Return `row` and `recipe` (the ordered chunk IDs) for each non-empty text.

    Each chunk occurrence gets a unique `number`. A chunk's ID is the smallest `number` among all
    occurrences with the same bytes.
    """

    def chunk_documents(documents: pa.Table) -> Columns:
        data, offsets = unpack_binary(documents["text"], np.uint8)
        records = []
        for row_id, text in zip(
            documents["row"].to_pylist(), np.split(data, offsets[1:-1])
        ):
            boundaries = chunker.cuts(text)
            records += [
                (row_id, start, end, chunker.fingerprint(text[start:end]))
                for start, end in zip(boundaries, boundaries[1:])
            ]
        return dict(zip(("row", "start", "end", "fingerprint"), zip(*records)))

    chunks = blocks.visit(
        chunk_documents, "row bigint, start int, end int, fingerprint bigint"
    )
    chunks = materialize(chunks.withColumn("number", monotonically_increasing_id()))
    duplicate_fingerprints = chunks.groupBy("fingerprint").count().filter("count > 1")
    candidates = chunks.join(
        materialize(duplicate_fingerprints), "fingerprint", "left_semi"
    )

    contents = blocks.visit(
        _get_distinct_chunks, "content binary, numbers array<bigint>", candidates
    )
    canonical_ids = with_group_aggregates(
        materialize(contents),
        ["content"],
        F.min(array_min("numbers")).alias("identifier"),
    ).select(explode("numbers").alias("number"), "identifier")

    entry = struct("start", coalesce("identifier", "number").alias("identifier"))
    recipe = sort_array(collect_list(entry))["identifier"]
    return (
        chunks.join(canonical_ids, "number", "left")
        .groupBy("row")
        .agg(recipe.alias("recipe"))
    )


def _get_distinct_chunks(documents: pa.Table, chunks: pa.Table) -> Columns:
    """Group the given chunks of a block by content and collect their occurrence IDs."""
    data, offsets = unpack_binary(documents["text"], np.uint8)
    doc_offsets = offsets[find_document_indices(documents, chunks)]
    starts = doc_offsets + chunks["start"].to_numpy()
    ends = doc_offsets + chunks["end"].to_numpy()
    ids_by_content = defaultdict(list)
    for start, end, occurrence_id in zip(starts, ends, chunks["number"].to_pylist()):
        ids_by_content[data[start:end].tobytes()].append(occurrence_id)
    return {"content": list(ids_by_content), "numbers": list(ids_by_content.values())}
