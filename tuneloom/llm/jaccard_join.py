"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A document's shingle set holds its distinct word 5-grams, with ASCII letters lowercased. A shorter
document has a single shingle containing all its words. A document with no words or null text has
an empty set and matches nothing. Shingles are compared by their 64-bit hashes.

Identical texts are deduplicated first. Global shingle counts then determine the rare PartEnum
signatures of each set (`partenum`), and candidate pairs that share one are verified (`tiles`).
"""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tuneloom.llm import tiles
from tuneloom.llm.arrays import deduplicate_lists, counts_to_offsets
from tuneloom.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    document_order_key,
    materialize_blocks,
)
from tuneloom.llm.groups import with_group_aggregates
from tuneloom.llm.partenum import PartEnum
from tuneloom.llm.tally import LOOKUP_REQUEST_SCHEMA, HashAggregator
from tuneloom.llm.tasks import Columns
from tuneloom.llm.words import split_words, text_or_empty, ngram_hashes, ngram_starts
from tuneloom.workspace import materialize

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. The last two fields control task size and do not affect results."""

    threshold: float = 0.75
    shingle_words: int = 5
    block_bytes: int = BLOCK_BYTES
    cell_features: int = tiles.CELL_FEATURES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    @property
    def scheme(self) -> PartEnum:
        """The signature scheme, with the threshold as an exact fraction."""
        return PartEnum(Fraction(self.threshold).limit_denominator())


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component), `component_size`, `kept`, and `copy_of` (the smallest id with identical text).

    Exactly one row per component is `kept`. A null `doc_id` sorts last, and ties on id are broken
    by input order. Similarity depends only on the text, not on the id.
    """
    blocks = materialize_blocks(documents.select("doc_id", "text"), config.block_bytes)
    return _groups(blocks, config).drop("block", "row")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all input columns."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("others")
    blocks = materialize_blocks(
        documents.select("doc_id", "text", metadata), config.block_bytes
    )
    deduplicated = blocks.without(_groups(blocks, config).filter("NOT kept")).rows
    document = col("others").withField("text", col("text"))
    return deduplicated.select(document.alias("document")).select("document.*")


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `left_id`, `right_id`, `intersection` and `union` for similar pairs of distinct texts.

    Identical texts are represented by their `copy_of`. Near duplicates can still produce a
    quadratic number of pairs, so prefer `find_near_duplicates` unless you need the pairs.
    """
    blocks = materialize_blocks(documents.select("doc_id", "text"), config.block_bytes)
    shingle_sets = _build_shingle_sets(
        blocks, _map_exact_duplicates(blocks), config
    ).filter("home IS NOT NULL")
    edges = tiles.find_similarity_edges(
        shingle_sets, config.scheme, config.cell_features
    )
    for side in ("left", "right"):
        edges = edges.join(
            blocks.rows.select("row", "doc_id").toDF(side, f"{side}_id"), side
        )
    ids = array_sort(array("left_id", "right_id"))
    return edges.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "intersection", "union"
    )


def _groups(blocks: DocumentBlocks, config: SimilarityConfig) -> DataFrame:
    duplicate_map = _map_exact_duplicates(blocks)
    shingle_sets = _build_shingle_sets(blocks, duplicate_map, config)
    candidates = shingle_sets.filter("home IS NOT NULL")
    components = tiles.find_components(candidates, config.scheme, config.cell_features)
    originals = shingle_sets.select("row", "size").join(components, "row", "left")
    originals = materialize(originals.withColumnRenamed("row", "original"))

    component = coalesce(when(col("size") == 0, col("row")), "component", "original")
    grouped = with_group_aggregates(
        materialize(
            duplicate_map.join(originals, "original").withColumn("component", component)
        ),
        ["component"],
        F.min(document_order_key()).alias("first"),
        count("*").alias("component_size"),
    )
    return grouped.select(
        "block",
        "row",
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("first.row") == col("row")).alias("kept"),
        "copy_of",
    )


def _map_exact_duplicates(blocks: DocumentBlocks) -> DataFrame:
    """Map each row to the first row with the same text (`original`) and its id (`copy_of`)."""
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    digests = materialize(blocks.rows.select("block", "row", "doc_id", digest))
    grouped = with_group_aggregates(
        digests, ["digest"], F.min(document_order_key()).alias("first")
    )
    original_cols = [
        col("first.row").alias("original"),
        col("first.doc_id").alias("copy_of"),
    ]
    return materialize(grouped.select("block", "row", "doc_id", *original_cols))


def _build_shingle_sets(
    blocks: DocumentBlocks, duplicate_map: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build each original row's shingle set for `tiles`. Unmatchable sets carry only their size."""
    originals = blocks.without(duplicate_map.filter("row != original"))
    aggregator = HashAggregator.of_counts(blocks)
    scheme = config.scheme
    shingle_words = config.shingle_words

    def request_counts(documents: pa.Table) -> Columns:
        shingles, _ = _compute_shingles(documents["text"], shingle_words)
        return aggregator.ask(shingles, shingles, 1)

    def compute_signatures(documents: pa.Table, responses: pa.Table) -> Columns:
        shingles, offsets = _compute_shingles(documents["text"], shingle_words)
        counts = aggregator.read(shingles, responses)
        sizes = np.diff(offsets)
        shared_sizes = np.diff(counts_to_offsets(counts > 1)[offsets])
        columns = defaultdict(lambda: [None] * len(documents))
        for i in np.flatnonzero((sizes > 0) & scheme.similar(shared_sizes, sizes)):
            doc_slice = slice(offsets[i], offsets[i + 1])
            if len(
                signatures := scheme.signatures(shingles[doc_slice], counts[doc_slice])
            ):
                is_shared = counts[doc_slice] > 1
                columns["signatures"][i] = signatures.view(np.int64)
                columns["shareable"][i] = shingles[doc_slice][is_shared].tobytes()
                columns["home"][i] = _select_partition_key(
                    shingles[doc_slice][is_shared], counts[doc_slice][is_shared]
                )
        signature_cols = {
            name: columns[name] for name in ("signatures", "shareable", "home")
        }
        return {"row": documents["row"], "size": sizes, **signature_cols}

    schema = "row bigint, size bigint, signatures array<bigint>, shareable binary, home bigint"
    responses = aggregator.answer(
        originals.visit(request_counts, LOOKUP_REQUEST_SCHEMA)
    )
    return materialize(
        originals.visit(compute_signatures, schema, responses).drop("block")
    )


def _select_partition_key(shingles: np.ndarray, counts: np.ndarray) -> int:
    """Return the smallest shingle of near-median frequency, to avoid boilerplate and rare edits."""
    median = int(np.sort(counts)[len(counts) // 2])
    return shingles.view(np.int64)[(median / 2 <= counts) & (counts <= median * 2.0)][0]


def _compute_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets and their offsets. Short texts are padded to one shingle."""
    words = split_words(texts, _LOWERCASE_TABLE)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = ngram_starts(
        counts_to_offsets(word_counts + padding), shingle_words
    )
    return deduplicate_lists(ngram_hashes(padded, shingle_words)[starts], offsets)
