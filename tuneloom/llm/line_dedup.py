"""Line deduplication with a suffix array.

Documents are encoded as sequences of line ids. In their suffix array, all occurrences of a run of
lines are adjacent and form an interval in which every longest common prefix (LCP) meets the
minimum length. The occurrence that comes first in the corpus is the original. All others are
duplicates, and the minimum LCP between a duplicate and the original gives the match length.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tuneloom.llm.arrays import (
    counts_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
)
from tuneloom.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    document_order_key,
    materialize_blocks,
)
from tuneloom.llm.groups import with_group_aggregates
from tuneloom.llm.suffix_array import (
    SUFFIX_KEY,
    with_increasing_id,
    rank_suffixes,
    build_suffix_array,
)
from tuneloom.llm.tasks import Columns
from tuneloom.llm.words import WHITESPACE_CHARS, text_or_empty
from tuneloom.operators.ordering import slice_count, with_running_aggregates
from tuneloom.workspace import materialize

# Single lines, such as headings or closing braces, are often repeated legitimately.
MIN_LINES = 2
_WHITESPACE_BYTES = WHITESPACE_CHARS.encode()
_OUTPUT_SCHEMA = (
    "doc_id bigint, text string, n_lines bigint, n_removed bigint, "
    "runs array<struct<start: int, end: int, source_id: bigint, source_start: int>>"
)


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove each run of `min_lines` or more lines that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. Lines are split on line feeds
    and compared with surrounding whitespace trimmed. Blank lines are neither counted nor compared,
    and are removed only when the preceding line is removed.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed`, and the
    removed `runs`. Each run has a zero-based, end-exclusive line range, and the `source_id` and
    `source_start` of its original. A run extends as far as it matches that original.

    Null text is treated as empty. A null `doc_id` sorts last, and ties on id are broken by input
    order, so the first of several duplicate rows keeps the lines.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    blocks = materialize_blocks(
        documents.select("doc_id", text_or_empty().alias("text")), block_bytes
    )
    occurrences = materialize(_build_line_id_sequences(blocks, min_lines))
    # Index each distinct sequence once, with ids assigned in order of first occurrence.
    distinct = occurrences.groupBy("symbols").agg(
        F.min(document_order_key("start")).alias("first")
    )
    sequences = with_increasing_id(distinct, ["first"], "sequence")
    suffixes = rank_suffixes(sequences)
    matches = _match_sequences(
        sequences,
        suffixes,
        _find_first_occurrences(build_suffix_array(suffixes), min_lines),
    )
    block_matches = occurrences.join(materialize(matches), "symbols").drop("symbols")
    return blocks.visit(_remove_duplicate_runs, _OUTPUT_SCHEMA, block_matches).drop(
        "block"
    )


def _build_line_id_sequences(blocks: DocumentBlocks, min_lines: int) -> DataFrame:
    """Return each row's line id sequences (`symbols`) with their `start` positions.

    Sequences are split at unique lines, since a repeated run cannot contain one.
    """
    schema = "row bigint, doc_id bigint, position int, digest binary"
    lines = materialize(blocks.visit(_hash_lines, schema))
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        repeated.select("digest", monotonically_increasing_id().alias("symbol"))
    )
    gaps = col("position") - row_number().over(
        Window.partitionBy("row").orderBy("position")
    )
    symbols = sort_array(collect_list(struct("position", "symbol")))["symbol"]
    return (
        lines.join(line_ids, "digest")
        .withColumn("gaps", gaps)
        .groupBy("row", "gaps", "block", "doc_id")
        .agg(F.min("position").alias("start"), symbols.alias("symbols"))
        .filter(size("symbols") >= min_lines)
        .drop("gaps")
    )


def _find_first_occurrences(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Find each suffix's first occurrence (`original`) and the match length in lines (`shared`).

    Both scans are partitioned into slices, since one LCP interval may span most of the array.
    """
    slice_width = suffix_array.count() // slice_count(suffix_array.sparkSession) + 1
    candidates = suffix_array.filter(col("remaining") >= min_lines).withColumn(
        "all", lit(0)
    )
    interval_ends = {"interval": col("next_lcp") < min_lines}
    intervals = with_running_aggregates(
        candidates,
        "all",
        ["index"],
        floor(col("index") / slice_width),
        counts=interval_ends,
    )
    with_original = with_group_aggregates(
        materialize(intervals),
        ["interval"],
        F.min(struct("earliest", "index")).alias("centre"),
    )

    offset = col("index") - col("centre.index")
    lcp_toward_original = when(offset > 0, col("lcp")).when(offset < 0, col("next_lcp"))
    with_distance = with_original.select(
        *SUFFIX_KEY,
        col("centre.earliest").alias("original"),
        struct("interval", (offset > 0).alias("after")).alias("side"),
        F.abs(offset).alias("distance"),
        coalesce(lcp_toward_original, "remaining").alias("inward"),
    )
    with_running_min = with_running_aggregates(
        materialize(with_distance),
        "side",
        ["distance"],
        floor(col("distance") / slice_width),
        maxima={"negated": -col("inward")},
    )
    match_length = least("inward", -col("negated"))
    return materialize(
        with_running_min.select(*SUFFIX_KEY, "original", match_length.alias("shared"))
    )


def _match_sequences(
    sequences: DataFrame, suffixes: DataFrame, originals: DataFrame
) -> DataFrame:
    """For each sequence's `symbols`, list the first occurrence of the run at each position."""
    match = struct(
        "position",
        "shared",
        "first.row",
        "first.doc_id",
        (col("first.start") + col("original.position")).alias("line"),
    )
    sources = sequences.select(col("sequence").alias("source"), "first")
    return (
        suffixes.join(originals, SUFFIX_KEY)
        .join(sources, col("source") == col("original.sequence"))
        .groupBy("sequence")
        .agg(sort_array(collect_list(match)).alias("matches"))
        .join(sequences, "sequence")
        .select("symbols", "matches")
    )


def _split_lines(documents: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    texts = documents["text"].cast(pa.binary()).to_pylist()
    return zip(documents["row"].to_pylist(), (text.split(b"\n") for text in texts))


def _hash_lines(documents: pa.Table) -> Columns:
    counts, digests = [], []
    for _, lines in _split_lines(documents):
        non_blank = [
            trimmed for line in lines if (trimmed := line.strip(_WHITESPACE_BYTES))
        ]
        counts.append(len(non_blank))
        digests += [
            hashlib.blake2b(line, digest_size=16).digest() for line in non_blank
        ]
    doc_indices = offsets_to_list_indices(counts_to_offsets(counts))
    id_cols = {name: documents[name].take(doc_indices) for name in ("row", "doc_id")}
    return id_cols | {"position": concat_ranges(0, counts), "digest": digests}


def _remove_duplicate_runs(documents: pa.Table, sequences: pa.Table) -> Columns:
    """Remove every run except its original. Runs contained in an earlier run are not reported."""
    runs_by_row = defaultdict(list)
    for sequence in sequences.sort_by("start").to_pylist():
        runs = runs_by_row[sequence["row"]]
        for match in sequence["matches"]:
            start = sequence["start"] + match["position"]
            end = start + match["shared"]
            is_duplicate = (match["row"], match["line"]) != (sequence["row"], start)
            if is_duplicate and (not runs or end > runs[-1][1]):
                runs.append((start, end, match["doc_id"], match["line"]))

    columns = defaultdict(list)
    for row, lines in _split_lines(documents):
        removed_positions = {
            line for start, end, *_ in runs_by_row[row] for line in range(start, end)
        }
        kept_lines, line_count = [], 0
        for line in lines:
            line_count += bool(line.strip(_WHITESPACE_BYTES))
            if line_count - 1 not in removed_positions:
                kept_lines.append(line)
        columns["text"].append(b"\n".join(kept_lines))
        columns["n_lines"].append(line_count)
        columns["n_removed"].append(len(removed_positions))
        columns["runs"].append(runs_by_row[row])
    texts = pa.array(columns["text"], pa.binary()).view(pa.string())
    return columns | {"doc_id": documents["doc_id"], "text": texts}
