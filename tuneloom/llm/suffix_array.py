"""Suffix array construction over many integer sequences, using distributed prefix doubling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    element_at,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from tuneloom.operators.ordering import number_rows
from tuneloom.workspace import materialize

# Two suffixes are equal if and only if they match on these columns.
SUFFIX_KEY = ["remaining", "name"]
# Pads the end of a sequence. Sorts before every symbol and every rank.
_END_SENTINEL = -1


def with_increasing_id(df: DataFrame, order_by: list[str], id_col: str) -> DataFrame:
    """Materialize `df` with an ID that increases in `order_by` order. Rows must be distinct.

    IDs are not necessarily consecutive.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(id_col, monotonically_increasing_id()))


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank every suffix of `sequences`, which has a numeric `sequence` ID and non-negative `symbols`.

    Returns one row per suffix: `sequence`, `position`, `remaining` (the suffix length), `ranks`
    (the sort key), and `name` (the last element of `ranks`).

    Element k of `ranks` orders suffixes by their first 2^k symbols. It is the rank of the pair of
    elements k - 1 at this position and 2^(k - 1) positions ahead. `ranks` stops growing once it
    covers the whole suffix, and a sequence leaves the loop once its longest suffix is complete.
    """
    exploded_symbols = posexplode("symbols").alias("position", "rank")
    state = sequences.select(
        "sequence", size("symbols").alias("length"), exploded_symbols
    ).withColumns(
        {"remaining": col("length") - col("position"), "ranks": array("rank")}
    )
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    finished_dfs, prefix_length = [], 1
    while prefix_length <= max_length:
        finished_dfs.append(state.filter(col("length") < prefix_length))
        state = materialize(
            _prefix_doubling_step(
                state.filter(col("length") >= prefix_length), prefix_length
            )
        )
        prefix_length *= 2
    ranked = reduce(DataFrame.unionByName, finished_dfs, state).drop("rank", "length")
    return materialize(
        ranked.withColumn("name", element_at("ranks", -1)).hint("rebalance")
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Build the suffix array from the output of `rank_suffixes`, deduplicating equal suffixes.

    Returns one row per distinct suffix: the `SUFFIX_KEY` columns, `earliest` (the sequence and
    position of its first occurrence), its `index` in sorted order, and `lcp` and `next_lcp`, the
    lengths of its longest common prefix with the previous and next entries.
    """
    distinct = suffixes.groupBy("ranks", *SUFFIX_KEY).agg(
        F.min(_suffix_position()).alias("earliest")
    )
    entries = number_rows(materialize(distinct), ["ranks"], "index").rows
    left = entries.select(
        (col("index") + 1).alias("index"), *_pair_side_columns("left", col("earliest"))
    )
    right = entries.select("index", *_pair_side_columns("right", col("earliest")))
    lcp_df = _compute_lcp(left.join(right, "index"), suffixes)
    next_lcp_df = lcp_df.select(
        (col("index") - 1).alias("index"), col("lcp").alias("next_lcp")
    )
    joined = (
        entries.drop("ranks")
        .join(lcp_df, "index", "left")
        .join(next_lcp_df, "index", "left")
    )
    return materialize(joined.fillna(0, ["lcp", "next_lcp"]))


def _prefix_doubling_step(state: DataFrame, prefix_length: int) -> DataFrame:
    lead_rank = lead("rank", prefix_length, _END_SENTINEL).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    paired = state.withColumn("ahead", lead_rank)
    pair_cols = ["rank", "ahead"]
    extended_ranks = when(
        col("remaining") >= prefix_length, array_append("ranks", col("doubled"))
    )
    return (
        paired.join(
            with_increasing_id(
                paired.select(pair_cols).distinct(), pair_cols, "doubled"
            ),
            pair_cols,
        )
        .withColumns(
            {"rank": col("doubled"), "ranks": coalesce(extended_ranks, "ranks")}
        )
        .drop("ahead", "doubled")
    )


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return `index` and `lcp` (longest common prefix length) for pairs of distinct suffixes.

    Suffixes whose first k ranks match share at least 2^(k - 1) symbols and fewer than 2^k. Both
    sides advance past that prefix and are compared again, so each iteration finds one set bit of
    the result.
    """
    rank_matches = zip_with(
        "left_ranks", "right_ranks", lambda left, right: left.eqNullSafe(right)
    )
    num_matching = array_position(array_append(rank_matches, False), False) - 1
    step = col("step")
    updates = {
        "lcp": col("lcp") + step,
        "ended": (step <= 1) | (step >= least("left_remaining", "right_remaining")),
        "left": col("left").withField("position", col("left.position") + step),
        "right": col("right").withField("position", col("right.position") + step),
    }

    pairs = pairs.withColumn("lcp", lit(0))
    finished_dfs = []
    while True:
        with_step = pairs.withColumn("step", F.pow(2, num_matching - 1).cast("int"))
        compared = materialize(with_step.withColumns(updates).select("index", *updates))
        finished_dfs.append(compared.filter("ended").select("index", "lcp"))
        if (pairs := compared.filter("NOT ended")).isEmpty():
            return reduce(DataFrame.union, finished_dfs)
        for side in ("left", "right"):
            pairs = pairs.join(
                suffixes.select(_pair_side_columns(side, _suffix_position())), side
            )


def _suffix_position() -> Column:
    return struct("sequence", "position")


def _pair_side_columns(side: str, position: Column) -> list[Column]:
    prefixed_cols = (
        col(name).alias(f"{side}_{name}") for name in ("ranks", "remaining")
    )
    return [position.alias(side), *prefixed_cols]
