"""Mix sources to target weights using only built-in DataFrame functions.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the
remainder, the source's documents are sorted by a seeded hash, and a prefix sum of their sizes
locates the exact word at which the budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    try_divide,
    try_mod,
    when,
)

from tuneloom.functions.draws import DEFAULT_SEED, random_bits
from tuneloom.llm.groups import with_prefix_sum
from tuneloom.llm.words import truncate_to_words, text_or_empty, word_count
from tuneloom.operators.ordering import number_rows
from tuneloom.workspace import materialize, create_small_dataframe

WEIGHT_CYCLE = (5, 2, 1)


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: a budget of `share` times the corpus word count, split by `weights`.

    `weights` is a mapping or a DataFrame of `source` and `weight`. Sources without a positive
    weight are excluded. Each source is capped at `max_epochs` epochs, and any excess budget is
    redistributed among the other sources by weight.
    """

    weights: DataFrame | Mapping[str | None, float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = number_rows(sources, [col("source").asc_nulls_last()], "place").rows
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of words to sample from each document, including repeats.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target`, and `taken`. For each source, `taken` sums to the target rounded to a whole word.

    Null text has size 0, and a null source is treated as its own source. Rows with a duplicate or
    null `doc_id` are separate documents. The result is deterministic for a given seed and input,
    regardless of row order or partitioning.
    """
    allocated = _allocate_words(documents, config)
    return allocated.select(
        "doc_id", "group.source", "size", "source_size", "target", "taken"
    )


def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture described by `plan_mix`, keeping the input columns.

    A document appears once per epoch that includes it, and documents with no words are dropped.
    In each source, the copy that exhausts the budget has its `text` truncated after the last
    budgeted word, and its `n_chars` updated if that column exists.
    """
    allocated = _allocate_words(
        documents, config, struct("*").alias("document")
    ).filter("taken > 0")
    remaining_words = explode(sequence("taken", lit(1), -col("size"))).alias("left")
    text = truncate_to_words(col("document.text"), col("left"))
    truncated = col("document").withField("text", text)
    if "n_chars" in documents.columns:
        truncated = truncated.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )
    copy = when(col("left") < col("size"), truncated).otherwise(col("document"))
    return (
        allocated.select("document", "size", remaining_words)
        .select(copy.alias("copy"))
        .select("copy.*")
    )


def _allocate_words(
    documents: DataFrame, config: MixtureConfig, *extra_cols: Column
) -> DataFrame:
    doc_sizes = documents.select(
        "doc_id",
        _source_join_key(),
        word_count(text_or_empty()).alias("size"),
        random_bits(config.seed, "mix", "doc_id", "text").alias("key"),
        *extra_cols,
    )
    doc_sizes = materialize(doc_sizes)
    prefix_sums = with_prefix_sum(
        doc_sizes, "group", col("key"), ["doc_id"], "size", "before"
    )

    budget = F.round("target").cast("bigint")
    remainder = coalesce(try_mod(budget, "source_size"), lit(0))
    full_epochs = coalesce(
        try_divide(budget - remainder, "source_size").cast("bigint"), lit(0)
    )
    partial_epoch_words = least(greatest(remainder - col("before"), lit(0)), "size")
    return prefix_sums.join(
        _compute_source_targets(doc_sizes, config), "group"
    ).withColumn("taken", full_epochs * col("size") + partial_epoch_words)


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size and target, collecting only global aggregates to the driver."""
    weights = config.weights
    if isinstance(weights, Mapping):
        records = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights = create_small_dataframe(
            doc_sizes.sparkSession, records, "source string, weight double"
        )
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_sizes.join(weights, "group", "left"))

    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            target = least(weight * words_per_weight, max_words.cast("double"))
            return sources.select("group", "source_size", target.alias("target"))
        words_per_weight = next_estimate


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("group")
