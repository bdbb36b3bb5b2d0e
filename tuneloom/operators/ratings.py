"""Play counts and implicit ratings for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, log1p

from tuneloom.operators.interactions import has_valid_keys

PAIR_KEY_COLUMNS = ("user_id", "track_id")


def count_plays(listens_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `play_count` and any extra aggregates per non-empty (`user_id`, `track_id`) pair."""
    grouped = listens_df.filter(has_valid_keys(*PAIR_KEY_COLUMNS)).groupBy(
        *PAIR_KEY_COLUMNS
    )
    return grouped.agg(count("*").alias("play_count"), *aggregates)


def distinct_played_pairs(listens_df: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `track_id`) pairs in which both keys are non-empty."""
    return (
        listens_df.filter(has_valid_keys(*PAIR_KEY_COLUMNS))
        .select(*PAIR_KEY_COLUMNS)
        .distinct()
    )


def with_ratings(play_counts_df: DataFrame, max_plays: int | None = None) -> DataFrame:
    """Add `rating` = ln(1 + plays), and `normalized_rating` in (0, 1].

    Log scaling stops heavy repeat listening from dominating. Ratings are normalized by the rating
    for `max_plays`, which defaults to the highest play count in the input.
    """
    if max_plays is None:
        max_play_count = play_counts_df.agg(F.max("play_count")).scalar()
    else:
        max_play_count = lit(max_plays)
    rating = log1p("play_count")
    return play_counts_df.withColumns(
        {"rating": rating, "normalized_rating": rating / log1p(max_play_count)}
    )
