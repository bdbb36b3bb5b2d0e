"""Track popularity statistics, popularity-based recommendations and baseline ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tuneloom.operators.ordering import (
    NumberedRows,
    number_rows,
    repartition_for_fanout,
)
from tuneloom.operators.ratings import PAIR_KEY_COLUMNS
from tuneloom.operators.requests import with_excluded_items
from tuneloom.operators.unplayed import (
    first_unplayed,
    with_played_positions,
    unplayed_before,
)

# Requests that need more ranks than this are paginated across several tasks.
RANKS_PER_PAGE = 4096


def track_statistics(
    interactions_df: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Compute play count, mean position, popularity rank and percentile per `track_uri`.

    A lower percentile means a more popular track. If duplicate interactions are pre-aggregated,
    `count_col` names the column that holds their count.
    """
    weight = col(count_col) if count_col else lit(1).cast("bigint")
    position_count = F.sum(when(col("position").isNotNull(), weight))
    plays_df = interactions_df.groupBy("track_uri").agg(
        F.sum(weight).alias("play_count"),
        (F.sum(col("position") * weight) / position_count).alias("avg_position"),
    )
    ranking = number_rows(
        plays_df, [desc("play_count"), "track_uri"], "popularity_rank"
    )
    rank = col("popularity_rank") + 1
    return ranking.rows.withColumns(
        {"popularity_rank": rank, "popularity_percentile": rank / ranking.size}
    )


def build_popularity_ranking(play_counts_df: DataFrame) -> NumberedRows:
    """Rank tracks by descending total `play_count`, with `item_idx` as the 0-based rank."""
    plays_df = play_counts_df.groupBy("track_id").agg(
        F.sum("play_count").alias("play_count")
    )
    return number_rows(plays_df, [desc("play_count"), "track_id"], "item_idx")


def top_popular_unplayed(play_counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most popular tracks that each user has not played, with their `rank`."""
    ranking = build_popularity_ranking(play_counts_df)
    played_df = play_counts_df.join(
        ranking.rows.select("track_id", "item_idx"), "track_id"
    )
    positions_df = with_played_positions(
        played_df.select("user_id", "item_idx"), "user_id", lit(True), ranking.size
    )
    return (
        first_unplayed(positions_df, "user_id", ranking.size, limit)
        .join(ranking.rows, "item_idx", "left")
        .select("user_id", "rank", "track_id", "play_count")
    )


def popularity_ranks(play_counts_df: DataFrame, test_pairs_df: DataFrame) -> DataFrame:
    """Rank each test pair's track by popularity among the tracks that its user has not played.

    Test pairs are dropped if the user already played the track or if no user has played it.
    """
    ranking = build_popularity_ranking(play_counts_df)
    pairs_df = (
        play_counts_df.select(*PAIR_KEY_COLUMNS, lit(True).alias("known"))
        .union(test_pairs_df.select(*PAIR_KEY_COLUMNS, lit(False)))
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(bool_or("known").alias("known"))
        .join(ranking.rows.select("track_id", "item_idx"), "track_id")
    )
    positions_df = with_played_positions(
        pairs_df, "user_id", col("known"), ranking.size
    )
    return positions_df.filter(~col("known")).select(
        *PAIR_KEY_COLUMNS, (unplayed_before() + 1).alias("positive_rank")
    )


def popularity_score(rank: Column) -> Column:
    """Return a substitute for the model score: 1 at rank 1, decreasing by 0.1 per rank."""
    return (11 - rank) / 10


def recommend_popular_tracks(
    requests_df: DataFrame, ranking: NumberedRows, page_size: int = RANKS_PER_PAGE
) -> DataFrame:
    """Return the `n` most popular tracks for each request, skipping its excluded tracks."""
    ranked_df = with_popular_lists(
        with_excluded_items(requests_df, ranking.rows), ranking, page_size
    )
    return ranked_df.select("request_id", "rank", "track_id", "plays", "score")


def with_popular_lists(
    requests_df: DataFrame, ranking: NumberedRows, page_size: int = RANKS_PER_PAGE
) -> DataFrame:
    """Expand each request to its `n` most popular non-excluded tracks, preserving its columns.

    `requests_df` must already have the columns added by `with_excluded_items`.
    """
    last_idx = (
        least(col("n").cast("bigint") + col("num_excluded"), lit(ranking.size)) - 1
    )
    page_starts = explode(sequence(lit(0), last_idx, lit(page_size)))
    pages_df = requests_df.filter(last_idx >= 0).withColumn("start", page_starts)
    start = col("start")
    page = sequence(start, least(start + page_size - 1, last_idx))
    rank_offset = start - size(
        F.filter("excluded_items", lambda item_idx: item_idx < start)
    )
    return (
        repartition_for_fanout(
            pages_df.withColumn("ranked_before", rank_offset), "request_id", "start"
        )
        .select(
            "*",
            posexplode(array_except(page, "excluded_items")).alias("nth", "item_idx"),
        )
        .withColumn("rank", (col("ranked_before") + col("nth") + 1).cast("int"))
        .filter(col("rank") <= col("n"))
        .join(ranking.rows, "item_idx", "left")
        .withColumns(
            {"plays": col("play_count"), "score": popularity_score(col("rank"))}
        )
    )
