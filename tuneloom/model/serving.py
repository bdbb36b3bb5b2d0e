"""Batch serving of recommendations. Each user is ranked once, regardless of request count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tuneloom.model.catalogue import Catalogue
from tuneloom.model.ranking import top_tracks
from tuneloom.operators.metadata import with_display_fields
from tuneloom.operators.ordering import NumberedRows, repartition_for_fanout
from tuneloom.operators.popularity import popularity_score, with_popular_lists
from tuneloom.operators.requests import (
    DEFAULT_LIST_SIZE,
    non_excluded_positions,
    with_excluded_items,
)
from tuneloom.workspace import materialize

UNKNOWN_USER = "unknown"
# The `model_version` reported by popularity-based responses.
POPULARITY_VERSION = "popularity"


def resolve_users(df: DataFrame, model_users: DataFrame) -> DataFrame:
    """Set `user_idx` to the model user used to score each row, and add `cold_start`.

    An explicit `user_idx` takes precedence over `user_id`. Unknown users fall back to the user
    with the lowest index.
    """

    def index_key(index: Column) -> Column:
        return concat(lit("#"), index)

    def id_key(user_id: str) -> Column:
        return concat(lit("="), user_id)

    explicit_idx = (
        col("user_idx") if "user_idx" in df.columns else lit(None).cast("bigint")
    )
    # Use one join for both key types. Separate joins would each skew all null keys into one task.
    user_lookup = model_users.select(
        explode(array(index_key(col("user_idx")), id_key("user_id"))).alias("_key"),
        col("user_idx").alias("_found"),
    )
    fallback_idx = model_users.agg(F.min("user_idx")).scalar()
    return (
        df.withColumn("_key", coalesce(index_key(explicit_idx), id_key("user_id")))
        .join(user_lookup, "_key", "left")
        .withColumns(
            {
                "user_idx": coalesce("_found", fallback_idx),
                "cold_start": isnull("_found"),
            }
        )
        .drop("_key", "_found")
    )


def resolve(
    requests: DataFrame, model_users: DataFrame, model_tracks: DataFrame
) -> DataFrame:
    """Map the user and the exclusions of each valid parsed request to the model's indices."""
    valid_requests = requests.filter(col("error").isNull())
    return resolve_users(
        with_excluded_items(valid_requests, model_tracks), model_users
    ).withColumn("user_id", coalesce("user_id", lit(UNKNOWN_USER)))


def build_responses(catalogue: Catalogue, resolved: DataFrame) -> DataFrame:
    """Build one nested response per request, including empty ones. Materialize `resolved` first.

    Each user is ranked to the maximum depth that their requests need. Each request then takes the
    top positions of that ranking, skipping its excluded tracks.
    """
    size = col("n_recommendations")
    required_depth = size.cast("bigint") + col("num_excluded")
    depths = (
        resolved.filter(size > 0)
        .groupBy("user_idx")
        .agg(F.max(required_depth).alias("depth"))
    )
    ranked = materialize(
        top_tracks(catalogue, depths).select(
            "user_idx",
            col("rank").cast("bigint").alias("place"),
            "item_idx",
            "track_id",
            "score",
        )
    )
    excluded_positions = (
        resolved.select(
            "request_id", "user_idx", explode("excluded_items").alias("item_idx")
        )
        .join(ranked, ["user_idx", "item_idx"])
        .groupBy("request_id")
        .agg(collect_list("place").alias("skipped"))
    )
    positions = non_excluded_positions(
        size, coalesce("skipped", array()), catalogue.size
    )
    request_cols = ["request_id", "user_id", "user_idx", "num_excluded"]
    entry = struct(
        (col("offset") + 1).alias("rank"),
        "track_id",
        when(col("include_scores"), col("score")).alias("score"),
    )
    entries = sort_array(collect_list(when(col("place").isNotNull(), entry)))
    return (
        repartition_for_fanout(resolved, "request_id")
        .join(excluded_positions, "request_id", "left")
        .select(
            *request_cols,
            "include_scores",
            posexplode_outer(positions).alias("offset", "place"),
        )
        .join(ranked, ["user_idx", "place"], "left")
        .groupBy(request_cols)
        .agg(entries.alias("recommendations"))
        .withColumn("model_version", lit(catalogue.model.version))
    )


def build_popularity_responses(
    popular_tracks: NumberedRows, requests: DataFrame
) -> DataFrame:
    """Like `build_responses`, but answer parsed requests with the most played tracks."""
    requests = materialize(with_excluded_items(requests, popular_tracks.rows))
    ranked = with_popular_lists(
        requests.withColumn("n", col("n_recommendations")), popular_tracks
    )
    score = when(col("include_scores"), col("score")).alias("score")
    entries = sort_array(collect_list(struct("rank", "track_id", score)))
    lists = ranked.groupBy("request_id").agg(entries.alias("recommendations"))
    return requests.join(lists.hint("merge"), "request_id", "left").select(
        "request_id",
        coalesce("user_id", lit(UNKNOWN_USER)).alias("user_id"),
        "num_excluded",
        coalesce("recommendations", array()).alias("recommendations"),
        lit(POPULARITY_VERSION).alias("model_version"),
    )


def build_display_view(
    catalogue: Catalogue,
    features: DataFrame,
    metadata: DataFrame,
    depth: int = DEFAULT_LIST_SIZE,
) -> DataFrame:
    """Return the last track and top tracks with metadata for each model or feature table user."""
    users = catalogue.model.users
    profiles = features.select("user_id", "last_track")
    all_users = resolve_users(
        profiles.join(users.select("user_id"), "user_id", "full"), users
    )
    lists = with_display_fields(top_tracks(catalogue, depth).drop("user_id"), metadata)
    # Spark cannot estimate the ranking's size, so hint a sort-merge join to prevent a broadcast.
    # Cold-start users share one `user_idx`; an inner join lets AQE split that skewed key.
    return all_users.join(lists.hint("merge"), "user_idx")


def build_recommendation_lists(catalogue: Catalogue, requests: DataFrame) -> DataFrame:
    """Add `recommendations` to rows of `user_idx`, `size` and `left_out` (excluded track or null)."""
    required_depth = least(col("size").cast("bigint") + 1, lit(catalogue.size)).cast(
        "int"
    )
    depths = requests.groupBy("user_idx").agg(F.max(required_depth).alias("depth"))
    return _build_lists_from_ranking(
        requests, top_tracks(catalogue, depths), required_depth
    )


def build_popularity_lists(
    popular_tracks: NumberedRows, requests: DataFrame
) -> DataFrame:
    """Add the `size` most played tracks to each row as `recommendations`."""
    dummy_user = lit(0).alias("user_idx")
    rank = (col("item_idx") + 1).alias("rank")
    ranked = popular_tracks.rows.select(
        dummy_user, rank, "track_id", popularity_score(rank).alias("score")
    )
    unfiltered = requests.select(
        "*", dummy_user, lit(None).cast("string").alias("left_out")
    )
    return _build_lists_from_ranking(
        unfiltered, ranked, least("size", lit(popular_tracks.size))
    )


def _build_lists_from_ranking(
    requests: DataFrame, ranked: DataFrame, required_depth: Column
) -> DataFrame:
    """Build each distinct list once, reading the ranking only down to its `required_depth`.

    Identical cold-start requests share one list, and a long list does not inflate the others.
    """
    keyed = requests.withColumn("shape", struct("user_idx", "size", "left_out"))
    entries = sort_array(collect_list(struct("rank", "track_id", "score")))
    top_entries = transform(
        F.slice(entries, 1, "shape.size"), lambda entry: entry.dropFields("rank")
    )
    lists = (
        keyed.select("shape", "user_idx", required_depth.alias("reach"))
        .distinct()
        .withColumn("rank", explode(sequence(lit(1), "reach")))
        .join(ranked.hint("merge"), ["user_idx", "rank"])
        .filter(~col("track_id").eqNullSafe(col("shape.left_out")))
        .groupBy("shape")
        .agg(top_entries.alias("served"))
    )
    return keyed.join(lists.hint("merge"), "shape", "left").select(
        *requests.columns, coalesce("served", array()).alias("recommendations")
    )
