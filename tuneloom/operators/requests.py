"""Recommendation requests: parsing, validation, defaults and exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    is_variant_null,
    least,
    lit,
    sequence,
    size,
    sort_array,
    try_variant_get,
    when,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.json_fields import json_fields, json_members, with_json_object
from tuneloom.functions.text import empty_if_null

DEFAULT_LIST_SIZE = 10
REQUEST_FIELDS = (
    "user_id string, user_idx bigint, n_recommendations int, top_n int, "
    "exclude_items array<string>, user_history array<string>, include_scores boolean, "
    "refresh boolean"
)


def parse_requests(raw_df: DataFrame) -> DataFrame:
    """Parse typed requests from a batch or stream of `request_id`, `received_at` and `payload`.

    A gateway may wrap the request in `body`, as an object or a JSON string. Invalid requests never
    fail the job: `error` is set to 'unreadable', or to 'no_user' if both `user_id` and `user_idx`
    are null. `handler_ok` is the stricter check for the online handlers, which require a non-empty
    `user_id`. `n` is the first non-null of `n_recommendations`, `top_n` and the default size; those
    two fields also fall back to the default independently.
    """
    envelopes_df = with_json_object(raw_df, col("payload"), "envelope")
    envelopes_df = envelopes_df.select("*", *json_fields("envelope", "body string"))
    parsed_df = with_json_object(envelopes_df, col("body"), "parsed_body")
    body = try_variant_get("envelope", "$.body", "variant")
    request = (
        when(body.isNull() | is_variant_null(body), col("envelope"))
        .when(json_members(body).isNotNull(), body)
        .otherwise(col("parsed_body"))
    )
    typed_df = parsed_df.withColumn("request", evaluate_once(request)).select(
        "request_id",
        "received_at",
        col("request").isNotNull().alias("readable"),
        *json_fields("request", REQUEST_FIELDS),
    )
    default_size = lit(DEFAULT_LIST_SIZE)
    is_user_missing = col("user_id").isNull() & col("user_idx").isNull()
    return typed_df.withColumns(
        {
            "error": when(~col("readable"), "unreadable").when(
                is_user_missing, "no_user"
            ),
            "handler_ok": empty_if_null("user_id") != "",
            "n": coalesce("n_recommendations", "top_n", default_size),
            "n_recommendations": coalesce("n_recommendations", default_size),
            "top_n": coalesce("top_n", default_size),
            "exclude_items": coalesce("exclude_items", array()),
            "user_history": coalesce("user_history", array()),
            "include_scores": coalesce("include_scores", lit(True)),
            "refresh": coalesce("refresh", lit(False)),
        }
    )


def with_excluded_items(requests_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Replace `exclude_items` and `user_history` with `excluded_items`, a sorted `item_idx` array.

    Null, duplicate and unknown track IDs are ignored. `requests_df` is read twice, so materialize
    it first.
    """
    track_ids = explode(array_union("exclude_items", "user_history")).alias("track_id")
    exclusions_df = (
        requests_df.select("request_id", track_ids)
        .join(tracks_df.select("track_id", "item_idx"), "track_id")
        .groupBy("request_id")
        .agg(sort_array(collect_list("item_idx")).alias("excluded_items"))
    )
    return (
        requests_df.drop("exclude_items", "user_history")
        .join(exclusions_df, "request_id", "left")
        .withColumn("excluded_items", coalesce("excluded_items", array()))
        .withColumn("num_excluded", size("excluded_items"))
    )


def non_excluded_positions(limit: Column, excluded: Column, list_length: int) -> Column:
    """Return the first `limit` 1-based positions of a ranked list that are not in `excluded`."""
    depth = least(limit.cast("bigint") + size(excluded), lit(list_length))
    positions = array_except(sequence(lit(1).cast("bigint"), depth), excluded)
    return when((limit > 0) & (depth > 0), F.slice(positions, 1, limit)).otherwise(
        array()
    )
