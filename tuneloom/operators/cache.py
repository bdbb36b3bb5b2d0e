"""Batch classification of requests as hits or misses in the per-user recommendation cache.

A request misses if it asks for a refresh or its user has no valid cache entry. A miss caches a
recommendation list with a one-hour TTL. Any listen invalidates its user's entry.

Most misses can be determined from the preceding action alone. Only expiration is sequential, since
each entry's expiry depends on when it was created. It is computed by folding over one aggregate per
user and hour, so the number of steps depends on the time span rather than on the user's activity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)

from tuneloom.functions.times import period_start
from tuneloom.operators.ordering import quantile_slices, with_running_aggregates
from tuneloom.workspace import materialize

CACHE_TTL_SECONDS = 3600
REQUEST_EVENT_TYPE = "recommendation_request"


def requests_to_cache_actions(
    requests: DataFrame, size_field: str, *extra_columns: str
) -> DataFrame:
    """Convert parsed requests to cache actions, taking the list `size` from `size_field`."""
    return requests.select(
        "user_id",
        unix_micros("received_at").alias("at"),
        "request_id",
        lit(None).cast("bigint").alias("seq"),
        greatest(size_field, lit(0)).alias("size"),
        "refresh",
        *extra_columns,
    )


def with_listen_actions(actions: DataFrame, decoded_events: DataFrame) -> DataFrame:
    """Append an action, with a `seq` instead of a `request_id`, for each event with a `user_id`."""
    listens = decoded_events.filter(col("user_id") != "").select(
        "user_id", unix_micros("arrived_at").alias("at"), "seq"
    )
    return actions.unionByName(listens, allowMissingColumns=True)


def classify_cache_requests(
    actions: DataFrame,
    ttl_seconds: int = CACHE_TTL_SECONDS,
    persist_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the requests in `actions` with `second`, `miss` and `source` columns added.

    Actions are ordered by time, with listens first on ties. `source` holds the `at`, `request_id`
    and `size` of the miss that cached the served list. `persist_fn` persists intermediate results
    that are read more than once.
    """
    actions = persist_fn(
        actions.filter(col("user_id") != "").withColumn("second", _epoch_second("at"))
    )
    order_by = ["at", "request_id", "seq"]
    slices = quantile_slices(actions, order_by)

    timeline = with_running_aggregates(
        actions,
        "user_id",
        order_by,
        slices,
        maxima={"previous": struct("at", "request_id")},
    )
    gap_seconds = col("second") - _epoch_second("previous.at")
    is_cache_empty = col("previous.request_id").isNull() | (gap_seconds >= ttl_seconds)
    requests = persist_fn(
        timeline.filter(col("request_id").isNotNull())
        .withColumn("certain", col("refresh") | is_cache_empty)
        # Entries expire on whole seconds, so only the first request in a second can see an expiry.
        .withColumn("in_doubt", ~col("certain") & (gap_seconds > 0))
        .drop("previous")
    )

    classified = (
        requests.join(
            _find_cache_expirations(requests, ttl_seconds),
            ["user_id", "second"],
            "left",
        )
        .withColumn(
            "miss", col("certain") | (col("in_doubt") & col("ended").isNotNull())
        )
        .withColumn("own", when(col("miss"), struct("at", "request_id", "size")))
    )
    return (
        with_running_aggregates(
            classified, "user_id", order_by, slices, maxima={"source": col("own")}
        )
        .withColumn("source", coalesce("own", "source"))
        .select(*actions.columns, "miss", "source")
    )


def request_log_entries(
    classified_requests: DataFrame, catalogue_size: int | None = None
) -> DataFrame:
    """Build an analytics log entry per cache miss, capping list size at `catalogue_size` if set."""
    event = struct(
        lit(REQUEST_EVENT_TYPE).alias("event_type"),
        "request_id",
        "user_id",
        least("size", lit(catalogue_size)).alias("num_recommendations"),
        col("second").alias("timestamp"),
    )
    return classified_requests.filter("miss").select(
        to_json(event).alias("line"), col("second").alias("logged_at")
    )


def _epoch_second(micros_column: str) -> Column:
    return unix_seconds(timestamp_micros(micros_column))


def _find_cache_expirations(requests: DataFrame, ttl_seconds: int) -> DataFrame:
    """Return each (`user_id`, `second`) at which an `in_doubt` request finds an expired entry.

    Results are flagged as `ended`. An entry created in one period of `ttl_seconds` lasts into the
    next, so each period has at most one expiry, which precedes its first `certain` miss.
    """
    second = col("second")
    periods = requests.groupBy(
        "user_id", period_start(second, ttl_seconds).alias("start")
    ).agg(
        F.min(when(col("certain"), second)).alias("first_certain"),
        F.max(when(col("certain"), second)).alias("last_certain"),
        collect_list(when(col("in_doubt"), second)).alias("in_doubt"),
    )

    def merge_period(acc: Column, period: Column) -> Column:
        upper_bound = coalesce(period["first_certain"], period["start"] + ttl_seconds)
        expiry = array_min(
            F.filter(
                period["in_doubt"],
                lambda ts: ts.between(acc["made"] + ttl_seconds, upper_bound),
            )
        )
        expirations = when(expiry.isNull(), acc["found"]).otherwise(
            array_append(acc["found"], expiry)
        )
        cached_at = greatest(acc["made"], expiry, period["last_certain"])
        return struct(cached_at.alias("made"), expirations.alias("found"))

    sorted_periods = sort_array(collect_list(struct(*periods.columns[1:])))
    initial = expr(
        "struct(cast(NULL AS bigint) AS made, cast(array() AS array<bigint>) AS found)"
    )
    return (
        periods.groupBy("user_id")
        .agg(sorted_periods.alias("chain"))
        .select(
            "user_id",
            explode(aggregate("chain", initial, merge_period)["found"]).alias("second"),
        )
        .withColumn("ended", lit(True))
    )
